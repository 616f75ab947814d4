"""Groups of near-duplicate embeddings by navigable small-world graphs.

Sampled vectors of a label are the centres of cells and form a layered neighbour graph.  Beam search in it
finds the cell of every vector and the cells beyond whose borders a link could lie; the vector is compared
with the vectors of these cells only.  Beams widen while they are full of such cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.nearest import unit_rows
from quarry.operators.graph import connected_components
from quarry.session import checkpointed, ship_package

CELL = 1000           # vectors a cell should hold, until there are CENTRES cells
CENTRES = 4096
SHARD = 2000          # vectors of a cell that one task compares at a time
BLOCK = 4000          # vectors that one task looks up in them at a time
_NEIGHBOURS = 12
_CHUNK = 1000         # vectors that are compared or walk the graph at once


class SmallWorld:
    """Layers of neighbour lists over unit vectors; each layer holds about an eighth of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.layers: list[np.ndarray] = []
        members = np.arange(len(vectors))
        while True:
            self.layers.append(self._link(members))
            self.entry = int(members[0])
            if len(members) <= 8:
                break
            members = members[::8]

    def _link(self, members: np.ndarray) -> np.ndarray:
        """Neighbours (-1: none) by vector: near ones in different directions first, then the nearest, and back links."""
        v, n, m = self.vectors[members], len(members), _NEIGHBOURS
        near = v @ v.T
        np.fill_diagonal(near, -2)
        order = np.argsort(-near, axis=1, kind="stable")[:, :min(n - 1, 6 * m)]
        chosen, count = np.full((n, m), -1), np.zeros(n, int)
        rows = np.arange(n)
        for spread in (True, False):
            for candidate in order.T:
                there = chosen >= 0
                apart = np.where(there, near[candidate[:, None], chosen], -2).max(1) < near[rows, candidate]
                new = (count < (m * 2 // 3 if spread else m)) & ~(chosen == candidate[:, None]).any(1)
                take = np.flatnonzero(new & apart if spread else new)
                chosen[take, count[take]] = candidate[take]
                count[take] += 1
        a, k = np.nonzero(chosen >= 0)
        b = chosen[a, k]
        pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
        a, b = pairs // n, pairs % n
        sorted_ = np.lexsort((-near[a, b], a))
        a, b = a[sorted_], b[sorted_]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        keep = place < 3 * m
        links = np.full((len(self.vectors), 3 * m), -1)
        links[members[a[keep]], place[keep]] = members[b[keep]]
        return links

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For all queries at once, the ``beam`` nearest vectors found (-1: none) and their cosines."""
        found = np.full((len(queries), 1), self.entry)
        for layer in self.layers[:0:-1]:
            found = self._walk(queries, layer, found, 4)[0][:, :1]
        return self._walk(queries, self.layers[0], found, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        beam = min(beam, len(self.vectors))
        n, rows = len(queries), np.arange(len(queries))
        found, near, done = np.full((n, beam), -1), np.full((n, beam), -np.inf), np.ones((n, beam), bool)
        found[:, 0], done[:, 0] = start[:, 0], False
        near[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[rows, start[:, 0]], seen[:, -1] = True, True
        while True:
            open_ = np.where(done, -np.inf, near)
            at = open_.argmax(1)
            live = np.flatnonzero(open_[rows, at] > -np.inf)
            if not len(live):
                order = np.argsort(-near, axis=1, kind="stable")
                return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
            done[live, at[live]] = True
            next_ = links[found[live, at[live]]]
            new = ~seen[live[:, None], next_]
            seen[live[:, None], next_] = True
            cosine = np.where(new, np.einsum("qd,qkd->qk", queries[live], self.vectors[next_]), -np.inf)
            all_near = np.concatenate([near[live], cosine], 1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[live] = np.take_along_axis(all_near, best, 1)
            found[live] = np.take_along_axis(np.concatenate([found[live], np.where(new, next_, -1)], 1), best, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], ~new], 1), best, 1)


def cells_to_search(graph: SmallWorld, rows: np.ndarray, least: float, beam: int = 8) -> list[np.ndarray]:
    """The cells to look each unit vector up in, its own first; cells are numbered like the graph's vectors.

    Two vectors with a cosine of ``least`` are a known distance apart.  If they lie in different cells, one of them
    is within half of it from the plane between the two centres, so at least one is looked up in the other's cell.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least)) / 2 + 1e-9
    cells: list[np.ndarray] = [np.zeros(0, int)] * len(rows)
    todo = np.arange(len(rows))
    while len(todo):
        full = []
        for some in np.split(todo, range(_CHUNK, len(todo), _CHUNK)):
            found, near = graph.search(rows[some], beam)
            between = np.einsum("qkd,qd->qk", graph.vectors[found], graph.vectors[found[:, 0]])
            close = near[:, :1] - near <= reach * np.sqrt(np.maximum(2 - 2 * between, 0)) + 1e-9
            wider = close[:, beam // 2:].any(1) & (beam < len(graph.vectors))
            for i in np.flatnonzero(~wider):
                cells[some[i]] = found[i, close[i]]
            full.append(some[wider])
        todo, beam = np.concatenate(full), 2 * beam
    return cells


def links_between(asking: np.ndarray, shard: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking vector, vector of the shard) with a cosine of ``least`` or more."""
    found = [np.nonzero(asking[i:i + _CHUNK] @ shard.T >= least) for i in range(0, len(asking), _CHUNK)]
    return np.concatenate([a + i * _CHUNK for i, (a, _) in enumerate(found)]), np.concatenate([b for _, b in found])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link at a cosine of ``least`` or more.  ``component_id`` is the smallest id
    reachable over links.  Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing.  Ids must be unique.
    """
    ship_package(vectors.sparkSession)
    value = F.col("embedding") if dict(vectors.dtypes)["embedding"] == "array<float>" else F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(value, lambda x: x != 0)
    usable = vectors.where(sound & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", value.alias("embedding"))
    usable = usable.withColumn("digest", F.xxhash64("embedding"))
    kinds = checkpointed(usable.groupBy("label", "digest", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    named = usable.join(kinds.select("label", "digest", "embedding", "first", "copies"), ["label", "digest", "embedding"]).select("vec_id", "first", "copies")
    kinds = kinds.select("label", F.size("embedding").alias("width"), "first", "copies", "embedding")
    centres = kinds.where(F.pmod(F.xxhash64("first"), F.lit(max(CELL, -(-kinds.count() // CENTRES)))) == 0).toPandas()
    graphs = {key: SmallWorld(unit_rows(rows["embedding"].map(np.float64))) for key, rows in centres.groupby(["label", "width"])}

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            cells = np.empty(len(b), object)
            cells[:] = [np.zeros(1, int)] * len(b)
            for key, at in b.groupby(["label", "width"]).indices.items():
                if key in graphs:
                    cells[at] = cells_to_search(graphs[key], unit_rows(b["embedding"].iloc[at].map(np.float64)), least)
            yield b.assign(own=[c[0] for c in cells], cells=cells)

    placed_as = [*kinds.schema.fields, T.StructField("own", T.IntegerType()), T.StructField("cells", T.ArrayType(T.IntegerType()))]
    placed = checkpointed(kinds.mapInPandas(to_cells, T.StructType(placed_as)))
    cell = ["label", "width", "cell"]
    asks = placed.withColumn("cell", F.explode("cells")).withColumn("cells", F.lit(None).cast("array<int>")).withColumn("asks", F.lit(True))
    sizes = placed.select("label", "width", "own", F.explode("cells").alias("cell")).groupBy(*cell).agg(
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("own") == F.col("cell")) / SHARD)).cast("int").alias("shards"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("first"), n).cast("int")
    shard = (placed.withColumn("cell", F.col("own")).withColumn("asks", F.lit(False)).join(sizes, cell)
             .withColumn("shard", part("shards")).withColumn("block", every("blocks")))
    asks = asks.join(sizes, cell).withColumn("shard", every("shards")).withColumn("block", part("blocks"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        unit = unit_rows(group["embedding"].map(np.float64))
        ask, ids, copies = group["asks"].to_numpy(bool), group["first"].to_numpy(), group["copies"].to_numpy()
        if ask.all() or not ask.any():
            return pd.DataFrame({"first": ids[:0], "low": ids[:0], "links": ids[:0]})
        a, b = links_between(unit[ask], unit[~ask], least)
        # A pair that is also found from the other side counts there for the other vector.
        homes, home = np.unique(group["own"].to_numpy()[ask], return_inverse=True)
        cells = group["cells"][~ask]
        searched, which = np.concatenate(cells.to_list()), np.repeat(np.arange(len(cells)), cells.map(len))
        seen = np.zeros((len(cells), len(homes)), bool)
        asked = np.isin(searched, homes)
        seen[which[asked], np.searchsorted(homes, searched[asked])] = True
        mutual = seen[b, home[a]]
        a, b = np.flatnonzero(ask)[a], np.flatnonzero(~ask)[b]
        other = ids[a] != ids[b]
        a, b, mutual = a[other], b[other], mutual[other]
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b[~mutual], copies[a[~mutual]], len(ids))).astype(np.int64)
        some = (links > 0) | (low != ids)
        return pd.DataFrame({"first": ids[some], "low": low[some], "links": links[some]})

    found = checkpointed(shard.unionByName(asks).groupBy(*cell, "shard", "block").applyInPandas(link, "first long, low long, links long"))
    groups = connected_components(found, "first", "low").withColumnRenamed("node", "first")
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(named, "vec_id", "left")
            .join(counts, "first", "left").join(groups, "first", "left")
            .select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

"""Approximate nearest neighbours by a tree of k-means clusters.

A tree fitted to a bounded sample deals every vector to a leaf.  A query visits leaves best first: a priority
queue holds the branches not yet taken, nearest centre on top.  How many leaves it visits is found by
calibration: sample queries are answered by brute force over all vectors, and visits widen until the leaves
visited hold the wanted share of these true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, ship_package

FITTED = 16384        # vectors that the tree is fitted to
CALIBRATED = 256      # queries that the number of leaves is calibrated on
MAX_LEAVES = 1024
LEAF = 1024           # vectors a leaf should hold, until there are MAX_LEAVES
BRANCHES = 8
PART_VALUES = 1 << 22  # numbers of a leaf's vectors that one task compares at a time
BLOCK = 16384         # queries that one task compares with a leaf's vectors at a time
_CHUNK = 1 << 22      # cosines held at a time


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, value array<double>, width) of the rows that can be compared.

    Leaves out rows without an id and vectors that are null, empty, or hold null or non-finite components.
    Of rows with the same id the one with the smallest label and vector stays.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.where(sound & F.col("vec_id").isNotNull())
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", value.alias("value"))).alias("row"))
            .select("vec_id", "row.label", "row.value", F.size("row.value").alias("width")))


def lowest_hashes(vectors: DataFrame, n: int) -> pd.DataFrame:
    """A sample of at most ``n`` rows that only their ids decide."""
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toPandas()


def unit_rows(values: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows of length 1; with ``width``, cut or filled up with zeros to it."""
    if width is None:
        rows = np.stack(values)
    else:
        rows = np.zeros((len(values), width))
        for row, value in zip(rows, values):
            row[:len(value)] = value[:width]
    rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


class ClusterTree:
    """Nested k-means clusters over unit vectors: ``centres[node]`` belong to ``children[node]``; leaves have none."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.width = sample.shape[1]
        self.centres: list[np.ndarray] = [np.zeros((0, self.width))]
        self.children: list[list[int]] = [[]]
        self.leaves = [0]
        # The fullest leaf is split until there are enough.
        full = [(-len(sample), 0, np.arange(len(sample)))]
        while len(self.leaves) < leaves and full:
            _, node, members = heapq.heappop(full)
            k = min(BRANCHES, leaves - len(self.leaves) + 1, len(members))
            centres, near = _cluster(sample[members], k)
            if len(centres) < 2:
                continue
            self.centres[node], self.leaves = centres, [x for x in self.leaves if x != node]
            for c in range(len(centres)):
                child = len(self.children)
                self.centres.append(np.zeros((0, self.width)))
                self.children.append([])
                self.children[node].append(child)
                self.leaves.append(child)
                heapq.heappush(full, (-int((near == c).sum()), child, members[near == c]))
        self.number = {node: i for i, node in enumerate(self.leaves)}

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf number of each row, by the nearest centre at each level."""
        out, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            if not self.children[node]:
                out[members] = self.number[node]
            elif len(members):
                near = (rows[members] @ self.centres[node].T).argmax(1)
                todo += [(child, members[near == c]) for c, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaf numbers, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while self.children[node]:
                far = (-(self.centres[node] @ query)).tolist()
                best = min(range(len(far)), key=far.__getitem__)
                for c, child in enumerate(self.children[node]):
                    if c != best:
                        heapq.heappush(queue, (far[c], child))
                node = self.children[node][best]
            yield self.number[node]


def _cluster(rows: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """(unit centres, number of each row's centre) by spherical k-means from evenly spread rows; none are empty."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, k).astype(int)], axis=0)
    for _ in range(steps):
        near = (rows @ centres.T).argmax(1)
        used, near = np.unique(near, return_inverse=True)
        sums = np.zeros((len(used), rows.shape[1]))
        np.add.at(sums, near, rows)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny)
    near = (rows @ centres.T).argmax(1)
    used, near = np.unique(near, return_inverse=True)
    return centres[used], near


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``: equal rows give equal values wherever they stand.

    Rows are first scaled by powers of two, which changes no digit and keeps squares finite.
    """
    a, b = (x * np.exp2(-np.frexp(np.abs(x).max(1, keepdims=True))[1]) for x in (a, b))
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the query, place of the row, cosine) of each query's ``k`` nearest rows with other ids, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    same = np.unique(np.ascontiguousarray(rows[order]).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)[1]
    by_kind = np.argsort(same, kind="stable")
    copy = np.arange(len(same)) - np.searchsorted(same[by_kind], same[by_kind])
    order = order[np.sort(by_kind[copy <= k])]
    ids, rows = ids[order], rows[order]
    unit_q, unit = unit_rows(queries), unit_rows(rows)
    out = []
    for first in range(0, len(queries), step := max(1, _CHUNK // len(rows))):
        near = unit_q[first:first + step] @ unit.T
        near[query_ids[first:first + step, None] == ids] = -2
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -2.0)
        q, r = np.nonzero((near >= least[:, None] - 1e-12) & (near > -1.5))
        exact = np.concatenate([_cosines(queries[first + q[i:i + 65536]], rows[r[i:i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
        best = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[best], r[best], exact[best]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((first + q[top], order[r[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


FOUND = "query_id long, vec_id long, score double, leaf int"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 5, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row that ``asks`` holds for.

    Nearness is the cosine in double precision, ties go to smaller ids.  The tree is fitted to FITTED vectors;
    visits widen until they find at least ``recall`` of the true neighbours of CALIBRATED queries.  All vectors
    are indexed and can be found.  Rows without an id, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part; vectors of different lengths are not compared; of rows with the same
    id one stays.  With fewer than ``k`` others, all are returned.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = checkpointed(sound_vectors(vectors).where(F.exists("value", lambda x: x != 0)).withColumn("asks", F.coalesce(asks, F.lit(False))).drop("label"))
    count, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(1))).first()
    sample = lowest_hashes(usable.select("vec_id", "value"), FITTED)
    sample_width = int(sample["value"].map(len).max()) if len(sample) else 1
    tree = ClusterTree(unit_rows(sample["value"], sample_width), min(MAX_LEAVES, -(-count // LEAF)))

    def to_leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=tree.assign(unit_rows(b["value"], tree.width)).astype("int32"))

    placed = checkpointed(usable.mapInPandas(to_leaf, "vec_id long, value array<double>, width int, asks boolean, leaf int"))
    calibrated = lowest_hashes(placed.where("asks").select("vec_id", "value", "width"), CALIBRATED)
    visits = _leaves_needed(tree, placed, calibrated, k, recall)

    per_part = max(1, PART_VALUES // width)
    sizes = {r["leaf"]: r["rows"] for r in placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).collect()}
    parts = np.array([-(-sizes.get(i, 0) // per_part) for i in range(len(tree.leaves))])

    def to_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), 256):
                some = b.iloc[start:start + 256]
                cells = []
                for query in unit_rows(some["value"], tree.width):
                    leaves = np.fromiter((leaf for _, leaf in zip(range(visits), tree.visit(query))), int)
                    leaves = np.repeat(leaves, parts[leaves])
                    cells.append((leaves, _within(leaves)))
                yield some.loc[some.index.repeat([len(c[0]) for c in cells])].assign(
                    leaf=np.concatenate([c[0] for c in cells]).astype("int32"), part=np.concatenate([c[1] for c in cells]).astype("int32"))

    cell = "vec_id long, value array<double>, width int, asks boolean, leaf int, part int"
    blocks = max(1, -(-placed.where("asks").count() // BLOCK))
    queries = placed.where("asks").mapInPandas(to_visits, cell).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    per_leaf = F.array(*[F.lit(int(max(1, p))) for p in parts])
    rows = placed.withColumn("asks", F.lit(False)).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(per_leaf, F.col("leaf") + 1)).cast("int"))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ask = group["asks"].to_numpy(bool)
        q, r = group[ask], group[~ask]
        if not len(q) or not len(r):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "leaf": []})
        a, b, score = nearest_rows(q["vec_id"].to_numpy(), np.stack(q["value"]), r["vec_id"].to_numpy(), np.stack(r["value"]), k)
        return pd.DataFrame({"query_id": q["vec_id"].to_numpy()[a], "vec_id": r["vec_id"].to_numpy()[b], "score": score, "leaf": r["leaf"].to_numpy()[b]})

    found = rows.unionByName(queries).groupBy("width", "leaf", "part", "block").applyInPandas(search, FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _within(sorted_runs: np.ndarray) -> np.ndarray:
    """The place of each entry in its run of equal entries."""
    starts = np.flatnonzero(np.concatenate([[True], sorted_runs[1:] != sorted_runs[:-1]]))
    return np.arange(len(sorted_runs)) - np.repeat(starts, np.diff(np.append(starts, len(sorted_runs))))


def _leaves_needed(tree: ClusterTree, placed: DataFrame, queries: pd.DataFrame, k: int, recall: float) -> int:
    """The fewest leaves to visit so that ``recall`` of the queries' true neighbours lie in them."""
    def truth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for width, rows in b.groupby("width"):
                q = queries[queries["width"] == width]
                if len(q):
                    a, r, score = nearest_rows(q["vec_id"].to_numpy(), np.stack(q["value"]), rows["vec_id"].to_numpy(), np.stack(rows["value"]), k)
                    yield pd.DataFrame({"query_id": q["vec_id"].to_numpy()[a], "vec_id": rows["vec_id"].to_numpy()[r], "score": score, "leaf": rows["leaf"].to_numpy()[r]})

    if not len(queries):
        return 1
    true = _ranked(placed.select("vec_id", "value", "width", "leaf").mapInPandas(truth, FOUND), k).toPandas()
    found_at = np.zeros(len(tree.leaves) + 1, np.int64)
    leaves = true.groupby("query_id")["leaf"].apply(list)
    for vec_id, query in zip(queries["vec_id"], unit_rows(queries["value"], tree.width)):
        order = {leaf: i + 1 for i, leaf in enumerate(tree.visit(query))}
        for leaf in leaves.get(vec_id, []):
            found_at[order[leaf]] += 1
    visits = 1
    while found_at[:visits + 1].sum() < recall * found_at.sum():
        visits += 1
    return visits

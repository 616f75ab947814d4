"""Hard negatives by angular triangle filtering.

Vectors are rounded to whole numbers, so that scores are exact inner products.  Every vector stores its angles
to some reference directions.  By the triangle inequality the angle between two vectors lies between the
difference and the sum of their angles to any direction, so the stored angles bound the cosine, and times both
norms the score.  Vectors with similar angles form windows; a window whose bounds cannot reach the scores that
an anchor still looks for is passed over, and only the others are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quarry.llm.nearest import lowest_hashes, sound_vectors
from quarry.session import checkpointed, ship_package

REFERENCES = 8
SAMPLED = 1024          # vectors that the reference directions are chosen from
TILE_VALUES = 1 << 22   # numbers of the vectors in one tile
BLOCK = 8192            # anchors that are compared with a tile at a time
WINDOW = 256            # vectors with similar angles that are bounded together
_EXACT = 1 << 53        # doubles hold all whole numbers up to here
_LOWEST = -(1 << 62)     # below every score
_HIGHEST = 1 << 62


def _spread_directions(sample: pd.Series) -> np.ndarray:
    """Up to REFERENCES unit vectors out of the sample, each far from those before; shorter ones end in zeros."""
    width = max((len(v) for v in sample), default=1)
    rows = np.zeros((len(sample), width))
    for row, value in zip(rows, sample):
        row[:len(value)] = value
    rows = rows[np.abs(rows).sum(1) > 0]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    chosen, near = [], np.full(len(rows), -2.0)
    while len(rows) and len(chosen) < REFERENCES:
        chosen.append(rows[near.argmin()])
        near = np.maximum(near, np.abs(rows @ chosen[-1]))
    return np.array(chosen) if chosen else np.zeros((1, width))


def stored_angles(rows: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(norm, angles to the references) of each row; zero vectors count as at right angles to everything."""
    width = min(rows.shape[1], references.shape[1])
    norm = np.linalg.norm(rows, axis=1)
    part = references[:, :width]
    # A reference that is cut short gets length 1 again, or is left out if little remains.
    length = np.linalg.norm(part, axis=1, keepdims=True)
    part = np.where(length > 1e-6, part / np.maximum(length, 1e-6), 0)
    return norm, np.arccos(np.clip(rows[:, :width] @ part.T / np.maximum(norm, 1)[:, None], -1, 1))


class Measured(NamedTuple):
    """Vectors of one length with what their bounds need."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    norm: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pd.DataFrame) -> Measured:
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), np.stack(table["value"]), table["norm"].to_numpy(), np.stack(table["angles"]))


class Tile:
    """Vectors of one length in windows of similar angles, with the bounds of each window."""

    def __init__(self, vectors: Measured):
        ids, labels, rows, norm, angles = vectors
        order = np.lexsort((ids, angles.min(1), angles.argmin(1), labels))
        starts = np.arange(0, len(ids), WINDOW)
        # Ids rise within a window, so that a stable sort by score leaves ties in the order of ids.
        order = order[np.lexsort((ids[order], np.arange(len(ids)) // WINDOW))]
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.windows = [slice(a, a + WINDOW) for a in starts.tolist()]
        fold = lambda f, x: f.reduceat(x[order], starts, axis=0)
        self.norms = fold(np.minimum, norm), fold(np.maximum, norm)
        self.angles = fold(np.minimum, angles), fold(np.maximum, angles)
        self.label_range = fold(np.minimum, labels), fold(np.maximum, labels)

    def bounds(self, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lowest, highest) possible score of each anchor in each window, with room for rounding."""
        low, high = np.zeros((len(norm), len(self.windows))), np.full((len(norm), len(self.windows)), np.pi)
        for r in range(angles.shape[1]):
            a, least, most = angles[:, r, None], self.angles[0][:, r], self.angles[1][:, r]
            low = np.maximum(low, np.maximum(a - most, least - a))
            high = np.minimum(high, np.minimum(a + most, 2 * np.pi - a - least))
        best, worst = np.cos(np.maximum(low - 1e-7, 0)), np.cos(np.minimum(high + 1e-7, np.pi))
        small, large = norm[:, None] * self.norms[0], norm[:, None] * self.norms[1]
        room = 1 + 1e-9 * large
        return np.minimum(worst * small, worst * large) - room, np.maximum(best * small, best * large) + room

    def best(self, anchors: Measured, of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each search, the ids and scores of its ``k`` highest scores from ``low`` to ``high``.

        Search i belongs to anchor ``of[i]`` and takes vectors of the anchor's label but itself (``same``) or of
        other labels.  Free places have the lowest score.
        """
        ids, scores = np.zeros((len(of), k), np.int64), np.full((len(of), k), _LOWEST)
        lower, upper = self.bounds(anchors.norm, anchors.angles)
        label = anchors.labels[:, None]
        alike = (self.label_range[0] <= label) & (label <= self.label_range[1])
        useful = alike if same else ~alike | (self.label_range[0] != self.label_range[1])
        upper = np.where(useful, upper, -np.inf)
        for w in np.argsort(-upper.max(0), kind="stable").tolist():
            at = self.windows[w]
            some = np.flatnonzero((upper[of, w] >= np.maximum(low, scores[:, -1])) & (lower[of, w] <= high))
            if not len(some):
                continue
            asked, place = np.unique(of[some], return_inverse=True)
            found = _products(anchors.rows[asked], self.rows[at])
            match = anchors.labels[asked, None] == self.labels[at]
            found[~(match & (anchors.ids[asked, None] != self.ids[at])) if same else match] = _LOWEST
            found = found[place]
            found[(found > high[some, None]) | (found < np.maximum(low[some], scores[some, -1])[:, None])] = _LOWEST
            hit = np.flatnonzero((found > _LOWEST).any(1))
            some, found = some[hit], found[hit]
            top = np.argsort(-found, axis=1, kind="stable")[:, :k]
            all_ids = np.concatenate([ids[some], self.ids[at][top]], 1)
            all_scores = np.concatenate([scores[some], np.take_along_axis(found, top, 1)], 1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            ids[some], scores[some] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
        return ids, scores


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products, by doubles where these are exact."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


MEASURED = "vec_id long, label long, value array<double>, width int, norm double, angles array<double>"


def _dealt(rows: DataFrame, anchors: DataFrame, tiles: int, blocks: int) -> GroupedData:
    """Every block of anchors with every tile of rows; ``asks`` tells anchors from rows."""
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("tile", deal(tiles)).withColumn("block", every(blocks)).withColumn("asks", F.lit(False))
    anchors = anchors.withColumn("tile", every(tiles)).withColumn("block", deal(blocks)).withColumn("asks", F.lit(True))
    return rows.unionByName(anchors, allowMissingColumns=True).groupBy("width", "tile", "block")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` holds for.

    Components become floor(256 x), and a score is the inner product of two such vectors.  An anchor's positives
    are its ``positives`` highest-scoring other rows of the same label.  For each of them the ``negatives``
    highest-scoring rows of other labels return whose score is between ``share`` percent of the positive's.
    Ties go to smaller ids; with fewer such rows, all return.  Rows without an id or label, and vectors that are
    null, empty or hold null or non-finite components, take no part; vectors of different lengths are not
    compared; of rows with the same id one stays.  Scores must fit into 64 bits.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = sound_vectors(vectors.where(F.col("label").isNotNull())).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform("value", lambda x: F.floor(256 * x).cast("double")).alias("value"), "width")
    references = _spread_directions(lowest_hashes(usable.select("vec_id", "value"), SAMPLED)["value"])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, b in batch.groupby("width"):
                norm, angles = stored_angles(np.stack(b["value"]), references)
                yield b.assign(norm=norm, angles=list(angles))

    rows = checkpointed(usable.mapInPandas(measure, MEASURED))
    asking = rows.where(anchors)
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(1))).first()
    # Tiles fit into a task; a small table still gives every core something to do.
    tiles = max(1, -(-count * width // TILE_VALUES), min(spark.sparkContext.defaultParallelism, count // 1024))
    blocks = max(1, -(-asking.count() // BLOCK))

    def find_positives(group: pd.DataFrame) -> pd.DataFrame:
        ask = group["asks"].to_numpy(bool)
        if ask.all() or not ask.any():
            return pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})
        a, every = Measured.of(group[ask]), np.arange(ask.sum())
        ids, scores = Tile(Measured.of(group[~ask])).best(a, every, np.full(len(every), _LOWEST + 1), np.full(len(every), _HIGHEST), True, positives)
        i, k = np.nonzero(scores > _LOWEST)
        return pd.DataFrame({"anchor_id": a.ids[i], "vec_id": ids[i, k], "score": scores[i, k]})

    near = _dealt(rows, asking, tiles, blocks).applyInPandas(find_positives, "anchor_id long, vec_id long, score long")
    near = _highest(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("vec_id").alias("positives"), F.collect_list("score").alias("scores"))

    def find_negatives(group: pd.DataFrame) -> pd.DataFrame:
        ask = group["asks"].to_numpy(bool)
        if ask.all() or not ask.any():
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "vec_id": [], "score": []})
        a = Measured.of(group[ask])
        of = np.repeat(np.arange(len(a.ids)), group.loc[ask, "scores"].map(len))
        positive, score = (np.concatenate(group.loc[ask, c].to_list()).astype(np.int64) for c in ("positives", "scores"))
        ids, scores = Tile(Measured.of(group[~ask])).best(a, of, -(-share[0] * score // 100), share[1] * score // 100, False, negatives)
        i, k = np.nonzero(scores > _LOWEST)
        return pd.DataFrame({"anchor_id": a.ids[of[i]], "positive_id": positive[i], "positive_score": score[i], "vec_id": ids[i, k], "score": scores[i, k]})

    asking = checkpointed(asking.join(near, "vec_id"))
    found = _dealt(rows, asking, tiles, blocks).applyInPandas(
        find_negatives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _highest(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _highest(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

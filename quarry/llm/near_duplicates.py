"""Groups of near-duplicate documents by an LSH forest.

Each tree labels a document with a sequence of MinHash values and sorts all documents by it, so the longer
the prefix that two labels share, the closer they stand.  Documents that share the first few values form a
region.  A small region is compared throughout.  A crowded one is first compared in runs of neighbours in
sorted order, which unites a crowd of near copies at little cost; the documents that its largest group has
not taken in are then compared with everything that shares a prefix with them, as long as their part of the
tree needs for it to be small.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hash_words, mix, shingle_sets, slices, split_words
from quarry.operators.graph import connected_components
from quarry.session import checkpointed, ship_package

TREES = 20
PREFIX = 4
DEPTH = 8
BLOCK = 400
CROWD = 10 * BLOCK
_COLUMNS = 4096


def shingle_signatures(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, n_shingles, digest, labels): a set's size, 128-bit digest and label in each tree.

    A label holds 16 bits of each of ``DEPTH`` MinHash values.  Documents without words have no shingles, an
    empty digest and no labels.
    """
    ship_package(docs.sparkSession)
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                words = split_words(texts)
                sets = shingle_sets(hash_words(words), words.row, words.rows, shingle_words)
                lows = np.zeros((len(sets), TREES * DEPTH), np.uint64)
                digest = []
                for i, s in enumerate(sets):
                    if len(s):
                        lows[i] = np.min([(part[:, None] * factors).min(0) for part in np.array_split(s, len(s) // 4096 + 1)], axis=0)
                    digest.append(np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else b"")
                sizes = np.array([len(s) for s in sets], np.int64)
                values = (mix(lows[sizes > 0]) >> np.uint64(48)).astype(">u2")
                cuts = np.arange(values.size // DEPTH + 1, dtype=np.int32) * (2 * DEPTH)
                labels = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(values.tobytes())])
                ends = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, TREES, 0))]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(digest, pa.binary()), pa.ListArray.from_arrays(ends, labels)],
                                                 names=["doc_id", "n_shingles", "digest", "labels"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_shingles long, digest binary, labels array<binary>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles): the sorted distinct 64-bit shingle hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                words = split_words(texts)
                sets = shingle_sets(hash_words(words), words.row, words.rows, shingle_words)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["doc_id", "shingles"])

    return _texts(docs).mapInArrow(run, "doc_id long, shingles binary")


def _at_depth(members: DataFrame, depth: int) -> DataFrame:
    """(doc_id, tree, label, region, n): the region of each member that shares its first ``depth`` values, if it has company."""
    placed = members.select("doc_id", "tree", "label", F.xxhash64("tree", F.substring("label", 1, 2 * depth)).alias("region"))
    return checkpointed(placed.join(placed.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "region"))


def _small_regions(members: DataFrame) -> DataFrame:
    """(doc_id, region) of regions that fit a block; equal regions of several trees count once."""
    small = members.where(F.col("n") <= BLOCK)
    once = (small.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
            .groupBy("n", "low", "who").agg(F.min("region").alias("region")))
    return small.select("doc_id", "region").join(once.select("region"), "region")


def _neighbour_runs(crowded: DataFrame) -> DataFrame:
    """(doc_id, region): runs of up to ``BLOCK`` documents in each tree's sorted order.

    Equal labels are ordered differently in every tree, so the runs of several trees overlap.
    """
    order = ["tree", "label", F.xxhash64("tree", "doc_id"), "doc_id"]
    ordered = crowded.select("doc_id", "tree", "label").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("doc_id", F.floor(F.monotonically_increasing_id() / BLOCK).alias("region"))


def _descend(crowded: DataFrame) -> DataFrame:
    """(doc_id, region, blocks): crowded regions, each cut at longer prefixes until it is small or its labels agree throughout."""
    small, depth = [], PREFIX
    while depth < DEPTH and not (large := crowded.where(F.col("n") > CROWD)).isEmpty():
        small.append(crowded.where(F.col("n") <= CROWD))
        depth += 1
        crowded = _at_depth(large, depth)
    return reduce(DataFrame.unionByName, small, crowded).select("doc_id", "region", F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks"))


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have 100 * intersection >= percent * union."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    common = np.intersect1d(np.unique(values[0]), np.unique(values[1]), assume_unique=True)
    both = np.zeros((len(left), len(right)), np.float32)
    at = [np.searchsorted(common, v) for v in values]
    known = [common[np.minimum(a, len(common) - 1)] == v if len(common) else np.zeros(len(v), bool) for a, v in zip(at, values)]
    for first in range(0, len(common), _COLUMNS):
        parts = []
        for k in (0, 1):
            here = known[k] & (at[k] >= first) & (at[k] < first + _COLUMNS)
            part = np.zeros((len(sizes[k]), min(_COLUMNS, len(common) - first)), np.float32)
            part[rows[k][here], at[k][here] - first] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    both = np.rint(both).astype(np.int64)
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1][None, :] - both)


def _block_links(cells: DataFrame, percent: int) -> DataFrame:
    """(a, b): within each cell, every linked document joined to the smallest that its links there reach."""
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        ids = cell["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        rows = np.flatnonzero(cell["asks"].to_numpy())
        links = _linked([sets[i] for i in rows], sets, percent)
        low, before = np.arange(len(ids)), None
        while before is None or (low != before).any():
            before = low.copy()
            reach = np.where(links, low[None, :], len(ids)).min(1)
            low[rows] = np.minimum(low[rows], reach)
            low = np.minimum(low, np.where(links, low[rows][:, None], len(ids)).min(0))
        far = low != np.arange(len(ids))
        return pd.DataFrame({"a": ids[far], "b": ids[low[far]]})

    return cells.groupBy("region", "ask_block", "block").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per document.

    Documents are linked when 100 * |intersection| >= percent * |union| of their shingle sets;
    ``component_id`` is the smallest document id reachable over links and ``kept`` marks that document.
    Null texts and texts without words have no shingles and stand alone.  Rows that repeat an id are in one group.
    """
    signed = checkpointed(shingle_signatures(docs, shingle_words))
    copies = signed.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first"))
    named = checkpointed(signed.where("n_shingles > 0").select("doc_id", "n_shingles", "digest")
                         .join(copies, ["n_shingles", "digest"]).groupBy("doc_id").agg(F.min("first").alias("first")))
    distinct = signed.join(named.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    members = _at_depth(distinct.select("doc_id", F.posexplode("labels").alias("tree", "label")), PREFIX)
    sets = checkpointed(_shingles(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), shingle_words))
    cell = lambda near, ask_block: near.select("doc_id", "region", F.lit(ask_block).cast("long").alias("ask_block"),
                                               F.lit(0).cast("long").alias("block"), F.lit(True).alias("asks"))
    crowded = members.where(F.col("n") > BLOCK)
    near = cell(_small_regions(members), -1).unionByName(cell(_neighbour_runs(crowded), -2))
    links = checkpointed(_block_links(near.join(sets, "doc_id"), percent))

    if not crowded.isEmpty():
        crowded, block = _descend(crowded), F.pmod(F.xxhash64("doc_id", "region"), "blocks")
        grouped = checkpointed(crowded.join(connected_components(links, "a", "b").withColumnRenamed("node", "doc_id"), "doc_id", "left")
                               .withColumn("component", F.coalesce("component", "doc_id")))
        largest = (grouped.groupBy("region", "component").count()
                   .groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
        outside = grouped.join(largest, "region").where("component <> largest")
        asking = (outside.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("ask_blocks")))
        ask = outside.join(asking, "region").select(
            "region", "doc_id", F.pmod(F.xxhash64("doc_id"), "ask_blocks").alias("ask_block"), F.lit(True).alias("asks"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        told = grouped.withColumn("block", block).join(asking, "region").select(
            "region", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1)).alias("ask_block"),
            F.lit(False).alias("asks"), "block")
        cells = ask.unionByName(told).groupBy("region", "doc_id", "ask_block", "block").agg(F.max("asks").alias("asks"))
        links = links.unionByName(_block_links(cells.join(sets, "doc_id"), percent))

    groups = connected_components(links, "a", "b").select(F.col("node").alias("first"), "component")
    return (signed.select("doc_id", "n_shingles").join(named, "doc_id", "left").join(groups, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

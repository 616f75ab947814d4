"""Resampling of documents towards a target distribution by weights of hashed word runs.

Runs of one to three words fall into buckets.  A bucket's gain is the scaled log ratio of its share of the
target's runs to its share of the corpus's.  A document's counts are held as bit planes over the buckets,
and so are the gains; a weight is the sum of the set bits that both have in common, times powers of two.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import checkpointed, ship_package

BUCKETS = 10000
_ROWS = 128          # documents whose counts are laid out at a time
_STEPS = 64          # bytes of a word that are hashed for all words together
_WORDS = BUCKETS // 64 + 1
_ONES = np.uint32(0xFFFFFFFF)

_SOLID = np.zeros(256, bool)
_SOLID[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# What each byte adds to a running CRC-32.
_CRC = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _feed(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Running CRC-32 states after the bytes ``start`` to ``end`` of ``data``, one range a state."""
    state, left = state.copy(), np.arange(len(state))
    for k in range(_STEPS):
        left = left[end[left] - start[left] > k]
        if not len(left):
            return state
        now = state[left]
        state[left] = _CRC[(now ^ data[start[left] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    for i in left[end[left] - start[left] > _STEPS].tolist():
        rest = data[start[i] + _STEPS:end[i]].tobytes()
        state[i] = zlib.crc32(rest, int(state[i] ^ _ONES)) ^ 0xFFFFFFFF
    return state


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of each run of one to three words of the texts, and the number of words of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = _SOLID[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    state, rows, buckets = np.full(len(start), _ONES), [], []
    for size in range(3):
        if size:
            inside = row[size:] == row[:len(row) - size]
            # The runs that end a text take no further word; their states are no longer read.
            state = np.where(inside, state[:len(inside)], _ONES)
            state = _CRC[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
        else:
            inside = np.ones(len(row), bool)
        state = _feed(state, data, start[size:], end[size:])
        rows.append(row[:len(inside)][inside])
        buckets.append(((state[inside] ^ _ONES) % np.uint32(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets), np.bincount(row, minlength=len(texts))


def _planes(bits: np.ndarray) -> np.ndarray:
    """Rows of BUCKETS bits as rows of 64-bit words."""
    packed = np.zeros((len(bits), 8 * _WORDS), np.uint8)
    packed[:, :-(-BUCKETS // 8)] = np.packbits(bits, axis=1)
    return packed.view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(value of the bit, plane) of signed gains; the highest bit counts negative."""
    width = max(int(g).bit_length() for g in (gains.max(), ~gains.min(), 0)) + 1
    return [(-(1 << b) if b == width - 1 else 1 << b, _planes((gains[None] >> b & 1).astype(bool))[0]) for b in range(width)]


def weigh(rows: np.ndarray, buckets: np.ndarray, n: int, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of gains over each text's runs, from the bits that its counts and the gains share."""
    weights = np.zeros(n, np.int64)
    order = np.argsort(rows, kind="stable")
    rows, buckets = rows[order], buckets[order]
    for first in range(0, n, _ROWS):
        a, b = np.searchsorted(rows, [first, first + _ROWS])
        here = min(_ROWS, n - first)
        counts = np.bincount((rows[a:b] - first) * BUCKETS + buckets[a:b], minlength=here * BUCKETS).reshape(here, BUCKETS)
        most, bit = counts.max(1), 0
        while len(some := np.flatnonzero(most >> bit)):
            plane = _planes((counts[some] >> bit & 1).astype(bool))
            for value, gain in planes:
                weights[first + some] += np.bitwise_count(plane & gain).sum(1, dtype=np.int64) * (value << bit)
            bit += 1
    return weights


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` (column text) fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in slices(batch, "text"):
                total += np.bincount(word_runs(part)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "runs"])

    found = texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"]] = found["runs"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed bucket shares, target to corpus, rounded down."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs``: high where a text reads like ``target``.

    The corpus's shares are counted over all of ``docs``, the target's over all texts of ``target``.
    A null text has no words; without words a weight is 0.  Repeated rows count and return as often as they occur.
    """
    planes = gain_planes(bucket_gains(bucket_totals(docs), bucket_totals(target)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in slices(batch, "text"):
                row, bucket, words = word_runs(part)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(words), pa.array(np.bincount(row, minlength=len(part))),
                     pa.array(weigh(row, bucket, len(part), planes))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def _gumbel(doc_id: Column, seed: int) -> Column:
    """A thousandfold standard Gumbel value, rounded down, that id and seed decide."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they read like ``target``.

    Returns (doc_id, n_features, weight, score, rank, n_words) for every row of ``docs``; ``score`` is the
    weight plus Gumbel noise, and the highest scores among documents of ``least_words`` or more words are drawn.
    ``rank`` counts the drawn ones from 1, ties in doc_id order, and is null for the others.  A document without
    an id has no score and is never drawn.  An empty table gives an empty result.
    """
    scored = importance_weights(docs, target).withColumn("score", (F.col("weight") + _gumbel(F.col("doc_id"), seed)).cast("long"))
    # Written first: sorting reads the rows twice, and the texts need not be read again for it.
    scored = checkpointed(scored)
    fits = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Sorted over many partitions and written; a row's place is its place in its partition after all earlier partitions.
    placed = checkpointed(scored.withColumn("fits", fits).repartitionByRange(F.desc("fits"), F.desc("score"), "doc_id", "n_features")
                          .sortWithinPartitions(F.desc("fits"), F.desc("score"), "doc_id"))
    placed = placed.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("fits").alias("fit")).orderBy("part").collect()
    drawn = percent * sum(r["fit"] for r in sizes) // 100
    before = np.cumsum([0] + [r["rows"] for r in sizes]).tolist()
    starts = docs.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part int, before long")
    placed = placed.join(F.broadcast(starts), "part")
    rank = F.col("before") + F.col("place") + 1
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("fits") & (rank <= drawn), rank).alias("rank"), "n_words")

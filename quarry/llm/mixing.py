"""Mix a corpus to target weights of its domains when documents belong to domains only in part.

A classifier learned from labelled documents gives every text its posterior over the domains.  How often
each document should be used is then found by projected-gradient least squares: rates that are not
negative, near 1, and whose expected words per domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hash_words, slices, split_words
from quarry.session import checkpointed, ship_package

BUCKETS = 1 << 14
_EVIDENCE = 30


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return (hash_words(words) % np.uint64(BUCKETS)).astype(np.int64), words.row


def fit_domains(labelled: DataFrame, most: int = 2000) -> tuple[list[str], np.ndarray]:
    """Domain names, and the log chance of each hashed word in each domain (a row for each word).

    ``labelled`` has (doc_id, text, domain); of each domain about ``most`` documents are read.
    """
    known = labelled.where("domain is not null and text is not null")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((BUCKETS, 0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("domain")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            total = np.zeros((len(names), BUCKETS), np.int64)
            for batch, texts in slices(whole, "text"):
                bucket, row = _word_buckets(texts)
                domain = np.array([names.index(d) for d in batch.column(1).to_pylist()])
                total += np.bincount(domain[row] * BUCKETS + bucket, minlength=total.size).reshape(total.shape)
            d, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(b), pa.array(total[d, b])], names=["d", "b", "n"])

    counts = sample.select("text", "domain").mapInArrow(count, "d long, b long, n long").groupBy("d", "b").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["b"], counts["d"]] += counts["n"]
    return names, np.log(table / table.sum(0))


def domain_posteriors(docs: DataFrame, names: list[str], chances: np.ndarray) -> DataFrame:
    """(doc_id, words, posterior): a text's word count and its share in each domain.

    The evidence of a long text counts like that of 30 words, so that mixed texts stay mixed; texts without
    words belong to all domains alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                bucket, row = _word_buckets(texts)
                n = np.bincount(row, minlength=len(texts))
                logs = np.stack([np.bincount(row, c[bucket], len(texts)) for c in shared.value.T], 1).astype(float)
                logs *= (np.minimum(n, _EVIDENCE) / np.maximum(n, 1))[:, None]
                posterior = np.exp(logs - logs.max(1, keepdims=True))
                posterior /= posterior.sum(1, keepdims=True)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(posterior.ravel()), len(names)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), lists], names=["doc_id", "words", "posterior"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, words long, posterior array<double>")


def _rates(posterior: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given steps from 1, never below ``least``."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(least, rate + posterior @ step)
    return rate


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0, rounds: int = 20, close: float = 1e-4) -> list[np.ndarray]:
    """Gradient steps after which the expected words per domain match ``targets``, with no rate below ``least``.

    Every round sums words over all documents in Spark and returns one small vector; the steps replay a
    document's rate from its posterior, so no table of rates is rewritten.
    """
    k, steps = len(targets), []

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, square = np.zeros(k), np.zeros((k, k))
        for b in batches:
            if len(b):
                p, n = np.stack(b["posterior"]), b["words"].to_numpy(float)
                total += (n * _rates(p, steps, least)) @ p
                square += (p * n[:, None]).T @ p
        yield pd.DataFrame({"at": range(k + k * k), "x": np.concatenate([total, square.ravel()])})

    for _ in range(rounds):
        got = members.select("words", "posterior").mapInPandas(sums, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
        values = got.sort_values("at")["x"].to_numpy()
        miss, square = targets - values[:k], values[k:].reshape(k, k)
        if np.abs(miss).max() <= close * targets.sum():
            break
        steps = [*steps, np.linalg.lstsq(square + 1e-9 * np.trace(square) * np.eye(k), miss, rcond=None)[0]]
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """(doc_id, words, posterior, rate, copies): how often each document is to be used.

    ``weights`` names each domain's share of the words; by default, a domain gets its present share raised to
    ``flatten``, which lifts small domains.  The total is the least at which no domain has to lose words, so
    documents are repeated rather than dropped: unless a domain is given no weight, no rate is below 1.  ``copies`` is the rate rounded up or down by a hash of the
    id, so that it is right on average.  Without labelled documents, every rate is 1.
    """
    ship_package(docs.sparkSession)
    names, chances = fit_domains(labelled)
    if not names:
        names, chances = ["all"], np.zeros((BUCKETS, 1))
    members = checkpointed(domain_posteriors(docs, names, chances))
    now = members.select(*[F.sum(F.col("words") * F.col("posterior")[i]) for i in range(len(names))]).first()
    now = np.array([x or 0.0 for x in now])
    share = np.array([weights.get(n, 0.0) for n in names]) if weights else now ** flatten
    wanted = share > 0
    steps, least = [], 0.0
    if now.sum() and wanted.any():
        targets = share * (now[wanted] / share[wanted]).max()
        least = float((targets >= now * (1 - 1e-9)).all())
        steps = fit_rates(members, targets, least)

    @F.pandas_udf("double")
    def rate(posterior: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(posterior), steps, least).round(3) if len(posterior) else [], dtype=float)

    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return members.withColumn("rate", rate("posterior")).withColumn("copies", F.floor(F.col("rate") + part).cast("int"))


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """``docs`` with every row repeated as often as its rate says."""
    copies = mixing_rates(docs, labelled, weights, flatten).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id").where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))

"""Quality rules for documents, with Spark's built-in functions only.

Plain counts reject texts that are very short or repeat themselves.  The others are scored by hashed
n-grams: how much likelier are the text's words and word pairs under the counts of trusted documents than
under those of the whole corpus?  The mean log ratio per n-gram decides, so length does not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

BUCKETS = 1 << 18
LEAST_SCORE = -0.2
PRIOR = 3
MOST_TRUSTED = 10_000


def _hashed_words(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spaced, hashed, pairs): hashes of the text's words and of neighbouring words.

    Words are longest runs without ASCII white space, all of which is a plain space in ``spaced``; a null
    text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaced = text
    for white in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return (docs.select("doc_id", text.alias("text"), spaced.alias("spaced"))
            .withColumn("hashed", F.transform(F.array_remove(F.split("spaced", " "), ""), lambda w: F.xxhash64(w)))
            .withColumn("pairs", _joined("hashed", "hashed", 1)))


def _joined(left: str | Column, right: str, ahead: int) -> Column:
    """Hashes of each element of ``left`` with the element of ``right`` that stands ``ahead`` places on."""
    rest = F.greatest(F.size(right) - ahead, F.lit(0))
    return F.slice(F.zip_with(left, F.slice(right, ahead + 1, rest), lambda a, b: F.xxhash64(a, b)), 1, rest)


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log ratio of its count among trusted documents to the count expected from the corpus.

    PRIOR is added to both, so that a rare n-gram says little and the scores of good texts stay near 0 in small
    and large corpora.
    The corpus counts cover every document; of ``trusted`` (doc_id), the MOST_TRUSTED ids with the smallest
    hash are used, so the list sent to the executors is bounded.  Without trusted documents all ratios are 0.
    """
    ids = (trusted.select("doc_id").where("doc_id is not null").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED).withColumn("trusted", F.lit(1)))
    counts = (_hashed_words(docs).select("doc_id", F.concat("hashed", "pairs").alias("grams")).join(F.broadcast(ids), "doc_id", "left")
              .select("trusted", F.explode("grams").alias("gram"))
              .groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("good")).toArrow())
    n, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bucket = counts["bucket"].to_numpy()
    n[bucket], good[bucket] = counts["n"].to_numpy(), counts["good"].to_numpy()
    if not good.any():
        return [0.0] * BUCKETS
    return np.log((good + PRIOR) / (n * (good.sum() / n.sum()) + PRIOR)).round(4).tolist()


def _repeated_words() -> Column:
    """Words covered by five-word windows whose hash is among the sorted repeated ones (column ``again``)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        "again", start,
        lambda seen, at: F.struct((at + 5).alias("end"), (seen["total"] + F.lit(5) - F.greatest(seen["end"] - at, F.lit(0))).alias("total")),
        lambda seen: seen["total"])


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score) of whole texts.

    ``base_failed``: under 10 words, or over a fifth of the words lie in five-word windows that occur twice
    or more.  ``kept``: not failed, and ``score``, the mean log ratio per n-gram, is at least
    ``least_score``.  Null and empty texts have no words, score 0 and fail.
    """
    ratios = F.split(F.lit(",".join(map(str, gram_ratios(docs, trusted)))), ",").cast("array<double>")
    size = F.size("hashed")
    symbols = F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", ""))
    counted = _hashed_words(docs).select(
        "doc_id", "hashed", size.cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
        F.aggregate(F.concat("hashed", "pairs"), F.lit(0.0), lambda total, g: total + F.get(ratios, _bucket(g))).alias("total"),
        _joined(_joined("pairs", "pairs", 2), "hashed", 4).alias("windows"))
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    counted = counted.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda x, i: x["w"] == F.get("placed", i)["w"]
    again = F.filter("placed", lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.coalesce((i > 0) & same(x, F.greatest(i - 1, F.lit(0))), F.lit(False)))
    counted = counted.withColumn("again", F.array_sort(F.transform(again, lambda x: x["i"])))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    # Written out, so that a filter on the verdict is not pushed down into the array functions.
    return checkpointed(counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce(F.try_divide("total", F.greatest(2 * F.col("n_words") - 1, F.lit(1))), F.lit(0.0)).alias("score"))
    ).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")

"""Language of a text by rank-order profiles of its letter n-grams.

A profile lists a language's most frequent n-grams of one to three letters in order.  A text gets the
language whose profile its own order differs from least, summed over n-grams as the distance between
their places (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import ship_package

PROFILE = 400
_GAP = 0x20
_letters = np.array([chr(c).isalpha() for c in range(0x110000)])
_lower = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x110000)], np.int64)


def text_grams(text: str) -> np.ndarray:
    """The n-grams of a text's letters as numbers; all that is no letter separates words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    codes = np.where(_letters[codes], _lower[codes], _GAP)
    codes = np.concatenate([[_GAP], codes[np.concatenate([[True], (codes[1:] != _GAP) | (codes[:-1] != _GAP)])[:len(codes)]], [_GAP]])
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes != _GAP], pairs[pairs != (_GAP << 21 | _GAP)], triples[codes[1:-1] != _GAP]])


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; equally frequent ones in the order of their numbers."""
    return grams[np.lexsort((grams, -counts))[:size]]


def language_profiles(docs: DataFrame, most: int = 4000, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ranked n-grams of every language, from ``docs`` (doc_id, text, lang).

    At most about ``most`` documents of a language are read: those whose id's hash falls under the share
    that gives that number.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                langs = np.array(batch.column(1).to_pylist(), object)
                for lang in dict.fromkeys(langs.tolist()):
                    grams, n = np.unique(np.concatenate([text_grams(texts[i].as_py()) for i in np.flatnonzero(langs == lang).tolist()]),
                                         return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles = {}
    for lang in sorted(sizes):
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(size).select("gram", "n").toPandas()
        profiles[lang] = ranked(top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64), size)
    return {k: v for k, v in profiles.items() if len(v)}


def out_of_place(text: np.ndarray, profile: np.ndarray, size: int = PROFILE) -> float:
    """Mean distance of the text's ranked n-grams from their places in a profile, 0 to 1; absent ones count 1."""
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile, text, sorter=order), len(profile) - 1)
    there = profile[order[at]] == text
    return float(np.where(there, np.abs(order[at] - np.arange(len(text))), size).mean() / size)


def identify_language(docs: DataFrame, labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """(doc_id, lang_pred, score): the language of every whole text.

    ``labelled`` (doc_id, text, lang) gives the profiles.  ``score`` is how much nearer the best language is
    than the second, 0 to 1; a tie goes to the name first in the alphabet.  Texts that are null or have no
    letter get ``und`` and 0, as do all texts when nothing is labelled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(language_profiles(labelled, size=size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                grams, n = np.unique(text_grams(text.as_py() or ""), return_counts=True)
                if not len(grams) or not profiles:
                    names.append("und")
                    scores.append(0.0)
                    continue
                top = ranked(grams, n, size)
                far = sorted((out_of_place(top, profile, size), lang) for lang, profile in profiles.items())
                names.append(far[0][1])
                second = far[1][0] if len(far) > 1 else 1.0
                scores.append((second - far[0][0]) / max(second, sys.float_info.min))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")

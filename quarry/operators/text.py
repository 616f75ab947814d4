"""Word counting and the concise dictionary.

The dictionary keeps, per first character, the most frequent words whose
count lies within inclusive bounds.  Everything here is built-in expressions:
the word count uses map-side partial aggregation, and the per-letter top-k is
a ``row_number`` window that Spark turns into a partial and a final
``WindowGroupLimit``, so only k rows per letter and task cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import ascii_words, first_char
from quarry.session import checkpointed


def tokenize(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``pos`` (1-based in the line) and ``word``."""
    return (lines.select(*keep, F.posexplode(ascii_words(F.col(text_col))).alias("_p", "word"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, cnt): occurrences of every word over all lines."""
    return (lines.select(F.explode(ascii_words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def count_range(counts: DataFrame, lower: int, upper: int) -> DataFrame:
    """(letter, word, cnt) for counts within [lower, upper], keyed by the word's first character."""
    return (counts.where(F.col("cnt").between(lower, upper))
            .select(first_char(F.col("word")).alias("letter"), "word", F.col("cnt").cast("bigint").alias("cnt")))


def concise_dictionary(counts: DataFrame, lower: int, upper: int, k: int = 20) -> DataFrame:
    """(letter, word, cnt, rnk): the k most frequent in-range words per first character.

    Ties on the count are ordered by word (code point order) and stay separate
    entries; ``rnk = 1`` is the most frequent.
    """
    w = Window.partitionBy("letter").orderBy(F.desc("cnt"), F.asc("word"))
    return (count_range(counts, lower, upper)
            .withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= k))


def dictionary_changes(counts: DataFrame, lower: int, upper: int, k: int = 20) -> DataFrame:
    """(word, letter, old_cnt, old_rnk, new_cnt, new_rnk) of every word in the dictionary of the old or the new counts.

    ``counts`` holds (word, old_cnt, cnt), with a null ``old_cnt`` for new words.  The columns of a dictionary that
    does not list the word are null.
    """
    old, new = (concise_dictionary(counts.select("word", F.col(c).alias("cnt")), lower, upper, k)
                .select("word", "letter", F.col("cnt").alias(f"{name}_cnt"), F.col("rnk").alias(f"{name}_rnk"))
                for name, c in (("old", "old_cnt"), ("new", "cnt")))
    return old.join(new, ["word", "letter"], "full").select("word", "letter", "old_cnt", "old_rnk", "new_cnt", "new_rnk")


def concise_dictionary_distinct(counts: DataFrame, lower: int, upper: int, k: int = 20) -> DataFrame:
    """As ``concise_dictionary`` but one entry per distinct count: the smallest word."""
    per_count = (count_range(counts, lower, upper)
                 .groupBy("letter", "cnt").agg(F.min("word").alias("word")))
    w = Window.partitionBy("letter").orderBy(F.desc("cnt"))
    return (per_count.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
            .select("letter", "word", "cnt", "rnk"))


def letter_preview(counts: DataFrame, lower: int, upper: int) -> DataFrame:
    """(letter, preview): a letter's first two ``"word cnt"`` entries run together.

    Entries are ordered by word, then count.  A letter with a single entry
    gets that entry followed by ``FALSE``.
    """
    entries = count_range(counts, lower, upper).withColumn(
        "entry", F.concat_ws(" ", F.col("word"), F.col("cnt").cast("string")))
    w = Window.partitionBy("letter").orderBy("word", "cnt")
    first_two = entries.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    return (first_two.groupBy("letter")
            .agg(F.min_by("entry", "_r").alias("_e1"), F.max_by("entry", "_r").alias("_e2"), F.count(F.lit(1)).alias("_n"))
            .select("letter", F.concat(F.col("_e1"), F.when(F.col("_n") > 1, F.col("_e2")).otherwise(F.lit("FALSE"))).alias("preview")))


def file_keywords(lines: DataFrame, n_files: int, k: int = 10) -> DataFrame:
    """(path, words, distinct_words, keywords) of every file with words.

    ``keywords`` are the k words that set a file apart, best first: a word that occurs c times weighs
    c ln(n_files / files with the word), and words found in every file are none.  Weights equal to nine
    decimals are ordered by word.
    """
    counts = checkpointed(lines.select("path", F.explode(ascii_words(F.col("text"))).alias("word"))
                          .groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < n_files)
    weight = F.round(F.col("cnt") * F.log(F.lit(n_files) / F.col("files")), 9)
    best = Window.partitionBy("path").orderBy(F.desc("_weight"), F.asc("word"))
    top = (counts.join(spread, "word").withColumn("_weight", weight)
           .withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
           .groupBy("path").agg(F.array_sort(F.collect_list(F.struct("_r", "word"))).alias("_top")))
    totals = counts.groupBy("path").agg(F.sum("cnt").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    return totals.join(top, "path", "left").select(
        "path", "words", "distinct_words", F.coalesce(F.col("_top.word"), F.array().cast("array<string>")).alias("keywords"))

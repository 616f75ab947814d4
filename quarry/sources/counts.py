"""Word-count text files: ``word<TAB>count`` lines, possibly several pairs per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import COUNT_TOKEN_PATTERN, INTEGER_PATTERN


def _tokenized(lines: DataFrame, line_col: str) -> DataFrame:
    toks = F.regexp_extract_all(F.coalesce(F.col(line_col), F.lit("")), F.lit(COUNT_TOKEN_PATTERN), 0)
    counts = F.filter(toks, lambda t, i: i % 2 == 1)
    bad = F.exists(counts, lambda t: ~(t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull()))
    reason = (F.when(F.size("_toks") % 2 == 1, F.lit("odd number of tokens"))
              .when(F.col("_bad"), F.lit("count is not a 32-bit integer")))
    return lines.withColumn("_toks", toks).withColumn("_bad", bad).withColumn("_reason", reason)


def parse_count_lines(lines: DataFrame, file_col: str = "path", line_no_col: str = "line_no",
                      line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split count-file lines into (pairs, rejects).

    pairs: (path, line_no, pair, word, cnt), one row per word/count pair of a
    valid line, ``pair`` being the 1-based position in the line.  A line is
    valid when it has an even number of tokens and every count token is an
    optionally signed ASCII integer within 32-bit range; empty lines are valid
    and give no pair.  rejects: (path, line_no, line, reason), one row per
    invalid line, so that every line lands in exactly one of the two.
    """
    tok = _tokenized(lines, line_col)
    pairs = (tok.where(F.col("_reason").isNull() & (F.size("_toks") > 0))
             .select(F.col(file_col).alias("path"), F.col(line_no_col).alias("line_no"),
                     F.inline(F.transform(F.sequence(F.lit(0), F.floor(F.size("_toks") / 2).cast("int") - 1),
                                          lambda i: F.struct((i + 1).alias("pair"),
                                                             F.get("_toks", 2 * i).alias("word"),
                                                             F.get("_toks", 2 * i + 1).cast("bigint").alias("cnt"))))))
    rejects = tok.where(F.col("_reason").isNotNull()).select(
        F.col(file_col).alias("path"), F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line"),
        F.col("_reason").alias("reason"))
    return pairs, rejects


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of every part file under ``path`` as (path, line_no, line); every part is read."""
    from quarry.sources.text_files import text_scan
    return text_scan(spark, path, "path", "line")


def write_counts(df: DataFrame, path: str, key_cols: list[str], value_col: str) -> None:
    """Write ``key<TAB>value`` text part files, each sorted by key; fails if ``path`` exists."""
    keys = [F.col(c).cast("string") for c in key_cols]
    (df.sortWithinPartitions(*key_cols)
       .select(F.concat_ws("\t", *keys, F.col(value_col).cast("string")).alias("value"))
       .write.mode("errorifexists").text(path))

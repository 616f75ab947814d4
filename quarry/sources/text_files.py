"""Plain text files on storage as (file, line_no, line) rows.

Line numbers are 1-based within each file.  A file's splits are put back in
order by their start offset and the lines of a split by scan order, so the
numbering does not depend on how the files were split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.click_log import N_FEATURES


def text_scan(spark: SparkSession, path: str, file_col: str = "path", line_col: str = "text") -> DataFrame:
    """One row per line of every file under ``path``: (file, line_no, line).

    Lines are counted per (file, split); an exclusive prefix sum over that
    small summary gives each split its first line number, and the lines of
    a split are numbered in scan order.  A single huge file is therefore
    numbered by as many tasks as it has splits.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias(file_col), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"), F.col("value").alias(line_col))
    within = Window.partitionBy(file_col, "_start").orderBy("_mid")
    local = raw.withColumn("_r", F.row_number().over(within))
    splits = local.groupBy(file_col, "_start").agg(F.max("_r").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(file_col).orderBy("_start")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = splits.select(file_col, "_start", before.alias("_before"))
    return (local.join(offsets, [file_col, "_start"])
            .select(file_col, (F.col("_before") + F.col("_r")).cast("bigint").alias("line_no"), line_col))


def line_counts(spark: SparkSession, path: str, file_col: str = "path") -> DataFrame:
    """(file, lines) for every file under ``path``; Spark passes over files without a byte."""
    return (spark.read.text(path).groupBy(F.col("_metadata.file_path").alias(file_col))
            .agg(F.count(F.lit(1)).alias("lines")))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw click-log text files as (log_file, line_no, line), ready for the click-log ingest."""
    return text_scan(spark, path, "log_file", "line")


def read_article_file(spark: SparkSession, path: str) -> DataFrame:
    """An article catalogue file, ``id f0 f1 ... f5`` per line (tabs or spaces), as the articles table.

    Lines whose id is not an integer are skipped; feature tokens that are not
    numbers become null, so such rows are ignored by the catalogue scan.
    """
    lines = text_scan(spark, path, "_file", "_line")
    toks = F.split(F.regexp_replace("_line", r"^\s+|\s+$", ""), r"\s+")
    return (lines.select(F.get(toks, 0).try_cast("int").alias("article_id"), F.col("line_no").cast("int").alias("line_no"),
                         F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))).try_cast("array<double>").alias("features"))
            .where(F.col("article_id").isNotNull())
            .withColumn("features", F.when(F.size(F.array_compact("features")) >= N_FEATURES, F.col("features"))))

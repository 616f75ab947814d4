"""Small builders for hand-made inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.sources.click_log import ingest_log_lines
from quarry.sources.tables import ARTICLES, LOG_LINES


def lines_df(spark: SparkSession, lines: list[str], log_file: str = "raw/t/clicks-000.txt"):
    return spark.createDataFrame([(log_file, i + 1, s) for i, s in enumerate(lines)], LOG_LINES)


def log_from_lines(spark: SparkSession, lines: list[str]):
    log, rejects = ingest_log_lines(lines_df(spark, lines))
    return log, rejects


def articles_df(spark: SparkSession, ids: list[int]):
    rows = [(a, i + 1, [1.0, 0.2 * (a % 3), 0.1, 0.3, 0.1 * (a % 2), 0.2]) for i, a in enumerate(ids)]
    return spark.createDataFrame(rows, ARTICLES)


# The hand-traced click log over articles 1, 2 and 3.  Line 7 has click token 2, which is a click.
TRACED_LOG = [
    "100 1 0.2 0.2 0.2 0.2 0.2 1 1 1 2 3",
    "100 1 0.2 0.2 0.2 0.2 0.2 3 0 1 2 3",
    "101 1 0.2 0.2 0.2 0.2 0.2 2 0 1 2 3",
    "101 1 0.2 0.2 0.2 0.2 0.2 3 1 1 2 3",
    "102 1 0.2 0.2 0.2 0.2 0.2 2 1 1 2 3",
    "102 1 0.2 0.2 0.2 0.2 0.2 1 0 2 1 3",
    "103 1 0.2 0.2 0.2 0.2 0.2 3 2 1 2 3",
    "103 1 0.2 0.2 0.2 0.2 0.2 1 1 3 1",
]

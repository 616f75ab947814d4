"""Explicit schemas of the stored tables and a reader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_EVENTS = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("user_features", T.ArrayType(T.DoubleType())),
    T.StructField("shown_article", T.IntegerType()),
    T.StructField("clicked", T.BooleanType()),
    T.StructField("candidates", T.ArrayType(T.IntegerType())),
])

VISITOR_CLICKS = T.StructType(CLICK_EVENTS.fields + [T.StructField("visitor_id", T.LongType())])

LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

CORPUS_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

COUNT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SHINGLE_SETS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("shingles", T.ArrayType(T.LongType())),
])

TRAINING_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "dense_clicks": CLICK_EVENTS,
    "visitor_clicks": VISITOR_CLICKS,
    "log_lines": LOG_LINES,
    "articles": ARTICLES,
    "corpus_lines": CORPUS_LINES,
    "count_lines": COUNT_LINES,
    "shingle_sets": SHINGLE_SETS,
    "training_points": TRAINING_POINTS,
}

# The typed replay log every click operator works on.
LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("action", T.IntegerType()),
    T.StructField("clicked", T.BooleanType()),
    T.StructField("candidates", T.ArrayType(T.IntegerType())),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

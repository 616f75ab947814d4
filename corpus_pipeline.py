"""Turn a raw corpus into packed training sequences: clean, deduplicate, mix and pack.

Every stage takes (spark, docs, data_dir) and gets the documents that the stage before it kept; what it
returns is written as Parquet and read again for the next one.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_documents
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_quality
from quarry.llm.toxicity import score_toxicity
from quarry.session import scratch_path

TOXIC_FROM = 0.7


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more."""
    return _without(docs, score_toxicity(docs, _labels(spark, data_dir)).where(F.col("score") >= TOXIC_FROM))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(docs, _labels(spark, data_dir).where("quality = 1")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: five-word shingles, similarity 0.8 or more."""
    return _without(docs, near_duplicate_groups(docs, shingle_words=5, percent=80).where("not kept"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small languages so that these get more weight."""
    return mix_documents(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to whole tables of a folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.importance import resample
from quarry.llm.language import identify_language
from quarry.llm.language_model import language_model_scores
from quarry.llm.licenses import scan_licenses
from quarry.llm.mixing import mixing_rates
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.nearest import nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_quality
from quarry.llm.sharding import shard_documents
from quarry.llm.toxicity import score_toxicity
from quarry.llm.vectors import near_duplicate_vectors


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_documents(spark, data_dir))


def near_duplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(_documents(spark, data_dir))


def toxicity_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside one held-out third."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return score_toxicity(_documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def licenses_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their places."""
    return scan_licenses(_documents(spark, data_dir))


def quality_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on all documents; those labelled as good are the trusted ones."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return judge_quality(_documents(spark, data_dir), trusted)


def language_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned outside one held-out quarter."""
    docs = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    return identify_language(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixture_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that small languages get more weight."""
    docs = _documents(spark, data_dir)
    return mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))


def shards_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight even shards, copies of a text together."""
    return shard_documents(_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings that share a label: cosine 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_model_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chance of all documents under a model learned outside one held-out tenth."""
    docs = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    scores = language_model_scores(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, after every seventh has moved on to the next label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding, among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def resample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn towards the benchmark's texts."""
    return resample(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""Jobs over click logs that know their visitors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.learners import UCB1Learner
from quarry.operators.linucb import fit_disjoint, recommend
from quarry.operators.replay import load_catalogue, replay_by_segment
from quarry.plans.clicks import ALPHA, segment_result
from quarry.plans.common import catalogue, catalogue_df, replay_log
from quarry.session import scratch_path

PER_VISITOR = 5                # articles recommended to a visitor
NO_CURVE = 1 << 62             # more events than a visitor has


def ucb1_visitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters of one UCB1 learner per visitor, and their sums in a row without a visitor."""
    log = replay_log(spark, data_dir, "visitor_clicks").where(F.col("visitor_id").isNotNull())
    counters = replay_by_segment(spark, log, catalogue(spark, data_dir), UCB1Learner, "visitor_id", NO_CURVE)
    # Written first, since the rows and their sum both come from it.
    path = scratch_path(spark, "visitor-replay")
    counters.write.parquet(path)
    return segment_result(spark.read.parquet(path), with_total=True).withColumnRenamed("segment", "visitor_id")


def run_visitor_recommendations(spark: SparkSession, log: DataFrame, articles: DataFrame, out_path: str,
                                alpha: float = ALPHA, k: int = PER_VISITOR) -> DataFrame:
    """Write the ``k`` best articles for every visitor of ``log``: (visitor_id, rnk, article_id, score).

    Disjoint LinUCB is fitted to all shows of the log, those without a visitor included.  On offer are the catalogue's
    articles among the candidates of the log's latest day, the text between the first two slashes of ``log_file``.
    A visitor is described by the features of their last event.
    """
    cat = load_catalogue(articles)
    learner = fit_disjoint(log, cat, alpha)
    day = F.get(F.split("log_file", "/"), 1)
    latest = log.agg(F.max(day)).first()[0]
    offered = log.where(day == latest).select(F.explode("candidates").alias("article_id")).distinct()
    offers = offered.join(articles, "article_id", "left_semi").toPandas()["article_id"].to_numpy(dtype=np.int64)
    visitors = log.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.max_by("features", "seq").alias("features"))
    recommend(visitors, learner, offers, k).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def visitor_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five articles now on offer that suit each known visitor best, written as a table."""
    return run_visitor_recommendations(spark, replay_log(spark, data_dir, "visitor_clicks"), catalogue_df(spark, data_dir),
                                       scratch_path(spark, "recommendations"))

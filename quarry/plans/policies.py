"""Comparison of recommendation policies that are retrained every night."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bandit
from quarry.operators.learners import HYB, HybridLearner, LinUCBLearner, ProductMargin, UCB1Learner
from quarry.operators.replay import decide_all, learn_matches, load_catalogue
from quarry.operators.svm import OnlineModel
from quarry.plans.clicks import ALPHA, FIRST_DAY, SEED, linucb_choose, shipped_decisions, ucb1_frozen_replay
from quarry.plans.common import catalogue_df, replay_log
from quarry.plans.svm import ETA, LAM, product_points
from quarry.session import checkpointed, scratch_path

POLICIES = ("random", "ucb1", "linucb", "hybrid", "svm")


def run_daily_comparison(spark: SparkSession, log: DataFrame, articles: DataFrame, out_path: str) -> DataFrame:
    """Replay a random baseline, UCB1, disjoint and hybrid LinUCB and an SVM over a log, day by day.

    ``log`` is a replay log and ``articles`` a catalogue (article_id, features).  The day is the date between the
    first two slashes of ``log_file``; events of files without one are left out.  During a day a policy picks with
    what its own matches on earlier days have taught it.  Every night each policy learns from the day's matches only,
    so a night's work does not grow with the log's length.  Before its first match the SVM takes the first known candidate.

    Writes each day's picks, one column per policy, under ``<out_path>/picks`` and the result under
    ``<out_path>/comparison``: (policy, day, lines, evaluations, clicks, ctr), with a null day for a policy's sum.
    """
    cat = load_catalogue(articles)
    (bandit.random_choose(log, SEED).withColumnRenamed("chosen", "random")
     .withColumn("day", F.get(F.split("log_file", "/"), 1).try_cast("date")).where(F.col("day").isNotNull())
     .select("day", "seq", "features", "action", "clicked", "candidates", "random")
     .repartition("day", F.floor(F.col("seq") / (1 << 16)))
     .write.mode("errorifexists").partitionBy("day").parquet(f"{out_path}/log"))
    dated = spark.read.schema("seq BIGINT, features ARRAY<DOUBLE>, action INT, clicked BOOLEAN, candidates ARRAY<INT>, random INT, day DATE").parquet(f"{out_path}/log")
    days = [r["day"] for r in dated.select("day").distinct().orderBy("day").collect()]
    learners = {"ucb1": UCB1Learner(cat), "linucb": LinUCBLearner(cat, ALPHA), "hybrid": HybridLearner(cat, ALPHA)}
    margin = OnlineModel.empty(HYB)
    for day in days:
        models = {name: lrn.freeze() for name, lrn in learners.items()}
        models["svm"] = ProductMargin(margin.w[:-1], margin.w[-1], cat.features)
        path = f"{out_path}/picks/day={day}"
        decide_all(dated.where(F.col("day") == day), cat, models, ("seq", "features", "action", "clicked", "random")).write.parquet(path)
        picks = spark.read.parquet(path)
        learn_matches(picks, cat, learners)
        matches = product_points(picks.where("svm = action"), articles)
        if n := matches.count():
            margin = margin.learn(matches, n, LAM, ETA)
    return _compared(spark, f"{out_path}/picks", f"{out_path}/comparison", bool(days))


def _compared(spark: SparkSession, picks_path: str, out_path: str, any_day: bool) -> DataFrame:
    columns = "day DATE, action INT, clicked BOOLEAN, " + ", ".join(f"{p} INT" for p in POLICIES)
    picks = spark.read.schema(columns).parquet(picks_path) if any_day else spark.createDataFrame([], columns)
    matched = F.coalesce(F.col("chosen") == F.col("action"), F.lit(False))
    per_day = (picks.unpivot(["day", "action", "clicked"], list(POLICIES), "policy", "chosen").groupBy("policy", "day")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_if(matched).alias("evaluations"), F.count_if(matched & F.col("clicked")).alias("clicks")))
    sums = [F.sum(c).alias(c) for c in ("lines", "evaluations", "clicks")]
    (per_day.rollup("policy", "day").agg(F.grouping_id().alias("level"), *sums).where(F.col("level") < 3)
     .select("policy", "day", "lines", "evaluations", "clicks", bandit.ctr(F.col("clicks"), F.col("evaluations")).alias("ctr"))
     .write.mode("errorifexists").parquet(out_path))
    return spark.read.parquet(out_path)


def daily_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates per day of five policies, retrained every night, on the log with many visits per article."""
    return run_daily_comparison(spark, replay_log(spark, data_dir, "dense_clicks"), catalogue_df(spark, data_dir), scratch_path(spark, "daily-comparison"))


def weighted_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates of four policies after the first day, corrected for articles that the log shows more often than others.

    Plain replay counts every match once, which favours policies that like what the log liked.  Here a match weighs one
    over the chance that the log showed its article.
    """
    log = replay_log(spark, data_dir)
    scored = log.where(~F.col("log_file").contains(FIRST_DAY))
    weights = checkpointed(bandit.exposure_weights(scored, bandit.exposure(log)))
    picks = {"random": bandit.random_choose(scored, SEED), "shipped": shipped_decisions(spark, log, load_catalogue(catalogue_df(spark, data_dir))),
             "ucb1": ucb1_frozen_replay(spark, data_dir), "linucb": linucb_choose(spark, data_dir)}
    matches = reduce(DataFrame.unionByName, [p.where("matched").select("seq", F.lit(name).alias("policy")) for name, p in picks.items()])
    lines = weights.count()
    policies = spark.createDataFrame([(name, lines) for name in picks], "policy STRING, lines BIGINT")
    return (policies.join(bandit.weighted_ctr(matches.join(weights, "seq"), "policy", lines).drop("lines"), "policy", "left")
            .na.fill(0, ["evaluations", "clicks"]).withColumn("weight_check", F.when(F.col("lines") > 0, F.coalesce("weight_check", F.lit(0.0)))))

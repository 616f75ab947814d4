"""Click-log jobs: ingest, article statistics and replay evaluation of policies."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import bandit
from quarry.operators.learners import LinUCBLearner, TableScores, UCB1Learner
from quarry.operators.linucb import fit_disjoint, fit_hybrid, linucb_fit as fit_table
from quarry.operators.replay import (BatchedRun, batched_picks, decide, load_catalogue, replay_batched,
                                     replay_by_segment, segment_of, segment_totals)
from quarry.plans.common import catalogue, catalogue_df, replay_log, with_known
from quarry.session import scratch_path
from quarry.sources.click_log import (LOG_COLUMNS, export_log, number_log, parse_flagged, parse_log_lines,
                                     scan_articles, split_flagged)
from quarry.sources.tables import read_table
from quarry.sources.text_files import line_counts, read_article_file, read_log_files

# Parameters of the project's evaluations.
FIRST_DAY = "/2026-06-01/"     # training events come from the first day's log files
SEED = 42                      # seed of the random baseline
SKIP = 1000                    # events dropped by the skip operator
BURN_IN = 100                  # events not scored by the random baseline's CTR
CURVE_EVERY = 100              # spacing of the CTR curve
BATCH_SIZE = 5000              # events per block of the batched replays
ALPHA = 0.835                  # LinUCB exploration weight tuned in the project
REFRESH_EVERY = 5              # matches of an article between recomputed inverses


def _counters(run: BatchedRun, i: int = 0) -> tuple:
    e = run.evaluations[i]
    return run.lines[i], e, run.clicks[i], (run.clicks[i] / e if e else None)


COUNTER_SCHEMA = T.StructType([
    T.StructField("lines", T.LongType()), T.StructField("evaluations", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("ctr", T.DoubleType())])


# ---- ingest --------------------------------------------------------------------

def run_ingest(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Parse raw log lines with the explicit schema, number them, write events and rejects.

    Valid events go to ``<out_path>/events`` and rejected lines, with a
    reason, to ``<out_path>/rejects``; returns the events table.
    """
    # Parse every line once; both outputs are written from the persisted parse.
    flagged = parse_flagged(lines).persist()
    try:
        events, rejects = split_flagged(flagged)
        rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
        number_log(events).write.mode("errorifexists").parquet(f"{out_path}/events")
    finally:
        flagged.unpersist()
    return spark.read.parquet(f"{out_path}/events")


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines parsed into typed events numbered in file order; bad lines set aside."""
    return run_ingest(spark, read_table(spark, data_dir, "log_lines"), scratch_path(spark, "ingest"))


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log lines the ingest rejects, with the first check each fails."""
    _, rejects = parse_log_lines(read_table(spark, data_dir, "log_lines"))
    return rejects


def click_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay log, written as a table."""
    return replay_log(spark, data_dir)


def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article catalogue: one six-value feature vector per article, later lines winning."""
    return scan_articles(read_table(spark, data_dir, "articles"))


def click_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as raw text lines (in seq order) and return (seq, line)."""
    return export_log(replay_log(spark, data_dir), scratch_path(spark, "log-export"))


# ---- statistics ------------------------------------------------------------------

def unknown_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate positions whose article the catalogue does not list."""
    return bandit.unknown_candidates(replay_log(spark, data_dir), catalogue_df(spark, data_dir))


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged shows, clicks and click rate per article, for catalogue articles and shown unknowns."""
    return bandit.arm_stats(replay_log(spark, data_dir), catalogue_df(spark, data_dir))


def ucb1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """UCB1 score of every catalogue article from its logged shows and clicks."""
    return bandit.ucb1_scores(replay_log(spark, data_dir), catalogue_df(spark, data_dir))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate of every event with its UCB1 score and list position."""
    log = replay_log(spark, data_dir)
    return bandit.candidate_scores(log, bandit.ucb1_scores(log, catalogue_df(spark, data_dir)))


def replay_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, how often the log showed it against a uniform choice among the candidates."""
    return bandit.exposure(replay_log(spark, data_dir))


def log_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without its first 1000 events, renumbered from 1."""
    return bandit.log_skip(replay_log(spark, data_dir), SKIP).select(*LOG_COLUMNS)


# ---- random baseline ------------------------------------------------------------

def random_choose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform pick per event (seed 42) and whether it matched the logged article."""
    return bandit.random_choose(replay_log(spark, data_dir), SEED).select("seq", "chosen", "matched")


def illegal_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose random pick is missing or not among the candidates."""
    return bandit.illegal_choices(bandit.random_choose(replay_log(spark, data_dir), SEED))


def replay_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose logged article equals the random pick: the only ones replay scores."""
    return bandit.replay_matches(bandit.random_choose(replay_log(spark, data_dir), SEED)).select(*LOG_COLUMNS)


def random_replay_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters and CTR of the random baseline after a burn-in of 100 events."""
    return bandit.replay_ctr(bandit.random_choose(replay_log(spark, data_dir), SEED), BURN_IN)


def describe_log_files(spark: SparkSession, log_path: str, articles_path: str, out_path: str) -> DataFrame:
    """The condition of every log file in a folder of text logs, and its click rate under the random baseline.

    Returns (log_file, lines, events, outside, unknown, evaluations, clicks, ctr): ``events`` are the valid
    lines, ``outside`` those whose action is not a candidate and ``unknown`` those with a candidate that the
    catalogue file lacks.  Events and rejected lines are written under ``out_path``.
    """
    log = run_ingest(spark, read_log_files(spark, log_path), out_path)
    cat = catalogue_from(read_article_file(spark, articles_path))
    picks = bandit.random_choose(with_known(spark, log, cat, ("seq", "log_file", "action", "clicked", "candidates")), SEED)
    inside = F.coalesce(F.array_contains("candidates", F.col("action")), F.lit(False))
    counted = picks.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(~inside).alias("outside"),
        F.count_if(F.size("known") < F.size("candidates")).alias("unknown"), F.count_if("matched").alias("evaluations"),
        F.count_if(F.col("matched") & F.col("clicked")).alias("clicks"))
    return (line_counts(spark, log_path, "log_file").join(counted, "log_file", "left")
            .na.fill(0, ["events", "outside", "unknown", "evaluations", "clicks"])
            .withColumn("ctr", bandit.ctr(F.col("clicks"), F.col("evaluations"))))


# ---- the shipped UCB1 program ---------------------------------------------------

def shipped_decisions(spark: SparkSession, log: DataFrame, cat) -> DataFrame:
    """Picks of the shipped program over ``log`` (needs the catalogue for known candidates)."""
    return bandit.last_eligible(with_known(spark, log, cat))


def replay_last_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped UCB1 program's picks: the last known candidate, avoiding its first matched article afterwards."""
    return shipped_decisions(spark, replay_log(spark, data_dir), catalogue(spark, data_dir)).select("seq", "chosen", "matched")


def ctr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative replay counters of the shipped picks at every hundredth event."""
    return bandit.ctr_curve(shipped_decisions(spark, replay_log(spark, data_dir), catalogue(spark, data_dir)), CURVE_EVERY)


def arm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pulls, mean and bound of the matched article after each update of the shipped program."""
    d = shipped_decisions(spark, replay_log(spark, data_dir), catalogue(spark, data_dir))
    return bandit.arm_history(bandit.replay_matches(d))


def curve_with_final(decisions: DataFrame, every: int) -> DataFrame:
    """The CTR curve plus one final row over all lines (``final`` true only there)."""
    curve = bandit.ctr_curve(decisions, every).withColumn("final", F.lit(False))
    total = bandit.replay_ctr(decisions, 0).withColumn("final", F.lit(True))
    return curve.unionByName(total)


def run_shipped_replay(spark: SparkSession, lines: DataFrame, articles: DataFrame, out_path: str,
                       every: int = CURVE_EVERY) -> DataFrame:
    """The project's evaluation program as one job.

    Parses the raw log (bad lines set aside under ``rejects``), loads the
    catalogue with later lines winning, replays the shipped UCB1 picks, and
    writes the curve as CSV with header lines, evaluations, clicks, score
    under ``curve``.  Returns the curve rows plus the final row.
    """
    log = run_ingest(spark, lines, f"{out_path}/ingest")
    cat = catalogue_from(articles)
    result = curve_with_final(bandit.last_eligible(with_known(spark, log, cat)), every)
    result.write.mode("errorifexists").parquet(f"{out_path}/result")
    out = spark.read.parquet(f"{out_path}/result")
    (out.where(~F.col("final")).orderBy("lines")
     .select("lines", "evaluations", "clicks", F.col("ctr").alias("score"))
     .coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_path}/curve"))
    return out


def catalogue_from(articles: DataFrame):
    """The catalogue of a raw articles table, collected for the scoring kernels."""
    return load_catalogue(scan_articles(articles))


def shipped_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped evaluation program end to end: ingest raw logs, replay its picks, write the CTR curve."""
    return run_shipped_replay(spark, read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "articles"),
                              scratch_path(spark, "shipped-replay"))


def shipped_replay_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring burn-in versus dropping the first events, on the shipped picks."""
    log = replay_log(spark, data_dir)
    cat = catalogue(spark, data_dir)
    burn = bandit.replay_ctr(shipped_decisions(spark, log, cat), SKIP).withColumn("mode", F.lit("burn_in"))
    skip = bandit.replay_ctr(shipped_decisions(spark, bandit.log_skip(log, SKIP), cat), 0).withColumn("mode", F.lit("log_skip"))
    return burn.unionByName(skip).select("mode", "lines", "evaluations", "clicks", "ctr")


# ---- UCB1 ------------------------------------------------------------------------

def ucb1_frozen_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """UCB1 scores from the first day's shows, frozen over the later days."""
    log = replay_log(spark, data_dir)
    train, test = bandit.training_split(log, FIRST_DAY)
    cat = catalogue(spark, data_dir)
    scores = bandit.ucb1_scores(train, catalogue_df(spark, data_dir)).select("article_id", "score").toPandas()
    s = dict(zip(scores["article_id"].tolist(), scores["score"].tolist()))
    model = TableScores([s.get(int(a), float("inf")) for a in cat.ids])
    return decide(spark, test, cat, model).select("seq", "chosen", "matched")


def ucb1_batched_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event picks of one UCB1 learner refreshed every 5000 events."""
    log = replay_log(spark, data_dir)
    cat = catalogue(spark, data_dir)
    run = replay_batched(spark, log, cat, [(UCB1Learner(cat), BATCH_SIZE)], keep_models=True)
    return batched_picks(spark, log, cat, run.block_models[0], BATCH_SIZE)


def segment_result(counters: DataFrame, with_total: bool) -> DataFrame:
    final = counters.where(F.col("final")).select("segment", "lines", "evaluations", "clicks")
    if with_total:
        total = final.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "evaluations", "clicks")]).select(F.lit(None).cast("int").alias("segment"), "*")
        final = final.unionByName(total)
    return final.select("segment", F.col("lines").cast("bigint").alias("lines"),
                        F.col("evaluations").cast("bigint").alias("evaluations"),
                        F.col("clicks").cast("bigint").alias("clicks"),
                        bandit.ctr(F.col("clicks"), F.col("evaluations")).alias("ctr"))


def _segments(log: DataFrame) -> DataFrame:
    return log.withColumn("segment", segment_of(F.col("features")))


def ucb1_segment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters of one UCB1 learner per visitor segment, updated after every event."""
    cat = catalogue(spark, data_dir)
    totals = segment_totals(spark, _segments(replay_log(spark, data_dir)), cat, UCB1Learner)
    return segment_result(totals.withColumn("final", F.lit(True)), with_total=False)


def run_segment_evaluation(spark: SparkSession, lines: DataFrame, articles: DataFrame, out_path: str,
                           make_learner, skip: int = 0) -> DataFrame:
    """Parse raw logs and catalogue, optionally skip a prefix, replay per segment.

    Writes each segment's cumulative counters every 100 of its events under
    ``curve`` and the per-segment and overall result under ``result``.
    """
    log = run_ingest(spark, lines, f"{out_path}/ingest")
    if skip:
        log = bandit.log_skip(log, skip)
    cat = catalogue_from(articles)
    counters_path = f"{out_path}/curve"
    replay_by_segment(spark, _segments(log), cat, make_learner).write.mode("errorifexists").parquet(counters_path)
    result = segment_result(spark.read.parquet(counters_path), with_total=True)
    result.write.mode("errorifexists").parquet(f"{out_path}/result")
    return spark.read.parquet(f"{out_path}/result")


def ucb1_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected UCB1 evaluation end to end: ingest, skip 1000 events, replay per segment, report CTRs."""
    return run_segment_evaluation(spark, read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "articles"),
                                  scratch_path(spark, "ucb1-evaluation"), UCB1Learner, skip=SKIP)


# ---- LinUCB ----------------------------------------------------------------------

def linucb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint LinUCB ridge statistics and coefficients per catalogue article from all logged shows."""
    return fit_table(replay_log(spark, data_dir), catalogue_df(spark, data_dir))


def linucb_choose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint LinUCB picks (alpha 0.835) on later days from a model fitted on the first day."""
    log = replay_log(spark, data_dir)
    train, test = bandit.training_split(log, FIRST_DAY)
    cat = catalogue(spark, data_dir)
    model = fit_disjoint(train, cat, ALPHA).freeze()
    return decide(spark, test, cat, model).select("seq", "chosen", "matched", "score")


def linucb_batched_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters of one disjoint LinUCB learner refreshed every 5000 events."""
    cat = catalogue(spark, data_dir)
    run = replay_batched(spark, replay_log(spark, data_dir), cat, [(LinUCBLearner(cat, ALPHA), BATCH_SIZE)])
    return spark.createDataFrame([_counters(run)], COUNTER_SCHEMA)


class _SegmentLinUCB:
    """Factory of per-segment LinUCB learners (picklable)."""

    def __call__(self, cat):
        return LinUCBLearner(cat, ALPHA, refresh_every=REFRESH_EVERY)


def linucb_segment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters of one LinUCB learner per segment, inverses refreshed every fifth match."""
    cat = catalogue(spark, data_dir)
    totals = segment_totals(spark, _segments(replay_log(spark, data_dir)), cat, _SegmentLinUCB())
    return segment_result(totals.withColumn("final", F.lit(True)), with_total=False)


def linucb_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """LinUCB evaluation end to end: ingest raw logs, replay per segment, report CTRs."""
    return run_segment_evaluation(spark, read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "articles"),
                                  scratch_path(spark, "linucb-evaluation"), _SegmentLinUCB())


def linucb_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid LinUCB picks on later days from a model fitted on the first day."""
    log = replay_log(spark, data_dir)
    train, test = bandit.training_split(log, FIRST_DAY)
    cat = catalogue(spark, data_dir)
    model = fit_hybrid(spark, train, cat, ALPHA).freeze()
    return decide(spark, test, cat, model).select("seq", "chosen", "matched")


def linucb_hybrid_batched_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counters of one hybrid LinUCB learner refitted every 5000 events."""
    from quarry.operators.learners import HybridLearner
    cat = catalogue(spark, data_dir)
    run = replay_batched(spark, replay_log(spark, data_dir), cat, [(HybridLearner(cat, ALPHA), BATCH_SIZE)])
    return spark.createDataFrame([_counters(run)], COUNTER_SCHEMA)


# ---- comparison of policies ------------------------------------------------------

SWEEP_UCB1_BATCHES = (1000, 5000, 20000)
SWEEP_LINUCB_ALPHAS = (0.5, 0.835, 1.5, 2.358)


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay CTR of the random baseline, UCB1 at three refresh intervals and LinUCB at four alphas.

    UCB1 is replayed over counted events; the LinUCB configurations go through the log side by side.
    """
    log = replay_log(spark, data_dir)
    cat = catalogue(spark, data_dir)
    configs = _sweep_configs(cat)
    run = replay_batched(spark, log, cat, [(lrn, b) for _, _, b, lrn in configs])
    rows = [(p, a, b, *_counters(run, i)) for i, (p, a, b, _) in enumerate(configs)]
    rnd = bandit.replay_ctr(bandit.random_choose(log, SEED), 0).first()
    rows.insert(0, ("random", None, None, rnd["lines"], rnd["evaluations"], rnd["clicks"], rnd["ctr"]))
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


SWEEP_SCHEMA = T.StructType([T.StructField("policy", T.StringType()), T.StructField("alpha", T.DoubleType()),
                             T.StructField("batch_size", T.LongType())] + COUNTER_SCHEMA.fields)


def _sweep_configs(cat) -> list[tuple]:
    """(policy, alpha, batch_size, learner) of every learning configuration of the sweep."""
    configs = [("ucb1", None, b, UCB1Learner(cat)) for b in SWEEP_UCB1_BATCHES]
    configs += [("linucb", a, BATCH_SIZE, LinUCBLearner(cat, a)) for a in SWEEP_LINUCB_ALPHAS]
    return configs


def segment_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy sweep with a learner for each visitor segment: counters per configuration and segment, and their sums.

    It shows for which visitors a policy pays, and what is lost when each segment learns only from itself.  The log is
    the one with many visits per article.  A null segment marks a configuration's sum.
    """
    log = _segments(replay_log(spark, data_dir, "dense_clicks"))
    cat = catalogue(spark, data_dir)
    segments = [r["segment"] for r in log.select("segment").distinct().orderBy("segment").collect()]
    configs = [(s, *c) for s in segments for c in _sweep_configs(cat)]
    run = replay_batched(spark, log, cat, [(lrn, b) for *_, b, lrn in configs], segments=segments and [s for s, *_ in configs])
    columns = "policy STRING, alpha DOUBLE, batch_size BIGINT, segment INT, lines BIGINT, evaluations BIGINT, clicks BIGINT"
    learned = spark.createDataFrame([(p, a, b, s, *_counters(run, i)[:3]) for i, (s, p, a, b, _) in enumerate(configs)], columns)
    picks = bandit.random_choose(log, SEED)
    rnd = picks.groupBy("segment").agg(F.count(F.lit(1)).alias("lines"), F.count_if("matched").alias("evaluations"),
                                       F.count_if(F.col("matched") & F.col("clicked")).alias("clicks"))
    each = learned.unionByName(rnd.withColumn("policy", F.lit("random")), allowMissingColumns=True)
    total = each.groupBy("policy", "alpha", "batch_size").agg(*[F.sum(c).alias(c) for c in ("lines", "evaluations", "clicks")])
    return (each.unionByName(total, allowMissingColumns=True)
            .withColumn("ctr", bandit.ctr(F.col("clicks"), F.col("evaluations"))))


CURVE_BLOCK = 5000             # events between points of the learning curves


def curve_points(step_counts, step: int, every: int) -> list[tuple[int, int, int]]:
    """Cumulative (lines, evaluations, clicks) at each step end that is a multiple of ``every``
    events, and at the last step."""
    cum = np.cumsum(np.asarray(step_counts, dtype=np.int64).reshape(-1, 3), axis=0)
    last = len(cum) - 1
    return [tuple(int(x) for x in cum[j]) for j in range(len(cum)) if ((j + 1) * step) % every == 0 or j == last]


def policy_regret_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curves of the policy sweep: cumulative replay counters every 5000 events.

    The final CTR of a sweep hides how fast a policy learns; this job keeps,
    for every configuration of ``policy_sweep``, the counters after each 5000
    events and after the last event, whose row equals the sweep's.  The
    learners report their counts per refresh step;
    the random baseline's curve is an aggregation of its picks per block with
    running totals.
    """
    log = replay_log(spark, data_dir)
    cat = catalogue(spark, data_dir)
    configs = _sweep_configs(cat)
    run = replay_batched(spark, log, cat, [(lrn, b) for _, _, b, lrn in configs])
    if any(CURVE_BLOCK % step for step in run.steps):
        raise ValueError(f"curve spacing {CURVE_BLOCK} is not a multiple of the refresh steps {run.steps}")
    rows = [(p, a, b, n, e, c, c / e if e else None)
            for i, (p, a, b, _) in enumerate(configs)
            for n, e, c in curve_points(run.step_counts[i], run.steps[i], CURVE_BLOCK)]
    learned = spark.createDataFrame(rows, SWEEP_SCHEMA)
    rnd = bandit.cumulative_counters(bandit.random_choose(log, SEED), CURVE_BLOCK).select(
        F.lit("random").alias("policy"), F.lit(None).cast("double").alias("alpha"),
        F.lit(None).cast("bigint").alias("batch_size"), "lines", "evaluations", "clicks", "ctr")
    return rnd.unionByName(learned)


# Confidence levels delta of the exploration-weight derivation; 0.05 is the project's starting point.
SWEEP_DELTAS = (0.01, 0.05, 0.1, 0.2, 0.5)


def alpha_from_delta(delta: float) -> float:
    """LinUCB exploration weight for confidence 1 - delta: 1 + sqrt(ln(2 / delta) / 2)."""
    if not 0.0 < delta < 1.0:
        raise ValueError(f"delta must lie in (0, 1), got {delta}")
    return 1.0 + math.sqrt(math.log(2.0 / delta) / 2.0)


def linucb_alpha_from_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay CTR of disjoint LinUCB with the exploration weight derived from each delta of a grid.

    The project derived its starting alpha (about 2.358) from delta = 0.05 before tuning it by
    hand to 0.835; this job shows how the replay CTR moves along the derivation.  Every learner
    is refreshed every 5000 events, and all of them go through the log side by side.
    """
    log = replay_log(spark, data_dir)
    cat = catalogue(spark, data_dir)
    alphas = [alpha_from_delta(d) for d in SWEEP_DELTAS]
    run = replay_batched(spark, log, cat, [(LinUCBLearner(cat, a), BATCH_SIZE) for a in alphas])
    rows = [(d, a, BATCH_SIZE, *_counters(run, i)) for i, (d, a) in enumerate(zip(SWEEP_DELTAS, alphas))]
    schema = T.StructType([T.StructField("delta", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
                           T.StructField("batch_size", T.LongType())] + COUNTER_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


# ---- oracle SQL (DuckDB dialect) over the stored tables: what the jobs above must return ----

# The log and the catalogue as common table expressions.
LOG_CTES = """
WITH dedup AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_file, line_no) AS _r FROM click_events) WHERE _r = 1
), log AS (
  SELECT row_number() OVER (ORDER BY log_file, line_no)::BIGINT AS seq, log_file, line_no, ts,
         user_features AS features, shown_article AS action, clicked, candidates
  FROM dedup
  WHERE ts IS NOT NULL AND shown_article IS NOT NULL AND candidates IS NOT NULL AND user_features IS NOT NULL
    AND len(user_features) = 6
    AND len(list_filter(user_features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), catalogue AS (
  SELECT article_id, list_concat([1.0::DOUBLE], f[2:6]) AS features FROM (
    SELECT article_id, arg_max(features, line_no) AS f FROM articles
    WHERE features IS NOT NULL AND len(features) >= 6 GROUP BY article_id)
), exploded AS (
  SELECT seq, pos::INT AS pos, candidates[pos] AS article_id
  FROM log, LATERAL (SELECT unnest(range(1, len(candidates) + 1)) AS pos)
)
"""

CLICK_LOG_NORMALIZE_SQL = LOG_CTES + "SELECT * FROM log"

ARTICLE_SCAN_SQL = LOG_CTES + "SELECT * FROM catalogue"

UNKNOWN_CANDIDATES_SQL = LOG_CTES + """
SELECT seq, pos, article_id FROM exploded e
WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.article_id = e.article_id)
"""

_ARM_STATS = """
, shown AS (SELECT action AS article_id, count(*) AS n, count(*) FILTER (WHERE clicked) AS clicks FROM {log} GROUP BY action)
, stats AS (
  SELECT coalesce(c.article_id, s.article_id) AS article_id, coalesce(s.n, 0)::BIGINT AS n,
         coalesce(s.clicks, 0)::BIGINT AS clicks,
         CASE WHEN coalesce(s.n, 0) > 0 THEN s.clicks::DOUBLE / s.n ELSE 0.0 END AS mean,
         c.article_id IS NOT NULL AS listed
  FROM catalogue c FULL OUTER JOIN shown s ON c.article_id = s.article_id)
, scores AS (
  SELECT article_id, n, clicks, mean,
         CASE WHEN n > 0 THEN mean + sqrt(2 * ln(sum(n) OVER ()) / n) ELSE 'inf'::DOUBLE END AS score
  FROM stats WHERE listed)
"""

ARM_STATS_SQL = LOG_CTES + _ARM_STATS.format(log="log") + "SELECT article_id, n, clicks, mean FROM stats"

UCB1_SCORES_SQL = LOG_CTES + _ARM_STATS.format(log="log") + "SELECT * FROM scores"

CANDIDATE_SCORES_SQL = LOG_CTES + _ARM_STATS.format(log="log") + """
SELECT e.seq, e.pos, e.article_id, s.score FROM exploded e JOIN scores s ON e.article_id = s.article_id
"""

LOG_SKIP_SQL = LOG_CTES + """
SELECT seq - 1000 AS seq, log_file, line_no, ts, features, action, clicked, candidates FROM log WHERE seq > 1000
"""

_RANDOM = """
, decisions AS (
  SELECT *, coalesce(chosen = action, false) AS matched FROM (
    SELECT *, CASE WHEN len(candidates) > 0 THEN
              candidates[1 + (('0x' || substr(md5('42:' || seq), 1, 8))::BIGINT % len(candidates))] END AS chosen
    FROM log))
"""

RANDOM_CHOOSE_SQL = LOG_CTES + _RANDOM + "SELECT seq, chosen, matched FROM decisions"

ILLEGAL_CHOICES_SQL = LOG_CTES + _RANDOM + """
SELECT seq, chosen, candidates FROM decisions
WHERE chosen IS NULL OR NOT coalesce(list_contains(candidates, chosen), false)
"""

REPLAY_BIAS_CHECK_SQL = LOG_CTES + """
, usable AS (SELECT * FROM log WHERE list_contains(candidates, action))
, offers AS (
  SELECT seq, article_id, any_value(action) = article_id AS shown, count(*)::DOUBLE / any_value(len(candidates)) AS p
  FROM (SELECT seq, action, candidates, unnest(candidates) AS article_id FROM usable)
  WHERE article_id IS NOT NULL GROUP BY seq, article_id)
SELECT article_id, count(*)::BIGINT AS offered, count(*) FILTER (WHERE shown)::BIGINT AS shown, sum(p) AS expected,
       count(*) FILTER (WHERE shown) / sum(p) AS ratio,
       CASE WHEN sum(p * (1 - p)) > 0 THEN round((count(*) FILTER (WHERE shown) - sum(p)) / sqrt(sum(p * (1 - p))), 6) END AS z
FROM offers GROUP BY article_id
"""

REPLAY_MATCHES_SQL = LOG_CTES + _RANDOM + """
SELECT seq, log_file, line_no, ts, features, action, clicked, candidates FROM decisions WHERE chosen = action
"""


def _counters_sql(decisions: str, where: str = "true") -> str:
    return f"""
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE matched)::BIGINT AS evaluations,
       count(*) FILTER (WHERE matched AND clicked)::BIGINT AS clicks,
       CASE WHEN count(*) FILTER (WHERE matched) > 0
            THEN (count(*) FILTER (WHERE matched AND clicked))::DOUBLE / count(*) FILTER (WHERE matched) END AS ctr
FROM {decisions} WHERE {where}"""


RANDOM_REPLAY_CTR_SQL = LOG_CTES + _RANDOM + _counters_sql("decisions", "seq > 100")


def _last_eligible_ctes(log: str, prefix: str) -> str:
    """CTEs computing the shipped program's picks over the table ``log``; result ``{prefix}_decisions``."""
    return f"""
, {prefix}_known AS (
  SELECT l.*, coalesce(k.known, []::INT[]) AS known FROM {log} l LEFT JOIN (
    SELECT seq, list(cand ORDER BY pos) AS known FROM (
      SELECT seq, pos, candidates[pos] AS cand FROM {log}, LATERAL (SELECT unnest(range(1, len(candidates) + 1)) AS pos))
    WHERE cand IN (SELECT article_id FROM catalogue) GROUP BY seq) k ON l.seq = k.seq)
, {prefix}_first AS (SELECT min(seq) AS e0, arg_min(action, seq) AS a0 FROM {prefix}_known WHERE known[-1] = action)
, {prefix}_decisions AS (
  SELECT *, coalesce(chosen = action, false) AS matched FROM (
    SELECT k.*, CASE WHEN f.e0 IS NULL OR k.seq <= f.e0 THEN k.known[-1]
                     ELSE list_filter(k.known, lambda c: c != f.a0)[-1] END AS chosen
    FROM {prefix}_known k, {prefix}_first f))
"""


REPLAY_LAST_ELIGIBLE_SQL = LOG_CTES + _last_eligible_ctes("log", "r2") + "SELECT seq, chosen, matched FROM r2_decisions"


def _curve_sql(decisions: str) -> str:
    return f"""
SELECT ((block + 1) * 100)::BIGINT AS lines, evaluations, clicks,
       CASE WHEN evaluations > 0 THEN clicks::DOUBLE / evaluations END AS ctr FROM (
  SELECT block, n, sum(e) OVER (ORDER BY block)::BIGINT AS evaluations, sum(c) OVER (ORDER BY block)::BIGINT AS clicks
  FROM (SELECT (seq - 1) // 100 AS block, count(*) AS n, count(*) FILTER (WHERE matched) AS e,
               count(*) FILTER (WHERE matched AND clicked) AS c FROM {decisions} GROUP BY 1))
WHERE n = 100"""


CTR_CURVE_SQL = LOG_CTES + _last_eligible_ctes("log", "r2") + _curve_sql("r2_decisions")

ARM_HISTORY_SQL = LOG_CTES + _last_eligible_ctes("log", "r2") + """
SELECT seq, article_id, n, mean, CASE WHEN i > 0 THEN mean + sqrt(2 * ln(i) / n) END AS ucb FROM (
  SELECT seq, action AS article_id, (row_number() OVER (ORDER BY seq) - 1) AS i,
         row_number() OVER (PARTITION BY action ORDER BY seq)::BIGINT AS n,
         (sum(clicked::INT) OVER (PARTITION BY action ORDER BY seq))::DOUBLE
           / row_number() OVER (PARTITION BY action ORDER BY seq) AS mean
  FROM r2_decisions WHERE matched)
"""

SHIPPED_REPLAY_SKIPS_SQL = (LOG_CTES + _last_eligible_ctes("log", "full")
                            + ", skipped AS (SELECT * REPLACE (seq - 1000 AS seq) FROM log WHERE seq > 1000)"
                            + _last_eligible_ctes("skipped", "part")
                            + "SELECT 'burn_in' AS mode, * FROM (" + _counters_sql("full_decisions", "seq > 1000") + ")"
                            + " UNION ALL SELECT 'log_skip' AS mode, * FROM (" + _counters_sql("part_decisions") + ")")

UCB1_FROZEN_REPLAY_SQL = LOG_CTES + """
, train AS (SELECT * FROM log WHERE log_file LIKE '%/2026-06-01/%')
, test AS (SELECT * FROM log WHERE log_file NOT LIKE '%/2026-06-01/%')
""" + _ARM_STATS.format(log="train") + """
, ranked AS (
  SELECT e.seq, e.article_id, row_number() OVER (PARTITION BY e.seq ORDER BY round(s.score, 9) DESC, e.pos) AS r
  FROM exploded e JOIN scores s ON e.article_id = s.article_id)
SELECT t.seq, r.article_id AS chosen, coalesce(r.article_id = t.action, false) AS matched
FROM test t LEFT JOIN (SELECT * FROM ranked WHERE r = 1) r ON t.seq = r.seq
"""

# Raw log lines: tokens, validity and the numbered events.
INGEST_CTES = r"""
WITH trimmed AS (
  SELECT log_file, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM log_lines
), tok AS (
  SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '\s+') END AS t FROM trimmed
), checked AS (
  SELECT *, coalesce(len(t) >= 9
    AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
    AND len(list_filter(t[2:7], lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                      AND TRY_CAST(x AS DOUBLE) IS NOT NULL, false))) = 0
    AND regexp_full_match(t[8], '[+-]?[0-9]+') AND TRY_CAST(t[8] AS INTEGER) IS NOT NULL
    AND len(list_filter(t[10:], lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+')
                                                      AND TRY_CAST(x AS INTEGER) IS NOT NULL, false))) = 0, false) AS ok
  FROM tok
), events AS (
  SELECT row_number() OVER (ORDER BY log_file, line_no)::BIGINT AS seq, log_file, line_no,
         CAST(t[1] AS BIGINT) AS ts, list_transform(t[2:7], lambda x: CAST(x AS DOUBLE)) AS features,
         CAST(t[8] AS INTEGER) AS action, t[9] != '0' AS clicked,
         list_transform(t[10:], lambda x: CAST(x AS INTEGER)) AS candidates
  FROM checked WHERE ok
)
"""

CLICK_LOG_INGEST_SQL = INGEST_CTES + "SELECT * FROM events"

CLICK_LOG_REJECTS_SQL = INGEST_CTES + "SELECT log_file, line_no, line FROM checked WHERE NOT ok"

SHIPPED_REPLAY_JOB_SQL = (INGEST_CTES.replace("\n)\n", "\n)\n", 1)
                          + LOG_CTES.replace("WITH dedup", ", dedup", 1)
                          + _last_eligible_ctes("events", "r2")
                          + "SELECT *, false AS final FROM (" + _curve_sql("r2_decisions") + ")"
                          + " UNION ALL SELECT *, true AS final FROM (" + _counters_sql("r2_decisions") + ")")

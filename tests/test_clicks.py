
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import TRACED_LOG, articles_df, lines_df, log_from_lines
from oracle import assert_matches_sql
from quarry.operators import bandit
from quarry.operators.learners import LinUCBLearner, UCB1Learner
from quarry.operators.replay import batched_picks, load_catalogue, replay_batched, replay_by_segment
from quarry.plans import clicks as plans
from quarry.plans.common import with_known
from quarry.session import scratch_path
from quarry.sources.click_log import export_log, ingest_log_lines, parse_log_lines, scan_articles
from quarry.sources.tables import read_table


@pytest.fixture(scope="module")
def traced(spark):
    log, rejects = log_from_lines(spark, TRACED_LOG)
    return log.cache(), load_catalogue(scan_articles(articles_df(spark, [1, 2, 3])))


def _shipped(spark, log, cat):
    return bandit.last_eligible(with_known(spark, log, cat))


def test_traced_shipped_picks(spark, traced):
    log, cat = traced
    d = _shipped(spark, log, cat)
    assert [r.chosen for r in d.orderBy("seq").collect()] == [3, 3, 2, 2, 2, 1, 2, 1]
    r = bandit.replay_ctr(d, 0).first()
    assert (r.lines, r.evaluations, r.clicks, r.ctr) == (8, 5, 2, 0.4)
    r = bandit.replay_ctr(d, 2).first()
    assert (r.lines, r.evaluations, r.clicks, r.ctr) == (6, 4, 2, 0.5)
    skipped = _shipped(spark, bandit.log_skip(log, 2), cat)
    assert [r.chosen for r in skipped.orderBy("seq").collect()] == [3, 3, 2, 1, 2, 1]
    r = bandit.replay_ctr(skipped, 0).first()
    assert (r.lines, r.evaluations, r.clicks, r.ctr) == (6, 4, 3, 0.75)
    curve = [tuple(x) for x in bandit.ctr_curve(d, 3).orderBy("lines").collect()]
    assert curve == [(3, 2, 0, 0.0), (6, 4, 1, 0.25)]


def test_traced_arm_stats(spark, traced):
    log, _ = traced
    got = {(r.article_id, r.n, r.clicks) for r in bandit.arm_stats(log, articles_df(spark, [1, 2, 3])).collect()}
    assert got == {(1, 3, 2), (2, 2, 1), (3, 3, 2)}


def test_traced_corrected_ucb1(spark, traced):
    log, cat = traced
    run = replay_batched(spark, log, cat, [(UCB1Learner(cat), 1)], keep_models=True)
    assert (run.lines[0], run.evaluations[0], run.clicks[0]) == (8, 5, 3)
    picks = batched_picks(spark, log, cat, run.block_models[0], 1)
    assert [r.chosen for r in picks.orderBy("seq").collect()] == [1, 2, 2, 3, 1, 1, 3, 3]
    seg = replay_by_segment(spark, log.withColumn("segment", F.lit(1)), cat, UCB1Learner)
    final = seg.where("final").first()
    assert (final.lines, final.evaluations, final.clicks) == (8, 5, 3)


def test_parser_edge_lines(spark):
    # Made-up raw lines covering the malformed shapes a log can hold.
    lines = [
        "100 1 0.2 0.2 0.2 0.2 0.2 1 0.0 1 2 3\r",   # CR end, 0.0 is a click
        "  101\t1 0.2  0.2 0.2 0.2 0.2 2 0   ",       # leading blanks, tabs, no candidates
        "102 1 0.2 0.2",                            # truncated
        "103 NULL 0.2 0.2 0.2 0.2 0.2 1 0 1 2",      # non-numeric feature
        "104 1 0,25 0.2 0.2 0.2 0.2 1 0 1 2",        # decimal comma
        "",                                          # empty
        "105 1 0.2 0.2 0.2 0.2 0.2 a1 0 1 2",        # bad action
        "106 1 0.2 0.2 0.2 0.2 0.2 1 0 1 x",         # bad candidate
        "107 1 0.2 0.2 0.2 0.2 0.2 9 1 1 2 99",      # action outside the candidates, unknown candidate
        "108 1 0.2 0.2 0.2 0.2 0.2 1 0 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25",
        "99999999999999999999 1 0.2 0.2 0.2 0.2 0.2 1 0 1",   # ts beyond 64 bits
        "109 1 1e-3 -2.5E+2 +0.2 0.2 0.2 2147483648 0 1",      # action beyond 32 bits
    ]
    log, rejects = ingest_log_lines(lines_df(spark, lines))
    rows = log.orderBy("seq").collect()
    assert [r.line_no for r in rows] == [1, 2, 9, 10]
    assert [r.seq for r in rows] == [1, 2, 3, 4]
    assert rows[0].clicked and rows[0].candidates == [1, 2, 3]
    assert rows[1].candidates == [] and not rows[1].clicked
    assert rows[2].clicked and rows[2].action == 9
    assert len(rows[3].candidates) == 25
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4, 5, 6, 7, 8, 11, 12]
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_ingest_and_rejects_cover_every_line(spark, odd):
    lines = read_table(spark, odd, "log_lines")
    events, rejects = parse_log_lines(lines)
    a = {(r.log_file, r.line_no) for r in events.select("log_file", "line_no").collect()}
    b = {(r.log_file, r.line_no) for r in rejects.select("log_file", "line_no").collect()}
    assert not a & b
    assert a | b == {(r.log_file, r.line_no) for r in lines.collect()}


def test_export_round_trip(spark, odd):
    log = plans.replay_log(spark, odd)
    out = scratch_path(spark, "export-test")
    lines = export_log(log, out)
    assert lines.where(F.col("line") != F.trim("line")).count() == 0
    written = spark.read.text(out).select(F.lit("x").alias("log_file"), F.lit(1).cast("bigint").alias("line_no"),
                                          F.col("value").alias("line"))
    back, rej = parse_log_lines(written)
    assert rej.count() == 0
    cols = ["ts", "features", "action", "clicked", "candidates"]
    want = sorted(map(repr, log.select(*cols).collect()))
    assert sorted(map(repr, back.select(*cols).collect())) == want
    with pytest.raises(Exception):
        export_log(log, out)


def test_partitioning_does_not_change_seq(spark, odd):
    raw = read_table(spark, odd, "click_events")
    from quarry.sources.click_log import normalize_click_events
    a = normalize_click_events(raw).select("seq", "log_file", "line_no").collect()
    b = normalize_click_events(raw.repartition(7)).select("seq", "log_file", "line_no").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.seq for r in a) == list(range(1, len(a) + 1))


ORACLES = [
    "click_log_normalize", "article_scan", "unknown_candidates", "arm_stats", "ucb1_scores", "candidate_scores",
    "log_skip", "replay_bias_check", "random_choose", "illegal_choices", "replay_matches", "random_replay_ctr", "replay_last_eligible",
    "ctr_curve", "arm_history", "shipped_replay_skips", "ucb1_frozen_replay", "click_log_ingest", "shipped_replay_job",
]


@pytest.mark.parametrize("name", ORACLES)
def test_click_oracles(spark, sf001, name):
    assert_matches_sql(getattr(plans, name)(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["click_log_normalize", "arm_stats", "replay_last_eligible", "random_choose",
                                  "illegal_choices", "ctr_curve", "arm_history", "click_log_ingest"])
def test_click_oracles_odd(spark, odd, name):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, getattr(plans, name.upper() + "_SQL"))


def test_click_log_rejects_oracle(spark, sf001):
    assert_matches_sql(plans.click_log_rejects(spark, sf001), sf001, plans.CLICK_LOG_REJECTS_SQL,
                       ["log_file", "line_no", "line"])


def test_counter_laws(spark, sf001):
    for name in ["random_replay_ctr", "linucb_batched_replay", "linucb_hybrid_batched_replay"]:
        r = getattr(plans, name)(spark, sf001).first()
        assert r.clicks <= r.evaluations <= r.lines
    sweep = {(r.policy, r.alpha, r.batch_size): r for r in plans.policy_sweep(spark, sf001).collect()}
    assert len(sweep) == 8
    r = bandit.replay_ctr(bandit.random_choose(plans.replay_log(spark, sf001), 42), 0).first()
    assert (sweep[("random", None, None)].evaluations, sweep[("random", None, None)].clicks) == (r.evaluations, r.clicks)
    one = plans.linucb_batched_replay(spark, sf001).first()
    s = sweep[("linucb", 0.835, 5000)]
    assert (s.lines, s.evaluations, s.clicks) == (one.lines, one.evaluations, one.clicks)


def test_random_picks_are_candidates(spark, sf001):
    d = bandit.random_choose(plans.replay_log(spark, sf001), 42)
    bad = d.where(F.col("chosen").isNotNull() & ~F.array_contains("candidates", F.col("chosen")))
    assert bad.count() == 0
    assert d.where(F.col("chosen").isNull()).count() == d.where(F.size("candidates") == 0).count()


def test_no_leakage_of_rewards(spark, sf001):
    """Changing the reward of unmatched events never changes a frozen or batched pick."""
    log = plans.replay_log(spark, sf001)
    cat = plans.catalogue(spark, sf001)
    run = replay_batched(spark, log, cat, [(UCB1Learner(cat), 5000)], keep_models=True)
    picks = batched_picks(spark, log, cat, run.block_models[0], 5000).select("seq", "matched")
    flipped = (log.join(picks, "seq").withColumn("clicked", F.when(F.col("matched"), F.col("clicked"))
                                                    .otherwise(~F.col("clicked"))).drop("matched"))
    run2 = replay_batched(spark, flipped, cat, [(UCB1Learner(cat), 5000)], keep_models=True)
    assert (run.evaluations, run.clicks) == (run2.evaluations, run2.clicks)


def test_log_files_round_trip_through_ingest(spark, sf001):
    from quarry.sources.text_files import read_article_file, read_log_files
    log = plans.replay_log(spark, sf001)
    out = scratch_path(spark, "export-ingest-test")
    export_log(log, out)
    back, rejects = ingest_log_lines(read_log_files(spark, out))
    assert rejects.count() == 0
    cols = ["seq", "ts", "features", "action", "clicked", "candidates"]
    assert sorted(map(repr, back.select(*cols).collect())) == sorted(map(repr, log.select(*cols).collect()))
    # a catalogue file in the original layout: id, a tab and a space, six numbers, trailing space
    art = scratch_path(spark, "articles-file-test")
    rows = ["700001\t 1 0.3 0.2 0.1 0.2 0.2 ", "700002\t 1 0.1 0.1 0.1 0.1 0.6 ", "700001\t 0.5 0.9 0.0 0.0 0.1 0.0 ",
            "700003\t 1 0.2 x 0.1 0.1 0.6 "]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(art)
    cat = {r.article_id: r.features for r in scan_articles(read_article_file(spark, art)).collect()}
    assert cat == {700001: [1.0, 0.9, 0.0, 0.0, 0.1, 0.0], 700002: [1.0, 0.1, 0.1, 0.1, 0.1, 0.6]}


def test_alpha_from_delta():
    assert plans.alpha_from_delta(0.05) == pytest.approx(2.358, abs=1e-3)
    alphas = [plans.alpha_from_delta(d) for d in plans.SWEEP_DELTAS]
    assert alphas == sorted(alphas, reverse=True)
    with pytest.raises(ValueError):
        plans.alpha_from_delta(0.0)


def test_alpha_from_delta_sweep_equals_single_runs(spark, sf001):
    rows = plans.linucb_alpha_from_delta(spark, sf001).orderBy("delta").collect()
    assert [r.delta for r in rows] == sorted(plans.SWEEP_DELTAS)
    log = plans.replay_log(spark, sf001)
    cat = plans.catalogue(spark, sf001)
    n = log.count()
    for r in rows:
        assert r.lines == n and r.clicks <= r.evaluations <= r.lines
        assert r.alpha == pytest.approx(plans.alpha_from_delta(r.delta))
    r = rows[1]
    one = replay_batched(spark, log, cat, [(LinUCBLearner(cat, r.alpha), 5000)])
    assert (one.lines[0], one.evaluations[0], one.clicks[0]) == (r.lines, r.evaluations, r.clicks)


def test_alpha_from_delta_on_odd_rows(spark, odd):
    rows = plans.linucb_alpha_from_delta(spark, odd).collect()
    assert len(rows) == len(plans.SWEEP_DELTAS)
    assert all(r.clicks <= r.evaluations <= r.lines for r in rows)


def test_policy_regret_curve_laws(spark, sf001):
    curve = plans.policy_regret_curve(spark, sf001).collect()
    sweep = {(r.policy, r.alpha, r.batch_size): r for r in plans.policy_sweep(spark, sf001).collect()}
    n = plans.replay_log(spark, sf001).count()
    by_config = {}
    for r in curve:
        by_config.setdefault((r.policy, r.alpha, r.batch_size), []).append(r)
    assert set(by_config) == set(sweep)
    for key, rows in by_config.items():
        rows.sort(key=lambda r: r.lines)
        assert [r.lines for r in rows[:-1]] == [5000 * (k + 1) for k in range(len(rows) - 1)]
        last = rows[-1]
        s = sweep[key]
        assert (last.lines, last.evaluations, last.clicks) == (s.lines, s.evaluations, s.clicks) and last.lines == n
        for a, b in zip(rows, rows[1:]):
            assert a.evaluations <= b.evaluations and a.clicks <= b.clicks


def test_cumulative_counters_against_brute_force(spark):
    rows = [(i, i % 3 == 0, i % 6 == 0) for i in range(1, 24)] + [(24, True, True)]
    d = spark.createDataFrame(rows, "seq LONG, matched BOOLEAN, clicked BOOLEAN")
    got = [tuple(r) for r in bandit.cumulative_counters(d, 5).orderBy("lines").collect()]
    want = []
    for end in [5, 10, 15, 20, 24]:
        upto = [r for r in rows if r[0] <= end]
        e = sum(1 for r in upto if r[1])
        c = sum(1 for r in upto if r[1] and r[2])
        want.append((end, e, c, c / e if e else None))
    assert got == want
    empty = spark.createDataFrame([], "seq LONG, matched BOOLEAN, clicked BOOLEAN")
    assert bandit.cumulative_counters(empty, 5).count() == 0


def test_curve_points():
    counts = [(1000, 10, 1)] * 7 + [(300, 2, 1)]
    pts = plans.curve_points(counts, 1000, 5000)
    assert pts == [(5000, 50, 5), (7300, 72, 8)]
    assert plans.curve_points([], 1000, 5000) == []


def test_policy_regret_curve_on_odd_rows(spark, odd):
    rows = plans.policy_regret_curve(spark, odd).collect()
    n = plans.replay_log(spark, odd).count()
    finals = {}
    for r in rows:
        key = (r.policy, r.alpha, r.batch_size)
        finals[key] = max(finals.get(key, 0), r.lines)
    assert len(finals) == 8 and set(finals.values()) == {n}


@pytest.mark.parametrize("last,valid", [("7", True), ("x", False)])
def test_very_long_candidate_list(spark, last, valid):
    line = "100 1 0.2 0.2 0.2 0.2 0.2 1 1 " + "123456 " * 100_000 + last
    log, rejects = log_from_lines(spark, [line])
    assert (log.count(), rejects.count()) == ((1, 0) if valid else (0, 1))


def test_overall_row_without_events(spark):
    """All events of a log may fall into the skipped prefix."""
    none = spark.createDataFrame([], "segment int, lines long, evaluations long, clicks long, final boolean")
    assert [tuple(r) for r in plans.segment_result(none, True).collect()] == [(None, 0, 0, 0, None)]


def test_condition_of_log_files(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    v = "1 0.2 0.2 0.2 0.2 0.2"
    # Made-up log lines: one candidate, so the random pick is known.
    (logs / "a.log").write_text(f"100 {v} 1 1 1\n100 {v} 1 0 2\nnot a line\n101 {v} 9 0 9\n")
    (logs / "b.log").write_text("broken\n")
    (logs / "c.log").write_text("\n")
    (tmp_path / "articles.txt").write_text(f"1\t {v} \n2\t {v} \n")
    found = plans.describe_log_files(spark, str(logs), str(tmp_path / "articles.txt"), scratch_path(spark, "log-files-test"))
    rows = {r.log_file.split("/")[-1]: tuple(r)[1:] for r in found.collect()}
    assert rows == {"a.log": (4, 3, 1, 1, 2, 1, 0.5), "b.log": (1, 0, 0, 0, 0, 0, None), "c.log": (1, 0, 0, 0, 0, 0, None)}


def test_exposure_counts_repeated_candidates(spark):
    log = spark.createDataFrame([(1, [1, 1, 2]), (2, [1, 2]), (3, [3]), (9, [1, 2])], "action int, candidates array<int>")
    rows = {r.article_id: tuple(r)[1:] for r in bandit.exposure(log).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1][:2] == (2, 1) and rows[1][2] == pytest.approx(2 / 3 + 1 / 2)
    assert rows[2][:2] == (2, 1) and rows[2][2] == pytest.approx(1 / 3 + 1 / 2)
    assert rows[3] == (1, 1, 1.0, 1.0, None)


def _scores_by_hand(cat, seen, alpha, x):
    """LinUCB scores from the plain formula; ``seen`` maps an article to its (features, clicked) rows."""
    out = {}
    for a in cat.ids:
        A, b = np.eye(6), np.zeros(6)
        for f, clicked in seen.get(int(a), []):
            A += np.outer(f, f)
            b += clicked * np.asarray(f)
        inverse = np.linalg.inv(A)
        out[int(a)] = x @ inverse @ b + alpha * np.sqrt(x @ inverse @ x)
    return out


def test_linucb_picks_against_the_formula(spark, sf001):
    cat = plans.catalogue(spark, sf001)
    rows = plans.replay_log(spark, sf001).orderBy("seq").collect()
    seen = {}
    for r in rows:
        if plans.FIRST_DAY in r.log_file:
            seen.setdefault(r.action, []).append((r.features, r.clicked))
    picks = {r.seq: r for r in plans.linucb_choose(spark, sf001).collect()}
    later = [r for r in rows if plans.FIRST_DAY not in r.log_file]
    assert len(picks) == len(later)
    for r in later[::97]:
        scores = _scores_by_hand(cat, seen, plans.ALPHA, np.asarray(r.features))
        known = [c for c in r.candidates if c in scores]
        want = max(known, key=lambda c: round(scores[c], 9)) if known else None
        assert picks[r.seq].chosen == want and picks[r.seq].matched == (want == r.action)


def test_weighted_click_rates_against_the_formula(spark, sf001):
    from quarry.plans import policies
    rows = {r.seq: r for r in plans.replay_log(spark, sf001).collect()}
    ratio = {r.article_id: r.ratio for r in plans.replay_bias_check(spark, sf001).collect()}
    weight = {}
    for seq, r in rows.items():
        if r.action in r.candidates and "/2026-06-01/" not in r.log_file:
            weight[seq] = sum(ratio[a] for a in r.candidates) / (ratio[r.action] * r.candidates.count(r.action))
    picks = {"random": plans.random_choose, "shipped": plans.replay_last_eligible, "ucb1": plans.ucb1_frozen_replay, "linucb": plans.linucb_choose}
    got = {r.policy: r for r in policies.weighted_policy_comparison(spark, sf001).collect()}
    assert set(got) == set(picks)
    for policy, job in picks.items():
        hits = [(weight[r.seq], int(rows[r.seq].clicked)) for r in job(spark, sf001).where("matched").collect() if r.seq in weight]
        total, clicks = sum(w for w, _ in hits), sum(c for _, c in hits)
        v = sum(w * c for w, c in hits) / total
        error = math.sqrt(sum((w * (c - v)) ** 2 for w, c in hits)) / total
        r = got[policy]
        assert (r.lines, r.evaluations, r.clicks, r.ctr) == (len(weight), len(hits), clicks, clicks / len(hits))
        assert [r.weighted_ctr, r.std_error, r.weight_check] == pytest.approx([v, error, total / len(weight)], rel=1e-9)

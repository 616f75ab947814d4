"""Replays checked against plain-Python models of the same policies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.learners import HybridLearner, LinUCBLearner, UCB1Learner
from quarry.operators.linucb import fit_hybrid
from quarry.operators.replay import batched_picks, replay_batched
from quarry.plans import clicks as plans


@pytest.fixture(scope="module")
def events(spark, sf001):
    log = plans.replay_log(spark, sf001)
    rows = log.orderBy("seq").select("seq", "log_file", "features", "action", "clicked", "candidates").collect()
    cat = plans.catalogue(spark, sf001)
    return rows, cat


def _best(cands, score, known):
    best, pick = None, None
    for c in cands:
        if c not in known:
            continue
        s = score(c)
        r = s if math.isinf(s) else round(s, 9)
        if best is None or r > best:
            best, pick = r, c
    return pick


def _ucb1_score(n, c, t):
    def f(a):
        if n.get(a, 0) == 0:
            return math.inf
        return c[a] / n[a] + math.sqrt(2 * math.log(t) / n[a])
    return f


def test_ucb1_batched_matches_loop(spark, sf001, events):
    rows, cat = events
    known = set(int(a) for a in cat.ids)
    B = 5000
    n, c, t = {}, {}, 0
    pend = []
    want = []
    for i, r in enumerate(rows):
        if i % B == 0:
            for a, clk in pend:
                n[a] = n.get(a, 0) + 1
                c[a] = c.get(a, 0) + clk
                t += 1
            pend = []
        pick = _best(r.candidates, _ucb1_score(n, c, t), known)
        want.append(pick)
        if pick is not None and pick == r.action:
            pend.append((pick, int(r.clicked)))
    got = {x.seq: x.chosen for x in plans.ucb1_batched_replay(spark, sf001).collect()}
    assert [got[r.seq] for r in rows] == want


def test_ucb1_segment_matches_loop(spark, sf001, events):
    rows, cat = events
    known = set(int(a) for a in cat.ids)
    seg_state = {}
    for r in rows:
        f = r.features
        seg = 1 + max(range(5), key=lambda k: (f[1 + k], -k))
        st = seg_state.setdefault(seg, {"n": {}, "c": {}, "t": 0, "lines": 0, "ev": 0, "cl": 0})
        st["lines"] += 1
        pick = _best(r.candidates, _ucb1_score(st["n"], st["c"], st["t"]), known)
        if pick is not None and pick == r.action:
            st["ev"] += 1
            st["cl"] += int(r.clicked)
            st["n"][pick] = st["n"].get(pick, 0) + 1
            st["c"][pick] = st["c"].get(pick, 0) + int(r.clicked)
            st["t"] += 1
    got = {x.segment: (x.lines, x.evaluations, x.clicks) for x in plans.ucb1_segment_replay(spark, sf001).collect()}
    assert got == {s: (v["lines"], v["ev"], v["cl"]) for s, v in seg_state.items()}


def test_linucb_segment_matches_loop(spark, sf001, events):
    rows, cat = events
    known = set(int(a) for a in cat.ids)
    alpha = 0.835
    seg_state = {}
    for r in rows:
        f = r.features
        seg = 1 + max(range(5), key=lambda k: (f[1 + k], -k))
        st = seg_state.setdefault(seg, {"A": {}, "b": {}, "m": {}, "inv": {}, "th": {}, "lines": 0, "ev": 0, "cl": 0})
        st["lines"] += 1
        x = np.array(f)

        def score(a):
            inv = st["inv"].get(a, np.eye(6))
            th = st["th"].get(a, np.zeros(6))
            return float(th @ x + alpha * math.sqrt(max(x @ inv @ x, 0.0)))

        pick = _best(r.candidates, score, known)
        if pick is not None and pick == r.action:
            st["ev"] += 1
            st["cl"] += int(r.clicked)
            st["A"][pick] = st["A"].get(pick, np.eye(6)) + np.outer(x, x)
            st["b"][pick] = st["b"].get(pick, np.zeros(6)) + float(r.clicked) * x
            st["m"][pick] = st["m"].get(pick, 0) + 1
            if st["m"][pick] % 5 == 0:
                st["inv"][pick] = np.linalg.inv(st["A"][pick])
                st["th"][pick] = st["inv"][pick] @ st["b"][pick]
    got = {x.segment: (x.lines, x.evaluations, x.clicks) for x in plans.linucb_segment_replay(spark, sf001).collect()}
    assert got == {s: (v["lines"], v["ev"], v["cl"]) for s, v in seg_state.items()}


def test_linucb_batched_matches_loop(spark, sf001, events):
    rows, cat = events
    known = set(int(a) for a in cat.ids)
    alpha, B = 0.835, 5000
    A, b, pend = {}, {}, []
    inv, th = {}, {}
    ev = cl = 0
    for i, r in enumerate(rows):
        if i % B == 0 and i:
            for a, x, clk in pend:
                A[a] = A.get(a, np.eye(6)) + np.outer(x, x)
                b[a] = b.get(a, np.zeros(6)) + clk * x
            pend = []
            inv = {a: np.linalg.inv(m) for a, m in A.items()}
            th = {a: inv[a] @ b[a] for a in A}
        x = np.array(r.features)
        pick = _best(r.candidates, lambda a: float(th.get(a, np.zeros(6)) @ x
                                                   + alpha * math.sqrt(max(x @ inv.get(a, np.eye(6)) @ x, 0))), known)
        if pick is not None and pick == r.action:
            ev += 1
            cl += int(r.clicked)
            pend.append((pick, x, float(r.clicked)))
    got = plans.linucb_batched_replay(spark, sf001).first()
    assert (got.lines, got.evaluations, got.clicks) == (len(rows), ev, cl)


def test_linucb_fit_solves(spark, sf001, events):
    rows, cat = events
    fit = {r.article_id: r for r in plans.linucb_fit(spark, sf001).collect()}
    assert set(fit) == set(int(a) for a in cat.ids)
    A, b, n = {}, {}, {}
    for r in rows:
        x = np.array(r.features)
        A[r.action] = A.get(r.action, np.eye(6)) + np.outer(x, x)
        b[r.action] = b.get(r.action, np.zeros(6)) + float(r.clicked) * x
        n[r.action] = n.get(r.action, 0) + 1
    for a, row in fit.items():
        np.testing.assert_allclose(np.array(row.a).reshape(6, 6), A.get(a, np.eye(6)), atol=1e-9)
        np.testing.assert_allclose(row.b, b.get(a, np.zeros(6)), atol=1e-9)
        np.testing.assert_allclose(row.theta, np.linalg.solve(A.get(a, np.eye(6)), b.get(a, np.zeros(6))), atol=1e-9)
        assert row.n == n.get(a, 0)


def test_hybrid_fit_matches_formulas(spark, sf001, events):
    rows, cat = events
    train = [r for r in rows if "/2026-06-01/" in r.log_file and cat.lookup(np.array([r.action]))[0] >= 0]
    log = plans.replay_log(spark, sf001).where(F.col("log_file").contains("/2026-06-01/"))
    lrn = fit_hybrid(spark, log, cat, 0.835)
    model = lrn.freeze()
    v = {int(a): cat.features[i] for i, a in enumerate(cat.ids)}
    A = {a: np.eye(6) for a in v}
    B = {a: np.zeros((6, 36)) for a in v}
    bb = {a: np.zeros(6) for a in v}
    A0, b0 = np.eye(36), np.zeros(36)
    for r in train:
        x = np.array(r.features)
        z = np.outer(x, v[r.action]).ravel()
        A[r.action] += np.outer(x, x)
        B[r.action] += np.outer(x, z)
        bb[r.action] += float(r.clicked) * x
        A0 += np.outer(z, z)
        b0 += float(r.clicked) * z
    for a in v:
        Ai = np.linalg.inv(A[a])
        A0 -= B[a].T @ Ai @ B[a]
        b0 -= B[a].T @ Ai @ bb[a]
    beta = np.linalg.solve(A0, b0)
    np.testing.assert_allclose(model.beta, beta, rtol=1e-6, atol=1e-8)
    for i, a in enumerate(cat.ids):
        theta = np.linalg.solve(A[int(a)], bb[int(a)] - B[int(a)] @ beta)
        np.testing.assert_allclose(model.theta[i], theta, rtol=1e-6, atol=1e-8)


def test_spark_side_reduction_matches_direct(spark, sf001, monkeypatch):
    from quarry.operators import replay
    log = plans.replay_log(spark, sf001)
    cat = plans.catalogue(spark, sf001)

    def run():
        r = replay.replay_batched(spark, log, cat, [(HybridLearner(cat, 0.835), 5000), (UCB1Learner(cat), 2500)])
        return r.lines, r.evaluations, r.clicks

    direct = run()
    monkeypatch.setattr(replay, "MAX_DIRECT_PARTIALS", 0)
    assert run() == direct


def test_hybrid_reduced_score_equals_formula():
    from quarry.operators.learners import HybridScores, hybrid_score_direct
    rng = np.random.default_rng(3)
    k = 4
    v = rng.random((k, 6))
    v[:, 0] = 1.0
    a = rng.random((k, 6, 6))
    a_inv = np.linalg.inv(np.einsum("kij,klj->kil", a, a) + np.eye(6))
    theta = rng.normal(size=(k, 6))
    bt = rng.normal(size=(k, 36, 6))
    beta = rng.normal(size=36)
    m = rng.random((36, 36))
    a0_inv = np.linalg.inv(m @ m.T + np.eye(36))
    model = HybridScores(a_inv, theta, bt, beta, a0_inv, v, 0.835)
    X = rng.random((5, 6))
    rows = np.repeat(np.arange(5), k)
    idx = np.tile(np.arange(k), 5)
    got = model.score(rows, idx, X)
    want = [hybrid_score_direct(X[r], j, a_inv, theta, bt, beta, a0_inv, v, 0.835) for r, j in zip(rows, idx)]
    np.testing.assert_allclose(got, want, rtol=1e-10, atol=1e-10)


def _hybrid_model(matches, v):
    """The hybrid model of (article index, visitor, reward) rows, straight from the algorithm."""
    k = len(v)
    A = np.tile(np.eye(6), (k, 1, 1))
    Bm = np.zeros((k, 6, 36))
    b = np.zeros((k, 6))
    A0, b0 = np.eye(36), np.zeros(36)
    for j, x, r in matches:
        z = np.outer(x, v[j]).ravel()
        A[j] += np.outer(x, x)
        Bm[j] += np.outer(x, z)
        b[j] += r * x
        A0 += np.outer(z, z)
        b0 += r * z
    a_inv = np.linalg.inv(A)
    bt_a_inv = np.einsum("kjz,kji->kzi", Bm, a_inv)
    A0 = A0 - np.einsum("kzi,kiy->zy", bt_a_inv, Bm)
    b0 = b0 - np.einsum("kzi,ki->z", bt_a_inv, b)
    beta = np.linalg.solve(A0, b0)
    theta = np.stack([a_inv[j] @ (b[j] - Bm[j] @ beta) for j in range(k)])
    return a_inv, theta, bt_a_inv, beta, np.linalg.inv(A0)


def test_hybrid_batched_matches_loop(spark, sf001, events):
    from quarry.operators.learners import hybrid_score_direct
    rows, cat = events
    ids = [int(a) for a in cat.ids]
    pos = {a: i for i, a in enumerate(ids)}
    v = cat.features
    alpha, B = 0.835, 5000

    matches, model = [], _hybrid_model([], v)
    ev = cl = 0
    for i, r in enumerate(rows):
        if i % B == 0 and i:
            model = _hybrid_model(matches, v)
        x = np.array(r.features)
        pick = _best(r.candidates, lambda a: hybrid_score_direct(x, pos[a], model[0], model[1], model[2], model[3],
                                                                  model[4], v, alpha), set(ids))
        if pick is not None and pick == r.action:
            ev += 1
            cl += int(r.clicked)
            matches.append((pos[pick], x, float(r.clicked)))
    got = plans.linucb_hybrid_batched_replay(spark, sf001).first()
    assert (got.lines, got.evaluations, got.clicks) == (len(rows), ev, cl)


def test_learners_replayed_together_equal_each_alone(spark, sf001):
    """Together they advance in steps of 1000 events; alone, each in steps of its own block."""
    from quarry.operators import replay
    log = plans.replay_log(spark, sf001)
    cat = plans.catalogue(spark, sf001)
    made = [(lambda: UCB1Learner(cat), 3000), (lambda: LinUCBLearner(cat, 0.835), 2000), (lambda: HybridLearner(cat, 0.835), 5000)]
    together = replay.replay_batched(spark, log, cat, [(make(), b) for make, b in made], keep_models=True)
    for i, (make, b) in enumerate(made):
        alone = replay.replay_batched(spark, log, cat, [(make(), b)], keep_models=True)
        counters = (alone.lines[0], alone.evaluations[0], alone.clicks[0])
        assert counters == (together.lines[i], together.evaluations[i], together.clicks[i])
        assert tuple(together.step_counts[i].sum(axis=0)) == counters
        if i == 0:
            picks = [sorted(map(tuple, batched_picks(spark, log, cat, r.block_models[0], b).collect())) for r in (alone, together)]
            assert picks[0] == picks[1] and sum(matched for _, _, matched in picks[0]) == counters[1]


def test_counted_events_replay_like_single_ones(spark, sf001, odd, monkeypatch):
    from quarry.operators import replay
    for folder in (sf001, odd):
        log, cat = plans.replay_log(spark, folder), plans.catalogue(spark, folder)
        runs = []
        for most in (1 << 22, 0):
            monkeypatch.setattr(replay, "MAX_POOL_ROWS", most)
            run = replay.replay_batched(spark, log, cat, [(UCB1Learner(cat), 1000), (UCB1Learner(cat), 3000)], keep_models=True)
            runs.append(([c.tolist() for c in run.step_counts], [[m.scores.tolist() for m in models] for models in run.block_models]))
        assert runs[0] == runs[1]
    empty = replay.replay_batched(spark, log.limit(0), cat, [(UCB1Learner(cat), 1000)])
    assert (empty.lines, empty.evaluations, empty.clicks) == ([0], [0], [0])


def test_exploration_weight_changes_the_pick(spark):
    from helpers import articles_df, log_from_lines
    from quarry.operators.linucb import fit_disjoint
    from quarry.operators.replay import decide, load_catalogue
    from quarry.sources.click_log import scan_articles

    # Made-up log: article 1 shown and clicked six times, article 2 shown once without a click,
    # then one event offering both.  With x = (1, .2, .2, .2, .2, .2), alpha 0 scores them 0.88
    # and 0, while alpha 10 scores them 4.71 and 7.39.
    shown = ["100 1 0.2 0.2 0.2 0.2 0.2 1 1 1 2"] * 6 + ["100 1 0.2 0.2 0.2 0.2 0.2 2 0 1 2"]
    log, _ = log_from_lines(spark, shown + ["200 1 0.2 0.2 0.2 0.2 0.2 1 0 1 2"])
    cat = load_catalogue(scan_articles(articles_df(spark, [1, 2])))
    train, test = log.where("seq <= 7"), log.where("seq = 8")
    picks = {a: decide(spark, test, cat, fit_disjoint(train, cat, a).freeze()).first()["chosen"] for a in (0.0, 10.0)}
    assert picks == {0.0: 1, 10.0: 2}


def test_nightly_policies_match_loops(spark, data_root, odd, tmp_path):
    """Every policy picks with its own matches of earlier days; the rows equal plain loops over the log."""
    from quarry.operators.learners import hybrid_score_direct
    from quarry.plans.policies import POLICIES, run_daily_comparison
    log, table = plans.replay_log(spark, f"{data_root}/sf0.001", "dense_clicks"), plans.catalogue_df(spark, odd)
    cat = plans.load_catalogue(table)
    pos = {int(a): i for i, a in enumerate(cat.ids)}
    got = {(r.policy, str(r.day) if r.day else None): (r.lines, r.evaluations, r.clicks)
           for r in run_daily_comparison(spark, log, table, str(tmp_path / "out")).collect()}
    want, matches = {}, {p: [] for p in ("ucb1", "linucb", "hybrid")}
    days = {}
    for r in log.orderBy("seq").collect():
        days.setdefault(r.log_file.split("/")[1], []).append(r)
    assert len(days) == 10
    for day, rows in sorted(days.items()):
        n, c = {}, {}
        for a, _, reward in matches["ucb1"]:
            n[a], c[a] = n.get(a, 0) + 1, c.get(a, 0) + reward
        A, b = {a: np.eye(6) for a in pos}, {a: np.zeros(6) for a in pos}
        for a, x, reward in matches["linucb"]:
            A[a], b[a] = A[a] + np.outer(x, x), b[a] + reward * x
        inv = {a: np.linalg.inv(m) for a, m in A.items()}
        hybrid = _hybrid_model([(pos[a], x, reward) for a, x, reward in matches["hybrid"]], cat.features)
        ucb1 = _ucb1_score(n, c, len(matches["ucb1"]))
        for r in rows:
            x = np.array(r.features)
            scores = {"ucb1": ucb1, "linucb": lambda a: float(inv[a] @ b[a] @ x + 0.835 * math.sqrt(x @ inv[a] @ x)),
                      "hybrid": lambda a: hybrid_score_direct(x, pos[a], *hybrid, cat.features, 0.835)}
            for policy, score in scores.items():
                hit = _best(r.candidates, score, pos) == r.action
                for key in ((policy, day), (policy, None)):
                    lines, evaluations, clicks = want.get(key, (0, 0, 0))
                    want[key] = lines + 1, evaluations + hit, clicks + (hit and r.clicked)
                if hit:
                    matches[policy].append((r.action, x, float(r.clicked)))
    assert {k: v for k, v in got.items() if k[0] in matches} == want
    assert set(got) == {(p, d) for p in POLICIES for d in [*days, None]}
    first = min(days)
    assert got["svm", first][1] == sum(next((a for a in r.candidates if a in pos), None) == r.action for r in days[first])
    random = plans.bandit.replay_ctr(plans.bandit.random_choose(log, 42)).first()
    assert got["random", None] == (random.lines, random.evaluations, random.clicks)
    assert spark.read.parquet(str(tmp_path / "out" / "picks")).count() == random.lines
    assert run_daily_comparison(spark, log.limit(0), table, str(tmp_path / "none")).count() == 0


def test_visitor_replay_and_recommendations_match_loops(spark, sf001, monkeypatch):
    from quarry.operators import linucb
    from quarry.plans import visitors
    monkeypatch.setattr(linucb, "SCORED", 100)
    log, table = plans.replay_log(spark, sf001, "visitor_clicks"), plans.catalogue_df(spark, sf001)
    known = {int(a) for a in plans.load_catalogue(table).ids}
    rows = log.orderBy("seq").collect()
    state, last = {}, {}
    A, b = {a: np.eye(6) for a in known}, {a: np.zeros(6) for a in known}
    for r in rows:
        x = np.array(r.features)
        if r.action in known:
            A[r.action], b[r.action] = A[r.action] + np.outer(x, x), b[r.action] + float(r.clicked) * x
        if r.visitor_id is None:
            continue
        last[r.visitor_id] = x
        n, c, counts = state.setdefault(r.visitor_id, ({}, {}, [0, 0, 0]))
        counts[0] += 1
        if _best(r.candidates, _ucb1_score(n, c, sum(n.values())), known) == r.action:
            n[r.action], c[r.action] = n.get(r.action, 0) + 1, c.get(r.action, 0) + int(r.clicked)
            counts[1:] = [counts[1] + 1, counts[2] + int(r.clicked)]
    want = {v: tuple(counts) for v, (_, _, counts) in state.items()}
    want[None] = tuple(map(sum, zip(*want.values())))
    assert {r.visitor_id: (r.lines, r.evaluations, r.clicks) for r in visitors.ucb1_visitor_replay(spark, sf001).collect()} == want

    latest = max(r.log_file.split("/")[1] for r in rows)
    offers = sorted({a for r in rows if r.log_file.split("/")[1] == latest for a in r.candidates} & known)
    got = {}
    for r in visitors.visitor_recommendations_job(spark, sf001).orderBy("visitor_id", "rnk").collect():
        got.setdefault(r.visitor_id, []).append((r.rnk, r.article_id, round(r.score, 8)))
    inverse = {a: np.linalg.inv(A[a]) for a in offers}
    for v, x in last.items():
        scores = {a: inverse[a] @ b[a] @ x + 0.835 * math.sqrt(x @ inverse[a] @ x) for a in offers}
        best = sorted(offers, key=lambda a: (-round(scores[a], 9), a))[:5]
        assert got[v] == [(i + 1, a, round(scores[a], 8)) for i, a in enumerate(best)]
    assert set(got) == set(last)


def test_segment_sweep_equals_each_segment_alone(spark, sf001):
    got = {(r.policy, r.alpha, r.batch_size, r.segment): r for r in plans.segment_policy_sweep(spark, sf001).collect()}
    log = plans._segments(plans.replay_log(spark, sf001, "dense_clicks"))
    cat = plans.catalogue(spark, sf001)
    sizes = {r["segment"]: r["count"] for r in log.groupBy("segment").count().collect()}
    assert len(got) == 8 * (len(sizes) + 1)
    for (*config, segment), r in got.items():
        assert r.lines == (sizes[segment] if segment else sum(sizes.values()))
        if segment is None:
            assert r.clicks == sum(x.clicks for (*c, s), x in got.items() if c == config and s)
    known = set(int(a) for a in cat.ids)
    for segment in sorted(sizes)[:2]:
        own = log.where(F.col("segment") == segment)
        run = replay_batched(spark, own, cat, [(LinUCBLearner(cat, 0.835), 5000)])
        r = got["linucb", 0.835, 5000, segment]
        assert (r.evaluations, r.clicks) == (run.evaluations[0], run.clicks[0])
        n, c, t, pending, evaluations, clicks, block = {}, {}, 0, [], 0, 0, 0
        for e in own.orderBy("seq").collect():
            if (e.seq - 1) // 1000 != block:
                block = (e.seq - 1) // 1000
                for a, hit in pending:
                    n[a], c[a], t = n.get(a, 0) + 1, c.get(a, 0) + hit, t + 1
                pending = []
            if _best(e.candidates, _ucb1_score(n, c, t), known) == e.action:
                pending.append((e.action, e.clicked))
                evaluations, clicks = evaluations + 1, clicks + e.clicked
        r = got["ucb1", None, 1000, segment]
        assert (r.evaluations, r.clicks) == (evaluations, clicks)


def test_refreshes_start_no_jobs_and_parts_may_end_anywhere(spark, sf001, monkeypatch):
    from quarry.operators import replay
    from quarry.operators.learners import LinUCBLearner
    from quarry.plans.common import catalogue, replay_log
    log, cat = replay_log(spark, sf001), catalogue(spark, sf001)

    def run(size):
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        found = replay.replay_batched(spark, log, cat, [(LinUCBLearner(cat, 0.835), size)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before, found.step_counts[0].tolist()

    (few, _), (many, whole) = run(5000), run(300)
    assert many <= few
    monkeypatch.setattr(replay, "PART_EVENTS", 3500)
    assert run(300)[1] == whole


def test_scores_of_many_visitors_equal_the_formula_and_tie_exactly():
    from quarry.operators.learners import confidence_scores
    rng = np.random.default_rng(3)
    lin, quad = rng.normal(size=(8, 6)), np.tile(np.eye(6), (8, 1, 1))
    quad[:3] *= rng.uniform(0.1, 0.9, size=(3, 1, 1))
    lin[3:] = 0.0
    X = rng.uniform(size=(500, 6))
    for offered in (8, 1):     # many candidates for each visitor, and few visitors with any
        rows = np.repeat(np.arange(500 if offered == 8 else 5), offered)
        idx = np.arange(len(rows)) % 8
        got = confidence_scores(rows, idx, X, lin, quad, 0.8)
        want = [lin[j] @ X[i] + 0.8 * np.sqrt(X[i] @ quad[j] @ X[i]) for i, j in zip(rows, idx)]
        assert np.allclose(got, want, atol=1e-12)
        if offered == 8:
            assert (got.reshape(500, 8)[:, 3:] == got.reshape(500, 8)[:, 3:4]).all()


def test_segments_are_replayed_in_bounded_parts(spark, sf001, monkeypatch):
    from quarry.operators import replay
    from quarry.plans.common import catalogue, replay_log
    log, cat = plans._segments(replay_log(spark, sf001)), catalogue(spark, sf001)
    monkeypatch.setattr(replay, "PART_EVENTS", 3500)
    for make in (UCB1Learner, plans._SegmentLinUCB()):
        whole = replay.replay_by_segment(spark, log, cat, make).where("final").drop("final")
        assert sorted(replay.segment_totals(spark, log, cat, make).collect()) == sorted(whole.collect())


def test_each_learner_of_a_part_has_its_own_task(spark, sf001):
    from quarry.operators import replay
    from quarry.operators.learners import LinUCBLearner
    from quarry.plans.common import catalogue, replay_log
    log, cat = replay_log(spark, sf001), catalogue(spark, sf001)
    tracker = spark.sparkContext.statusTracker()
    replay.replay_batched(spark, log, cat, [(LinUCBLearner(cat, alpha), 5000) for alpha in (0.5, 1.0, 1.5)])
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(None)))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == 3


def test_articles_that_a_part_does_not_offer_cost_nothing(spark, sf001, monkeypatch):
    import pickle

    from quarry.operators import replay
    from quarry.operators.learners import Catalogue
    from quarry.plans.common import catalogue, replay_log
    log, cat = replay_log(spark, sf001), catalogue(spark, sf001)
    # Made-up articles that no event offers.
    more = Catalogue(np.r_[cat.ids, cat.ids.max() + 1_000_000 + np.arange(20_000)], np.vstack([cat.features, np.ones((20_000, 6))]))
    monkeypatch.setattr(replay, "PART_EVENTS", 3500)
    monkeypatch.setattr(replay, "MAX_POOL_ROWS", 0)
    sizes, send = [], type(spark.sparkContext).broadcast

    def broadcast(self, value):
        sizes.append(len(pickle.dumps(value)))
        return send(self, value)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", broadcast)

    def run(articles):
        sizes.clear()
        learners = [(UCB1Learner(articles), 1000), (LinUCBLearner(articles, 0.835), 2000), (HybridLearner(articles, 0.835), 5000)]
        return [c.tolist() for c in replay.replay_batched(spark, log, articles, learners).step_counts], max(sizes)

    (few, size), (many, larger) = run(cat), run(more)
    assert many == few
    assert larger <= size


def test_learners_score_by_what_they_know_now():
    """Scores asked for a few articles equal those of the whole catalogue worked out anew."""
    from quarry.operators.learners import Catalogue
    from quarry.operators.replay import grouped_stats
    rng = np.random.default_rng(5)
    cat = Catalogue(np.arange(40), rng.uniform(size=(40, 6)))
    X = rng.uniform(size=(300, 6))
    for lrn in (UCB1Learner(cat), LinUCBLearner(cat, 0.8), HybridLearner(cat, 0.8)):
        for _ in range(5):
            lrn.absorb(*grouped_stats(type(lrn), cat, rng.integers(0, 30, 300), X, rng.integers(0, 2, 300).astype(float)))
        rows, idx = np.arange(300), rng.integers(0, 40, 300)
        want = lrn.freeze().score(rows, idx, X)
        np.testing.assert_allclose(lrn.score(rows, idx, X), want, atol=1e-10)
        at = np.unique(idx)
        np.testing.assert_allclose(lrn.part(at).score(rows, np.searchsorted(at, idx), X), want, atol=1e-10)

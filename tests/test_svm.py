import numpy as np
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from quarry.operators import svm as ops
from quarry.plans import svm as plans
from quarry.sources.tables import read_table


def test_predict_oracle(spark, sf001):
    assert_matches_sql(plans.svm_predict(spark, sf001), sf001, plans.SVM_PREDICT_SQL)


def test_predict_oracle_odd(spark, odd):
    assert_matches_sql(plans.svm_predict(spark, odd), odd, plans.SVM_PREDICT_SQL)


def test_train_quality_and_ball(spark, sf001):
    r = plans.svm_train(spark, sf001).first()
    w = np.array(r.w + [r.b])
    assert np.linalg.norm(w) <= 1 / plans.LAM + 1e-9
    valid, invalid = ops.split_points(read_table(spark, sf001, "training_points"))
    assert r.n_points == valid.count()
    pts = valid.toPandas()
    X = np.stack(pts.features.values)
    acc = np.mean(np.where(X @ np.array(r.w) + r.b >= 0, 1, -1) == pts.label.values)
    assert abs(acc - r.train_accuracy) < 1e-12
    assert acc >= 0.85


def test_tight_ball_is_respected(spark, sf001):
    valid, _ = ops.split_points(read_table(spark, sf001, "training_points"))
    W, _ = ops.train(valid, [(1.0, 0.5), (10.0, 1.0)])
    assert np.all(np.linalg.norm(W, axis=1) <= np.array([1.0, 0.1]) + 1e-9)


def test_cross_validation_and_search(spark, sf001):
    cv = plans.svm_cross_validate(spark, sf001)
    rows = cv.collect()
    assert len(rows) == 45
    valid, _ = ops.split_points(read_table(spark, sf001, "training_points"))
    per_fold = {r["f"]: r["count"] for r in valid.groupBy(F.pmod("point_id", F.lit(5)).alias("f")).count().collect()}
    assert all(r.n_test == per_fold[r.fold] for r in rows)
    means = {}
    for r in rows:
        means.setdefault((r.lam, r.eta), []).append(r.accuracy)
    best = max(np.mean(v) for v in means.values())
    assert best >= 0.85
    s = plans.svm_search(spark, sf001).first()
    assert 1e-4 <= s.lam <= 1 and 1e-4 <= s.eta <= 1
    assert s.settings_tried >= 10
    assert s.accuracy >= 0.85 and s.accuracy >= best - 0.01


def test_training_job_counts(spark, odd):
    r = plans.svm_training_job(spark, odd).first()
    total = read_table(spark, odd, "training_points").count()
    assert r.n_points + r.n_rejected == total
    assert np.linalg.norm(np.array(r.w + [r.b])) <= 1 / r.lam + 1e-9


def test_svm_policy_vs_random(spark, sf001):
    from quarry.operators import bandit
    from quarry.plans.common import replay_log
    r = plans.svm_choose(spark, sf001).first()
    _, test = bandit.training_split(replay_log(spark, sf001), "/2026-06-01/")
    rnd = bandit.replay_ctr(bandit.random_choose(test, 42), 0).first()
    assert r.lines == test.count()
    assert r.ctr >= 0.8 * rnd.ctr


def test_svm_policy_sweep_laws(spark, sf001):
    rows = {(r.lam, r.eta): r for r in plans.svm_policy_sweep(spark, sf001).collect()}
    assert set(rows) == {(lam, eta) for lam in plans.GRID_LAMS for eta in plans.GRID_ETAS}
    one = plans.svm_choose(spark, sf001).first()
    s = rows[(plans.LAM, plans.ETA)]
    assert (s.lines, s.evaluations, s.clicks) == (one.lines, one.evaluations, one.clicks)
    for r in rows.values():
        assert r.clicks <= r.evaluations <= r.lines == one.lines


def test_frozen_counters_equal_single_replays(spark, sf001):
    from quarry.operators import bandit
    from quarry.operators.learners import TableScores
    from quarry.operators.replay import decide, frozen_counters
    from quarry.plans import clicks

    log = clicks.replay_log(spark, sf001)
    cat = clicks.catalogue(spark, sf001)
    rng = np.random.default_rng(3)
    models = [TableScores(rng.random(len(cat.ids)).tolist()) for _ in range(3)]
    got = {r.model: (r.lines, r.evaluations, r.clicks) for r in frozen_counters(spark, log, cat, models).collect()}
    for i, m in enumerate(models):
        r = bandit.replay_ctr(decide(spark, log, cat, m), 0).first()
        assert got[i] == (r.lines, r.evaluations, r.clicks)
    empty = frozen_counters(spark, log.limit(0), cat, models).collect()
    assert sorted((r.model, r.lines, r.ctr) for r in empty) == [(0, 0, None), (1, 0, None), (2, 0, None)]


def test_svm_policy_sweep_on_odd_rows(spark, odd):
    rows = plans.svm_policy_sweep(spark, odd).collect()
    assert len(rows) == len(plans.GRID_LAMS) * len(plans.GRID_ETAS)
    assert all(r.clicks <= r.evaluations <= r.lines for r in rows)


def test_held_out_fold_does_not_shape_its_model(spark):
    import numpy as np
    from quarry.operators import svm
    rng = np.random.default_rng(2)
    points = [(i, rng.normal(size=4).tolist(), 1 if rng.random() < 0.5 else -1) for i in range(200)]
    changed = [(i, [100 * v + 7 for v in x] if i % 5 == 2 else x, y) for i, x, y in points]
    a, b = (svm.train(spark.createDataFrame(p, "point_id long, features array<double>, label int"), [(0.1, 0.1)], folds=5, dim=4, epochs=1)[0]
            for p in (points, changed))
    same = [np.allclose(x, y) for x, y in zip(a, b)]
    assert same == [False, False, True, False, False]

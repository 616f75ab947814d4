"""Streaming jobs fed with files that arrive over several micro-batches, stopped and restarted."""

import glob
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from quarry.operators.svm import split_points
from quarry.plans import clicks
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.streaming import jobs, svm


def _split(src: str, n: int) -> str:
    """Copy a table into ``n`` Parquet files in a new folder, in file order."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    t = pq.read_table(src)
    step = -(-t.num_rows // n)
    for i in range(n):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_ingest_survives_restart(spark, sf001):
    src = _split(os.path.join(sf001, "log_lines.parquet"), 5)
    out = scratch_path(spark, "stream-ingest-test")
    jobs.run_stream_ingest(spark, src, out, max_files_per_trigger=1, max_batches=2)
    got = jobs.run_stream_ingest(spark, src, out, max_files_per_trigger=1)
    batch = clicks.click_log_ingest(spark, sf001).drop("seq")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, batch.select(*got.columns).collect()))
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() + got.count() == spark.read.parquet(os.path.join(sf001, "log_lines.parquet")).count()


def test_arm_stats_stream_equals_batch(spark, sf001):
    src = _split(os.path.join(sf001, "click_events.parquet"), 4)
    out = scratch_path(spark, "stream-stats-test")
    jobs.run_stream_arm_stats(spark, src, out, max_files_per_trigger=1, max_batches=2)
    got = jobs.run_stream_arm_stats(spark, src, out, max_files_per_trigger=1)
    assert glob.glob(out.removeprefix("file:") + "/_checkpoint/state/**/*.zip", recursive=True), "state is not kept by RocksDB"
    want = clicks.arm_stats(spark, sf001).where("n > 0")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_replay_stream_in_file_order_equals_batch(spark, sf001):
    src = _split(os.path.join(sf001, "click_events.parquet"), 3)
    cat = clicks.catalogue(spark, sf001)
    out = scratch_path(spark, "stream-replay-test")
    jobs.run_stream_replay(spark, src, cat, out, max_files_per_trigger=1, max_batches=1)
    got = {r.segment: (r.lines, r.evaluations, r.clicks, r.late)
           for r in jobs.run_stream_replay(spark, src, cat, out, max_files_per_trigger=1).collect()}
    want = {r.segment: (r.lines, r.evaluations, r.clicks, 0) for r in clicks.ucb1_segment_replay(spark, sf001).collect()}
    assert got == want


def test_replay_stream_counts_late_rows(spark, sf001):
    # Later files first: the early file arrives last and all its rows are late.
    src = _split(os.path.join(sf001, "click_events.parquet"), 2)
    first = os.path.join(src, "part-000.parquet")
    later = os.stat(os.path.join(src, "part-001.parquet")).st_mtime + 60
    os.utime(first, (later, later))
    cat = clicks.catalogue(spark, sf001)
    got = jobs.run_stream_replay(spark, src, cat, scratch_path(spark, "stream-late-test"), max_files_per_trigger=1)
    assert sum(r.late for r in got.collect()) > 0


def test_svm_stream_learns_every_point_once_across_restarts(spark, odd):
    src = _split(os.path.join(odd, "training_points.parquet"), 4)
    whole, stopped = (scratch_path(spark, "stream-svm-test") for _ in range(2))
    once = svm.run_stream_svm_train(spark, src, whole, max_files_per_trigger=1).first()
    svm.run_stream_svm_train(spark, src, stopped, max_files_per_trigger=1, max_batches=2)
    again = svm.run_stream_svm_train(spark, src, stopped, max_files_per_trigger=1).first()
    np.testing.assert_allclose([*again.w, again.b], [*once.w, once.b], rtol=1e-9)
    valid, invalid = split_points(read_table(spark, odd, "training_points"))
    assert (again.n_points, again.n_rejected) == (valid.count(), invalid.count())
    assert again.progressive_accuracy == once.progressive_accuracy
    assert spark.read.parquet(f"{stopped}/rejects").count() == invalid.count()
    points = valid.toPandas()
    x, y = np.stack(points.features), points.label.to_numpy()
    assert np.linalg.norm([*once.w, once.b]) <= 100 and np.mean(np.where(x @ once.w + once.b >= 0, 1, -1) == y) > 0.8

    # The first part is predicted by the model of zeros, the second by what the first has taught.
    models = spark.read.parquet(f"{whole}/models").orderBy("n_points").collect()
    seen, right = 0, 0
    w = np.zeros(33)
    for i, model in enumerate(models):
        part, _ = split_points(spark.read.parquet(os.path.join(src, f"part-{i:03d}.parquet")))
        part = part.toPandas()
        right += int((np.where(np.stack(part.features) @ w[:-1] + w[-1] >= 0, 1, -1) == part.label).sum())
        seen += len(part)
        assert (model.n_points, model.n_right) == (seen, right)
        np.testing.assert_allclose(model.mean, x_mean(spark, src, i), rtol=1e-9, atol=1e-9)
        w = np.array(model.w)


def x_mean(spark, src, last):
    """The mean of all valid points of the parts up to ``last``."""
    parts = [os.path.join(src, f"part-{i:03d}.parquet") for i in range(last + 1)]
    return np.mean(np.stack(split_points(spark.read.parquet(*parts))[0].toPandas().features), axis=0)


def test_svm_stream_without_points(spark, odd, tmp_path):
    read_table(spark, odd, "training_points").limit(0).write.parquet(str(tmp_path / "none"))
    row = svm.run_stream_svm_train(spark, str(tmp_path / "none"), scratch_path(spark, "stream-svm-test")).first()
    assert (row.w, row.n_points, row.progressive_accuracy) == ([0.0] * 32, 0, None)

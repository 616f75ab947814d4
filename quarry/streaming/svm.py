"""The linear SVM kept current while labelled points arrive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.svm import N_FEATURES, OnlineModel, evaluate, project, split_points
from quarry.sources.tables import TRAINING_POINTS
from quarry.streaming.jobs import _file_stream, _read_batches, _run, _write_batch

LAM, ETA = 0.01, 0.01   # regularisation (ball radius 1/lam) and step size

_ARRAY = T.ArrayType(T.DoubleType())
PROGRESS = T.StructType([
    T.StructField("w", _ARRAY), T.StructField("mean", _ARRAY), T.StructField("square", _ARRAY),
    T.StructField("n_points", T.LongType()), T.StructField("n_rejected", T.LongType()), T.StructField("n_right", T.LongType())])


def _latest(spark: SparkSession, path: str, before: int | None = None) -> tuple[OnlineModel, int, int]:
    """(model, rejected points, points predicted right) after the last part, or the last one before a batch."""
    saved = _read_batches(spark, path, T.StructType(PROGRESS.fields + [T.StructField("batch", T.IntegerType())]))
    if before is not None:
        saved = saved.where(F.col("batch") < before)
    r = saved.orderBy(F.desc("batch")).first()
    if r is None:
        return OnlineModel.empty(), 0, 0
    return OnlineModel(np.array(r["w"]), r["n_points"], np.array(r["mean"]), np.array(r["square"])), r["n_rejected"], r["n_right"]


def run_stream_svm_train(spark: SparkSession, source_dir: str, out_path: str, file_glob: str = "*.parquet", lam: float = LAM,
                         eta: float = ETA, max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Learn from files of points (point_id, features, label) as they arrive in ``source_dir``.

    Each part is first predicted by the model learned from earlier parts and then learned from once.  Invalid points go
    to ``<out_path>/rejects``.  The model after each part is kept under ``<out_path>/models``: a part that is repeated
    after a failure starts from the same model again, and a new start goes on from the last one.  Returns one row
    (w, b, n_points, n_rejected, progressive_accuracy), the state after all parts; the accuracy is null without points.
    """
    points = _file_stream(spark, TRAINING_POINTS, source_dir, file_glob, max_files_per_trigger)
    models = f"{out_path}/models"

    def handle(batch: DataFrame, batch_id: int) -> None:
        model, rejected, right = _latest(spark, models, batch_id)
        valid, invalid = split_points(batch.persist())
        try:
            _write_batch(invalid, f"{out_path}/rejects", batch_id)
            rejected += spark.read.schema(TRAINING_POINTS).parquet(f"{out_path}/rejects/batch={batch_id}").count()
            (n, correct), = evaluate(valid, model.w[None], [(lam, eta, -1)])
            if n:
                model = model.learn(valid, n, lam, eta)
        finally:
            batch.unpersist()
        row = (model.w.tolist(), model.mean.tolist(), model.square.tolist(), int(model.n), rejected, right + correct)
        _write_batch(spark.createDataFrame([row], PROGRESS), models, batch_id)

    _run(points.writeStream.foreachBatch(handle), f"{out_path}/_checkpoint", max_batches=max_batches)
    model, rejected, right = _latest(spark, models)
    w = project(model.w[None], np.array([lam]))[0].tolist()
    n = int(model.n)
    return spark.createDataFrame([(w[:N_FEATURES], w[N_FEATURES], n, rejected, right / n if n else None)],
                                 "w ARRAY<DOUBLE>, b DOUBLE, n_points BIGINT, n_rejected BIGINT, progressive_accuracy DOUBLE")

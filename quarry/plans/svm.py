"""Linear SVM jobs over labelled points, and the SVM-based recommendation policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import bandit
from quarry.operators import svm as ops
from quarry.operators.learners import DIM, ProductMargin
from quarry.operators.replay import decide, frozen_counters
from quarry.plans.common import catalogue, catalogue_df, replay_log
from quarry.session import scratch_path
from quarry.sources.tables import read_table

LAM, ETA = 0.01, 0.01                       # regularisation (ball radius 1/lam) and step size
GRID_LAMS = (0.001, 0.01, 0.1)
GRID_ETAS = (0.001, 0.01, 0.1)
FOLDS = 5
EPOCHS = 2
FIRST_DAY = "/2026-06-01/"

# The fixed model scored by svm_predict: w_j = 1 for j = 1..4, -0.5 for j = 5..8, 0 after; b = 0.1.
PREDICT_W = [1.0] * 4 + [-0.5] * 4 + [0.0] * 24
PREDICT_B = 0.1

MODEL_SCHEMA = T.StructType([
    T.StructField("w", T.ArrayType(T.DoubleType())), T.StructField("b", T.DoubleType()),
    T.StructField("n_points", T.LongType()), T.StructField("train_accuracy", T.DoubleType())])


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_points")


def fit_model(valid: DataFrame, lam: float, eta: float, dim: int = ops.N_FEATURES, epochs: int = EPOCHS):
    """Train on all valid points; returns (w, b, n_points, train_accuracy)."""
    W, specs = ops.train(valid, [(lam, eta)], 0, dim, epochs=epochs)
    (n, c), = ops.evaluate(valid, W, specs, 0, dim)
    return W[0, :dim].tolist(), float(W[0, dim]), n, (c / n if n else None)


def run_svm_train(spark: SparkSession, points: DataFrame, out_path: str, lam: float = LAM, eta: float = ETA) -> DataFrame:
    """Train on the valid points; invalid ones go to ``rejects``, the one-row model to ``model``."""
    valid, invalid = ops.split_points(points)
    invalid.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    w, b, n, acc = fit_model(valid, lam, eta)
    spark.createDataFrame([(w, b, n, acc)], MODEL_SCHEMA).write.mode("errorifexists").parquet(f"{out_path}/model")
    return spark.read.parquet(f"{out_path}/model")


def svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear SVM trained on all valid points (lam 0.01, eta 0.01), with its training accuracy."""
    return run_svm_train(spark, _points(spark, data_dir), scratch_path(spark, "svm-train"))


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and predicted label of every point under the fixed model; invalid features give nulls."""
    pts = _points(spark, data_dir)
    ok = ops.finite_vector(F.col("features"), ops.N_FEATURES)
    margin = F.when(ok, ops.margin_expr(F.col("features"), PREDICT_W, PREDICT_B))
    return pts.select("point_id", margin.alias("margin")).withColumn(
        "prediction", F.when(F.col("margin") >= 0, F.lit(1)).when(F.col("margin").isNotNull(), F.lit(-1)))


CV_SCHEMA = "lam DOUBLE, eta DOUBLE, fold INT, n_test BIGINT, accuracy DOUBLE"


def svm_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy of every (lam, eta) of the 3 x 3 grid."""
    valid, _ = ops.split_points(_points(spark, data_dir))
    rows = ops.cross_validate(valid, [(l, e) for l in GRID_LAMS for e in GRID_ETAS], FOLDS, epochs=EPOCHS)
    return spark.createDataFrame(rows, CV_SCHEMA)


def svm_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (lam, eta) chosen by sampling and refinement under five-fold cross-validation."""
    valid, _ = ops.split_points(_points(spark, data_dir))
    lam, eta, acc, tried, _ = ops.search(valid, folds=FOLDS, epochs=EPOCHS)
    return spark.createDataFrame([(lam, eta, acc, tried)], "lam DOUBLE, eta DOUBLE, accuracy DOUBLE, settings_tried BIGINT")


def run_svm_training_job(spark: SparkSession, points: DataFrame, out_path: str) -> DataFrame:
    """Validate, choose (lam, eta) by cross-validated search, train the final model, write it.

    Writes ``rejects`` (invalid points), ``cv_scores`` (every setting and
    fold scored) and ``model`` (one row) under ``out_path``.
    """
    valid, invalid = ops.split_points(points)
    invalid.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    n_rejected = spark.read.parquet(f"{out_path}/rejects").count()
    lam, eta, cv_acc, _, history = ops.search(valid, folds=FOLDS, epochs=EPOCHS)
    spark.createDataFrame(history, CV_SCHEMA).write.mode("errorifexists").parquet(f"{out_path}/cv_scores")
    w, b, n, _ = fit_model(valid, lam, eta)
    schema = ("lam DOUBLE, eta DOUBLE, cv_accuracy DOUBLE, w ARRAY<DOUBLE>, b DOUBLE, "
              "n_points BIGINT, n_rejected BIGINT")
    spark.createDataFrame([(lam, eta, cv_acc, w, b, n, n_rejected)], schema).write.mode("errorifexists").parquet(
        f"{out_path}/model")
    return spark.read.parquet(f"{out_path}/model")


def svm_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate points, search parameters, train the final model and write everything."""
    return run_svm_training_job(spark, _points(spark, data_dir), scratch_path(spark, "svm-job"))


def product_points(events: DataFrame, catalogue_table: DataFrame) -> DataFrame:
    """Labelled points over z = x (x) v (36 products, visitor-major) for shows of catalogue articles."""
    v = catalogue_table.select(F.col("article_id").alias("action"), F.col("features").alias("_v"))
    z = F.flatten(F.transform("features", lambda xi: F.transform("_v", lambda vk: xi * vk)))
    return (events.join(v, "action")
            .select(F.col("seq").alias("point_id"), z.alias("features"),
                    F.when(F.col("clicked"), F.lit(1)).otherwise(F.lit(-1)).alias("label")))


def svm_choose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the SVM policy: trained on first-day shows, largest margin picked on later days."""
    log = replay_log(spark, data_dir)
    train, test = bandit.training_split(log, FIRST_DAY)
    cat = catalogue(spark, data_dir)
    W, _ = ops.train(product_points(train, catalogue_df(spark, data_dir)), [(LAM, ETA)], 0, DIM * DIM, epochs=EPOCHS)
    model = ProductMargin(W[0, :DIM * DIM], W[0, DIM * DIM], cat.features)
    return bandit.replay_ctr(decide(spark, test, cat, model), 0)


def svm_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay CTR of the SVM policy for every (lam, eta) of the grid.

    The policy's quality depends on lam and eta more than the classifier's
    accuracy does, so the grid is scored by replay on the later days.  One
    training pass fits every setting on the first day's shows, and one
    replay pass scores all of the resulting models.
    """
    log = replay_log(spark, data_dir)
    train, test = bandit.training_split(log, FIRST_DAY)
    cat = catalogue(spark, data_dir)
    settings = [(lam, eta) for lam in GRID_LAMS for eta in GRID_ETAS]
    W, _ = ops.train(product_points(train, catalogue_df(spark, data_dir)), settings, 0, DIM * DIM, epochs=EPOCHS)
    models = [ProductMargin(W[i, :DIM * DIM], W[i, DIM * DIM], cat.features) for i in range(len(settings))]
    grid = spark.createDataFrame([(i, lam, eta) for i, (lam, eta) in enumerate(settings)], "model INT, lam DOUBLE, eta DOUBLE")
    return (grid.join(frozen_counters(spark, test, cat, models), "model")
            .select("lam", "eta", "lines", "evaluations", "clicks", "ctr"))


SVM_PREDICT_SQL = """
SELECT point_id, margin, CASE WHEN margin >= 0 THEN 1 WHEN margin IS NOT NULL THEN -1 END AS prediction FROM (
  SELECT point_id,
         CASE WHEN features IS NOT NULL AND len(features) = 32
                   AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
              THEN features[1] + features[2] + features[3] + features[4]
                   - 0.5 * (features[5] + features[6] + features[7] + features[8]) + 0.1 END AS margin
  FROM training_points)
"""

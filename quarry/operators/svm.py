"""Parallel online linear SVM.

Training is projected online gradient descent on the hinge loss,
w <- Proj(w - eta * grad), where Proj scales (w, b) back into the ball of
radius 1/lam (Zinkevich 2003).  Points are hash-partitioned into shards and
ordered by a hash of their id; every shard runs the online update over its
own points in a streaming ``mapInPandas`` task and the shard models are
averaged, weighted by their point counts (Zinkevich et al. 2010).  Further
epochs restart every shard from the previous average.  Since the ball is
convex, the average stays inside it.

Many models are trained in the same pass: a model is a (lam, eta) setting
together with the fold it leaves out, so a whole cross-validation grid costs
one scan of the data per epoch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

N_FEATURES = 32

SHARDS = 16
PART_POINTS = 1 << 14   # points of an arriving part that one shard learns from


def finite_vector(features: Column, dim: int) -> Column:
    """True when ``features`` holds exactly ``dim`` finite values."""
    return F.coalesce((F.size(features) == dim) & F.forall(
        features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))), F.lit(False))


def split_points(points: DataFrame, dim: int = N_FEATURES) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) labelled points: valid ones have label +1 or -1 and ``dim`` finite features."""
    ok = F.col("label").isin(1, -1) & F.col("features").isNotNull() & finite_vector(F.col("features"), dim)
    ok = F.coalesce(ok, F.lit(False))
    return points.where(ok), points.where(~ok)


def margin_expr(features: Column, w: list[float], b: float) -> Column:
    """w . x + b as a built-in expression (w fixed and small)."""
    terms = [features[i] * F.lit(float(wi)) for i, wi in enumerate(w) if wi != 0.0]
    total = F.lit(float(b))
    for t in terms:
        total = total + t
    return total


def _shard_kernel(bc, dim, view):
    def run(batches):
        lam, eta, excl, W0, mu, sd = bc.value
        W = W0.copy()
        seen = np.zeros(len(lam))
        radius = 1.0 / lam
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.ones((len(mu), len(pdf), dim + 1))
            X[:, :, :dim] = (np.stack([np.asarray(f, dtype=np.float64) for f in pdf["features"]]) - mu[:, None]) / sd[:, None]
            y = pdf["label"].to_numpy(dtype=np.float64)
            fold = pdf["fold"].to_numpy(dtype=np.int64)
            for i in range(len(pdf)):
                active = excl != fold[i]
                x, yi = X[view, i], y[i]
                viol = active & (yi * (W * x).sum(axis=1) < 1.0)
                if viol.any():
                    W[viol] += (eta[viol] * yi)[:, None] * x[viol]
                    norms = np.sqrt((W[viol] ** 2).sum(axis=1))
                    r = radius[viol]
                    W[viol] *= np.where(norms > r, r / np.maximum(norms, 1e-300), 1.0)[:, None]
                seen += active
        yield pd.DataFrame({"model": np.arange(len(lam), dtype=np.int32), "n": seen,
                            "w": [row.tolist() for row in W]})
    return run


def fold_moments(points: DataFrame, folds: int, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(count, mean, sum of squared distances from it) of each feature in each fold; one row when ``folds`` = 0."""
    n, mean, square = (np.zeros((max(1, folds), dim)) for _ in range(3))
    for r in (points.select("fold", F.posexplode("features").alias("i", "v")).groupBy("fold", "i")
              .agg(F.count("v").alias("n"), F.avg("v").alias("m"), F.var_pop("v").alias("s")).collect()):
        at = (max(0, r["fold"]), r["i"])
        n[at], mean[at], square[at] = r["n"], r["m"], r["n"] * r["s"]
    return n, mean, square


def training_moments(points: DataFrame, folds: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each feature without fold 0, without fold 1 and so on; over all points when ``folds`` = 0.

    One pass takes the moments of every fold, which are then combined.  No spread counts as 1.
    """
    n, mean, square = fold_moments(points, folds, dim)
    used = 1.0 - np.eye(folds) if folds else np.ones((1, 1))
    total = np.maximum(used @ n, 1.0)
    mu = used @ (n * mean) / total
    spread = np.sqrt(np.maximum(used @ (square + n * mean ** 2) / total - mu ** 2, 0.0))
    return mu, np.where(spread > 0, spread, 1.0)


def train(points: DataFrame, settings: list[tuple[float, float]], folds: int = 0, dim: int = N_FEATURES,
          shards: int = SHARDS, epochs: int = 2, seed: int = 7) -> tuple[np.ndarray, list[tuple]]:
    """Train one model per (setting, left-out fold); returns (W, specs).

    ``points`` has (point_id, features, label) of valid points.  With
    ``folds`` = 0 every model sees all points (left-out fold -1); otherwise a
    point's fold is point_id mod ``folds``.  W has one row (w..., b) per spec
    (lam, eta, left_out_fold), over the raw features.

    Features are standardized for the updates, because a few wide columns
    otherwise dominate the steps, by the moments of each model's own training
    folds.  The number of shards is fixed, so the model does not depend on the
    cluster.  The result is mapped back to raw features
    and scaled into the ball, which keeps the sign of every margin.
    """
    spark = points.sparkSession
    ship_package(spark)
    specs = [(lam, eta, f) for (lam, eta) in settings for f in (range(folds) if folds else [-1])]
    lam = np.array([s[0] for s in specs], dtype=np.float64)
    eta = np.array([s[1] for s in specs], dtype=np.float64)
    excl = np.array([s[2] for s in specs], dtype=np.int64)
    data = _in_shards(points, shards, folds, seed).cache()
    mu, sd = training_moments(data, folds, dim)
    view = excl if folds else np.zeros(len(specs), dtype=np.int64)
    W = np.zeros((len(specs), dim + 1))
    try:
        for _ in range(epochs):
            W = _averaged_pass(data, lam, eta, excl, W, mu, sd, view)
    finally:
        data.unpersist()
    return project(_raw_weights(W, mu[view], sd[view]), lam), specs


def _in_shards(points: DataFrame, shards: int, folds: int = 0, seed: int = 7) -> DataFrame:
    """(point_id, features, label, fold), dealt into shards and ordered by a hash of the id."""
    fold = F.pmod(F.col("point_id"), F.lit(folds)).cast("int") if folds else F.lit(-2)
    return (points.select("point_id", "features", "label", fold.alias("fold"),
                          F.xxhash64(F.col("point_id"), F.lit(seed)).alias("_order"))
            .repartition(shards, "_order").sortWithinPartitions("_order").drop("_order"))


def _averaged_pass(data: DataFrame, lam: np.ndarray, eta: np.ndarray, excl: np.ndarray, W: np.ndarray,
                   mu: np.ndarray, sd: np.ndarray, view: np.ndarray) -> np.ndarray:
    """The models after every shard has learned from its points once, starting from ``W``."""
    bc = data.sparkSession.sparkContext.broadcast((lam, eta, excl, W, mu, sd))
    parts = data.mapInPandas(_shard_kernel(bc, mu.shape[1], view), "model INT, n DOUBLE, w ARRAY<DOUBLE>")
    # Weighted average of the shard models, reduced by Spark before it reaches the driver.
    avg = (parts.where(F.col("n") > 0)
           .select("model", "n", F.posexplode("w").alias("i", "v"))
           .groupBy("model", "i").agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("v"))
           .collect())
    bc.unpersist()
    W = W.copy()
    for r in avg:
        W[r["model"], r["i"]] = r["v"]
    return project(W, lam)


def _raw_weights(W: np.ndarray, mu: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """Weights over standardized features as weights over raw ones."""
    w = W[:, :-1] / sd
    return np.concatenate([w, W[:, -1:] - (w * mu).sum(axis=1, keepdims=True)], axis=1)


@dataclass
class OnlineModel:
    """One linear SVM over raw features that is updated part by part, and the feature moments seen so far."""

    w: np.ndarray
    n: float
    mean: np.ndarray
    square: np.ndarray

    @classmethod
    def empty(cls, dim: int = N_FEATURES) -> OnlineModel:
        return cls(np.zeros(dim + 1), 0.0, np.zeros(dim), np.zeros(dim))

    def learn(self, points: DataFrame, n_points: int, lam: float, eta: float) -> OnlineModel:
        """The model after learning from each of ``n_points`` valid points once, without going back to earlier ones.

        Features are standardized by the moments of all points so far.  Large parts are learned in shards of
        PART_POINTS, whose models are averaged.
        """
        dim = len(self.mean)
        ship_package(points.sparkSession)
        _, mean, square = (m[0] for m in fold_moments(points.withColumn("fold", F.lit(0)), 0, dim))
        total = self.n + n_points
        square = self.square + square + (mean - self.mean) ** 2 * self.n * n_points / max(total, 1)
        mean = self.mean + (mean - self.mean) * n_points / max(total, 1)
        sd = np.sqrt(square / max(total, 1))
        sd = np.where(sd > 0, sd, 1.0)
        start = np.append(self.w[:-1] * sd, self.w[-1] + self.w[:-1] @ mean)[None]
        one = np.zeros(1, dtype=np.int64)
        W = _averaged_pass(_in_shards(points, -(-n_points // PART_POINTS) or 1), np.array([lam]), np.array([eta]), one - 1,
                           project(start, np.array([lam])), mean[None], sd[None], one)
        return OnlineModel(_raw_weights(W, mean, sd)[0], total, mean, square)


def project(W: np.ndarray, lam: np.ndarray) -> np.ndarray:
    norms = np.sqrt((W ** 2).sum(axis=1))
    r = 1.0 / lam
    return W * np.where(norms > r, r / np.maximum(norms, 1e-300), 1.0)[:, None]


def _eval_kernel(bc, dim, folds):
    def run(batches):
        W, excl = bc.value
        n = np.zeros(len(W))
        correct = np.zeros(len(W))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.ones((len(pdf), dim + 1))
            X[:, :dim] = np.stack([np.asarray(f, dtype=np.float64) for f in pdf["features"]])
            y = pdf["label"].to_numpy()
            pred = np.where(X @ W.T >= 0, 1, -1)
            if folds:
                fold = np.mod(pdf["point_id"].to_numpy(dtype=np.int64), folds)
                test = fold[:, None] == excl[None, :]
            else:
                test = np.ones(pred.shape, dtype=bool)
            n += test.sum(axis=0)
            correct += (test & (pred == y[:, None])).sum(axis=0)
        yield pd.DataFrame({"model": np.arange(len(W), dtype=np.int32), "n": n, "correct": correct})
    return run


def evaluate(points: DataFrame, W: np.ndarray, specs: list[tuple], folds: int = 0,
             dim: int = N_FEATURES) -> list[tuple[int, int]]:
    """(n_test, correct) per model: held-out fold points, or all points when ``folds`` = 0."""
    spark = points.sparkSession
    ship_package(spark)
    excl = np.array([s[2] for s in specs], dtype=np.int64)
    bc = spark.sparkContext.broadcast((W, excl))
    rows = (points.select("point_id", "features", "label")
            .mapInPandas(_eval_kernel(bc, dim, folds), "model INT, n DOUBLE, correct DOUBLE")
            .groupBy("model").agg(F.sum("n").alias("n"), F.sum("correct").alias("c")).collect())
    bc.unpersist()
    out = [(0, 0)] * len(specs)
    for r in rows:
        out[r["model"]] = (int(r["n"]), int(r["c"]))
    return out


def cross_validate(points: DataFrame, settings: list[tuple[float, float]], folds: int = 5,
                   dim: int = N_FEATURES, epochs: int = 1) -> list[tuple[float, float, int, int, float]]:
    """(lam, eta, fold, n_test, accuracy) for every setting and fold."""
    W, specs = train(points, settings, folds, dim, epochs=epochs)
    scores = evaluate(points, W, specs, folds, dim)
    return [(lam, eta, f, n, (c / n if n else None)) for (lam, eta, f), (n, c) in zip(specs, scores)]


def mean_accuracy(rows) -> dict[tuple[float, float], float]:
    acc: dict[tuple[float, float], list[float]] = {}
    for lam, eta, _, n, a in rows:
        acc.setdefault((lam, eta), []).append(a if a is not None else 0.0)
    return {k: float(np.mean(v)) for k, v in acc.items()}


def search(points: DataFrame, low: float = 1e-4, high: float = 1.0, samples: int = 8, rounds: int = 2,
           folds: int = 5, dim: int = N_FEATURES, seed: int = 11, epochs: int = 1):
    """Random search over (lam, eta) in [low, high]^2, then rounds of refinement around the best.

    Samples are stratified in log space (one per stratum of each axis).  A
    refinement round scores the neighbours of the best setting so far at a
    factor that halves (in log space) every round.  Each round is one
    training pass for all its settings and folds.  Returns
    (lam, eta, accuracy, settings_tried, all scores).
    """
    rng = np.random.default_rng(seed)
    lo, hi = np.log10(low), np.log10(high)
    strata = (np.arange(samples) + rng.random((2, samples))) / samples
    lam_s = 10 ** (lo + (hi - lo) * rng.permutation(strata[0]))
    eta_s = 10 ** (lo + (hi - lo) * rng.permutation(strata[1]))
    tried: dict[tuple[float, float], float] = {}
    history = []

    def score(settings):
        fresh = [s for s in settings if s not in tried]
        if fresh:
            rows = cross_validate(points, fresh, folds, dim, epochs)
            history.extend(rows)
            tried.update(mean_accuracy(rows))

    score([(float(a), float(b)) for a, b in zip(lam_s, eta_s)])
    step = (hi - lo) / samples
    for _ in range(rounds):
        best = max(tried, key=lambda k: (tried[k], -k[0], -k[1]))
        bl, be = np.log10(best[0]), np.log10(best[1])
        cand = []
        for dl in (-step, 0.0, step):
            for de in (-step, 0.0, step):
                if dl == 0.0 and de == 0.0:
                    continue
                cand.append((float(10 ** np.clip(bl + dl, lo, hi)), float(10 ** np.clip(be + de, lo, hi))))
        score(cand)
        step /= 2
    best = max(tried, key=lambda k: (tried[k], -k[0], -k[1]))
    return best[0], best[1], tried[best], len(tried), history

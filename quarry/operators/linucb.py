"""LinUCB models fitted with Spark aggregations.

Disjoint LinUCB keeps one ridge regression per article:
A = I + sum x x^T, b = sum r x and theta = A^-1 b over the events that
showed the article.  The 36 + 6 sums are plain ``sum`` aggregates with
map-side combining; the 6 x 6 solves run per article in ``mapInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.operators.learners import DIM, HYB, TIE_DECIMALS, Catalogue, HybridLearner, LinUCBLearner, features_from_arrow

# Scores of visitors and articles that a task holds at a time.
SCORED = 1 << 18

FIT_SCHEMA = "article_id INT, n BIGINT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, theta ARRAY<DOUBLE>"


def linucb_sums(events: DataFrame) -> DataFrame:
    """(article_id, n, xx, rx): per shown article, sum x x^T (36, row by row) and sum r x."""
    x = F.col("features")
    r = F.col("clicked").cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"_xx{i}{j}") for i in range(DIM) for j in range(DIM)]
    aggs += [F.sum(r * x[i]).alias(f"_rx{i}") for i in range(DIM)]
    g = events.groupBy(F.col("action").alias("article_id")).agg(*aggs)
    return g.select("article_id", "n",
                    F.array(*[F.col(f"_xx{i}{j}") for i in range(DIM) for j in range(DIM)]).alias("xx"),
                    F.array(*[F.col(f"_rx{i}") for i in range(DIM)]).alias("rx"))


def linucb_fit(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(article_id, n, a, b, theta) for every catalogue article.

    Articles never shown have a = I, b = 0 and theta = 0.
    """
    ship_package(events.sparkSession)
    sums = linucb_sums(events)
    joined = catalogue.select("article_id").join(sums, "article_id", "left")

    def solve(batches):
        eye = np.eye(DIM).ravel()
        for pdf in batches:
            n = pdf["n"].fillna(0).astype("int64").to_numpy()
            a = np.stack([eye + (np.asarray(v) if v is not None else 0.0) for v in pdf["xx"]]) if len(pdf) else np.zeros((0, HYB))
            b = np.stack([np.asarray(v) if v is not None else np.zeros(DIM) for v in pdf["rx"]]) if len(pdf) else np.zeros((0, DIM))
            theta = np.linalg.solve(a.reshape(-1, DIM, DIM), b[:, :, None])[:, :, 0] if len(pdf) else b
            yield pd.DataFrame({"article_id": pdf["article_id"], "n": n, "a": list(a), "b": list(b), "theta": list(theta)})

    return joined.mapInPandas(solve, FIT_SCHEMA)


def disjoint_learner_from(events_pdf_sums: list, catalogue: Catalogue, alpha: float) -> LinUCBLearner:
    """A LinUCB learner whose statistics are the given (article_id, xx, rx) sums."""
    lrn = LinUCBLearner(catalogue, alpha)
    for art, n, xx, rx in events_pdf_sums:
        j = catalogue.lookup(np.array([art]))[0]
        if j >= 0:
            lrn.A[j] += np.asarray(xx).reshape(DIM, DIM)
            lrn.b[j] += np.asarray(rx)
            lrn.m[j] += n
    return lrn


def fit_disjoint(events: DataFrame, catalogue: Catalogue, alpha: float) -> LinUCBLearner:
    """Fit disjoint LinUCB statistics on ``events`` (shown articles) with Spark sums."""
    rows = linucb_sums(events).collect()
    return disjoint_learner_from([(r["article_id"], r["n"], r["xx"], r["rx"]) for r in rows], catalogue, alpha)


def fit_hybrid(spark, events: DataFrame, catalogue: Catalogue, alpha: float) -> HybridLearner:
    """Fit hybrid LinUCB statistics on ``events`` whose action is in the catalogue.

    Per-partition partial sums are computed in NumPy and reduced per article
    by Spark before they reach the driver.
    """
    from quarry.operators.replay import STATS_SCHEMA, SHARED_KEY, _absorb, sum_vectors
    from quarry.operators.learners import features_matrix

    ship_package(spark)
    bc = spark.sparkContext.broadcast(catalogue)

    def partial(batches):
        cat = bc.value
        acc, shared = {}, None
        for pdf in batches:
            idx = cat.lookup(pdf["action"].to_numpy(dtype=np.int64))
            keep = idx >= 0
            if not keep.any():
                continue
            X = features_matrix(pdf["features"])[keep]
            r = pdf["clicked"].to_numpy(dtype=np.float64)[keep]
            uniq, sums, sh = HybridLearner.grouped_stats(cat, idx[keep], X, r)
            for k, v in zip(uniq, sums):
                acc[int(k)] = v if int(k) not in acc else acc[int(k)] + v
            shared = sh if shared is None else shared + sh
        if shared is None:
            return
        keys = sorted(acc) + [SHARED_KEY]
        vecs = [acc[k].tolist() for k in keys[:-1]] + [shared.tolist()]
        yield pd.DataFrame({"learner": 0, "key": keys, "vec": vecs})

    rows = sum_vectors(events.select("features", "action", "clicked").mapInPandas(partial, STATS_SCHEMA),
                       ["learner", "key"]).collect()
    bc.unpersist()
    lrn = HybridLearner(catalogue, alpha)
    _absorb(lrn, [(r["key"], np.asarray(r["vec"])) for r in rows])
    return lrn


def recommend(visitors: DataFrame, learner: LinUCBLearner, offers: np.ndarray, k: int = 5) -> DataFrame:
    """(visitor_id, rnk, article_id, score): the ``k`` of the articles on offer that score highest for each visitor.

    ``visitors`` is (visitor_id, features) and ``offers`` holds article ids.  Scores equal to 9 decimal places tie, and
    the smaller id comes first.  With fewer than ``k`` articles on offer, all are listed.
    """
    ship_package(visitors.sparkSession)
    at = learner.cat.lookup(np.unique(offers))
    at = at[at >= 0]
    bc = visitors.sparkSession.sparkContext.broadcast((learner.cat.ids[at], learner.freeze(), at))

    def run(batches):
        ids, model, at = bc.value
        top = min(k, len(ids))
        for rb in batches:
            # Some rows at a time, so that memory does not grow with the number of offers.
            for start in range(0, rb.num_rows if top else 0, step := max(1, SCORED // max(1, len(ids)))):
                part = rb.slice(start, step)
                X = features_from_arrow(part.column(1))
                scores = model.score(np.repeat(np.arange(len(X)), len(at)), np.tile(at, len(X)), X).reshape(len(X), -1)
                best = np.argsort(-np.round(scores, TIE_DECIMALS), axis=1, kind="stable")[:, :top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), top)), pa.array(np.tile(np.arange(1, top + 1, dtype=np.int32), len(X))),
                     pa.array(ids[best].ravel().astype(np.int32)), pa.array(np.take_along_axis(scores, best, 1).ravel())],
                    names=["visitor_id", "rnk", "article_id", "score"])

    return visitors.select("visitor_id", "features").mapInArrow(run, "visitor_id BIGINT, rnk INT, article_id INT, score DOUBLE")

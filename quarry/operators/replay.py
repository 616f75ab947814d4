"""Replay evaluation of bandit policies on a logged click log.

Replay (Li et al. 2011) walks the log; the policy picks one candidate per
event and only events whose logged action equals the pick count, and only
they teach the policy.  Because a pick depends on earlier matches, which
depend on earlier picks, three execution forms are offered:

* ``decide``: a policy that does not learn during the run, fully parallel.
* ``replay_batched``: one global learner refreshed between blocks of events.
  The learner's state is a few numbers per catalogue article.  A learner that ignores the visitor picks the same article for all
  events of a block with the same candidates, so it is replayed over counts of
  such events.  Others are replayed part by part: a task takes a learner through
  the blocks of one part of the log and hands it on to the next part.
* ``replay_by_segment``: one independent learner per segment, updated after
  every event.  Rows are hash-partitioned by segment and sorted by ``seq``
  inside the partition; the task streams through them in Arrow batches, so
  memory holds only the learners, never a whole segment.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpointed, scratch_path, ship_package
from quarry.operators.learners import (TIE_DECIMALS, Catalogue, Prepared, choose_prepared, features_from_arrow,
                                      features_matrix, list_buffers, prepare)

# Upper bound on the numbers shipped to tasks in one broadcast model.
MAX_BROADCAST_VALUES = 1 << 24


def load_catalogue(catalogue_df: DataFrame, max_articles: int = 1 << 20) -> Catalogue:
    """Collect the catalogue (article_id, features) after checking its size."""
    n = catalogue_df.count()
    if n > max_articles:
        raise ValueError(f"catalogue has {n} articles, more than the {max_articles} a broadcast model may hold")
    pdf = catalogue_df.select("article_id", "features").toPandas()
    feats = features_matrix(pdf["features"]) if n else np.zeros((0, 6))
    return Catalogue(pdf["article_id"].to_numpy(), feats)


def _col(rb, name):
    return rb.column(rb.schema.get_field_index(name))


def decide(spark: SparkSession, log: DataFrame, catalogue: Catalogue, model,
           keep: Sequence[str] = ("seq", "action", "clicked")) -> DataFrame:
    """Add ``chosen`` and ``score`` (the frozen model's pick per event) and ``matched``."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast((catalogue, model))
    keep = list(keep)
    fields = [log.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("chosen", T.IntegerType()), T.StructField("score", T.DoubleType())])
    cols = list(dict.fromkeys(keep + ["features", "candidates"]))

    def run(batches):
        cat, mdl = bc.value
        for rb in batches:
            X = features_from_arrow(_col(rb, "features"))
            prep = prepare(*list_buffers(_col(rb, "candidates")), cat)
            has, chosen, best = choose_prepared(prep, X, mdl)
            arrays = [_col(rb, c) for c in keep]
            arrays += [pa.array(chosen.astype(np.int32), mask=~has), pa.array(best, mask=~has)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["chosen", "score"])

    return (log.select(*cols).mapInArrow(run, schema)
            .withColumn("matched", F.coalesce(F.col("chosen") == F.col("action"), F.lit(False))))


def frozen_counters(spark: SparkSession, log: DataFrame, catalogue: Catalogue, models: Sequence) -> DataFrame:
    """(model, lines, evaluations, clicks, ctr) of several frozen models replayed over the same log.

    One pass: each Arrow batch's candidates are prepared once and scored by
    every model; tasks emit per-batch counts, which Spark sums per model.
    The counters equal ``replay_ctr(decide(...), 0)`` of each model.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((catalogue, list(models)))

    def run(batches):
        cat, mdls = bc.value
        for rb in batches:
            X = features_from_arrow(_col(rb, "features"))
            prep = prepare(*list_buffers(_col(rb, "candidates")), cat)
            action = _col(rb, "action").to_numpy(zero_copy_only=False)
            reward = _col(rb, "clicked").to_numpy(zero_copy_only=False)
            counts = []
            for mdl in mdls:
                has, chosen, _ = choose_prepared(prep, X, mdl)
                m = has & (chosen == action)
                counts.append((m.sum(), (m & reward.astype(bool)).sum()))
            k = len(mdls)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k, dtype=np.int32)), pa.array(np.full(k, rb.num_rows, dtype=np.int64)),
                 pa.array(np.array([c[0] for c in counts], dtype=np.int64)),
                 pa.array(np.array([c[1] for c in counts], dtype=np.int64))],
                names=["model", "_n", "_e", "_c"])

    parts = (log.select("features", "candidates", "action", "clicked")
             .mapInArrow(run, "model INT, _n BIGINT, _e BIGINT, _c BIGINT"))
    sums = parts.groupBy("model").agg(F.sum("_n").alias("lines"), F.sum("_e").alias("evaluations"),
                                      F.sum("_c").alias("clicks"))
    every = spark.range(len(models)).select(F.col("id").cast("int").alias("model"))
    return (every.join(sums, "model", "left")
            .select("model", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "evaluations", "clicks")])
            .withColumn("ctr", F.when(F.col("evaluations") > 0, F.col("clicks") / F.col("evaluations"))))


# ---- one global learner, refreshed between blocks -----------------------------------

STATS_SCHEMA = T.StructType([
    T.StructField("learner", T.IntegerType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])
SHARED_KEY = -1


def _sum_by_index(idx: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    uniq, inv = np.unique(idx, return_inverse=True)
    out = np.zeros((len(uniq), values.shape[1]))
    np.add.at(out, inv, values)
    return uniq, out


def sum_vectors(df: DataFrame, keys: Sequence[str], vec: str = "vec") -> DataFrame:
    """Element-wise sums of an array column per key (map-side combined)."""
    return (df.select(*keys, F.posexplode(vec).alias("_i", "_x"))
            .groupBy(*keys, "_i").agg(F.sum("_x").alias("_x"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_x"))).alias("_s"))
            .select(*keys, F.transform("_s", lambda s: s["_x"]).alias(vec)))


@dataclass
class BatchedRun:
    """Result of ``replay_batched``: per learner its counters and, if asked for, the model of each block.

    ``step_counts[i]`` holds learner i's (events, matches, clicked matches) of
    every ``steps[i]`` events, in order.
    """
    lines: list[int]
    evaluations: list[int]
    clicks: list[int]
    block_models: list[list] = field(default_factory=list)
    steps: list[int] = field(default_factory=list)
    step_counts: list = field(default_factory=list)


def replay_batched(spark: SparkSession, log: DataFrame, catalogue: Catalogue,
                   learners: Sequence[tuple[object, int]], keep_models: bool = False,
                   segments: Sequence[int] | None = None) -> BatchedRun:
    """Replay several learners, each refreshed every ``batch_size`` events.

    Block k of a learner holds seq in ((k-1) B, k B]; its picks use only
    matches of earlier blocks.  Learners that ignore the visitor are replayed
    over counted events if these are few enough for the driver; all others
    share one pass over the log.  With ``segments``, one for each learner, a
    learner sees only the events of its own ``segment``, a column of the log;
    blocks are still cut from the whole log.
    """
    segments = list(segments) if segments else [None] * len(learners)
    counted = [i for i, (lrn, _) in enumerate(learners) if lrn.ignores_visitor]
    step = math.gcd(*[int(learners[i][1]) for i in counted])
    pools = pool_counts(log, step, ["segment"] if segments[0] is not None else []) if counted else None
    if pools is None:
        counted = []
    rest = [i for i in range(len(learners)) if i not in counted]
    runs = {}
    for segment in dict.fromkeys(segments[i] for i in counted):
        those = [i for i in counted if segments[i] == segment]
        events = pools if segment is None else pools.filter(pc.equal(pools["segment"], segment))
        runs |= zip(those, _replay_pools(events, catalogue, [learners[i] for i in those], step, keep_models))
    if rest:
        runs |= zip(rest, _replay_parts(spark, log, catalogue, [learners[i] for i in rest], keep_models, [segments[i] for i in rest]))
    runs = [runs[i] for i in range(len(learners))]
    totals = [counts.sum(axis=0).tolist() for _, counts, _ in runs]
    return BatchedRun(*[[t[c] for t in totals] for c in range(3)], block_models=[models for *_, models in runs],
                      steps=[step for step, *_ in runs], step_counts=[counts for _, counts, _ in runs])


# Most rows of counted events that the driver holds.
MAX_POOL_ROWS = 1 << 22


def pool_counts(log: DataFrame, step: int, keys: Sequence[str] = ()) -> pa.Table | None:
    """(block, *keys, candidates, action, events, clicks) of every ``step`` events in block order; None if these are too many."""
    pools = checkpointed(log.groupBy(F.floor((F.col("seq") - 1) / step).alias("block"), *keys, "candidates", "action")
                         .agg(F.count(F.lit(1)).alias("events"), F.count_if("clicked").alias("clicks")))
    return pools.toArrow().sort_by("block") if pools.count() <= MAX_POOL_ROWS else None


def _replay_pools(pools: pa.Table, cat: Catalogue, learners: Sequence[tuple[object, int]], step: int, keep_models: bool) -> list[tuple]:
    """(step, counts per step, models) of each learner, from counted events."""
    block, action, events, clicks = (pools[c].to_numpy().astype(np.int64) for c in ("block", "action", "events", "clicks"))
    candidates = pools["candidates"].combine_chunks()
    n_steps = int(block[-1]) + 1 if len(block) else 0
    out = []
    for lrn, batch_size in learners:
        counts, models = np.zeros((n_steps, 3), dtype=np.int64), []
        np.add.at(counts[:, 0], block, events)
        per_batch = int(batch_size) // step
        for first in range(0, n_steps, per_batch):
            if keep_models:
                models.append(lrn.freeze())
            a, b = np.searchsorted(block, [first, first + per_batch])
            has, chosen, _ = choose_prepared(prepare(*list_buffers(candidates.slice(a, b - a)), cat), np.zeros((b - a, 0)), lrn)
            match = a + np.flatnonzero(has & (chosen == action[a:b]))
            np.add.at(counts, (block[match, None], [1, 2]), np.stack([events[match], clicks[match]], axis=1))
            lrn.absorb(*_sum_by_index(cat.lookup(action[match]), np.stack([events[match], clicks[match]], axis=1)))
        out.append((step, counts, models or [lrn.freeze()] if keep_models else []))
    return out


# Events in a part of the log, which one task replays for a learner.
PART_EVENTS = 1 << 19

# Articles of a catalogue that is handed to every part whole.
SMALL_CATALOGUE = 1 << 12


def _replay_parts(spark: SparkSession, log: DataFrame, catalogue: Catalogue, learners: Sequence[tuple[object, int]],
                  keep_models: bool, segments: Sequence[int | None], every_event: bool = False) -> list[tuple]:
    """(step, counts per step, models) of each learner, by one job for every ``PART_EVENTS`` events.

    The log is written once, as it comes, split into one folder per part (and segment).  A part's job has a task for each learner,
    which replays the part's blocks in order, refreshing the learner after each, and hands the learner on to the next
    part.  So the number of jobs does not depend on how often learners are refreshed, and no task holds more than a part.
    A task gets what its learner knows of the articles offered in the part and gives back those it learned about, and a
    refresh works out these alone, so the work grows with the log and not with the log times the catalogue.
    With ``every_event`` a learner learns from each match before it picks again, and its blocks only bound memory.
    """
    ship_package(spark)
    step = math.gcd(*[int(b) for _, b in learners])
    n_events = log.agg(F.max("seq")).first()[0] or 0
    counts = np.zeros((len(learners), -(-n_events // step), 3), dtype=np.int64)
    states = [(lrn, [], 0) for lrn, _ in learners]
    models = [[lrn.freeze()] if keep_models else [] for lrn, _ in learners]
    if n_events:
        path = scratch_path(spark, "replay-parts")
        segment = F.lit(0) if segments[0] is None else F.col("segment")
        part = F.floor((F.col("seq") - 1) / PART_EVENTS)
        (log.select("seq", "features", "action", "clicked", "candidates", part.cast("int").alias("part"), segment.cast("int").alias("segment"))
         .mapInArrow(_pack_parts, "part INT, segment INT, events BINARY, offered ARRAY<INT>")
         .write.partitionBy("part", "segment").parquet(path))
        parts = spark.read.parquet(path)
    for part in range(-(-n_events // PART_EVENTS)):
        here = parts.where(F.col("part") == part)
        offered = None if keep_models or len(catalogue) <= SMALL_CATALOGUE else _offered(here)
        sent, tasks = [], []
        for i, ((_, size), segment, (lrn, waiting, now)) in enumerate(zip(learners, segments, states)):
            if offered is not None:
                at = np.unique(catalogue.lookup(np.concatenate([offered, *[ids for ids, *_ in waiting]])))
                lrn = lrn.part(at[at >= 0])
            sent.append(spark.sparkContext.broadcast((lrn, waiting, now)))
            events = here.where(F.col("segment") == (segment or 0)).select("events")
            tasks.append(events.coalesce(1).mapInArrow(_part_kernel(sent[i], i, int(size), step, keep_models, every_event), "learner INT, replayed BINARY"))
        for i, replayed in side_by_side(tasks).collect():
            (learned, waiting, now), (first, found), made = pickle.loads(replayed)
            states[i][0].take_over(learned)
            states[i] = (states[i][0], waiting, now)
            counts[i, first:first + len(found)] += found
            models[i] += made
        for bc in sent:
            bc.destroy()
    return [(step, counts[i], models[i]) for i in range(len(learners))]


def side_by_side(tables: Sequence[DataFrame]) -> RDD:
    """The rows of all tables, each table worked out by tasks of its own.

    A union of DataFrames puts tables of one partition each into one common task, where they wait for each other.
    """
    return tables[0].sparkSession.sparkContext.union([t.rdd for t in tables])


def _offered(part: DataFrame) -> np.ndarray:
    """The articles that are candidates in a part of the packed log."""
    return part.select(F.explode("offered").alias("article_id")).distinct().toArrow()["article_id"].to_numpy().astype(np.int64)


def _pack_parts(batches):
    """The events of each part and segment in a batch as one value, which a task reads much faster than single rows.

    The articles offered in them stand beside it.
    """
    for rb in batches:
        part, segment = (_col(rb, c).to_numpy(zero_copy_only=False) for c in ("part", "segment"))
        for p, s in sorted(set(zip(part.tolist(), segment.tolist()))):
            own = rb.filter(pa.array((part == p) & (segment == s)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema) as stream:
                stream.write_batch(own)
            yield pa.RecordBatch.from_arrays([pa.array([p], type=pa.int32()), pa.array([s], type=pa.int32()),
                                              pa.array([sink.getvalue().to_pybytes()], type=pa.binary()),
                                              pa.array([_col(own, "candidates").flatten().unique().drop_null()], type=pa.list_(pa.int32()))],
                                             names=["part", "segment", "events", "offered"])


def _part_kernel(bc, i: int, size: int, step: int, keep_models: bool, every_event: bool):
    """Replays learner ``i`` over a part; gives what it learned, its counts from the part's first step on and its new models.

    The matches of a block wait until the next one begins, which may be in the next part.
    """
    def run(batches):
        learner, waiting, now = copy.deepcopy(bc.value)
        cat = learner.cat
        packed = [pa.ipc.open_stream(events.as_buffer()).read_all() for rb in batches for events in rb.column(0)]
        if not packed:
            return
        events = pa.concat_tables(packed).sort_by("seq").combine_chunks()
        seq, action = (events[c].to_numpy().astype(np.int64) for c in ("seq", "action"))
        clicked = events["clicked"].to_numpy().astype(bool)
        X = features_from_arrow(events["features"])
        hits, made, learned = np.zeros(len(seq), dtype=bool), [], np.zeros(len(cat), dtype=bool)
        block = (seq - 1) // size
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            offered = prepare(*list_buffers(events["candidates"].slice(a, b - a)), cat)
            if every_event:
                hits[a:b] = replay_events(learner, offered, X[a:b], action[a:b], clicked[a:b], cat)
                learned[cat.lookup(action[a:b][hits[a:b]])] = True
                continue
            if block[a] > now:
                for ids, *sums in waiting:
                    learner.absorb(cat.lookup(ids), *sums)
                    learned[cat.lookup(ids)] = True
                made += [learner.freeze()] * int(block[a] - now) if keep_models else []
                waiting, now = [], int(block[a])
            has, chosen, _ = choose_prepared(offered, X[a:b], learner)
            hits[a:b] = has & (chosen == action[a:b])
            at = a + np.flatnonzero(hits[a:b])
            if len(at):
                idx, *sums = grouped_stats(type(learner), cat, cat.lookup(action[at]), X[at], clicked[at].astype(np.float64))
                waiting.append((cat.ids[idx], *sums))
        steps = (seq - 1) // step
        found = np.stack([np.bincount(steps[m] - steps[0], minlength=steps[-1] - steps[0] + 1)
                          for m in (slice(None), hits, hits & clicked)], axis=1)
        result = pickle.dumps(((learner.part(np.flatnonzero(learned)), waiting, now), (int(steps[0]), found), made))
        yield pa.RecordBatch.from_arrays([pa.array([i], type=pa.int32()), pa.array([result], type=pa.binary())], names=["learner", "replayed"])
    return run


# Task rows that may go straight to the driver before Spark sums them.
MAX_DIRECT_PARTIALS = 64

STEP_SCHEMA = T.StructType([
    T.StructField("learner", T.IntegerType()), T.StructField("counters", T.ArrayType(T.DoubleType())),
    T.StructField("keys", T.ArrayType(T.IntegerType())), T.StructField("sums", T.ArrayType(T.DoubleType())),
    T.StructField("shared", T.ArrayType(T.DoubleType()))])


def _reduce_partials(partial: DataFrame) -> DataFrame:
    """Sum the task rows of a step per learner in Spark before they reach the driver."""
    width = (F.size("sums") / F.greatest(F.size("keys"), F.lit(1))).cast("int")
    counters = sum_vectors(partial.select("learner", F.col("counters").alias("vec")), ["learner"])
    shared = sum_vectors(partial.where(F.size("shared") > 0).select("learner", F.col("shared").alias("vec")),
                         ["learner"]).withColumnRenamed("vec", "shared")
    per_key = (partial.select("learner", "sums", width.alias("_w"), F.posexplode("keys").alias("_k", "key"))
               .select("learner", "key", F.slice("sums", F.col("_k") * F.col("_w") + 1, F.col("_w")).alias("vec")))
    packed = (sum_vectors(per_key, ["learner", "key"])
              .groupBy("learner").agg(F.array_sort(F.collect_list(F.struct("key", "vec"))).alias("_kv")))
    return (counters.withColumnRenamed("vec", "counters").join(shared, "learner", "left").join(packed, "learner", "left")
            .select("learner", "counters",
                    F.coalesce(F.transform("_kv", lambda e: e["key"]), F.array().cast("array<int>")).alias("keys"),
                    F.coalesce(F.flatten(F.transform("_kv", lambda e: e["vec"])), F.array().cast("array<double>")).alias("sums"),
                    F.coalesce("shared", F.array().cast("array<double>")).alias("shared")))


def grouped_stats(cls, cat, idx, X, r):
    """(articles, per-article sums, shared sums or None) of matched events for a learner class."""
    if hasattr(cls, "grouped_stats"):
        return cls.grouped_stats(cat, idx, X, r)
    uniq, sums = _sum_by_index(idx, cls.article_stats(cat, idx, X, r))
    sh = cls.shared_stats(cat, idx, X, r)
    return uniq, sums, (None if sh is None else sh.sum(axis=0))


def _absorb(learner, items):
    art = [(k, v) for k, v in items if k >= 0]
    shared = [v for k, v in items if k == SHARED_KEY]
    if art:
        idx = np.array([k for k, _ in art], dtype=np.int64)
        sums = np.stack([v for _, v in art])
        uniq, tot = _sum_by_index(idx, sums)
        learner.absorb(uniq, tot, np.sum(shared, axis=0) if shared else None)
    elif shared:
        learner.absorb(np.zeros(0, dtype=np.int64), None, np.sum(shared, axis=0))


class _MatchSums:
    """What several learners take from their matches in one task: sums per article and shared ones."""

    def __init__(self, n: int):
        self.articles: list[dict] = [{} for _ in range(n)]
        self.shared: list = [None] * n
        self.counters = np.zeros((n, 3))

    def add(self, i: int, cls, cat: Catalogue, actions: np.ndarray, X: np.ndarray, reward: np.ndarray) -> None:
        if not len(actions):
            return
        uniq, sums, shared = grouped_stats(cls, cat, cat.lookup(actions), X, reward)
        for k, v in zip(uniq.tolist(), sums):
            self.articles[i][k] = self.articles[i][k] + v if k in self.articles[i] else v
        if shared is not None:
            self.shared[i] = shared if self.shared[i] is None else self.shared[i] + shared

    def batch(self) -> pa.RecordBatch:
        """One row of STEP_SCHEMA per learner."""
        keys = [sorted(a) for a in self.articles]
        numbers = pa.list_(pa.float64())
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(len(keys), dtype=np.int32)),
            pa.array(self.counters.tolist(), type=numbers),
            pa.array(keys, type=pa.list_(pa.int32())),
            pa.array([np.concatenate([a[k] for k in ks]).tolist() if ks else [] for a, ks in zip(self.articles, keys)], type=numbers),
            pa.array([[] if s is None else s.tolist() for s in self.shared], type=numbers),
        ], names=["learner", "counters", "keys", "sums", "shared"])


def decide_all(log: DataFrame, catalogue: Catalogue, models: dict[str, object], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and, named after each frozen model, the candidate that it picks (null without a known one)."""
    ship_package(log.sparkSession)
    bc = log.sparkSession.sparkContext.broadcast((catalogue, models))
    keep = list(keep)

    def run(batches):
        cat, named = bc.value
        for rb in batches:
            X = features_from_arrow(_col(rb, "features"))
            prep = prepare(*list_buffers(_col(rb, "candidates")), cat)
            picks = [choose_prepared(prep, X, model) for model in named.values()]
            yield pa.RecordBatch.from_arrays(
                [_col(rb, c) for c in keep] + [pa.array(chosen.astype(np.int32), mask=~has) for has, chosen, _ in picks], names=keep + list(named))

    schema = T.StructType([log.schema[c] for c in keep] + [T.StructField(name, T.IntegerType()) for name in models])
    return log.select(*dict.fromkeys([*keep, "features", "candidates"])).mapInArrow(run, schema)


def learn_matches(picks: DataFrame, catalogue: Catalogue, learners: dict[str, object]) -> None:
    """Teach each learner, in one pass, the events of ``picks`` whose action is in the column of its name."""
    ship_package(picks.sparkSession)
    bc = picks.sparkSession.sparkContext.broadcast((catalogue, {name: type(lrn) for name, lrn in learners.items()}))

    def run(batches):
        cat, classes = bc.value
        sums = _MatchSums(len(classes))
        for rb in batches:
            X = features_from_arrow(_col(rb, "features"))
            action = _col(rb, "action").to_numpy(zero_copy_only=False).astype(np.int64)
            reward = _col(rb, "clicked").to_numpy(zero_copy_only=False).astype(np.float64)
            for i, (name, cls) in enumerate(classes.items()):
                m = _col(rb, name).is_valid().to_numpy(zero_copy_only=False) & (_col(rb, name).fill_null(0).to_numpy(zero_copy_only=False) == action)
                sums.add(i, cls, cat, action[m], X[m], reward[m])
        yield sums.batch()

    partial = picks.select("features", "action", "clicked", *learners).mapInArrow(run, STEP_SCHEMA)
    many = len(picks.inputFiles()) > MAX_DIRECT_PARTIALS
    made = list(learners.values())
    for r in (_reduce_partials(partial) if many else partial).collect():
        found = list(zip(r["keys"], np.reshape(r["sums"], (len(r["keys"]), -1)))) if r["keys"] else []
        _absorb(made[r["learner"]], found + ([(SHARED_KEY, np.asarray(r["shared"]))] if r["shared"] else []))
    bc.unpersist()


def batched_picks(spark: SparkSession, log: DataFrame, catalogue: Catalogue, block_models: list,
                  batch_size: int) -> DataFrame:
    """Per-event picks (seq, chosen, matched) of a batched replay, from the model of each block.

    The block models go to tasks in broadcast chunks bounded by
    ``MAX_BROADCAST_VALUES``; each chunk covers a range of blocks.
    """
    def size(m):
        return sum(np.asarray(v).size for v in vars(m).values() if isinstance(v, np.ndarray))

    ship_package(spark)
    chunks, cur, cur_size = [], [], 0
    for k, m in enumerate(block_models):
        s = size(m)
        if cur and cur_size + s > MAX_BROADCAST_VALUES:
            chunks.append(cur); cur, cur_size = [], 0
        cur.append(k); cur_size += s
    if cur:
        chunks.append(cur)
    parts = []
    for ks in chunks:
        lo, hi = ks[0] * batch_size, (ks[-1] + 1) * batch_size
        bc = spark.sparkContext.broadcast((catalogue, {k: block_models[k] for k in ks}))
        part = log.where((F.col("seq") > lo) & (F.col("seq") <= hi)).select("seq", "features", "action", "candidates")
        parts.append(part.mapInArrow(_block_pick_kernel(bc, batch_size),
                                      "seq BIGINT, action INT, chosen INT"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("seq", "chosen", F.coalesce(F.col("chosen") == F.col("action"), F.lit(False)).alias("matched"))


def _block_pick_kernel(bc, batch_size):
    def run(batches):
        cat, models = bc.value
        for rb in batches:
            seq = _col(rb, "seq").to_numpy(zero_copy_only=False).astype(np.int64)
            block = (seq - 1) // batch_size
            X = features_from_arrow(_col(rb, "features"))
            prep = prepare(*list_buffers(_col(rb, "candidates")), cat)
            has = np.zeros(rb.num_rows, dtype=bool)
            chosen = np.zeros(rb.num_rows, dtype=np.int64)
            for k in np.unique(block):
                m = block[prep.row] == k
                sub = Prepared(rb.num_rows, prep.row[m], prep.pos[m], prep.values[m], prep.idx[m])
                h, c, _ = choose_prepared(sub, X, models[int(k)])
                has |= h
                chosen = np.where(h, c, chosen)
            yield pa.RecordBatch.from_arrays(
                [_col(rb, "seq"), _col(rb, "action"), pa.array(chosen.astype(np.int32), mask=~has)],
                names=["seq", "action", "chosen"])
    return run


# ---- one learner per segment, updated after every event ------------------------------

# Arrow types of segment numbers, by the name of their Spark type.
_SEGMENTS = {"int": pa.int32(), "bigint": pa.int64()}


def segment_of(features) -> "F.Column":
    """1 plus the zero-based index of the largest of features 2 to 6 (lowest index on ties)."""
    tail = F.slice(features, 2, 5)
    return F.array_position(tail, F.array_max(tail)).cast("int")


def replay_by_segment(spark: SparkSession, log: DataFrame, catalogue: Catalogue,
                      make_learner: Callable[[Catalogue], object], segment_col: str = "segment",
                      every: int = 100, order_cols: Sequence[str] = ("seq",)) -> DataFrame:
    """Counters per segment of a per-event replay, one learner per segment.

    Returns (segment, lines, evaluations, clicks, final): a cumulative row
    after every ``every`` events of a segment and one final row per segment.
    A task holds one learner at a time, so there may be as many segments as visitors.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((catalogue, make_learner))
    order_cols = list(order_cols)
    stream = (log.select(F.col(segment_col).alias("segment"), *order_cols, "features", "action", "clicked", "candidates")
              .repartition("segment").sortWithinPartitions("segment", *order_cols))
    kind = stream.schema["segment"].dataType.simpleString()
    return stream.mapInArrow(_segment_kernel(bc, every, _SEGMENTS[kind]),
                             f"segment {kind}, lines BIGINT, evaluations BIGINT, clicks BIGINT, final BOOLEAN")


def segment_totals(spark: SparkSession, log: DataFrame, catalogue: Catalogue, make_learner: Callable[[Catalogue], object]) -> DataFrame:
    """(segment, lines, evaluations, clicks) of a per-event replay with one learner for each of a few large segments.

    Equals the final rows of ``replay_by_segment``, but no task sorts a whole segment: learners go through the log part by part.
    """
    segments = sorted(r["segment"] for r in log.select("segment").distinct().collect())
    learners = [(make_learner(catalogue), SLICE) for _ in segments]
    runs = _replay_parts(spark, log, catalogue, learners, False, segments, every_event=True) if segments else []
    return spark.createDataFrame([(s, *counts.sum(axis=0).tolist()) for s, (_, counts, _) in zip(segments, runs)],
                                 "segment INT, lines BIGINT, evaluations BIGINT, clicks BIGINT")


# Events of the log whose candidates a task of ``segment_totals`` prepares at a time.
SLICE = 10_000

# Events that are scored in one call while a learner waits for its next match.
RUN = 64


def replay_events(learner, p: Prepared, X: np.ndarray, action: np.ndarray, clicked: np.ndarray, cat: Catalogue) -> np.ndarray:
    """Which events a learner matches when it learns from each match before it picks again.

    Its scores change only when it learns, so a run of events is scored at once and holds up to the first match
    that changes them.
    """
    hits = np.zeros(len(action), dtype=bool)
    bounds = np.searchsorted(p.row, np.arange(len(action) + 1))
    at = cat.lookup(action)
    first = 0
    while first < len(action):
        last = min(len(action), first + RUN)
        lo, hi = bounds[first], bounds[last]
        part = Prepared(last - first, p.row[lo:hi] - first, p.pos[lo:hi], p.values[lo:hi], p.idx[lo:hi])
        has, chosen, _ = choose_prepared(part, X[first:last], learner)
        for i in (first + np.flatnonzero(has & (chosen == action[first:last]))).tolist():
            hits[i] = True
            if learner.update_one(at[i], X[i], float(clicked[i])):
                last = i + 1
                break
        first = last
    return hits


def _segment_kernel(bc, every, kind):
    def run(batches):
        cat, make = bc.value
        now, learner, total = None, None, None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            out = []
            p = prepare(*list_buffers(_col(rb, "candidates")), cat)
            X = features_from_arrow(_col(rb, "features"))
            segment = _col(rb, "segment").to_numpy(zero_copy_only=False)
            action = _col(rb, "action").to_numpy(zero_copy_only=False).astype(np.int64)
            clicked = _col(rb, "clicked").to_numpy(zero_copy_only=False).astype(bool)
            cuts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1], True])
            for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                if segment[a] != now:
                    if now is not None:
                        out.append((now, *total.tolist(), True))
                    now, learner, total = int(segment[a]), make(cat), np.zeros(3, dtype=np.int64)
                lo, hi = np.searchsorted(p.row, [a, b])
                part = Prepared(b - a, p.row[lo:hi] - a, p.pos[lo:hi], p.values[lo:hi], p.idx[lo:hi])
                hits = replay_events(learner, part, X[a:b], action[a:b], clicked[a:b], cat)
                counts = total + np.cumsum(np.stack([np.ones(b - a, dtype=np.int64), hits, hits & clicked[a:b]], axis=1), axis=0)
                total = counts[-1]
                out += [(now, *row, False) for row in counts[counts[:, 0] % every == 0].tolist()]
            if out:
                yield _counter_batch(out, kind)
        if now is not None:
            yield _counter_batch([(now, *total.tolist(), True)], kind)
    return run


def _counter_batch(rows, kind):
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(cols[0], type=kind), *[pa.array(c, type=pa.int64()) for c in cols[1:4]], pa.array(cols[4], type=pa.bool_())],
        names=["segment", "lines", "evaluations", "clicks", "final"])

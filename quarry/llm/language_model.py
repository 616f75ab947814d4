"""Score whole documents with a gated recurrent language model.

The model predicts each word from all words before it.  Its output softmax has two steps, a class of words
and a word within the class; words outside the vocabulary form one class, within which a word's share of
the corpus decides.  Training is truncated backpropagation in NumPy: a first model comes from a small sample,
then every task trains its own copy on all of its documents, and Spark averages the copies by the words they
have seen.  Word counts, too, come from all training documents.  Scoring walks many documents at once and
carries each one's state from its first word to its last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hash_words, slices, split_words
from quarry.session import checkpointed, ship_package

CLASSES = 32
CLASS_WORDS = 128
HIDDEN = 16
HEAD = 200_000
_SLICE_BYTES = 1 << 23
_WINDOW = 16
_LANES = 128
_STEPS = 600
_ROUNDS = 2
_FAN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares in place of the logits ``x``."""
    x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


def _sum_rows(at: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    """Put the sum of the rows with the same ``at`` into that row of ``out``."""
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    out[at[order[first]]] = np.add.reduceat(rows[order], first)


@dataclass
class GatedModel:
    """Parameters; word ids run from 0 to CLASSES * CLASS_WORDS, the last of which stands for all other words."""

    p: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 1) -> GatedModel:
        """A model that gives every word its share of ``counts`` until it is trained."""
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        inside = counts[:-1].reshape(CLASSES, CLASS_WORDS) + 0.1
        return cls({"x": small(len(counts), 3 * HIDDEN), "u": small(HIDDEN, 2 * HIDDEN), "c": small(HIDDEN, HIDDEN),
                    "cw": np.zeros((HIDDEN, CLASSES + 1), np.float32), "cb": np.log(np.append(inside.sum(1), counts[-1] + 0.1)).astype(np.float32),
                    "ww": np.zeros((CLASSES, HIDDEN, CLASS_WORDS), np.float32), "wb": np.log(inside).astype(np.float32)})

    def step(self, word: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Take in the words and return the new states with the gates that made them."""
        x = self.p["x"][word]
        gates = _sigmoid(x[:, :2 * HIDDEN] + h @ self.p["u"])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ self.p["c"])
        return h + z * (c - h), z, r, c

    def log_chances(self, states: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log chance of each word after its state; for other words, of there being one."""
        kind = word // CLASS_WORDS
        logits = states @ self.p["cw"] + self.p["cb"]
        out = logits[np.arange(len(word)), kind] - np.log(np.exp(logits).sum(1))
        order = np.argsort(kind, kind="stable")
        for k, (a, b) in enumerate(zip(cuts := np.searchsorted(kind[order], np.arange(CLASSES + 1)), cuts[1:])):
            if a < b:
                at = order[a:b]
                logits = states[at] @ self.p["ww"][k] + self.p["wb"][k]
                out[at] += logits[np.arange(len(at)), word[at] % CLASS_WORDS] - np.log(np.exp(logits).sum(1))
        return out


def train_model(model: GatedModel, documents: list[np.ndarray], steps: int | None = None, rate: float = 0.01, lanes: int = _LANES) -> None:
    """Truncated backpropagation with Adam over lanes of documents (word ids, each ending with the end word).

    Windows of a lane follow one another, with the state carried over and cleared where a document starts.
    Without ``steps`` every word is seen once.
    """
    if not documents:
        return
    words = np.concatenate(documents)
    fresh = np.zeros(len(words), bool)
    fresh[np.cumsum([0, *map(len, documents[:-1])])] = True
    end = words[-1]
    given = np.where(fresh, end, np.concatenate([[end], words[:-1]]))
    lane = np.arange(lanes) * (len(words) // lanes)
    h = np.zeros((lanes, HIDDEN), np.float32)
    steps = steps or -(-len(words) // (lanes * _WINDOW))
    mean, spread = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    p = model.p
    for t in range(1, steps + 1):
        at = (lane[None, :] + np.arange(_WINDOW)[:, None] + (t - 1) * _WINDOW) % len(words)
        kept = []
        for row in at:
            before = h * ~fresh[row][:, None]
            h, z, r, c = model.step(given[row], before)
            kept.append((before, z, r, c, h))
        states, target = np.concatenate([k[4] for k in kept]), words[at].ravel()
        kind, rows = target // CLASS_WORDS, np.arange(len(target))
        g = {k: np.zeros_like(v) for k, v in p.items()}
        miss = _softmax(states @ p["cw"] + p["cb"])
        miss[rows, kind] -= 1
        g["cw"], g["cb"] = states.T @ miss, miss.sum(0)
        back = miss @ p["cw"].T
        order = np.argsort(kind, kind="stable")
        for k, i in enumerate(np.split(order, np.searchsorted(kind[order], np.arange(1, CLASSES + 1)))[:CLASSES]):
            if not len(i):
                continue
            miss = _softmax(states[i] @ p["ww"][k] + p["wb"][k])
            miss[np.arange(len(i)), target[i] % CLASS_WORDS] -= 1
            g["ww"][k], g["wb"][k] = states[i].T @ miss, miss.sum(0)
            back[i] += miss @ p["ww"][k].T
        back = back.reshape(_WINDOW, lanes, HIDDEN)
        later, moved = np.zeros_like(h), np.empty((_WINDOW, lanes, 3 * HIDDEN), np.float32)
        for i in range(_WINDOW - 1, -1, -1):
            before, z, r, c, _ = kept[i]
            d = back[i] + later
            dc = d * z * (1 - c * c)
            dm = dc @ p["c"].T
            dg = np.concatenate([d * (c - before) * z * (1 - z), dm * before * r * (1 - r)], 1)
            g["c"] += (r * before).T @ dc
            g["u"] += before.T @ dg
            moved[i, :, :2 * HIDDEN], moved[i, :, 2 * HIDDEN:] = dg, dc
            later = (d * (1 - z) + dm * r + dg @ p["u"].T) * ~fresh[at[i]][:, None]
        _sum_rows(given[at].ravel(), moved.reshape(-1, 3 * HIDDEN), g["x"])
        for k, v in g.items():
            v /= len(target)
            mean[k] += 0.1 * (v - mean[k])
            spread[k] += 0.01 * (v * v - spread[k])
            p[k] -= (rate * (1 - 0.9 * t / steps) * mean[k] / (1 - 0.9 ** t) / (np.sqrt(spread[k] / (1 - 0.99 ** t)) + 1e-6)).astype(np.float32)


def score_documents(model: GatedModel, word: np.ndarray, row: np.ndarray, rows: int, end: int) -> np.ndarray:
    """Natural log chance of each document's words and its end, with the state carried through the whole text."""
    size = np.bincount(row, minlength=rows)
    first = np.cumsum(size) - size
    order = np.argsort(-size, kind="stable")
    alive = np.searchsorted(-size[order], -np.arange(size.max(initial=0) + 1), "right")
    word = np.append(word, end)
    total, h, given = np.zeros(rows), np.zeros((rows, HIDDEN), np.float32), np.full(rows, end)
    states, targets, owners, held = [], [], [], 0
    for t, n in enumerate(alive.tolist()):
        at = order[:n]
        target = word[np.where(size[at] > t, first[at] + t, len(word) - 1)]
        h = model.step(given[:n], h[:n])[0]
        given = target
        states.append(h)
        targets.append(target)
        owners.append(at)
        held += n
        if held > 100_000 or t == len(alive) - 1:
            total += np.bincount(np.concatenate(owners), model.log_chances(np.concatenate(states), np.concatenate(targets)), rows)
            states, targets, owners, held = [], [], [], 0
    return total


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each hashed word occurs in all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for _, texts in slices(whole, "text", _SLICE_BYTES):
                word, n = np.unique(hash_words(split_words(texts)).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return _texts(docs).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int = HEAD) -> pd.DataFrame:
    """About ``limit`` of the most frequent words as (word, n), most frequent first; only these reach the driver.

    Where words of about equal frequency pass the limit, a hash decides between them.
    """
    level, draw = F.floor(8 * F.log2("n")), F.pmod(F.xxhash64("word"), F.lit(1 << 20))
    left, least, share = limit, -1, 0.0
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if r["count"] > left:
            least, share = r["level"], left / r["count"]
            break
        left -= r["count"]
    return (counts.where((level > least) | ((level == least) & (draw < share * (1 << 20)))).toPandas()
            .sort_values(["n", "word"], ascending=[False, True], ignore_index=True))


def _look_up(words: np.ndarray, head: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each hashed word is in the head, its count and its number in the model."""
    other = CLASSES * CLASS_WORDS
    if not len(head[0]):
        return np.zeros(len(words), bool), np.zeros(len(words), np.int64), np.full(len(words), other)
    at = np.minimum(np.searchsorted(head[0], words), len(head[0]) - 1)
    there = head[0][at] == words
    return there, np.where(there, head[1][at], 0), np.where(there, head[2][at], other)


def _examples(texts: pa.Array, head: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """The numbers of each text's words, with the end."""
    words = split_words(texts)
    ids = _look_up(hash_words(words).view(np.int64), head)[2]
    return [np.append(x, 0) for x in np.split(ids, np.searchsorted(words.row, np.arange(1, words.rows)))]


def _trained_everywhere(training: DataFrame, model: GatedModel, head: tuple[np.ndarray, ...]) -> GatedModel:
    """The model after every task has trained a copy on all of its documents: the mean of the copies, weighted by words.

    Copies are summed ``_FAN`` at a time, so neither a task nor the driver holds more of them, however many there are.
    """
    shared = training.sparkSession.sparkContext.broadcast((model, head))
    names, shapes = list(model.p), [v.shape for v in model.p.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, head = shared.value
        own, seen = GatedModel({k: v.copy() for k, v in first.p.items()}), 0
        for whole in batches:
            for _, texts in slices(whole, "text", _SLICE_BYTES):
                documents = _examples(texts, head)
                size = sum(map(len, documents))
                train_model(own, documents, rate=0.003, lanes=min(512, size // (20 * _WINDOW) + 1))
                seen += size
        if seen:
            total = np.concatenate([own.p[k].ravel() for k in names]).astype(np.float32) * np.float32(seen)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([float(seen)]), pa.array([total.tobytes()])],
                                             names=["copy", "seen", "total"])

    def add(some: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.float32) for x in some["total"]], axis=0, dtype=np.float64).astype(np.float32)
        return pd.DataFrame({"copy": [some["copy"].iloc[0] // _FAN], "seen": [some["seen"].sum()], "total": [total.tobytes()]})

    schema = "copy long, seen double, total binary"
    copies = checkpointed(_texts(training).mapInArrow(run, schema))
    while copies.count() > _FAN:
        copies = checkpointed(copies.groupBy(F.floor(F.col("copy") / _FAN)).applyInPandas(add, schema))
    found = copies.orderBy("copy").toPandas()
    if not len(found):
        return model
    mean = np.frombuffer(add(found)["total"][0], np.float32) / np.float32(found["seen"].sum())
    parts = np.split(mean, np.cumsum([math.prod(x) for x in shapes])[:-1])
    return GatedModel({k: v.reshape(x).copy() for k, v, x in zip(names, parts, shapes)})


def language_model_scores(docs: DataFrame, training: DataFrame, sample: int = 1500) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score): log10 chances of every whole text.

    A text's tokens are its lower-cased words and one end.  ``base_score`` uses smoothed word shares alone,
    ``score`` the recurrent model.  Both learn from all of ``training`` (doc_id, text); the model starts from about
    ``sample`` of its documents.  Null and empty texts consist of the end.  Repeated rows are scored, and learnt from,
    once each.  An empty ``training`` leaves all words equally unknown; empty ``docs`` give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ends = training.count()
    counts = checkpointed(count_words(training))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = total + ends, kinds + (ends > 0)
    top = frequent_words(counts)
    listed = CLASSES * CLASS_WORDS - 1
    number = np.minimum(np.arange(len(top)) + 1, listed + 1)
    own = np.zeros(listed + 2)
    own[0] = ends
    own[1:min(len(top), listed) + 1] = top["n"][:listed]
    own[-1] = tokens - own.sum()
    order = np.argsort(top["word"].to_numpy(), kind="stable")
    head = (top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], number[order])
    other_total = own[-1] + 0.1 * (max(0, kinds - listed) + 1)

    share = min(1.0, sample / max(1, ends))
    picked = _texts(training).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).toArrow().sort_by("doc_id")
    examples = [x for batch in picked.to_batches() for _, texts in slices(batch, "text") for x in _examples(texts, head)]
    model = GatedModel.start(own)
    train_model(model, examples, _STEPS)
    for turn in range(_ROUNDS):
        model = _trained_everywhere(training.where(F.pmod(F.xxhash64("doc_id"), F.lit(_ROUNDS)) == turn), model, head)
    shared = spark.sparkContext.broadcast((model, head))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, head = shared.value
        for whole in batches:
            for batch, texts in slices(whole, "text", _SLICE_BYTES):
                words = split_words(texts)
                hashes, rows = hash_words(words).view(np.int64), words.rows
                kinds, kind = np.unique(hashes, return_inverse=True)
                there, n, ids = (x[kind] for x in _look_up(kinds, head))
                logs = np.log10(n + 0.1)
                per_text = lambda keep, x=None: np.bincount(words.row[keep], None if x is None else x[keep], rows)
                chances = score_documents(model, ids, words.row, rows, 0) / np.log(10)
                rare = np.flatnonzero(~there)
                ends_at = np.searchsorted(words.row[rare], np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.bincount(words.row, minlength=rows) + 1), pa.array(per_text(there)),
                    pa.array(per_text(there, logs).astype(float)), pa.array(per_text(there & (ids > listed), logs).astype(float)),
                    pa.array(per_text(ids > listed)), pa.array(chances),
                    pa.ListArray.from_arrays(pa.array(ends_at), pa.array(hashes[rare]))],
                    names=["doc_id", "n_tokens", "known", "logs", "other_logs", "others", "chance", "rare"])

    scored = checkpointed(_texts(docs).mapInArrow(run, (
        "doc_id long, n_tokens long, known long, logs double, other_logs double, others long, chance double, rare array<long>")))
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("doc_id")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_logs")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    end_log = float(np.log10(ends + 0.1))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + zero("rare_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") + end_log - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("chance") + F.col("other_logs") + zero("rare_logs") - F.col("others") * float(np.log10(other_total))).alias("score"))

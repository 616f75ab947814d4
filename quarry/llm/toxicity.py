"""Toxic passages found by a linear-chain conditional random field over words.

Labels exist for documents, so the words to learn from are labelled first: those word beginnings that
explain the toxic documents and hardly occur in clean ones.  The field then reads each line as a chain
of words that are toxic or not; its forward-backward marginals give the offending spans, and the
strongest one gives the document's score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, hash_words, slices, split_words
from quarry.session import ship_package

FEATURES = 1 << 18
_CACHED_WORDS = 2_000_000
_CLEAR_OF_CLEAN = 20
_LEAST = 3
_OTHER_LINES = 6
_LONGEST_CHAIN = 200
_EDGE = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, its beginnings and its ending; the first is common to all words."""
    word = _EDGE.sub("", word.lower())
    parts = [f"={word}", *(f"{n}<{word[:n]}" for n in range(3, 7) if len(word) >= n), f">{word[-3:]}"]
    return [0, *(crc32(p.encode()) % (FEATURES - 1) + 1 for p in parts)]


class Chains:
    """Words in lines, laid out by their place so that all lines are walked at once; long lines make several chains."""

    def __init__(self, words: Words):
        breaks = np.flatnonzero(words.data == 10)
        line = np.searchsorted(breaks, words.start) + words.row
        new = np.concatenate([[True], line[1:] != line[:-1]])[:len(line)]
        place = np.arange(len(line)) - np.maximum.accumulate(np.where(new, np.arange(len(line)), 0))
        first = np.flatnonzero(place % _LONGEST_CHAIN == 0)
        size = np.diff(np.append(first, len(line)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        longest = int(size[0]) if len(size) else 0
        alive = np.searchsorted(-size, -np.arange(longest), "left")
        self.bounds = np.concatenate([[0], np.cumsum(alive)]).astype(int)
        self.order = np.concatenate([first[:n] + t for t, n in enumerate(alive)]) if longest else np.zeros(0, int)

    def marginals(self, emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds that each word is toxic, and the forward and backward log odds, in walking order.

        ``emission`` is the log odds of each word alone, ``moves`` the 2 x 2 weights of consecutive labels.
        """
        e = emission[self.order]
        ahead, back = e.copy(), np.zeros(len(e))
        b = self.bounds
        for t in range(1, len(b) - 1):
            a = ahead[b[t - 1]:b[t - 1] + b[t + 1] - b[t]]
            ahead[b[t]:b[t + 1]] += np.logaddexp(a + moves[1, 1], moves[0, 1]) - np.logaddexp(a + moves[1, 0], moves[0, 0])
        for t in range(len(b) - 3, -1, -1):
            n = b[t + 2] - b[t + 1]
            x = back[b[t + 1]:b[t + 2]] + e[b[t + 1]:b[t + 2]]
            back[b[t]:b[t] + n] = np.logaddexp(x + moves[1, 1], moves[1, 0]) - np.logaddexp(x + moves[0, 1], moves[0, 0])
        return ahead + back, ahead, back + e


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """Weights of the chain and the line that maps a document's strongest log odds to its score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    shift: float

    def __post_init__(self) -> None:
        self.known: dict[int, float] = {}

    def emissions(self, words: Words) -> np.ndarray:
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        kinds, first, kind = np.unique(hash_words(words), return_index=True, return_inverse=True)
        values = []
        for h, i in zip(kinds.tolist(), first.tolist()):
            value = self.known.get(h)
            if value is None:
                value = self.known[h] = float(self.weights[word_features(words.text(i))].sum())
            values.append(value)
        return np.array(values, float)[kind]


def _marked_words(kinds: list[str], kind: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words mark toxic documents, and which others may.

    Greedily, the beginnings that explain most of the documents not yet explained are marks.  Words as rare
    in clean documents that explain nothing new may be marks too, or just stand in copied passages.
    """
    pairs = np.unique(row.astype(np.int64) * len(kinds) + kind)
    in_toxic: dict[str, set[int]] = defaultdict(set)
    clean: Counter = Counter()
    starts = [[w] + [w[:n] for n in (4, 5, 6) if len(w) > n] for w in (_EDGE.sub("", k.lower()) for k in kinds)]
    for r, k in zip((pairs // len(kinds)).tolist(), (pairs % len(kinds)).tolist()):
        for s in starts[k]:
            if toxic[r]:
                in_toxic[s].add(r)
            else:
                clean[s] += 1
    ratio = max(1, (~toxic).sum()) / max(1, toxic.sum())
    useful = {s: rows for s, rows in in_toxic.items()
              if len(s) > 2 and len(rows) >= _LEAST and len(rows) * ratio >= _CLEAR_OF_CLEAN * (clean[s] + 0.05)}
    maybe = set(useful)
    marks, open_ = set(), set(np.flatnonzero(toxic).tolist())
    queue = {s: len(rows) for s, rows in useful.items()}
    while queue:
        s = max(queue, key=lambda x: (queue[x], -len(x), x))
        now = len(useful[s] & open_)
        if now < queue[s]:
            if now >= _LEAST:
                queue[s] = now
            else:
                del queue[s]
            continue
        marks.add(s)
        open_ -= useful.pop(s)
        del queue[s]
    return tuple(np.array([any(s in some for s in options) for options in starts], bool) for some in (marks, maybe))


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, rounds: int = 40, rate: float = 0.5, decay: float = 1e-6) -> ToxicityModel | None:
    """Fit the chain on labelled documents by adaptive gradient steps; None without both kinds of document."""
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return None
    words = split_words(texts)
    _, first, kind = np.unique(hash_words(words), return_index=True, return_inverse=True)
    kinds = [words.text(i) for i in first]
    marked, maybe = (m[kind] & toxic[words.row] for m in _marked_words(kinds, kind, words.row, toxic))
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start) + words.row
    use = np.isin(line, line[marked]) | (line % _OTHER_LINES == 0)
    part = Words(words.data, words.start[use], words.end[use], words.row[use], words.rows)
    features = [word_features(k) for k in kinds]
    owner, flat = np.repeat(np.arange(len(kinds)), [len(f) for f in features]), np.concatenate(features)
    chains, kind_used = Chains(part), kind[use]
    b, truth, sure = chains.bounds, marked[use][chains.order].astype(float), (marked | ~maybe)[use][chains.order]
    here = np.arange(b[1], len(truth))
    before = here - np.repeat(np.diff(b)[:-1], np.diff(b)[1:])
    true_moves = np.array([[((truth[before] == i) & (truth[here] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    weights[0] = -2.0
    seen, seen_moves = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    scale = 1 / max(1.0, truth.sum())
    for _ in range(rounds):
        emission = np.bincount(owner, weights[flat], len(kinds))[kind_used]
        odds, ahead, back = chains.marginals(emission, moves)
        miss = np.zeros(len(kind_used))
        miss[chains.order] = sure * (truth - _sigmoid(odds))
        slope = np.bincount(flat, np.bincount(kind_used, miss, len(kinds))[owner], FEATURES) * scale - decay * weights
        joint = np.stack([i * ahead[before] + j * back[here] + moves[i, j] for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        slope_moves = (true_moves - (joint / joint.sum(0)).sum(1).reshape(2, 2)) * scale
        seen += slope ** 2
        seen_moves += slope_moves ** 2
        weights += rate * slope / np.sqrt(seen)
        moves += 0.2 * rate * slope_moves / np.sqrt(seen_moves)
    top = np.full(words.rows, -40.0)
    chains = Chains(words)
    np.maximum.at(top, words.row[chains.order], chains.marginals(np.bincount(owner, weights[flat], len(kinds))[kind], moves)[0])
    slope, shift = _calibrate(top, toxic)
    return ToxicityModel(weights.astype(np.float32), moves, slope, shift)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and shift of a logistic curve through (x, y), lightly held to 1 and 0."""
    design, p = np.stack([np.clip(x, -20, 20), np.ones(len(x))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        q = _sigmoid(design @ p)
        hessian = (design * (q * (1 - q))[:, None]).T @ design + np.eye(2)
        p = p + np.clip(np.linalg.solve(hessian, design.T @ (y - q) - (p - [1, 0])), -1, 1)
    return max(0.0, float(p[0])), float(p[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1500) -> DataFrame:
    """(doc_id, score, spans): the chance that each whole text is toxic, and where.

    ``labels`` (doc_id, toxic) names the documents to learn from; of each kind, the ``most`` with the
    smallest hash of their id are read, which bounds the fit.  ``spans`` lists (start, length) in characters
    of the words that are more likely toxic than not.  Null and empty texts have no spans and the lowest
    score; without labels of both kinds every score is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = None
    for value in (0, 1):
        some = (labels.where(F.col("toxic") == value).select("doc_id", "toxic").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    model = fit_toxicity(sample["text"].combine_chunks().cast(pa.large_string()).fill_null(""),
                         sample["toxic"].to_numpy() == 1) if len(sample) else None
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch, part in slices(whole, "text"):
                words = split_words(part)
                top, spans = np.full(words.rows, -40.0), [[] for _ in range(words.rows)]
                if model is not None and len(words.start):
                    chains = Chains(words)
                    odds = np.empty(len(words.start))
                    odds[chains.order] = chains.marginals(model.emissions(words), model.moves)[0]
                    np.maximum.at(top, words.row, odds)
                    found = np.flatnonzero(odds > 0)
                    if len(found):
                        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                        bytes_before = np.cumsum([0, *(len(t.as_buffer()) for t in part)])
                        for i in found.tolist():
                            r, at = int(words.row[i]), int(chars[words.start[i]])
                            spans[r].append({"start": at - int(chars[bytes_before[r]]), "length": int(chars[words.end[i]]) - at})
                score = _sigmoid(model.slope * np.clip(top, -20, 20) + model.shift) if model else np.zeros(words.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(score), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))],
                    names=["doc_id", "score", "spans"])

    return texts.mapInArrow(run, "doc_id long, score double, spans array<struct<start: int, length: int>>")

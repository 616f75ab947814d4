"""Hard negatives, nearest neighbours and importance resampling against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import importance, nearest
from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.importance import resample
from quarry.llm.nearest import nearest_neighbours

VECTORS = "vec_id long, embedding array<double>, label int, score string, width string, rank int"
# Rows that cannot be compared, with the columns above that clash with those of the results.
UNUSABLE = [None, [], [None, 1.0, 2.0], [math.nan, 1.0, 2.0], [math.inf, 1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors in three groups, copies, scaled copies, zeros, short ones, and unusable rows."""
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.normal(size=(700, 8)) + 3 * rng.normal(size=8) for _ in range(3)])
    rows[100:400] = rows[100]
    rows[400:420] = 2 * rows[401]
    rows[420:425] = 0
    found = [(i, r.tolist(), None if i % 97 == 1 else i % 4, "x", "y", 0) for i, r in enumerate(rows)]
    found += [(3000 + i, [1.0, float(i), 2.0], i % 2, "x", "y", 0) for i in range(60)]
    found += [(5000 + 10 * i, v, 1, "x", "y", 0) for i, v in enumerate(UNUSABLE)] + [(None, [1.0] * 8, 1, "x", "y", 0), found[10], found[10]]
    return spark.createDataFrame(found, VECTORS)


def usable(df, labelled):
    """{width: (ids, vectors, labels)} without unusable and repeated rows, in id order."""
    rows = {r["vec_id"]: r for r in df.collect() if r["vec_id"] is not None and r["embedding"]
            and all(x is not None and math.isfinite(x) for x in r["embedding"]) and (r["label"] is not None or not labelled)}
    widths = {len(r["embedding"]) for r in rows.values()}
    return [tuple(np.array([r[c] for _, r in sorted(rows.items()) if len(r["embedding"]) == w]) for c in ("vec_id", "embedding", "label")) for w in widths]


def test_hard_negatives_equal_brute_force(vectors):
    want = []
    for ids, rows, labels in usable(vectors, True):
        scores = (whole := np.floor(256 * rows).astype(np.int64)) @ whole.T
        for i in np.flatnonzero(ids % 10 == 0):
            s = scores[i]
            same = np.flatnonzero((labels == labels[i]) & (ids != ids[i]))
            for j in same[np.lexsort((ids[same], -s[same]))][:5]:
                far = np.flatnonzero((labels != labels[i]) & (50 * s[j] <= 100 * s) & (100 * s <= 95 * s[j]))
                want += [(ids[i], ids[j], k + 1, ids[n], s[j], s[n]) for k, n in enumerate(far[np.lexsort((ids[far], -s[far]))][:3])]
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 1000
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_nearest_neighbours_reach_the_recall(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 64)
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits, asked = 0, set()
    for ids, rows, _ in usable(vectors, False):
        ids, rows = ids[np.abs(rows).sum(1) > 0], rows[np.abs(rows).sum(1) > 0]
        norm = np.linalg.norm(rows, axis=1)
        for i in np.flatnonzero(ids % 10 == 0):
            cosine = rows @ rows[i] / norm / norm[i]
            found = got[ids[i]]
            asked.add(ids[i])
            assert [f[0] for f in found] == [1, 2, 3, 4, 5] and ids[i] not in [f[1] for f in found]
            assert found == sorted(found, key=lambda f: (-f[2], f[1]))
            assert np.allclose([f[2] for f in found], cosine[np.searchsorted(ids, [f[1] for f in found])], rtol=0, atol=1e-14)
            cosine[i] = -2
            hits += sum(f[2] >= np.sort(cosine)[-5] - 1e-14 for f in found)
    assert set(got) == asked and hits >= 0.9 * 5 * len(asked)
    # The smallest ids come first among copies.
    assert [f[1] for f in got[200]] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_tree_visits_every_leaf_once_nearest_first():
    rows = nearest.unit_rows(list(np.random.default_rng(1).normal(size=(500, 6))))
    tree = nearest.ClusterTree(rows, 20)
    leaves = tree.assign(rows)
    assert len(set(leaves.tolist())) == len(tree.leaves) == 20
    for row, leaf in zip(rows[:50], leaves):
        order = list(tree.visit(row))
        assert order[0] == leaf and sorted(order) == list(range(20))


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_plain_counts(spark):
    rng = np.random.default_rng(2)
    # Invented texts: random words, some of them only in a few texts, and odd ones.
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.5, rng.integers(1, 90)) % (50 + i)) for i in range(400)]
    texts += [None, "", " .,", "É" * 3000 + " Ab-c1 漢字" * 30, "one " * 30000, "x" * 99999, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, texts[1], 1, "x"), (3, texts[3], 1, "x")],
                                 "doc_id long, text string, weight int, rank string")
    target = spark.createDataFrame([(1, texts[5]), (2, None), (3, "w1 w2 w3 " * 40)], "item_id int, text string")
    corpus, wanted = Counter(), Counter()
    runs = [(r["doc_id"], *features(r["text"])) for r in docs.collect()]
    for _, _, f in runs:
        corpus.update(f)
    for r in target.collect():
        wanted.update(features(r["text"])[1])
    s, t = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10000)]
    want = []
    for i, n, f in runs:
        weight, score = sum(gains[b] for b in f), None
        if i is not None:
            h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(f), weight, score, n))
    pool = sorted((-w[3], w[0]) for w in want if w[4] >= 20 and w[0] is not None)
    got = resample(docs, target).collect()
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"], r["n_words"]) for r in got) == Counter(want)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"])
    assert drawn == [(k + 1, *p) for k, p in enumerate(pool[:5 * len(pool) // 100])] and len(drawn) > 5
    assert resample(docs.limit(0), target).count() == 0
    assert all(r["weight"] == 0 for r in resample(docs.where("text = ''"), target.limit(0)).collect())


def test_bit_planes_hold_signed_sums():
    rng = np.random.default_rng(4)
    gains = rng.integers(-9000, 12000, importance.BUCKETS)
    rows, buckets = np.sort(rng.integers(0, 300, 20000)), rng.integers(0, 40, 20000) ** 2
    assert (importance.weigh(rows, buckets, 300, importance.gain_planes(gains)) == np.bincount(rows, gains[buckets], 300)).all()

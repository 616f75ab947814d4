import random

import pytest


def _pairs(df):
    return {(r.id_a, r.id_b): r.jaccard for r in df.collect()}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    import random

    from quarry.operators.graph import connected_components

    rng = random.Random(7)
    ids = list(range(1, 1201))
    rng.shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(299)]            # a long path over shuffled ids
    edges += [(ids[300], ids[j]) for j in range(301, 500)]         # a large star
    edges += [(ids[j], ids[j + 1]) for j in range(500, 900, 2)]    # many separate pairs
    edges += [(rng.choice(ids[900:]), rng.choice(ids[900:])) for _ in range(250)]  # random, with loops
    edges += edges[:40] + [(b, a) for a, b in edges[40:80]]        # repeats in both directions
    edges += [(ids[1150], ids[1150])]                              # a node with only a self loop
    df = spark.createDataFrame(edges + [(None, ids[1151])], "a LONG, b LONG")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    want = _union_find(edges)
    assert got == want

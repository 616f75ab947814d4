"""Block-wise numbering and running totals against plain single-window results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.ordering import number_in_file_order, running_totals


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for f in ["a/2", "a/10", "b", "é", "A"]:
        for line in rng.sample(range(1, 200), 40):
            out.append((f, line, rng.randint(0, 3), rng.random() < 0.3))
    return out


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_numbering_matches_global_order(spark, rows, block):
    df = spark.createDataFrame(rows, "f string, line bigint, k int, c boolean")
    got = {(r.f, r.line): r.seq for r in number_in_file_order(df, "f", "line", block=block).collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(((f, l) for f, l, _, _ in rows),
                                                      key=lambda x: (x[0].encode("utf-8"), x[1])))}
    assert got == want


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_numbering_drops_repeated_lines(spark, rows, block):
    doubled = rows + rows[::3]
    df = spark.createDataFrame(doubled, "f string, line bigint, k int, c boolean")
    got = number_in_file_order(df, "f", "line", block=block, dedup=True).select("seq", "f", "line").collect()
    assert len(got) == len(rows)
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("block", [1, 5, 1000])
def test_running_totals_match_window(spark, rows, block):
    data = [(i + 1, k, c) for i, (_, _, k, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k int, c boolean")
    got = running_totals(df, ["k"], "seq", {"n": F.lit(1), "cl": F.col("c").cast("int")}, block=block)
    got = {r.seq: (r.n, r.cl) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.sum(F.col("c").cast("int")).over(w).alias("cl"))
    assert got == {r.seq: (r.n, r.cl) for r in want.collect()}
    glob = running_totals(df, [], "seq", {"i": F.lit(1)}, block=block)
    assert {r.seq: r.i for r in glob.collect()} == {s: s for s, _, _ in data}

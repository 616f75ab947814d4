import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from quarry.operators import text as ops
from quarry.plans import text as plans
from quarry.session import scratch_path
from quarry.sources.counts import parse_count_lines, read_count_files


@pytest.mark.parametrize("text,words", [
    ("don't", ["don", "t"]), ("café", ["caf"]), ("a1B", ["a", "b"]), ("", []), (None, []), ("123", []),
    ("Kelvin", ["elvin"]), ("İstanbul", ["stanbul"]), ("STRASSE straße", ["strasse", "stra", "e"]),
])
def test_tokenizer_edges(spark, text, words):
    df = spark.createDataFrame([("p", 1, text)], "path string, line_no bigint, text string")
    assert [r["word"] for r in ops.tokenize(df).orderBy("pos").collect()] == words


def _counts(spark):
    return spark.createDataFrame([("ant", 5), ("apple", 5), ("art", 9), ("axe", 3), ("bat", 1), ("bee", 2), ("cat", 10)],
                                 "word string, cnt bigint")


def test_dictionary_small_case(spark):
    c = _counts(spark)
    t1 = [(r.letter, r.word, r.cnt, r.rnk) for r in ops.concise_dictionary(c, 2, 9, 3).orderBy("letter", "rnk").collect()]
    assert t1 == [("a", "art", 9, 1), ("a", "ant", 5, 2), ("a", "apple", 5, 3), ("b", "bee", 2, 1)]
    t2 = [(r.letter, r.word, r.cnt, r.rnk) for r in ops.concise_dictionary_distinct(c, 2, 9, 3).orderBy("letter", "rnk").collect()]
    assert t2 == [("a", "art", 9, 1), ("a", "ant", 5, 2), ("a", "axe", 3, 3), ("b", "bee", 2, 1)]
    a2 = {r.letter: r.preview for r in ops.letter_preview(c, 2, 9).collect()}
    assert a2 == {"a": "ant 5apple 5", "b": "bee 2FALSE"}
    p2 = sorted((r.letter, r.word) for r in ops.count_range(c, 2, 9).collect())
    assert p2 == [("a", "ant"), ("a", "apple"), ("a", "art"), ("a", "axe"), ("b", "bee")]


def test_count_line_parsing(spark):
    lines = spark.createDataFrame([
        ("f", 1, "apple\t5"), ("f", 2, "a 1 b\t2"), ("f", 3, ""), ("f", 4, "lone"), ("f", 5, "x 12a"),
        ("f", 6, "x -3"), ("f", 7, "x 1e3"), ("f", 8, "x 4.0"), ("f", 9, "  y +7  "), ("f", 10, "z 99999999999"),
        ("f", 11, "n b 3"), ("f", 12, "   "), ("f", 13, "Apple 2147483647")], "path string, line_no bigint, line string")
    pairs, rejects = parse_count_lines(lines)
    got = sorted((r.line_no, r.pair, r.word, r.cnt) for r in pairs.collect())
    assert got == [(1, 1, "apple", 5), (2, 1, "a", 1), (2, 2, "b", 2), (6, 1, "x", -3), (9, 1, "y", 7),
                   (11, 1, "n b", 3), (13, 1, "Apple", 2147483647)]
    assert sorted(r.line_no for r in rejects.collect()) == [4, 5, 7, 8, 10]


def test_every_count_line_lands_once(spark, odd):
    from quarry.sources.tables import read_table
    lines = read_table(spark, odd, "count_lines")
    pairs, rejects = parse_count_lines(lines)
    keys_p = {(r.path, r.line_no) for r in pairs.select("path", "line_no").distinct().collect()}
    keys_r = {(r.path, r.line_no) for r in rejects.collect()}
    assert not keys_p & keys_r
    blank = {(r.path, r.line_no) for r in lines.where(F.trim(F.regexp_replace("line", "[\\t\\r\\n\\f]", " ")) == "").collect()}
    assert keys_p | keys_r | blank == {(r.path, r.line_no) for r in lines.collect()}


ORACLES = [
    ("word_count_job", plans.WORD_COUNT_SQL), ("tokenize_lines", plans.TOKENIZE_LINES_SQL),
    ("count_files_scan", plans.COUNT_FILES_SCAN_SQL), ("count_range", plans.COUNT_RANGE_SQL),
    ("concise_dictionary_job", plans.CONCISE_DICTIONARY_SQL),
    ("corpus_concise_dictionary", plans.CORPUS_CONCISE_DICTIONARY_SQL),
    ("concise_dictionary_distinct", plans.CONCISE_DICTIONARY_DISTINCT_SQL), ("letter_preview", plans.LETTER_PREVIEW_SQL),
    ("dictionary_update_job", plans.DICTIONARY_UPDATE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
def test_text_oracles(spark, sf001, name, sql):
    df = getattr(plans, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql)


def test_rejects_oracle(spark, sf001):
    assert_matches_sql(plans.count_lines_rejects(spark, sf001), sf001, plans.COUNT_LINES_REJECTS_SQL,
                       ["path", "line_no", "line"])


def test_word_count_files_round_trip(spark, odd):
    from quarry.sources.tables import read_table
    corpus = read_table(spark, odd, "corpus_lines")
    out = scratch_path(spark, "wc-test")
    back = plans.run_word_count(spark, corpus, out)
    direct = ops.word_count(corpus)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    assert back.where(~F.col("word").rlike("^[a-z]+$")).count() == 0
    # each part file is sorted by word
    for part in read_count_files(spark, out).groupBy("path").agg(F.collect_list(F.struct("line_no", "line")).alias("l")).collect():
        words = [x["line"].split("\t")[0] for x in sorted(part["l"], key=lambda x: x["line_no"])]
        assert words == sorted(words)
    with pytest.raises(Exception):
        plans.run_word_count(spark, corpus, out)


def test_word_count_ignores_case_and_sums(spark, odd):
    from quarry.sources.tables import read_table
    corpus = read_table(spark, odd, "corpus_lines")
    a = ops.word_count(corpus)
    ascii_upper = F.translate("text", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    b = ops.word_count(corpus.withColumn("text", ascii_upper))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.agg(F.sum("cnt")).first()[0] == ops.tokenize(corpus).count()


def test_text_scan_numbers_lines_across_splits(spark):
    from quarry.sources.text_files import text_scan
    out = scratch_path(spark, "text-scan-test")
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 20001)]
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.text(out)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = text_scan(spark, out)
        assert got.rdd.getNumPartitions() >= 1
        rows = sorted((r.line_no, r.text) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(lines, start=1))


def test_dictionary_job_reads_every_part_file(spark, odd):
    from quarry.sources.tables import read_table
    corpus = read_table(spark, odd, "corpus_lines")
    counts_dir = scratch_path(spark, "counts-parts")
    from quarry.sources.counts import write_counts
    write_counts(ops.word_count(corpus).repartition(3, "word"), counts_dir, ["word"], "cnt")
    assert len(spark.read.text(counts_dir).inputFiles()) == 3
    out = scratch_path(spark, "dict-from-files")
    got = plans.concise_dictionary_from_files(spark, counts_dir, out, 2, 50, 5)
    want = ops.concise_dictionary(ops.word_count(corpus), 2, 50, 5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    written = [r.value for r in spark.read.text(f"{out}/dictionary").collect()]
    assert len(written) == want.count() and all("\t" in w for w in written)


def test_text_files_in_a_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"Oak oak pine\r\n\rbirch\n")
    (tmp_path / "b.txt").write_bytes(b"pine OAK oak elm elm")
    (tmp_path / "c.txt").write_bytes(b"pine\n\n12\n")
    (tmp_path / "d.txt").write_bytes(b"\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    rows = {r.path.split("/")[-1]: tuple(r)[1:] for r in plans.describe_text_files(spark, str(tmp_path)).collect()}
    assert rows == {"a.txt": (3, 4, 3, ["birch", "oak", "pine"]), "b.txt": (1, 5, 3, ["elm", "oak", "pine"]),
                    "c.txt": (3, 1, 1, ["pine"]), "d.txt": (1, 0, 0, [])}


def test_words_are_counted_without_their_files_long_paths(spark, tmp_path, monkeypatch):
    seen, count = [], ops.file_keywords
    monkeypatch.setattr(ops, "file_keywords", lambda lines, *args: seen.append(lines) or count(lines, *args))
    for folder in ("a" * 200, "b" * 200):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.txt").write_text(f"fir {folder[0]}sh\n")
    found = plans.describe_text_files(spark, f"{tmp_path}/*")
    assert {r.path.split("/")[-2][0]: r.keywords for r in found.collect()} == {"a": ["ash"], "b": ["bsh"]}
    assert seen[0].agg(F.max(F.octet_length("path"))).first()[0] <= 32


def test_words_of_every_file_are_no_keywords(spark):
    lines = spark.createDataFrame([("x", "fir ash ash"), ("y", "fir"), ("y", None)], "path string, text string")
    rows = {r.path: (r.words, r.distinct_words, r.keywords) for r in ops.file_keywords(lines, 2, k=1).collect()}
    assert rows == {"x": (3, 2, ["ash"]), "y": (1, 1, [])}


def test_dictionary_update_feeds_the_next_one(spark, tmp_path):
    lines = lambda *rows: spark.createDataFrame([("f", i, x) for i, x in enumerate(rows)], "path string, line_no long, line string")
    text = spark.createDataFrame([("f", 1, "Ant bee bee"), ("f", 2, None)], "path string, line_no long, text string")
    counts = lines("ant\t4", "Ant\t9 bee\t1", "bee x", "ant 1")
    got = {r["word"]: tuple(r)[1:] for r in plans.run_dictionary_update(counts, text, str(tmp_path / "a"), 3, 9, 1).collect()}
    assert got == {"ant": ("a", 5, 1, 6, 1), "Ant": ("A", 9, 1, 9, 1), "bee": ("b", None, None, 3, 1)}
    assert spark.read.parquet(str(tmp_path / "a" / "rejects")).count() == 1
    written = plans.read_count_files(spark, str(tmp_path / "a" / "counts"))
    got = {r["word"]: tuple(r)[1:] for r in plans.run_dictionary_update(written, text, str(tmp_path / "b"), 3, 9, 1).collect()}
    assert got == {"ant": ("a", 6, 1, 7, 1), "Ant": ("A", 9, 1, 9, 1), "bee": ("b", 3, 1, 5, 1)}
    with pytest.raises(Exception, match="already exists"):
        plans.run_dictionary_update(written, text, str(tmp_path / "b"), 3, 9, 1)

"""The corpus operators against plain versions, on small invented texts and the smallest tables."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language, language_model, near_duplicates, packing, quality, sharding, toxicity, vectors
from quarry.llm.language_model import language_model_scores
from quarry.llm.licenses import RULES, SENTENCES, LicenceScanner, scan_licenses
from quarry.llm.mixing import mix_documents, mixing_rates
from quarry.llm.near_duplicates import near_duplicate_groups

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, shard string, score int"
# Invented texts: null, empty, blank, repeated, long, without white space, and with signs outside ASCII.
ODD = [None, "", " \n\t ", "One, two THREE three.", "One, two THREE three.", "a b c d e " * 900, "x" * 5000,
       "Ça été naïve… 漢字 İ ﬁn end 12 it's", "line\nline\n\nother line | # $\r\nline"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "mine", i) for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_packing_places_every_token_once(odd_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(odd_docs).toPandas()
    for i, text in enumerate(ODD):
        assert got[got.doc_id == i].length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert got.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0


def test_token_ids_equal_plain_calls(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Invented texts whose case, normal form, white space, marks or special tokens change how words are cut.
    signs = "aAbZéÉßİıŉſ.,'’-_0129²½ªº\t\xa0\u0301\u200bΣσ漢ﬁ \n\x1c\x85<|>sst"
    rng = np.random.default_rng(6)
    texts = ["ALİ. ALİ, İ", "x<|endoftext|>,y", "it'S don'T 'tis ''s", "naïve." * 3000] + ["".join(rng.choice(list(signs), 9)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in packing.pack_documents(docs).collect()}
    want = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for k, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start:start + 2048], "<u4")
            want[i, k] = start, len(part), zlib.crc32(part.tobytes())
    assert got == want


def test_packing_plan_is_near_the_lower_bound():
    sizes = np.minimum(2048, np.random.default_rng(3).lognormal(6.3, 1, 3000).astype(int) + 1)
    plan = packing.plan_sequences(Counter(sizes.tolist()), 2048).sort_values(["length", "first"])
    until = plan.groupby("length")["first"].shift(-1).fillna(plan["length"].map(Counter(sizes.tolist())))
    used = (plan.sequence_id + (until - plan["first"]) / plan.copies).max()
    assert used <= math.ceil(sizes.sum() / 2048) + 3


def _shingles(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, odd_docs):
    for table in (docs, odd_docs):
        sets = {r["doc_id"]: _shingles(r["text"], 3) for r in table.collect()}
        low = {i: i for i in sets}
        pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                 and min(len(sets[a]), len(sets[b])) >= 0.85 * max(len(sets[a]), len(sets[b]))
                 and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        for _ in pairs:
            before = dict(low)
            for a, b in pairs:
                low[a] = low[b] = min(low[a], low[b])
            if low == before:
                break
        got = rows(near_duplicate_groups(table))
        assert {i: (len(s), low[i]) for i, s in sets.items()} == {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_crowds_of_near_copies_lose_no_link(spark, monkeypatch):
    # Small blocks make the invented crowds large: one of copies with a word or two changed, one whose members drift apart.
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "CROWD", 40)
    rng = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(240):
        words = list(base)
        for at in rng.integers(0, 120, 1 + i % 4):
            words[at] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [_shingles(t, 3) for t in texts]
    low = list(range(len(sets)))
    linked = [(a, b) for a in low for b in low if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in low:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    got = rows(near_duplicate_groups(table))
    assert [got[i]["component_id"] for i in range(len(low))] == low


def _plain_quality(text):
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_ones(docs, odd_docs, spark, sf001):
    trusted = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1")
    for table in (docs, odd_docs):
        got = rows(quality.judge_quality(table, trusted))
        for r in table.collect():
            g = got[r["doc_id"]]
            assert (g["n_words"], g["word_chars"], g["n_symbols"], g["n_dup_lines"], g["n_repeat_words"]) == _plain_quality(r["text"])
            assert g["base_failed"] == (g["n_words"] < 10 or 100 * g["n_repeat_words"] > 20 * g["n_words"])
    good = quality.judge_quality(docs, trusted).where("not base_failed").join(trusted, "doc_id").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.97


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_rejects_poor_documents_at_any_size(spark, data_root, size):
    """Half of the good labels are trusted; the other half and the poor ones are judged."""
    table, labels = (spark.read.parquet(f"{data_root}/{size}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 and doc_id % 2 = 0")
    got = quality.judge_quality(table, trusted).where("not base_failed").join(labels, "doc_id").join(trusted, "doc_id", "left_anti")
    kept = {r["quality"]: r["kept"] for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.97


def test_toxicity_finds_invented_insults(spark, odd_docs):
    """Made-up texts: those with a word beginning in "zork" are marked as toxic."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abdeilmnorstu"), 6))
    data = [(i, " ".join([word() for _ in range(30)] + (["zork" + word()[:2]] if i % 4 == 0 else []) + [word()]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    got = rows(toxicity.score_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic")))
    assert np.mean([(got[i]["score"] >= 0.7) == bool(y) for i, _, y in data if i >= 300]) > 0.97
    i, text, _ = data[396]
    assert [text[s["start"]:s["start"] + s["length"]] for s in got[i]["spans"]] == [w for w in text.split() if w.startswith("zork")]
    none = toxicity.score_toxicity(odd_docs, table.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in none.collect()} == {0.0}


# Invented documents around real licence sentences: wrapped comment lines, a list, notices in prose, and near misses.
LICENSED = {
    "Some prose without a stop\nReleased under the MIT License.\nMore prose": ["MIT"],
    "# " + "\n# ".join(re.findall(r".{1,60}(?:\s|$)", " ".join(SENTENCES[k] for k in ("mit-grant", "mit-notice")))): ["MIT"],
    "\n".join(f"{i}. {SENTENCES[k]}" for i, k in enumerate(("bsd-grant", "bsd-source", "bsd-binary"))): ["BSD-2-Clause"],
    "\n".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")): ["BSD-3-Clause"],
    SENTENCES["bsd-grant"] + " Something else. " + SENTENCES["bsd-source"] + SENTENCES["bsd-binary"]: [],
    "// SPDX-License-Identifier: GPL-3.0-or-later\ncode\nLicensed under CC BY-NC 4.0. Licensed under CC BY 4.0!": ["CC-BY-4.0", "CC-BY-NC-4.0", "GPL-3.0-or-later"],
    "She was released under the bridge. A driving license costs money.": [],
}


def test_licenses_follow_the_rules(spark, docs, odd_docs):
    table = spark.createDataFrame(list(enumerate(LICENSED)), "doc_id long, text string")
    got = rows(scan_licenses(table))
    assert [got[i]["licenses"] for i in range(len(LICENSED))] == list(LICENSED.values())
    notice, text = got[0]["notices"][0], list(LICENSED)[0]
    assert text[notice["start"]:notice["start"] + notice["length"]] == "Released under the MIT License"
    assert {licence for licence, _ in RULES} >= {name for found in LICENSED.values() for name in found}
    assert all(r["licenses"] == [] and r["notices"] == [] for r in scan_licenses(odd_docs).collect())
    assert scan_licenses(odd_docs.limit(0)).count() == 0
    named = docs.where("text rlike '(?m)^(Released under the MIT License|Licensed under CC BY-NC 4.0|Licensed under the Apache License, Version 2.0)[.]$'")
    assert scan_licenses(named).where("size(licenses) = 0").count() == 0


BSD = "\n".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
GNU = ("This {} is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public License as published by\n"
       "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize("text, expected", [
    (BSD + "\n" + SENTENCES["bsd-names"].replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
    (BSD + "\nNobody may use the name of Example Inc. to promote what they made.", ["unknown"]),
    (BSD + "\nTHIS SOFTWARE IS PROVIDED AS IS.", ["BSD-2-Clause"]),
    (SENTENCES["mit-grant"] + "\nSomething else.", ["unknown"]),
    ("The sun shone. This code is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
    ("This code is not licensed under the MIT License.", []),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 AND EPL-2.0) */", ["GPL-2.0-or-later", "EPL-2.0"]),
    ("SPDX-License-Identifier: Made-Up-1.0", ["unknown"]),
    ("License: MIT", ["MIT"]),
    ("This project is MIT licensed. The parts are not MIT licensed.", ["MIT"]),
    ("The tool is licensed under the GPLv3 or later.", ["GPL-3.0-or-later"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    (SENTENCES["zlib-grant"], ["Zlib"]),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\n"
     "https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
    (GNU.format("library", ";", "Lesser", ";", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("program", ":", "Affero", ",", "3"), ["AGPL-3.0-or-later"]),
])
def test_licence_sentences_have_variable_parts(text, expected):
    """Made-up holders and subjects in real licence sentences."""
    assert [name for name, _, _ in LicenceScanner().licences(text)] == expected


def test_language_on_held_out_documents(docs, odd_docs):
    got = language.identify_language(docs.where("doc_id % 4 = 0"), docs.where("doc_id % 4 <> 0"))
    assert got.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = rows(language.identify_language(odd_docs, docs))
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert {r["lang_pred"] for r in language.identify_language(odd_docs, docs.limit(0)).collect()} == {"und"}


def test_mixing_meets_its_targets(docs, odd_docs):
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    weights = {"de": 0.25, "en": 0.25, "es": 0.25, "fr": 0.25}
    got = mixing_rates(docs, labelled, weights).select(*[F.sum(F.col("words") * F.col("rate") * F.col("posterior")[i]) for i in range(4)]).first()
    assert np.allclose(np.array(got) / sum(got), 0.25, atol=0.002)
    assert mix_documents(odd_docs, labelled).columns == odd_docs.columns
    assert mix_documents(odd_docs, labelled.limit(0)).count() == odd_docs.count()


def test_mixing_keeps_every_document_of_mixed_language(docs):
    """Made-up bilingual texts: half of the documents in small languages go on in English."""
    english = docs.where("lang = 'en' and length(text) > 300").orderBy("doc_id").first()["text"]
    half = F.substring("text", 1, 300)
    mixed = docs.withColumn("text", F.when(F.expr("lang <> 'en' and doc_id % 2 = 0"), F.concat(half, F.lit(" " + english[:300]))).otherwise(F.col("text")))
    got = mixing_rates(mixed, docs.select("doc_id", "text", F.col("lang").alias("domain")))
    assert got.agg(F.min("rate")).first()[0] >= 1 and got.agg(F.min("copies")).first()[0] >= 1
    words = np.array(got.select(*[F.sum(F.col("words") * F.col("posterior")[i]) for i in range(4)]).first())
    mix = np.array(got.select(*[F.sum(F.col("words") * F.col("rate") * F.col("posterior")[i]) for i in range(4)]).first())
    assert np.allclose(mix / mix.sum(), words ** 0.7 / (words ** 0.7).sum(), atol=0.005)


def test_shards_are_even_and_keep_copies_together(docs, odd_docs):
    for table in (docs, odd_docs, docs.limit(0)):
        got = sharding.shard_documents(table).toPandas()
        assert len(got) == table.count()
        if len(got):
            counts = got.groupby("shard").slot.agg(["count", "max", "nunique"])
            assert counts["count"].max() - got.shard.value_counts().reindex(range(8), fill_value=0).min() <= 1
            assert (counts["count"] == counts["max"] + 1).all() and (counts["count"] == counts["nunique"]).all()


def test_shards_cut_no_group_that_fits(docs, spark):
    """Made-up texts: one fills a third of the rows, the others come in pairs and threes or alone."""
    text = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") < 5000, F.floor(F.col("id") / 4).cast("string")).otherwise(F.col("id").cast("string"))
    skewed = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    for table, cut in ((skewed, 1), (docs, 0)):
        got = sharding.shard_documents(table).toPandas()
        assert (got.groupby(["text_crc32", "size"]).shard.nunique() > 1).sum() == cut
        assert got.shard.value_counts().max() - got.shard.value_counts().min() <= 1


def test_repeated_rows_have_their_own_places(docs):
    some = docs.dropDuplicates(["text"]).orderBy("doc_id").limit(48)
    got = sharding.shard_documents(some.unionByName(some)).toPandas()
    assert len(got) == 96 and not got.duplicated(["shard", "slot"]).any()
    assert (got.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()


def test_large_groups_take_whole_shards_first():
    room = [10, 10, 10]
    assert sharding.place_large_groups({7: 5, 8: 14, 9: 4}, room) == [(8, 0, 10, 0), (8, 10, 14, 1), (7, 0, 5, 1), (9, 0, 4, 2)]
    assert room == [0, 1, 6]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 16))
    data = [(i, (base[i % 40] + rng.normal(size=16) * rng.choice([0, 0.05, 0.15])).tolist(), i % 2) for i in range(1500)]
    data += [(1500, None, 0), (1501, [0.0] * 16, 0), (1502, [float("nan")] * 16, 0), (1503, [None] * 16, 0), (1504, data[0][1], None), (1505, [], 1)]
    got = rows(vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")), "vec_id")
    v = np.array([x for _, x, _ in data[:1500]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.arange(1500) % 2
    links = (v @ v.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    assert sum(got[i]["n_links"] for i in range(1500)) >= 0.99 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1500, 1506))


def test_vectors_are_compared_with_near_cells_only(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 20)
    monkeypatch.setattr(vectors, "SHARD", 15)
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 32))
    v[750:] = v[:750] + rng.normal(size=(750, 32)) * rng.choice([0.05, 0.15, 0.2], (750, 1))
    v[:60] = v[0] + rng.normal(size=(60, 32)) * 0.1
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.98
    got = rows(vectors.near_duplicate_vectors(spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")), "vec_id")
    assert [got[i]["n_links"] for i in range(1500)] == (links.sum(1) - 1).tolist()
    low = np.arange(1500)
    for _ in range(20):
        low = np.where(links, low, 1500).min(1)
    assert [got[i]["component_id"] for i in range(1500)] == low.tolist()
    cells = vectors.cells_to_search(vectors.SmallWorld(unit[::10]), unit, 0.98)
    assert np.mean([len(c) for c in cells]) < 50


def test_only_frequent_words_reach_the_driver(spark):
    # Invented counts: ten frequent words, the rest equally rare.
    counts = spark.range(20_000).select(F.col("id").alias("word"), F.when(F.col("id") < 10, 1000 - F.col("id")).otherwise(3).alias("n"))
    top = language_model.frequent_words(counts, 5000)
    assert top["word"][:10].tolist() == list(range(10)) and abs(len(top) - 5000) < 400
    assert len(language_model.frequent_words(counts, 20_000)) == 20_000 and not len(language_model.frequent_words(counts.limit(0)))


def test_language_model_beats_word_shares(docs, odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN", 2)
    training = docs.where("doc_id % 10 <> 0").repartition(5, "doc_id")
    got = rows(language_model_scores(docs, training))
    words = lambda t: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [" end"]
    counts = Counter(w for r in training.collect() for w in words(r["text"]))
    total = sum(counts.values())
    for r in docs.limit(200).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words(r["text"]))
        assert math.isclose(got[r["doc_id"]]["base_score"], base, abs_tol=1e-6)
        assert got[r["doc_id"]]["n_known"] == sum(counts[w] > 0 for w in words(r["text"]))
    held_out = [g for i, g in got.items() if i % 10 == 0]
    assert sum(g["score"] for g in held_out) > sum(g["base_score"] for g in held_out)
    odd = rows(language_model_scores(odd_docs, training))
    assert [odd[i]["n_tokens"] for i in range(4)] == [1, 1, 1, 5]
    assert language_model_scores(odd_docs, odd_docs.limit(0)).count() == len(ODD)

"""Pack tokenized documents into as few fixed-length training sequences as possible.

The bins are planned on the histogram of piece lengths, which has at most ``capacity`` entries
whatever the corpus: a configuration linear program (how many sequences of each length pattern?) is
solved by multiplicative weights, with a knapsack dynamic program pricing the patterns, and rounded;
what rounding leaves over is planned again and at last placed best-fit.  Spark then numbers the
pieces of each length and hands every one the place that the plan holds for its number.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import checkpointed, ship_package

_CACHED_CHUNKS = 1_000_000
_LONGEST_CACHED = 64
_LATIN_END = "\u024F"
_DOTTED_I = "\u0130"      # its lower case has two characters
_SALTS = 64


def chunk_encoder(tokenizer_path: str) -> Callable[[str], bytes]:
    """Token ids of a text as little-endian 32-bit bytes, for tokenizers that drop white space and case.

    Such a tokenizer never joins characters across a space or line end, so the ids of the chunks between them,
    remembered for the next time, give the ids of the whole text.  Plain Latin chunks are first cut where the
    tokenizer itself cuts them, so that a word is encoded once whatever marks stand next to it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cuts = _cutting_pattern(json.loads(tokenizer.to_str()))

    uncut = regex.compile("|".join(map(regex.escape, [*special, _DOTTED_I])) + f"|[^\\x20-\\x7E\\xA1-\\xAC\\xAE-{_LATIN_END}]").search
    model, byte_signs = tokenizer.model, _byte_signs()

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            signs = word if word.isascii() else word.encode().decode("latin-1").translate(byte_signs)
            ids = array("I", [token.id for token in model.tokenize(signs)]).tobytes()
            if len(self) >= _CACHED_CHUNKS:
                self.clear()
            self[word] = ids
            return ids

    words = Words()

    class Chunks(dict):
        def __missing__(self, chunk: str) -> bytes:
            if cuts and not uncut(chunk):  # lower case and normal form change single letters only
                ids = b"".join([words[word] for word in cuts.findall(chunk.lower())])
            else:
                ids = array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
            if len(chunk) <= _LONGEST_CACHED:
                if len(self) >= _CACHED_CHUNKS:
                    self.clear()
                self[chunk] = ids
            return ids

    known = Chunks()
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def _byte_signs() -> dict[int, int]:
    """The printable sign that byte-level tokenizers write for each byte: itself, or one after U+00FF for the others."""
    hidden = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return {b: 256 + i for i, b in enumerate(hidden)}


def _cutting_pattern(tokenizer: dict) -> regex.Pattern | None:
    """The pattern of the words that a tokenizer cuts lower-cased text into, if it cuts by a pattern alone."""
    steps = tokenizer["pre_tokenizer"] or {}
    steps = steps.get("pretokenizers", [steps])
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
    if len(steps) != 2 or steps[0].get("type") != "Split" or not steps[0]["invert"] or not byte_level.items() <= steps[1].items():
        return None
    return regex.compile(steps[0]["pattern"]["Regex"]) if "Regex" in steps[0]["pattern"] else None


_encoders: dict[str, Callable[[str], bytes]] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids, ended by ``end_id``, cut at ``capacity``.

    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = chunk_encoder(tokenizer_path)
        encode = _encoders[tokenizer_path]
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), texts.to_pylist()):
                    ids = encode(text) + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _price(sizes: np.ndarray, value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best total value within each capacity, and the index of an item to take (-1: none)."""
    best, item = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for c in range(int(sizes[0]), capacity + 1):
        total = best[c - sizes[:fits[c]]] + value[:fits[c]]
        k = int(total.argmax())
        best[c], item[c] = total[k], k
    return best, item


def _solve(sizes: np.ndarray, counts: np.ndarray, capacity: int, step: float = 0.5, slack: float = 0.1,
           enough: float = 0.6) -> dict[tuple, float]:
    """Sequences wanted of each pattern, by multiplicative weights on the lengths still to be covered.

    A length's weight falls as it gets covered.  Each round prices the patterns by the weights and uses
    those worth at least 1 - ``slack`` of the best, until a share ``step`` of a length is covered in that
    round.  The rounds end when the share ``enough`` of all tokens is covered.
    """
    wanted: dict[tuple, float] = {}
    covered, tokens = np.zeros(len(sizes)), sizes * counts
    while (np.minimum(covered, 1) * tokens).sum() < enough * tokens.sum():
        weight = np.where(covered < 1, sizes / capacity * np.exp(-covered), 0)
        best, item = _price(sizes, weight, capacity)
        holding = weight + best[capacity - sizes]
        allowed = (step * counts).tolist()
        for k in np.argsort(-holding, kind="stable")[:int((holding >= (1 - slack) * best[capacity]).sum())].tolist():
            pattern, room = {k: 1}, capacity - int(sizes[k])
            while item[room] >= 0:
                i = int(item[room])
                pattern[i] = pattern.get(i, 0) + 1
                room -= int(sizes[i])
            used = min(allowed[i] / m for i, m in pattern.items())
            if used > 0:
                key = tuple(sorted(pattern.items()))
                wanted[key] = wanted.get(key, 0.0) + used
                for i, m in pattern.items():
                    allowed[i] -= used * m
        covered += step - np.array(allowed) / counts
    return wanted


def plan_sequences(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces: rows (length, first, copies, sequence_id, offset).

    The pieces of one length are numbered from 0; those from ``first`` up to the next row's ``first``
    lie ``copies`` to a sequence, in consecutive sequences from ``sequence_id``, from ``offset`` on.
    """
    left = {s: n for s, n in sorted(histogram.items()) if n}
    done: Counter = Counter()
    rows, sequences = [], 0

    def place(pattern: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for size, copies in pattern:
            rows.append((size, done[size], copies, sequences, offset))
            done[size] += copies * times
            offset += size * copies
        sequences += times

    if n := left.pop(capacity, 0):
        place([(capacity, 1)], n)
    while left:
        sizes, counts = np.array(list(left)), np.array(list(left.values()), float)
        before = counts.sum()
        wanted = _solve(sizes, counts, capacity)
        room = {k: capacity - sum(int(sizes[i]) * m for i, m in k) for k in wanted}
        for key in sorted(wanted, key=lambda k: (room[k], -wanted[k], k)):
            pattern = [(int(sizes[i]), m) for i, m in key]
            times = min(ceil(wanted[key]), *(left.get(s, 0) // m for s, m in pattern))
            if times > 0 and room[key] <= capacity // 256:
                place(pattern, times)
                for s, m in pattern:
                    left[s] -= m * times
        left = {s: n for s, n in left.items() if n}
        if sum(left.values()) > 0.3 * before:
            break
    _best_fit(left, capacity, place)
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence_id", "offset"])


def _best_fit(left: dict[int, int], capacity: int, place: Callable[[list[tuple[int, int]], int], None]) -> None:
    """Place what is left, longest first, each into the fullest open sequence with room.

    Equal sequences are handled together, so the work depends on the lengths, not on their counts.
    """
    open_: Counter = Counter()
    rooms: list[tuple[int, tuple]] = []

    def add(room: int, content: tuple, times: int) -> None:
        if (room, content) not in open_:
            insort(rooms, (room, content))
        open_[room, content] += times

    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(rooms, (size, ()))
            if at == len(rooms):
                copies = min(n, capacity // size)
                times = n // copies
                add(capacity - copies * size, ((size, copies),), times)
                n -= copies * times
                continue
            room, content = rooms[at]
            copies = min(n, room // size)
            times = min(open_[room, content], n // copies)
            open_[room, content] -= times
            if not open_[room, content]:
                del open_[room, content], rooms[at]
            add(room - copies * size, (*content, (size, copies)), times)
            n -= copies * times
    for (_, content), times in sorted(open_.items()):
        place(list(content), times)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): every piece's place in a training sequence.

    Null and empty texts are packed as a lone end token; repeated documents are packed each time;
    an empty table gives no rows.  ``tokenizer_path`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SALTS))
    pieces = checkpointed(tokenized_pieces(docs, path, capacity).withColumn("_salt", salt))
    groups = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n")).toPandas()
    groups = groups.sort_values(["length", "_salt"])
    groups["before"] = groups.groupby("length")["n"].cumsum() - groups["n"]
    before = np.zeros((capacity + 1, _SALTS), np.int64)
    before[groups["length"], groups["_salt"]] = groups["before"]
    plan = plan_sequences({int(k): int(n) for k, n in groups.groupby("length")["n"].sum().items()}, capacity)
    plan = plan.sort_values(["length", "first"], kind="stable")
    tables = spark.sparkContext.broadcast((before, {k: g.to_numpy() for k, g in plan.groupby("length")}))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, number: pd.Series) -> pd.DataFrame:
        before, plan = tables.value
        number = number.to_numpy() + before[length, salt]
        out = np.zeros((len(number), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            rows = plan[size]
            row = rows[np.searchsorted(rows[:, 1], number[at], "right") - 1]
            turn, slot = np.divmod(number[at] - row[:, 1], row[:, 2])
            out[at] = np.stack([row[:, 3] + turn, row[:, 4] + slot * size], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    return (pieces.withColumn("_n", F.row_number().over(order) - 1)
            .withColumn("_p", place("length", "_salt", "_n"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_p.sequence_id", "_p.offset"))

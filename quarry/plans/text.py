"""Text jobs: word counts of a corpus and the concise dictionary built from counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.session import checkpointed, scratch_path
from quarry.sources.counts import parse_count_lines, read_count_files, write_counts
from quarry.sources.tables import read_table
from quarry.sources.text_files import line_counts

# Bounds and size of the concise dictionary as the project runs it.
LOWER, UPPER, TOP_K = 5, 500, 20


def run_word_count(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Count every word of ``lines.text`` and write ``word<TAB>count`` part files.

    Each part file is sorted by word; the write fails if ``out_path`` exists.
    Returns the counts read back from the written files.
    """
    write_counts(ops.word_count(lines), out_path, ["word"], "cnt")
    return spark.read.schema("word STRING, cnt BIGINT").option("sep", "\t").csv(out_path)


def _digest(path: Column) -> Column:
    return F.unhex(F.sha2(path, 256))


def describe_text_files(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """(path, lines, words, distinct_words, keywords) for every plain text file under ``path``.

    A first look at a folder of documents: how long each is and which words set it apart from the others.
    Words are counted under a digest of their file's path, since a full path with every word would take most of the memory.
    """
    files = checkpointed(line_counts(spark, path))
    lines = spark.read.text(path).select(_digest(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("text"))
    found = ops.file_keywords(lines, files.count(), k).withColumnRenamed("path", "_file")
    return files.join(found, _digest(F.col("path")) == F.col("_file"), "left").select(
        "path", "lines", F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))


def run_concise_dictionary(count_lines: DataFrame, out_path: str, lower: int, upper: int, k: int) -> DataFrame:
    """Build the concise dictionary from count-file lines and write it.

    Malformed lines go to ``<out_path>/rejects`` (Parquet) instead of failing
    the job.  The dictionary is written to ``<out_path>/dictionary`` as
    ``letter<TAB>word count`` text files sorted by letter, then rank.  The
    bounds and k are required arguments.
    """
    pairs, rejects = parse_count_lines(count_lines)
    rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    dictionary = ops.concise_dictionary(pairs, lower, upper, k)
    (dictionary.orderBy("letter", "rnk")
     .select(F.concat(F.col("letter"), F.lit("\t"), F.col("word"), F.lit(" "), F.col("cnt").cast("string")).alias("value"))
     .write.mode("errorifexists").text(f"{out_path}/dictionary"))
    return dictionary


def concise_dictionary_from_files(spark: SparkSession, counts_path: str, out_path: str,
                                  lower: int, upper: int, k: int) -> DataFrame:
    """The dictionary job over word-count part files on storage (every part is read)."""
    return run_concise_dictionary(read_count_files(spark, counts_path), out_path, lower, upper, k)


def run_dictionary_update(count_lines: DataFrame, lines: DataFrame, out_path: str, lower: int, upper: int, k: int) -> DataFrame:
    """Add the words of new text to earlier word counts and show what that changes in the concise dictionary.

    ``count_lines`` are the lines of all earlier count files, ``lines.text`` is the new text.  The updated counts are
    written to ``<out_path>/counts`` as ``word<TAB>count`` files, each sorted by word, which the next update can read;
    malformed count lines go to ``<out_path>/rejects``.  The job fails if either folder exists.
    """
    pairs, rejects = parse_count_lines(count_lines)
    rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    old = pairs.select("word", "cnt", F.col("cnt").alias("old_cnt"))
    new = ops.tokenize(lines, keep=()).select("word", F.lit(1).cast("bigint").alias("cnt"), F.lit(None).cast("bigint").alias("old_cnt"))
    counts = checkpointed(old.unionByName(new).groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("old_cnt").alias("old_cnt")))
    write_counts(counts, f"{out_path}/counts", ["word"], "cnt")
    return ops.dictionary_changes(counts, lower, upper, k)


# ---- jobs over the stored tables -------------------------------------------------

def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every line of the corpus, written as word/count files."""
    return run_word_count(spark, read_table(spark, data_dir, "corpus_lines"), scratch_path(spark, "word-counts"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: path, line_no, pos, word."""
    return ops.tokenize(read_table(spark, data_dir, "corpus_lines"))


def count_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word/count pairs of the count-file lines; malformed lines are left out."""
    pairs, _ = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    return pairs


def count_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count-file lines the reader sets aside, with a reason."""
    _, rejects = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    return rejects


def count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-file pairs with 5 <= cnt <= 500, keyed by the first character of the word (case kept)."""
    pairs, _ = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    return ops.count_range(pairs, LOWER, UPPER)


def concise_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary job over the count-file lines: top 20 in-range words per first character, written as text."""
    return run_concise_dictionary(read_table(spark, data_dir, "count_lines"), scratch_path(spark, "dictionary"),
                                  LOWER, UPPER, TOP_K)


def dictionary_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the words of the corpus change in the dictionary of earlier counts; also writes the updated counts."""
    return run_dictionary_update(read_table(spark, data_dir, "count_lines"), read_table(spark, data_dir, "corpus_lines"),
                                 scratch_path(spark, "dictionary-update"), LOWER, UPPER, TOP_K)


def corpus_concise_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary straight from corpus text: count words, then keep the top 20 per letter."""
    counts = ops.word_count(read_table(spark, data_dir, "corpus_lines"))
    return ops.concise_dictionary(counts, LOWER, UPPER, TOP_K)


def concise_dictionary_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary keeping one word (the smallest) per distinct count within each first character."""
    pairs, _ = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    return ops.concise_dictionary_distinct(pairs, LOWER, UPPER, TOP_K)


def letter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first character, its first two in-range entries run together, or one entry then FALSE."""
    pairs, _ = parse_count_lines(read_table(spark, data_dir, "count_lines"))
    return ops.letter_preview(pairs, LOWER, UPPER)


# ---- oracle SQL (DuckDB dialect) over the stored tables: what the jobs above must return ----

WORD_COUNT_SQL = """
SELECT w AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]+')) AS m FROM corpus_lines) t, LATERAL (SELECT lower(m) AS w)
GROUP BY w
"""

TOKENIZE_LINES_SQL = """
SELECT path, line_no, pos::INT AS pos, lower(words[pos]) AS word
FROM (SELECT path, line_no, regexp_extract_all(text, '[A-Za-z]+') AS words FROM corpus_lines) t,
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

_COUNT_TOKENS = """
WITH toks AS (
  SELECT path, line_no, line, regexp_extract_all(line, '[^ \\t\\r\\n\\f]+') AS t FROM count_lines
), checked AS (
  SELECT *, len(t) AS n,
         len(list_filter(range(2, len(t) + 1, 2), lambda i: NOT (regexp_full_match(t[i], '[+-]?[0-9]+')
                                                                  AND TRY_CAST(t[i] AS INTEGER) IS NOT NULL))) AS bad
  FROM toks
), pairs AS (
  SELECT path, line_no, i::INT AS pair, t[2 * i - 1] AS word, CAST(t[2 * i] AS BIGINT) AS cnt
  FROM checked, LATERAL (SELECT unnest(range(1, n // 2 + 1)) AS i)
  WHERE n % 2 = 0 AND bad = 0 AND n > 0
)
"""

COUNT_FILES_SCAN_SQL = _COUNT_TOKENS + "SELECT * FROM pairs"

COUNT_LINES_REJECTS_SQL = _COUNT_TOKENS + "SELECT path, line_no, line FROM checked WHERE n % 2 = 1 OR bad > 0"

COUNT_RANGE_SQL = _COUNT_TOKENS + """
SELECT substring(word, 1, 1) AS letter, word, cnt FROM pairs WHERE cnt BETWEEN 5 AND 500
"""

CONCISE_DICTIONARY_SQL = _COUNT_TOKENS + """
SELECT letter, word, cnt, rnk FROM (
  SELECT substring(word, 1, 1) AS letter, word, cnt,
         row_number() OVER (PARTITION BY substring(word, 1, 1) ORDER BY cnt DESC, word COLLATE "C")::INT AS rnk
  FROM pairs WHERE cnt BETWEEN 5 AND 500) WHERE rnk <= 20
"""

CONCISE_DICTIONARY_DISTINCT_SQL = _COUNT_TOKENS + """
SELECT letter, word, cnt, rnk FROM (
  SELECT letter, word, cnt, row_number() OVER (PARTITION BY letter ORDER BY cnt DESC)::INT AS rnk
  FROM (SELECT substring(word, 1, 1) AS letter, cnt, min(word COLLATE "C") AS word
        FROM pairs WHERE cnt BETWEEN 5 AND 500 GROUP BY 1, 2)) WHERE rnk <= 20
"""

LETTER_PREVIEW_SQL = _COUNT_TOKENS + """
SELECT letter, e1 || coalesce(e2, 'FALSE') AS preview FROM (
  SELECT letter, max(CASE WHEN r = 1 THEN entry END) AS e1, max(CASE WHEN r = 2 THEN entry END) AS e2
  FROM (SELECT substring(word, 1, 1) AS letter, word || ' ' || cnt AS entry,
               row_number() OVER (PARTITION BY substring(word, 1, 1) ORDER BY word COLLATE "C", cnt) AS r
        FROM pairs WHERE cnt BETWEEN 5 AND 500) GROUP BY letter)
"""

CORPUS_CONCISE_DICTIONARY_SQL = """
WITH wc AS (""" + WORD_COUNT_SQL + """)
SELECT letter, word, cnt, rnk FROM (
  SELECT substring(word, 1, 1) AS letter, word, cnt,
         row_number() OVER (PARTITION BY substring(word, 1, 1) ORDER BY cnt DESC, word)::INT AS rnk
  FROM wc WHERE cnt BETWEEN 5 AND 500) WHERE rnk <= 20
"""

DICTIONARY_UPDATE_SQL = _COUNT_TOKENS + """
, old AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM pairs GROUP BY word)
, updated AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM (FROM old UNION ALL (""" + WORD_COUNT_SQL + """)) GROUP BY word)
, ranked AS (
  SELECT *, substring(word, 1, 1) AS letter,
         row_number() OVER (PARTITION BY age, substring(word, 1, 1) ORDER BY cnt DESC, word COLLATE "C")::INT AS rnk
  FROM (SELECT 'old' AS age, * FROM old UNION ALL SELECT 'new', * FROM updated) WHERE cnt BETWEEN 5 AND 500)
SELECT word, letter, max(cnt) FILTER (WHERE age = 'old') AS old_cnt, max(rnk) FILTER (WHERE age = 'old') AS old_rnk,
       max(cnt) FILTER (WHERE age = 'new') AS new_cnt, max(rnk) FILTER (WHERE age = 'new') AS new_rnk
FROM ranked WHERE rnk <= 20 GROUP BY word, letter
"""

"""Click logs: raw text lines, typed click events and the article catalogue.

Every click operator works on the *log*: one row per logged visit with a
dense ``seq`` numbering the rows in file order (file name by binary string,
then line number).  Order never comes from ``ts``, which lags in places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import number_in_file_order
from quarry.functions.text import is_decimal, is_int32, is_int64

LOG_COLUMNS = ["seq", "log_file", "line_no", "ts", "features", "action", "clicked", "candidates"]

# Token layout of a raw line: ts, six features, action, click flag, candidates.
N_FEATURES = 6
MIN_TOKENS = 9


_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# Shape of a valid trimmed line: ts, six decimals, action, any click token, candidates.
# The candidates are matched possessively, which takes no stack however many there are.
LINE_PATTERN = rf"^{_INT}(\s+{_DEC}){{{N_FEATURES}}}\s+{_INT}\s+\S+(?:\s+{_INT})*+$"


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(F.coalesce(line, F.lit("")), r"^\s+|\s+$", "")


def _tokens(trimmed: Column) -> Column:
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def _is_valid(trimmed: Column, t: Column) -> Column:
    """One regex for the shape, then range checks by casting (no per-token lambdas)."""
    cands = F.slice(t, MIN_TOKENS + 1, F.greatest(F.size(t) - MIN_TOKENS, F.lit(0)))
    as_int = cands.try_cast("array<int>")
    return F.coalesce(trimmed.rlike(LINE_PATTERN) & F.get(t, 0).try_cast("bigint").isNotNull()
                      & F.get(t, 7).try_cast("int").isNotNull() & (F.size(F.array_compact(as_int)) == F.size(cands)),
                      F.lit(False))


def _reject_reason(t: Column) -> Column:
    """The first check a rejected line fails, as short text."""
    n = F.size(t)
    feats = F.slice(t, 2, N_FEATURES)
    cands = F.slice(t, MIN_TOKENS + 1, F.greatest(n - MIN_TOKENS, F.lit(0)))
    return (F.when(n == 0, F.lit("empty line"))
            .when(n < MIN_TOKENS, F.lit("fewer than 9 tokens"))
            .when(~is_int64(F.get(t, 0)), F.lit("timestamp is not a 64-bit integer"))
            .when(~F.forall(feats, is_decimal), F.lit("feature is not a decimal number"))
            .when(~is_int32(F.get(t, 7)), F.lit("action is not a 32-bit integer"))
            .when(~F.forall(cands, is_int32), F.lit("candidate is not a 32-bit integer"))
            .otherwise(F.lit("malformed line")))


def parse_flagged(lines: DataFrame) -> DataFrame:
    """Every raw line (log_file, line_no, line) with ``ok``, ``reason`` and the typed event columns.

    A line is trimmed of surrounding white space (CR included) and split on
    runs of white space.  It is valid with at least 9 tokens where token 1 is
    a 64-bit integer, tokens 2-7 decimal numbers and tokens 8 and 10 onward
    32-bit integers.  The click flag (token 9) is a click unless it is
    exactly ``0``.  Typed columns are null on invalid lines; ``reason`` is
    null on valid ones.
    """
    # Tokens come out of a one-row generator: filters on them then stay above it,
    # so each line is split once.
    trimmed = _trimmed(F.col("line"))
    tok = (lines.select("log_file", "line_no", "line",
                                F.inline(F.array(F.struct(trimmed.alias("_s"), _tokens(trimmed).alias("_t")))))
           .withColumn("ok", _is_valid(F.col("_s"), F.col("_t"))))
    t = F.col("_t")
    ok = F.col("ok")
    return tok.select(
        "log_file", "line_no", "line", "ok",
        F.when(~ok, _reject_reason(t)).alias("reason"),
        F.when(ok, F.get(t, 0).cast("bigint")).alias("ts"),
        F.when(ok, F.slice(t, 2, N_FEATURES).cast("array<double>")).alias("features"),
        F.when(ok, F.get(t, 7).cast("int")).alias("action"),
        F.when(ok, F.get(t, 8) != "0").alias("clicked"),
        F.when(ok, F.slice(t, MIN_TOKENS + 1, F.greatest(F.size(t) - MIN_TOKENS, F.lit(0))).cast("array<int>"))
        .alias("candidates"))


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events without seq, rejects) of a flagged parse."""
    events = flagged.where(F.col("ok")).select("log_file", "line_no", "ts", "features", "action", "clicked", "candidates")
    rejects = flagged.where(~F.col("ok")).select("log_file", "line_no", "line", "reason")
    return events, rejects


def parse_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines (log_file, line_no, line) into (events, rejects); see ``parse_flagged``.

    events carry no ``seq`` yet; rejects are (log_file, line_no, line, reason).
    """
    return split_flagged(parse_flagged(lines))


def number_log(events: DataFrame) -> DataFrame:
    """Add the dense file-order ``seq`` and return the columns of the log."""
    return number_in_file_order(events, "log_file", "line_no").select(*LOG_COLUMNS)


def ingest_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines to (log, rejects): parsed events numbered 1, 2, ... in file order."""
    events, rejects = parse_log_lines(lines)
    return number_log(events), rejects


def _finite_six(f: Column) -> Column:
    return (F.size(f) == N_FEATURES) & F.forall(
        f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def valid_click_events(click_events: DataFrame) -> Column:
    """Validity of a typed click event row."""
    return (F.col("ts").isNotNull() & F.col("shown_article").isNotNull() & F.col("candidates").isNotNull()
            & F.coalesce(_finite_six(F.col("user_features")), F.lit(False)))


def typed_events(click_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed events in the log's column names (no seq; repeated deliveries still present) and the ``extra`` columns."""
    return (click_events.where(valid_click_events(click_events))
            .select("log_file", "line_no", "ts", F.col("user_features").alias("features"),
                    F.col("shown_article").alias("action"), "clicked", "candidates", *extra))


def normalize_click_events(click_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """click_events to the log, with the ``extra`` columns after its own.

    Rows delivered more than once (same log_file and line_no) are kept once;
    a row is valid when ts, shown_article and candidates are present and the
    features hold exactly six finite values.  Valid rows are numbered in file
    order.
    """
    numbered = number_in_file_order(typed_events(click_events, extra), "log_file", "line_no", dedup=True)
    return numbered.select(*LOG_COLUMNS, *extra)


def scan_articles(articles: DataFrame) -> DataFrame:
    """The catalogue: (article_id, features), later lines replacing earlier ones.

    Rows whose features are null or shorter than six values are ignored; the
    winner's features are cut to six and the first is forced to 1.0.
    """
    usable = articles.where(F.col("features").isNotNull() & (F.size("features") >= N_FEATURES))
    return (usable.groupBy("article_id").agg(F.max_by("features", "line_no").alias("_f"))
            .select("article_id", F.concat(F.array(F.lit(1.0)), F.slice("_f", 2, N_FEATURES - 1)).alias("features")))


def format_log_lines(log: DataFrame) -> DataFrame:
    """(seq, line): each event as a text line the raw-line parser reads back exactly.

    Doubles are written in Java's shortest round-trip form.
    """
    def num(c: Column) -> Column:
        return c.cast("string")

    return log.select("seq", F.concat_ws(
        " ", num(F.col("ts")), F.array_join(F.transform("features", num), " "), num(F.col("action")),
        F.when(F.col("clicked"), F.lit("1")).otherwise(F.lit("0")),
        F.when(F.size("candidates") > 0, F.array_join(F.transform("candidates", num), " "))).alias("line"))


def export_log(log: DataFrame, path: str) -> DataFrame:
    """Write the log as text lines in seq order; fails if ``path`` exists.

    The files are range-partitioned on seq, so part files and the lines in
    them follow seq order.  Returns (seq, line).
    """
    lines = format_log_lines(log)
    lines.repartitionByRange("seq").sortWithinPartitions("seq").select("line").write.mode("errorifexists").text(path)
    return lines

"""Order-dependent numbering and running totals that stay partitioned.

A window with no ``partitionBy`` moves every row into one task.  These
helpers run such windows only over per-block summaries: rows are grouped into
fixed-size blocks of the ordering key, block totals get an exclusive prefix
sum, and the running value inside a block comes from a window partitioned by
the block.  One key holding a third of all rows therefore still spreads over
many tasks, each holding at most one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of the ordering key.  Large enough that the summary stays
# small, small enough that one block fits easily in a task.
DEFAULT_BLOCK = 1 << 16


def _prefix_over_summary(summary: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                         value_cols: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums of ``value_cols`` over a small summary table."""
    w = Window.orderBy(*order_cols) if not keys else Window.partitionBy(*keys).orderBy(*order_cols)
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    out = summary
    for v in value_cols:
        out = out.withColumn(f"_before_{v}", F.coalesce(F.sum(v).over(w), F.lit(0)).cast("bigint"))
    return out.drop(*value_cols)


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, values: dict[str, Column],
                   tie_cols: Sequence[str] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add inclusive running sums of integer ``values`` per ``keys`` in ``order_col`` order.

    ``order_col`` must be an integer column; rows equal in it are ordered by
    ``tie_cols``.  Output columns are named after the keys of ``values``.
    """
    blk = "_blk"
    base = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", expr.cast("bigint"))
    vcols = [f"_v_{n}" for n in values]
    summary = base.groupBy(*keys, blk).agg(*[F.sum(c).alias(c) for c in vcols])
    offsets = _prefix_over_summary(summary, keys, [blk], vcols)
    inner = Window.partitionBy(*keys, blk).orderBy(order_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = base.join(offsets, [*keys, blk], "inner")
    for name in values:
        out = out.withColumn(name, (F.col(f"_before__v_{name}") + F.sum(f"_v_{name}").over(inner)).cast("bigint"))
    return out.drop(blk, *vcols, *[f"_before_{c}" for c in vcols])


def number_in_file_order(df: DataFrame, file_col: str, line_col: str, seq_col: str = "seq",
                         block: int = DEFAULT_BLOCK, dedup: bool = False) -> DataFrame:
    """Dense 1-based numbering of rows in (file by binary string, line) order.

    Rows are shuffled once, by (file, block of line numbers), and numbered
    inside the block with ``row_number``.  The block counts come from the
    same partitioning without another shuffle; an exclusive prefix sum over
    that small summary gives each block its first number.  With ``dedup``,
    rows repeating an earlier row's (file, line) are dropped first, inside
    the same window; otherwise (file, line) must be unique.
    """
    blk = "_blk"
    base = df.withColumn(blk, F.floor(F.col(line_col) / F.lit(block)).cast("bigint"))
    w = Window.partitionBy(file_col, blk).orderBy(line_col)
    if dedup:
        prev = F.lag(line_col).over(w)
        base = base.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("_prev") != F.col(line_col))).drop("_prev")
    local = base.withColumn("_r", F.row_number().over(w))
    summary = local.groupBy(file_col, blk).agg(F.max("_r").alias("_n"))
    offsets = _prefix_over_summary(summary, [], [file_col, blk], ["_n"])
    return (local.join(offsets, [file_col, blk], "inner")
            .withColumn(seq_col, (F.col("_before__n") + F.col("_r")).cast("bigint"))
            .drop(blk, "_r", "_before__n"))

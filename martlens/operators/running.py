"""Running totals in a global sort order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
That is fine after a top-n limit, whose size is the limit, but not for an
open-ended input. ``running_total`` instead cuts the sort order into blocks at
approximate quantiles of the leading sort value, takes running sums inside each
block in parallel, and adds the exact total of all earlier blocks. Blocks are
a pure function of the sort value, so equal values share a block and the
global order is preserved; only the per-block totals (one row per block) and a
one-row quantile summary are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 64


def running_total(
    df: DataFrame,
    value: str,
    lead: str,
    tie_breaks: list[Column],
    out: str,
    blocks: int = DEFAULT_BLOCKS,
    descending: bool = True,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one,
    in order of ``lead`` (descending by default) then ``tie_breaks``; rows are
    counted one at a time, so ties accumulate in tie-break order.

    ``value`` should be an exact type (integer or decimal) so the sum does not
    depend on how rows are split. With ``total_out`` the sum over all rows is
    added too, taken from the block totals at no extra pass."""
    fractions = [i / blocks for i in range(1, blocks)]
    bounds = df.agg(
        F.percentile_approx(F.col(lead), F.array(*[F.lit(f) for f in fractions]), 10_000)
    ).scalar()
    # Block index grows as the lead value moves along the sort direction.
    if descending:
        block = F.size(F.filter(F.col("_bounds"), lambda b: b > F.col(lead)))
        inner = [F.col(lead).desc_nulls_last(), *tie_breaks]
    else:
        block = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(lead)))
        inner = [F.col(lead).asc_nulls_last(), *tie_breaks]
    tagged = (
        df.withColumn("_bounds", bounds)
        .withColumn("_blk", F.when(F.col(lead).isNull(), F.lit(blocks)).otherwise(block))
        .drop("_bounds")
    )
    local = F.sum(value).over(
        Window.partitionBy("_blk").orderBy(*inner).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = tagged.groupBy("_blk").agg(F.sum(value).alias("_blk_sum"))
    offsets = block_totals.select(
        "_blk",
        F.sum("_blk_sum").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        # At most blocks + 1 rows: a window over all of them is bounded.
        F.sum("_blk_sum").over(Window.partitionBy()).alias("_total"),
    )
    # Like SUM, NULL values are skipped and the result is NULL only while no
    # non-NULL value has been seen (neither in earlier blocks nor so far in this one).
    offset, so_far = F.col("_offset"), F.col("_local")
    zero = F.lit(0).cast(block_totals.schema["_blk_sum"].dataType)
    combined = F.when(offset.isNull() & so_far.isNull(), F.lit(None)).otherwise(
        F.coalesce(offset, zero) + F.coalesce(so_far, zero)
    )
    return (
        tagged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_blk")
        .withColumn(out, combined)
        .withColumnRenamed("_total", total_out or "_total")
        .drop("_blk", "_local", "_offset", *([] if total_out else ["_total"]))
    )


def with_grand_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows, as a scalar subquery
    (a partial-then-final aggregate computed once; no single-partition window
    over the rows themselves)."""
    return df.withColumn(out, df.agg(F.sum(value)).scalar())

"""Order-level rollups of payments and reviews.

Both reduce a table that grows with the data to one row per order *before* it
meets the master, so the joins that follow are one-to-one on ``order_id``.
Both aggregate with partial (map-side) aggregation, and their output is hash
partitioned on ``order_id``, which the master's joins reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions import row_round
from martlens.operators.cleaning import valid_reviews

FILE_ORDER = "_file_order"
# Payment values are summed exactly, so the total does not depend on partitioning.
EXACT_MONEY = "decimal(38,10)"


def with_file_order(payments: DataFrame, text_files: bool = False) -> DataFrame:
    """Capture file order (file path, then row position) as a sortable column.

    It must be taken at scan time, before any shuffle; it reads the scan's hidden
    ``_metadata`` so it costs no extra pass. Text files have no row numbers: there
    the position is the file's split and the row's number in the task that reads it."""
    block, row = F.lit(0).cast("long"), F.col("_metadata.row_index")
    if text_files:
        block, row = F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    path = F.col("_metadata.file_path")
    return payments.withColumn(FILE_ORDER, F.struct(path.alias("path"), block.alias("block"), row.alias("row")))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """One row per non-null ``order_id``: the first non-null payment type in file
    order, the largest instalment count and the summed value (exact, then
    as a double; 0.0 when every value is missing). The type is the first one written, not the largest
    payment, and the order's whole revenue is credited to it.

    ``payments`` must carry the ``_file_order`` column of ``with_file_order``."""
    value = F.col("payment_value")
    known_value = F.when(~F.isnan(value), value)
    ptype = F.col("payment_type")
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by(ptype, F.when(ptype.isNotNull(), F.col(FILE_ORDER))).alias("payment_type"),
            F.max("payment_installments").cast("bigint").alias("payment_installments"),
            F.coalesce(F.sum(known_value.cast(EXACT_MONEY)).cast("double"), F.lit(0.0)).alias("total_payment"),
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Mean valid review score per order, row-rounded half to even to 1 place
    (5, 4, 4, 4 gives 4.2; 5 and 4 give 4.5). Repeated rows count again."""
    return (
        valid_reviews(reviews)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(row_round(F.avg("review_score"), 1).alias("review_score"))
    )

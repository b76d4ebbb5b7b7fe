"""Revenue at the rate in force when each order was placed.

Finding the latest rate before each purchase is a join on time. It runs by calendar day: a
purchase meets only the rates of its own day, or else the last one of an earlier day. So
no task sees the whole history of rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import exact_sum_2dp, row_round
from martlens.operators.reports import delivered_scope
from martlens.schemas import FALLBACK_RATE


def rate_history(pages: DataFrame, page_rates: DataFrame) -> DataFrame:
    """(``at``, ``rate``) of the pages with a rate of their own (``page_rates`` as ``extract_rates``
    gives them); of pages fetched at the same time the largest page_id counts."""
    times = pages.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("at")).filter("at is not null")
    return times.join(page_rates.filter("not used_fallback"), "page_id").groupBy("at").agg(F.max_by("rate", "page_id").alias("rate"))


def with_rate_in_force(rows: DataFrame, time: str, history: DataFrame, fallback: float = FALLBACK_RATE) -> DataFrame:
    """``rows`` with ``rate``: the latest of ``history`` at or before ``time``; before the first one,
    that one; without any, ``fallback``."""
    dated = history.withColumn("_day", F.to_date("at"))
    within = dated.select(
        "_day", F.col("at").alias("_from"), F.lead("at").over(Window.partitionBy("_day").orderBy("at")).alias("_until"),
        F.col("rate").alias("_rate"))
    # One row per calendar day, so a window over all of them is bounded.
    closing = dated.groupBy("_day").agg(F.max_by("rate", "at").alias("_earlier")).withColumn(
        "_next", F.lead("_day").over(Window.orderBy("_day")))
    latest = rows.agg(F.max(F.to_date(time))).scalar()
    following = F.date_add("_day", 1)
    earlier = closing.withColumn("_next", F.greatest(F.coalesce("_next", latest), following)).select(
        F.explode(F.sequence(following, F.col("_next"))).alias("_day"), "_earlier")
    first = history.agg(F.min_by("rate", "at")).scalar()
    in_force = (F.col(time) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    placed = rows.withColumn("_placed", F.to_date(time))
    return (
        placed.join(earlier.withColumnRenamed("_day", "_d1"), F.col("_placed") == F.col("_d1"), "left")
        .join(within.withColumnRenamed("_day", "_d2"), (F.col("_placed") == F.col("_d2")) & in_force, "left")
        .withColumn("rate", F.coalesce("_rate", "_earlier", first, F.lit(float(fallback))))
        .select(*rows.columns, "rate")
    )


def revenue_at_historic_rates(master: DataFrame, history: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month, each row converted at the rate in force when it was
    ordered, beside the revenue at the master's single rate."""
    rows = delivered_scope(master).select("order_yearmonth", "order_purchase_timestamp", "item_revenue", "item_revenue_usd")
    rated = with_rate_in_force(rows, "order_purchase_timestamp", history)
    return rated.groupBy("order_yearmonth").agg(
        exact_sum_2dp(row_round(F.col("item_revenue") * F.col("rate"), 2)).alias("revenue_usd"),
        exact_sum_2dp(F.col("item_revenue_usd")).alias("single_rate_usd"))

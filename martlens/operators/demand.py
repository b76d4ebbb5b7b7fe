"""How many items each category will sell in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.reports import delivered_scope

#: Months ahead.
AHEAD = 3
#: Months before the first forecast one that say how sales grow, and how they split into categories.
TREND_MONTHS = 12
SHARE_MONTHS = 6


def demand_forecast(master: DataFrame, since: str) -> DataFrame:
    """Items sold per category in each of the three months from ``since`` (the first day of a month) on, forecast and real.

    A line through the last year's monthly totals gives the coming totals; a category gets the share of them that it had in
    the last half-year, as single months of a small category say little. Only orders before ``since`` count for
    that. ``items_sold`` is null for months after the latest sale. Categories first sold later have no row."""
    first = dt.date.fromisoformat(since)
    if first.day != 1:
        raise ValueError("since must be the first day of a month")
    sold = delivered_scope(master).filter(F.col("order_item_id").isNotNull() & (F.col("category_en") != F.lit("Unknown")))
    # Months before ``since``: 1 for the last one, 0 and below for those to forecast.
    age = F.lit(first.year * 12 + first.month) - F.col("order_year") * 12 - F.col("order_month")
    monthly = sold.groupBy(F.col("category_en").alias("category"), age.alias("age")).agg(F.count(F.lit(1)).alias("items"))
    items_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("items"))), F.lit(0))
    within = lambda months: F.col("age").between(1, months)
    months = F.greatest(F.least(F.max("age"), F.lit(TREND_MONTHS)), F.lit(1)).cast("double")
    totals = monthly.agg(
        months.alias("months"), F.min("age").alias("latest"), items_if(within(SHARE_MONTHS)).alias("shared"),
        items_if(within(TREND_MONTHS)).alias("items"), F.sum(F.when(within(TREND_MONTHS), F.col("items") * F.col("age"))).alias("moment"))
    # Least squares over the ages 1 to n; months without a sale count as 0.
    n, middle = F.col("months"), (F.col("months") + 1) / 2
    slope = F.when(n > 2, (F.col("moment") - middle * F.col("items")) * 12 / (n * (n * n - 1))).otherwise(0.0)
    line = totals.select(F.struct("latest", "shared", (F.col("items") / n).alias("mean"), middle.alias("middle"), slope.alias("slope"))).scalar()
    coming = F.array(*(F.struct(
        F.lit(k).alias("ahead"), F.lit(f"{first.year + (first.month - 1 + k) // 12:04d}-{(first.month - 1 + k) % 12 + 1:02d}").alias("order_yearmonth"),
        items_if(F.col("age") == -k).alias("items_sold")) for k in range(AHEAD)))
    rows = (monthly.groupBy("category").agg(F.max("age").alias("oldest"), items_if(within(SHARE_MONTHS)).alias("recent"), coming.alias("coming"))
            .filter("oldest > 0").select("category", "recent", F.inline("coming")).withColumn("line", line))
    total = F.greatest(F.col("line.mean") - F.col("line.slope") * (F.col("ahead") + F.col("line.middle")), F.lit(0.0))
    return rows.select(
        "category", "order_yearmonth", F.coalesce(total * F.try_divide("recent", "line.shared"), F.lit(0.0)).alias("items_forecast"),
        F.when(-F.col("ahead") >= F.col("line.latest"), F.col("items_sold")).alias("items_sold"))

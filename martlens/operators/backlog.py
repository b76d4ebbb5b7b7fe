"""How many orders wait at each seller at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.operators.cleaning import clean_orders


def seller_backlog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: the orders that ever waited between purchase and hand-over, the most that waited at the same
    moment, and the earliest such moment.

    Purchases add one and hand-overs take one away; the peak is the highest running total. Totals run within each day
    and then over the days, so a large seller's orders needn't fit one task."""
    waiting = clean_orders(orders).filter(F.col("order_delivered_carrier_date") > F.col("order_purchase_timestamp")).select(
        "order_id", F.col("order_purchase_timestamp").alias("since"), F.col("order_delivered_carrier_date").alias("until")).dropDuplicates(["order_id"])
    held = waiting.join(items.select("order_id", "seller_id").distinct(), "order_id")
    changes = held.select("seller_id", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))))
    moments = changes.groupBy("seller_id", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("day", F.to_date("at"))
    inside = Window.partitionBy("seller_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = moments.withColumn("running", F.sum("change").over(inside)).groupBy("seller_id", "day").agg(
        F.max("running").alias("peak"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("at"),
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    return peaks.groupBy("seller_id").agg(
        F.sum("started").alias("order_count"), F.max("peak").alias("peak_orders"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_from"))

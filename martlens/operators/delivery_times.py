"""Delivery times that hold: quantiles per state, for months and for years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.operators.cleaning import clean_orders
from martlens.operators.master import delivery_durations


def delivery_day_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many delivered orders took how many days, per state and purchase month.

    These counts can be added up over months, and their number depends on the days that deliveries take, not on the
    number of orders. An order counts in each state that its customer_id is listed with."""
    delivered = clean_orders(orders).filter((F.col("order_status") == F.lit("delivered")) & F.col("order_delivered_customer_date").isNotNull())
    taken = delivery_durations(delivered).dropDuplicates(["order_id"])
    states = customers.filter("customer_state is not null").select("customer_id", "customer_state").distinct()
    return taken.join(states, "customer_id").groupBy("customer_state", "order_yearmonth", "delivery_days").agg(
        F.count(F.lit(1)).alias("order_count"))


def delivery_day_quantiles(counts: DataFrame) -> DataFrame:
    """Median and 90th percentile of the days per state, for each month and each year of ``delivery_day_counts``.

    A quantile is the smallest number of days that at least that share of the orders took at most."""
    periods = F.explode(F.array("order_yearmonth", F.substring("order_yearmonth", 1, 4)))
    days = counts.select("customer_state", periods.alias("period"), "delivery_days", "order_count").groupBy(
        "customer_state", "period", "delivery_days").agg(F.sum("order_count").alias("n"))
    row = Window.partitionBy("customer_state", "period")
    upto = days.withColumn("upto", F.sum("n").over(row.orderBy("delivery_days"))).withColumn("all", F.sum("n").over(row))
    # In whole numbers: upto / all >= tenths / 10.
    within = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("all") * tenths, F.col("delivery_days"))).cast("double")
    return upto.groupBy("customer_state", "period").agg(
        F.max("all").alias("order_count"), within(5).alias("median_days"), within(9).alias("p90_days"))

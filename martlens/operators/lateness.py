"""Which orders are likely to arrive late, judged by what is known when they are placed.

A logistic regression learns from orders delivered before a given time and scores those
placed from then on. It sees the promised delivery time, the states of customer and seller, and
the size of the order, and nothing that happens after the purchase.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.cleaning import clean_order_items, clean_orders
from martlens.operators.master import delivery_durations

STATES = ["customer_state", "seller_state"]


def purchase_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per clean order: what is known at purchase, its purchase and delivery times, and
    ``is_late`` (null unless delivered with both times known)."""
    arrived, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    placed = delivery_durations(clean_orders(orders)).dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("placed"), arrived.alias("arrived"),
        F.col("estimated_days").cast("double").alias("estimated_days"),
        F.when(F.col("order_status") == "delivered", arrived > promised).alias("is_late"))
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    baskets = clean_order_items(items).join(sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("order_id").agg(
        F.min("seller_state").alias("seller_state"), F.count(F.lit(1)).cast("double").alias("items"),
        F.log1p(F.sum("item_revenue")).alias("spent"))
    return placed.join(states, "customer_id", "left").join(baskets, "order_id", "left").fillna(0.0, ["items", "spent"])


def late_delivery_risk(facts: DataFrame, since: str) -> DataFrame:
    """``order_id``, ``is_late`` and ``late_risk`` (0 to 1) of the orders placed at or after ``since``, learnt
    from those placed and delivered before. With nothing to learn from, every risk is 0.5."""
    start = F.lit(since).cast("timestamp_ntz")
    learned = facts.filter((F.col("placed") < start) & (F.col("arrived") < start) & F.col("is_late").isNotNull())
    later = facts.filter(F.col("placed") >= start)
    if learned.isEmpty():
        return later.select("order_id", "is_late", F.lit(0.5).alias("late_risk"))
    numbers = [f"{s}_number" for s in STATES]
    flags = [f"{s}_flags" for s in STATES]
    model = Pipeline(stages=[
        Imputer(inputCols=["estimated_days"], outputCols=["promised_days"]),
        StringIndexer(inputCols=STATES, outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=["promised_days", "items", "spent", *flags], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(learned.withColumn("label", F.col("is_late").cast("double")))
    return model.transform(later).select("order_id", "is_late", vector_to_array("probability")[1].alias("late_risk"))

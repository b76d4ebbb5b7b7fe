"""How people come back, and what they complain about.

A person is a ``customer_unique_id``. ``customer_id`` is made anew for each order, so orders
reach their people through the customer table; one that lists a customer_id twice
with different addresses still names the same person once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import cents, exact_mean, exact_ratio_pct
from martlens.operators.cleaning import clean_order_items, clean_orders, valid_reviews
from martlens.operators.running import running_total

WORD = r"\p{L}[\p{L}\p{M}]*"
LOW_SCORE = 2


def _people(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id").distinct()


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the people whose first delivered purchase fell in ``cohort_month``: how many bought
    ``months_since`` months later, as ``buyers`` and as a percentage of the cohort.

    One row per cohort and month in which any of its people bought. Each person's months are
    collected first (as many as the calendar has, however often they buy), so one shuffle
    by person gives both the cohort and the later months."""
    delivered = clean_orders(orders).filter(F.col("order_status") == F.lit("delivered"))
    bought = delivered.select("customer_id", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month"))
    months = bought.join(_people(customers), "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    buyers = (
        months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", "month").agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("buyers"))).over(Window.partitionBy("first"))
    return buyers.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_since"),
        "cohort_size",
        "buyers",
        exact_ratio_pct(F.col("buyers"), F.col("cohort_size")).alias("retention_pct"),
    )


def repeat_buyer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, and how many of them came from people who had
    placed any order, of whatever status, at an earlier time.

    An order without a known person counts as a first one."""
    placed = clean_orders(orders).select(
        "order_id", "customer_id", "order_status", "order_yearmonth", "order_purchase_timestamp").dropDuplicates(["order_id"])
    people = _people(customers)
    first = placed.join(people, "customer_id").groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("first"))
    known_since = people.join(first, "customer_unique_id").groupBy("customer_id").agg(F.min("first").alias("first"))
    delivered = placed.filter(F.col("order_status") == F.lit("delivered")).join(known_since, "customer_id", "left")
    return (
        delivered.groupBy("order_yearmonth")
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.count_if(F.col("first") < F.col("order_purchase_timestamp")).alias("repeat_count"))
        .withColumn("repeat_pct", exact_ratio_pct(F.col("repeat_count"), F.col("order_count")))
    )


def _score(people: DataFrame, measure: str, out: str) -> DataFrame:
    """``out``, 1 to 5, for each value of ``measure``: the fifth of all people that those with a strictly lower one fill."""
    sizes = people.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(sizes, "_n", measure, [], "_upto", descending=False, total_out="_all")
    lower = (F.col("_upto") - F.col("_n")) * 5 / F.col("_all")
    return ranked.select(measure, (F.floor(lower) + 1).cast("bigint").alias(out))


def customer_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Every person with a delivered order: last purchase, number of orders, money spent, and a score from 1 to 5 for each.

    Equal values get equal scores. Copies of orders and items count once."""
    delivered = clean_orders(orders).filter(F.col("order_status") == F.lit("delivered")).select(
        "order_id", "customer_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    paid = clean_order_items(items).dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.sum(cents(F.col("price")) + cents(F.col("freight_value"))).cast("bigint").alias("_cents"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    people = delivered.join(paid, "order_id", "left").join(_people(customers), "customer_id").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.count_distinct("order_id").alias("order_count"),
        F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents")).withColumn("_last", F.timestamp_diff("MICROSECOND", start, F.col("last_purchase")))
    scored = people
    for measure, out in (("_last", "recency_score"), ("order_count", "frequency_score"), ("_cents", "spending_score")):
        scored = scored.join(_score(people, measure, out), measure)
    return scored.select("customer_unique_id", "last_purchase", "order_count", (F.col("_cents").cast("double") / 100).alias("spent_brl"),
                         "recency_score", "frequency_score", "spending_score")


def complaint_words(reviews: DataFrame) -> DataFrame:
    """For every word of the review messages: the reviews that contain it, their mean score, and
    the percentage of them with a score of ``LOW_SCORE`` or less.

    A word is a letter with the letters and combining marks after it, lower-cased; accents
    count. A review sent twice counts once, as does a word that a message repeats."""
    once = (valid_reviews(reviews).filter(F.col("review_comment_message").isNotNull())
            .dropDuplicates(["review_id", "order_id"]))
    words = F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower)
    return (
        once.select("review_score", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("review_count"),
             exact_mean(F.col("review_score"), 4, 2).alias("avg_score"),
             exact_ratio_pct(F.count_if(F.col("review_score") <= LOW_SCORE), F.count(F.lit(1))).alias("low_pct"))
    )

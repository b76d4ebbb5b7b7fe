"""What moves the review score while everything else stays equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.cleaning import clean_order_items, clean_orders
from martlens.operators.master import delivery_durations
from martlens.operators.rollups import reviews_per_order

FACTORS = ("late", "delivery_days", "item_count", "price", "freight")


def reviewed_deliveries(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per delivered order with items and a review: ``review_score`` and the ``FACTORS``."""
    delivered = clean_orders(orders).filter((F.col("order_status") == F.lit("delivered"))
                                            & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    facts = delivery_durations(delivered).dropDuplicates(["order_id"]).select("order_id", late.cast("int").alias("late"), "delivery_days")
    bought = clean_order_items(items).dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    scored = reviews_per_order(reviews).filter("review_score is not null")
    return facts.join(bought, "order_id").join(scored, "order_id").select("review_score", *FACTORS)


def satisfaction_drivers(rows: DataFrame) -> DataFrame:
    """The least-squares effect of each factor on ``review_score`` with its standard error, from ``reviewed_deliveries``.

    Spark adds up means and then products of what differs from them; a system of five equations is left. Effects are
    null where the rows don't determine them."""
    names = ("review_score", *FACTORS)
    first = rows.agg(F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(c) for c in names)).first()
    n, means = first["n"], {c: first[c] or 0.0 for c in names}
    apart = {c: F.col(c) - F.lit(float(means[c])) for c in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.agg(*(F.sum(apart[a] * apart[b]).alias(f"{a} {b}") for a, b in pairs)).first()
    table = np.zeros((len(names),) * 2)
    for a, b in pairs:
        table[names.index(a), names.index(b)] = table[names.index(b), names.index(a)] = sums[f"{a} {b}"] or 0.0
    effects = errors = [None] * len(names)
    spread = np.sqrt(np.diag(table)[1:])
    if n > len(names) and spread.all() and np.linalg.matrix_rank(table[1:, 1:] / np.outer(spread, spread), tol=1e-10) == len(FACTORS):
        inverse = np.linalg.inv(table[1:, 1:] / np.outer(spread, spread)) / np.outer(spread, spread)
        slopes, centre = inverse @ table[0, 1:], np.array([means[c] for c in FACTORS])
        left = max(table[0, 0] - slopes @ table[0, 1:], 0.0) / (n - len(names))
        effects = [means["review_score"] - centre @ slopes, *slopes]
        errors = np.sqrt(left * np.r_[1 / n + centre @ inverse @ centre, np.diag(inverse)])
    found = [(f, None if e is None else float(e), None if s is None else float(s), n)
             for f, e, s in zip(("intercept", *FACTORS), effects, errors, strict=True)]
    return rows.sparkSession.createDataFrame(found, "factor string, effect double, std_error double, order_count bigint")

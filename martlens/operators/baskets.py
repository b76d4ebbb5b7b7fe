"""Categories that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.reports import delivered_scope


def bought_together(master: DataFrame) -> DataFrame:
    """Every pair of categories that at least one delivered order holds together.

    ``pct_of_a`` and ``pct_of_b`` say how many of the orders with one category hold the other too; ``lift`` is how much more
    often than by chance both are held. An order's rows become one set of categories first, so pairs are
    only made within an order and copies change nothing."""
    sold = delivered_scope(master).filter(F.col("category_en") != F.lit("Unknown"))
    baskets = sold.groupBy("order_id").agg(F.sort_array(F.collect_set("category_en")).alias("held"))
    holders = baskets.select(F.explode("held").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
    after = lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))
    pairs = baskets.filter(F.size("held") > 1).select(F.inline(F.flatten(F.transform("held", after))))
    counted = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("order_count"))
    for side in "ab":
        counted = counted.join(holders.select(F.col("category").alias(f"category_{side}"), F.col("orders").alias(side)), f"category_{side}")
    both = F.col("order_count").cast("double")
    return counted.select(
        "category_a", "category_b", "order_count", (both * 100 / F.col("a")).alias("pct_of_a"), (both * 100 / F.col("b")).alias("pct_of_b"),
        (both * baskets.agg(F.count(F.lit(1))).scalar() / (F.col("a").cast("double") * F.col("b"))).alias("lift"))

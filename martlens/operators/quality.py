"""Data-quality views: what cleaning removed, and label previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions import title_label, title_words
from martlens.functions.timeparse import parse_timestamp
from martlens.operators.cleaning import clean_order_items, clean_orders



def _known(name: str) -> F.Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def _rule(df_in: DataFrame, kept: F.Column, rule: str, table: str) -> DataFrame:
    """One row counting the rows entering a rule and those it keeps, in one pass."""
    return df_in.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(kept).alias("rows_out")
    ).select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.col("rows_in").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_dropped"),
    )


def cleaning_drop_counts(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes: unparseable purchase times, invalid items,
    invalid review scores, and clean items whose order is not a clean order."""
    purchase = _rule(
        orders, parse_timestamp(F.col("order_purchase_timestamp")).isNotNull(), "purchase_time", "shop_orders"
    )
    item_rule = _rule(
        items, _known("freight_value") & _known("price") & (F.col("price") > 0), "valid_item", "shop_order_items"
    )
    review_rule = _rule(
        reviews,
        _known("review_score") & F.col("review_score").between(1, 5),
        "valid_review",
        "shop_reviews",
    )
    clean_ids = clean_orders(orders).select("order_id").distinct().withColumn("_has_order", F.lit(True))
    tagged = clean_order_items(items).join(clean_ids, "order_id", "left")
    orphan_rule = _rule(tagged, F.col("_has_order").isNotNull(), "orphan_item", "shop_order_items")
    return purchase.unionByName(item_rule).unionByName(review_rule).unionByName(orphan_rule)


def label_preview(translation: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Every distinct non-null category or payment name with its display label
    and its untrimmed label (the form payment labels take)."""
    values = (
        translation.select(F.col("product_category_name_english").alias("value"))
        .unionByName(products.select(F.col("product_category_name").alias("value")))
        .unionByName(payments.select(F.col("payment_type").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    return values.select(
        "value",
        title_label(F.col("value")).alias("label"),
        title_words(F.col("value")).alias("label_untrimmed"),
    )

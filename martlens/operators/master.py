"""The wide fact table ``analytics_master``.

Grain: one row per valid order item, plus one row for each clean order that
has none. Every left join keeps unmatched rows and multiplies on repeated
keys; nothing is de-duplicated.

Join order is chosen for a large cluster rather than copied from the row
semantics (left joins on independent keys commute):

1. items join products on ``product_id`` while item rows are still narrow;
   the best-selling product is a hot key on the streamed (left) side, which
   adaptive execution splits;
2. orders join customers on ``customer_id``, then the two per-order rollups
   on ``order_id`` (both already hash partitioned by it);
3. orders fan out to their items on ``order_id``, reusing that partitioning.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions import floor_days_between, row_round
from martlens.operators.cleaning import clean_order_items, clean_orders, clean_products
from martlens.operators.rollups import payments_per_order, reviews_per_order
from martlens.schemas import MASTER_COLUMNS

#: Part of every stored master's key. Raise it with each change to the rows that the master holds.
MASTER_BUILD = 2


def delivery_durations(df: DataFrame) -> DataFrame:
    """Floored whole days from purchase to delivery and to the estimate (may be negative)."""
    start = F.col("order_purchase_timestamp")
    return df.withColumns(
        {
            "delivery_days": floor_days_between(start, F.col("order_delivered_customer_date")),
            "estimated_days": floor_days_between(start, F.col("order_estimated_delivery_date")),
        }
    )


def on_time_expr() -> Column:
    """Delivered at or before the estimate, comparing full timestamps; never NULL.

    A missing delivery or estimate reads as late, so undelivered orders count
    as late wherever status is not filtered."""
    return F.coalesce(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), F.lit(False)
    )


def on_time_flag(df: DataFrame) -> DataFrame:
    """Add the ``on_time`` flag."""
    return df.withColumn("on_time", on_time_expr())


def convert_currency(df: DataFrame, rate: float | Column) -> DataFrame:
    """USD revenue and price at one rate, row-rounded half to even to cents."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return df.withColumns(
        {
            "item_revenue_usd": row_round(F.col("item_revenue") * r, 2),
            "price_usd": row_round(F.col("price") * r, 2),
        }
    )


def fill_unknown_category(df: DataFrame) -> DataFrame:
    """Rows the product join left without a category read ``Unknown``."""
    return df.withColumn("category_en", F.coalesce(F.col("category_en"), F.lit("Unknown")))


def items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Clean items with their product's category and weight (NULL when unmatched)."""
    p = products.select(
        F.col("product_id").alias("_p_id"), "category_en", "product_weight_g"
    )
    joined = items.join(p, items["product_id"].eqNullSafe(p["_p_id"]), "left")
    return joined.drop("_p_id")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders with the customer's city and state (NULL when unmatched)."""
    c = customers.select(
        F.col("customer_id").alias("_c_id"), "customer_city", "customer_state"
    )
    joined = orders.join(c, orders["customer_id"].eqNullSafe(c["_c_id"]), "left")
    return joined.drop("_c_id")


def _per_order(orders: DataFrame, customers: DataFrame, payment_rollup: DataFrame,
               review_rollup: DataFrame) -> DataFrame:
    return (
        orders_with_customers(orders, customers)
        .join(payment_rollup, "order_id", "left")
        .join(review_rollup, "order_id", "left")
    )


def assemble_master(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payment_rollup: DataFrame,
    review_rollup: DataFrame,
    rate: float | Column,
) -> DataFrame:
    """Join already-cleaned inputs into the master and derive its feature columns."""
    items_p = items_with_products(items, products)
    m = _per_order(orders, customers, payment_rollup, review_rollup).join(items_p, "order_id", "left")
    m = fill_unknown_category(convert_currency(on_time_flag(delivery_durations(m)), rate))
    return m.select(*MASTER_COLUMNS)


def analytics_master(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    rate: float | Column = 0.20,
) -> DataFrame:
    """Build the master from raw tables. ``payments`` must carry file order
    (see ``rollups.with_file_order``)."""
    return assemble_master(
        clean_orders(orders),
        clean_order_items(order_items),
        clean_products(products, translation),
        customers,
        payments_per_order(payments),
        reviews_per_order(reviews),
        rate,
    )

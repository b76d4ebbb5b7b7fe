"""Checks of the raw tables against each other: money that doesn't add up, and rows that
break a cleaning rule or a link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions import cents, parse_timestamp
from martlens.operators.cleaning import is_valid_item, is_valid_review

#: The column that names a rejected row, by table.
ROW_IDS = {
    "shop_orders": "order_id",
    "shop_order_items": "order_id",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_payments": "order_id",
    "shop_reviews": "review_id",
}


def _order_totals(rows: DataFrame, number: str, amounts: list[str], total: str) -> DataFrame:
    """Cents per order over rows that are one per ``number``; null if any amount is unknown."""
    parts = [cents(F.nanvl(F.col(a), F.lit(None).cast("double"))) for a in amounts]
    amount = sum(parts[1:], parts[0])
    return (
        rows.dropDuplicates(["order_id", number]).select("order_id", amount.alias("_amount"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias(f"{total}_rows"),
             F.when(F.count("_amount") == F.count(F.lit(1)), F.sum("_amount")).alias(total))
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order of either table: what its items cost with freight, what was paid, and the
    difference, with a ``status`` that says which way it goes or what is missing.

    Raw items count, also those that cleaning drops; rows sent twice count once."""
    charged = _order_totals(items, "order_item_id", ["price", "freight_value"], "charged")
    paid = _order_totals(payments, "payment_sequential", ["payment_value"], "paid")
    difference = F.col("paid") - F.col("charged")
    status = (
        F.when(F.col("charged_rows").isNull(), "no_items").when(F.col("paid_rows").isNull(), "no_payments")
        .when(difference.isNull(), "unknown").when(difference == 0, "match")
        .when(difference > 0, "overpaid").otherwise("underpaid")
    )
    brl = lambda amount: amount.cast("double") / F.lit(100.0)
    return charged.join(paid, "order_id", "full").select(
        "order_id", brl(F.col("charged")).alias("charged_brl"), brl(F.col("paid")).alias("paid_brl"),
        brl(difference).alias("difference_brl"), status.alias("status"))


def _linked(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_in_<key>``: true where ``others`` has the row's ``key``, else null."""
    known = others.select(key).distinct().withColumn(f"_in_{key}", F.lit(True))
    return rows.join(known, key, "left")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return rows.join(rows.groupBy(key).count().filter("count > 1").select(key), key, "left_semi")


def rejected_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """By table, the full raw rows that break a rule, with the names of those rules in ``rules``.

    Rules are those of cleaning (``purchase_time``, ``valid_item``, ``valid_review``), links to rows
    that don't exist (``no_order``, ``no_customer``, ``no_product``, ``no_seller``), and customers or
    products listed more than once (``repeated_id``). Each copy of a repeated row counts."""
    def broken(name: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        found = F.array_compact(F.array(*(F.when(broke, F.lit(rule)) for rule, broke in rules.items())))
        return rows.withColumn("rules", found).filter(F.size("rules") > 0).select(*tables[name].columns, "rules")

    orders, no = tables["shop_orders"], lambda key: F.col(f"_in_{key}").isNull()
    items = _linked(tables["shop_order_items"], orders, "order_id")
    items = _linked(_linked(items, tables["shop_products"], "product_id"), tables["shop_sellers"], "seller_id")
    always = {"repeated_id": F.lit(True)}
    return {
        "shop_orders": broken("shop_orders", _linked(orders, tables["shop_customers"], "customer_id"), {
            "purchase_time": parse_timestamp(F.col("order_purchase_timestamp")).isNull(), "no_customer": no("customer_id")}),
        "shop_order_items": broken("shop_order_items", items, {
            "valid_item": ~is_valid_item(), "no_order": no("order_id"), "no_product": no("product_id"), "no_seller": no("seller_id")}),
        "shop_customers": broken("shop_customers", _repeated(tables["shop_customers"], "customer_id"), always),
        "shop_products": broken("shop_products", _repeated(tables["shop_products"], "product_id"), always),
        "shop_payments": broken("shop_payments", _linked(tables["shop_payments"], orders, "order_id"), {"no_order": no("order_id")}),
        "shop_reviews": broken("shop_reviews", _linked(tables["shop_reviews"], orders, "order_id"), {
            "valid_review": ~is_valid_review(), "no_order": no("order_id")}),
    }


def broken_rules(name: str, rejected: DataFrame) -> DataFrame:
    """(``table_name``, ``row_id``, ``rule``) for each rule that a rejected row of a table breaks."""
    return rejected.select(F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).alias("row_id"), F.explode("rules").alias("rule"))

"""One small case per semantic rule, on rows the tests build (all made up)."""

import math

import pytest
from pyspark.sql import functions as F

from martlens.operators import cleaning, reports, rollups
from martlens.schemas import RAW_SCHEMAS


def _payments(spark, rows):
    df = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_type string, "
                                     "payment_installments long, payment_value double, pos long")
    return df.withColumn(rollups.FILE_ORDER, F.struct(F.lit("f").alias("path"), F.col("pos").alias("row")))


def test_payment_rollup_rules(spark):
    rows = [
        ("a", 1, None, 1, None, 0), ("a", 2, "boleto", 3, None, 1), ("a", 3, "voucher", None, float("nan"), 2),
        ("b", 2, "voucher", 2, 10.0, 3), ("b", 1, "credit_card", 1, 5.5, 4),
        (None, 1, "boleto", 1, 1.0, 5),
    ]
    got = {r.order_id: tuple(r)[1:] for r in rollups.payments_per_order(_payments(spark, rows)).collect()}
    # First non-null type in file order (not by sequence); all-missing values sum to 0.0; no NULL order.
    assert got == {"a": ("boleto", 3, 0.0), "b": ("voucher", 2, 15.5)}


def test_review_rollup_rounds_half_even_after_mean(spark):
    rows = [("r", "x", s, None, None, "d", "t") for s in (5.0, 4.0, 4.0, 4.0)] + [
        ("r", "y", 5.0, None, None, "d", "t"), ("r", "y", 4.0, None, None, "d", "t"),
        ("r", "z", float("nan"), None, None, "d", "t"), ("r", "z", 0.0, None, None, "d", "t"),
        ("r", "w", 4.5, None, None, "d", "t"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_reviews"])
    got = dict(rollups.reviews_per_order(df).collect())
    assert got == {"x": 4.2, "y": 4.5, "w": 4.5}


def test_translation_null_name_and_duplicates(spark):
    products = spark.createDataFrame(
        [("p1", None, None, None, None, 1.0, None, None, None), ("p2", "casa", None, None, None, 1.0, None, None, None),
         ("p3", "sem_par", None, None, None, 1.0, None, None, None)],
        RAW_SCHEMAS["shop_products"],
    )
    translation = spark.createDataFrame(
        [(None, "misc"), ("casa", "home"), ("casa", "house_ware")], RAW_SCHEMAS["category_names"]
    )
    got = sorted((r.product_id, r.category_en) for r in cleaning.clean_products(products, translation).collect())
    assert got == [("p1", "Misc"), ("p2", "Home"), ("p2", "House Ware"), ("p3", "Sem Par")]


def test_item_rules_nan_and_cancelling_freight(spark):
    rows = [
        ("o", 1, "p", "s", None, 5.0, -5.0), ("o", 2, "p", "s", None, float("nan"), 1.0),
        ("o", 3, "p", "s", None, 1.0, float("nan")), ("o", 4, "p", "s", None, 0.0, 1.0),
        ("o", 5, "p", "s", None, 40.0, 0.5), ("o", 6, "p", "s", None, 2.0, -0.5),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_order_items"])
    got = {r.order_item_id: (r.item_revenue, r.shipping_pct) for r in cleaning.clean_order_items(df).collect()}
    assert got == {1: (0.0, None), 5: (40.5, 1.23), 6: (1.5, -33.33)}


def test_top_n_validation(spark):
    empty = spark.createDataFrame([], "order_id string, order_status string, category_en string, "
                                      "item_revenue_usd double, price_usd double, review_score double")
    with pytest.raises(ValueError):
        reports.top_categories(empty, -1)
    with pytest.raises(ValueError):
        reports.category_slice(empty, 4)
    assert reports.top_categories(empty, None).count() == 0
    assert reports.top_categories(empty, 0).count() == 0


def test_nan_is_not_a_valid_score(spark):
    df = spark.createDataFrame([(float("nan"),), (5.0,), (1.0,), (0.999,), (5.001,), (None,)], "review_score double")
    kept = [r.review_score for r in cleaning.valid_reviews(df).collect()]
    assert sorted(kept) == [1.0, 5.0] and not any(math.isnan(x) for x in kept)

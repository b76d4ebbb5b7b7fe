"""Cleaning rules for the raw tables.

Every rule is a narrow transformation (projection or filter), so each one
fuses into the scan's whole-stage code and its predicates reach the Parquet
reader. Repeated input rows are never de-duplicated: the reports count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions import (
    parse_timestamp,
    row_round,
    title_label,
)
from martlens.schemas import ORDER_TIMESTAMP_COLUMNS

PRODUCT_UNUSED_COLUMNS = ("product_name_lenght", "product_description_lenght", "product_photos_qty")
REVIEW_UNUSED_COLUMNS = ("review_comment_message",)


def _known(c: Column) -> Column:
    """Not NULL and not NaN: the raw exports use NaN for missing numbers too."""
    return c.isNotNull() & ~F.isnan(c)


# -- orders -----------------------------------------------------------------


def parse_timestamps(orders: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse whichever of the five order timestamp columns exist; bad text becomes NULL."""
    present = [c for c in ORDER_TIMESTAMP_COLUMNS if c in orders.columns]
    return orders.withColumns({c: parse_timestamp(F.col(c), fmt) for c in present})


def require_purchase_time(orders: DataFrame, fmt: str | None = None) -> DataFrame:
    """Keep orders whose purchase time parses; columns stay as they are."""
    return orders.filter(parse_timestamp(F.col("order_purchase_timestamp"), fmt).isNotNull())


def calendar_columns(orders: DataFrame) -> DataFrame:
    """Add year, month, ``May 2018`` and ``2018-05`` from the parsed purchase time."""
    ts = F.col("order_purchase_timestamp")
    return orders.withColumns(
        {
            "order_year": F.year(ts).cast("bigint"),
            "order_month": F.month(ts).cast("bigint"),
            "order_month_name": F.date_format(ts, "MMM yyyy"),
            "order_yearmonth": F.date_format(ts, "yyyy-MM"),
        }
    )


def clean_orders(orders: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse timestamps, drop orders without a purchase time, add calendar columns.

    Every status is kept, spelling variants included: the revenue reports pick
    ``delivered`` themselves, while the review reports look at all orders."""
    parsed = parse_timestamps(orders, fmt)
    return calendar_columns(parsed.filter(F.col("order_purchase_timestamp").isNotNull()))


# -- order items ------------------------------------------------------------


def is_valid_item() -> Column:
    """A known freight value and a known, positive price; never NULL."""
    return _known(F.col("freight_value")) & _known(F.col("price")) & (F.col("price") > 0)


def valid_items(items: DataFrame) -> DataFrame:
    """Items with a known freight value and a known, positive price.

    Zero and negative freight stay: a refund-like freight is still revenue data."""
    return items.filter(is_valid_item())


def item_revenue(items: DataFrame) -> DataFrame:
    """Add ``item_revenue`` = price + freight (unrounded) and freight's share of it in
    percent, row-rounded to 2 places; the share is NULL when freight cancels the price."""
    revenue = F.col("price") + F.col("freight_value")
    pct = F.try_divide(F.col("freight_value"), F.when(revenue != 0, revenue)) * F.lit(100.0)
    return items.withColumn("item_revenue", revenue).withColumn(
        "shipping_pct", row_round(pct, 2)
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Drop invalid prices and missing freight, then add revenue and shipping share."""
    return item_revenue(valid_items(items))


# -- reviews ----------------------------------------------------------------


def is_valid_review() -> Column:
    """A score from 1 to 5; never NULL."""
    return _known(F.col("review_score")) & F.col("review_score").between(1, 5)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews scored 1 to 5 inclusive; fractional scores stay, NULL and NaN go."""
    return reviews.filter(is_valid_review())


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Valid scores only, without the free-text message."""
    return drop_columns(valid_reviews(reviews), REVIEW_UNUSED_COLUMNS)


# -- products ---------------------------------------------------------------


def drop_columns(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Drop the named columns that exist."""
    return df.drop(*[c for c in names if c in df.columns])


def drop_unused_columns(products: DataFrame) -> DataFrame:
    """Drop the product name length, description length and photo count columns."""
    return drop_columns(products, PRODUCT_UNUSED_COLUMNS)


def join_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach ``product_category_name_english`` to each product.

    Names match exactly, a NULL name matching a NULL name; a name with two
    translation rows doubles its products. The translation list is a fixed
    dimension of a few dozen rows, so Spark's size check broadcasts it."""
    t = translation.select(
        F.col("product_category_name").alias("_t_name"),
        F.col("product_category_name_english"),
    )
    joined = products.join(t, products["product_category_name"].eqNullSafe(t["_t_name"]), "left")
    return joined.drop("_t_name")


def category_source(english: Column, local: Column) -> Column:
    """English name, else the local name, else ``unknown``."""
    return F.coalesce(english, local, F.lit("unknown"))


def category_fallback(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product row and translation match: the category text before labelling."""
    j = join_translation(products, translation)
    return j.select(
        "product_id",
        category_source(F.col("product_category_name_english"), F.col("product_category_name")).alias(
            "category_source"
        ),
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach English categories, build the display label ``category_en`` and drop
    unused columns. Labels are built before any grouping, so spellings that
    differ only in case or padding merge, and ``unknown`` becomes ``Unknown``."""
    j = join_translation(drop_unused_columns(products), translation)
    return j.withColumn(
        "category_en",
        title_label(category_source(F.col("product_category_name_english"), F.col("product_category_name"))),
    )

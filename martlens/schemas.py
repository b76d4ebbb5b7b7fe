"""Declared schemas of the raw inputs and of the wide master table.

Raw exports arrive untyped (CSV) or loosely typed; every reader casts to these
declarations so that downstream plans never depend on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` with the primitive types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "shop_order_items": _schema(
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "shop_customers": _schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"
    ),
    "shop_products": _schema(
        "product_id string, product_category_name string, product_name_lenght bigint, "
        "product_description_lenght bigint, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "shop_sellers": _schema(
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
    ),
    "shop_payments": _schema(
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "shop_reviews": _schema(
        "review_id string, order_id string, review_score double, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "category_names": _schema(
        "product_category_name string, product_category_name_english string"
    ),
    "rate_pages": _schema(
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status bigint, html string"
    ),
}

# The eight tables of the marketplace export, in load order. Sellers are stored
# but feed nothing downstream.
MANIFEST: tuple[str, ...] = (
    "shop_orders",
    "shop_order_items",
    "shop_customers",
    "shop_products",
    "shop_sellers",
    "shop_payments",
    "shop_reviews",
    "category_names",
)

# Inputs the transform cannot run without; any other missing table is empty.
REQUIRED_TABLES: frozenset[str] = frozenset({"shop_orders", "shop_order_items"})

# Tables whose row order carries meaning (first payment of an order).
ORDER_SENSITIVE_TABLES: frozenset[str] = frozenset({"shop_payments"})

ORDER_TIMESTAMP_COLUMNS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

MASTER_SCHEMA: T.StructType = _schema(
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, order_year bigint, order_month bigint, "
    "order_month_name string, order_yearmonth string, order_item_id bigint, product_id string, "
    "seller_id string, shipping_limit_date string, price double, freight_value double, "
    "item_revenue double, shipping_pct double, category_en string, product_weight_g double, "
    "customer_city string, customer_state string, payment_type string, "
    "payment_installments bigint, total_payment double, review_score double, "
    "delivery_days bigint, estimated_days bigint, on_time boolean, item_revenue_usd double, "
    "price_usd double"
)

MASTER_COLUMNS: tuple[str, ...] = tuple(MASTER_SCHEMA.fieldNames())

EXCHANGE_RATES_SCHEMA: T.StructType = _schema("currency_pair string, rate double")

# Rate used when no page parses and nothing is stored.
FALLBACK_RATE = 0.20

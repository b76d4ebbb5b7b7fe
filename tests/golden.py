"""A six-order marketplace, small enough to work out every result by hand.

The rows are made up for the tests. They cover: an unparseable purchase time
(o5), a cancelled order (o4), a delivery one hour after a midnight estimate
(o2, late), delivery before purchase (o6), a zero price (dropped item), a
missing freight (dropped item), a product without a category (p3), a product
missing from the product table (p9), a customer missing from the customer table
(c9), a first payment with no type (o2), a `not_defined` type (o3), review
scores outside 1..5 and a mean review of 4.25 that rounds to 4.2.
"""

from __future__ import annotations

import os

from martlens.schemas import RAW_SCHEMAS

ORDERS = [
    ("o1", "c1", "delivered", "2017-11-10 10:00:00", None, None, "2017-11-15 09:00:00", "2017-11-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-11-20 23:00:00", None, None, "2017-11-30 08:00:00", "2017-11-30 00:00:00"),
    ("o3", "c1", "delivered", "2018-01-05 12:00:00", None, None, None, "2018-01-20 00:00:00"),
    ("o4", "c2", "canceled", "2018-01-06 00:00:00", None, None, None, "2018-01-25 00:00:00"),
    ("o5", "c1", "delivered", "not-a-date", None, None, None, None),
    ("o6", "c9", "delivered", "2018-01-07 12:00:00", None, None, "2018-01-07 11:00:00", "2018-01-07 11:00:00"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", None, 100.0, 20.0),
    ("o1", 2, "p2", "s1", None, 40.0, 0.5),
    ("o2", 1, "p1", "s1", None, 60.0, 20.0),
    ("o2", 2, "p1", "s1", None, 0.0, 5.0),
    ("o3", 1, "p3", "s1", None, 30.0, 10.0),
    ("o4", 1, "p2", "s1", None, 10.0, None),
    ("o5", 1, "p1", "s1", None, 10.0, 1.0),
    ("o6", 1, "p9", "s1", None, 16.0, 4.0),
]
PRODUCTS = [
    ("p1", "beleza_saude", 10, 100, 1, 100.0, None, None, None),
    ("p2", "impressora_3d", 10, 100, 1, 200.0, None, None, None),
    ("p3", None, None, None, None, 300.0, None, None, None),
]
TRANSLATION = [("beleza_saude", "health_beauty")]
CUSTOMERS = [("c1", "u1", 1000, "sao paulo", "SP"), ("c2", "u2", 2000, "rio", "RJ")]
PAYMENTS = [
    ("o1", 2, "voucher", 1, 60.5),
    ("o1", 1, "credit_card", 3, 100.0),
    ("o2", 1, None, 1, 30.0),
    ("o2", 2, "credit_card", 2, 50.0),
    ("o3", 1, "not_defined", 1, 40.0),
    ("o6", 1, "credit_card", 1, 20.0),
]
REVIEWS = [
    ("r1", "o1", 5.0), ("r2", "o1", 4.0), ("r3", "o2", 2.0), ("r4", "o2", 7.0), ("r5", "o4", 1.0),
    ("r6", "o6", 5.0), ("r7", "o6", 4.0), ("r8", "o6", 4.0), ("r9", "o6", 4.0),
]

RATE = 0.25

EXPECTED_MASTER = {
    # (order, product): (category, state, shipping_pct, item_revenue_usd, price_usd,
    #                    payment type, installments, total, review, delivery_days, estimated_days, on_time)
    ("o1", "p1"): ("Health Beauty", "SP", 16.67, 30.0, 25.0, "voucher", 3, 160.5, 4.5, 4, 9, True),
    ("o1", "p2"): ("Impressora 3D", "SP", 1.23, 10.12, 10.0, "voucher", 3, 160.5, 4.5, 4, 9, True),
    ("o2", "p1"): ("Health Beauty", "RJ", 25.0, 20.0, 15.0, "credit_card", 2, 80.0, 2.0, 9, 9, False),
    ("o3", "p3"): ("Unknown", "SP", 25.0, 10.0, 7.5, "not_defined", 1, 40.0, None, None, 14, False),
    ("o4", None): ("Unknown", "RJ", None, None, None, None, None, None, 1.0, None, 19, False),
    ("o6", "p9"): ("Unknown", None, 20.0, 5.0, 4.0, "credit_card", 1, 20.0, 4.2, -1, -1, True),
}

EXPECTED_REPORTS = {
    "kpi_summary": [(4, 75.12, 15.02, 3.8, 60.0)],
    "monthly_revenue": [("2017-11", 2017, 11, 60.12, 2), ("2018-01", 2018, 1, 15.0, 2)],
    "top_categories": [
        ("Health Beauty", 50.0, 2, 20.0, 3.25, 83.2),
        ("Impressora 3D", 10.12, 1, 10.0, 4.5, 100.0),
    ],
    "revenue_by_state": [("SP", 2, 50.12, 4.5), ("RJ", 1, 20.0, 2.0)],
    "payment_breakdown": [("Credit Card", 2, 25.0, 50.0), ("Voucher", 1, 40.12, 160.5)],
    "delivery_performance": [
        ("2017-11", 2017, 11, 3, 2, 66.7, 5.7),
        ("2018-01", 2018, 1, 2, 1, 50.0, -1.0),
    ],
    "review_distribution": [(1, 1, "1 ★"), (2, 1, "2 ★"), (4, 3, "4 ★")],
    "late_vs_review": [("Late", 1.5, 2), ("On time", 4.4, 3)],
    "monthly_revenue_by_state": [
        ("2017-11", 2017, 11, "SP", 40.12, 1),
        ("2017-11", 2017, 11, "RJ", 20.0, 1),
        ("2018-01", 2018, 1, "SP", 10.0, 1),
    ],
    "delivery_performance_by_state": [("RJ", 1, 0, 0.0, 9.0), ("SP", 3, 2, 66.7, 4.0)],
    "review_by_delivery_delay": [
        ("on time", 0, 4.4, 3),
        ("1-3 days late", 1, 2.0, 1),
        ("not delivered", 4, 1.0, 1),
    ],
}

TABLES = {
    "shop_orders": ORDERS,
    "shop_order_items": ITEMS,
    "shop_products": PRODUCTS,
    "category_names": TRANSLATION,
    "shop_customers": CUSTOMERS,
    "shop_payments": PAYMENTS,
    "shop_reviews": [(r, o, s, None, None, "2018-02-01 00:00:00", "2018-02-02 00:00:00") for r, o, s in REVIEWS],
}


def write_tables(spark, folder: str, tables: dict | None = None) -> str:
    """Write the fixture (or ``tables``) as one Parquet file per table, rows in order."""
    for name, rows in (tables or TABLES).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

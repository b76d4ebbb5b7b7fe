"""Everything stored about a few given orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.sources.store import TableStore

ORDER_TABLES = ("shop_orders", "shop_order_items", "shop_payments", "shop_reviews")


def order_rows(store: TableStore, order_ids: list[str | None]) -> dict[str, DataFrame]:
    """The full stored rows of each of ``ORDER_TABLES`` that belong to the listed orders.

    Ids are compared exactly; nulls in the list are ignored. Each id is a condition of its own, which the Parquet reader checks
    against the files' Bloom filters, so parts that can't hold any of the orders stay unread. Meant for up to some hundred
    ids; join with the tables for more."""
    wanted = sorted({i for i in order_ids if i is not None})
    belongs = reduce(lambda a, b: a | b, (F.col("order_id") == F.lit(i) for i in wanted), F.lit(False))
    return {name: store.read(name).filter(belongs) for name in ORDER_TABLES}


def order_lookup(store: TableStore, order_ids: list[str | None]) -> DataFrame:
    """``row_count`` rows that each of ``ORDER_TABLES`` holds of each listed order: one row per distinct id and table."""
    spark = store.spark
    listed = spark.createDataFrame([(i, n) for i in sorted({i for i in order_ids if i is not None}) for n in ORDER_TABLES],
                                   "order_id string, table_name string")
    found = [rows.select("order_id", F.lit(name).alias("table_name")) for name, rows in order_rows(store, order_ids).items()]
    counts = reduce(DataFrame.unionByName, found).groupBy("order_id", "table_name").agg(F.count(F.lit(1)).alias("n"))
    return listed.join(counts, ["order_id", "table_name"], "left").select(
        "order_id", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))

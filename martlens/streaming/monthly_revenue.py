"""Monthly delivered revenue kept current while orders and items stream in.

Revenue of a month is a sum over (order row, item row) pairs that share an
``order_id``: every master row of a delivered order pairs each copy of the
order (times its customer matches) with each valid item (times its product
matches). Spark joins the two streams, so each pair comes out once, in the
micro-batch that brings the later of its rows; items may arrive before or after their
order and nothing is ever late. An order counts once in its month, when its first row arrives.

The stream keeps the narrow rows of both sides in Spark's state store, on the
executors' disks (no watermark: an item may arrive at any time).
The sink adds each micro-batch's pairs and new orders to a small month-totals table in a
``TableStore``; each micro-batch's write carries its batch id, so a batch
replayed after a stop is not counted twice. Progress is kept in the
checkpoint folder, and a restarted query resumes from it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions import cents, row_round
from martlens.operators.cleaning import clean_order_items, clean_orders, clean_products
from martlens.operators.master import items_with_products, orders_with_customers
from martlens.schemas import RAW_SCHEMAS
from martlens.session import settings
from martlens.sources.store import TableStore

TOTALS_TABLE = "monthly_revenue_totals"
_MONTH = ("order_yearmonth", "order_year", "order_month")
#: State on the executors' disks, since it grows with the streams; only changes are written to the checkpoint.
STATE_SETTINGS: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_TOTALS_SCHEMA = (
    "order_yearmonth string, order_year bigint, order_month bigint, "
    "cents decimal(38,0), pairs decimal(38,0), orders decimal(38,0)"
)


def order_events(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The month of each master order row of a delivered order (customer matches included)."""
    delivered = clean_orders(orders).filter(F.col("order_status") == F.lit("delivered"))
    rows = orders_with_customers(delivered, customers.select("customer_id", "customer_city", "customer_state"))
    return rows.select("order_id", *_MONTH)


def item_events(items: DataFrame, products: DataFrame, rate: float) -> DataFrame:
    """The USD cents of each valid item row and product match."""
    rows = items_with_products(clean_order_items(items), products)
    usd = row_round(F.col("item_revenue") * F.lit(float(rate)), 2)
    return rows.select("order_id", cents(usd).cast("long").alias("usd_cents"))


def month_deltas(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per micro-batch, what its new pairs of order and item rows and its new orders add to their months."""
    pairs = orders.join(items, "order_id").select(
        *_MONTH, F.col("usd_cents").alias("d_cents"), F.lit(1).cast("long").alias("d_pairs"), F.lit(0).cast("long").alias("d_orders"))
    new = orders.dropDuplicates(["order_id", "order_yearmonth"]).select(
        *_MONTH, F.lit(0).cast("long").alias("d_cents"), F.lit(0).cast("long").alias("d_pairs"), F.lit(1).cast("long").alias("d_orders"))
    return pairs.unionByName(new)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made the checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _apply_deltas(store: TableStore, checkpoint: str):
    """Add each micro-batch to the totals of the checkpoint's own stream, once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = _stream_id(spark, checkpoint)
        key = f"{stream}:{batch_id}"
        if store.is_current(TOTALS_TABLE, key):
            # Added before the stop, but Spark still has to bring its state up to date.
            batch.write.format("noop").mode("overwrite").save()
            return
        now = store.current(TOTALS_TABLE)
        delta = batch.groupBy("order_yearmonth", "order_year", "order_month").agg(
            F.sum(F.col("d_cents").cast("decimal(38,0)")).alias("cents"),
            F.sum(F.col("d_pairs").cast("decimal(38,0)")).alias("pairs"),
            F.sum(F.col("d_orders").cast("decimal(38,0)")).alias("orders"),
        )
        prior = (
            store.read(TOTALS_TABLE, schema=spark.createDataFrame([], _TOTALS_SCHEMA).schema)
            if now is not None and (now.run_key or "").startswith(f"{stream}:")
            else spark.createDataFrame([], _TOTALS_SCHEMA)
        )
        merged = (
            prior.unionByName(delta)
            .groupBy("order_yearmonth", "order_year", "order_month")
            .agg(F.sum("cents").alias("cents"), F.sum("pairs").alias("pairs"), F.sum("orders").alias("orders"))
            .filter(F.col("orders") != 0)
        )
        store.write(TOTALS_TABLE, merged.coalesce(1), run_key=key)

    return apply


def start_monthly_revenue_stream(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    rate: float,
    store: TableStore,
    checkpoint: str,
    query_name: str = "monthly_revenue",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``orders_dir`` and ``items_dir``.

    A micro-batch takes all files that have arrived, or at most ``files_per_trigger`` of each."""
    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    orders = (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .options(**limit)
        .parquet(orders_dir)
    )
    items = (
        spark.readStream.schema(RAW_SCHEMAS["shop_order_items"])
        .options(**limit)
        .parquet(items_dir)
    )
    deltas = month_deltas(order_events(orders, customers), item_events(items, clean_products(products, translation), rate))
    writer = (
        deltas
        .writeStream.foreachBatch(_apply_deltas(store, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName(query_name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with settings(spark, STATE_SETTINGS):
        return writer.start()


def current_monthly_revenue(spark: SparkSession, store: TableStore) -> DataFrame:
    """The month totals as ``monthly_revenue`` reports them (NULL revenue for a
    month whose rows are all item-less)."""
    if not store.exists(TOTALS_TABLE):
        return spark.createDataFrame(
            [], "order_yearmonth string, order_year bigint, order_month bigint, revenue_usd double, order_count bigint"
        )
    t = store.read(TOTALS_TABLE, schema=spark.createDataFrame([], _TOTALS_SCHEMA).schema)
    return (
        t.filter(F.col("orders") > 0)
        .select(
            "order_yearmonth",
            F.col("order_year").cast("bigint"),
            F.col("order_month").cast("bigint"),
            F.when(F.col("pairs") > 0, F.col("cents").cast("double") / F.lit(100.0)).alias("revenue_usd"),
            F.col("orders").cast("bigint").alias("order_count"),
        )
        .orderBy("order_year", "order_month")
    )

"""Visits of each user, kept current while events stream in.

A visit is a run of one user's events without a pause longer than the allowed one. Visits found in a part of
the events can be merged later: those that lie close enough become one, and their counts add up. So
each micro-batch appends its own visits to a table, and reading merges them. An event may arrive however late.
Spark's state drops copies of events that came before, and its checkpoint together with the batch number kept with
each write lets a stopped stream resume without counting anything twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.sources.store import TableStore

VISITS_TABLE = "visits"
PAUSE = "6 hours"
#: Micro-batches after which the stored visits are merged into one set of files.
MERGE_EVERY = 50
_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, purchase_count bigint"


def merge_visits(visits: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Join visits of a user that lie at most ``pause`` apart."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > until + F.expr(f"interval {pause}"), F.lit(True))
    numbered = visits.withColumn("_new", begins.cast("int")).withColumn("_visit", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"), F.sum("purchase_count").alias("purchase_count")).drop("_visit")


def visits_of(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """The visits of ``events`` (``user_id``, ``ts``, ``event_type``), each row an event of its own."""
    moments = events.groupBy("user_id", F.col("ts").alias("session_start")).agg(
        F.first("ts").alias("session_end"), F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_type") == F.lit("purchase")).alias("purchase_count"))
    return merge_visits(moments, pause)


def start_visits_stream(spark: SparkSession, events_dir: str, store: TableStore, checkpoint: str, pause: str = PAUSE,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of events arriving in ``events_dir``.

    Events without a user or time are left out; rows equal in every column are copies and count once."""
    def add(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        key = f"{stream}:{batch_id}"
        if store.has_run(VISITS_TABLE, key):
            # Added before a stop, but Spark still has to bring its state up to date.
            batch.write.format("noop").mode("overwrite").save()
            return
        found, full = visits_of(batch, pause), batch_id % MERGE_EVERY == MERGE_EVERY - 1
        if full and store.exists(VISITS_TABLE):
            found = merge_visits(found.unionByName(store.read(VISITS_TABLE)), pause)
        store.write(VISITS_TABLE, found, append=not full, run_key=key)

    options = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    schema = spark.read.parquet(events_dir).schema
    events = spark.readStream.schema(schema).options(**options).parquet(events_dir).filter("user_id is not null and ts is not null")
    events = events.dropDuplicates().select(F.col("user_id").cast("bigint").alias("user_id"), F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type")
    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("visits")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_visits(spark: SparkSession, store: TableStore, pause: str = PAUSE) -> DataFrame:
    """All visits as of the last finished micro-batch."""
    if not store.exists(VISITS_TABLE):
        return spark.createDataFrame([], _SCHEMA)
    return merge_visits(store.read(VISITS_TABLE), pause)

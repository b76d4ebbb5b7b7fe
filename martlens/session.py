"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and aggregations from runtime sizes:
it broadcasts a side only when its measured size is under the threshold,
splits skewed join partitions (one best-selling product holds about a tenth
of all item rows) and coalesces small shuffle partitions. The shared
checkpoint folder holds stores, lineage cuts and streaming progress; on a
cluster it must be a path every executor can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

#: For jobs that join and store wide rows: tasks small enough to sort in memory, and no sort by partition folder.
WIDE_ROW_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "50",
}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """``wanted`` settings while the block runs; afterwards the session's own settings hold again."""
    own = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in own.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def wide_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """``WIDE_ROW_SETTINGS`` while the block runs."""
    return settings(spark, WIDE_ROW_SETTINGS)


def build_session(app: str = "martlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS`` applied. ``shuffle_partitions`` should be
    about the input size divided by 128 MB (AQE coalesces down from there)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()

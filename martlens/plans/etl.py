"""The batch job: raw exports to stored raw tables, rate, master and CSV export.

Stages:

1. **ingest** reads each raw export with its declared types and stores it
   under its own name; it also stores the saved rate pages, chooses the
   conversion rate and stores it as ``exchange_rates``;
2. **transform** opens the stored tables (optional missing ones as empty),
   looks up the stored rate, builds ``analytics_master``, stores it
   partitioned by ``order_year`` and exports it as CSV.

Every write goes through ``TableStore``, so readers never see a half-written
table and a stopped run leaves nothing visible behind. Each stage's writes
carry a run key derived from the input listing and parameters; a rerun skips
tables whose current version has that key and rewrites the rest, so it ends
exactly as one clean run.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martlens.operators.master import MASTER_BUILD, analytics_master
from martlens.operators.rollups import FILE_ORDER, with_file_order
from martlens.schemas import (
    MANIFEST,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    ORDER_SENSITIVE_TABLES,
    RAW_SCHEMAS,
    REQUIRED_TABLES,
)
from martlens.session import wide_row_settings
from martlens.sources.csv import csv_export
from martlens.sources.inputs import conform, empty_table, read_input
from martlens.sources.rates import extract_rates, lookup_rate, rate_value, save_rate, select_conversion_rate
from martlens.sources.store import TableStore, Version

RATE_PAGES = "rate_pages"
STORED_INPUTS: tuple[str, ...] = MANIFEST + (RATE_PAGES,)
MASTER_TABLE = "analytics_master"
EXPORT_TABLE = "analytics_master_csv"
INGEST_THREADS = 4
#: Raise this when a change to the library alters what it stores, so that reruns store it anew.
STORED_BUILD = 3
#: Bloom filters in the stored files tell a reader which of them can't hold an order.
FIND_BY_ORDER = {"parquet.bloom.filter.enabled#order_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, int, int]] | None:
    """``(relative path, size, modified)`` of every file under ``folder``, part files
    of table folders included; None when ``folder`` does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    root = fs.getFileStatus(path).getPath().toString().rstrip("/") + "/"
    files = fs.listFiles(path, True)
    out = []
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()
        out.append((name[len(root):] if name.startswith(root) else name, int(st.getLen()),
                    int(st.getModificationTime())))
    return sorted(out)


def run_key_for(listing: list[tuple[str, int, int]], **params) -> str:
    """A key identifying one set of inputs and parameters."""
    blob = json.dumps({"inputs": listing, "params": params, "build": STORED_BUILD}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def in_file_order(df: DataFrame) -> DataFrame:
    """Rows laid out so that part-file names and row positions follow the source's file
    order, which ``df`` carries as ``_file_order``."""
    return df.repartitionByRange(FILE_ORDER).sortWithinPartitions(FILE_ORDER).drop(FILE_ORDER)


@dataclass
class IngestResult:
    status: DataFrame
    rate: DataFrame


def ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    explicit_rate: float | None = None,
    files: dict[str, str] | None = None,
) -> IngestResult:
    """Store every raw export found in ``source`` and the chosen rate.

    A missing export is skipped (an earlier stored copy stays); an export that can't be read,
    and a missing or empty ``source`` folder, fail the run. ``files`` names the file of a table
    that isn't called after it."""
    listing = list_folder(spark, source)
    if not listing:
        raise FileNotFoundError(f"no raw inputs in {source}")
    key = run_key_for(listing, files=files)
    rate_key = run_key_for(listing, files=files, explicit_rate=explicit_rate)
    store.tables()  # load the commit log once, before the tables are stored in parallel

    def load(name: str) -> tuple:
        raw = read_input(spark, source, name, files)
        if raw is None:
            return (name, False, None, None)
        if not store.is_current(name, key):
            store.write(name, in_file_order(raw) if name in ORDER_SENSITIVE_TABLES else raw, run_key=key,
                        options=FIND_BY_ORDER if "order_id" in raw.columns else None)
        stored = store.read(name)
        if name == RATE_PAGES:
            choose_rate(stored)
        return (name, True, stored.count(), len(stored.columns))

    def choose_rate(pages: DataFrame | None) -> None:
        if not store.is_current("exchange_rates", rate_key):
            page_rates = extract_rates(pages) if pages is not None else None
            save_rate(store, select_conversion_rate(spark, page_rates, explicit_rate), run_key=rate_key)

    # Independent tables: several small jobs in flight keep the cluster busy.
    # The rate is chosen as soon as the pages are stored, alongside the rest.
    order = (RATE_PAGES,) + tuple(n for n in STORED_INPUTS if n != RATE_PAGES)
    with ThreadPoolExecutor(max_workers=INGEST_THREADS) as pool:
        by_name = dict(zip(order, pool.map(load, order)))
    status = [by_name[n] for n in STORED_INPUTS]
    # No pages in this run: an earlier stored copy, else the fallback rate.
    choose_rate(store.read(RATE_PAGES) if store.exists(RATE_PAGES) else None)
    report = spark.createDataFrame(
        [s for s in status if s[0] in MANIFEST],
        "table_name string, loaded boolean, row_count bigint, column_count bigint",
    )
    return IngestResult(report, store.read("exchange_rates"))


def open_stored(spark: SparkSession, store: TableStore, name: str) -> DataFrame | None:
    """A stored raw table with declared types (and file order where it matters)."""
    if not store.exists(name):
        return None
    df = store.read(name)
    if name in ORDER_SENSITIVE_TABLES:
        return conform(with_file_order(df), RAW_SCHEMAS[name], keep=(FILE_ORDER,))
    return conform(df, RAW_SCHEMAS[name])


def open_tables(spark: SparkSession, store: TableStore) -> tuple[dict[str, DataFrame], set[str]]:
    """Open every expected stored table (lazily); absent optional ones become
    typed empty tables. Returns the tables and the names that are present.
    Fails when ``shop_orders`` or ``shop_order_items`` is absent."""
    tables: dict[str, DataFrame] = {}
    present: set[str] = set()
    for name in STORED_INPUTS:
        df = open_stored(spark, store, name)
        if df is None:
            if name in REQUIRED_TABLES:
                raise FileNotFoundError(f"required table {name!r} is not stored")
            tables[name] = empty_table(spark, name)
        else:
            tables[name] = df
            present.add(name)
    return tables, present


def load_tables(spark: SparkSession, store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """``open_tables`` plus a ``(table_name, present, row_count)`` frame; an absent
    optional table counts 0 rows."""
    tables, present = open_tables(spark, store)
    status = [(n, n in present, tables[n].count() if n in present else 0) for n in STORED_INPUTS]
    return tables, spark.createDataFrame(status, "table_name string, present boolean, row_count bigint")


def table_profile(spark: SparkSession, store: TableStore) -> DataFrame:
    """Row and column count of every stored raw table."""
    rows = []
    for name in STORED_INPUTS:
        if store.exists(name):
            df = store.read(name)
            rows.append((name, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")


def read_master(store: TableStore) -> DataFrame:
    """The stored master with its declared column order and types."""
    return store.read(MASTER_TABLE, schema=MASTER_SCHEMA).select(*MASTER_COLUMNS)


def build_from_store(spark: SparkSession, store: TableStore, rate: float) -> DataFrame:
    """``analytics_master`` over the stored raw tables at ``rate`` (lazy)."""
    t, _ = open_tables(spark, store)
    return analytics_master(
        t["shop_orders"], t["shop_order_items"], t["shop_products"], t["category_names"],
        t["shop_customers"], t["shop_payments"], t["shop_reviews"], rate,
    )


def store_master(spark: SparkSession, store: TableStore, master: DataFrame, run_key: str | None = None) -> Version:
    """Build and store ``master`` by purchase year, in tasks that sort in memory."""
    with wide_row_settings(spark):
        return store.write(MASTER_TABLE, master, partition_by=("order_year",), run_key=run_key)


def transform(
    spark: SparkSession, store: TableStore, export: bool = True, run_key: str | None = None
) -> DataFrame:
    """Build and store the master from the stored tables and stored rate; export
    it as CSV. Returns the stored master read back."""
    rate = rate_value(lookup_rate(spark, store))
    if run_key is None or not store.is_current(MASTER_TABLE, run_key):
        master = build_from_store(spark, store, rate)
        store_master(spark, store, master, run_key)
    stored = read_master(store)
    if export and (run_key is None or not store.is_current(EXPORT_TABLE, run_key)):
        csv_export(store, EXPORT_TABLE, stored, run_key=run_key)
    return stored


def full_run(
    spark: SparkSession, source: str, store: TableStore, explicit_rate: float | None = None,
    files: dict[str, str] | None = None,
) -> DataFrame:
    """Ingest then transform; returns the stored master read back."""
    listing = list_folder(spark, source)
    if not listing:
        raise FileNotFoundError(f"no raw inputs in {source}")
    key = run_key_for(listing, files=files, explicit_rate=explicit_rate, build=MASTER_BUILD)
    with wide_row_settings(spark):
        ingest(spark, source, store, explicit_rate, files)
    return transform(spark, store, export=True, run_key=key)

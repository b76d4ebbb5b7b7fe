import os

import pytest
from pyspark.sql import functions as F

import golden
from compare import diff, rows_of_spark
from martlens import jobs
from martlens.plans import bundle, etl
from martlens.schemas import MANIFEST
from martlens.sources.store import TableStore


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("golden-src")))
    pages = spark.createDataFrame(
        [(1, "u", None, 503, None), (2, "u", None, 200, '<span class="ccOutputRslt">0.25 USD</span>')],
        "page_id long, url string, fetched_at timestamp, http_status long, html string",
    )
    pages.coalesce(1).write.parquet(os.path.join(folder, "rate_pages.parquet"))
    return folder


def test_ingest_reports_each_manifest_table(spark, source, store):
    status = {r.table_name: tuple(r)[1:] for r in etl.ingest(spark, source, store).status.collect()}
    assert set(status) == set(MANIFEST)
    assert status["shop_orders"] == (True, 6, 8)
    assert status["shop_sellers"] == (False, None, None)
    assert [tuple(r) for r in store.read("exchange_rates").collect()] == [("BRL_USD", 0.25)]


def test_ingest_fails_without_inputs(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        etl.ingest(spark, str(tmp_path / "missing"), store)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        etl.ingest(spark, str(tmp_path / "empty"), store)


def test_full_run_twice_equals_master(spark, source, store):
    first = rows_of_spark(etl.full_run(spark, source, store))
    second = rows_of_spark(etl.full_run(spark, source, TableStore(spark, store.root)))
    expected = rows_of_spark(jobs.build_master(spark, source, 0.25))
    assert not diff(first, expected)
    assert not diff(second, expected)
    export = etl.EXPORT_TABLE
    from martlens.schemas import MASTER_SCHEMA
    from martlens.sources.csv import read_export

    assert not diff(rows_of_spark(read_export(store, export, MASTER_SCHEMA)), expected)


def test_master_is_stored_in_small_tasks(spark, source, tmp_path):
    names = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.maxConcurrentOutputFileWriters")
    settings = lambda: tuple(spark.conf.get(name, None) for name in names)
    seen = {}

    class Watched(TableStore):
        def write(self, table, df, **options):
            seen[table] = settings()
            return super().write(table, df, **options)

    own = settings()
    etl.full_run(spark, source, Watched(spark, str(tmp_path / "store")))
    assert seen["analytics_master"] == seen["shop_payments"] == ("16m", "50")
    assert settings() == own != ("16m", "50")


def test_transform_treats_optional_tables_as_empty(spark, tmp_path):
    only = {k: golden.TABLES[k] for k in ("shop_orders", "shop_order_items")}
    folder = golden.write_tables(spark, str(tmp_path / "src"), only)
    store = TableStore(spark, str(tmp_path / "store"))
    etl.ingest(spark, folder, store)
    master = etl.transform(spark, store, export=False)
    rows = master.collect()
    assert len(rows) == 6
    assert {r.category_en for r in rows} == {"Unknown"}
    assert all(r.payment_type is None and r.review_score is None for r in rows)
    # No rate pages were stored, so the fallback rate converts the revenue.
    assert {r.item_revenue_usd for r in rows if r.product_id == "p2"} == {8.1}
    _, status = etl.load_tables(spark, store)
    assert {r.table_name: r.present for r in status.collect()}["shop_reviews"] is False


def test_transform_requires_orders_and_items(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("shop_orders", spark.createDataFrame(golden.ORDERS, "a string, b string, c string, d string, e string, f string, g string, h string"))
    with pytest.raises(FileNotFoundError):
        etl.transform(spark, store)


def test_report_bundle_counts(spark, source):
    master = jobs.build_master(spark, source, 0.25)
    reports = bundle.report_bundle(master, year=2018, slice_n=5)
    counts = {r.report: r.row_count for r in bundle.bundle_summary(reports).collect()}
    assert counts == {
        "kpi_summary": 1, "monthly_revenue": 1, "top_categories": 2, "revenue_by_state": 2,
        "payment_breakdown": 2, "delivery_performance": 1, "review_distribution": 3, "late_vs_review": 2,
    }


def test_materialized_master_is_reused_until_inputs_change(spark, tmp_path):
    import uuid

    spark.conf.set("spark.martlens.namespace", f"test-{uuid.uuid4().hex[:8]}")
    try:
        src = golden.write_tables(spark, str(tmp_path / "src"))
        first = jobs.materialized_master(spark, src)
        store = jobs.job_store(spark, "master", src)
        v1 = store.current(etl.MASTER_TABLE)
        again = jobs.materialized_master(spark, src)
        assert store.current(etl.MASTER_TABLE) == v1
        assert not diff(rows_of_spark(first), rows_of_spark(again))
        assert not diff(rows_of_spark(first), rows_of_spark(jobs.build_master(spark, src)))
        # A changed input (one more order) gives a new build with the new rows.
        more = golden.ORDERS + [("o7", "c1", "delivered", "2018-02-01 00:00:00", None, None, None, None)]
        from martlens.schemas import RAW_SCHEMAS

        spark.createDataFrame(more, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(src, "shop_orders.parquet"))
        changed = jobs.materialized_master(spark, src)
        assert store.current(etl.MASTER_TABLE) != v1
        assert changed.filter("order_id = 'o7'").count() == 1
    finally:
        spark.conf.unset("spark.martlens.namespace")


def test_file_order_survives_multi_file_ingest(spark, tmp_path):
    """First payment type per order, in file-path then row order, across several
    source files of different sizes, checked against a plain-Python pass."""
    import random

    from martlens.schemas import RAW_SCHEMAS

    rng = random.Random(7)
    src = tmp_path / "src"
    folder = src / "shop_payments.parquet"
    files = []
    for i, n in enumerate([30, 900, 5]):  # path order differs from size order
        rows = [(f"o{rng.randint(0, 40)}", j, rng.choice([None, "boleto", "voucher", "credit_card"]),
                 1, 1.0) for j in range(n)]
        files.append(rows)
        pdf = spark.createDataFrame(rows, RAW_SCHEMAS["shop_payments"]).coalesce(1).toPandas()
        folder.mkdir(parents=True, exist_ok=True)
        pdf.to_parquet(folder / f"part-{i:05d}.parquet", index=False)
    store = TableStore(spark, str(tmp_path / "store"))
    golden_rows = {k: v for k, v in golden.TABLES.items() if k in ("shop_orders", "shop_order_items")}
    golden.write_tables(spark, str(src), golden_rows)
    etl.ingest(spark, str(src), store)
    tables, _ = etl.open_tables(spark, store)
    from martlens.operators.rollups import payments_per_order

    got = {r.order_id: r.payment_type for r in payments_per_order(tables["shop_payments"]).collect()}
    expected = {}
    for rows in files:
        for order_id, _, ptype, _, _ in rows:
            expected.setdefault(order_id, None)
            if expected[order_id] is None and ptype is not None:
                expected[order_id] = ptype
    assert got == expected


def test_ingest_stores_raw_tables_unchanged_and_in_order(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    etl.ingest(spark, sf001, store)
    for name in ("shop_orders", "shop_reviews", "shop_products"):
        raw = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        assert not diff(rows_of_spark(store.read(name)), rows_of_spark(raw)), name
    raw = spark.read.parquet(os.path.join(sf001, "shop_payments.parquet"))
    stored = store.read("shop_payments").select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i")
    )
    in_file_order = rows_of_spark(stored.orderBy("_f", "_i").select(*raw.columns))
    assert in_file_order == rows_of_spark(raw)


def test_full_run_on_real_tables_uses_the_page_rate(spark, sf001, tmp_path):
    from martlens.sources import rates

    chosen = jobs.select_conversion_rate(spark, sf001).first()
    assert chosen.used_fallback is False and chosen.page_id is not None
    store = TableStore(spark, str(tmp_path / "store"))
    master = etl.full_run(spark, sf001, store)
    assert rates.rate_value(rates.lookup_rate(spark, store)) == chosen.rate
    expected = rows_of_spark(jobs.build_master(spark, sf001, chosen.rate))
    assert not diff(rows_of_spark(master), expected)


def test_full_run_from_csv_exports(spark, tmp_path):
    """Raw exports given as headed CSV files give the same master as Parquet."""
    from martlens.schemas import RAW_SCHEMAS
    from martlens.sources.store import CSV_WRITE_OPTIONS

    src = tmp_path / "csv_src"
    for name, rows in golden.TABLES.items():
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
        df.write.options(**CSV_WRITE_OPTIONS).csv(str(src / f"{name}.csv"))
    store = TableStore(spark, str(tmp_path / "store"))
    master = etl.full_run(spark, str(src), store, explicit_rate=0.25)
    parquet_src = golden.write_tables(spark, str(tmp_path / "pq_src"))
    assert not diff(rows_of_spark(master), rows_of_spark(jobs.build_master(spark, parquet_src, 0.25)))


def test_csv_scan_without_multiline_splits(spark, tmp_path):
    from martlens.sources.csv import csv_scan

    path = tmp_path / "flat.csv"
    path.write_text("a,b\n" + "".join(f"{i},x{i}\n" for i in range(1000)))
    df = csv_scan(spark, str(path), multi_line=False)
    assert dict(df.dtypes) == {"a": "bigint", "b": "string"}
    assert df.count() == 1000 and df.agg(F.sum("a")).first()[0] == sum(range(1000))

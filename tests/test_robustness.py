"""Runs over damaged, split and renamed inputs, and repeated runs with other settings."""

import os
import shutil

import golden
import pytest

from martlens import jobs
from martlens.functions import parse_timestamp
from martlens.operators import reports
from martlens.plans import bundle, etl
from martlens.sources.rates import parse_rate
from martlens.sources.store import TableStore
from pyspark.sql import functions as F


@pytest.fixture
def source(spark, tmp_path):
    return golden.write_tables(spark, str(tmp_path / "src"))


def revenue(master):
    return master.agg(F.sum("item_revenue_usd")).first()[0]


def as_csv(spark, source, folder):
    for name in os.listdir(source):
        table = spark.read.parquet(f"{source}/{name}")
        table.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{folder}/{name.replace('.parquet', '.csv')}")
    return str(folder)


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_damaged_input_fails_the_run(spark, source, tmp_path, suffix):
    """Bytes deliberately corrupted for the test."""
    folder = as_csv(spark, source, tmp_path / "csv") if suffix == "csv" else source
    table = os.path.join(folder, f"shop_reviews.{suffix}")
    shutil.rmtree(table) if os.path.isdir(table) else os.remove(table)
    os.mkdir(table)
    with open(os.path.join(table, "part-0.gz" if suffix == "csv" else "part-0.parquet"), "wb") as f:
        f.write(b"not what the name says" * 9)
    with pytest.raises(Exception):
        etl.ingest(spark, folder, TableStore(spark, str(tmp_path / "store")))


@pytest.mark.parametrize("content", [
    "<html>\n<body>503 Service Unavailable</body>\n</html>\n",  # an error page, made up for the test
    "review_id,order_id,review_score\nr1,o1,5\nr2,o2,4,too,many\n",
])
def test_csv_that_is_no_export_fails_the_run(spark, source, tmp_path, content):
    folder = as_csv(spark, source, tmp_path / "csv")
    table = os.path.join(folder, "shop_reviews.csv")
    shutil.rmtree(table) if os.path.isdir(table) else os.remove(table)
    with open(table, "w") as f:
        f.write(content)
    with pytest.raises(Exception):
        etl.ingest(spark, folder, TableStore(spark, str(tmp_path / "store")))


def test_reports_over_csv_and_renamed_files_equal_those_over_parquet(spark, source, tmp_path):
    folder = as_csv(spark, source, tmp_path / "csv")
    assert jobs.monthly_revenue(spark, folder, rate=0.2).collect() == jobs.monthly_revenue(spark, source, rate=0.2).collect()
    os.rename(f"{folder}/shop_orders.csv", f"{folder}/orders_2018.csv")
    found = etl.full_run(spark, folder, TableStore(spark, str(tmp_path / "store")), 0.25, {"shop_orders": "orders_2018.csv"})
    assert revenue(found) == revenue(jobs.build_master(spark, source, 0.25))


def test_reports_without_revenue_have_no_shares(spark, source):
    master = jobs.build_master(spark, source, rate=0.0)
    assert {r.cumulative_pct for r in reports.top_categories(master).collect()} == {None}
    assert {r.cumulative_pct for r in reports.pareto_share(master).collect()} == {None}


def test_year_restricts_only_the_monthly_reports(spark, source):
    master = jobs.build_master(spark, source)
    one = master.filter("order_year = 2018")
    assert reports.filter_by_year(master, 2018).count() == one.count()
    assert bundle.report_bundle(master, 2018)["kpi_summary"].collect() == reports.kpi_summary(master).collect()


def test_timestamp_with_trailing_line_break_is_null(spark):
    rows = spark.createDataFrame([("2018-05-01\n",), ("2018-05-01",)], "s string").select(parse_timestamp(F.col("s")).alias("t"))
    assert [r.t is None for r in rows.collect()] == [True, False]


def test_delivery_without_an_estimate_has_its_own_band(spark, source):
    master = jobs.build_master(spark, source).withColumn("order_estimated_delivery_date", F.lit(None).cast("timestamp_ntz")).withColumn("on_time", F.lit(False))
    found = {r.delay_band for r in reports.review_by_delivery_delay(master.filter("order_delivered_customer_date is not null")).collect()}
    assert found == {"no estimate"}


def test_rate_span_ends_with_its_parent():
    assert parse_rate('<div><span class="ccOutputRslt">0.25</div><p>USD</p>') == 0.25
    assert parse_rate('<span class="ccOutputRslt">٠.٢٥ USD</span>') is None

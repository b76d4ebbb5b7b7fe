"""Cross-report invariants and plan shape at scale."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from martlens import jobs
from martlens.operators import reports


@pytest.fixture(scope="module")
def master(spark, sf001):
    return jobs.build_master(spark, sf001).cache()


def test_monthly_revenue_sums_to_kpi(master):
    kpi = reports.kpi_summary(master).first()
    months = reports.monthly_revenue(master).collect()
    assert round(sum(r.revenue_usd or 0 for r in months), 2) == kpi.total_revenue_usd


def test_last_pareto_share_is_100(master):
    for n in (1, 5, 15, None):
        rows = reports.top_categories(master, n).collect()
        assert rows[-1].cumulative_pct == 100.0
    shares = [r.cumulative_pct for r in reports.pareto_share(master).collect()]
    assert shares == sorted(shares)


def test_master_grain(spark, sf001, master):
    """Rows = sum over clean orders of max(1, valid items), times dimension multiplicities."""
    from martlens.operators import cleaning, master as m
    from martlens.sources.inputs import read_input

    orders = cleaning.clean_orders(read_input(spark, sf001, "shop_orders"))
    items = cleaning.clean_order_items(read_input(spark, sf001, "shop_order_items"))
    products = cleaning.clean_products(read_input(spark, sf001, "shop_products"), read_input(spark, sf001, "category_names"))
    customers = read_input(spark, sf001, "shop_customers")
    per_item = m.items_with_products(items, products).groupBy("order_id").count().withColumnRenamed("count", "k")
    per_order = m.orders_with_customers(orders, customers).join(per_item, "order_id", "left")
    expected = per_order.agg(F.sum(F.coalesce("k", F.lit(1)))).first()[0]
    assert master.count() == expected


def test_results_survive_repartitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows_of_spark(jobs.kpi_summary(spark, sf001)) + rows_of_spark(jobs.pareto_share(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = rows_of_spark(jobs.kpi_summary(spark, sf001)) + rows_of_spark(jobs.pareto_share(spark, sf001))
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_product_or_python(spark, sf001):
    plan = _plan(jobs.build_master(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = jobs.valid_items(spark, sf001).select("order_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(freight_value), IsNotNull(price), GreaterThan(price,0.0)]" in plan


def test_unlimited_pareto_runs_without_global_window(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.pareto_share(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # The row-level running sum is partitioned by block, not one global window.
    assert "windowspecdefinition(_blk" in plan


def test_year_report_prunes_partitions_and_pushes_status(spark, sf001):
    plan = jobs.monthly_revenue_for_year(spark, sf001, 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2017)]" in plan
    assert "EqualTo(order_status,delivered)" in plan
    assert "customer_city" not in plan.split("ReadSchema:")[1]

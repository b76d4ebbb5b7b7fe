import pytest

import golden
from martlens import jobs
from martlens.operators import reports


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def master(spark, folder):
    return jobs.build_master(spark, folder, golden.RATE).cache()


def test_master_rows(master):
    rows = master.collect()
    assert len(rows) == 6
    got = {
        (r.order_id, r.product_id): (
            r.category_en, r.customer_state, r.shipping_pct, r.item_revenue_usd, r.price_usd,
            r.payment_type, r.payment_installments, r.total_payment, r.review_score,
            r.delivery_days, r.estimated_days, r.on_time,
        )
        for r in rows
    }
    assert got == golden.EXPECTED_MASTER


def test_master_schema(master):
    from martlens.schemas import MASTER_SCHEMA

    assert [(f.name, f.dataType) for f in master.schema.fields] == [
        (f.name, f.dataType) for f in MASTER_SCHEMA.fields
    ]


@pytest.mark.parametrize("report", sorted(golden.EXPECTED_REPORTS))
def test_reports_in_order(master, report):
    fn = getattr(reports, report)
    assert [tuple(r) for r in fn(master).collect()] == golden.EXPECTED_REPORTS[report]


def test_top_one_category_ends_at_100(master):
    rows = reports.top_categories(master, 1).collect()
    assert [(r.category, r.cumulative_pct) for r in rows] == [("Health Beauty", 100.0)]


def test_unlimited_pareto_matches_window(master):
    got = [tuple(r) for r in reports.pareto_share(master).collect()]
    assert got == [("Health Beauty", 50.0, 83.2), ("Impressora 3D", 10.12, 100.0)]


def test_payment_share(master):
    assert [tuple(r) for r in reports.payment_share(master).collect()] == [
        ("Credit Card", 2, 66.7),
        ("Voucher", 1, 33.3),
    ]


def test_year_filters(master):
    assert [r.order_yearmonth for r in reports.monthly_revenue(master, 2018).collect()] == ["2018-01"]
    assert reports.delivery_performance(master, 1999).count() == 0
    assert reports.filter_by_year(master, None).count() == 6


def test_no_delivered_rows(master):
    none = master.filter("order_status = 'nothing'")
    assert [tuple(r) for r in reports.kpi_summary(none).collect()] == [(0, None, None, None, None)]
    for fn in (reports.monthly_revenue, reports.top_categories, reports.revenue_by_state,
               reports.payment_breakdown, reports.delivery_performance):
        assert fn(none).count() == 0


def test_flags(master):
    flags = [(r.category, r.within_pareto) for r in reports.pareto_cutoff_flags(master).collect()]
    assert flags == [("Health Beauty", False), ("Impressora 3D", False)]
    months = [(r.order_yearmonth, r.meets_target) for r in reports.on_time_target_months(master).collect()]
    assert months == [("2017-11", False), ("2018-01", False)]

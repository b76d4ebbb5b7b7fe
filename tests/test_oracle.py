"""Every job with reference SQL equals DuckDB's answer, as a multiset of rows."""

import pytest

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from martlens import jobs
from martlens.operators import reference_sql as sql

PAIRS = {
    "parse_timestamps": sql.PARSED_TIMESTAMPS_SQL,
    "require_purchase_time": sql.REQUIRE_PURCHASE_TIME_SQL,
    "calendar_columns": sql.CALENDAR_COLUMNS_SQL,
    "clean_orders": sql.CLEAN_ORDERS_SQL,
    "valid_items": sql.VALID_ITEMS_SQL,
    "item_revenue": sql.ITEM_REVENUE_SQL,
    "clean_order_items": sql.CLEAN_ORDER_ITEMS_SQL,
    "valid_reviews": sql.VALID_REVIEWS_SQL,
    "clean_reviews": sql.CLEAN_REVIEWS_SQL,
    "drop_unused_columns": sql.DROP_UNUSED_COLUMNS_SQL,
    "join_translation": sql.JOIN_TRANSLATION_SQL,
    "category_fallback": sql.CATEGORY_FALLBACK_SQL,
    "title_label": sql.TITLE_LABEL_SQL,
    "clean_products": sql.CLEAN_PRODUCTS_SQL,
    "delivery_durations": sql.DELIVERY_DURATIONS_SQL,
    "on_time_flag": sql.ON_TIME_FLAG_SQL,
    "convert_currency": sql.CONVERT_CURRENCY_SQL,
    "fill_unknown_category": sql.FILL_UNKNOWN_CATEGORY_SQL,
    "payments_per_order": sql.PAYMENTS_PER_ORDER_SQL,
    "reviews_per_order": sql.REVIEWS_PER_ORDER_SQL,
    "join_items": sql.JOIN_ITEMS_SQL,
    "join_products": sql.JOIN_PRODUCTS_SQL,
    "join_customers": sql.JOIN_CUSTOMERS_SQL,
    "join_payments": sql.JOIN_PAYMENTS_SQL,
    "join_reviews": sql.JOIN_REVIEWS_SQL,
    "analytics_master": sql.ANALYTICS_MASTER_SQL,
    "delivered_scope": sql.DELIVERED_SCOPE_SQL,
    "cleaning_drop_counts": sql.CLEANING_DROP_COUNTS_SQL,
    "kpi_summary": sql.KPI_SUMMARY_SQL,
    "monthly_revenue": sql.MONTHLY_REVENUE_SQL,
    "top_categories": sql.TOP_CATEGORIES_SQL,
    "revenue_by_state": sql.REVENUE_BY_STATE_SQL,
    "payment_breakdown": sql.PAYMENT_BREAKDOWN_SQL,
    "delivery_performance": sql.DELIVERY_PERFORMANCE_SQL,
    "review_distribution": sql.REVIEW_DISTRIBUTION_SQL,
    "late_vs_review": sql.LATE_VS_REVIEW_SQL,
    "payment_share": sql.PAYMENT_SHARE_SQL,
    "pareto_share": sql.PARETO_SHARE_SQL,
    "category_slice": sql.CATEGORY_SLICE_SQL,
    "top_states": sql.TOP_STATES_SQL,
    "pareto_cutoff_flags": sql.PARETO_CUTOFF_FLAGS_SQL,
    "on_time_target_months": sql.ON_TIME_TARGET_MONTHS_SQL,
    "monthly_revenue_for_year": sql.MONTHLY_REVENUE_FOR_YEAR_SQL,
    "delivery_performance_for_year": sql.DELIVERY_PERFORMANCE_FOR_YEAR_SQL,
    "monthly_revenue_by_state": sql.MONTHLY_REVENUE_BY_STATE_SQL,
    "delivery_performance_by_state": sql.DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "review_by_delivery_delay": sql.REVIEW_BY_DELIVERY_DELAY_SQL,
    "table_profile": sql.TABLE_PROFILE_SQL,
    "load_tables": sql.LOAD_TABLES_SQL,
    "ingest_run": sql.INGEST_RUN_SQL,
    "report_bundle": sql.REPORT_BUNDLE_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "repeat_buyer_share": sql.REPEAT_BUYER_SHARE_SQL,
    "complaint_words": sql.COMPLAINT_WORDS_SQL,
    "payment_reconciliation": sql.PAYMENT_RECONCILIATION_SQL,
    "quarantine_run": sql.QUARANTINE_SQL,
    "seller_scorecard": sql.SELLER_SCORECARD_SQL,
}

ORDERED = {
    "monthly_revenue", "top_categories", "revenue_by_state", "payment_breakdown", "delivery_performance",
    "review_distribution", "late_vs_review", "pareto_share", "category_slice", "top_states",
    "monthly_revenue_by_state", "delivery_performance_by_state", "review_by_delivery_delay",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    from conftest import DATA_DIR

    return os.path.join(DATA_DIR, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duckdb(con, PAIRS[name])
    got = rows_of_spark(df)
    assert df.columns == cols
    assert not diff(got, expected), diff(got, expected)
    if name in ORDERED:
        assert got == expected

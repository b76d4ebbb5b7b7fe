"""Rates by purchase time, risk of late delivery, and replaced table versions."""

import os
from bisect import bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from martlens import jobs
from martlens.operators.historic_rates import with_rate_in_force

START = datetime(2018, 3, 1, 12)


@pytest.mark.parametrize("hours", [[], [0], [0, 1, 5, 30, 31, 200]])
def test_rate_in_force_is_the_latest_before_each_time(spark, hours):
    history = [(START + timedelta(hours=h), 0.1 + h / 1000) for h in hours]
    times = [START + timedelta(minutes=30 * n) for n in range(-60, 600, 7)] + [t for t, _ in history]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(times)], "n int, t timestamp_ntz")
    got = with_rate_in_force(rows, "t", spark.createDataFrame(history, "at timestamp_ntz, rate double"), 0.2)
    found = {r["n"]: r["rate"] for r in got.collect()}
    want = {n: history[max(bisect_right(history, (t, 9.0)) - 1, 0)][1] if history else 0.2 for n, t in enumerate(times)}
    assert found == want and got.count() == len(times)


def test_revenue_at_historic_rates_has_the_months_of_monthly_revenue(spark, sf001):
    got = {r["order_yearmonth"]: r for r in jobs.revenue_at_historic_rates(spark, sf001).collect()}
    months = {r["order_yearmonth"]: r["revenue_usd"] for r in jobs.monthly_revenue(spark, sf001).collect()}
    assert {m: r["single_rate_usd"] for m, r in got.items()} == months
    assert all((r["revenue_usd"] is None) == (months[m] is None) for m, r in got.items())


def _ranks_late_first(rows, risk):
    """The chance that a late order has a higher risk than an on-time one."""
    ranked = rows.filter("is_late is not null").toPandas()
    rank, late = ranked[risk].rank(), ranked["is_late"].astype(bool)
    return (rank[late].sum() - late.sum() * (late.sum() + 1) / 2) / late.sum() / (~late).sum()


def test_late_risk_ranks_about_as_well_as_the_promised_days(spark):
    folder = os.path.join(DATA_DIR, "sf0.1")
    risks = jobs.late_delivery_risk(spark, folder).cache()
    days = jobs.delivery_durations(spark, folder).dropDuplicates(["order_id"])
    both = risks.join(days, "order_id").withColumn("shortest", F.coalesce(-F.col("estimated_days"), F.lit(-1000)))
    model, plain = _ranks_late_first(both, "late_risk"), _ranks_late_first(both, "shortest")
    assert model >= plain - 0.05, (model, plain)
    assert risks.filter("late_risk is null or late_risk not between 0 and 1").isEmpty()
    assert risks.select("order_id").distinct().count() == risks.count() > 0


def test_late_risk_without_a_past(spark, odd):
    risks = jobs.late_delivery_risk(spark, odd, "2000-01-01 00:00:00")
    assert [r[0] for r in risks.select("late_risk").distinct().collect()] == [0.5]


def test_superseded_versions_lists_replaced_ones_only(store, spark):
    for n in (0, 3, 5):
        store.write("numbers", spark.range(n))
    store.write("once", spark.range(2))
    got = store.superseded_versions().collect()
    assert [(r["table_name"], r["version"], r["row_count"]) for r in got] == [("numbers", 1, 0), ("numbers", 2, 3)]
    assert all(r["size_bytes"] > 0 for r in got)
    assert store.superseded_versions().collect() == got and store.read("numbers").count() == 5

"""Analyses compared with plain Python over the same rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from martlens import jobs
from martlens.__main__ import main
from martlens.operators import backlog, customers, delivery_times, demand, reports, satisfaction, visitors
from martlens.plans import etl, order_lookup
from martlens.sources.store import TableStore
from martlens.streaming import visits

ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="module")
def master(spark):
    return [r.asDict() for r in jobs.materialized_master(spark, ODD).collect()]


def test_bought_together_counts_orders_that_hold_both(spark, master):
    baskets = defaultdict(set)
    for r in master:
        if r["order_status"] == "delivered" and r["category_en"] not in (None, "Unknown"):
            baskets[r["order_id"]].add(r["category_en"])
    holders = Counter(c for held in baskets.values() for c in held)
    pairs = Counter(p for held in baskets.values() for p in combinations(sorted(held, key=str.encode), 2))
    got = {(r.category_a, r.category_b): tuple(r)[2:] for r in jobs.bought_together(spark, ODD).collect()}
    assert pairs and set(got) == set(pairs)
    for (a, b), n in pairs.items():
        assert got[a, b] == pytest.approx((n, 100 * n / holders[a], 100 * n / holders[b], n * len(baskets) / holders[a] / holders[b]))


def test_report_cube_has_every_slice(spark, master):
    revenue, orders = defaultdict(lambda: None), defaultdict(set)
    for r in master:
        if r["order_status"] != "delivered":
            continue
        for picked in product((False, True), repeat=4):
            names = [c for c, p in zip(reports.CUBE_COLUMNS, picked) if p]
            key = (",".join(names), *(r[c] if p else None for c, p in zip(reports.CUBE_COLUMNS, picked)))
            orders[key].add(r["order_id"])
            if r["item_revenue_usd"] is not None:
                revenue[key] = (revenue[key] or 0) + round(r["item_revenue_usd"] * 100)
    cube = jobs.report_cube(spark, ODD)
    assert cube.columns == ["grouped_by", *reports.CUBE_COLUMNS, "revenue_usd", "order_count"]
    got = {tuple(r)[:5]: (r.revenue_usd, r.order_count) for r in cube.collect()}
    assert got == {k: (None if revenue[k] is None else revenue[k] / 100, len(v)) for k, v in orders.items()}
    assert reports.report_cube(jobs.materialized_master(spark, ODD).limit(0)).collect() == []


def test_delivery_quantiles_are_within_a_hundredth_of_the_ranks(spark):
    orders, people = (spark.read.parquet(f"{ODD}/{n}.parquet") for n in ("shop_orders", "shop_customers"))
    days = defaultdict(list)
    once = jobs.clean_orders(spark, ODD).join(jobs.delivery_durations(spark, ODD).distinct(), "order_id").dropDuplicates(["order_id"])
    states = people.select("customer_id", "customer_state").distinct().filter("customer_state is not null")
    for r in once.filter("order_status = 'delivered' and delivery_days is not null").join(states, "customer_id").collect():
        for period in (r.order_yearmonth, r.order_yearmonth[:4]):
            days[r.customer_state, period].append(r.delivery_days)
    counts = delivery_times.delivery_day_counts(orders, people)
    got = {(r.customer_state, r.period): r for r in delivery_times.delivery_day_quantiles(counts).collect()}
    assert set(got) == set(days) and all(got[k].order_count == len(v) for k, v in days.items())
    for key, taken in days.items():
        for share, x in ((0.5, got[key].median_days), (0.9, got[key].p90_days)):
            assert np.mean(np.array(taken) < x) <= share + 0.01 and np.mean(np.array(taken) <= x) >= share - 0.01
    assert sorted(jobs.delivery_day_quantiles(spark, ODD).collect()) == sorted(got.values())


def test_funnel_equals_a_search_for_each_view(spark):
    chance = random.Random(4)
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    rows = [(chance.randint(1, 60), start + dt.timedelta(hours=chance.randint(0, 120)), chance.choice(["view", "click", "purchase", "View", None]))
            for _ in range(900)] + [(None, start, "view"), (1, None, "view"), (99, start, "click")]
    events = spark.createDataFrame(rows + rows[:50], "user_id long, ts timestamp_ntz, event_type string")
    reached = defaultdict(lambda: [set(), set(), set()])
    of = lambda user, kind: [t for u, t, k in rows if u == user and k == kind and t]
    for user in {u for u, *_ in rows if u}:
        clicks, purchases = of(user, "click"), of(user, "purchase")
        for view in of(user, "view"):
            steps = reached[view.date()]
            steps[0].add(user)
            for click in (c for c in clicks if view < c <= view + day):
                steps[1].add(user)
                if any(click < p <= view + day for p in purchases):
                    steps[2].add(user)
    got = {r.day: tuple(r)[1:4] for r in visitors.purchase_funnel(events).collect()}
    assert got == {d: tuple(map(len, steps)) for d, steps in reached.items()}


def order_rows(spark, rows):
    """Orders (id, purchase, hand-over) made up for the test."""
    return spark.createDataFrame([(o, o, "delivered", a, None, b, None, None) for o, a, b in rows],
                                 "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
                                 "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string")


def test_backlog_equals_counting_at_every_purchase(spark):
    chance = random.Random(9)
    at = lambda h: (dt.datetime(2018, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
    times = [(f"o{i}", s := chance.randint(0, 200), s + chance.choice([-3, 0, 1, 5, 30, 70])) for i in range(150)]
    items = [(o, chance.choice("abc")) for o, *_ in times for _ in range(chance.randint(0, 3))]
    orders = order_rows(spark, [(o, at(s), at(e)) for o, s, e in times] + [("x", at(1), None)])
    got = {r.seller_id: tuple(r)[1:] for r in backlog.seller_backlog(
        orders.unionByName(orders), spark.createDataFrame([*items, ("x", "d")], "order_id string, seller_id string")).collect()}
    expected = {}
    for seller in "abc":
        own = [(s, e) for o, s, e in times if e > s and (o, seller) in items]
        waiting = {s: sum(a <= s < b for a, b in own) for s, _ in own}
        peak = max(waiting.values())
        expected[seller] = (len(own), peak, dt.datetime.fromisoformat(at(min(s for s, n in waiting.items() if n == peak))))
    assert got == expected


def test_customer_scores_count_people_below(spark):
    got = jobs.customer_value(spark, ODD).toPandas()
    assert len(got) > 50 and got["customer_unique_id"].is_unique
    for measure, score in (("last_purchase", "recency_score"), ("order_count", "frequency_score"), ("spent_brl", "spending_score")):
        values = np.sort(got[measure].to_numpy())
        below = np.searchsorted(values, got[measure].to_numpy())
        assert (got[score] == 1 + 5 * below // len(got)).all()
    people = {(r.customer_id, r.customer_unique_id) for r in spark.read.parquet(f"{ODD}/shop_customers.parquet").collect()}
    orders = {(r.order_id, r.customer_id) for r in jobs.clean_orders(spark, ODD).collect() if r.order_status == "delivered"}
    named = defaultdict(set)
    for customer, person in people:
        named[customer].add(person)
    counted = Counter(p for _, c in orders for p in named[c])
    assert dict(zip(got["customer_unique_id"], got["order_count"])) == counted
    prices = {(r.order_id, r.order_item_id): round(r.price * 100) + round(r.freight_value * 100) for r in jobs.clean_order_items(spark, ODD).collect()}
    assert round(got["spent_brl"].sum() * 100) == sum(n for (o, _), n in prices.items() for q, c in orders if q == o for _ in named[c])


def test_satisfaction_effects_equal_least_squares(spark):
    chance = np.random.default_rng(3)
    facts = np.c_[chance.random(300) < 0.2, chance.integers(1, 40, 300), chance.integers(1, 4, 300), chance.uniform(5, 900, 300), chance.uniform(1, 90, 300)]
    score = 5 - 2 * facts[:, 0] - 0.02 * facts[:, 1] + chance.standard_normal(300)
    rows = spark.createDataFrame(np.c_[score, facts].tolist(), ["review_score", *satisfaction.FACTORS])
    got = satisfaction.satisfaction_drivers(rows).toPandas()
    table = np.c_[np.ones(300), facts]
    effects, left, *_ = np.linalg.lstsq(table, score)
    assert np.allclose(got["effect"], effects) and (got["order_count"] == 300).all()
    assert np.allclose(got["std_error"], np.sqrt(left[0] / 294 * np.diag(np.linalg.inv(table.T @ table))))
    for few in (rows.limit(6), rows.limit(0), rows.withColumn("price", F.col("freight") * 2)):
        assert {(r.effect, r.std_error) for r in satisfaction.satisfaction_drivers(few).collect()} == {(None, None)}
    assert jobs.satisfaction_drivers(spark, os.path.join(DATA_DIR, "sf0.01")).filter("effect is not null").count() == 6


def test_version_changes_lead_from_one_version_to_the_other(spark, store):
    kind = "id string, n double"
    old, new = [("a", 1.0), ("a", 1.0), ("b", None), ("c", 3.0)], [("a", 1.0), ("b", None), ("b", None), ("c", 4.0), (None, None)]
    for rows in (old, new, new):
        store.write("t", spark.createDataFrame(rows, kind))
    got = {(r.id, r.n): r.difference for r in store.version_changes("t", 1, 2).collect()}
    assert got == {("a", 1.0): -1, ("b", None): 1, ("c", 3.0): -1, ("c", 4.0): 1, (None, None): 1}
    assert {(r.id, r.n): -r.difference for r in store.version_changes("t", 2, 1).collect()} == got
    assert store.version_changes("t", 2, 3).collect() == []


def test_stored_figures_need_only_the_store(spark, store):
    with pytest.raises(FileNotFoundError):
        jobs.stored_figures(store)
    etl.full_run(spark, ODD, store)
    later = TableStore(spark, store.root)
    rate = store.read("exchange_rates").first()["rate"]
    got = {(r.report, r.label, r.measure): r.value for r in jobs.stored_figures(later).collect()}
    kpi = jobs.kpi_summary(spark, ODD, rate).first().asDict()
    assert {m: got["kpi_summary", "all", m] for m in kpi} == kpi
    assert {r for r, *_ in got} >= {"monthly_revenue", "top_categories", "late_vs_review"}


def test_command_line_rejects_files_of_unknown_tables(spark, capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--source", ODD, "--file", "reviews=r.csv", "--store", "/nowhere"])
    assert "reviews" in capsys.readouterr().err


def test_visits_stream_equals_all_events_at_once(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(visits, "MERGE_EVERY", 2)
    chance, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = [(i, chance.randint(1, 12), start + dt.timedelta(hours=chance.randint(0, 500)), chance.choice(["view", "purchase", None])) for i in range(600)]
    rows += rows[:40] + [(1000, None, start, "view"), (1001, 3, None, "view"), (5, *rows[7][1:])]
    chance.shuffle(rows)  # events arrive up to three weeks late
    for part in range(5):
        spark.createDataFrame(rows[part::5], "event_id long, user_id long, ts timestamp_ntz, event_type string").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "events"))
        if part in (1, 2, 4):  # stopped and resumed in between
            visits.start_visits_stream(spark, str(tmp_path / "events"), TableStore(spark, store.root), str(tmp_path / "progress"), "6 hours", 1).awaitTermination()
    expected = []
    for user in range(1, 13):
        visit = None
        for ts, kind in sorted((r[2], r[3] or "") for r in set(rows) if r[1] == user and r[2]):
            if visit is None or ts > visit[2] + dt.timedelta(hours=6):
                visit = [user, ts, ts, 0, 0]
                expected.append(visit)
            visit[2:] = ts, visit[3] + 1, visit[4] + (kind == "purchase")
    assert sorted(map(tuple, visits.current_visits(spark, TableStore(spark, store.root)).collect())) == sorted(map(tuple, expected))


def _sales(spark, counts):
    rows = [("delivered", 1, c, int(m[:4]), int(m[5:]), m) for (c, m), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "order_status string, order_item_id long, category_en string, order_year long, order_month long, order_yearmonth string")


def test_demand_forecast_continues_the_trend(spark):
    months = [f"2017-{m:02d}" for m in range(9, 13)] + ["2018-01"]
    counts = {("Toys", m): 3 * (i + 1) for i, m in enumerate(months)} | {("Books", m): i + 1 for i, m in enumerate(months)}
    before = {k: v for k, v in counts.items() if k[1] < "2017-12"}
    got = {(r.category, r.order_yearmonth): (r.items_forecast, r.items_sold)
           for r in demand.demand_forecast(_sales(spark, counts | {("New", "2018-01"): 2}), "2017-12-01").collect()}
    # Totals of 4, 8 and 12 go on with 16, 20 and 24; three quarters are toys. Nothing is known of February.
    assert got == {("Toys", "2017-12"): (12, 12), ("Toys", "2018-01"): (15, 15), ("Toys", "2018-02"): (18, None),
                   ("Books", "2017-12"): (4, 4), ("Books", "2018-01"): (5, 5), ("Books", "2018-02"): (6, None)}
    alone = demand.demand_forecast(_sales(spark, before), "2017-12-01").collect()
    assert {(r.category, r.order_yearmonth): r.items_forecast for r in alone} == {k: v[0] for k, v in got.items()}
    assert all(r.items_sold is None for r in alone)
    assert demand.demand_forecast(_sales(spark, counts), "2017-09-01").count() == 0


def test_demand_forecast_beats_the_month_before(spark, sf001):
    sold = Counter((r.category_en, r.order_yearmonth) for r in jobs.materialized_master(spark, sf001).filter(
        "order_status = 'delivered' and order_item_id is not null").select("category_en", "order_yearmonth").collect())
    for since, last in (("2018-02-01", "2018-01"), ("2018-06-01", "2018-05")):
        rows = jobs.demand_forecast(spark, sf001, since).collect()
        assert all(r.items_sold == sold[r.category, r.order_yearmonth] for r in rows)
        assert sum(abs(r.items_forecast - r.items_sold) for r in rows) <= sum(abs(sold[r.category, last] - r.items_sold) for r in rows)


def test_order_lookup_reads_only_files_that_may_hold_an_order(spark, store):
    for name in order_lookup.ORDER_TABLES:
        ids = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), F.col("id").alias("value"))
        store.write(name, ids.repartition(8, "value"), options=etl.FIND_BY_ORDER)
    one = ids.filter("value = 77").first().order_id
    store.write("shop_reviews", ids.filter("value = 77").unionAll(ids.filter("value = 77")), append=True)
    counts = {(r.order_id, r.table_name): r.row_count for r in order_lookup.order_lookup(store, [one, one, None, one.upper()]).collect()}
    assert counts == {(i, n): 0 if i != one else 3 if n == "shop_reviews" else 1 for i in (one, one.upper()) for n in order_lookup.ORDER_TABLES}
    rows = order_lookup.order_rows(store, [one])["shop_orders"]
    assert [tuple(r) for r in rows.collect()] == [(one, 77)]
    plan = rows._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    # One file of eight holds the order; a Bloom filter may let others through now and then.
    assert 0 < read < 20_000
    assert order_lookup.order_lookup(store, [None]).count() == 0


def test_order_lookup_counts_stored_rows(spark):
    ids = [r.order_id for r in spark.read.parquet(f"{ODD}/shop_orders.parquet").select("order_id").distinct().limit(5).collect()]
    got = {(r.order_id, r.table_name): r.row_count for r in jobs.order_lookup(spark, ODD, [*ids, "unknown"]).collect()}
    for name in order_lookup.ORDER_TABLES:
        held = Counter(r[0] for r in spark.read.parquet(f"{ODD}/{name}.parquet").select("order_id").collect())
        assert {i: got[i, name] for i in [*ids, "unknown"]} == {i: held[i] for i in [*ids, "unknown"]}

"""The streaming monthly revenue equals the batch report, however rows arrive."""

import shutil
import os


import golden
from martlens import jobs
from martlens.schemas import RAW_SCHEMAS
from martlens.sources.store import TableStore
from martlens.streaming.monthly_revenue import current_monthly_revenue, month_deltas, start_monthly_revenue_stream


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_matches_batch_with_late_items_copies_and_restart(spark, tmp_path):
    src = golden.write_tables(spark, str(tmp_path / "src"))
    static = {n: spark.read.parquet(os.path.join(src, f"{n}.parquet"))
              for n in ("shop_customers", "shop_products", "category_names")}
    store = TableStore(spark, str(tmp_path / "store"))
    orders_dir, items_dir = str(tmp_path / "orders"), str(tmp_path / "items")
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        q = start_monthly_revenue_stream(
            spark, orders_dir, items_dir, static["shop_customers"], static["shop_products"],
            static["category_names"], golden.RATE, TableStore(spark, store.root), checkpoint,
        )
        q.awaitTermination()

    # Items of o1 and o2 arrive before their orders; o1 is later re-sent.
    _land(spark, items_dir, "shop_order_items", golden.ITEMS[:4])
    _land(spark, orders_dir, "shop_orders", golden.ORDERS[2:4])
    run()
    _land(spark, orders_dir, "shop_orders", golden.ORDERS[:2] + golden.ORDERS[4:])
    _land(spark, items_dir, "shop_order_items", golden.ITEMS[4:])
    _land(spark, orders_dir, "shop_orders", golden.ORDERS[:1])
    run()
    run()  # nothing new: totals must not change

    all_orders = golden.ORDERS + golden.ORDERS[:1]
    batch_src = golden.write_tables(spark, str(tmp_path / "batch"), {**golden.TABLES, "shop_orders": all_orders})
    expected = [tuple(r) for r in jobs.monthly_revenue(spark, batch_src).collect()]
    got = [tuple(r) for r in current_monthly_revenue(spark, TableStore(spark, store.root)).collect()]
    assert got == expected
    # The re-sent copy of o1 doubles its rows: November revenue counts o1 twice, orders once.
    assert got[0][3] == 100.24 and got[0][4] == 2


def test_replayed_micro_batch_is_applied_once(spark, tmp_path):
    from martlens.streaming import monthly_revenue as mr

    store = TableStore(spark, str(tmp_path / "store"))
    deltas = spark.createDataFrame(
        [("2018-01", 2018, 1, 1500, 1, 1), ("2018-01", 2018, 1, 250, 1, 0)],
        "order_yearmonth string, order_year bigint, order_month bigint, d_cents long, d_pairs long, d_orders long",
    )
    (tmp_path / "checkpoint").mkdir()
    (tmp_path / "checkpoint" / "metadata").write_text('{"id": "stream-1"}')
    apply = mr._apply_deltas(store, str(tmp_path / "checkpoint"))
    apply(deltas, 0)
    apply(deltas, 0)  # replay after a stop: same batch id
    got = [tuple(r) for r in mr.current_monthly_revenue(spark, TableStore(spark, store.root)).collect()]
    assert got == [("2018-01", 2018, 1, 17.5, 1)]
    apply(deltas, 1)
    got = [tuple(r) for r in mr.current_monthly_revenue(spark, TableStore(spark, store.root)).collect()]
    assert got == [("2018-01", 2018, 1, 35.0, 2)]


def test_stream_restarts_after_a_stop_between_totals_and_commit(spark, tmp_path):
    src = golden.write_tables(spark, str(tmp_path / "src"))
    static = [spark.read.parquet(f"{src}/{n}.parquet") for n in ("shop_customers", "shop_products", "category_names")]
    store = TableStore(spark, str(tmp_path / "store"))

    def run(checkpoint):
        query = start_monthly_revenue_stream(
            spark, f"{src}/shop_orders.parquet", f"{src}/shop_order_items.parquet", *static, 0.25, store, str(checkpoint))
        query.awaitTermination()
        return [tuple(r) for r in current_monthly_revenue(spark, store).collect()]

    expected = [tuple(r) for r in jobs.monthly_revenue(spark, src).collect()]
    assert run(tmp_path / "first") == expected
    last = max((p for p in (tmp_path / "first" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    stopped = tmp_path / "stopped"
    shutil.copytree(tmp_path / "first", stopped, ignore=lambda d, names: [n for n in names if d.endswith("commits") and last.name in n])
    assert run(stopped) == expected
    assert run(tmp_path / "second") == expected, "a new checkpoint starts its own totals"


def test_orders_and_items_meet_without_python(spark):
    orders = spark.createDataFrame(
        [("o1", "2018-01", 2018, 1)] * 2 + [("o2", "2018-01", 2018, 1)],
        "order_id string, order_yearmonth string, order_year bigint, order_month bigint")
    items = spark.createDataFrame([("o1", 150), ("o1", 50), ("o3", 7)], "order_id string, usd_cents long")
    deltas = month_deltas(orders, items)
    assert [tuple(r) for r in deltas.groupBy("order_yearmonth").sum("d_cents", "d_pairs", "d_orders").collect()] == [("2018-01", 400, 4, 2)]
    plan = deltas._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Python" not in plan

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from martlens.schemas import EXCHANGE_RATES_SCHEMA, MASTER_SCHEMA, RAW_SCHEMAS
from martlens.sources import rates
from martlens.sources.csv import csv_export, csv_scan, read_export
from martlens.sources.store import TableStore


def test_csv_scan_awkward_records(spark, tmp_path):
    # Made-up review rows: a BOM, a quoted line break, doubled quotes, CRLF,
    # null tokens as whole fields and inside text, padding, and NA in a number.
    text = (
        "\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message\r\n"
        'r1,o1,5,,"line one\nline two"\r\n'
        'r2,o2,NA,NA,"she said ""hi"", then left"\r\n'
        'r3,o3,4.5,  padded  ,"NA inside text"\r\n'
        "r4,o4,NaN,null,#N/A\r\n"
    )
    path = tmp_path / "reviews.csv"
    path.write_bytes(text.encode("utf-8"))
    df = csv_scan(spark, str(path), RAW_SCHEMAS["shop_reviews"])
    assert df.columns == ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"]
    assert dict(df.dtypes)["review_score"] == "double"
    rows = {r.review_id: tuple(r) for r in df.collect()}
    assert rows == {
        "r1": ("r1", "o1", 5.0, None, "line one\nline two"),
        "r2": ("r2", "o2", None, None, 'she said "hi", then left'),
        "r3": ("r3", "o3", 4.5, "  padded  ", "NA inside text"),
        "r4": ("r4", "o4", None, None, None),
    }


def test_csv_scan_infers_undeclared_columns(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b,c,d\n1,1.5,true,x\nNA,2,False,\n")
    df = csv_scan(spark, str(path))
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string"}
    assert [tuple(r) for r in df.collect()] == [(1, 1.5, True, "x"), (None, 2.0, False, None)]


def test_csv_export_round_trip(spark, store):
    import datetime as dt

    rows = [
        tuple(
            {
                "order_id": "o1", "customer_city": "  spaced, \"quoted\"\nline ", "order_status": "delivered",
                "order_purchase_timestamp": dt.datetime(2018, 5, 1, 10, 0, 0, 123456),
                "on_time": True, "price": 0.1 + 0.2, "item_revenue_usd": 10.12, "order_year": 2018,
            }.get(f.name)
            for f in MASTER_SCHEMA.fields
        )
    ]
    df = spark.createDataFrame(rows * 2, MASTER_SCHEMA)
    csv_export(store, "export", df)
    csv_export(store, "export", df)
    back = read_export(store, "export", MASTER_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_store_replaces_and_never_appends(spark, store):
    a = spark.createDataFrame([(1,), (2,), (2,)], "x long")
    b = spark.createDataFrame([(3,)], "x long")
    store.write("t", a)
    store.write("t", b)
    store.write("t", b)
    assert [r.x for r in store.read("t").collect()] == [3]
    again = TableStore(spark, store.root)
    assert [r.x for r in again.read("t").collect()] == [3]


def test_store_append_keeps_file_order(spark, store):
    store.write("p", spark.createDataFrame([(1,), (2,)], "x long").coalesce(1))
    store.write("p", spark.createDataFrame([(3,)], "x long").coalesce(1), append=True)
    df = store.read("p").select("x", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    assert [r.x for r in df.orderBy("f", "i").collect()] == [1, 2, 3]


def test_unreferenced_version_is_invisible(spark, store):
    store.write("t", spark.createDataFrame([(1,)], "x long"))
    # A half-written version from a stopped job: files without a commit record.
    spark.createDataFrame([(9,)], "x long").write.parquet(f"{store.root}/t/99999999999999999999-deadbeef")
    assert [r.x for r in TableStore(spark, store.root).read("t").collect()] == [1]


HTML = {
    # Made-up converter pages covering each form the parser must handle.
    1: '<span class="ccOutputRslt">0.25 USD</span>',
    2: '<span class="ccOutputRslt">0.19<span class="t">87</span></span>',
    3: '<span class="ccOutputRslt">0.19<span> USD</span></span>',
    4: '<span id="r" class="big ccOutputRslt"> 0.21 </span>',
    5: '<span class="ccOutputRslt"></span>',
    6: "<p>no result</p>",
    7: '<div class="ccOutputRslt">0.30</div><span class="ccOutputRslt">0.22</span><span class="ccOutputRslt">9</span>',
    8: '<script>var c="ccOutputRslt";</script><!-- <span class="ccOutputRslt">0.99</span> --><span class="ccOutputRslt">n/a</span>',
    9: '<span class="ccOutputRslt">1,25 USD</span>',
    10: '<span class="ccOutputRslt">-0.5</span>',
    11: '<span class="ccOutputRsltX">0.4</span><span class="ccoutputrslt">0.4</span>',
    12: None,
    13: '<span class="ccOutputRslt">1e3</span>',
}
EXPECTED = {1: 0.25, 2: 0.1987, 3: None, 4: 0.21, 5: None, 6: None, 7: 0.22, 8: None, 9: None, 10: -0.5,
            11: None, 12: None, 13: None}


def test_parse_rate_cases():
    assert {k: rates.parse_rate(v) for k, v in HTML.items()} == EXPECTED


def test_extract_and_select_rates(spark):
    pages = spark.createDataFrame(list(HTML.items()), "page_id long, html string")
    got = {r.page_id: (r.rate, r.used_fallback) for r in rates.extract_rates(pages).collect()}
    assert got == {k: ((v, False) if v is not None else (0.20, True)) for k, v in EXPECTED.items()}
    chosen = rates.select_conversion_rate(spark, rates.extract_rates(pages)).first()
    assert tuple(chosen) == (0.25, 1, False)
    bad = pages.filter(F.col("page_id").isin(3, 5, 6))
    assert tuple(rates.select_conversion_rate(spark, rates.extract_rates(bad)).first()) == (0.20, None, True)
    assert tuple(rates.select_conversion_rate(spark, None, 0.3).first()) == (0.3, None, False)


def test_save_and_lookup_rate(spark, store):
    assert rates.rate_value(rates.lookup_rate(spark, store)) == 0.20
    chosen = spark.createDataFrame([(0.243, 1, False)], "rate double, page_id long, used_fallback boolean")
    saved = rates.save_rate(store, chosen)
    rates.save_rate(store, chosen)
    assert [tuple(r) for r in saved.collect()] == [("BRL_USD", 0.243)]
    assert rates.rate_value(rates.lookup_rate(spark, store)) == 0.243
    store.write("exchange_rates", spark.createDataFrame([("EUR_USD", 1.1)], EXCHANGE_RATES_SCHEMA))
    assert rates.rate_value(rates.lookup_rate(spark, store)) == 0.20


def test_raw_rows_survive_store(spark, store, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "shop_reviews.parquet"))
    store.write("shop_reviews", raw)
    assert not diff(rows_of_spark(store.read("shop_reviews")), rows_of_spark(raw))


@pytest.mark.parametrize("missing", ["does-not-exist"])
def test_store_read_missing_table_raises(store, missing):
    with pytest.raises(KeyError):
        store.read(missing)

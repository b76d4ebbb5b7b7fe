import datetime as dt

from pyspark.sql import functions as F

from martlens.functions import (
    exact_mean,
    exact_ratio_pct,
    floor_days_between,
    parse_timestamp,
    row_round,
    strip_unicode,
    title_label,
    title_words,
)


def test_row_round_is_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (10.125,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(row_round(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 0.55, 10.12, -0.12]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", None)], "k string, x double")
    got = dict(df.groupBy("k").agg(exact_mean(F.col("x"), 2, 2).alias("m")).collect())
    # 0.015 rounds up to 0.02, -0.015 to -0.02; an all-null group has no mean.
    assert got == {"a": 0.02, "b": -0.02, "c": None}


def test_exact_mean_to_coarser_and_finer_places(spark):
    df = spark.createDataFrame([(4.5,), (4.5,), (2.0,), (4.2,)], "x double")
    assert df.agg(exact_mean(F.col("x"), 1, 2)).first()[0] == 3.8
    days = spark.createDataFrame([(4,), (4,), (9,)], "d long")
    assert days.agg(exact_mean(F.col("d"), 0, 1)).first()[0] == 5.7


def test_exact_ratio_pct(spark):
    df = spark.createDataFrame([(2, 3), (1, 2), (0, 0), (1, 8)], "p long, w long")
    got = [r[0] for r in df.select(exact_ratio_pct(F.col("p"), F.col("w"), 1)).collect()]
    assert got == [66.7, 50.0, None, 12.5]


def test_title_labels(spark):
    cases = {
        "health_beauty": "Health Beauty",
        "3d_printers": "3D Printers",
        "men's_t-shirts": "Men'S T-Shirts",
        "CASA_conforto": "Casa Conforto",
        " padded_name\t": "Padded Name",
        " ideo　": "Ideo",
        "açaí_bowl": "Açaí Bowl",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r[0]: r[1] for r in df.select("s", title_label(F.col("s"))).collect()}
    assert got == {**cases, None: None}


def test_payment_labels_are_not_trimmed(spark):
    df = spark.createDataFrame([("credit_card ",), ("CREDIT_CARD",)], "s string")
    got = [r[0] for r in df.select(title_words(F.col("s"))).collect()]
    assert got == ["Credit Card ", "Credit Card"]


def test_strip_keeps_inner_space(spark):
    df = spark.createDataFrame([("\t a b  ",)], "s string")
    assert df.select(strip_unicode(F.col("s"))).first()[0] == "a b"


def test_parse_timestamp_forms(spark):
    cases = [
        ("2018-05-01 10:15:00", dt.datetime(2018, 5, 1, 10, 15)),
        ("2018-05-01", dt.datetime(2018, 5, 1)),
        ("2017-12-14 08:41:30.000", dt.datetime(2017, 12, 14, 8, 41, 30)),
        ("2017-02-30 10:15:00", None),
        ("30/06/2017 00:58", None),
        ("not-a-date", None),
        ("", None),
        ("2018", None),
        (" 2018-05-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_floor_days(spark):
    pairs = [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0),
        ("2018-01-07 12:00:00", "2018-01-07 11:00:00", -1),
        ("2017-11-10 10:00:00", "2017-11-15 09:00:00", 4),
        ("2018-01-01 00:00:00", "2018-01-03 00:00:00", 2),
        ("2018-01-01 00:00:00", None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [
        r[0]
        for r in df.select(
            floor_days_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        ).collect()
    ]
    assert got == [e for _, _, e in pairs]

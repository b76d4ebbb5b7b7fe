"""Block-wise running totals equal a single global window (brute force)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlens.operators.running import running_total, with_grand_total


def test_running_total_matches_global_window(spark):
    # Made-up values: many ties, some NULL sort values, zero and negative amounts.
    df = spark.range(5000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 113 - 20).cast("long").alias("v"),
    )
    got = running_total(df, "v", "v", [F.col("key").asc()], "run", blocks=16)
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("key").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected = df.withColumn("run", F.sum("v").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_running_total_ascending_and_grand_total(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 1), ("d", 5)], "key string, v long")
    got = {r.key: r.run for r in running_total(df, "v", "v", [F.col("key").asc()], "run", 4, False).collect()}
    assert got == {"b": 1, "c": 2, "a": 5, "d": 10}
    assert {r.key: r.tot for r in with_grand_total(df, "v", "tot").collect()} == {k: 10 for k in "abcd"}


def test_running_total_reports_the_grand_total(spark):
    df = spark.range(3000).select(F.col("id").alias("key"), ((F.col("id") * 37) % 101).alias("v"))
    got = running_total(df, "v", "v", [F.col("key").asc()], "run", blocks=8, total_out="tot")
    total = df.agg(F.sum("v")).first()[0]
    rows = got.collect()
    assert {r.tot for r in rows} == {total}
    assert max(r.run for r in rows) == total

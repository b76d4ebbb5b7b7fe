"""What visitors do on the site, from their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import exact_ratio_pct


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day: users with a view, those who clicked after it, and those who then bought, all within 24 hours of the view.

    Click and purchase may fall on the next day, so what matters of each user and day is a handful of times, such as
    the last view before the last click. They are found in one pass, and only they are compared across days."""
    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin("view", "click", "purchase"))
    known = known.select("user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type").withColumn("day", F.to_date("ts"))
    of = lambda kind: F.when(F.col("event_type") == F.lit(kind), F.col("ts"))
    view, click, purchase = of("view"), of("click"), of("purchase")
    whole = Window.partitionBy("user_id", "day")
    marked = (known.withColumn("first_view", F.min(view).over(whole)).withColumn("first_click", F.min(click).over(whole))
              .withColumn("last_click", F.max(click).over(whole)))
    days = marked.groupBy("user_id", "day").agg(
        F.first("first_view").alias("first_view"), F.max(view).alias("last_view"),
        F.first("first_click").alias("first_click"), F.first("last_click").alias("last_click"),
        F.min(F.when(click > F.col("first_view"), click)).alias("click_after_view"),
        F.max(F.when(view < F.col("last_click"), view)).alias("view_before_click"),
        F.min(purchase).alias("first_purchase"), F.max(purchase).alias("last_purchase"),
        F.min(F.when(purchase > F.col("first_click"), purchase)).alias("purchase_after_click"))
    later = F.lead(F.struct("day", "first_click", "first_purchase", "purchase_after_click")).over(Window.partitionBy("user_id").orderBy("day"))
    days = days.withColumn("next", later).withColumn("next", F.when(F.col("next.day") == F.date_add("day", 1), F.col("next")))
    within = lambda end, start: end <= F.col(start) + F.expr("interval 24 hours")
    clicked = F.col("click_after_view").isNotNull() | within(F.col("next.first_click"), "last_view")
    bought = ((F.col("last_purchase") > F.col("click_after_view")) | within(F.col("next.first_purchase"), "view_before_click")
              | within(F.col("next.purchase_after_click"), "last_view"))
    return (days.filter("first_view is not null").groupBy("day")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(clicked).alias("clickers"), F.count_if(bought).alias("buyers"))
            .withColumn("buyer_pct", exact_ratio_pct(F.col("buyers"), F.col("viewers"))))

"""Dashboard reports over ``analytics_master``.

Scopes differ on purpose and must not be "corrected":

* revenue reports take rows whose status is exactly ``delivered``;
* the review histogram and on-time/late comparison take every status, so
  undelivered and cancelled orders count as late there;
* everything runs at item grain: an order's values repeat on each of its item
  rows, so means are weighted by item count, and ``total_orders`` in the
  delivery report, ``review_count`` and the late/on-time ``order_count`` count
  rows, not orders;
* ``order_count`` elsewhere is a distinct count of ``order_id``.

Sums and means are exact over the stored 2-place values and rounded half away
from zero (see ``martlens.functions.rounding``). Every sort adds the group key
as a tie-break so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import (
    cents,
    exact_mean,
    exact_ratio_pct,
    exact_sum_2dp,
    floor_days_between,
    parse_timestamp,
    row_round,
    title_words,
)
from martlens.operators.running import running_total, with_grand_total

MONTH_KEYS = ("order_yearmonth", "order_year", "order_month")
PARETO_LINE = 80.0
ON_TIME_TARGET = 80.0
DASHBOARD_CATEGORIES = 20


def delivered_scope(master: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``delivered`` (case and spaces count)."""
    return master.filter(F.col("order_status") == F.lit("delivered"))


def filter_by_year(df: DataFrame, year: int | None = None, year_col: str = "order_year") -> DataFrame:
    """Rows of one purchase year; every row when ``year`` is None. Any year is accepted."""
    if year is None:
        return df
    return df.filter(F.col(year_col) == F.lit(int(year)))


def _orders() -> F.Column:
    return F.count_distinct("order_id")


def _approx_orders(lg_k: int) -> F.Column:
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("order_id"), lg_k))
    return F.coalesce(est, F.lit(0)).cast("bigint")


def kpi_summary(master: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """One row: distinct delivered orders, revenue, mean item revenue (per row, not
    per order), mean rating and on-time percentage (1 place).

    With ``approx_lg_k`` the order count is a HyperLogLog sketch estimate
    (``2**approx_lg_k`` buckets; 16 gives about 0.4% relative error), which
    merges fixed-size sketches instead of shuffling every distinct ``order_id``."""
    d = delivered_scope(master)
    orders = _approx_orders(approx_lg_k) if approx_lg_k is not None else _orders()
    return d.agg(
        orders.cast("bigint").alias("total_orders"),
        exact_sum_2dp(F.col("item_revenue_usd")).alias("total_revenue_usd"),
        exact_mean(F.col("item_revenue_usd"), 2, 2).alias("avg_order_value_usd"),
        exact_mean(F.col("review_score"), 1, 2).alias("avg_review_score"),
        exact_ratio_pct(F.count_if(F.col("on_time")), F.count("on_time"), 1).alias("on_time_pct"),
    )


def monthly_revenue(
    master: DataFrame, year: int | None = None, approx_lg_k: int | None = None
) -> DataFrame:
    """Delivered revenue and distinct orders per purchase month, by year and month.

    Revenue is NULL for a month whose rows are all item-less orders. With
    ``approx_lg_k`` the order count is a sketch estimate, at least 1."""
    d = filter_by_year(delivered_scope(master).filter(F.col("order_yearmonth").isNotNull()), year)
    orders = (
        F.greatest(_approx_orders(approx_lg_k), F.lit(1)) if approx_lg_k is not None else _orders()
    )
    return (
        d.groupBy(*MONTH_KEYS)
        .agg(
            exact_sum_2dp(F.col("item_revenue_usd")).alias("revenue_usd"),
            orders.cast("bigint").alias("order_count"),
        )
        .orderBy("order_year", "order_month", "order_yearmonth")
    )


CUBE_COLUMNS = ("order_year", "customer_state", "category_en", "payment_type")


def report_cube(master: DataFrame) -> DataFrame:
    """Delivered revenue and distinct orders for every combination of the ``CUBE_COLUMNS`` and of each subset of them.

    ``grouped_by`` names the subset; columns outside it are null, while a null within it is a value like any other. Rows are
    added up per order first, so that only orders, not items, go into all sixteen groupings."""
    per_order = delivered_scope(master).groupBy(*CUBE_COLUMNS, "order_id").agg(F.sum(cents(F.col("item_revenue_usd"))).alias("_cents"))
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS]
    return per_order.cube(*CUBE_COLUMNS).agg(
        F.concat_ws(",", *inside).alias("grouped_by"), (F.sum("_cents").cast("double") / F.lit(100.0)).alias("revenue_usd"),
        _orders().cast("bigint").alias("order_count")).select("grouped_by", *CUBE_COLUMNS, "revenue_usd", "order_count")


def _category_rollup(master: DataFrame) -> DataFrame:
    d = delivered_scope(master).filter(
        F.col("category_en").isNotNull() & (F.col("category_en") != F.lit("Unknown"))
    )
    return d.groupBy(F.col("category_en").alias("category")).agg(
        F.sum(cents(F.col("item_revenue_usd"))).alias("_rev_cents"),
        _orders().alias("order_count"),
        exact_mean(F.col("price_usd"), 2, 2).alias("avg_price_usd"),
        exact_mean(F.col("review_score"), 1, 2).alias("avg_review"),
    )


def _share(running: str, total: str) -> F.Column:
    # Without any revenue there are no shares.
    ratio = F.try_divide(F.col(running).cast("double"), F.col(total).cast("double")) * F.lit(100.0)
    return row_round(ratio, 1)


def _category_order() -> list[F.Column]:
    return [F.col("_rev_cents").desc_nulls_last(), F.col("category").asc()]

_CATEGORY_COLUMNS = ["category", "revenue_usd", "order_count", "avg_price_usd", "avg_review", "cumulative_pct"]


def top_categories(master: DataFrame, top_n: int | None = 15) -> DataFrame:
    """Top categories by delivered revenue with a running Pareto share.

    The share's denominator is the revenue of the *returned* rows, so the last
    row is always 100.0. ``top_n=None`` returns every category."""
    if top_n is not None and (not isinstance(top_n, int) or top_n < 0):
        raise ValueError("top_n must be a non-negative integer or None")
    rolled = _category_rollup(master)
    if top_n is not None:
        kept = rolled.orderBy(*_category_order()).limit(top_n)
        # At most top_n rows: a single-partition window is bounded here.
        upto = Window.orderBy(*_category_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        shared = kept.withColumn("_run", F.sum("_rev_cents").over(upto)).withColumn(
            "_tot", F.sum("_rev_cents").over(Window.partitionBy())
        )
    else:
        shared = running_total(rolled, "_rev_cents", "_rev_cents", [F.col("category").asc()], "_run",
                               total_out="_tot")
    return (
        shared.withColumn("revenue_usd", F.col("_rev_cents").cast("double") / F.lit(100.0))
        .withColumn("cumulative_pct", _share("_run", "_tot"))
        .orderBy(*_category_order())
        .select(*_CATEGORY_COLUMNS)
    )


def pareto_share(master: DataFrame) -> DataFrame:
    """Running share of delivered revenue over every category, largest first."""
    return top_categories(master, None).select("category", "revenue_usd", "cumulative_pct")


def category_slice(master: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` (5 to 20) of the top twenty categories, keeping the shares computed
    over the twenty, so the last share is below 100 when more categories exist."""
    if not isinstance(n, int) or not 5 <= n <= DASHBOARD_CATEGORIES:
        raise ValueError("n must be an integer from 5 to 20")
    top = top_categories(master, DASHBOARD_CATEGORIES)
    return top.orderBy(F.col("revenue_usd").desc(), F.col("category").asc()).limit(n)


def pareto_cutoff_flags(master: DataFrame) -> DataFrame:
    """Top twenty categories, flagged when within the 80 percent Pareto line."""
    top = top_categories(master, DASHBOARD_CATEGORIES)
    return top.withColumn(
        "within_pareto", F.coalesce(F.col("cumulative_pct") <= F.lit(PARETO_LINE), F.lit(False))
    )


def revenue_by_state(master: DataFrame) -> DataFrame:
    """Delivered distinct orders, revenue and mean rating per customer state."""
    d = delivered_scope(master).filter(F.col("customer_state").isNotNull())
    return (
        d.groupBy(F.col("customer_state").alias("state"))
        .agg(
            _orders().alias("order_count"),
            exact_sum_2dp(F.col("item_revenue_usd")).alias("revenue_usd"),
            exact_mean(F.col("review_score"), 1, 2).alias("avg_review"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("state").asc())
    )


def top_states(master: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` states of ``revenue_by_state`` in its order."""
    return revenue_by_state(master).limit(n)


def _payment_rollup(master: DataFrame) -> DataFrame:
    d = delivered_scope(master).filter(
        F.col("payment_type").isNotNull() & (F.col("payment_type") != F.lit("not_defined"))
    )
    return d.groupBy("payment_type").agg(
        _orders().alias("order_count"),
        exact_sum_2dp(F.col("item_revenue_usd")).alias("revenue_usd"),
        exact_mean(F.col("total_payment"), 2, 2).alias("avg_payment_brl"),
    )


def payment_breakdown(master: DataFrame) -> DataFrame:
    """Delivered distinct orders, revenue and mean payment (BRL) per payment type.

    Types are grouped as stored and labelled afterwards (untrimmed), so
    ``CREDIT_CARD`` and ``credit_card`` stay two rows with the same label."""
    return (
        _payment_rollup(master)
        .orderBy(F.col("order_count").desc(), F.col("payment_type").asc())
        .select(
            title_words(F.col("payment_type")).alias("payment_type"),
            "order_count",
            "revenue_usd",
            "avg_payment_brl",
        )
    )


def payment_share(master: DataFrame) -> DataFrame:
    """Each payment type's share of delivered orders, in percent to 1 place (half to even)."""
    rolled = with_grand_total(_payment_rollup(master), "order_count", "_tot")
    share = row_round(F.lit(100.0) * F.col("order_count") / F.col("_tot"), 1)
    return rolled.orderBy(F.col("order_count").desc(), F.col("payment_type").asc()).select(
        title_words(F.col("payment_type")).alias("payment_type"),
        "order_count",
        share.alias("share_pct"),
    )


def delivery_performance(master: DataFrame, year: int | None = None) -> DataFrame:
    """Per purchase month of delivered rows: row count, on-time rows, on-time
    percentage and mean delivery days (both 1 place)."""
    d = filter_by_year(
        delivered_scope(master).filter(
            F.col("on_time").isNotNull() & F.col("order_yearmonth").isNotNull()
        ),
        year,
    )
    return (
        d.groupBy(*MONTH_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("on_time")).alias("on_time_count"),
            exact_mean(F.col("delivery_days"), 0, 1).alias("avg_delivery_days"),
        )
        .withColumn("on_time_pct", exact_ratio_pct(F.col("on_time_count"), F.col("total_orders"), 1))
        .orderBy("order_year", "order_month", "order_yearmonth")
        .select(*MONTH_KEYS, "total_orders", "on_time_count", "on_time_pct", "avg_delivery_days")
    )


def on_time_target_months(master: DataFrame, year: int | None = None) -> DataFrame:
    """Delivery performance with ``meets_target``: on-time rate of at least 80 percent."""
    return delivery_performance(master, year).withColumn(
        "meets_target", F.coalesce(F.col("on_time_pct") >= F.lit(ON_TIME_TARGET), F.lit(False))
    )


def review_distribution(master: DataFrame) -> DataFrame:
    """Histogram of review scores truncated to whole stars, over every status."""
    r = master.filter(F.col("review_score").isNotNull())
    score = F.col("review_score").cast("bigint")
    return (
        r.groupBy(score.alias("score"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .withColumn("score_label", F.concat(F.col("score").cast("string"), F.lit(" ★")))
        .orderBy("score")
    )


def late_vs_review(master: DataFrame) -> DataFrame:
    """Mean rating of on-time versus late rows, over every status."""
    r = master.filter(F.col("review_score").isNotNull() & F.col("on_time").isNotNull())
    status = F.when(F.col("on_time"), F.lit("On time")).otherwise(F.lit("Late"))
    return (
        r.groupBy(status.alias("delivery_status"))
        .agg(
            exact_mean(F.col("review_score"), 1, 2).alias("avg_review_score"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy("delivery_status")
    )


def monthly_revenue_by_state(master: DataFrame, year: int | None = None) -> DataFrame:
    """Delivered revenue and distinct orders per purchase month and customer state:
    the regional trend behind the monthly and state reports. Rows without a
    month or state are left out; sorted by year, month, then revenue
    descending and state."""
    d = filter_by_year(
        delivered_scope(master).filter(
            F.col("order_yearmonth").isNotNull() & F.col("customer_state").isNotNull()
        ),
        year,
    )
    return (
        d.groupBy(*MONTH_KEYS, F.col("customer_state").alias("state"))
        .agg(
            exact_sum_2dp(F.col("item_revenue_usd")).alias("revenue_usd"),
            _orders().alias("order_count"),
        )
        .orderBy(
            "order_year", "order_month", F.col("revenue_usd").desc_nulls_last(), F.col("state").asc()
        )
        .select(*MONTH_KEYS, "state", "revenue_usd", "order_count")
    )


def delivery_performance_by_state(master: DataFrame) -> DataFrame:
    """Per customer state of delivered rows: row count, on-time rows, on-time
    percentage and mean delivery days (both 1 place), to tell regional
    logistics problems from seasonal ones. Sorted by on-time percentage, then
    state, so the weakest regions come first."""
    d = delivered_scope(master).filter(F.col("customer_state").isNotNull())
    return (
        d.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("on_time")).alias("on_time_count"),
            exact_mean(F.col("delivery_days"), 0, 1).alias("avg_delivery_days"),
        )
        .withColumn("on_time_pct", exact_ratio_pct(F.col("on_time_count"), F.col("total_orders"), 1))
        .orderBy(F.col("on_time_pct").asc_nulls_last(), F.col("state").asc())
        .select("state", "total_orders", "on_time_count", "on_time_pct", "avg_delivery_days")
    )


# Bands of days late: (order, label, first day, last day); None means open-ended.
DELAY_BANDS: tuple[tuple[int, str, int, int | None], ...] = (
    (1, "1-3 days late", 1, 3),
    (2, "4-7 days late", 4, 7),
    (3, "8+ days late", 8, None),
)


def review_by_delivery_delay(master: DataFrame) -> DataFrame:
    """Mean review score (2 places) and row count per band of delivery delay,
    over every status like ``late_vs_review``: ``on time`` (band 0), days late
    counted up to whole days (one hour late is one day late) in the bands of
    ``DELAY_BANDS``, ``not delivered`` (band 4) without a delivery, and ``no estimate``
    (band 5) for a delivery without one. Shows how much each extra day of delay costs in rating."""
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    days_late = -floor_days_between(delivered, estimated)  # ceiling of the elapsed days
    band = F.when(F.col("on_time"), F.lit(0)).when(delivered.isNull(), F.lit(4)).when(estimated.isNull(), F.lit(5))
    label = F.when(F.col("on_time"), F.lit("on time")).when(
        delivered.isNull(), F.lit("not delivered")
    ).when(estimated.isNull(), F.lit("no estimate"))
    for order, name, lo, hi in DELAY_BANDS:
        cond = days_late >= lo if hi is None else days_late.between(lo, hi)
        band, label = band.when(cond, F.lit(order)), label.when(cond, F.lit(name))
    r = master.filter(F.col("review_score").isNotNull())
    return (
        r.groupBy(label.alias("delay_band"), band.cast("bigint").alias("band_order"))
        .agg(
            exact_mean(F.col("review_score"), 1, 2).alias("avg_review_score"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy("band_order")
    )


def seller_scorecard(master: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller of delivered items: state, distinct orders, revenue, percentage of items
    handed to the carrier after the shipping limit, percentage on time, and mean rating.

    Late hand-overs are counted among items with both times known. Sellers missing from the
    seller list have no state."""
    carried, limit = F.col("order_delivered_carrier_date"), parse_timestamp(F.col("shipping_limit_date"))
    scores = (
        delivered_scope(master).filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            _orders().alias("order_count"),
            exact_sum_2dp(F.col("item_revenue_usd")).alias("revenue_usd"),
            exact_ratio_pct(F.count_if(carried > limit), F.count(carried > limit)).alias("late_handover_pct"),
            exact_ratio_pct(F.count_if(F.col("on_time")), F.count(F.lit(1))).alias("on_time_pct"),
            exact_mean(F.col("review_score"), 1, 2).alias("avg_review"),
        )
    )
    return scores.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "order_count", "revenue_usd", "late_handover_pct", "on_time_pct", "avg_review")

"""Ready-to-run jobs over a folder of raw marketplace exports.

Each job takes a Spark session and the folder holding the raw tables
(``shop_orders.parquet`` and friends) and returns a DataFrame; running it is
the caller's action. Report jobs convert to USD at ``rate``; pass the rate
your run stored (see ``martlens.sources.rates.lookup_rate``). The default of
0.25 is a rate at which half-cent ties actually occur, which keeps the two
rounding rules observable.

Report jobs read a materialized master: the first report over a folder builds
``analytics_master`` and stores it (partitioned by ``order_year``) in the
job store under the session's shared checkpoint folder; later reports over
the same inputs, rate and code read that copy instead of joining the raw
tables again. A change to any input file, to the rate or to the code that
builds the master gives a new key and a fresh build.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martlens.operators import (
    audit, backlog, baskets, cleaning, customers, delivery_times, demand, historic_rates, lateness, master, quality, reports, rollups,
    satisfaction, visitors,
)
from martlens.plans import bundle, etl
from martlens.plans import order_lookup as lookup
from martlens.schemas import MASTER_SCHEMA, ORDER_TIMESTAMP_COLUMNS, REQUIRED_TABLES
from martlens.sources import csv, rates
from martlens.sources.inputs import read_inputs
from martlens.sources.store import TableStore, store_root

DEFAULT_RATE = 0.25

_MASTER_INPUTS = (
    "shop_orders",
    "shop_order_items",
    "shop_products",
    "category_names",
    "shop_customers",
    "shop_payments",
    "shop_reviews",
)


def _one(spark: SparkSession, src: str, name: str) -> DataFrame:
    return read_inputs(spark, src, (name,), frozenset({name}))[name]


def _inputs(spark: SparkSession, src: str, names: tuple[str, ...] = _MASTER_INPUTS) -> dict[str, DataFrame]:
    return read_inputs(spark, src, names, REQUIRED_TABLES)


_STORES: dict[tuple[str, str], TableStore] = {}


def job_store(spark: SparkSession, job: str, src: str) -> TableStore:
    """The store a job keeps for one source folder, under the session's shared
    checkpoint folder. Reruns for the same folder reuse it."""
    digest = hashlib.sha256(src.encode()).hexdigest()[:12]
    root = store_root(spark, f"martlens/{job}/{digest}")
    key = (spark.sparkContext.applicationId, root)
    if key not in _STORES:
        _STORES[key] = TableStore(spark, root)
    return _STORES[key]


def materialized_master(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """``analytics_master`` for ``src`` at ``rate``, built and stored on first use."""
    listing = etl.list_folder(spark, src)
    if not listing:
        raise FileNotFoundError(f"no raw inputs in {src}")
    # Only the tables the master reads decide whether it must be rebuilt.
    names = {f for n in _MASTER_INPUTS for f in (n, f"{n}.parquet", f"{n}.csv")}
    listing = [entry for entry in listing if entry[0].split("/", 1)[0] in names]
    store = job_store(spark, "master", src)
    key = etl.run_key_for(listing, rate=rate, build=master.MASTER_BUILD)
    version = store.version_for(etl.MASTER_TABLE, key)
    if version is None:
        version = etl.store_master(spark, store, build_master(spark, src, rate), key)
    return store.read_version(version, MASTER_SCHEMA).select(*MASTER_SCHEMA.fieldNames())


def build_master(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """``analytics_master`` straight from the raw exports in ``src``."""
    t = _inputs(spark, src)
    return master.analytics_master(
        t["shop_orders"],
        t["shop_order_items"],
        t["shop_products"],
        t["category_names"],
        t["shop_customers"],
        t["shop_payments"],
        t["shop_reviews"],
        rate,
    )


# -- cleaning -----------------------------------------------------------------


def parse_timestamps(spark: SparkSession, src: str) -> DataFrame:
    """Each order with its five timestamp texts parsed (bad text becomes NULL)."""
    o = cleaning.parse_timestamps(_one(spark, src, "shop_orders"))
    return o.select("order_id", *ORDER_TIMESTAMP_COLUMNS)


def require_purchase_time(spark: SparkSession, src: str) -> DataFrame:
    """Raw orders whose purchase time parses, columns unchanged."""
    o = _one(spark, src, "shop_orders")
    return cleaning.require_purchase_time(o).select(*o.columns)


def calendar_columns(spark: SparkSession, src: str) -> DataFrame:
    """Year, month, month name and year-month of each clean order."""
    c = cleaning.clean_orders(_one(spark, src, "shop_orders"))
    return c.select("order_id", "order_year", "order_month", "order_month_name", "order_yearmonth")


def clean_orders(spark: SparkSession, src: str) -> DataFrame:
    """Orders with parsed timestamps and calendar columns, unusable purchase times dropped."""
    return cleaning.clean_orders(_one(spark, src, "shop_orders"))


def valid_items(spark: SparkSession, src: str) -> DataFrame:
    """Order items with a known freight and a known, positive price."""
    return cleaning.valid_items(_one(spark, src, "shop_order_items"))


def item_revenue(spark: SparkSession, src: str) -> DataFrame:
    """Revenue and freight share of each valid item."""
    c = cleaning.clean_order_items(_one(spark, src, "shop_order_items"))
    return c.select("order_id", "order_item_id", "item_revenue", "shipping_pct")


def clean_order_items(spark: SparkSession, src: str) -> DataFrame:
    """Valid items with revenue and freight share."""
    return cleaning.clean_order_items(_one(spark, src, "shop_order_items"))


def valid_reviews(spark: SparkSession, src: str) -> DataFrame:
    """Reviews scored 1 to 5."""
    return cleaning.valid_reviews(_one(spark, src, "shop_reviews"))


def clean_reviews(spark: SparkSession, src: str) -> DataFrame:
    """Valid reviews without the free-text message."""
    return cleaning.clean_reviews(_one(spark, src, "shop_reviews"))


def drop_unused_columns(spark: SparkSession, src: str) -> DataFrame:
    """Products without the name length, description length and photo count."""
    return cleaning.drop_unused_columns(_one(spark, src, "shop_products"))


def join_translation(spark: SparkSession, src: str) -> DataFrame:
    """Each product with its English category name, if any."""
    t = _inputs(spark, src, ("shop_products", "category_names"))
    j = cleaning.join_translation(t["shop_products"], t["category_names"])
    return j.select("product_id", "product_category_name", "product_category_name_english")


def category_fallback(spark: SparkSession, src: str) -> DataFrame:
    """Each product's category text before labelling: English, else local, else unknown."""
    t = _inputs(spark, src, ("shop_products", "category_names"))
    return cleaning.category_fallback(t["shop_products"], t["category_names"])


def title_label(spark: SparkSession, src: str) -> DataFrame:
    """Every category and payment name with its display label, trimmed and untrimmed."""
    t = _inputs(spark, src, ("category_names", "shop_products", "shop_payments"))
    return quality.label_preview(t["category_names"], t["shop_products"], t["shop_payments"])


def clean_products(spark: SparkSession, src: str) -> DataFrame:
    """Products with English names and display categories, unused columns dropped."""
    t = _inputs(spark, src, ("shop_products", "category_names"))
    return cleaning.clean_products(t["shop_products"], t["category_names"])


def cleaning_drop_counts(spark: SparkSession, src: str) -> DataFrame:
    """How many rows each cleaning rule removes."""
    t = _inputs(spark, src, ("shop_orders", "shop_order_items", "shop_reviews"))
    return quality.cleaning_drop_counts(t["shop_orders"], t["shop_order_items"], t["shop_reviews"])


# -- order-level features -------------------------------------------------------


def delivery_durations(spark: SparkSession, src: str) -> DataFrame:
    """Whole days from purchase to delivery and to the estimate, per clean order."""
    o = cleaning.clean_orders(_one(spark, src, "shop_orders"))
    return master.delivery_durations(o).select("order_id", "delivery_days", "estimated_days")


def on_time_flag(spark: SparkSession, src: str) -> DataFrame:
    """Whether each clean order arrived by its estimate."""
    o = cleaning.clean_orders(_one(spark, src, "shop_orders"))
    return master.on_time_flag(o).select("order_id", "on_time")


def convert_currency(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """USD revenue and price of each valid item at ``rate``."""
    i = cleaning.clean_order_items(_one(spark, src, "shop_order_items"))
    return master.convert_currency(i, rate).select("order_id", "order_item_id", "item_revenue_usd", "price_usd")


def payments_per_order(spark: SparkSession, src: str) -> DataFrame:
    """First payment type, largest instalments and total paid, per order."""
    return rollups.payments_per_order(_one(spark, src, "shop_payments"))


def reviews_per_order(spark: SparkSession, src: str) -> DataFrame:
    """Mean valid review score per order."""
    return rollups.reviews_per_order(_one(spark, src, "shop_reviews"))


# -- joins ----------------------------------------------------------------------


def join_items(spark: SparkSession, src: str) -> DataFrame:
    """Clean orders fanned out to their clean items, item-less orders kept."""
    t = _inputs(spark, src, ("shop_orders", "shop_order_items"))
    o = cleaning.clean_orders(t["shop_orders"])
    i = cleaning.clean_order_items(t["shop_order_items"])
    return o.join(i, "order_id", "left").select(
        "order_id", "customer_id", "order_item_id", "product_id", "price", "freight_value"
    )


def join_products(spark: SparkSession, src: str) -> DataFrame:
    """Order-item rows with the product's category and weight."""
    t = _inputs(spark, src, ("shop_orders", "shop_order_items", "shop_products", "category_names"))
    o = cleaning.clean_orders(t["shop_orders"])
    ip = master.items_with_products(
        cleaning.clean_order_items(t["shop_order_items"]),
        cleaning.clean_products(t["shop_products"], t["category_names"]),
    )
    return o.join(ip, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "category_en", "product_weight_g"
    )


def join_customers(spark: SparkSession, src: str) -> DataFrame:
    """Clean orders with the customer's city and state."""
    t = _inputs(spark, src, ("shop_orders", "shop_customers"))
    o = cleaning.clean_orders(t["shop_orders"])
    return master.orders_with_customers(o, t["shop_customers"]).select(
        "order_id", "customer_id", "customer_city", "customer_state"
    )


def join_payments(spark: SparkSession, src: str) -> DataFrame:
    """Clean orders with their payment rollup."""
    t = _inputs(spark, src, ("shop_orders", "shop_payments"))
    o = cleaning.clean_orders(t["shop_orders"]).select("order_id")
    return o.join(rollups.payments_per_order(t["shop_payments"]), "order_id", "left")


def join_reviews(spark: SparkSession, src: str) -> DataFrame:
    """Clean orders with their mean review score."""
    t = _inputs(spark, src, ("shop_orders", "shop_reviews"))
    o = cleaning.clean_orders(t["shop_orders"]).select("order_id")
    return o.join(rollups.reviews_per_order(t["shop_reviews"]), "order_id", "left")


def analytics_master(spark: SparkSession, src: str) -> DataFrame:
    """The wide fact table, built from the raw exports."""
    return build_master(spark, src)


def fill_unknown_category(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Every master row's category, ``Unknown`` where none was found."""
    return materialized_master(spark, src, rate).select("order_id", "order_item_id", "product_id", "category_en")


def delivered_scope(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Master rows of orders whose status is exactly ``delivered``."""
    return reports.delivered_scope(materialized_master(spark, src, rate))


def filter_by_year(spark: SparkSession, src: str, year: int | None = None, rate: float = DEFAULT_RATE) -> DataFrame:
    """Master rows of one purchase year, or all rows."""
    return reports.filter_by_year(materialized_master(spark, src, rate), year)


# -- reports --------------------------------------------------------------------


def kpi_summary(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Headline figures for delivered orders."""
    return reports.kpi_summary(materialized_master(spark, src, rate))


def kpi_summary_approx(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Headline figures with a sketch-estimated order count."""
    return reports.kpi_summary(materialized_master(spark, src, rate), approx_lg_k=16)


def monthly_revenue(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Delivered revenue and orders per purchase month."""
    return reports.monthly_revenue(materialized_master(spark, src, rate))


def monthly_orders_approx(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly delivered revenue with sketch-estimated order counts."""
    return reports.monthly_revenue(materialized_master(spark, src, rate), approx_lg_k=16)


def monthly_revenue_for_year(spark: SparkSession, src: str, year: int | None = 2017, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly delivered revenue for one year, or all years."""
    return reports.monthly_revenue(materialized_master(spark, src, rate), year)


def top_categories(spark: SparkSession, src: str, top_n: int | None = 15, rate: float = DEFAULT_RATE) -> DataFrame:
    """Top categories by delivered revenue with a running Pareto share."""
    return reports.top_categories(materialized_master(spark, src, rate), top_n)


def pareto_share(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Running revenue share over every category, largest first."""
    return reports.pareto_share(materialized_master(spark, src, rate))


def category_slice(spark: SparkSession, src: str, n: int = 10, rate: float = DEFAULT_RATE) -> DataFrame:
    """The dashboard slice: first ``n`` of the top twenty categories."""
    return reports.category_slice(materialized_master(spark, src, rate), n)


def pareto_cutoff_flags(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Top twenty categories flagged within the 80 percent Pareto line."""
    return reports.pareto_cutoff_flags(materialized_master(spark, src, rate))


def revenue_by_state(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Delivered orders, revenue and rating per customer state."""
    return reports.revenue_by_state(materialized_master(spark, src, rate))


def top_states(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """The fifteen states with the most delivered revenue."""
    return reports.top_states(materialized_master(spark, src, rate))


def payment_breakdown(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Delivered orders, revenue and mean payment per payment type."""
    return reports.payment_breakdown(materialized_master(spark, src, rate))


def payment_share(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Each payment type's share of delivered orders."""
    return reports.payment_share(materialized_master(spark, src, rate))


def delivery_performance(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly on-time rate and mean delivery days of delivered rows."""
    return reports.delivery_performance(materialized_master(spark, src, rate))


def delivery_performance_for_year(spark: SparkSession, src: str, year: int | None = 2017, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly delivery performance for one year, or all years."""
    return reports.delivery_performance(materialized_master(spark, src, rate), year)


def on_time_target_months(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly delivery performance flagged against the 80 percent target."""
    return reports.on_time_target_months(materialized_master(spark, src, rate))


def review_distribution(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Histogram of review scores in whole stars, over every status."""
    return reports.review_distribution(materialized_master(spark, src, rate))


def late_vs_review(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Mean rating of on-time versus late rows, over every status."""
    return reports.late_vs_review(materialized_master(spark, src, rate))


def monthly_revenue_by_state(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Delivered revenue and orders per month and customer state."""
    return reports.monthly_revenue_by_state(materialized_master(spark, src, rate))


def delivery_performance_by_state(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """On-time rate and mean delivery days per customer state."""
    return reports.delivery_performance_by_state(materialized_master(spark, src, rate))


def review_by_delivery_delay(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Mean rating per band of delivery delay."""
    return reports.review_by_delivery_delay(materialized_master(spark, src, rate))


def report_cube(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Delivered revenue and orders by every combination of year, state, category and payment type."""
    return reports.report_cube(materialized_master(spark, src, rate))


def bought_together(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Categories that the same orders hold, and how much more often than by chance."""
    return baskets.bought_together(materialized_master(spark, src, rate))


def demand_forecast(spark: SparkSession, src: str, since: str = "2018-06-01", rate: float = DEFAULT_RATE) -> DataFrame:
    """Items that each category will sell in the three months from ``since`` on, beside what it did sell."""
    return demand.demand_forecast(materialized_master(spark, src, rate), since)


def delivery_day_quantiles(spark: SparkSession, src: str) -> DataFrame:
    """Typical and near-worst delivery times per state, for months and years.

    Stores how many orders took how many days in each month; every period is read from that."""
    store, table = job_store(spark, "delivery_days", src), "delivery_day_counts"
    key = etl.run_key_for(etl.list_folder(spark, src) or [])
    if not store.is_current(table, key):
        t = _inputs(spark, src, ("shop_orders", "shop_customers"))
        store.write(table, delivery_times.delivery_day_counts(*t.values()), run_key=key)
    return delivery_times.delivery_day_quantiles(store.read(table))


def seller_backlog(spark: SparkSession, src: str) -> DataFrame:
    """The most orders that ever waited at each seller at once."""
    return backlog.seller_backlog(*_inputs(spark, src, ("shop_orders", "shop_order_items")).values())


def satisfaction_drivers(spark: SparkSession, src: str) -> DataFrame:
    """The effect of lateness, waiting, order size, price and freight on the review score."""
    t = _inputs(spark, src, ("shop_orders", "shop_order_items", "shop_reviews"))
    return satisfaction.satisfaction_drivers(satisfaction.reviewed_deliveries(*t.values()))


def purchase_funnel(spark: SparkSession, src: str) -> DataFrame:
    """Per day, how many visitors went from a view to a click to a purchase."""
    return visitors.purchase_funnel(spark.read.parquet(f"{src}/events.parquet"))


def seller_scorecard(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Sales, late hand-overs, on-time rate and rating per seller."""
    return reports.seller_scorecard(materialized_master(spark, src, rate), _one(spark, src, "shop_sellers"))


def revenue_at_historic_rates(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly delivered revenue at the rate of each purchase time, beside that at ``rate``."""
    pages = _one(spark, src, "rate_pages")
    history = historic_rates.rate_history(pages, rates.extract_rates(pages))
    return historic_rates.revenue_at_historic_rates(materialized_master(spark, src, rate), history)


def late_delivery_risk(spark: SparkSession, src: str, since: str = "2018-01-01 00:00:00") -> DataFrame:
    """How likely each order placed from ``since`` on is to arrive late."""
    t = _inputs(spark, src, ("shop_orders", "shop_order_items", "shop_customers", "shop_sellers"))
    return lateness.late_delivery_risk(lateness.purchase_facts(*t.values()), since)


def reports_from_files(spark: SparkSession, src: str, files: dict[str, str], store: TableStore, rate: float = DEFAULT_RATE) -> DataFrame:
    """Every figure of the eight reports over exports whose names ``files`` maps to tables.

    The raw tables, the master and the figures are kept in ``store``, replacing earlier ones."""
    etl.ingest(spark, src, store, rate, files)
    etl.store_master(spark, store, etl.build_from_store(spark, store, rate))
    store.write("report_figures", stored_figures(store).coalesce(1))
    return store.read("report_figures")


def stored_figures(store: TableStore) -> DataFrame:
    """Every figure of the eight reports over the master that an earlier run has stored, at that run's rate.

    Needs neither the raw exports nor a rate, and changes nothing. Fails if no master is stored."""
    if not store.exists(etl.MASTER_TABLE):
        raise FileNotFoundError(f"no master is stored in {store.root}; run the batch job first")
    facts = etl.read_master(store)
    return bundle.report_figures({**bundle.report_bundle(facts), "top_categories": reports.top_categories(facts)})


# -- people and raw-data checks ---------------------------------------------------


def cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    """How many people of each first-purchase month buy again in later months."""
    t = _inputs(spark, src, ("shop_orders", "shop_customers"))
    return customers.cohort_retention(t["shop_orders"], t["shop_customers"])


def customer_value(spark: SparkSession, src: str) -> DataFrame:
    """How recently, how often and for how much every person bought, with scores."""
    return customers.customer_value(*_inputs(spark, src, ("shop_orders", "shop_order_items", "shop_customers")).values())


def repeat_buyer_share(spark: SparkSession, src: str) -> DataFrame:
    """Share of each month's delivered orders placed by people who had ordered before."""
    t = _inputs(spark, src, ("shop_orders", "shop_customers"))
    return customers.repeat_buyer_share(t["shop_orders"], t["shop_customers"])


def complaint_words(spark: SparkSession, src: str) -> DataFrame:
    """Mean score and share of bad reviews for every word in review messages."""
    return customers.complaint_words(_one(spark, src, "shop_reviews"))


def payment_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    """What each order's items cost against what was paid."""
    t = _inputs(spark, src, ("shop_order_items", "shop_payments"))
    return audit.payment_reconciliation(t["shop_order_items"], t["shop_payments"])


def quarantine_run(spark: SparkSession, src: str) -> DataFrame:
    """Store the raw rows that break a rule, per table and with their rules; one row per row and rule.

    A rerun over the same inputs reads what is stored; changed inputs replace it."""
    store = job_store(spark, "quarantine", src)
    key = etl.run_key_for(etl.list_folder(spark, src) or [])
    tables = {n: t.drop(rollups.FILE_ORDER) for n, t in _inputs(spark, src, (*audit.ROW_IDS, "shop_sellers")).items()}
    found = []
    for name, rows in audit.rejected_rows(tables).items():
        if not store.is_current(name, key):
            store.write(name, rows, run_key=key)
        found.append(audit.broken_rules(name, store.read(name, rows.schema)))
    return reduce(DataFrame.unionByName, found)


# -- rates, storage and batch runs ----------------------------------------------


def extract_rates(spark: SparkSession, src: str) -> DataFrame:
    """The rate read from each saved converter page, with its fallback flag."""
    return rates.extract_rates(_one(spark, src, "rate_pages"))


def select_conversion_rate(spark: SparkSession, src: str, explicit: float | None = None) -> DataFrame:
    """The one rate a run uses: explicit, else first parsable page, else 0.20."""
    return rates.select_conversion_rate(spark, rates.extract_rates(_one(spark, src, "rate_pages")), explicit)


def save_rate(spark: SparkSession, src: str) -> DataFrame:
    """Store the chosen rate as ``exchange_rates`` and read it back."""
    store = job_store(spark, "save_rate", src)
    return rates.save_rate(store, select_conversion_rate(spark, src))


def ingest_run(spark: SparkSession, src: str) -> DataFrame:
    """Store every raw export and the chosen rate; one status row per manifest table."""
    return etl.ingest(spark, src, job_store(spark, "raw", src)).status


def lookup_rate(spark: SparkSession, src: str) -> DataFrame:
    """The stored rate (0.20 when none parses)."""
    save_rate(spark, src)
    store = job_store(spark, "save_rate", src)
    return rates.lookup_rate(spark, store)


def load_tables(spark: SparkSession, src: str) -> DataFrame:
    """Whether each expected table is stored, and its row count, after an ingest."""
    store = job_store(spark, "raw", src)
    etl.ingest(spark, src, store)
    return etl.load_tables(spark, store)[1]


def order_lookup(spark: SparkSession, src: str, order_ids: list[str | None]) -> DataFrame:
    """How many rows each stored table holds of the listed orders, after an ingest."""
    store = job_store(spark, "raw", src)
    etl.ingest(spark, src, store)
    return lookup.order_lookup(store, order_ids)


def table_profile(spark: SparkSession, src: str) -> DataFrame:
    """Row and column count of every stored raw table, after an ingest."""
    store = job_store(spark, "raw", src)
    etl.ingest(spark, src, store)
    return etl.table_profile(spark, store)


def transform_run(spark: SparkSession, src: str) -> DataFrame:
    """Ingest, then build, store and export the master from the stored tables."""
    store = job_store(spark, "raw", src)
    etl.ingest(spark, src, store)
    return etl.transform(spark, store)


def etl_full_run(spark: SparkSession, src: str, explicit_rate: float | None = None) -> DataFrame:
    """The whole batch job; returns the stored master."""
    return etl.full_run(spark, src, job_store(spark, "raw", src), explicit_rate)


def csv_export(spark: SparkSession, src: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """The master exported as CSV and read back with its declared types."""
    store = job_store(spark, "csv_export", src)
    csv.csv_export(store, etl.EXPORT_TABLE, materialized_master(spark, src, rate))
    return csv.read_export(store, etl.EXPORT_TABLE, MASTER_SCHEMA)


def report_bundle(spark: SparkSession, src: str, year: int | None = None, slice_n: int = 10, rate: float = DEFAULT_RATE) -> DataFrame:
    """The eight dashboard reports stored from one master; one row count per report."""
    store = job_store(spark, "report_bundle", src)
    reports_ = bundle.store_reports(store, bundle.report_bundle(materialized_master(spark, src, rate), year, slice_n))
    return bundle.bundle_summary(reports_)

"""Reference SQL for the operators, written for DuckDB over the raw tables
registered as views under their own names (``shop_orders`` and so on).

Each statement states what an operator returns in plain SQL, independently of
the DataFrame code, and the tests compare the two. Rates and years are the
values the ready-made jobs use (rate 0.25, year 2017).

Exactness conventions shared with the DataFrame code: 2-place amounts are
summed as integer cents; report means are rounded half away from zero with
integer arithmetic; row-level values use ``round_even`` on the scaled double.
"""

from __future__ import annotations

from martlens.functions.text import WHITE_SPACE_CLASS

RATE = "0.25::DOUBLE"
YEAR = 2017
_TS_FORM = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?"
_DAY_US = 86400000000


def _ts(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TS_FORM}') THEN TRY_CAST({col} AS TIMESTAMP) END"


def _days(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(({d} - ((({d} % {_DAY_US}) + {_DAY_US}) % {_DAY_US})) // {_DAY_US})::BIGINT"


def _title(s: str) -> str:
    runs = rf"regexp_extract_all(replace({s}, '_', ' '), '(\p{{L}}+|\P{{L}}+)')"
    return (
        f"CASE WHEN {s} IS NOT NULL THEN array_to_string(list_transform({runs}, "
        rf"lambda w: CASE WHEN regexp_matches(w, '^\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') END"
    )


def _label(s: str) -> str:
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace({_title(s)}, '^{ws}+|{ws}+$', '', 'g')"


def _known(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def _cents(x: str, places: int = 2) -> str:
    return f"round_even({x} * {10 ** places}, 0)::HUGEINT"


def _half_away(num: str, den: str) -> str:
    return f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"


def _mean(x: str, in_places: int, out_places: int) -> str:
    s = f"sum({_cents(x, in_places)})"
    n = f"count({x})::HUGEINT"
    num = f"({s} * {10 ** max(0, out_places - in_places)})"
    den = f"({n} * {10 ** max(0, in_places - out_places)})"
    return f"(CASE WHEN count({x}) > 0 THEN {_half_away(num, den)}::DOUBLE / {10 ** out_places} END)"


def _sum2(x: str) -> str:
    return f"(sum({_cents(x)})::DOUBLE / 100)"


def _pct(part: str, whole: str) -> str:
    num = f"(({part})::HUGEINT * 1000)"
    den = f"(NULLIF({whole}, 0))::HUGEINT"
    return f"({_half_away(num, den)}::DOUBLE / 10)"


_TS_COLS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PARSED_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _TS_COLS)
    + " FROM shop_orders"
)

PARSED_TIMESTAMPS_SQL = "SELECT order_id, " + ", ".join(f"{_ts(c)} AS {c}" for c in _TS_COLS) + " FROM shop_orders"

REQUIRE_PURCHASE_TIME_SQL = f"SELECT * FROM shop_orders WHERE {_ts('order_purchase_timestamp')} IS NOT NULL"

CLEAN_ORDERS_SQL = f"""
SELECT *, year(order_purchase_timestamp)::BIGINT AS order_year,
       month(order_purchase_timestamp)::BIGINT AS order_month,
       strftime(order_purchase_timestamp, '%b %Y') AS order_month_name,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_yearmonth
FROM ({PARSED_ORDERS_SQL}) WHERE order_purchase_timestamp IS NOT NULL
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT order_id, order_year, order_month, order_month_name, order_yearmonth FROM ({CLEAN_ORDERS_SQL})
"""

VALID_ITEMS_SQL = f"""
SELECT * FROM shop_order_items
WHERE {_known('freight_value')} AND {_known('price')} AND price > 0
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT *, price + freight_value AS item_revenue,
       round_even(freight_value / NULLIF(price + freight_value, 0) * 100 * 100, 0) / 100 AS shipping_pct
FROM ({VALID_ITEMS_SQL})
"""

ITEM_REVENUE_SQL = f"SELECT order_id, order_item_id, item_revenue, shipping_pct FROM ({CLEAN_ORDER_ITEMS_SQL})"

VALID_REVIEWS_SQL = f"SELECT * FROM shop_reviews WHERE {_known('review_score')} AND review_score BETWEEN 1 AND 5"

CLEAN_REVIEWS_SQL = f"SELECT * EXCLUDE (review_comment_message) FROM ({VALID_REVIEWS_SQL})"

DROP_UNUSED_COLUMNS_SQL = (
    "SELECT * EXCLUDE (product_name_lenght, product_description_lenght, product_photos_qty) FROM shop_products"
)

JOIN_TRANSLATION_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM shop_products p LEFT JOIN category_names t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
"""

CATEGORY_FALLBACK_SQL = """
SELECT p.product_id,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_source
FROM shop_products p LEFT JOIN category_names t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_category_name, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm, t.product_category_name_english,
       {_label("coalesce(t.product_category_name_english, p.product_category_name, 'unknown')")} AS category_en
FROM shop_products p LEFT JOIN category_names t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
"""

TITLE_LABEL_SQL = f"""
SELECT value, {_label('value')} AS label, {_title('value')} AS label_untrimmed
FROM (SELECT product_category_name_english AS value FROM category_names
      UNION SELECT product_category_name FROM shop_products
      UNION SELECT payment_type FROM shop_payments)
WHERE value IS NOT NULL
"""

PAYMENTS_PER_ORDER_SQL = """
SELECT order_id,
       arg_min(payment_type, file_pos) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
       max(payment_installments)::BIGINT AS payment_installments,
       coalesce(sum(CASE WHEN NOT isnan(payment_value) THEN payment_value::DECIMAL(38,10) END)::DOUBLE, 0.0)
           AS total_payment
FROM (SELECT *, row_number() OVER () AS file_pos FROM shop_payments)
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

REVIEWS_PER_ORDER_SQL = f"""
SELECT order_id, round_even(avg(review_score) * 10, 0) / 10 AS review_score
FROM ({VALID_REVIEWS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

DELIVERY_DURATIONS_SQL = f"""
SELECT order_id,
       {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_days,
       {_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_days
FROM ({CLEAN_ORDERS_SQL})
"""

ON_TIME_FLAG_SQL = f"""
SELECT order_id, coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS on_time
FROM ({CLEAN_ORDERS_SQL})
"""

CONVERT_CURRENCY_SQL = f"""
SELECT order_id, order_item_id,
       round_even(item_revenue * {RATE} * 100, 0) / 100 AS item_revenue_usd,
       round_even(price * {RATE} * 100, 0) / 100 AS price_usd
FROM ({CLEAN_ORDER_ITEMS_SQL})
"""

JOIN_ITEMS_SQL = f"""
SELECT o.order_id, o.customer_id, i.order_item_id, i.product_id, i.price, i.freight_value
FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN ({CLEAN_ORDER_ITEMS_SQL}) i ON o.order_id = i.order_id
"""

JOIN_PRODUCTS_SQL = f"""
SELECT o.order_id, ip.order_item_id, ip.product_id, ip.category_en, ip.product_weight_g
FROM ({CLEAN_ORDERS_SQL}) o
LEFT JOIN (SELECT i.*, p.category_en, p.product_weight_g
           FROM ({CLEAN_ORDER_ITEMS_SQL}) i
           LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON i.product_id IS NOT DISTINCT FROM p.product_id) ip
  ON o.order_id = ip.order_id
"""

JOIN_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_city, c.customer_state
FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
"""

JOIN_PAYMENTS_SQL = f"""
SELECT o.order_id, p.payment_type, p.payment_installments, p.total_payment
FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN ({PAYMENTS_PER_ORDER_SQL}) p ON o.order_id = p.order_id
"""

JOIN_REVIEWS_SQL = f"""
SELECT o.order_id, r.review_score
FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN ({REVIEWS_PER_ORDER_SQL}) r ON o.order_id = r.order_id
"""

ANALYTICS_MASTER_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.order_year, o.order_month, o.order_month_name, o.order_yearmonth,
       ip.order_item_id, ip.product_id, ip.seller_id, ip.shipping_limit_date, ip.price, ip.freight_value,
       ip.item_revenue, ip.shipping_pct, coalesce(ip.category_en, 'Unknown') AS category_en,
       ip.product_weight_g, c.customer_city, c.customer_state,
       pay.payment_type, pay.payment_installments, pay.total_payment, rev.review_score,
       {_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_days,
       {_days('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')} AS estimated_days,
       coalesce(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS on_time,
       round_even(ip.item_revenue * {RATE} * 100, 0) / 100 AS item_revenue_usd,
       round_even(ip.price * {RATE} * 100, 0) / 100 AS price_usd
FROM ({CLEAN_ORDERS_SQL}) o
LEFT JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN (SELECT i.*, p.category_en, p.product_weight_g
           FROM ({CLEAN_ORDER_ITEMS_SQL}) i
           LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON i.product_id IS NOT DISTINCT FROM p.product_id) ip
  ON o.order_id = ip.order_id
LEFT JOIN ({PAYMENTS_PER_ORDER_SQL}) pay ON o.order_id = pay.order_id
LEFT JOIN ({REVIEWS_PER_ORDER_SQL}) rev ON o.order_id = rev.order_id
"""

_M = f"WITH analytics_master AS ({ANALYTICS_MASTER_SQL}) "
_DELIVERED = "order_status = 'delivered'"

FILL_UNKNOWN_CATEGORY_SQL = _M + "SELECT order_id, order_item_id, product_id, category_en FROM analytics_master"
DELIVERED_SCOPE_SQL = _M + f"SELECT * FROM analytics_master WHERE {_DELIVERED}"

KPI_SUMMARY_SQL = _M + f"""
SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
       {_sum2('item_revenue_usd')} AS total_revenue_usd,
       {_mean('item_revenue_usd', 2, 2)} AS avg_order_value_usd,
       {_mean('review_score', 1, 2)} AS avg_review_score,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(on_time)')} AS on_time_pct
FROM analytics_master WHERE {_DELIVERED}
"""

MONTHLY_REVENUE_SQL = _M + f"""
SELECT order_yearmonth, order_year, order_month, {_sum2('item_revenue_usd')} AS revenue_usd,
       count(DISTINCT order_id)::BIGINT AS order_count
FROM analytics_master WHERE {_DELIVERED} AND order_yearmonth IS NOT NULL
GROUP BY order_yearmonth, order_year, order_month ORDER BY order_year, order_month
"""

MONTHLY_REVENUE_FOR_YEAR_SQL = (
    f"SELECT * FROM ({MONTHLY_REVENUE_SQL}) WHERE order_year = {YEAR} ORDER BY order_year, order_month"
)

_CATEGORY_ROLLUP = f"""
SELECT category_en AS category, sum({_cents('item_revenue_usd')}) AS rev_cents,
       count(DISTINCT order_id)::BIGINT AS order_count,
       {_mean('price_usd', 2, 2)} AS avg_price_usd, {_mean('review_score', 1, 2)} AS avg_review
FROM analytics_master
WHERE {_DELIVERED} AND category_en IS NOT NULL AND category_en <> 'Unknown'
GROUP BY category_en
"""


def _top_categories(limit: int | None) -> str:
    lim = f"LIMIT {limit}" if limit is not None else ""
    return _M + f"""
SELECT category, rev_cents::DOUBLE / 100 AS revenue_usd, order_count, avg_price_usd, avg_review,
       round_even(sum(rev_cents) OVER (ORDER BY rev_cents DESC, category
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
                  / (sum(rev_cents) OVER ())::DOUBLE * 100 * 10, 0) / 10 AS cumulative_pct
FROM (SELECT * FROM ({_CATEGORY_ROLLUP}) ORDER BY rev_cents DESC, category {lim})
ORDER BY rev_cents DESC, category
"""


TOP_CATEGORIES_SQL = _top_categories(15)
TOP_TWENTY_CATEGORIES_SQL = _top_categories(20)
PARETO_SHARE_SQL = f"SELECT category, revenue_usd, cumulative_pct FROM ({_top_categories(None)})"
CATEGORY_SLICE_SQL = f"SELECT * FROM ({TOP_TWENTY_CATEGORIES_SQL}) ORDER BY revenue_usd DESC, category LIMIT 10"
PARETO_CUTOFF_FLAGS_SQL = (
    f"SELECT *, coalesce(cumulative_pct <= 80.0, false) AS within_pareto FROM ({TOP_TWENTY_CATEGORIES_SQL})"
)

REVENUE_BY_STATE_SQL = _M + f"""
SELECT customer_state AS state, count(DISTINCT order_id)::BIGINT AS order_count,
       {_sum2('item_revenue_usd')} AS revenue_usd, {_mean('review_score', 1, 2)} AS avg_review
FROM analytics_master WHERE {_DELIVERED} AND customer_state IS NOT NULL
GROUP BY customer_state ORDER BY revenue_usd DESC NULLS LAST, state
"""

TOP_STATES_SQL = f"SELECT * FROM ({REVENUE_BY_STATE_SQL}) ORDER BY revenue_usd DESC NULLS LAST, state LIMIT 15"

_PAYMENT_ROLLUP = f"""
SELECT payment_type, count(DISTINCT order_id)::BIGINT AS order_count,
       {_sum2('item_revenue_usd')} AS revenue_usd, {_mean('total_payment', 2, 2)} AS avg_payment_brl
FROM analytics_master
WHERE {_DELIVERED} AND payment_type IS NOT NULL AND payment_type <> 'not_defined'
GROUP BY payment_type
"""

PAYMENT_BREAKDOWN_SQL = _M + f"""
SELECT {_title('payment_type')} AS payment_type, order_count, revenue_usd, avg_payment_brl
FROM ({_PAYMENT_ROLLUP}) ORDER BY order_count DESC, payment_type
"""

PAYMENT_SHARE_SQL = _M + f"""
SELECT {_title('payment_type')} AS payment_type, order_count,
       round_even(100.0::DOUBLE * order_count / (sum(order_count) OVER ())::DOUBLE * 10, 0) / 10 AS share_pct
FROM ({_PAYMENT_ROLLUP}) ORDER BY order_count DESC, payment_type
"""

DELIVERY_PERFORMANCE_SQL = _M + f"""
SELECT order_yearmonth, order_year, order_month, count(*)::BIGINT AS total_orders,
       (count(*) FILTER (WHERE on_time))::BIGINT AS on_time_count,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct,
       {_mean('delivery_days', 0, 1)} AS avg_delivery_days
FROM analytics_master
WHERE {_DELIVERED} AND on_time IS NOT NULL AND order_yearmonth IS NOT NULL
GROUP BY order_yearmonth, order_year, order_month ORDER BY order_year, order_month
"""

DELIVERY_PERFORMANCE_FOR_YEAR_SQL = (
    f"SELECT * FROM ({DELIVERY_PERFORMANCE_SQL}) WHERE order_year = {YEAR} ORDER BY order_year, order_month"
)

ON_TIME_TARGET_MONTHS_SQL = (
    f"SELECT *, coalesce(on_time_pct >= 80.0, false) AS meets_target FROM ({DELIVERY_PERFORMANCE_SQL})"
)

REVIEW_DISTRIBUTION_SQL = _M + """
SELECT trunc(review_score)::BIGINT AS score, count(*)::BIGINT AS review_count,
       trunc(review_score)::BIGINT::VARCHAR || ' ★' AS score_label
FROM analytics_master WHERE review_score IS NOT NULL
GROUP BY trunc(review_score)::BIGINT ORDER BY score
"""

LATE_VS_REVIEW_SQL = _M + f"""
SELECT CASE WHEN on_time THEN 'On time' ELSE 'Late' END AS delivery_status,
       {_mean('review_score', 1, 2)} AS avg_review_score, count(*)::BIGINT AS order_count
FROM analytics_master WHERE review_score IS NOT NULL AND on_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

CLEANING_DROP_COUNTS_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL}), ci AS ({CLEAN_ORDER_ITEMS_SQL}),
rules AS (
  SELECT 'purchase_time' AS rule, 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_in,
         (SELECT count(*) FROM co) AS rows_out
  UNION ALL SELECT 'valid_item', 'shop_order_items', (SELECT count(*) FROM shop_order_items),
         (SELECT count(*) FROM ci)
  UNION ALL SELECT 'valid_review', 'shop_reviews', (SELECT count(*) FROM shop_reviews),
         (SELECT count(*) FROM ({VALID_REVIEWS_SQL}))
  UNION ALL SELECT 'orphan_item', 'shop_order_items', (SELECT count(*) FROM ci),
         (SELECT count(*) FROM ci WHERE order_id IN (SELECT order_id FROM co))
)
SELECT rule, table_name, rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out,
       (rows_in - rows_out)::BIGINT AS rows_dropped FROM rules
"""

MONTHLY_REVENUE_BY_STATE_SQL = _M + f"""
SELECT order_yearmonth, order_year, order_month, customer_state AS state,
       {_sum2('item_revenue_usd')} AS revenue_usd, count(DISTINCT order_id)::BIGINT AS order_count
FROM analytics_master
WHERE {_DELIVERED} AND order_yearmonth IS NOT NULL AND customer_state IS NOT NULL
GROUP BY order_yearmonth, order_year, order_month, customer_state
ORDER BY order_year, order_month, revenue_usd DESC NULLS LAST, state
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = _M + f"""
SELECT customer_state AS state, count(*)::BIGINT AS total_orders,
       (count(*) FILTER (WHERE on_time))::BIGINT AS on_time_count,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct,
       {_mean('delivery_days', 0, 1)} AS avg_delivery_days
FROM analytics_master WHERE {_DELIVERED} AND customer_state IS NOT NULL
GROUP BY customer_state ORDER BY on_time_pct ASC NULLS LAST, state
"""

# Whole days late, counted up: minus the floored days from delivery back to the estimate.
_LATE_DAYS = "(-" + _days("order_delivered_customer_date", "order_estimated_delivery_date") + ")"

REVIEW_BY_DELIVERY_DELAY_SQL = _M + f"""
SELECT delay_band, band_order, {_mean('review_score', 1, 2)} AS avg_review_score, count(*)::BIGINT AS order_count
FROM (SELECT review_score,
             CASE WHEN on_time THEN 'on time'
                  WHEN order_delivered_customer_date IS NULL THEN 'not delivered'
                  WHEN order_estimated_delivery_date IS NULL THEN 'no estimate'
                  WHEN {_LATE_DAYS} BETWEEN 1 AND 3 THEN '1-3 days late'
                  WHEN {_LATE_DAYS} BETWEEN 4 AND 7 THEN '4-7 days late'
                  WHEN {_LATE_DAYS} >= 8 THEN '8+ days late' END AS delay_band,
             (CASE WHEN on_time THEN 0
                   WHEN order_delivered_customer_date IS NULL THEN 4
                   WHEN order_estimated_delivery_date IS NULL THEN 5
                   WHEN {_LATE_DAYS} BETWEEN 1 AND 3 THEN 1
                   WHEN {_LATE_DAYS} BETWEEN 4 AND 7 THEN 2
                   WHEN {_LATE_DAYS} >= 8 THEN 3 END)::BIGINT AS band_order
      FROM analytics_master WHERE review_score IS NOT NULL)
GROUP BY delay_band, band_order ORDER BY band_order
"""


_STORED = (
    "shop_orders", "shop_order_items", "shop_customers", "shop_products", "shop_sellers",
    "shop_payments", "shop_reviews", "category_names", "rate_pages",
)


def _profile_rows(names: tuple[str, ...], select: str) -> str:
    return "\nUNION ALL ".join(
        select.format(
            name=n,
            rows=f"(SELECT count(*) FROM {n})::BIGINT",
            cols=f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{n}')::BIGINT",
        )
        for n in names
    )


TABLE_PROFILE_SQL = _profile_rows(_STORED, "SELECT '{name}' AS table_name, {rows} AS row_count, {cols} AS column_count")

LOAD_TABLES_SQL = _profile_rows(_STORED, "SELECT '{name}' AS table_name, true AS present, {rows} AS row_count")

INGEST_RUN_SQL = _profile_rows(
    _STORED[:-1],
    "SELECT '{name}' AS table_name, true AS loaded, {rows} AS row_count, {cols} AS column_count",
)


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"


REPORT_BUNDLE_SQL = "\nUNION ALL ".join([
    _count("kpi_summary", KPI_SUMMARY_SQL),
    _count("monthly_revenue", MONTHLY_REVENUE_SQL),
    _count("top_categories", CATEGORY_SLICE_SQL),
    _count("revenue_by_state", REVENUE_BY_STATE_SQL),
    _count("payment_breakdown", PAYMENT_BREAKDOWN_SQL),
    _count("delivery_performance", DELIVERY_PERFORMANCE_SQL),
    _count("review_distribution", REVIEW_DISTRIBUTION_SQL),
    _count("late_vs_review", LATE_VS_REVIEW_SQL),
])


_PEOPLE = "(SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers)"

COHORT_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT p.customer_unique_id AS person, o.order_year * 12 + o.order_month AS month
  FROM ({CLEAN_ORDERS_SQL}) o JOIN {_PEOPLE} p ON o.customer_id = p.customer_id WHERE {_DELIVERED}),
firsts AS (SELECT person, min(month) AS first FROM bought GROUP BY person),
sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
SELECT format('{{:04d}}-{{:02d}}', (first - 1) // 12, (first - 1) % 12 + 1) AS cohort_month,
       (month - first)::BIGINT AS months_since, any_value(size)::BIGINT AS cohort_size, count(*)::BIGINT AS buyers,
       {_pct('count(*)', 'any_value(size)')} AS retention_pct
FROM bought JOIN firsts USING (person) JOIN sizes USING (first) GROUP BY first, month
"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH placed AS (SELECT DISTINCT order_id, customer_id, order_status, order_yearmonth, order_purchase_timestamp AS at
                FROM ({CLEAN_ORDERS_SQL})),
owned AS (SELECT placed.*, customer_unique_id AS person FROM placed JOIN {_PEOPLE} p ON placed.customer_id = p.customer_id),
repeats AS (SELECT DISTINCT a.order_id FROM owned a JOIN owned b ON a.person = b.person AND b.at < a.at)
SELECT order_yearmonth, count(*)::BIGINT AS order_count, count(r.order_id)::BIGINT AS repeat_count,
       {_pct('count(r.order_id)', 'count(*)')} AS repeat_pct
FROM placed LEFT JOIN repeats r ON placed.order_id = r.order_id WHERE {_DELIVERED} GROUP BY order_yearmonth
"""

COMPLAINT_WORDS_SQL = rf"""
WITH once AS (SELECT DISTINCT ON (review_id, order_id) review_score, review_comment_message AS message
              FROM ({VALID_REVIEWS_SQL}) WHERE review_comment_message IS NOT NULL),
words AS (SELECT review_score, unnest(list_distinct(list_transform(
            regexp_extract_all(message, '\p{{L}}[\p{{L}}\p{{M}}]*'), lambda w: lower(w)))) AS word FROM once)
SELECT word, count(*)::BIGINT AS review_count, {_mean('review_score', 4, 2)} AS avg_score,
       {_pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS low_pct
FROM words GROUP BY word
"""


def _known_cents(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {_cents(c)} END"


PAYMENT_RECONCILIATION_SQL = f"""
WITH items AS (SELECT DISTINCT ON (order_id, order_item_id) order_id,
                      {_known_cents('price')} + {_known_cents('freight_value')} AS amount FROM shop_order_items),
charged AS (SELECT order_id, true AS found, CASE WHEN bool_and(amount IS NOT NULL) THEN sum(amount) END AS c FROM items GROUP BY order_id),
payments AS (SELECT DISTINCT ON (order_id, payment_sequential) order_id, {_known_cents('payment_value')} AS amount FROM shop_payments),
paid AS (SELECT order_id, true AS found, CASE WHEN bool_and(amount IS NOT NULL) THEN sum(amount) END AS p FROM payments GROUP BY order_id)
SELECT coalesce(charged.order_id, paid.order_id) AS order_id, c::DOUBLE / 100 AS charged_brl, p::DOUBLE / 100 AS paid_brl,
       (p - c)::DOUBLE / 100 AS difference_brl,
       CASE WHEN charged.found IS NULL THEN 'no_items' WHEN paid.found IS NULL THEN 'no_payments' WHEN p - c IS NULL THEN 'unknown'
            WHEN p = c THEN 'match' WHEN p > c THEN 'overpaid' ELSE 'underpaid' END AS status
FROM charged FULL JOIN paid ON charged.order_id = paid.order_id
"""


def _broken(table: str, row_id: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{rule}' AS rule FROM {table} WHERE {condition}"


def _not_in(key: str, table: str) -> str:
    return f"{key} IS NULL OR {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"


def _repeats(key: str, table: str) -> str:
    return f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


QUARANTINE_SQL = "\nUNION ALL ".join([
    _broken("shop_orders", "order_id", "purchase_time", f"{_ts('order_purchase_timestamp')} IS NULL"),
    _broken("shop_orders", "order_id", "no_customer", _not_in("customer_id", "shop_customers")),
    _broken("shop_order_items", "order_id", "valid_item",
            f"NOT coalesce({_known('freight_value')} AND {_known('price')} AND price > 0, false)"),
    _broken("shop_order_items", "order_id", "no_order", _not_in("order_id", "shop_orders")),
    _broken("shop_order_items", "order_id", "no_product", _not_in("product_id", "shop_products")),
    _broken("shop_order_items", "order_id", "no_seller", _not_in("seller_id", "shop_sellers")),
    _broken("shop_payments", "order_id", "no_order", _not_in("order_id", "shop_orders")),
    _broken("shop_reviews", "review_id", "valid_review", f"NOT coalesce({_known('review_score')} AND review_score BETWEEN 1 AND 5, false)"),
    _broken("shop_reviews", "review_id", "no_order", _not_in("order_id", "shop_orders")),
    _broken("shop_customers", "customer_id", "repeated_id", _repeats("customer_id", "shop_customers")),
    _broken("shop_products", "product_id", "repeated_id", _repeats("product_id", "shop_products")),
])

SELLER_SCORECARD_SQL = _M + f"""
SELECT m.seller_id, any_value(s.seller_state) AS seller_state, count(DISTINCT order_id)::BIGINT AS order_count,
       {_sum2('item_revenue_usd')} AS revenue_usd,
       {_pct('count(*) FILTER (WHERE order_delivered_carrier_date > handover)', 'count(order_delivered_carrier_date > handover)')}
           AS late_handover_pct,
       {_pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct, {_mean('review_score', 1, 2)} AS avg_review
FROM (SELECT *, {_ts('shipping_limit_date')} AS handover FROM analytics_master) m
LEFT JOIN shop_sellers s ON m.seller_id = s.seller_id
WHERE {_DELIVERED} AND m.seller_id IS NOT NULL GROUP BY m.seller_id
"""

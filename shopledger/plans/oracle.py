"""The same results stated in plain SQL for DuckDB, as an independent check.

Each constant is a complete query over the delivered feed tables registered
as views under their own names (``raw_orders`` ...). The warehouse's tests
run it in DuckDB and compare with the Spark job of the same name.
"""

from __future__ import annotations

from shopledger.feeds import FEEDS


def _landed_cte(feed: str) -> str:
    f = FEEDS[feed]
    tokens = ",\n        ".join(
        f"CASE WHEN {c} IN ('', 'null', 'none') THEN NULL ELSE {c} END AS {c}" for c in f.columns
    )
    fields = ", ".join(f"coalesce({c}, '')" for c in f.columns)
    return (
        f"landed_{feed} AS (\n"
        f"    SELECT *, md5(concat_ws('||', {fields})) AS _row_hash FROM (\n"
        f"      SELECT\n        {tokens},\n        _source_file, _loaded_at\n"
        f"      FROM raw_{feed}) AS t\n)"
    )


def _kept_cte(feed: str) -> str:
    key = FEEDS[feed].key
    return (
        f"kept_{feed} AS (\n"
        f"    SELECT * FROM landed_{feed}\n"
        f"    QUALIFY row_number() OVER (PARTITION BY {key}\n"
        f"        ORDER BY _row_hash DESC, _loaded_at DESC, _source_file DESC) = 1\n)"
    )


# Landed and deduplicated (not yet cast) rows of every feed.
KEPT_CTES = ",\n".join(
    part for feed in FEEDS for part in (_landed_cte(feed), _kept_cte(feed))
)

STAGED_CTES = KEPT_CTES + """,
stage_orders AS (
    SELECT order_id, customer_id,
        CAST(order_created_at AS TIMESTAMP) AS order_created_at,
        try_strptime(trim(order_updated_at), '%m-%d-%Y %H:%M:%S') AS order_updated_at,
        status AS order_status, currency,
        CAST(order_total AS DOUBLE) AS order_total,
        CAST(shipping_amount AS DOUBLE) AS shipping_amount,
        CAST(discount_amount AS DOUBLE) AS discount_amount,
        _source_file, _loaded_at
    FROM kept_orders
),
stage_order_items AS (
    SELECT order_item_id, order_id, product_sku, product_name,
        CAST(CAST(quantity AS DECIMAL(38, 0)) AS BIGINT) AS quantity,
        CAST(unit_price AS DOUBLE) AS unit_price,
        CAST(line_discount AS DOUBLE) AS line_discount,
        _source_file, _loaded_at
    FROM kept_order_items
),
stage_payments AS (
    SELECT payment_id, order_id,
        CAST(CAST(attempt_number AS DECIMAL(38, 0)) AS BIGINT) AS attempt_number,
        payment_provider, payment_method, status AS payment_status,
        CAST(amount AS DOUBLE) AS amount, currency,
        try_strptime(trim(created_at), '%Y/%m/%d %H:%M') AS created_at,
        CAST(processed_at AS TIMESTAMP) AS processed_at,
        failure_reason, _source_file, _loaded_at
    FROM kept_payments
),
stage_refunds AS (
    SELECT refund_id, payment_id, order_id,
        CAST(refund_amount AS DOUBLE) AS refund_amount, currency, reason,
        try_strptime(trim(refunded_at), '%d-%m-%Y %H:%M') AS refunded_at,
        _source_file, _loaded_at
    FROM kept_refunds
),
stage_customers AS (
    SELECT customer_id, email, full_name, country,
        CAST(created_at AS TIMESTAMP) AS created_at,
        try_strptime(trim(updated_at), '%d/%m/%Y %H:%M') AS updated_at,
        marketing_opt_in, _source_file, _loaded_at
    FROM kept_customers
),
stage_fx_rates AS (
    SELECT CAST(date AS DATE) AS calendar_date, base_currency, quote_currency,
        CAST(rate AS DOUBLE) AS rate, source, _source_file, _loaded_at
    FROM kept_fx_rates
),
stage_marketing_clicks AS (
    SELECT click_id, customer_id, anonymous_id, channel,
        CAST(clicked_at AS TIMESTAMP) AS clicked_at,
        campaign, utm_source, utm_medium, _source_file, _loaded_at
    FROM kept_marketing_clicks
)"""

TRANSFORM_CTES = STAGED_CTES + """,
orders_enriched AS (
    SELECT order_id, customer_id,
        CASE WHEN customer_id IS NOT NULL THEN 'identified' ELSE 'anonymous' END AS client_type,
        rd AS revenue_date,
        CAST(date_trunc('month', rd) AS DATE) AS revenue_month,
        CAST(date_trunc('quarter', rd) AS DATE) AS revenue_quarter,
        lower(order_status) AS order_status,
        coalesce(currency, 'USD') AS currency,
        order_total, shipping_amount, discount_amount,
        order_total - shipping_amount - coalesce(discount_amount, 0) AS net_revenue
    FROM (SELECT *, CAST(CASE WHEN order_created_at >= order_updated_at
                              THEN order_created_at ELSE order_updated_at END AS DATE) AS rd
          FROM stage_orders) AS o
),
order_items_enriched AS (
    SELECT order_item_id, order_id, product_sku, product_name, quantity, unit_price, line_discount,
        quantity * (unit_price + coalesce(line_discount, 0)) AS revenue,
        coalesce(quantity < 0, false) AS reversals
    FROM stage_order_items
),
payments_enriched AS (
    SELECT payment_id, order_id, attempt_number, lower(payment_provider) AS payment_provider,
        payment_method, payment_status, amount, currency, created_at, processed_at,
        pd AS processed_date,
        CAST(date_trunc('month', pd) AS DATE) AS processed_month,
        CAST(date_trunc('quarter', pd) AS DATE) AS processed_quarter,
        failure_reason
    FROM (SELECT *, CAST(CASE WHEN processed_at >= created_at
                              THEN processed_at ELSE created_at END AS DATE) AS pd
          FROM stage_payments) AS p
),
refunds_enriched AS (
    SELECT refund_id, payment_id, order_id, refund_amount, currency, reason,
        CAST(refunded_at AS DATE) AS refunded_date,
        CAST(date_trunc('month', refunded_at) AS DATE) AS refunded_month,
        CAST(date_trunc('quarter', refunded_at) AS DATE) AS refunded_quarter
    FROM stage_refunds
),
customer_dimension AS (
    SELECT customer_id, email, full_name, country,
        CASE WHEN marketing_opt_in IS NULL THEN NULL
             WHEN lower(trim(marketing_opt_in)) IN ('true', 't', 'yes', 'y', '1', 'on') THEN true
             WHEN lower(trim(marketing_opt_in)) IN ('false', 'f', 'no', 'n', '0', 'off') THEN false
             ELSE CAST(error('bad marketing_opt_in') AS BOOLEAN) END AS marketing_opt_in
    FROM stage_customers
),
fx_rates_clean AS (
    SELECT calendar_date, base_currency, quote_currency, rate
    FROM stage_fx_rates WHERE quote_currency <> 'USD'
),
clicks_enriched AS (
    SELECT click_id, customer_id, anonymous_id,
        CASE WHEN customer_id IS NOT NULL THEN 'identified' ELSE 'anonymous' END AS client_type,
        channel, clicked_at, campaign, utm_source, utm_medium
    FROM stage_marketing_clicks
),
usd_rates AS (
    SELECT calendar_date, quote_currency, rate FROM fx_rates_clean WHERE base_currency = 'USD'
)"""


def _usd(amount: str, currency: str, rate: str) -> str:
    return (
        f"CASE WHEN {currency} = 'USD' THEN {amount} "
        f"WHEN {rate} IS NULL OR {rate} = 0 THEN NULL "
        f"ELSE round({amount} / {rate} * 100) / 100 END"
    )


MART_CTES = TRANSFORM_CTES + f""",
revenue_mart AS (
    SELECT o.revenue_date, o.revenue_month, o.revenue_quarter, o.order_id, o.customer_id,
        o.client_type, o.order_status, o.currency, o.net_revenue,
        {_usd('o.net_revenue', 'o.currency', 'fo.rate')} AS normalised_revenue,
        i.product_sku AS product_id, i.product_name, c.country, c.marketing_opt_in,
        p.payment_provider, p.payment_status, p.amount AS payment_amount,
        {_usd('p.amount', 'p.currency', 'fp.rate')} AS normalised_payment_amount,
        p.currency AS payment_currency, p.processed_date, p.processed_month, p.processed_quarter,
        r.refund_amount,
        {_usd('r.refund_amount', 'r.currency', 'fr.rate')} AS normalised_refund_amount,
        r.currency AS refund_currency, r.reason AS refund_reason,
        r.refunded_date, r.refunded_month, r.refunded_quarter
    FROM orders_enriched o
    JOIN order_items_enriched i ON o.order_id = i.order_id
    JOIN payments_enriched p ON o.order_id = p.order_id AND p.processed_date >= o.revenue_date
    LEFT JOIN refunds_enriched r ON o.order_id = r.order_id
    LEFT JOIN customer_dimension c ON o.customer_id = c.customer_id
    LEFT JOIN usd_rates fo ON o.revenue_date = fo.calendar_date AND o.currency = fo.quote_currency
    LEFT JOIN usd_rates fp ON p.processed_date = fp.calendar_date AND p.currency = fp.quote_currency
    LEFT JOIN usd_rates fr ON r.refunded_date = fr.calendar_date AND r.currency = fr.quote_currency
)"""

# The six metrics over a group of mart rows.
METRIC_COLUMNS = """
        sum(normalised_revenue) AS total_revenue_usd,
        sum(normalised_payment_amount) AS total_payment_amount_usd,
        sum(normalised_refund_amount) AS total_refunds_usd,
        coalesce(sum(coalesce(normalised_revenue, 0) - coalesce(normalised_refund_amount, 0)), 0)
            AS net_revenue_after_refunds_usd,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count"""


def _select(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


STAGE_ORDERS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_orders")
STAGE_ORDER_ITEMS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_order_items")
STAGE_PAYMENTS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_payments")
STAGE_REFUNDS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_refunds")
STAGE_CUSTOMERS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_customers")
STAGE_FX_RATES_SQL = _select(STAGED_CTES, "SELECT * FROM stage_fx_rates")
STAGE_MARKETING_CLICKS_SQL = _select(STAGED_CTES, "SELECT * FROM stage_marketing_clicks")

ORDERS_ENRICHED_SQL = _select(TRANSFORM_CTES, "SELECT * FROM orders_enriched")
ORDER_ITEMS_ENRICHED_SQL = _select(TRANSFORM_CTES, "SELECT * FROM order_items_enriched")
PAYMENTS_ENRICHED_SQL = _select(TRANSFORM_CTES, "SELECT * FROM payments_enriched")
REFUNDS_ENRICHED_SQL = _select(TRANSFORM_CTES, "SELECT * FROM refunds_enriched")
CUSTOMER_DIMENSION_SQL = _select(TRANSFORM_CTES, "SELECT * FROM customer_dimension")
FX_RATES_CLEAN_SQL = _select(TRANSFORM_CTES, "SELECT * FROM fx_rates_clean")
CLICKS_ENRICHED_SQL = _select(TRANSFORM_CTES, "SELECT * FROM clicks_enriched")

REVENUE_MART_SQL = _select(MART_CTES, "SELECT * FROM revenue_mart")

REVENUE_BY_MONTH_SQL = _select(MART_CTES, """
SELECT revenue_month,
    sum(normalised_revenue) AS total_revenue_usd,
    sum(normalised_refund_amount) AS total_refunds_usd,
    count(DISTINCT order_id) AS order_count
FROM revenue_mart GROUP BY revenue_month""")

OVERALL_METRICS_SQL = _select(MART_CTES, f"SELECT {METRIC_COLUMNS}\nFROM revenue_mart")

METRICS_BY_TIME_SQL = _select(MART_CTES, "\nUNION ALL\n".join(
    f"SELECT '{d}' AS time_dimension, {d} AS period, {METRIC_COLUMNS}\nFROM revenue_mart GROUP BY {d}"
    for d in ("revenue_date", "revenue_month", "revenue_quarter", "processed_date", "processed_month",
              "processed_quarter", "refunded_date", "refunded_month", "refunded_quarter")
))

_DIMENSION_SOURCES = {
    "order_id": "order_id", "customer_id": "customer_id", "client_type": "client_type",
    "order_status": "order_status", "order_currency": "currency", "product_id": "product_id",
    "product_name": "product_name", "country": "country", "marketing_opt_in": "marketing_opt_in",
    "payment_provider": "payment_provider", "payment_status": "payment_status",
    "payment_currency": "payment_currency", "refund_currency": "refund_currency",
    "refund_reason": "refund_reason",
}

METRICS_BY_DIMENSION_SQL = _select(MART_CTES, "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({c} AS VARCHAR) AS value, {METRIC_COLUMNS}\n"
    f"FROM revenue_mart GROUP BY {c}"
    for d, c in _DIMENSION_SOURCES.items()
))

METRICS_AUTHORIZED_PAYMENTS_SQL = _select(
    MART_CTES,
    f"SELECT revenue_month, {METRIC_COLUMNS}\nFROM revenue_mart\n"
    "WHERE payment_status = 'authorized' GROUP BY revenue_month",
)
METRICS_REFUNDED_ORDERS_SQL = _select(
    MART_CTES,
    f"SELECT revenue_month, {METRIC_COLUMNS}\nFROM revenue_mart\n"
    "WHERE refund_amount IS NOT NULL GROUP BY revenue_month",
)
METRICS_OPTED_IN_SQL = _select(
    MART_CTES,
    f"SELECT revenue_month, {METRIC_COLUMNS}\nFROM revenue_mart\n"
    "WHERE marketing_opt_in GROUP BY revenue_month",
)
FACT_DETAIL_SQL = _select(MART_CTES, """
SELECT revenue_date, order_id, product_id, payment_provider, payment_status, refund_reason,
    net_revenue, normalised_revenue, payment_amount, normalised_payment_amount,
    refund_amount, normalised_refund_amount
FROM revenue_mart""")


# --- quality -------------------------------------------------------------------

_NOT_NULL = {
    "orders": ("order_id", "order_status", "order_total", "shipping_amount"),
    "order_items": ("order_item_id", "order_id", "product_name", "unit_price"),
    "payments": ("payment_id", "order_id", "payment_provider", "payment_method",
                 "payment_status", "amount", "currency"),
    "refunds": ("refund_id", "order_id", "refund_amount", "currency", "reason"),
    "customers": ("customer_id", "full_name", "country"),
    "fx_rates": ("calendar_date", "base_currency", "quote_currency", "rate", "source"),
    "marketing_clicks": ("click_id", "clicked_at", "utm_source", "utm_medium"),
}
_ACCEPTED = {
    ("payments", "payment_status"): "('authorized', 'captured', 'failed', 'refunded', 'partially_refunded')",
    ("refunds", "reason"): "('customer_request', 'duplicate', 'fraud')",
    ("fx_rates", "base_currency"): "('USD')",
    ("fx_rates", "source"): "('ecb', 'internal')",
    ("marketing_clicks", "utm_source"): "('facebook', 'newsletter', 'google', 'tiktok')",
}
_NON_NEGATIVE = (
    ("orders", "order_total"), ("orders", "shipping_amount"), ("order_items", "unit_price"),
    ("payments", "amount"), ("refunds", "refund_amount"), ("fx_rates", "rate"),
)
_UNIQUE = {
    "orders": "order_id", "order_items": "order_item_id", "payments": "payment_id",
    "refunds": "refund_id", "customers": "customer_id", "marketing_clicks": "click_id",
}

_NOT_NULL_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, 'not_null' AS \"check\", "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM stage_{t}"
    for t, cols in _NOT_NULL.items() for c in cols
)
_NON_NEGATIVE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, 'non_negative' AS \"check\", "
    f"count(*) FILTER (WHERE {c} < 0) AS failures FROM stage_{t}"
    for t, c in _NON_NEGATIVE
)
_ACCEPTED_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, 'accepted_values' AS \"check\", "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN {v}) AS failures FROM stage_{t}"
    for (t, c), v in _ACCEPTED.items()
)
_UNIQUE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, 'unique' AS \"check\", "
    f"(SELECT count(*) FROM (SELECT {c} FROM stage_{t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1)) AS failures"
    for t, c in _UNIQUE.items()
)

CHECK_NOT_NULL_SQL = _select(
    STAGED_CTES,
    f"SELECT \"table\", column_name, failures, failures = 0 AS passed FROM (\n{_NOT_NULL_ROWS})",
)
CHECK_NON_NEGATIVE_SQL = _select(
    STAGED_CTES,
    f"SELECT \"table\", column_name, failures, failures = 0 AS passed FROM (\n{_NON_NEGATIVE_ROWS})",
)
QUALITY_SUITE_SQL = _select(
    STAGED_CTES,
    "SELECT \"table\", column_name, \"check\", failures, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join((_UNIQUE_ROWS, _NOT_NULL_ROWS, _ACCEPTED_ROWS, _NON_NEGATIVE_ROWS))
    + ")",
)
CHECK_ACCEPTED_VALUES_SQL = _select(STAGED_CTES, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM stage_{t} WHERE {c} NOT IN {v} GROUP BY {c}"
    for (t, c), v in _ACCEPTED.items()
))
CHECK_UNIQUE_RAW_SQL = _select(KEPT_CTES, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {c} AS key_value, count(*) AS occurrences "
    f"FROM landed_{t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE.items()
))
SOURCE_FRESHNESS_SQL = _select(KEPT_CTES, """
SELECT "table", newest_loaded_at,
    CAST(date_diff('second', newest_loaded_at, TIMESTAMP '2025-03-05 00:00:00') AS BIGINT) AS age_seconds,
    CASE WHEN newest_loaded_at IS NULL
              OR date_diff('second', newest_loaded_at, TIMESTAMP '2025-03-05 00:00:00') > 72 * 3600 THEN 'error'
         WHEN date_diff('second', newest_loaded_at, TIMESTAMP '2025-03-05 00:00:00') > 48 * 3600 THEN 'warn'
         ELSE 'pass' END AS status
FROM (""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", max(_loaded_at) AS newest_loaded_at FROM landed_{t}" for t in FEEDS
) + ")")

CHECK_FX_COVERAGE_SQL = _select(TRANSFORM_CTES, """
SELECT payment_id, order_id, currency, processed_date FROM payments_enriched p
WHERE currency IS NOT NULL AND currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM usd_rates r
                  WHERE r.calendar_date = p.processed_date AND r.quote_currency = p.currency)""")

CHECK_ORDERS_HAVE_ITEMS_SQL = _select(TRANSFORM_CTES, """
SELECT order_id, order_status FROM orders_enriched o
WHERE order_status IN ('completed', 'shipped')
  AND NOT EXISTS (SELECT 1 FROM order_items_enriched i WHERE i.order_id = o.order_id)""")

CHECK_REFUNDS_WITHIN_PAID_SQL = _select(TRANSFORM_CTES + f""",
paid AS (
    SELECT p.order_id, {_usd('p.amount', 'p.currency', 'r.rate')} AS usd
    FROM payments_enriched p
    LEFT JOIN usd_rates r ON r.calendar_date = p.processed_date AND r.quote_currency = p.currency
    WHERE p.payment_status IS DISTINCT FROM 'failed'
),
refunded AS (
    SELECT f.order_id, {_usd('f.refund_amount', 'f.currency', 'r.rate')} AS usd
    FROM refunds_enriched f
    LEFT JOIN usd_rates r ON r.calendar_date = f.refunded_date AND r.quote_currency = f.currency
    WHERE f.order_id IS NOT NULL
),
paid_per_order AS (
    SELECT order_id, sum(usd) AS paid_usd, count(*) FILTER (WHERE usd IS NULL) AS unknown
    FROM paid GROUP BY order_id
),
refunded_per_order AS (
    SELECT order_id, sum(usd) AS refunded_usd, count(*) FILTER (WHERE usd IS NULL) AS unknown
    FROM refunded GROUP BY order_id
)""", """
SELECT f.order_id, coalesce(p.paid_usd, 0) AS paid_usd, f.refunded_usd,
    CASE WHEN f.unknown > 0 OR coalesce(p.unknown, 0) > 0 THEN 'undetermined' ELSE 'over' END AS status
FROM refunded_per_order f LEFT JOIN paid_per_order p ON p.order_id = f.order_id
WHERE f.unknown > 0 OR coalesce(p.unknown, 0) > 0 OR f.refunded_usd > coalesce(p.paid_usd, 0)""")

_RELATIONS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("refunds", "order_id", "orders", "order_id"),
    ("refunds", "payment_id", "payments", "payment_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("marketing_clicks", "customer_id", "customers", "customer_id"),
)
CHECK_ORPHAN_KEYS_SQL = _select(STAGED_CTES, "\nUNION ALL\n".join(
    f"SELECT '{c}.{r}' AS relation, count(*) AS child_rows,\n"
    f"    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stage_{p} p WHERE p.{k} = x.{r})) AS orphan_rows,\n"
    f"    count(DISTINCT {r}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stage_{p} p WHERE p.{k} = x.{r}))"
    f" AS orphan_values\n"
    f"FROM stage_{c} x WHERE {r} IS NOT NULL"
    for c, r, p, k in _RELATIONS
))

DUPLICATE_PROFILE_SQL = _select(KEPT_CTES, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows,\n"
    f"    (SELECT count(*) FROM (SELECT DISTINCT {f.key} FROM landed_{t})) AS distinct_keys,\n"
    f"    (SELECT count(*) FROM (SELECT {f.key} FROM landed_{t} GROUP BY {f.key} HAVING count(*) > 1))"
    f" AS keys_repeated,\n"
    f"    (SELECT count(*) FROM (SELECT {f.key} FROM (SELECT DISTINCT {', '.join(f.columns)} FROM landed_{t})"
    f" GROUP BY {f.key} HAVING count(*) > 1)) AS keys_conflicting,\n"
    f"    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(f.columns)} FROM landed_{t}))"
    f" AS redundant_rows\n"
    f"FROM landed_{t}"
    for t, f in FEEDS.items()
))

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_RULES = {
    "double": f"regexp_matches({{c}}, '{_NUMBER}') AND try_cast({{c}} AS DOUBLE) IS NOT NULL",
    "whole": f"regexp_matches({{c}}, '{_NUMBER}') AND try_cast({{c}} AS DECIMAL(38, 0)) IS NOT NULL",
    "timestamp": r"regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}:\d{{2}})?$')"
                 " AND try_cast({c} AS TIMESTAMP) IS NOT NULL",
    "date": r"regexp_matches({c}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$') AND try_cast({c} AS DATE) IS NOT NULL",
    "boolean": "lower(trim({c})) IN ('true', 't', 'yes', 'y', '1', 'on', 'false', 'f', 'no', 'n', '0', 'off')",
}
_STRICT = {
    "orders": (("order_created_at", "timestamp"), ("order_total", "double"),
               ("shipping_amount", "double"), ("discount_amount", "double")),
    "order_items": (("quantity", "whole"), ("unit_price", "double"), ("line_discount", "double")),
    "payments": (("attempt_number", "whole"), ("amount", "double"), ("processed_at", "timestamp")),
    "refunds": (("refund_amount", "double"),),
    "customers": (("created_at", "timestamp"), ("marketing_opt_in", "boolean")),
    "fx_rates": (("date", "date"), ("rate", "double")),
    "marketing_clicks": (("clicked_at", "timestamp"),),
}
STRICT_CAST_REJECTS_SQL = _select(KEPT_CTES, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, {FEEDS[t].key} AS key_value, '{c}' AS column_name, {c} AS raw_value "
    f"FROM kept_{t} WHERE {c} IS NOT NULL AND NOT coalesce({_RULES[rule].format(c=c)}, false)"
    for t, fields in _STRICT.items() for c, rule in fields
))


# --- reports -------------------------------------------------------------------

LINE_REVENUE_BY_PRODUCT_MONTH_SQL = _select(MART_CTES + f""",
line_revenue AS (
    SELECT i.product_sku, o.revenue_month, any_value(i.quantity) AS quantity,
        sum({_usd('i.revenue', 'o.currency', 'r.rate')}) AS revenue_usd
    FROM order_items_enriched i
    JOIN orders_enriched o ON o.order_id = i.order_id
    LEFT JOIN usd_rates r ON r.calendar_date = o.revenue_date AND r.quote_currency = o.currency
    GROUP BY i.order_item_id, i.product_sku, o.revenue_month
)""", """
SELECT product_sku, revenue_month, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
    sum(revenue_usd) AS revenue_usd
FROM line_revenue GROUP BY product_sku, revenue_month""")

TOP_PRODUCTS_BY_MONTH_SQL = LINE_REVENUE_BY_PRODUCT_MONTH_SQL.replace(
    "\nSELECT product_sku, revenue_month, count(*) AS lines",
    """,
per_product AS (
SELECT product_sku, revenue_month, count(*) AS lines""",
).replace(
    "FROM line_revenue GROUP BY product_sku, revenue_month",
    """FROM line_revenue GROUP BY product_sku, revenue_month
)
SELECT revenue_month, rank, product_sku, revenue_usd FROM (
    SELECT revenue_month, CAST(row_number() OVER (PARTITION BY revenue_month
        ORDER BY revenue_usd DESC NULLS LAST, product_sku ASC) AS INTEGER) AS rank,
        product_sku, revenue_usd
    FROM per_product WHERE revenue_month IS NOT NULL)
WHERE rank <= 10""",
)

_ORDERS_USD = f""",
orders_usd AS (
    SELECT o.*, {_usd('o.net_revenue', 'o.currency', 'r.rate')} AS net_revenue_usd
    FROM orders_enriched o
    LEFT JOIN usd_rates r ON r.calendar_date = o.revenue_date AND r.quote_currency = o.currency
)"""

CUSTOMER_LIFETIME_VALUE_SQL = _select(TRANSFORM_CTES + _ORDERS_USD, """
SELECT customer_id, count(*) AS orders, min(revenue_date) AS first_revenue_date,
    max(revenue_date) AS last_revenue_date, sum(net_revenue_usd) AS net_revenue_usd,
    count(*) FILTER (WHERE net_revenue_usd IS NULL) AS unconverted_orders
FROM (SELECT order_id, customer_id, revenue_date, sum(net_revenue_usd) AS net_revenue_usd
    FROM orders_usd GROUP BY order_id, customer_id, revenue_date)
WHERE customer_id IS NOT NULL GROUP BY customer_id""")

CUSTOMER_COHORTS_SQL = _select(TRANSFORM_CTES + """,
active AS (
    SELECT DISTINCT customer_id, revenue_month FROM orders_enriched
    WHERE customer_id IS NOT NULL AND revenue_month IS NOT NULL
),
cohort AS (SELECT customer_id, min(revenue_month) AS cohort_month FROM active GROUP BY customer_id)""", """
SELECT c.cohort_month,
    CAST(date_diff('month', c.cohort_month, a.revenue_month) AS INTEGER) AS months_since,
    (SELECT count(*) FROM cohort c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size,
    count(*) AS active_customers
FROM active a JOIN cohort c USING (customer_id)
GROUP BY c.cohort_month, months_since""")

PAYMENT_OUTCOMES_BY_PROVIDER_SQL = _select(TRANSFORM_CTES, """
SELECT payment_provider, processed_month, attempt_number, count(*) AS attempts,
    count(*) FILTER (WHERE payment_status = 'failed') AS failures,
    count(*) FILTER (WHERE payment_status IN ('authorized', 'captured')) AS successes,
    count(*) FILTER (WHERE payment_status IN ('authorized', 'captured')) / count(*) AS success_rate
FROM payments_enriched GROUP BY payment_provider, processed_month, attempt_number""")

REFUNDS_BY_REASON_MONTH_SQL = _select(TRANSFORM_CTES + f""",
refunds_usd AS (
    SELECT f.refunded_month, f.reason, sum({_usd('f.refund_amount', 'f.currency', 'r.rate')}) AS usd
    FROM refunds_enriched f
    LEFT JOIN usd_rates r ON r.calendar_date = f.refunded_date AND r.quote_currency = f.currency
    GROUP BY f.refund_id, f.refunded_month, f.reason
)""", """
SELECT refunded_month, reason, count(*) AS refunds, sum(usd) AS refunded_usd,
    count(*) FILTER (WHERE usd IS NULL) AS unconverted
FROM refunds_usd GROUP BY refunded_month, reason""")

FX_RATE_GAPS_SQL = _select(TRANSFORM_CTES, """
SELECT CAST(d AS DATE) AS calendar_date, c AS quote_currency
FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS g(d),
     (VALUES ('EUR'), ('AED'), ('GBP')) AS v(c)
WHERE NOT EXISTS (SELECT 1 FROM usd_rates r
                  WHERE r.calendar_date = CAST(d AS DATE) AND r.quote_currency = c AND r.rate <> 0)""")

REVENUE_MONTH_TO_DATE_SQL = _select(TRANSFORM_CTES + _ORDERS_USD, """
SELECT revenue_date, revenue_usd,
    sum(coalesce(revenue_usd, 0)) OVER (PARTITION BY date_trunc('month', revenue_date)
        ORDER BY revenue_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date_usd
FROM (SELECT revenue_date, sum(net_revenue_usd) AS revenue_usd FROM orders_usd
      WHERE revenue_date IS NOT NULL GROUP BY revenue_date)""")

REVENUE_COUNT_ONCE_SQL = _select(MART_CTES + f""",
mart_orders AS (SELECT DISTINCT order_id FROM revenue_mart),
order_part AS (
    SELECT o.order_id, o.customer_id, o.revenue_month,
        {_usd('o.net_revenue', 'o.currency', 'r.rate')} AS usd
    FROM orders_enriched o JOIN mart_orders m USING (order_id)
    LEFT JOIN usd_rates r ON r.calendar_date = o.revenue_date AND r.quote_currency = o.currency
),
payment_part AS (
    SELECT o.revenue_month, {_usd('p.amount', 'p.currency', 'r.rate')} AS usd
    FROM payments_enriched p
    JOIN orders_enriched o ON o.order_id = p.order_id AND p.processed_date >= o.revenue_date
    JOIN mart_orders m ON m.order_id = o.order_id
    LEFT JOIN usd_rates r ON r.calendar_date = p.processed_date AND r.quote_currency = p.currency
),
refund_part AS (
    SELECT o.revenue_month, {_usd('f.refund_amount', 'f.currency', 'r.rate')} AS usd
    FROM refunds_enriched f
    JOIN orders_enriched o ON o.order_id = f.order_id
    JOIN mart_orders m ON m.order_id = o.order_id
    LEFT JOIN usd_rates r ON r.calendar_date = f.refunded_date AND r.quote_currency = f.currency
),
months AS (
    SELECT revenue_month, sum(usd) AS total_revenue_usd, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count
    FROM order_part GROUP BY revenue_month
)""", """
SELECT m.revenue_month, m.total_revenue_usd,
    (SELECT sum(usd) FROM payment_part p WHERE p.revenue_month = m.revenue_month) AS total_payment_amount_usd,
    (SELECT sum(usd) FROM refund_part f WHERE f.revenue_month = m.revenue_month) AS total_refunds_usd,
    coalesce(m.total_revenue_usd, 0)
        - coalesce((SELECT sum(usd) FROM refund_part f WHERE f.revenue_month = m.revenue_month), 0)
        AS net_revenue_after_refunds_usd,
    m.order_count, m.customer_count
FROM months m""")


# --- marketing -----------------------------------------------------------------

DAILY_CLICK_COUNTS_SQL = _select(TRANSFORM_CTES, """
SELECT CAST(clicked_at AS DATE) AS click_date, channel, utm_source, count(*) AS clicks,
    count(*) FILTER (WHERE client_type = 'identified') AS identified_clicks,
    count(DISTINCT anonymous_id) AS visitors, count(DISTINCT customer_id) AS customers
FROM clicks_enriched GROUP BY ALL""")

CLICK_SESSIONS_SQL = _select(TRANSFORM_CTES + """,
flagged AS (
    SELECT anonymous_id, clicked_at, customer_id,
        CASE WHEN lag(clicked_at) OVER w IS NULL
                  OR clicked_at - lag(clicked_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM clicks_enriched WHERE anonymous_id IS NOT NULL AND clicked_at IS NOT NULL
    WINDOW w AS (PARTITION BY anonymous_id ORDER BY clicked_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY anonymous_id ORDER BY clicked_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)""", """
SELECT anonymous_id, min(clicked_at) AS session_start, max(clicked_at) AS session_end,
    count(*) AS clicks, min(customer_id) AS customer_id
FROM numbered GROUP BY anonymous_id, session_no
UNION ALL
SELECT anonymous_id, NULL, NULL, count(*), min(customer_id)
FROM clicks_enriched WHERE anonymous_id IS NOT NULL AND clicked_at IS NULL GROUP BY anonymous_id""")

CLICK_ATTRIBUTION_LAST_TOUCH_SQL = _select(TRANSFORM_CTES + """,
candidates AS (
    SELECT o.order_id, o.customer_id, c.click_id, c.channel, c.campaign, c.utm_source, c.clicked_at,
        row_number() OVER (PARTITION BY o.order_id ORDER BY c.clicked_at DESC, c.click_id DESC) AS rn
    FROM stage_orders o
    LEFT JOIN clicks_enriched c ON c.customer_id = o.customer_id
        AND c.clicked_at BETWEEN o.order_created_at - INTERVAL 30 DAY AND o.order_created_at
    WHERE o.customer_id IS NOT NULL
)""", """
SELECT order_id, customer_id, click_id, channel, campaign, utm_source, clicked_at
FROM candidates WHERE rn = 1""")


# Identity groups: each visitor and customer id (kind-prefixed) reaches every
# node of its group through links of clicks carrying both; the group is named
# after its smallest node.
_IDENTITY_CTES = TRANSFORM_CTES + """,
links AS (
    SELECT DISTINCT 'a:' || anonymous_id AS a, 'c:' || customer_id AS b
    FROM clicks_enriched WHERE anonymous_id IS NOT NULL AND customer_id IS NOT NULL
),
link_pairs AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
    SELECT a, b FROM link_pairs
    UNION
    SELECT r.node, p.b FROM reach r JOIN link_pairs p ON p.a = r.other
),
identity_groups AS (
    SELECT node, least(node, min(other)) AS component FROM reach GROUP BY node
)"""


def _select_recursive(ctes: str, body: str) -> str:
    return f"WITH RECURSIVE {ctes}\n{body}"


IDENTITY_STITCHING_SQL = _select_recursive(_IDENTITY_CTES + """,
group_sizes AS (
    SELECT component,
        min(CASE WHEN node LIKE 'c:%' THEN substr(node, 3) END) AS resolved_customer_id,
        count(*) FILTER (WHERE node LIKE 'c:%') AS group_customers,
        count(*) FILTER (WHERE node LIKE 'a:%') AS group_visitors
    FROM identity_groups GROUP BY component
)""", """
SELECT substr(node, 3) AS anonymous_id, resolved_customer_id, group_customers, group_visitors
FROM identity_groups JOIN group_sizes USING (component)
WHERE node LIKE 'a:%'""")

VISITOR_CONVERSION_FUNNEL_SQL = _select_recursive(_IDENTITY_CTES + """,
firsts AS (
    SELECT anonymous_id, CAST(date_trunc('month', clicked_at) AS DATE) AS click_month,
        min(clicked_at) AS first_click
    FROM clicks_enriched WHERE anonymous_id IS NOT NULL AND clicked_at IS NOT NULL
    GROUP BY ALL
),
visitor_groups AS (
    SELECT substr(node, 3) AS anonymous_id, component FROM identity_groups WHERE node LIKE 'a:%'
),
group_orders AS (
    SELECT g.component, o.order_created_at
    FROM stage_orders o JOIN identity_groups g ON g.node = 'c:' || o.customer_id
    WHERE o.order_created_at IS NOT NULL
),
flags AS (
    SELECT f.click_month, v.component,
        EXISTS (SELECT 1 FROM group_orders o WHERE o.component = v.component
            AND o.order_created_at BETWEEN f.first_click AND f.first_click + INTERVAL 30 DAY) AS converted
    FROM firsts f LEFT JOIN visitor_groups v USING (anonymous_id)
)""", """
SELECT click_month, count(*) AS visitors, count(component) AS linked_visitors,
    count(*) FILTER (WHERE converted) AS converted_visitors
FROM flags GROUP BY click_month""")


# --- loading and maintaining -------------------------------------------------

LAND_ORDERS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_orders")
LAND_ORDER_ITEMS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_order_items")
LAND_PAYMENTS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_payments")
LAND_REFUNDS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_refunds")
LAND_CUSTOMERS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_customers")
LAND_FX_RATES_SQL = _select(KEPT_CTES, "SELECT * FROM landed_fx_rates")
LAND_MARKETING_CLICKS_SQL = _select(KEPT_CTES, "SELECT * FROM landed_marketing_clicks")

INGEST_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, count(*) AS rows_read, count(*) AS table_rows, true AS passed, "
    f"'passed' AS status, true AS all_passed FROM raw_{t}"
    for t in FEEDS
)
RECONCILE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw_{t}' AS \"table\", count(*) AS delivered_rows, count(*) AS table_rows, "
    f"CAST(0 AS BIGINT) AS gap, true AS passed FROM raw_{t}"
    for t in FEEDS
)

CUSTOMER_DIMENSION_INCREMENTAL_SQL = _select(TRANSFORM_CTES + """,
first_rows AS (
    SELECT customer_id, full_name FROM (
        SELECT *, min(CAST(_loaded_at AS DATE)) OVER (PARTITION BY customer_id) AS first_day
        FROM landed_customers)
    WHERE CAST(_loaded_at AS DATE) = first_day
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY _row_hash DESC, _loaded_at DESC, _source_file DESC) = 1
)""", """
SELECT d.customer_id, d.email, f.full_name, d.country, d.marketing_opt_in
FROM customer_dimension d JOIN first_rows f USING (customer_id)
WHERE d.customer_id IS NOT NULL""")


# --- further analyses ----------------------------------------------------------------

PAYMENT_RETRY_RECOVERY_SQL = _select(TRANSFORM_CTES + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY attempt_number, payment_id) AS rn
    FROM payments_enriched WHERE order_id IS NOT NULL AND attempt_number IS NOT NULL
),
per_order AS (
    SELECT f.order_id, f.payment_provider, f.processed_month, f.attempt_number AS first_attempt,
        EXISTS (SELECT 1 FROM ranked l WHERE l.order_id = f.order_id AND l.attempt_number > f.attempt_number
                AND l.payment_status IN ('authorized', 'captured')) AS later_success
    FROM ranked f WHERE f.rn = 1 AND f.payment_status = 'failed'
)""", """
SELECT payment_provider, processed_month, count(*) AS failed_first_orders,
    count(*) FILTER (WHERE later_success) AS recovered_orders,
    count(*) FILTER (WHERE later_success) / count(*) AS recovery_rate
FROM per_order GROUP BY ALL""")

CAMPAIGN_REVENUE_LAST_TOUCH_SQL = CLICK_ATTRIBUTION_LAST_TOUCH_SQL.replace(
    """
SELECT order_id, customer_id, click_id, channel, campaign, utm_source, clicked_at
FROM candidates WHERE rn = 1""",
    f""",
touch AS (SELECT * FROM candidates WHERE rn = 1),
revenue AS (
    SELECT o.order_id, sum({_usd('o.net_revenue', 'o.currency', 'r.rate')}) AS net_revenue_usd
    FROM orders_enriched o
    LEFT JOIN usd_rates r ON r.calendar_date = o.revenue_date AND r.quote_currency = o.currency
    WHERE o.customer_id IS NOT NULL GROUP BY o.order_id
)
SELECT t.campaign, t.channel, t.utm_source, count(*) AS orders, count(t.click_id) AS attributed_orders,
    sum(v.net_revenue_usd) AS net_revenue_usd
FROM touch t LEFT JOIN revenue v ON v.order_id = t.order_id
GROUP BY ALL""",
)

# Question number, two group columns, condition and metrics of each question to the stored mart.
_QUESTIONS = (
    (1, "country", "revenue_quarter", "true", ("order_count", "total_revenue_usd")),
    (2, "product_id", "refund_reason", "refund_amount IS NOT NULL", ("net_revenue_after_refunds_usd",)),
    (3, "payment_provider", "processed_month", "payment_status = 'authorized'", ("total_payment_amount_usd",)),
    (4, "order_status", "currency", "refund_amount IS NOT NULL AND marketing_opt_in", ("customer_count",)),
)
ASK_STORED_MART_SQL = _select(MART_CTES, "\nUNION ALL\n".join(
    f"""SELECT {n} AS question, CAST(g1 AS VARCHAR) AS group_1, CAST(g2 AS VARCHAR) AS group_2,
        '{metric}' AS metric, CAST({metric} AS DOUBLE) AS value
    FROM (SELECT {a} AS g1, {b} AS g2, {METRIC_COLUMNS} FROM revenue_mart WHERE {condition} GROUP BY {a}, {b})"""
    for n, a, b, condition, metrics in _QUESTIONS for metric in metrics
))

MART_COVERAGE_SQL = _select(MART_CTES + """,
outcomes AS (
    SELECT o.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM order_items_enriched i WHERE i.order_id = o.order_id) THEN 'no_lines'
        WHEN o.revenue_date IS NULL THEN 'no_revenue_date'
        WHEN NOT EXISTS (SELECT 1 FROM payments_enriched p WHERE p.order_id = o.order_id) THEN 'no_payments'
        WHEN NOT EXISTS (SELECT 1 FROM payments_enriched p WHERE p.order_id = o.order_id AND p.processed_date IS NOT NULL)
            THEN 'payments_undated'
        WHEN NOT EXISTS (SELECT 1 FROM revenue_mart m WHERE m.order_id = o.order_id) THEN 'payments_too_early'
        WHEN NOT EXISTS (SELECT 1 FROM revenue_mart m WHERE m.order_id = o.order_id AND m.normalised_revenue IS NOT NULL)
            THEN 'no_usd_value'
        ELSE 'counted' END AS outcome
    FROM orders_enriched o
)""", """
SELECT revenue_month, currency, outcome, count(*) AS orders, sum(net_revenue) AS net_revenue
FROM outcomes GROUP BY ALL""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _select(TRANSFORM_CTES + """,
held AS (
    SELECT DISTINCT order_id, product_sku FROM order_items_enriched
    WHERE order_id IS NOT NULL AND product_sku IS NOT NULL AND NOT reversals
),
single AS (SELECT product_sku, count(*) AS n FROM held GROUP BY ALL)""", """
SELECT a.product_sku AS product_a, b.product_sku AS product_b, count(*) AS orders_together,
    any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_sku < b.product_sku
JOIN single x ON x.product_sku = a.product_sku JOIN single y ON y.product_sku = b.product_sku
GROUP BY a.product_sku, b.product_sku""")

REVENUE_AT_COMPLETE_RATES_SQL = _select(TRANSFORM_CTES + f""",
day_rates AS (
    SELECT strptime(date, '%Y-%m-%d')::DATE AS day, quote_currency, CAST(rate AS DOUBLE) AS rate
    FROM landed_fx_rates WHERE base_currency = 'USD' AND CAST(rate AS DOUBLE) > 0
    QUALIFY row_number() OVER (PARTITION BY day, quote_currency ORDER BY _loaded_at DESC, _row_hash DESC) = 1
),
converted AS (
    SELECT o.*, r.day, {_usd('o.net_revenue', 'o.currency', 'r.rate')} AS usd
    FROM orders_enriched o
    ASOF LEFT JOIN day_rates r ON r.quote_currency = o.currency AND o.revenue_date >= r.day
)""", """
SELECT revenue_month, currency, count(*) AS orders,
    count(*) FILTER (usd IS NOT NULL AND (currency = 'USD' OR day = revenue_date)) AS same_day,
    count(*) FILTER (usd IS NOT NULL AND currency != 'USD' AND day < revenue_date) AS carried,
    count(*) FILTER (usd IS NULL) AS unconverted, sum(usd) AS revenue_usd
FROM converted GROUP BY ALL""")


def _at_closing(feed: str) -> str:
    """Every version's feed rows as they stood at each closing."""
    return (
        f"closed_{feed} AS (\n    SELECT closing_date, f.* FROM closings JOIN landed_{feed} f ON CAST(_loaded_at AS DATE) <= closing_date\n"
        f"    QUALIFY row_number() OVER (PARTITION BY closing_date, {FEEDS[feed].key}\n"
        f"        ORDER BY _row_hash DESC, _loaded_at DESC, _source_file DESC) = 1\n)"
    )


REVENUE_RESTATEMENTS_SQL = _select(f"""{_landed_cte('orders')},
{_landed_cte('fx_rates')},
closings AS (
    SELECT last_day(CAST(m AS DATE)) AS closing_date FROM generate_series(DATE '2023-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS t(m)
),
{_at_closing('orders')},
{_at_closing('fx_rates')},
orders_then AS (
    SELECT closing_date, order_id, coalesce(currency, 'USD') AS currency, rd AS revenue_date,
        CAST(date_trunc('month', rd) AS DATE) AS revenue_month,
        CAST(order_total AS DOUBLE) - CAST(shipping_amount AS DOUBLE) - coalesce(CAST(discount_amount AS DOUBLE), 0) AS net_revenue
    FROM (SELECT *, CAST(CASE WHEN created >= updated THEN created ELSE updated END AS DATE) AS rd
          FROM (SELECT *, CAST(order_created_at AS TIMESTAMP) AS created,
                    try_strptime(trim(order_updated_at), '%m-%d-%Y %H:%M:%S') AS updated FROM closed_orders))
),
converted AS (
    SELECT o.closing_date, o.revenue_month, o.order_id, {_usd('o.net_revenue', 'o.currency', 'CAST(r.rate AS DOUBLE)')} AS usd
    FROM orders_then o LEFT JOIN closed_fx_rates r ON r.closing_date = o.closing_date AND CAST(r.date AS DATE) = o.revenue_date
        AND r.quote_currency = o.currency AND r.base_currency = 'USD' AND r.quote_currency <> 'USD'
),
totals AS (
    SELECT closing_date, revenue_month, count(DISTINCT order_id) AS orders, round(coalesce(sum(usd), 0), 2) AS revenue_usd
    FROM converted GROUP BY ALL
),
seen AS (SELECT revenue_month, min(closing_date) AS first_closing FROM totals GROUP BY ALL),
filled AS (
    SELECT c.closing_date, s.revenue_month, coalesce(t.orders, 0) AS orders, coalesce(t.revenue_usd, 0) AS revenue_usd
    FROM seen s JOIN closings c ON c.closing_date >= s.first_closing
    LEFT JOIN totals t ON t.closing_date = c.closing_date AND t.revenue_month IS NOT DISTINCT FROM s.revenue_month
)""", """
SELECT closing_date, revenue_month, orders, revenue_usd,
    round(revenue_usd - coalesce(lag(revenue_usd) OVER (PARTITION BY revenue_month ORDER BY closing_date), 0), 2) AS change_usd
FROM filled""")


ORDER_SETTLEMENT_SQL = _select(TRANSFORM_CTES + """,
totals AS (
    SELECT o.order_id, o.order_status, o.currency, count(p.payment_id) AS payments, o.order_total AS amount_due,
        round(coalesce(sum(p.amount) FILTER (p.currency = o.currency), 0), 2) AS amount_paid,
        count(*) FILTER (p.payment_id IS NOT NULL AND (p.amount IS NULL OR p.currency IS DISTINCT FROM o.currency)) AS unclear
    FROM orders_enriched o
    LEFT JOIN payments_enriched p ON p.order_id = o.order_id AND p.payment_status IS DISTINCT FROM 'failed'
    GROUP BY ALL
)""", """
SELECT order_id, order_status, currency, payments, amount_due, amount_paid,
    round(amount_paid - amount_due, 2) AS balance,
    CASE WHEN amount_due IS NULL OR unclear > 0 THEN 'undetermined' WHEN payments = 0 THEN 'unpaid'
         WHEN round(amount_paid - amount_due, 2) < 0 THEN 'underpaid'
         WHEN round(amount_paid - amount_due, 2) > 0 THEN 'overpaid' ELSE 'paid' END AS settlement
FROM totals""")

CUSTOMER_HISTORY_SQL = _select(_landed_cte("customers") + """,
first_sent AS (
    SELECT * FROM landed_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, _row_hash ORDER BY _loaded_at) = 1
),
known AS (
    SELECT customer_id, email, full_name, country, _loaded_at,
        CASE WHEN marketing_opt_in IS NOT NULL
             THEN lower(trim(marketing_opt_in)) IN ('true', 't', 'yes', 'y', '1', 'on') END AS marketing_opt_in
    FROM (SELECT * FROM first_sent
          QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY _row_hash DESC) = 1)
),
starts AS (
    SELECT * FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w OR full_name IS DISTINCT FROM lag(full_name) OVER w
        OR country IS DISTINCT FROM lag(country) OVER w OR marketing_opt_in IS DISTINCT FROM lag(marketing_opt_in) OVER w
)""", """
SELECT customer_id, row_number() OVER w AS version, email, full_name, country, marketing_opt_in,
    _loaded_at AS valid_from, lead(_loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at)""")

STAR_SCHEMA_SQL = _select(TRANSFORM_CTES + """,
day_rates AS (
    SELECT strptime(date, '%Y-%m-%d')::DATE AS day, quote_currency, CAST(rate AS DOUBLE) AS rate
    FROM landed_fx_rates WHERE base_currency = 'USD' AND CAST(rate AS DOUBLE) > 0
    QUALIFY row_number() OVER (PARTITION BY day, quote_currency ORDER BY _loaded_at DESC, _row_hash DESC) = 1
),
keyed AS (
    SELECT o.*, CASE WHEN o.customer_id IS NULL THEN 'anonymous'
                     WHEN o.customer_id IN (SELECT customer_id FROM customer_dimension) THEN o.customer_id
                     ELSE 'unknown' END AS customer_key
    FROM orders_enriched o
),
facts AS (
    SELECT 'order' AS fact, order_id AS fact_id, order_id, NULL AS product_key, revenue_date AS date_key, currency, net_revenue AS amount FROM orders_enriched
    UNION ALL
    SELECT 'order_item', order_item_id, i.order_id, coalesce(product_sku, 'unknown'), o.revenue_date, o.currency, revenue
    FROM order_items_enriched i LEFT JOIN orders_enriched o ON o.order_id = i.order_id
    UNION ALL
    SELECT 'payment', payment_id, order_id, NULL, processed_date, currency, amount FROM payments_enriched
    UNION ALL
    SELECT 'refund', refund_id, order_id, NULL, refunded_date, currency, refund_amount FROM refunds_enriched
)""", f"""
SELECT f.fact, f.fact_id, f.order_id, coalesce(k.customer_key, 'unknown') AS customer_key, f.product_key, f.date_key, f.amount,
    {_usd('f.amount', 'f.currency', 'r.rate')} AS amount_usd
FROM facts f LEFT JOIN keyed k ON k.order_id = f.order_id
ASOF LEFT JOIN day_rates r ON r.quote_currency = f.currency AND f.date_key >= r.day""")

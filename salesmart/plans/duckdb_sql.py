"""DuckDB statements restating what each warehouse query returns.

Each constant is one self-contained statement over the raw tables registered
as views under their own names (`tracking_events`, `product_catalog`,
`ip_locations`, `currency_url_map`, `exchange_rates`).  They are written the
plain relational way, with ordinary windows and a range join, so that they
check the Spark jobs rather than repeat them.  Audit timestamps cannot be
restated and are left out.
"""

from __future__ import annotations

from salesmart.functions.money import CURRENCY_NAMES, DEFAULT_SHOP, SYMBOL_CODES, URL_RULES
from salesmart.functions.text import UNICODE_WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _quote(UNICODE_WHITESPACE)


def _key(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def _symbol_case() -> str:
    whens = " ".join(f"WHEN {_quote(s)} THEN {_quote(c)}" for s, c in SYMBOL_CODES.items())
    urls = " ".join(
        f"WHEN product_currency = {_quote(s)} AND contains(lower(current_url), {_quote(t.format(shop=DEFAULT_SHOP))}) "
        f"THEN {_quote(c)}"
        for s, t, c in URL_RULES
    )
    return f"COALESCE(CASE product_currency {whens} END, CASE {urls} END)"


def _names_case() -> str:
    whens = " ".join(f"WHEN {_quote(c)} THEN {_quote(n)}" for c, n in CURRENCY_NAMES.items())
    return f"COALESCE(CASE currency_code {whens} END, 'Undefined')"


LINES_CTE = f"""
items AS (
    SELECT e.*, m.product_currency AS url_currency,
           unnest(e.cart_products) AS item, unnest(range(len(e.cart_products))) AS pos
    FROM tracking_events e
    LEFT JOIN currency_url_map m ON e.current_url = m.current_url
    WHERE e.collection = 'checkout_success' AND e.cart_products IS NOT NULL
),
symbols AS (
    SELECT *,
           COALESCE(NULLIF(trim(item.currency, {WS}), ''), NULLIF(trim(url_currency, {WS}), ''),
                    NULLIF(trim(currency, {WS}), '')) AS product_currency,
           trim(item.price, {WS}) AS t
    FROM items
),
lines AS (
    SELECT _id AS event_id, CAST(pos AS INTEGER) AS cart_index,
           regexp_replace(order_id, '\\.0$', '') AS order_id,
           make_timestamp(time_stamp * 1000000) AS order_timestamp,
           user_id_db, email_address, store_id, currency, ip AS ip_address, current_url,
           device_id, user_agent, resolution, price AS raw_price,
           item.product_id AS product_id, item.amount AS order_qty, item.price AS product_price,
           item.currency AS raw_product_currency, product_currency,
           TRY_CAST(CASE
               WHEN product_currency = '￥' AND regexp_matches(t, '^[0-9]{{1,3}}(,[0-9]{{3}})+(\\.00)?$')
                   THEN regexp_replace(replace(t, ',', ''), '\\.00$', '')
               WHEN regexp_matches(t, '٫[0-9]{{2}}$') THEN replace(t, '٫', '.')
               WHEN regexp_matches(t, '^[0-9]{{1,3}}(''[0-9]{{3}})+\\.[0-9]{{2}}$') THEN replace(t, '''', '')
               WHEN regexp_matches(t, ',[0-9]{{2}}$') THEN replace(replace(t, '.', ''), ',', '.')
               WHEN regexp_matches(t, '\\.[0-9]{{2}}$') THEN replace(t, ',', '')
           END AS DECIMAL(18, 2)) AS unit_price,
           {_symbol_case()} AS currency_code,
           export_ts
    FROM symbols
)"""

HOST = "regexp_extract({u}, '^(?:.*?://)?(?:[^/?#@]*@)?([^:/?#]*)', 1)"


def _host(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR starts_with({col}, 'file://') THEN NULL ELSE {HOST.format(u=col)} END"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}, {WS}) = '')"


LINE_COLUMNS = (
    "event_id, cart_index, order_id, order_timestamp, user_id_db, email_address, store_id, currency, "
    "ip_address, current_url, device_id, user_agent, resolution, raw_price, product_id, order_qty, "
    "product_price, raw_product_currency, product_currency, unit_price, currency_code"
)

GEO_SCRUB = " , ".join(
    f"CASE WHEN upper({c}) LIKE '%MISSING%' OR upper({c}) LIKE '%INVALID%' OR upper({c}) LIKE '%ERROR%' "
    f"THEN NULL ELSE {c} END AS {c}"
    for c in ("country_code", "country_name", "region_name", "city_name")
)

STG_LOCATION_CTE = f"""
stg_loc0 AS (
    SELECT ip AS ip_address, {GEO_SCRUB} FROM ip_locations WHERE NOT {_blank('ip')}
),
stg_loc AS (
    SELECT *, {_key("COALESCE(country_code, '') || '|' || COALESCE(region_name, '') || '|' || COALESCE(city_name, '')")}
           AS location_key
    FROM stg_loc0
)"""

DIMS_CTE = f"""
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week, strftime(d, '%A') AS day_name,
           CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofyear(d) AS BIGINT) AS day_of_year,
           CAST(strftime(d, '%U') AS BIGINT) AS week_of_year, CAST(month(d) AS BIGINT) AS month_number,
           strftime(d, '%B') AS month_name, CAST(quarter(d) AS BIGINT) AS quarter_number,
           CAST(year(d) AS BIGINT) AS year_number, dayofweek(d) IN (0, 6) AS is_weekend
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) g(d)
),
dim_currency AS (
    SELECT {_key('currency_code')} AS currency_key, currency_code, {_names_case()} AS currency_name
    FROM (SELECT DISTINCT currency_code FROM lines WHERE NOT {_blank('currency_code')})
),
dim_store AS (
    SELECT {_key('store_id')} AS store_key, store_id
    FROM (SELECT DISTINCT store_id FROM lines WHERE NOT {_blank('store_id')})
),
products AS (
    SELECT DISTINCT candidate_product_id AS product_id, {_key('candidate_product_id')} AS product_key
    FROM product_catalog WHERE candidate_product_id IS NOT NULL
),
obs AS (
    SELECT user_id_db AS customer_id, order_timestamp, max(email_address) AS email_address
    FROM lines WHERE NOT {_blank('user_id_db')} AND order_timestamp IS NOT NULL
    GROUP BY user_id_db, order_timestamp
),
flagged AS (
    SELECT *, (row_number() OVER w = 1 OR email_address IS DISTINCT FROM lag(email_address) OVER w) AS is_new
    FROM obs WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp)
),
versions AS (
    SELECT customer_id, email_address, order_timestamp AS start_date,
           lead(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS next_start
    FROM flagged WHERE is_new
),
dim_customer AS (
    SELECT {_key("customer_id || '|' || CAST(epoch_us(start_date) AS VARCHAR)")} AS customer_key,
           customer_id, email_address, start_date,
           COALESCE(next_start, TIMESTAMP '9999-12-31 00:00:00') AS end_date, next_start IS NULL AS is_current
    FROM versions
    UNION ALL
    SELECT -1, 'UNKNOWN', 'UNKNOWN', TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true
),
ip_lookup AS (
    SELECT ip_address, min(location_key) AS location_key FROM stg_loc GROUP BY ip_address
)"""

FACT_CTE = f"""
grain AS (
    SELECT order_id, product_id, min(order_timestamp) AS order_timestamp, sum(order_qty) AS order_qty,
           CAST(avg(unit_price) AS DOUBLE) AS unit_price,
           CAST(sum(order_qty * unit_price) AS DECIMAL(20, 2)) AS sales_amount,
           {", ".join(
               f"arg_min({c}, (COALESCE(epoch_us(order_timestamp), -9223372036854775807), event_id, cart_index)) "
               f"FILTER (WHERE {c} IS NOT NULL) AS {c}"
               for c in ("user_id_db", "store_id", "currency_code", "ip_address", "current_url")
           )}
    FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
),
fact AS (
    SELECT {_key("g.product_id || '|' || g.order_id")} AS fact_pk, g.order_id, g.product_id,
           COALESCE(p.product_key, -1) AS product_key, COALESCE(c.customer_key, -1) AS customer_key,
           COALESCE(d.date_key, -1) AS date_key, COALESCE(s.store_key, -1) AS store_key,
           COALESCE(cu.currency_key, -1) AS currency_key, COALESCE(l.location_key, -1) AS location_key,
           g.order_timestamp, g.ip_address, g.current_url, g.currency_code, g.order_qty, g.unit_price,
           g.sales_amount, r.rate_to_usd,
           g.unit_price * CAST(r.rate_to_usd AS DOUBLE) AS unit_price_usd,
           CAST(g.sales_amount * r.rate_to_usd AS DOUBLE) AS sales_usd_price
    FROM grain g
    LEFT JOIN products p ON g.product_id = p.product_id
    LEFT JOIN dim_customer c ON c.customer_key <> -1 AND g.user_id_db = c.customer_id
         AND g.order_timestamp >= c.start_date AND g.order_timestamp < c.end_date
    LEFT JOIN dim_date d ON CAST(g.order_timestamp AS DATE) = d.full_date
    LEFT JOIN dim_store s ON g.store_id = s.store_id
    LEFT JOIN dim_currency cu ON g.currency_code = cu.currency_code
    LEFT JOIN ip_lookup l ON g.ip_address = l.ip_address
    LEFT JOIN exchange_rates r ON g.currency_code = r.currency_code
)"""

_PRODUCT_ORDER = "product_name NULLS FIRST, category_name NULLS FIRST, gender NULLS FIRST"
_PLACE_ORDER = "country_name NULLS FIRST, city_name NULLS FIRST"

MART_CTE = f"""
product_attrs AS (
    SELECT product_id,
           first(product_name ORDER BY {_PRODUCT_ORDER}) AS product_name,
           first(category_name ORDER BY {_PRODUCT_ORDER}) AS category_name,
           first(gender ORDER BY {_PRODUCT_ORDER}) AS gender
    FROM (SELECT candidate_product_id AS product_id, name AS product_name, category_name, gender
          FROM product_catalog WHERE candidate_product_id IS NOT NULL)
    GROUP BY product_id
),
place_attrs AS (
    SELECT location_key, first(country_name ORDER BY {_PLACE_ORDER}) AS country_name,
           first(city_name ORDER BY {_PLACE_ORDER}) AS city_name
    FROM stg_loc GROUP BY location_key
),
mart AS (
    SELECT f.fact_pk, f.order_id, f.order_timestamp, d.full_date, d.year_number, d.quarter_number,
           d.month_number, d.month_name, d.day_name, d.is_weekend,
           CASE WHEN f.product_key = -1 THEN 'UNKNOWN' ELSE p.product_id END AS product_id,
           CASE WHEN f.product_key = -1 THEN 'Unknown Product' ELSE p.product_name END AS product_name,
           CASE WHEN f.product_key = -1 THEN 'Undefined' ELSE p.category_name END AS category_name,
           CASE WHEN f.product_key = -1 THEN 'Undefined' ELSE p.gender END AS gender,
           CASE WHEN f.location_key = -1 THEN 'Undefined' ELSE l.country_name END AS country_name,
           CASE WHEN f.location_key = -1 THEN 'Undefined' ELSE l.city_name END AS city_name,
           s.store_id, f.currency_code, cu.currency_name, f.order_qty, f.unit_price, f.sales_amount,
           f.rate_to_usd, f.sales_usd_price
    FROM fact f
    LEFT JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN product_attrs p ON f.product_key <> -1 AND f.product_id = p.product_id
    LEFT JOIN place_attrs l ON f.location_key = l.location_key
    LEFT JOIN dim_store s ON f.store_key = s.store_key
    LEFT JOIN dim_currency cu ON f.currency_key = cu.currency_key
)"""


def statement(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


_ALL = (LINES_CTE, STG_LOCATION_CTE, DIMS_CTE, FACT_CTE)

STAGE_ORDER_LINES = statement(LINES_CTE, select=f"SELECT {LINE_COLUMNS} FROM lines")

PARSE_LINE_PRICES = statement(
    LINES_CTE, select="SELECT event_id, cart_index, product_price, product_currency, unit_price FROM lines"
)

RESOLVE_LINE_CURRENCY = statement(
    LINES_CTE,
    select="SELECT event_id, cart_index, raw_product_currency, current_url, currency, product_currency, "
    "currency_code FROM lines",
)

STAGE_PRODUCTS = """
SELECT candidate_product_id AS product_id, name AS product_name, sku, category_name, category,
       product_type_value, product_type, type_id, collection_id, collection, gender, price, min_price,
       max_price, attribute_set, attribute_set_id, store_code
FROM product_catalog WHERE candidate_product_id IS NOT NULL
"""

STAGE_IP_LOCATIONS = statement(
    STG_LOCATION_CTE,
    select="SELECT ip_address, country_code, country_name, region_name, city_name, location_key FROM stg_loc",
)

STAGE_STORE_DOMAINS = statement(
    LINES_CTE,
    select=f"""SELECT DISTINCT store_id, domain FROM (
        SELECT store_id, {_host('current_url')} AS domain FROM lines
        WHERE NOT {_blank('store_id')} AND current_url IS NOT NULL)
    WHERE domain IS NOT NULL AND domain <> ''""",
)

BUILD_FACT_SALES = statement(*_ALL, select="SELECT * FROM fact")

REVENUE_BY_DOMAIN = statement(
    *_ALL,
    select=f"""SELECT {_host('current_url')} AS domain, sum(sales_usd_price) AS revenue_usd,
               count(DISTINCT order_id) AS order_count FROM fact GROUP BY 1""",
)

MISSING_RATE_EXPOSURE = statement(
    *_ALL,
    select="""SELECT currency_code, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
              CAST(sum(sales_amount) AS DECIMAL(30, 2)) AS local_amount, count(sales_amount) AS priced_lines
              FROM fact WHERE rate_to_usd IS NULL GROUP BY 1""",
)

UNCATALOGUED_PRODUCTS = statement(
    *_ALL,
    select="""SELECT product_id, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
              sum(order_qty) AS units, min(order_timestamp) AS first_sold, max(order_timestamp) AS last_sold
              FROM fact WHERE product_key = -1 GROUP BY 1""",
)

UNLOCATED_SALES_IPS = statement(
    *_ALL,
    select="""SELECT ip_address, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
              max(order_timestamp) AS last_seen FROM fact WHERE location_key = -1 GROUP BY 1""",
)

REVENUE_BY_CUSTOMER = statement(
    *_ALL,
    select="""SELECT c.customer_id, sum(f.sales_usd_price) AS revenue_usd, count(DISTINCT f.order_id) AS order_count,
              count(DISTINCT f.customer_key) AS version_count, min(f.order_timestamp) AS first_order,
              max(f.order_timestamp) AS last_order
              FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
              WHERE f.customer_key <> -1 GROUP BY 1""",
)

CUSTOMER_REPEAT_RATE = statement(
    *_ALL,
    select="""SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
              CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n >= 2) / count(*) END AS repeat_rate
              FROM (SELECT c.customer_id, count(DISTINCT f.order_id) AS n
                    FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key
                    WHERE f.customer_key <> -1 GROUP BY 1)""",
)

REPEATED_ORDER_LINES = statement(
    LINES_CTE,
    select="""SELECT order_id, product_id, count(*) AS line_count, count(DISTINCT event_id) AS event_count,
              count(DISTINCT (event_id, cart_index)) AS cart_positions, sum(order_qty) AS total_qty
              FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
              GROUP BY 1, 2 HAVING count(*) >= 2""",
)

MIXED_CURRENCY_ORDERS = statement(
    LINES_CTE,
    select="""SELECT order_id, product_id, list_sort(list(DISTINCT currency_code) FILTER (WHERE currency_code IS NOT NULL))
                     AS currencies,
                     count(*) AS line_count, count(*) FILTER (WHERE currency_code IS NULL) AS unresolved_lines
              FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
              GROUP BY 1, 2 HAVING count(DISTINCT currency_code) >= 2""",
)

UNPARSED_PRICE_REPORT = statement(
    LINES_CTE,
    select=f"""SELECT product_currency, count(*) AS line_count,
              count(*) FILTER (WHERE unit_price IS NOT NULL) AS parsed,
              count(*) FILTER (WHERE NOT {_blank('product_price')} AND unit_price IS NULL) AS unparsed,
              count(*) FILTER (WHERE {_blank('product_price')}) AS missing
              FROM lines GROUP BY 1""",
)

UNRESOLVED_CURRENCY_REPORT = statement(
    LINES_CTE,
    select=f"""SELECT product_currency, {_host('current_url')} AS domain, count(*) AS line_count,
              count(DISTINCT event_id) AS event_count FROM lines WHERE currency_code IS NULL GROUP BY 1, 2""",
)

REPLAYED_CHECKOUTS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT _id) AS document_count,
       count(*) - count(DISTINCT _id) AS exact_repeats, min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM (SELECT regexp_replace(order_id, '\\.0$', '') AS order_id, _id, time_stamp FROM tracking_events
      WHERE collection = 'checkout_success')
WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT = statement(
    LINES_CTE,
    select="""SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS line_count,
              count(*) FILTER (WHERE epoch_us(export_ts) - epoch_us(order_timestamp) > 86400000000)
                  AS late_lines,
              count(*) FILTER (WHERE epoch_us(export_ts) - epoch_us(order_timestamp) > 86400000000)
                  / count(*) AS late_share,
              max(epoch_us(export_ts) - epoch_us(order_timestamp)) / 3600000000.0 AS max_delay_hours
              FROM lines WHERE order_timestamp IS NOT NULL GROUP BY 1""",
)

IP_LOOKUP_QUALITY = f"""
WITH raw AS (SELECT * FROM ip_locations),
{STG_LOCATION_CTE.strip()},
geo AS (SELECT ip_address, count(*) AS n,
               count(DISTINCT (country_code, country_name, region_name, city_name)) AS variants,
               count(DISTINCT CASE WHEN country_code IS NULL THEN '<n>' ELSE country_code END || '|' ||
                     CASE WHEN country_name IS NULL THEN '<n>' ELSE country_name END || '|' ||
                     CASE WHEN region_name IS NULL THEN '<n>' ELSE region_name END || '|' ||
                     CASE WHEN city_name IS NULL THEN '<n>' ELSE city_name END) AS distinct_geo
        FROM stg_loc GROUP BY 1)
SELECT (SELECT count(*) FROM raw) AS total_rows,
       (SELECT count(*) FROM raw WHERE {_blank('ip')}) AS blank_ip_rows,
       (SELECT count(*) FROM raw WHERE
            upper(country_code) LIKE '%MISSING%' OR upper(country_code) LIKE '%INVALID%' OR upper(country_code) LIKE '%ERROR%'
         OR upper(country_name) LIKE '%MISSING%' OR upper(country_name) LIKE '%INVALID%' OR upper(country_name) LIKE '%ERROR%'
         OR upper(region_name) LIKE '%MISSING%' OR upper(region_name) LIKE '%INVALID%' OR upper(region_name) LIKE '%ERROR%'
         OR upper(city_name) LIKE '%MISSING%' OR upper(city_name) LIKE '%INVALID%' OR upper(city_name) LIKE '%ERROR%')
           AS junk_rows,
       (SELECT count(*) FROM geo WHERE n > 1) AS repeated_ips,
       (SELECT count(*) FROM geo WHERE distinct_geo > 1) AS conflicting_ips,
       (SELECT count(*) FROM stg_loc WHERE COALESCE(country_code, '') = '' AND COALESCE(country_name, '') = ''
            AND COALESCE(region_name, '') = '' AND COALESCE(city_name, '') = '') AS empty_geography_rows
"""

_MART = (*_ALL, MART_CTE)

BUILD_SALES_MART = statement(*_MART, select="SELECT * FROM mart")

TOTAL_REVENUE = statement(
    *_MART,
    select="""SELECT sum(sales_usd_price) AS total_revenue_usd, count(*) AS line_count,
              count(sales_usd_price) AS priced_line_count FROM mart""",
)

TOTAL_ORDERS = statement(
    *_MART, select="SELECT count(DISTINCT order_id) AS total_orders, count(*) AS total_lines FROM mart"
)

REVENUE_BY_CURRENCY = statement(
    *_MART,
    select="""SELECT currency_code, sum(sales_usd_price) AS revenue_usd,
              CAST(sum(sales_amount) AS DECIMAL(30, 2)) AS revenue_local, count(*) AS line_count,
              count(DISTINCT order_id) AS order_count FROM mart GROUP BY 1""",
)

REVENUE_BY_COUNTRY = statement(
    *_MART,
    select="""SELECT country_name, sum(sales_usd_price) AS revenue_usd, count(DISTINCT order_id) AS order_count
              FROM mart GROUP BY 1""",
)

REVENUE_BY_DAY = statement(
    *_MART,
    select="""SELECT full_date, sum(sales_usd_price) AS revenue_usd, count(DISTINCT order_id) AS order_count,
              count(*) AS line_count FROM mart GROUP BY 1""",
)

REVENUE_BY_MONTH = statement(
    *_MART,
    select="""SELECT year_number, month_number, min(month_name) AS month_name, sum(sales_usd_price) AS revenue_usd,
              count(DISTINCT order_id) AS order_count FROM mart GROUP BY 1, 2""",
)

REVENUE_BY_CATEGORY = statement(
    *_MART,
    select="""SELECT category_name, gender, sum(sales_usd_price) AS revenue_usd, sum(order_qty) AS units,
              count(DISTINCT order_id) AS order_count FROM mart GROUP BY 1, 2""",
)

REVENUE_BY_WEEKDAY = statement(
    *_MART,
    select="""SELECT day_name, is_weekend, sum(sales_usd_price) AS revenue_usd,
              count(DISTINCT order_id) AS order_count, count(DISTINCT full_date) AS day_count
              FROM mart GROUP BY 1, 2""",
)

REVENUE_BY_STORE = statement(
    *_MART,
    select="""SELECT store_id, sum(sales_usd_price) AS revenue_usd, count(DISTINCT order_id) AS order_count
              FROM mart GROUP BY 1""",
)

TOP_PRODUCTS = statement(
    *_MART,
    select="""SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC NULLS LAST, product_id) AS INTEGER) AS rank,
                     product_id, product_name, revenue_usd, units
              FROM (SELECT product_id, min(product_name) AS product_name, sum(sales_usd_price) AS revenue_usd,
                           sum(order_qty) AS units
                    FROM mart WHERE product_id IS NOT NULL AND product_id <> 'UNKNOWN' GROUP BY 1)
              QUALIFY rank <= 10""",
)

AVERAGE_ORDER_VALUE_BY_COUNTRY = statement(
    *_MART,
    select="""SELECT country_name, count(*) AS orders, avg(v) AS avg_order_value_usd, sum(v) AS revenue_usd
              FROM (SELECT country_name, order_id, sum(sales_usd_price) AS v FROM mart GROUP BY 1, 2)
              WHERE v IS NOT NULL GROUP BY 1""",
)

FACT_CONSERVATION_AUDIT = statement(
    *_MART,
    select="""SELECT (SELECT sum(order_qty) FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL) AS line_qty,
              (SELECT CAST(sum(order_qty * unit_price) AS DECIMAL(30, 2)) FROM lines
                 WHERE order_id IS NOT NULL AND product_id IS NOT NULL) AS line_amount,
              (SELECT count(*) FROM fact) AS fact_rows, (SELECT sum(order_qty) FROM fact) AS fact_qty,
              (SELECT CAST(sum(sales_amount) AS DECIMAL(30, 2)) FROM fact) AS fact_amount,
              (SELECT count(*) FROM mart) AS mart_rows, (SELECT sum(order_qty) FROM mart) AS mart_qty,
              (SELECT CAST(sum(sales_amount) AS DECIMAL(30, 2)) FROM mart) AS mart_amount""",
)

BY_QUERY = {
    "build_sales_mart": BUILD_SALES_MART,
    "total_revenue": TOTAL_REVENUE,
    "total_orders": TOTAL_ORDERS,
    "revenue_by_currency": REVENUE_BY_CURRENCY,
    "revenue_by_country": REVENUE_BY_COUNTRY,
    "revenue_by_day": REVENUE_BY_DAY,
    "revenue_by_month": REVENUE_BY_MONTH,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY,
    "revenue_by_store": REVENUE_BY_STORE,
    "top_products": TOP_PRODUCTS,
    "average_order_value_by_country": AVERAGE_ORDER_VALUE_BY_COUNTRY,
    "fact_conservation_audit": FACT_CONSERVATION_AUDIT,
    "stage_order_lines": STAGE_ORDER_LINES,
    "parse_line_prices": PARSE_LINE_PRICES,
    "resolve_line_currency": RESOLVE_LINE_CURRENCY,
    "stage_products": STAGE_PRODUCTS,
    "stage_ip_locations": STAGE_IP_LOCATIONS,
    "stage_store_domains": STAGE_STORE_DOMAINS,
    "build_fact_sales": BUILD_FACT_SALES,
    "revenue_by_domain": REVENUE_BY_DOMAIN,
    "missing_rate_exposure": MISSING_RATE_EXPOSURE,
    "uncatalogued_products": UNCATALOGUED_PRODUCTS,
    "unlocated_sales_ips": UNLOCATED_SALES_IPS,
    "revenue_by_customer": REVENUE_BY_CUSTOMER,
    "customer_repeat_rate": CUSTOMER_REPEAT_RATE,
    "repeated_order_lines": REPEATED_ORDER_LINES,
    "mixed_currency_orders": MIXED_CURRENCY_ORDERS,
    "unparsed_price_report": UNPARSED_PRICE_REPORT,
    "unresolved_currency_report": UNRESOLVED_CURRENCY_REPORT,
    "replayed_checkouts": REPLAYED_CHECKOUTS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "ip_lookup_quality": IP_LOOKUP_QUALITY,
}

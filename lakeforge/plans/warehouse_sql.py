"""Reference SQL (DuckDB dialect) stating what the order warehouse queries return."""

_PURCHASE_DATE = "CAST(TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE)"

ITEMS_LEFT_JOIN_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.price, o.customer_id, o.order_status,
       o.order_purchase_timestamp
FROM shop_order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id"""

SALES_JOIN_CHAIN_SQL = """
SELECT i.order_id, i.order_item_id, i.price, c.customer_city, c.customer_state,
       p.product_category_name, s.seller_city, s.seller_state, o.order_purchase_timestamp
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON i.product_id = p.product_id
JOIN shop_sellers s ON i.seller_id = s.seller_id"""

ROW_COUNTS_SQL = """
WITH t AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
  UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
  UNION ALL SELECT 'shop_products', count(*) FROM shop_products
  UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
)
SELECT table_name, CAST(n AS BIGINT) AS rows FROM t
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT) FROM t"""

DATE_DIM_OBSERVED_SQL = f"""
SELECT DISTINCT {_PURCHASE_DATE} AS date_key, CAST(day({_PURCHASE_DATE}) AS INTEGER) AS day,
       CAST(month({_PURCHASE_DATE}) AS INTEGER) AS month,
       CAST(year({_PURCHASE_DATE}) AS INTEGER) AS year
FROM shop_orders WHERE {_PURCHASE_DATE} IS NOT NULL"""

ORDER_WAREHOUSE_SQL = f"""
WITH rows_ AS (
  SELECT i.*, {_PURCHASE_DATE} AS date_key
  FROM shop_order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
)
SELECT order_id, order_item_id, product_id, seller_id, date_key, price FROM rows_ r
WHERE product_id IN (SELECT product_id FROM shop_products)
  AND seller_id IN (SELECT seller_id FROM shop_sellers)
  AND date_key IN (SELECT {_PURCHASE_DATE} FROM shop_orders)"""

ORDER_WAREHOUSE_WIDE_SQL = """
WITH o AS (
  SELECT * FROM shop_orders WHERE COLUMNS(*) IS NOT NULL
),
i AS (
  SELECT * FROM shop_order_items WHERE COLUMNS(*) IS NOT NULL
)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
       i.price * i.order_item_id AS total_amount, o.customer_id,
       TRY_STRPTIME(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_ts,
       TRY_STRPTIME(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered_ts
FROM i LEFT JOIN o ON i.order_id = o.order_id"""

SELLER_DIM_LOOKUP_SQL = """
SELECT i.order_id, i.order_item_id, i.seller_id,
       CASE WHEN s.seller_id IS NULL THEN 'unknown' ELSE s.seller_city END AS seller_city,
       CASE WHEN s.seller_id IS NULL THEN 'unknown' ELSE s.seller_state END AS seller_state
FROM shop_order_items i LEFT JOIN shop_sellers s ON i.seller_id = s.seller_id"""


def _describe(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"""
SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean,
       stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25,
       quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max
FROM {source} WHERE {c} IS NOT NULL AND NOT isnan({v})""")
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _describe("shop_order_items", ["order_item_id", "price", "freight_value"])

PROFILE_DATASET_SQL = "WITH kept AS (SELECT DISTINCT * FROM shop_products " \
    "WHERE NOT (product_id IS NULL AND product_category_name IS NULL " \
    "AND product_name_length IS NULL AND product_photos_qty IS NULL " \
    "AND product_weight_g IS NULL) AND product_photos_qty > 3) " + _describe(
        "kept", ["product_name_length", "product_photos_qty", "product_weight_g"])

INCREMENTAL_ORDER_PULL_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
      > TIMESTAMP '2018-06-30 23:59:59'"""


SALES_ROLLUP_SQL = """
WITH sold AS (
  SELECT i.order_id, i.price, i.freight_value, p.category, c.customer_state AS state,
         strftime(try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_order_items i JOIN shop_orders o USING (order_id) JOIN shop_customers c USING (customer_id)
  JOIN (SELECT DISTINCT product_id, product_category_name AS category FROM shop_products) p USING (product_id)
  JOIN shop_sellers s USING (seller_id)
)
SELECT 'total' AS level, NULL AS month, NULL AS category, NULL AS state, count(*) AS items,
       count(DISTINCT order_id) AS orders, sum(price) AS revenue, sum(freight_value) AS freight FROM sold
UNION ALL
SELECT 'month', month, NULL, NULL, count(*), count(DISTINCT order_id), sum(price), sum(freight_value) FROM sold GROUP BY month
UNION ALL
SELECT 'category', month, category, NULL, count(*), count(DISTINCT order_id), sum(price), sum(freight_value)
FROM sold GROUP BY month, category
UNION ALL
SELECT 'state', month, category, state, count(*), count(DISTINCT order_id), sum(price), sum(freight_value)
FROM sold GROUP BY month, category, state"""

BUYER_COHORTS_SQL = """
WITH bought AS (
  SELECT customer_unique_id AS buyer,
         CAST(date_trunc('month', try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
  FROM shop_orders JOIN shop_customers USING (customer_id)
),
firsts AS (SELECT buyer, min(month) AS cohort_month FROM bought GROUP BY buyer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts WHERE cohort_month IS NOT NULL GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(DISTINCT buyer) AS buyers, count(*) AS orders, cohort_size, count(DISTINCT buyer) / cohort_size AS retention
FROM bought JOIN firsts USING (buyer) JOIN sizes USING (cohort_month)
WHERE month IS NOT NULL
GROUP BY cohort_month, months_later, cohort_size"""

DELIVERY_TIMES_SQL = """
WITH done AS (
  SELECT order_id, customer_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS bought,
         try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered,
         try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS promised
  FROM shop_orders
),
parcels AS (
  SELECT seller_state, customer_state, epoch(delivered - bought) / 86400 AS days,
         coalesce(CAST(delivered AS DATE) > CAST(promised AS DATE), false) AS is_late
  FROM (SELECT DISTINCT order_id, seller_id FROM shop_order_items) JOIN done USING (order_id)
  JOIN shop_customers USING (customer_id) JOIN shop_sellers USING (seller_id)
  WHERE bought IS NOT NULL AND delivered IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS parcels, avg(days) AS avg_days, quantile_cont(days, 0.9) AS p90_days,
       count(*) FILTER (is_late) AS late, count(*) FILTER (is_late) / count(*) AS late_share
FROM parcels GROUP BY seller_state, customer_state"""

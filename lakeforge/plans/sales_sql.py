"""Reference SQL (DuckDB dialect) stating what the sales cleaning queries return."""

_TEXT = ["transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method",
         "location", "transaction_date"]

SENTINELS_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('ERROR', 'UNKNOWN', '') THEN NULL ELSE {c} END AS {c}" for c in _TEXT
) + " FROM sales_raw"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END")


_DATE = ("CASE WHEN regexp_matches(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
         "THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END")

COERCE_TYPES_SQL = f"""
SELECT transaction_id, item, {_num('quantity')} AS quantity,
       {_num('price_per_unit')} AS price_per_unit, {_num('total_spent')} AS total_spent,
       payment_method, location, {_DATE} AS transaction_date
FROM sales_raw"""

_TYPED = f"""
nulled AS ({SENTINELS_TO_NULL_SQL}),
typed AS (
  SELECT transaction_id, item, {_num('quantity')} AS quantity,
         {_num('price_per_unit')} AS price_per_unit, payment_method, location,
         {_DATE} AS transaction_date
  FROM nulled
),
stats AS (
  SELECT quantile_cont(quantity, 0.5) AS q_med, quantile_cont(price_per_unit, 0.5) AS p_med
  FROM typed
),
modes AS (
  SELECT (SELECT payment_method FROM typed WHERE payment_method IS NOT NULL
          GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1) AS pay_mode,
         (SELECT location FROM typed WHERE location IS NOT NULL
          GROUP BY location ORDER BY count(*) DESC, location LIMIT 1) AS loc_mode
)"""

IMPUTE_MEDIAN_SQL = f"""WITH {_TYPED}
SELECT transaction_id, coalesce(quantity, q_med) AS quantity,
       coalesce(price_per_unit, p_med) AS price_per_unit
FROM typed, stats"""

IMPUTE_MODE_SQL = f"""WITH {_TYPED}
SELECT transaction_id, coalesce(item, 'Unknown') AS item,
       coalesce(payment_method, pay_mode) AS payment_method,
       coalesce(location, loc_mode) AS location
FROM typed, modes"""

_CLEAN = f"""{_TYPED},
clean AS (
  SELECT transaction_id, coalesce(item, 'Unknown') AS item,
         coalesce(quantity, q_med) AS quantity, coalesce(price_per_unit, p_med) AS price_per_unit,
         coalesce(quantity, q_med) * coalesce(price_per_unit, p_med) AS total_spent,
         coalesce(payment_method, pay_mode) AS payment_method,
         coalesce(location, loc_mode) AS location, transaction_date,
         CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM typed, stats, modes
  WHERE transaction_date IS NOT NULL
)"""

CLEAN_SALES_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

SALES_BY_SEASON_SQL = f"""WITH {_CLEAN}
SELECT season, item, CAST(count(*) AS BIGINT) AS transactions, sum(quantity) AS units,
       sum(total_spent) AS revenue
FROM clean GROUP BY season, item"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'string' AS data_type, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count FROM sales_raw" for c in _TEXT)

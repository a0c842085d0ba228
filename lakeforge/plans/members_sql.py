"""Reference SQL (DuckDB dialect) stating what the customer history queries return."""

_CHANGED = ("(h.name IS DISTINCT FROM s.name OR h.email IS DISTINCT FROM s.email "
            "OR h.phone_number IS DISTINCT FROM s.phone_number "
            "OR h.address IS DISTINCT FROM s.address)")

_VALID = """
valid AS (
  SELECT * FROM member_updates WHERE customer_id IN (
    SELECT customer_id FROM member_updates WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) = 1)
),
cur AS (SELECT * FROM member_history WHERE is_current)"""

DETECT_CHANGES_SQL = f"""
SELECT h.customer_id, h.address AS old_address, s.address AS new_address,
       h.email AS old_email, s.email AS new_email
FROM member_history h JOIN member_updates s ON h.customer_id = s.customer_id
WHERE h.is_current AND {_CHANGED}"""

SCD2_CLOSE_SQL = f"""WITH {_VALID}
SELECT h.customer_id, h.name, h.email, h.phone_number, h.address, h.join_date, h.start_date,
       DATE '2025-06-01' AS end_date, false AS is_current
FROM cur h JOIN valid s ON h.customer_id = s.customer_id WHERE {_CHANGED}"""

_MERGED = f"""{_VALID},
merged AS (
  SELECT * FROM member_history WHERE NOT is_current
  UNION ALL
  SELECT h.* FROM cur h LEFT JOIN valid s ON h.customer_id = s.customer_id
  WHERE s.customer_id IS NULL OR NOT {_CHANGED}
  UNION ALL
  SELECT h.customer_id, h.name, h.email, h.phone_number, h.address, h.join_date, h.start_date,
         DATE '2025-06-01', false
  FROM cur h JOIN valid s ON h.customer_id = s.customer_id WHERE {_CHANGED}
  UNION ALL
  SELECT s.customer_id, s.name, s.email, s.phone_number, s.address, s.join_date,
         DATE '2025-06-01', CAST(NULL AS DATE), true
  FROM valid s LEFT JOIN cur h ON h.customer_id = s.customer_id
  WHERE h.customer_id IS NULL OR {_CHANGED}
)"""

SCD2_MERGE_SQL = f"WITH {_MERGED} SELECT * FROM merged"

SCD2_CURRENT_SQL = f"""WITH {_MERGED}
SELECT customer_id, name, email, phone_number, address, start_date FROM merged
WHERE is_current"""

_NEW = """
new_rows AS (
  SELECT customer_id, arg_min(name, address) AS name, arg_min(email, address) AS email,
         min(address) AS address
  FROM member_updates
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM member_history)
  GROUP BY customer_id
)"""

INSERT_IF_ABSENT_SQL = f"WITH {_NEW} SELECT * FROM new_rows"

APPEND_WITH_IDS_SQL = f"""WITH {_NEW}
SELECT CAST(coalesce((SELECT max(customer_id) FROM member_history), 0)
            + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS new_id,
       customer_id, name
FROM new_rows"""

LOOKUP_FIRST_SQL = """
SELECT name, arg_min(customer_id, (customer_id, start_date)) AS customer_id,
       arg_min(start_date, (customer_id, start_date)) AS start_date,
       arg_min(email, (customer_id, start_date)) AS email
FROM member_history WHERE name IN (SELECT name FROM member_updates)
GROUP BY name"""

STAGING_CSV_ROUNDTRIP_SQL = "SELECT * FROM member_updates"

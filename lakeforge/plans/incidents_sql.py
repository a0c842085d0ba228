"""Reference SQL (DuckDB dialect) stating what the incident queries return.

Each statement reads the raw tables by name (``incident_feed``, ``call_messages``,
``city_points``) and is used by the test suite to check the Spark jobs.
"""

_FEED_COLUMNS = ["source", "city", "country", "incident_id", "incident_type", "incident_date",
                 "latitude", "longitude", "ingestion_timestamp", "street_name",
                 "outcome_status", "incident_time", "priority", "response_time", "status"]

_HAS_COORDS = ("(latitude IS NOT NULL AND longitude IS NOT NULL "
               "AND NOT isnan(latitude) AND NOT isnan(longitude))")

SILVER_CTES = f"""
with_id AS (
  SELECT * FROM incident_feed
  WHERE incident_id IS NOT NULL AND trim(incident_id) NOT IN ('', 'nan', 'None')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY
    (latitude IS NOT NULL AND longitude IS NOT NULL) DESC, ingestion_timestamp DESC,
    {", ".join(c + " ASC NULLS LAST" for c in _FEED_COLUMNS)}) AS rn
  FROM with_id
),
silver AS (
  SELECT incident_id, source, city, country, incident_type,
    upper(trim(incident_type, ' ')) AS incident_type_clean,
    incident_date,
    CASE WHEN regexp_matches(incident_date, '^[0-9]+(\\.[0-9]*)?$')
         THEN CAST(epoch_ms(TRY_CAST(regexp_extract(incident_date, '^([0-9]+)', 1) AS BIGINT)) AS DATE)
         ELSE coalesce(TRY_CAST(trim(incident_date) AS DATE),
                       CAST(TRY_CAST(trim(incident_date) AS TIMESTAMP) AS DATE))
    END AS incident_date_clean,
    latitude, longitude, ingestion_timestamp, street_name, outcome_status, incident_time,
    priority, response_time, status
  FROM ranked WHERE rn = 1 AND {_HAS_COORDS}
)"""

STAR_CTES = SILVER_CTES + """,
type_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY incident_type_clean ASC NULLS LAST,
                                          source ASC NULLS LAST) AS BIGINT) AS type_id,
         incident_type_clean AS type_name, source AS category
  FROM (SELECT DISTINCT incident_type_clean, source FROM silver)
),
loc_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY city ASC NULLS LAST) AS BIGINT) AS location_id, city
  FROM (SELECT DISTINCT city FROM silver)
),
fact AS (
  SELECT s.incident_id, s.incident_date_clean AS incident_date, t.type_id, l.location_id,
         s.latitude, s.longitude
  FROM silver s
  JOIN type_dim t ON s.incident_type_clean = t.type_name AND s.source = t.category
  JOIN loc_dim l ON s.city = l.city
),
star AS (
  SELECT f.incident_id, f.incident_date, t.type_name, t.category AS source, l.city,
         f.latitude, f.longitude
  FROM fact f LEFT JOIN type_dim t USING (type_id) LEFT JOIN loc_dim l USING (location_id)
)"""

CALLS_CTES = """
msg AS (
  SELECT "partition", "offset", CAST(decode(value) AS VARCHAR) AS v FROM call_messages
),
calls AS (
  SELECT "partition", "offset",
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.call_id') END AS call_id,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.incident_type') END AS incident_type,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.timestamp') END AS "timestamp",
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.location.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.location.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.priority') END AS priority,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.status') END AS status,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.precinct') END AS precinct,
    CASE WHEN json_valid(v) THEN json_extract_string(v, '$.description') END AS description,
    CASE WHEN json_valid(v) THEN TRY_CAST(json_extract_string(v, '$.response_time') AS INTEGER) END AS response_time
  FROM msg
),
parsed AS (
  SELECT *, CAST(TRY_CAST("timestamp" AS TIMESTAMP) AS DATE) AS incident_date,
         CAST(hour(TRY_CAST("timestamp" AS TIMESTAMP)) AS INTEGER) AS incident_hour
  FROM calls
),
live AS (
  SELECT "partition", "offset", call_id AS incident_id, incident_date, incident_type
  FROM parsed
)"""


def _bucket(col: str) -> str:
    u = f"upper({col})"
    return (f"CASE WHEN {u} LIKE '%THEFT%' THEN 'THEFT' WHEN {u} LIKE '%ASSAULT%' THEN 'ASSAULT' "
            f"WHEN {u} LIKE '%NOISE%' THEN 'NOISE COMPLAINT' "
            f"WHEN {u} LIKE '%BURGLARY%' THEN 'BURGLARY' ELSE {u} END")


_CITY_BUCKETS = f"""
bucketed AS (
  SELECT city, {_bucket('type_name')} AS bucket FROM star WHERE city IS NOT NULL
  UNION ALL
  SELECT 'New_York' AS city, {_bucket('incident_type')} AS bucket FROM live
),
city_counts AS (
  SELECT city, bucket, count(*) AS n FROM bucketed GROUP BY city, bucket
)"""

SILVER_INCIDENTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"

INCIDENT_TYPE_DIM_SQL = f"WITH {STAR_CTES} SELECT * FROM type_dim"

LOCATION_DIM_SQL = f"WITH {STAR_CTES} SELECT * FROM loc_dim"

INCIDENT_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"

STAR_VIEW_SQL = f"WITH {STAR_CTES} SELECT * FROM star"

CITY_TYPE_COUNTS_SQL = f"""WITH {STAR_CTES}, {CALLS_CTES}, {_CITY_BUCKETS}
SELECT city, bucket AS incident_type, CAST(n AS BIGINT) AS incident_count FROM city_counts"""

CITY_SUMMARY_SQL = f"""WITH {STAR_CTES}, {CALLS_CTES}, {_CITY_BUCKETS},
ranked_buckets AS (
  SELECT city, bucket, n, sum(n) OVER (PARTITION BY city) AS total,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, bucket ASC NULLS LAST) AS r
  FROM city_counts
)
SELECT replace(r.city, '_', ' ') AS city,
       coalesce(p.latitude, 0.0) AS latitude, coalesce(p.longitude, 0.0) AS longitude,
       CAST(r.total AS BIGINT) AS total_incidents, r.bucket AS top_incident,
       CAST(r.n AS BIGINT) AS top_incident_count,
       '<b>' || replace(r.city, '_', ' ') || '</b><br>(' || r.bucket || ')' AS label
FROM ranked_buckets r LEFT JOIN city_points p ON r.city = p.city
WHERE r.r = 1"""

_UNION = """
both_sides AS (
  SELECT incident_id, incident_date FROM fact
  UNION ALL
  SELECT incident_id, incident_date FROM live
)"""

INCIDENT_KPIS_SQL = f"""WITH {STAR_CTES}, {CALLS_CTES}, {_UNION}
SELECT CAST(count(*) AS BIGINT) AS total_incidents, max(incident_date) AS latest_date
FROM both_sides"""

DAILY_COUNTS_SQL = f"""WITH {STAR_CTES}, {CALLS_CTES}, {_UNION}
SELECT incident_date, CAST(count(incident_id) AS BIGINT) AS incident_count
FROM both_sides GROUP BY incident_date ORDER BY incident_date ASC NULLS LAST"""

TOP_TYPES_SQL = f"""WITH {STAR_CTES}, {CALLS_CTES},
rows_ AS (
  SELECT {_bucket('type_name')} AS bucket FROM star
  UNION ALL SELECT {_bucket('incident_type')} FROM live
),
counts AS (SELECT bucket, count(*) AS n FROM rows_ WHERE bucket IS NOT NULL GROUP BY bucket)
SELECT CAST(row_number() OVER (ORDER BY n DESC, bucket ASC) AS INTEGER) AS rank,
       bucket AS incident_type, CAST(n AS BIGINT) AS incident_count
FROM counts ORDER BY n DESC, bucket ASC LIMIT 10"""

DAILY_TYPE_SOURCE_SQL = f"""WITH {SILVER_CTES}
SELECT incident_date_clean AS incident_date, incident_type_clean AS incident_type, source,
       CAST(year(incident_date_clean) AS INTEGER) AS year,
       CAST(month(incident_date_clean) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS incident_count,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM silver GROUP BY incident_date_clean, incident_type_clean, source"""

SOURCE_EXTENT_SQL = f"""WITH {SILVER_CTES}
SELECT source, CAST(count(*) AS BIGINT) AS incident_count,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM silver GROUP BY source"""

INCIDENTS_IN_PERIOD_SQL = f"""WITH {SILVER_CTES}
SELECT incident_id, source, city, incident_type_clean, incident_date_clean FROM silver
WHERE incident_date_clean >= DATE '2025-03-01' AND incident_date_clean < DATE '2025-04-01'"""

CITY_VALUE_COUNTS_SQL = """
SELECT city AS value, CAST(count(*) AS BIGINT) AS count FROM incident_feed
WHERE city IS NOT NULL GROUP BY city ORDER BY count DESC, value ASC"""

INCIDENT_QUALITY_REPORT_SQL = f"""WITH {STAR_CTES},
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE incident_id IS NULL OR incident_date IS NULL OR type_id IS NULL
                     OR location_id IS NULL) AS n_null,
    count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR latitude NOT BETWEEN 20 AND 50
                     OR longitude IS NULL OR isnan(longitude)
                     OR longitude NOT BETWEEN -130 AND -60) AS n_out
  FROM fact
)
SELECT 'not_empty' AS "check", 'critical' AS severity, CAST(n AS BIGINT) AS bad_rows,
       n > 0 AS passed, n > 0 AND n_null = 0 AS overall_pass FROM c
UNION ALL SELECT 'required', 'critical', CAST(n_null AS BIGINT), n_null = 0,
       n > 0 AND n_null = 0 FROM c
UNION ALL SELECT 'bounds', 'warning', CAST(n_out AS BIGINT), true, n > 0 AND n_null = 0 FROM c"""

GOLD_STAR_SQL = f"""WITH {STAR_CTES}
SELECT 'silver' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM silver
UNION ALL SELECT 'dim_incident_type', CAST(count(*) AS BIGINT) FROM type_dim
UNION ALL SELECT 'dim_location', CAST(count(*) AS BIGINT) FROM loc_dim
UNION ALL SELECT 'fact_incidents', CAST(count(*) AS BIGINT) FROM fact"""

FACT_MONTH_RELOAD_SQL = f"""WITH {STAR_CTES}
SELECT strftime(incident_date, '%Y-%m') AS month, incident_id, incident_date, type_name,
       source, city, latitude, longitude
FROM star"""

BRONZE_ALL_FORMATS_SQL = """
SELECT 'csv' AS format, CAST(count(*) AS BIGINT) AS rows FROM incident_feed
UNION ALL SELECT 'json', CAST(count(*) AS BIGINT) FROM incident_feed
UNION ALL SELECT 'parquet', CAST(count(*) AS BIGINT) FROM incident_feed"""

SILVER_LOSS_BY_SOURCE_SQL = f"""WITH {SILVER_CTES},
read_ AS (
  SELECT source, count(*) AS rows_read,
         count(*) FILTER (WHERE incident_id IS NULL
                          OR trim(incident_id, ' ') IN ('', 'nan', 'None')) AS missing_id
  FROM incident_feed GROUP BY source
),
kept AS (SELECT source, count(*) AS rows_kept FROM silver GROUP BY source)
SELECT r.source, CAST(rows_read AS BIGINT) AS rows_read, CAST(missing_id AS BIGINT) AS missing_id,
       CAST(coalesce(rows_kept, 0) AS BIGINT) AS rows_kept,
       CAST(rows_read - missing_id - coalesce(rows_kept, 0) AS BIGINT) AS other_drops
FROM read_ r LEFT JOIN kept k ON r.source = k.source"""

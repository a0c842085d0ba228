"""Reference SQL (DuckDB dialect) stating what the call reports return."""

from lakeforge.plans.incidents_sql import CALLS_CTES

CALL_PARSE_SQL = f"""WITH {CALLS_CTES}
SELECT "partition", "offset", call_id, incident_type, "timestamp", latitude, longitude,
       priority, status, precinct, description, response_time, incident_date, incident_hour
FROM parsed"""

LIVE_CALLS_SQL = f"""WITH {CALLS_CTES}
SELECT "partition", "offset", call_id AS incident_id, incident_date, incident_type,
       CAST(NULL AS VARCHAR) AS location_zip, latitude, longitude,
       1 AS incident_count, 0 AS avg_response_time
FROM parsed"""

HOURLY_TRENDS_SQL = f"""WITH {CALLS_CTES}
SELECT incident_date, incident_hour, incident_type, CAST(count(*) AS BIGINT) AS call_count
FROM parsed GROUP BY ALL"""

TYPE_DISTRIBUTION_SQL = f"""WITH {CALLS_CTES}
SELECT incident_type, CAST(count(*) AS BIGINT) AS call_count,
       count(*) / sum(count(*)) OVER () AS share
FROM parsed GROUP BY incident_type"""

HOTSPOTS_SQL = f"""WITH {CALLS_CTES},
c AS (
  SELECT round(latitude, 2) AS latitude, round(longitude, 2) AS longitude, count(*) AS n
  FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, latitude, longitude) AS INTEGER) AS rank,
       latitude, longitude, CAST(n AS BIGINT) AS call_count
FROM c ORDER BY n DESC, latitude, longitude LIMIT 5"""

CALLS_BY_WEEK_SQL = f"""WITH {CALLS_CTES}
SELECT date_trunc('week', TRY_CAST("timestamp" AS TIMESTAMP)) AS week_start,
       CAST(count(*) AS BIGINT) AS call_count
FROM parsed GROUP BY 1"""

CALLS_BY_DAY_SQL = f"""WITH {CALLS_CTES}
SELECT date_trunc('day', TRY_CAST("timestamp" AS TIMESTAMP)) AS day_start,
       CAST(count(*) AS BIGINT) AS call_count
FROM parsed GROUP BY 1"""

CALLS_BY_MONTH_SQL = f"""WITH {CALLS_CTES}
SELECT date_trunc('month', TRY_CAST("timestamp" AS TIMESTAMP)) AS month_start,
       CAST(count(*) AS BIGINT) AS call_count
FROM parsed GROUP BY 1"""

PEAK_HOURS_SQL = f"""WITH {CALLS_CTES},
c AS (SELECT incident_hour AS hour, count(*) AS n FROM parsed
      WHERE incident_hour IS NOT NULL GROUP BY 1)
SELECT hour, CAST(n AS BIGINT) AS call_count,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS hour_rank FROM c"""

RESPONSE_BY_PRECINCT_SQL = f"""WITH {CALLS_CTES}
SELECT precinct, CAST(count(response_time) AS BIGINT) AS call_count,
       avg(response_time) AS avg_response_time
FROM parsed GROUP BY precinct"""

PRECINCT_RESPONSE_TREND_SQL = f"""WITH {CALLS_CTES}
SELECT precinct, date_trunc('week', TRY_CAST("timestamp" AS TIMESTAMP)) AS week_start,
       CAST(count(*) AS BIGINT) AS call_count, avg(response_time) AS avg_response_time,
       quantile_cont(response_time, 0.9) AS p90_response_time
FROM parsed WHERE response_time IS NOT NULL GROUP BY 1, 2"""

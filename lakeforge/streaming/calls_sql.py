"""Reference SQL (DuckDB dialect) stating what the call streams hold once every message
has been processed: the same answers a batch query over the whole topic gives."""

from lakeforge.plans.calls_sql import LIVE_CALLS_SQL
from lakeforge.plans.incidents_sql import CALLS_CTES

STREAM_CALLS_TO_LIVE_SQL = LIVE_CALLS_SQL

STREAM_CALLS_TO_BRONZE_SQL = f"""WITH {CALLS_CTES}
SELECT "partition", "offset", call_id, incident_type, "timestamp", latitude, longitude,
       priority, status, precinct, incident_date, incident_hour
FROM parsed"""

STREAM_CALL_DEDUP_SQL = f"""WITH {CALLS_CTES},
timed AS (
  SELECT p.*, m."timestamp" AS broker_time
  FROM parsed p JOIN call_messages m USING ("partition", "offset")
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_id
                               ORDER BY broker_time, "partition", "offset") AS r
  FROM timed WHERE call_id IS NOT NULL
)
SELECT "partition", "offset", call_id, incident_type, "timestamp", precinct FROM ranked
WHERE r = 1
UNION ALL
SELECT "partition", "offset", call_id, incident_type, "timestamp", precinct FROM parsed
WHERE call_id IS NULL"""

STREAM_TYPE_COUNTS_SQL = f"""WITH {CALLS_CTES},
events AS (
  SELECT incident_type, epoch_us(TRY_CAST("timestamp" AS TIMESTAMP)) AS t
  FROM parsed
  WHERE incident_type IS NOT NULL AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL
),
windows AS (
  SELECT incident_type, t,
         unnest(generate_series(CAST(floor((t - 3600000000) / 300000000) AS BIGINT) + 1,
                                CAST(floor(t / 300000000) AS BIGINT))) AS k
  FROM events
)
SELECT make_timestamp(k * 300000000) AS window_start,
       make_timestamp(k * 300000000 + 3600000000) AS window_end,
       incident_type,
       CAST(count(*) FILTER (WHERE t >= k * 300000000 + 3300000000) AS BIGINT) AS count_5m,
       CAST(count(*) AS BIGINT) AS count_1h
FROM windows GROUP BY k, incident_type"""

STREAM_FAN_OUT_SQL = """
SELECT 'console' AS sink, CAST(count(*) AS BIGINT) AS rows FROM call_messages
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM call_messages
UNION ALL SELECT 'live', CAST(count(*) AS BIGINT) FROM call_messages"""

STREAM_FROM_TOPIC_SQL = "SELECT * FROM call_messages"

"""Emergency-call messages: parsing (shared by batch and streaming jobs) and call reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import parse_timestamp, truncate_to
from lakeforge.operators.partitioning import spread_small_input
from lakeforge.operators.ranking import top_k
from lakeforge.session import use_utc
from lakeforge.sources.tables import read_table

# Fields read from each JSON message; anything else in the message is ignored.
CALL_SCHEMA = ("call_id string, incident_type string, timestamp string, "
               "location struct<latitude: double, longitude: double>, priority string, "
               "status string, precinct string, description string, response_time int")

CALL_COLUMNS = ["partition", "offset", "call_id", "incident_type", "timestamp", "latitude",
                "longitude", "priority", "status", "precinct", "description", "response_time",
                "incident_date", "incident_hour", "ingestion_time"]


def parse_calls(messages: DataFrame, keep_broker_time: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message: JSON fields as columns, location flattened, UTC date and hour
    of the event time, and the processing time. A value that is not valid JSON (cut off, single
    quotes, text behind the object) keeps its row with null fields. Works unchanged on a
    streaming frame. With ``keep_broker_time`` the message's broker timestamp is kept as
    ``broker_time`` and the parsed event time as ``event_time``; ``keep`` names further message
    columns to carry along."""
    # The parser stops at the end of an object and keeps what it read of a broken one. As the
    # only element of an array, a value must be whole.
    inside = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), f"array<struct<{CALL_SCHEMA}>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    extra = [F.col("timestamp").alias("broker_time")] if keep_broker_time else []
    # A column of its own, as the parser would otherwise run for the size and again for the element.
    arrays = messages.select("partition", "offset", *keep, *extra, inside.alias("_lf_inside"))
    msg = F.when(F.size("_lf_inside") == 1, F.get("_lf_inside", F.lit(0)))
    parsed = arrays.withColumn("m", msg).drop("_lf_inside")
    event = parse_timestamp(F.col("m.timestamp"))
    more = ["broker_time", event.alias("event_time")] if keep_broker_time else []
    return parsed.select(
        "partition", "offset", *keep, *more,
        F.col("m.call_id").alias("call_id"),
        F.col("m.incident_type").alias("incident_type"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.location.latitude").alias("latitude"),
        F.col("m.location.longitude").alias("longitude"),
        F.col("m.priority").alias("priority"),
        F.col("m.status").alias("status"),
        F.col("m.precinct").alias("precinct"),
        F.col("m.description").alias("description"),
        F.col("m.response_time").alias("response_time"),
        F.to_date(event).alias("incident_date"),
        F.hour(event).alias("incident_hour"),
        F.current_timestamp().alias("ingestion_time"))


LIVE_COLUMNS = ["partition", "offset", "incident_id", "incident_date", "incident_type",
                "location_zip", "latitude", "longitude", "incident_count", "avg_response_time"]


def to_live_rows(calls: DataFrame) -> DataFrame:
    """Parsed calls in the live serving table's eight columns, keyed by message position."""
    return calls.select(
        "partition", "offset",
        F.col("call_id").alias("incident_id"),
        "incident_date", "incident_type",
        F.lit(None).cast("string").alias("location_zip"),
        "latitude", "longitude",
        F.lit(1).cast("int").alias("incident_count"),
        F.lit(0).cast("int").alias("avg_response_time"))


def hourly_trends(calls: DataFrame) -> DataFrame:
    """Calls per date, hour and type as sent; nulls form their own groups."""
    return (calls.groupBy("incident_date", "incident_hour", "incident_type")
            .agg(F.count(F.lit(1)).alias("call_count")))


def type_distribution(calls: DataFrame) -> DataFrame:
    """Count and share of all calls per type. The total is a scalar subquery over the
    grouped counts, so no step needs all groups in one task."""
    counts = calls.groupBy("incident_type").agg(F.count(F.lit(1)).alias("call_count"))
    total = counts.agg(F.sum("call_count")).scalar()
    return counts.withColumn("share", F.col("call_count") / total)


def hotspots(calls: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest locations, a location being coordinates rounded to 2 places (half
    away from zero); ties go to the smaller latitude, then longitude."""
    located = calls.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = (located.groupBy(F.round("latitude", 2).alias("latitude"),
                              F.round("longitude", 2).alias("longitude"))
              .agg(F.count(F.lit(1)).alias("call_count")))
    ranked = top_k(counts, [F.col("call_count").desc(), F.col("latitude").asc(),
                            F.col("longitude").asc()], k)
    return ranked.select("rank", "latitude", "longitude", "call_count")


def counts_by_grain(calls: DataFrame, grain: str = "week") -> DataFrame:
    """Calls per hour, day, week (starting Monday 00:00 UTC) or month of event time; an
    unparsable time forms one null group."""
    start = truncate_to(grain, parse_timestamp(F.col("timestamp")))
    name = f"{grain}_start"
    return calls.groupBy(start.alias(name)).agg(F.count(F.lit(1)).alias("call_count"))


def peak_hours(calls: DataFrame) -> DataFrame:
    """Hours of the day that have calls, with a dense rank by volume. The ranking window
    sees at most 24 rows."""
    counts = (calls.where(F.col("incident_hour").isNotNull())
              .groupBy(F.col("incident_hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("call_count")))
    rank = F.dense_rank().over(Window.orderBy(F.col("call_count").desc()))
    return counts.withColumn("hour_rank", rank.cast("int"))


def response_by_precinct(calls: DataFrame) -> DataFrame:
    """Mean response time per precinct over calls that report one."""
    return calls.groupBy("precinct").agg(
        F.count("response_time").alias("call_count"),
        F.avg("response_time").alias("avg_response_time"))


def precinct_response_trend(calls: DataFrame) -> DataFrame:
    """Per precinct and calendar week (Monday 00:00 UTC) of event time: calls reporting a
    response time, their mean and their exact 90th percentile (interpolated). Response
    times are whole minutes, so each group's distinct values stay few."""
    timed = calls.where(F.col("response_time").isNotNull())
    week = truncate_to("week", parse_timestamp(F.col("timestamp")))
    return timed.groupBy("precinct", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("call_count"),
        F.avg("response_time").alias("avg_response_time"),
        F.percentile("response_time", F.lit(0.9)).alias("p90_response_time"))


def response_time_quantiles_approx(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of response time per precinct.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank error about
    1/accuracy), so very large precincts never hold every value in memory.
    """
    timed = calls.where(F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.9], accuracy)
    return (timed.groupBy("precinct")
            .agg(F.count(F.lit(1)).alias("call_count"), q.alias("_lf_q"))
            .select("precinct", "call_count", F.col("_lf_q")[0].cast("int").alias("p50"),
                    F.col("_lf_q")[1].cast("int").alias("p90")))


MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def calls_waiting(messages: DataFrame) -> DataFrame:
    """Per precinct and clock hour: minutes that calls wait for a response, and how many wait at once at most.

    A call waits from its event time for ``response_time`` minutes, the end excluded. Messages with the
    same value are one call; calls without precinct, time or a response time of at least 1 are left out.

    Each call is cut at the hours it reaches into, so every hour stands for itself. Starts count up and
    ends count down; the running count is taken minute by minute first and then over the at most 60
    minutes of an hour, so no task has to sort all calls of a busy precinct.
    """
    calls = parse_calls(messages.dropDuplicates(["value"]))
    start = F.unix_micros(parse_timestamp("timestamp"))
    waits = (calls.where(F.col("precinct").isNotNull() & (F.col("response_time") >= 1))
             .select("precinct", start.alias("start"), (start + F.col("response_time").cast("long") * MINUTE).alias("end"))
             .where(F.col("start").isNotNull()))
    pieces = (waits.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))))
              .select("precinct", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
                      F.least("end", (F.col("hour") + 1) * HOUR).alias("end")))
    moments = (pieces.select("precinct", "hour", F.inline(F.array(
                   F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), (F.col("end") - F.col("start")).alias("waited")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("waited")))))
               .where(F.col("at") < (F.col("hour") + 1) * HOUR)
               .groupBy("precinct", "hour", "at").agg(F.sum("step").alias("step"), F.sum("waited").alias("waited"))
               .withColumn("minute", F.floor(F.col("at") / MINUTE)))
    in_minute = Window.partitionBy("precinct", "hour", "minute").orderBy("at")
    minutes = (moments.withColumn("load", F.sum("step").over(in_minute))
               .groupBy("precinct", "hour", "minute")
               .agg(F.sum("step").alias("step"), F.max("load").alias("load"), F.sum("waited").alias("waited")))
    before = Window.partitionBy("precinct", "hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("peak", F.col("load") + F.coalesce(F.sum("step").over(before), F.lit(0)))
            .groupBy("precinct", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"))
            .agg((F.sum("waited") / MINUTE).alias("waiting_minutes"), F.max("peak").alias("peak_waiting")))


# Jobs over a data root holding the call_messages table.

def _calls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return parse_calls(spread_small_input(read_table(spark, root, "call_messages")))


def call_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return _calls(spark, root).select(CALL_COLUMNS)


def live_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return to_live_rows(_calls(spark, root))


def hourly_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_trends(_calls(spark, root))


def type_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return type_distribution(_calls(spark, root))


def hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return hotspots(_calls(spark, root))


def calls_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return counts_by_grain(_calls(spark, root), "week")


def calls_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return counts_by_grain(_calls(spark, root), "day")


def calls_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return counts_by_grain(_calls(spark, root), "month")


def peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_hours(_calls(spark, root))


def response_by_precinct_job(spark: SparkSession, root: str) -> DataFrame:
    return response_by_precinct(_calls(spark, root))


def precinct_response_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return precinct_response_trend(_calls(spark, root))


def response_time_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return response_time_quantiles_approx(_calls(spark, root))


def calls_waiting_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return calls_waiting(read_table(spark, root, "call_messages"))

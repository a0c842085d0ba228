"""From live calls to recorded incidents: links between the two, and the hand-over to silver."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import EPOCH_MILLIS_TEXT, ISO_TEXT, epoch_or_iso_date
from lakeforge.functions.text import normalize_text
from lakeforge.operators.cleaning import missing_id
from lakeforge.operators.tables import repoint_table
from lakeforge.plans import incidents
from lakeforge.plans.calls import live_calls_job, parse_calls
from lakeforge.session import ensure_checkpoint_dir, scratch_path, use_utc
from lakeforge.sources.tables import read_table
from lakeforge.streaming.calls import stream_call_dedup_job

EARTH_KM = 6371.0
#: Cells are so many times as wide as the reach of a search: wider ones mean fewer copies of a call, but more candidates.
CELL = 4


def incident_moment(date: Column | str, time: Column | str) -> Column:
    """When an incident happened: its date text if that has a time of day (epoch milliseconds
    always do), or a plain date with ``HH:MM:SS`` from ``time``; otherwise null."""
    date, time = (F.col(c) if isinstance(c, str) else c for c in (date, time))
    digits = F.regexp_extract(date, r"^([0-9]+)", 1).try_cast("long")
    plain = date.rlike(r"^\s*[0-9-]+\s*$")
    both = F.when(time.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.concat_ws(" ", F.regexp_replace(date, r"\s", ""), time))
    return F.when(epoch_or_iso_date(date).isNotNull(),
                  F.when(date.rlike(EPOCH_MILLIS_TEXT), F.timestamp_millis(digits))
                  .when(date.rlike(ISO_TEXT), F.when(plain, both).otherwise(date).try_cast("timestamp")))


def _placed(rows: DataFrame, moment: Column, within: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows with a time and a place on Earth, with ``xyz`` in km from its centre and ``at`` in minutes.

    ``within`` holds a condition per axis that rows must meet. Places are looked at before times, as
    a time costs far more to read.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat),
            "at": F.unix_micros(moment) / 60e6}
    placed = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    for axis, value in axes.items():
        placed = placed.withColumn(axis, value).where((within or {}).get(axis, F.col(axis).isNotNull()))
    return placed


def link_calls(messages: DataFrame, silver: DataFrame, km: float = 1.0, minutes: float = 30.0) -> DataFrame:
    """Each call with the incident it most likely reports: the nearest within ``km`` and ``minutes``,
    then the closest in time, then the smallest id. Columns: value, partition, offset, call_id and,
    null without a match, incident_id, distance_km, minutes_apart.

    Messages with the same value are one call, with the position of the first. Space and time are
    cut into cells. An incident lies in one of them, and a call is sent to all that its reach touches
    (mostly 1 to 4), so candidates meet in an equi-join. Cells are cubes around the Earth's centre, as
    those have the same width everywhere, at the poles and the date line too.
    """
    first = (messages.groupBy("value").agg(F.min(F.struct("partition", "offset")).alias("p")).select("value", "p.*")
             .where("partition is not null and offset is not null"))
    parsed = parse_calls(first.withColumn("timestamp", F.lit(None).cast("timestamp")), keep_broker_time=True, keep=["value"])
    # Stored once: the calls are searched with and then given their links.
    ensure_checkpoint_dir(messages.sparkSession)
    calls = parsed.select("partition", "offset", "value", "call_id", "event_time", "latitude", "longitude").checkpoint(eager=True)
    reach = {"at": minutes, "x": km, "y": km, "z": km}
    cells = [f"cell_{axis}" for axis in reach]

    sought = _placed(calls, F.col("event_time")).select("partition", "offset", *reach, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    edges = {axis: r * (1 + 1e-6) for axis, r in reach.items()}  # rounding must not hide an incident at the very border
    # Calls mostly come from one region and a short time. Incidents out of reach of all of them are left out before the join.
    span = sought.agg(F.struct(*[end(axis).alias(f"{end.__name__}_{axis}") for axis in reach for end in (F.min, F.max)])).scalar()
    near = {axis: F.col(axis).between(span[f"min_{axis}"] - edge, span[f"max_{axis}"] + edge) for axis, edge in edges.items()}
    found = _placed(silver, incident_moment("incident_date", "incident_time"), near).select(
        "incident_id", F.col("at").alias("i_at"), "latitude", "longitude",
        *[F.floor(F.col(axis) / (CELL * r)).alias(cell) for (axis, r), cell in zip(reach.items(), cells)])
    for (axis, r), cell in zip(reach.items(), cells):
        sought = sought.withColumn(cell, F.explode(F.sequence(F.floor((F.col(axis) - edges[axis]) / (CELL * r)), F.floor((F.col(axis) + edges[axis]) / (CELL * r)))))

    lat, lat_i = F.radians("lat"), F.radians("latitude")
    half = (F.pow(F.sin((lat - lat_i) / 2), 2)
            + F.cos(lat) * F.cos(lat_i) * F.pow(F.sin(F.radians(F.col("lon") - F.col("longitude")) / 2), 2))
    best = (sought.join(found, cells)
            .select("partition", "offset", (2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("distance_km"),
                    F.abs(F.col("at") - F.col("i_at")).alias("minutes_apart"), "incident_id")
            .where((F.col("distance_km") <= km) & (F.col("minutes_apart") <= minutes))
            .groupBy("partition", "offset").agg(F.min(F.struct("distance_km", "minutes_apart", "incident_id")).alias("best")))
    return (calls.join(best, ["partition", "offset"], "left")
            .select("value", "partition", "offset", "call_id", "best.incident_id", "best.distance_km", "best.minutes_apart"))


def calls_as_silver(messages: DataFrame, city: str = incidents.LIVE_CITY) -> DataFrame:
    """Calls with an id and both coordinates as silver incidents; of one id the first by broker time."""
    calls = parse_calls(messages, keep_broker_time=True)
    usable = ~missing_id(F.col("call_id")) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    kept = ["incident_type", "timestamp", "latitude", "longitude", "priority", "response_time", "status"]
    # A filter before the grouping would be moved below the parser and parse every message again.
    one = (calls.groupBy(F.col("call_id").alias("incident_id"))
           .agg(F.min(F.when(usable, F.struct("broker_time", "partition", "offset", *kept))).alias("c"))
           .where("c is not null").select("incident_id", "c.*"))
    given = {"source": F.lit("emergency_calls"), "city": F.lit(city), "country": F.lit("USA"),
             "incident_type_clean": normalize_text("incident_type"),
             "incident_date": F.col("timestamp"), "incident_date_clean": epoch_or_iso_date("timestamp"),
             "ingestion_timestamp": F.date_format("broker_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
             **{c: F.lit(None).cast("string") for c in ("street_name", "outcome_status", "incident_time")}}
    return one.withColumns(given).select(incidents.SILVER_COLUMNS)


def hand_over_calls(spark: SparkSession, messages: DataFrame, kept: DataFrame, silver_table: str, live_table: str,
                    base: str) -> DataFrame:
    """Add live calls that no feed has recorded to the silver table, and clear the live table of them.

    ``kept`` names the messages (partition, offset) that are no replays. Calls that match a recorded
    incident, or whose id silver has already, are not added, but leave the live table too. Returns
    the added rows. Each table is published in one step once its new contents are complete, silver
    first. After a stop in between, a rerun finds the calls in silver and only clears the live table.
    """
    folder = f"{base.rstrip('/')}/handover-{uuid.uuid4().hex}"
    silver, live, place = spark.table(silver_table), spark.table(live_table), ["partition", "offset"]

    def written(df: DataFrame, name: str) -> DataFrame:
        return incidents.write_replacing(df, f"{folder}/{name}")

    # Calls handed over before are no incidents of a feed; a later call near one of them is still new.
    feeds = silver.where(~F.col("source").eqNullSafe(F.lit("emergency_calls")))
    links = link_calls(messages, feeds).where("incident_id is not null")
    linked = written(messages.join(links, "value", "left_semi").select(place), "linked")
    fresh = messages.join(kept.select(place).join(linked, place, "left_anti"), place, "left_semi")
    calls = written(calls_as_silver(fresh), "calls")

    # Silver is far larger than the calls, so its ids are looked through once for both tables.
    ids = calls.select("incident_id")
    known = written(silver.select("incident_id").join(live.select("incident_id").unionByName(ids), "incident_id", "left_semi"), "known")
    added = calls.join(known, "incident_id", "left_anti")
    silver.unionByName(added).write.parquet(f"{folder}/silver")
    repoint_table(spark, silver_table, incidents.ddl(silver), f"{folder}/silver")

    left = live.join(known.unionByName(ids), "incident_id", "left_anti").join(linked, place, "left_anti").select(live.columns)
    left.write.parquet(f"{folder}/live")
    repoint_table(spark, live_table, incidents.ddl(live), f"{folder}/live")
    return added


# Jobs over a data root holding call_messages and incident_feed.

def call_incident_links_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    silver = incidents.silver_incidents(incidents.read_bronze(spark, root))
    return link_calls(read_table(spark, root, "call_messages"), silver).drop("value")


def live_to_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and the live table, then hand the live calls over; returns the calls added to silver."""
    use_utc(spark)
    base = scratch_path(spark, "live_to_silver")
    tables = {name: f"{name}_handover_{base.rsplit('-', 1)[-1]}" for name in ("silver", "live")}
    incidents.write_silver(incidents.read_bronze(spark, root), f"{base}/silver")
    live_calls_job(spark, root).write.parquet(f"{base}/live")
    for name, table in tables.items():
        repoint_table(spark, table, incidents.ddl(spark.read.parquet(f"{base}/{name}")), f"{base}/{name}")
    kept = stream_call_dedup_job(spark, root)
    return hand_over_calls(spark, read_table(spark, root, "call_messages"), kept, tables["silver"], tables["live"], base)

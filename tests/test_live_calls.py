"""Links between calls and incidents, and the hand-over of live calls, against plain computations."""

import json
import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from data_paths import data_root
from lakeforge.plans import calls, incidents, live_calls
from lakeforge.sources.tables import read_table


def distance(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))


def moment(date, time):
    """Minutes since 1970 of an incident with a time of day."""
    try:
        if date.split(".")[0].isdigit():
            return int(date.split(".")[0]) / 60000
        if len(date.strip()) == 10:
            date = f"{date.strip()}T{datetime.strptime(time, '%H:%M:%S').time()}"
        return datetime.fromisoformat(date.strip()).replace(tzinfo=timezone.utc).timestamp() / 60
    except (ValueError, AttributeError, TypeError):
        return None


@pytest.mark.parametrize("scale,km,minutes", [("sf0.01", 30, 500), ("odd", 1, 30)])
def test_links_of_calls(spark, scale, km, minutes):
    root = data_root(scale)
    stored = incidents.silver_incidents(incidents.read_bronze(spark, root))
    silver = stored.collect()
    timed = sorted((m, r.incident_id, r.latitude, r.longitude) for r in silver
                   if (m := moment(r.incident_date, r.incident_time)) is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180)
    times = [t[0] for t in timed]
    messages = read_table(spark, root, "call_messages")
    first = {}
    for r in messages.select("value", "partition", "offset").collect():
        first[bytes(r.value)] = min(first.get(bytes(r.value), (9, 9)), (r.partition, r.offset))
    parsed = {(r.partition, r.offset): r for r in calls.parse_calls(messages, keep_broker_time=True)
              .withColumn("m", F.unix_micros("event_time") / 60e6).select("partition", "offset", "call_id", "m", "latitude", "longitude").collect()}
    got = {(r.partition, r.offset): r for r in live_calls.link_calls(messages, stored, km, minutes).collect()}
    assert set(got) == set(first.values())
    for key, r in got.items():
        c, near = parsed[key], []
        if None not in (c.m, c.latitude, c.longitude) and abs(c.latitude) <= 90 and abs(c.longitude) <= 180:
            near = [(distance(c.latitude, c.longitude, lat, lon), abs(m - c.m), i) for m, i, lat, lon in
                    timed[bisect_left(times, c.m - minutes):bisect_right(times, c.m + minutes)]]
        best = min((n for n in near if n[0] <= km), default=(None, None, None))
        assert (r.call_id, r.incident_id) == (c.call_id, best[2])
        if best[2] is not None:
            assert abs(r.distance_km - best[0]) < 1e-6 and abs(r.minutes_apart - best[1]) < 1e-6
    assert scale == "odd" or sum(r.incident_id is not None for r in got.values()) > 50


def _messages(spark, sent):
    """Made-up calls: id, time, latitude, longitude."""
    rows = [(0, i, json.dumps({"call_id": c, "timestamp": t, "location": {"latitude": a, "longitude": b}}).encode(), i)
            for i, (c, t, a, b) in enumerate(sent)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary, n long").select(
        "partition", "offset", "value", F.timestamp_seconds("n").alias("timestamp"))


def _silver(spark, rows):
    df = spark.createDataFrame(rows, "incident_id string, incident_date string, incident_time string, latitude double, longitude double")
    rest = {f.split()[0]: F.lit(None).cast(f.split()[1]) for f in incidents.BRONZE_SCHEMA.split(", ") if f.split()[0] not in df.columns}
    return df.withColumns(rest | {"incident_type_clean": F.lit(None).cast("string"), "incident_date_clean": F.lit(None).cast("date")}).select(incidents.SILVER_COLUMNS)


def test_links_at_the_edges_of_earth_and_time(spark):
    """Across the date line, at a pole, at exactly 30 minutes, just beyond, and with tied incidents."""
    silver = _silver(spark, [("line", "2025-01-01T00:00:00", None, 0.0, 179.999), ("pole", "2025-01-01", "00:00:00", 90.0, 10.0),
                             ("b", "1735689600000.0", None, 10.0, 10.0), ("a", "2025-01-01 00:00", None, 10.0, 10.0),
                             ("day", "2025-01-01", None, 20.0, 20.0), ("far", "2025-01-01T00:00:00", None, 95.0, 0.0)])
    sent = [("1", "2025-01-01T00:30:00", 0.0, -179.999), ("2", "2024-12-31T23:30:00", 89.995, -170.0), ("3", "2025-01-01T00:00:00", 10.001, 10.0),
            ("4", "2025-01-01T00:30:01", 10.0, 10.0), ("5", "2025-01-01T00:00:00", 20.0, 20.0), ("6", "2025-01-01T00:00:00", None, 0.0), ("7", None, 10.0, 10.0)]
    got = {r.call_id: r.incident_id for r in live_calls.link_calls(_messages(spark, sent), silver).collect()}
    assert got == {"1": "line", "2": "pole", "3": "a", "4": None, "5": None, "6": None, "7": None}


def test_hand_over_adds_once_and_clears_the_live_table(spark, tmp_path, monkeypatch):
    silver = _silver(spark, [("i", "2025-01-01T00:00:00", None, 10.0, 10.0), ("known", None, None, 50.0, 50.0)])
    messages = _messages(spark, [("linked", "2025-01-01T00:10:00", 10.0, 10.0), ("known", "2025-01-01T00:00:00", 30.0, 30.0),
                                 ("new", "2025-01-01T00:00:00", 40.0, 40.0), ("new", "2025-01-01T00:00:00", 40.0, 40.0),
                                 ("new2", "2025-01-01T00:01:00", 40.0, 40.0), ("nowhere", "2025-01-01T00:00:00", None, 1.0)])
    live = calls.to_live_rows(calls.parse_calls(messages))
    for name, df in (("silver", silver), ("live", live)):
        df.write.parquet(f"{tmp_path}/{name}")
        incidents.repoint_table(spark, f"{name}_test", incidents.ddl(df), f"{tmp_path}/{name}")

    def run():
        return sorted(r.incident_id for r in live_calls.hand_over_calls(spark, messages, messages, "silver_test", "live_test", str(tmp_path)).collect())

    publish = live_calls.repoint_table

    def silver_only(session, name, *rest):
        if name == "live_test":
            raise KeyboardInterrupt
        publish(session, name, *rest)

    with monkeypatch.context() as m:
        m.setattr(live_calls, "repoint_table", silver_only)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert sorted(r.incident_id for r in spark.table("silver_test").collect()) == ["i", "known", "new", "new2"]
    assert spark.table("live_test").count() == 6
    assert run() == [] and spark.table("silver_test").count() == 4
    assert [r.incident_id for r in spark.table("live_test").collect()] == ["nowhere"]
    for name in ("silver_test", "live_test"):
        spark.sql(f"DROP TABLE {name}")


def test_handed_over_calls(spark, root):
    got = live_calls.live_to_silver_job(spark, root)
    assert got.columns == incidents.SILVER_COLUMNS
    links = live_calls.call_incident_links_job(spark, root).where("incident_id is not null").select("partition", "offset")
    messages = read_table(spark, root, "call_messages")
    linked = messages.join(links, ["partition", "offset"], "left_semi").select("value")
    silver = incidents.silver_incidents(incidents.read_bronze(spark, root))
    want = {r.call_id for r in calls.parse_calls(messages.join(linked, "value", "left_anti")).collect()
            if r.call_id is not None and r.latitude is not None and r.longitude is not None} - {r.incident_id for r in silver.collect()}
    rows = got.collect()
    assert len(rows) == len(want) and {r.incident_id for r in rows} == want
    assert all(len(r.ingestion_timestamp) == 26 and r.incident_date_clean.isoformat() == r.incident_date[:10] for r in rows)


def test_odd_messages_are_linked_as_before(spark):
    """Made-up calls: a replay counts once, a message without text is a call, one without a position is none."""
    messages = _messages(spark, [("a", "2025-01-01T00:00:00", 10.0, 10.0)] * 2 + [("b", "2025-01-01T00:00:00", 10.0, 10.0), ("c", None, None, None)])
    odd = (messages.where("offset < 2")
           .unionByName(messages.where("offset = 2").withColumn("offset", F.lit(None).cast("long")))
           .unionByName(messages.where("offset = 3").withColumn("value", F.lit(None).cast("binary"))))
    silver = _silver(spark, [("i", "2025-01-01T00:00:00", None, 10.0, 10.0), ("far", "2025-01-01T00:00:00", None, 50.0, 10.0), ("late", "2026-01-01T00:00:00", None, 10.0, 10.0)])
    assert {(r.offset, r.call_id, r.incident_id) for r in live_calls.link_calls(odd, silver).collect()} == {(0, "a", "i"), (3, None, None)}
    assert live_calls.link_calls(odd.where("false"), silver).count() == 0


def test_incidents_out_of_reach_stay_out_of_the_join(spark):
    """Only incidents near the region and the time of the calls are shuffled to meet them."""
    messages = _messages(spark, [("a", "2025-01-01T00:00:00", 10.0, 10.0), ("b", "2025-01-01T01:00:00", 10.1, 10.0)])
    silver = _silver(spark, [("near", "2025-01-01T00:30:00", None, 10.005, 10.0), ("far", "2025-01-01T00:30:00", None, 11.0, 10.0),
                             ("late", "2025-01-01T01:31:00", None, 10.05, 10.0), ("lost", None, None, 10.05, 10.0)])
    links = live_calls.link_calls(messages, silver)
    assert {(r.call_id, r.incident_id) for r in links.where("incident_id is not null").collect()} == {("a", "near")}
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Filter" in line and "scalar-subquery" in line and "latitude" in line]


def test_calls_become_silver_with_one_parse(spark):
    """No filter repeats the parser, and calls without an id or a coordinate are still left out."""
    messages = _messages(spark, [("a", "2025-01-01T00:00:00", 10.0, 10.0), (" nan ", "2025-01-01T00:00:00", 10.0, 10.0), (None, "2025-01-01T00:00:00", 10.0, 10.0),
                                 ("a", "2025-01-02T00:00:00", 20.0, None), ("b", None, None, 10.0), ("c", None, 10.0, 10.0)])
    silver = live_calls.calls_as_silver(messages)
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    assert {(r.incident_id, r.latitude) for r in silver.collect()} == {("a", 10.0), ("c", 10.0)}

"""Fetched pages, the silver merge, waiting calls and corrected parsers."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.dates import parse_timestamp
from lakeforge.operators.cleaning import coerce_types
from lakeforge.plans import calls, feeds, incidents
from lakeforge.sources.tables import read_table

# Made-up pages: good ones of each service, an empty one, and every kind of bad one.
PAGES = [
    (1, "city_portal", '{"features": [{"properties": {"Case_Number": "A", "Latitude": 41.50, "Longitude": "x"}}, {"properties": {}}]}'),
    (2, "complaints_311", '[{"unique_key": 12.50, "latitude": "40.5", "status": "", "address": null}]'),
    (3, "dispatch_feed", '{"rows": [{"dc_key": 20000000000000000001, "lat": "NaN", "lng": 1e2, "dc_dist": "09"}]}'),
    (4, "dispatch_feed", '{"rows": []}'), (5, "complaints_311", '{"error": {"code": 503}}'), (6, "city_portal", '{"features": [{"prop'),
    (7, "city_portal", '{"features": [{"type": "Feature"}]}'), (8, "dispatch_feed", "[]"), (9, "elsewhere", "[]"),
    (10, "complaints_311", '[{"latitude": NaN}]'), (11, "complaints_311", "[1]"), (12, "complaints_311", None),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, s, "2025-01-01T00:00:00.000000", b) for i, s, b in PAGES],
                                 "page_id long, source string, fetched_at string, body string")


def test_pages_become_bronze_rows(pages):
    good, bad = feeds.split_pages(pages)
    assert sorted(r.page_id for r in bad.collect()) == [5, 6, 7, 8, 9, 10, 11, 12]
    rows = {(r.page_id, r.record_index): r for r in good.collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (3, 0)}
    assert (rows[1, 0].incident_id, rows[1, 0].latitude, rows[1, 0].longitude, rows[1, 0].city) == ("A", 41.5, None, "Chicago")
    assert rows[1, 1].incident_id is None
    assert (rows[2, 0].incident_id, rows[2, 0].latitude, rows[2, 0].outcome_status, rows[2, 0].street_name) == ("12.50", 40.5, "", None)
    assert (rows[3, 0].incident_id, rows[3, 0].latitude, rows[3, 0].longitude) == ("20000000000000000001", None, 100.0)


def test_page_jobs_over_all_pages(spark, root):
    want = 0
    for r in read_table(spark, root, "raw_feed_pages").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        want += len(body if isinstance(body, list) else body.get("features", body.get("rows", [])))
    got = incidents.feeds_to_bronze_job(spark, root)
    assert got.count() == want > 0 and got.select("page_id", "record_index").distinct().count() == want


def test_merged_silver_equals_silver_over_everything(spark, root, monkeypatch):
    bronze = incidents.read_bronze(spark, root)
    batch = feeds.bronze_from_pages(read_table(spark, root, "raw_feed_pages")).drop("page_id", "record_index")
    got = incidents.silver_upsert_job(spark, root).cache()
    want = incidents.silver_incidents(bronze.unionByName(batch, allowMissingColumns=True))
    same = got.drop("change")
    assert same.exceptAll(want).count() == 0 and want.exceptAll(same).count() == 0
    old = incidents.silver_incidents(bronze)
    changes = {r.change: r["count"] for r in got.groupBy("change").count().collect()}
    assert changes["new"] == got.join(old, "incident_id", "left_anti").count()
    assert changes["kept"] == same.intersect(old).count() and changes["updated"] > 0


def test_a_stopped_merge_can_be_repeated(spark, root, tmp_path, monkeypatch):
    silver = incidents.silver_incidents(incidents.read_bronze(spark, root)).limit(500)
    silver.write.parquet(f"{tmp_path}/old")
    incidents.repoint_table(spark, "silver_stop_test", incidents.ddl(silver), f"{tmp_path}/old")
    batch = feeds.bronze_from_pages(read_table(spark, root, "raw_feed_pages")).drop("page_id", "record_index")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incidents, "repoint_table", stop)
        with pytest.raises(KeyboardInterrupt):
            incidents.upsert_silver(spark, "silver_stop_test", batch, str(tmp_path))
    assert spark.table("silver_stop_test").count() == 500
    first = incidents.upsert_silver(spark, "silver_stop_test", batch, str(tmp_path))
    again = incidents.upsert_silver(spark, "silver_stop_test", batch, str(tmp_path))
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}
    assert first.drop("change").exceptAll(again.drop("change")).count() == 0 and again.count() == first.count()
    spark.sql("DROP TABLE silver_stop_test")


def waiting_by_hand(rows):
    """Minutes and most calls at once per precinct and hour, moment by moment."""
    minutes, pieces = defaultdict(float), defaultdict(list)
    for precinct, start, length in rows:
        end = start + timedelta(minutes=length)
        while start < end:
            hour = start.replace(minute=0, second=0, microsecond=0)
            stop = min(end, hour + timedelta(hours=1))
            minutes[precinct, hour] += (stop - start).total_seconds() / 60
            pieces[precinct, hour].append((start, stop))
            start = stop
    return {k: (m, max(sum(a <= at < b for a, b in pieces[k]) for at, _ in pieces[k])) for k, m in minutes.items()}


def test_calls_waiting(spark, root):
    got = calls.calls_waiting_job(spark, root).collect()
    messages = read_table(spark, root, "call_messages")
    parsed = calls.parse_calls(messages.dropDuplicates(["value"]), keep_broker_time=True).where("precinct is not null and response_time >= 1")
    rows = [(r.precinct, datetime.fromisoformat(r.t), r.response_time) for r in
            parsed.where("event_time is not null").select("precinct", F.col("event_time").cast("string").alias("t"), "response_time").collect()]
    want = waiting_by_hand(rows)
    found = {(r.precinct, datetime.fromisoformat(r.h)): r for r in
             spark.createDataFrame(got).withColumn("h", F.col("hour_start").cast("string")).collect()}
    assert set(found) == set(want)
    for k, (m, most) in want.items():
        assert abs(found[k].waiting_minutes - m) < 1e-6 and found[k].peak_waiting == most
    assert abs(sum(r.waiting_minutes for r in got) - sum(n for _, _, n in rows)) < 1e-3


def test_calls_at_the_borders_of_hours(spark):
    """Made-up calls: one over three hours, one that starts as another ends, one at an hour's start."""
    sent = [("10:30", 100), ("12:10", 5), ("11:00", 10), ("11:10", 1), ("13:59", 1)]
    values = [json.dumps({"precinct": "P", "timestamp": f"2025-03-01T{t}:00", "response_time": n}) for t, n in sent] * 2
    rows = calls.calls_waiting(spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary"))
    got = {r.h: (r.waiting_minutes, r.peak_waiting) for r in rows.selectExpr("hour(hour_start) h", "*").collect()}
    assert got == {10: (30.0, 1), 11: (71.0, 2), 12: (15.0, 1), 13: (1.0, 1)}


def test_broken_messages_give_nulls(spark):
    # Made-up messages that are almost JSON.
    bad = ['{"call_id": "a", "location": {"latitude": 1.0, "longitude": -', "{'call_id': 'x'}", '{"call_id": "x"} tail', "", "[1]", '{"response_time": NaN}', "{}, {}"]
    rows = [(0, i, v.encode()) for i, v in enumerate([*bad, '{"call_id": "x", "more": [1, {"a": null}]}'])]
    got = calls.parse_calls(spark.createDataFrame(rows, "partition int, offset long, value binary")).orderBy("offset").collect()
    assert [r.call_id for r in got] == [None] * len(bad) + ["x"]


def test_times_and_dates_need_a_date(spark):
    df = spark.createDataFrame([("12:30:00",), ("2025-01-02T03:04:05",), (" 2025-01-02",), ("2025-01-02\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()][:2] == [True, False]
    assert [r.t for r in coerce_types(df, {"t": "date"}).collect()] == [None] * 4

"""Incident versions, the daily gold update and call surges, each against a plain computation."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta

import pytest

from data_paths import data_root
from lakeforge.plans import call_alerts, calls, incident_updates, incidents
from lakeforge.sources.tables import read_table

TRACKED = incident_updates.TRACKED


def versions_by_hand(pulls):
    by_id = defaultdict(lambda: defaultdict(list))
    for r in pulls:
        if r.incident_id is not None and r.incident_id.strip(" ") not in ("", "nan", "None"):
            state = tuple(None if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in TRACKED)
            by_id[r.incident_id][r.ingestion_timestamp].append(state)
    out = set()
    for key, times in by_id.items():
        found = []
        for at in sorted(times):
            state = min(times[at], key=lambda s: [(v is None, v if v is not None else 0) for v in s])
            if not found or found[-1][1] != state:
                found.append((at, state))
        ends = [at for at, _ in found[1:]] + [None]
        out |= {(key, i, *state, at, end, end is None) for i, ((at, state), end) in enumerate(zip(found, ends), 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_of_incidents(spark, scale):
    root = data_root(scale)
    columns = ["incident_id", "ingestion_timestamp", *TRACKED]
    pulls = (incidents.read_bronze(spark, root).select(columns)
             .unionByName(incident_updates._pages(spark, root).select(columns)).collect())
    got = [tuple(r) for r in incident_updates.incident_history_job(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == versions_by_hand(pulls)


def test_values_that_come_back_open_versions(spark):
    """Made-up pulls over three days: a return, a repeat across midnight, NaN beside null, and a tie."""
    pulls = [("2025-01-01T10", "A", 1.0), ("2025-01-01T11", "B", 1.0), ("2025-01-01T12", "A", float("nan")), ("2025-01-02T00", "A", None),
             ("2025-01-03T00", None, 2.0), ("2025-01-03T00", "C", 2.0)]
    rows = [("x", t, "s", kind, None, lat, None, None, None) for t, kind, lat in pulls]
    df = spark.createDataFrame(rows * 2 + [(" nan ", *rows[0][1:])], "incident_id string, ingestion_timestamp string, source string, "
                               "incident_type string, incident_date string, latitude double, longitude double, street_name string, outcome_status string")
    got = [(r.version, r.incident_type, r.latitude, r.valid_from[8:], r.is_current) for r in
           incident_updates.incident_versions(df).orderBy("version").collect()]
    assert got == [(1, "A", 1.0, "01T10", False), (2, "B", 1.0, "01T11", False), (3, "A", None, "01T12", False), (4, "C", 2.0, "03T00", True)]


def test_gold_update_keeps_ids_and_can_be_repeated(spark, root, tmp_path, monkeypatch):
    bronze = incidents.read_bronze(spark, root)
    incidents.gold_star(spark, bronze, f"{tmp_path}/first", fail_on_critical=False)
    incident_updates.publish_gold(spark, "gold_update_test", f"{tmp_path}/first")
    old = {name: sorted(map(tuple, df.collect()), key=str) for name, df in incident_updates.read_gold(spark, "gold_update_test").items()}
    batch = incident_updates._pages(spark, root)
    merged = incidents.merge_silver(spark.read.parquet(f"{tmp_path}/first/silver"), batch)
    merged.write.parquet(f"{tmp_path}/merged")
    silver = spark.read.parquet(f"{tmp_path}/merged")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incident_updates, "repoint_table", stop)
        with pytest.raises(KeyboardInterrupt):
            incident_updates.upsert_gold(spark, "gold_update_test", silver, str(tmp_path))
    assert sorted(map(tuple, spark.table("gold_update_test").collect()), key=str) == old["fact_incidents"]

    fact = {tuple(r) for r in incident_updates.upsert_gold(spark, "gold_update_test", silver, str(tmp_path)).collect()}
    gold = {name: [tuple(r) for r in df.collect()] for name, df in incident_updates.read_gold(spark, "gold_update_test").items()}
    rows = silver.collect()
    wanted = {"dim_incident_type": {(r.incident_type_clean, r.source) for r in rows}, "dim_location": {(r.city,) for r in rows}}
    for name, keys in wanted.items():
        new = keys - {r[1:] for r in old[name]}
        new = sorted(new, key=lambda k: [(v is None, (v or "").encode()) for v in k])
        assert sorted(gold[name]) == sorted(old[name]) + [(len(old[name]) + i, *k) for i, k in enumerate(new, 1)]
    types, places = ({r[1:]: r[0] for r in gold[name]} for name in wanted)
    assert fact == {(r.incident_id, r.incident_date_clean, types[r.incident_type_clean, r.source], places[r.city,], r.latitude, r.longitude)
                    for r in rows if None not in (r.incident_type_clean, r.source, r.city)}
    again = incident_updates.upsert_gold(spark, "gold_update_test", silver, str(tmp_path))
    assert {tuple(r) for r in again.collect()} == fact
    assert all(sorted(map(tuple, df.collect()), key=str) == sorted(gold[name], key=str)
               for name, df in incident_updates.read_gold(spark, "gold_update_test").items())
    spark.sql("DROP TABLE gold_update_test")


def test_new_dimension_rows_follow_the_largest_id(spark):
    dim = spark.createDataFrame([(7, "b"), (3, None)], "id long, city string")
    rows = spark.createDataFrame([("c",), ("a",), (None,), ("b",), ("a",)], "place string")
    got = incident_updates.extend_dimension(dim, rows, {"place": "city"}, "id")
    assert {tuple(r) for r in got.collect()} == {(7, "b"), (3, None), (8, "a"), (9, "c")} and got.count() == 4


def counted(df):
    """``df`` and a counter of the rows that are read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), read


def test_gold_update_reads_silver_for_the_keys_and_the_fact_only(spark, tmp_path):
    """Made-up incidents, with null keys and a repeated id."""
    rows = [("1", "A", "s", "x"), ("2", "B", "s", None), ("3", None, "s", "y"), ("3", "A", None, "x"), ("4", "A", "s", "y")]
    silver = spark.createDataFrame(rows, "incident_id string, incident_type_clean string, source string, city string").selectExpr(
        "*", "date'2025-01-01' as incident_date_clean", "1D as latitude", "2D as longitude")
    old = {"dim_incident_type": "7L as type_id, 'B' as type_name, 's' as category", "dim_location": "3L as location_id, 'y' as city",
           "fact_incidents": "'0' as incident_id, date'2025-01-01' as incident_date, 7L as type_id, 3L as location_id, 1D as latitude, 2D as longitude"}
    for name, columns in old.items():
        spark.range(1).selectExpr(*columns.split(", ")).write.parquet(f"{tmp_path}/old/{name}")
    incident_updates.publish_gold(spark, "gold_reads_test", f"{tmp_path}/old")
    watched, read = counted(silver.coalesce(1))
    fact = incident_updates.upsert_gold(spark, "gold_reads_test", watched, str(tmp_path))
    assert {(r.incident_id, r.type_id, r.location_id) for r in fact.collect()} == {("1", 8, 4), ("4", 8, 3)}
    gold = incident_updates.read_gold(spark, "gold_reads_test")
    assert {tuple(r) for r in gold["dim_incident_type"].collect()} == {(7, "B", "s"), (8, "A", "s"), (9, "A", None), (10, None, "s")}
    assert {tuple(r) for r in gold["dim_location"].collect()} == {(3, "y"), (4, "x"), (5, None)}
    assert read.value == 2 * len(rows)
    spark.sql("DROP TABLE gold_reads_test")


def test_fact_keys_are_checked_in_one_reading(spark):
    ids = {n: spark.createDataFrame([(i,) for i in n], "id long") for n in ((1, 2), (1,), (1, 2, 2), ())}
    types, places = ({n: df.withColumnRenamed("id", key) for n, df in ids.items()} for key in ("type_id", "location_id"))
    rows = spark.createDataFrame([(1, 1), (2, 1), (1, 2)], "type_id long, location_id long")
    fact, read = counted(rows.coalesce(1))
    incidents.check_fact_keys(fact, types[1, 2], places[1, 2])
    assert read.value == 3
    for some, dims, key in ((rows, (types[1,], places[1, 2]), "type_id"), (rows, (types[1, 2], places[1, 2, 2]), "location_id"),
                            (rows.selectExpr("type_id", "nullif(location_id, 2L) as location_id"), (types[1, 2], places[1, 2]), "location_id")):
        with pytest.raises(ValueError, match=key):
            incidents.check_fact_keys(some, *dims)
    incidents.check_fact_keys(rows.where("false"), types[()], places[()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_surges(spark, scale):
    root = data_root(scale)
    parsed = calls.parse_calls(read_table(spark, root, "call_messages").dropDuplicates(["value"])).collect()
    days = defaultdict(lambda: defaultdict(int))
    for r in parsed:
        if r.precinct is not None and r.incident_date is not None:
            days[r.precinct][r.incident_date] += 1
    got = {(r.precinct, r.call_date): r for r in call_alerts.call_surges_job(spark, root).collect()}
    assert set(got) == {(p, d) for p, of in days.items() for d in of}
    for (precinct, day), r in got.items():
        of = days[precinct]
        assert r.calls == of[day]
        if (day - min(d for d, n in of.items() if n)).days < 28:
            assert (r.usual_calls, r.deviation, r.surge) == (None, None, None)
            continue
        before = [of.get(day - timedelta(i), 0) for i in range(1, 29)]
        mean = sum(before) / 28
        deviation = math.sqrt(sum((n - mean) ** 2 for n in before) / 28)
        assert abs(r.usual_calls - mean) < 1e-9 and abs(r.deviation - deviation) < 1e-9
        assert r.surge == (r.calls - mean - 3 * deviation >= 1e-6)


def test_alerts_are_added_once_and_stay_acknowledged(spark, tmp_path):
    """Made-up days: one call a day for a month, then a tie and a surge."""
    day = [date(2025, 1, 1) + timedelta(i) for i in range(31)]
    sent = [(d, i) for n, d in enumerate(day) for i in range(5 if n == 30 else 1)]
    values = [f'{{"precinct": "P", "call_id": "{i}", "timestamp": "{d}T08:00:00"}}'.encode() for d, i in sent] * 2
    surges = call_alerts.call_surges(spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary"))
    assert [(r.call_date, r.surge) for r in surges.where("surge is not null").orderBy("call_date").collect()] == [
        (day[28], False), (day[29], False), (day[30], True)]
    alerts = call_alerts.surge_alerts(surges)
    first = call_alerts.add_alerts(spark, "alerts_test", alerts, str(tmp_path)).collect()
    assert [(r.precinct, r.severity, r.message, r.acknowledged) for r in first] == [("P", "critical", "P: 5 calls, usually 1.0", False)]
    spark.table("alerts_test").selectExpr("* except (acknowledged)", "true as acknowledged").write.parquet(os.path.join(tmp_path, "seen"))
    call_alerts.repoint_table(spark, "alerts_test", call_alerts.ALERT_SCHEMA, os.path.join(tmp_path, "seen"))
    again = call_alerts.add_alerts(spark, "alerts_test", alerts, str(tmp_path)).collect()
    assert [r.acknowledged for r in again] == [True]
    spark.sql("DROP TABLE alerts_test")

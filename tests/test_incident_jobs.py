"""Writing incident jobs: reruns replace rather than append, and checks can stop a run."""

import os

import pytest

from lakeforge.plans import incidents


def test_gold_star_rerun_writes_the_same(spark, root, tmp_path):
    bronze = incidents.read_bronze(spark, root)
    first = {r.dataset: r.rows for r in
             incidents.gold_star(spark, bronze, str(tmp_path), fail_on_critical=False).collect()}
    second = {r.dataset: r.rows for r in
              incidents.gold_star(spark, bronze, str(tmp_path), fail_on_critical=False).collect()}
    assert first == second
    assert first["silver"] == incidents.silver_incidents(bronze).count()
    assert os.path.isdir(tmp_path / "quality_report")


def test_gold_star_stops_on_a_critical_check(spark, root, tmp_path):
    # The given feed has unparsable dates, which the required-fields check counts.
    with pytest.raises(ValueError, match="required"):
        incidents.gold_star(spark, incidents.read_bronze(spark, root), str(tmp_path))


def test_fact_month_reload_replaces(spark, root, tmp_path):
    rows = incidents.IncidentStar(incidents.read_bronze(spark, root)).report_rows
    location = str(tmp_path / "fact")
    first = incidents.fact_month_reload(spark, rows, "reload_test_fact", location)
    n = first.count()
    second = incidents.fact_month_reload(spark, rows, "reload_test_fact", location)
    assert second.count() == n == rows.count()
    assert any(d.startswith("month=2025-") for d in os.listdir(location))
    spark.sql("DROP TABLE reload_test_fact")

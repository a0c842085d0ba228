"""Jobs whose results are checked value by value rather than by reference SQL."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F
from lakeforge.operators.dimensions import date_dim_range
from lakeforge.plans import calls, members
from lakeforge.sources.tables import read_table


def test_calendar_of_a_range(spark):
    rows = [tuple(r) for r in date_dim_range(spark, "2016-02-27", "2017-03-02").select("date_key", "day", "month", "year").collect()]
    days = [date(2016, 2, 27) + timedelta(i) for i in range(370)]
    assert sorted((r[1:]) for r in rows) == sorted((d.day, d.month, d.year) for d in days)
    assert len({r[0] for r in rows}) == 370


def test_registered_tables_report(spark, root):
    rows = read_table(spark, root, "member_history").count()
    got = {r.table_type: (r.rows, r.data_kept_after_drop) for r in members.register_tables_job(spark, root).collect()}
    assert got == {"EXTERNAL": (rows, True), "MANAGED": (rows, False)}


def test_approximate_response_times(spark, root):
    parsed = calls.call_parse_job(spark, root).where("response_time is not null")
    exact = {r.precinct: r for r in parsed.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("response_time")).alias("v")).collect()}
    got = calls.response_time_quantiles_approx_job(spark, root).collect()
    assert {r.precinct for r in got} == set(exact)
    for r in got:
        v = exact[r.precinct].v
        assert r.call_count == len(v)
        assert v[max(0, len(v) // 2 - 1)] <= r.p50 <= v[len(v) // 2] and v[int(0.89 * len(v))] <= r.p90 <= v[int(0.91 * len(v))]

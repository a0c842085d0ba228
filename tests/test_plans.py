"""Physical plans of the core jobs: no pairing of every row with every row, no
row-at-a-time Python, and scans that read only what they need."""

import contextlib
import io

import pytest

from lakeforge.plans import calls, incidents, members, sales, warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [incidents.city_summary_job, incidents.silver_incidents_job, incidents.top_types_job,
        incidents.incident_kpis_job, calls.hourly_trends_job, calls.type_distribution_job,
        sales.impute_median_job, sales.impute_mode_job, warehouse.order_warehouse_wide_job,
        warehouse.sales_join_chain_job, warehouse.seller_dim_lookup_job,
        members.scd2_close_job, members.detect_changes_job, members.insert_if_absent_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_and_no_row_python(spark, root, job):
    plan = plan_of(job(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_city_summary_scans_are_pruned(spark, root):
    plan = plan_of(incidents.city_summary_job(spark, root))
    assert "PushedFilters: [IsNotNull(incident_id)]" in plan
    # Only the message position and payload are read from the call topic.
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan or \
        "ReadSchema: struct<value:binary>" in plan


def test_calls_are_parsed_once(spark, root):
    plan = calls.call_parse_job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_hourly_trends_aggregates_before_the_shuffle(spark, root):
    plan = plan_of(calls.hourly_trends_job(spark, root))
    assert plan.index("partial_count") > 0


def test_spreading_leaves_wide_inputs_alone(spark):
    from lakeforge.operators.partitioning import spread_small_input
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert "Exchange" not in plan_of(spread_small_input(wide))
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread_small_input(narrow).rdd.getNumPartitions() == cores

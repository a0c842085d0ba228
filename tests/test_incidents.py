import pytest

from compare import assert_same
from lakeforge.plans import calls, calls_sql, incidents, incidents_sql

CASES = [
    (incidents.silver_incidents_job, incidents_sql.SILVER_INCIDENTS_SQL),
    (incidents.incident_type_dim_job, incidents_sql.INCIDENT_TYPE_DIM_SQL),
    (incidents.location_dim_job, incidents_sql.LOCATION_DIM_SQL),
    (incidents.incident_fact_job, incidents_sql.INCIDENT_FACT_SQL),
    (incidents.star_view_job, incidents_sql.STAR_VIEW_SQL),
    (incidents.city_summary_job, incidents_sql.CITY_SUMMARY_SQL),
    (incidents.city_type_counts_job, incidents_sql.CITY_TYPE_COUNTS_SQL),
    (incidents.incident_kpis_job, incidents_sql.INCIDENT_KPIS_SQL),
    (incidents.top_types_job, incidents_sql.TOP_TYPES_SQL),
    (incidents.daily_type_source_job, incidents_sql.DAILY_TYPE_SOURCE_SQL),
    (incidents.source_extent_job, incidents_sql.SOURCE_EXTENT_SQL),
    (incidents.silver_loss_by_source_job, incidents_sql.SILVER_LOSS_BY_SOURCE_SQL),
    (incidents.incidents_in_period_job, incidents_sql.INCIDENTS_IN_PERIOD_SQL),
    (incidents.city_value_counts_job, incidents_sql.CITY_VALUE_COUNTS_SQL),
    (incidents.incident_quality_report_job, incidents_sql.INCIDENT_QUALITY_REPORT_SQL),
    (incidents.gold_star_job, incidents_sql.GOLD_STAR_SQL),
    (incidents.fact_month_reload_job, incidents_sql.FACT_MONTH_RELOAD_SQL),
    (incidents.bronze_all_formats_job, incidents_sql.BRONZE_ALL_FORMATS_SQL),
    (calls.hourly_trends_job, calls_sql.HOURLY_TRENDS_SQL),
    (calls.type_distribution_job, calls_sql.TYPE_DISTRIBUTION_SQL),
    (calls.hotspots_job, calls_sql.HOTSPOTS_SQL),
    (calls.calls_by_week_job, calls_sql.CALLS_BY_WEEK_SQL),
    (calls.peak_hours_job, calls_sql.PEAK_HOURS_SQL),
    (calls.calls_by_day_job, calls_sql.CALLS_BY_DAY_SQL),
    (calls.calls_by_month_job, calls_sql.CALLS_BY_MONTH_SQL),
    (calls.response_by_precinct_job, calls_sql.RESPONSE_BY_PRECINCT_SQL),
    (calls.precinct_response_trend_job, calls_sql.PRECINCT_RESPONSE_TREND_SQL),
    (calls.live_calls_job, calls_sql.LIVE_CALLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_daily_counts_order(spark, duck, root):
    assert_same(incidents.daily_counts_job(spark, root), duck, incidents_sql.DAILY_COUNTS_SQL,
                ordered=True)


def test_call_parse(spark, duck, root):
    df = calls.call_parse_job(spark, root).drop("ingestion_time")
    assert_same(df, duck, calls_sql.CALL_PARSE_SQL)

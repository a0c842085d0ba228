import pytest

from compare import assert_same
from lakeforge.plans import members, members_sql, sales, sales_sql, warehouse, warehouse_sql

CASES = [
    (sales.sentinels_to_null_job, sales_sql.SENTINELS_TO_NULL_SQL),
    (sales.coerce_types_job, sales_sql.COERCE_TYPES_SQL),
    (sales.impute_median_job, sales_sql.IMPUTE_MEDIAN_SQL),
    (sales.impute_mode_job, sales_sql.IMPUTE_MODE_SQL),
    (sales.clean_sales_job, sales_sql.CLEAN_SALES_SQL),
    (sales.sales_by_season_job, sales_sql.SALES_BY_SEASON_SQL),
    (sales.profile_columns_job, sales_sql.PROFILE_COLUMNS_SQL),
    (warehouse.items_left_join_job, warehouse_sql.ITEMS_LEFT_JOIN_SQL),
    (warehouse.sales_join_chain_job, warehouse_sql.SALES_JOIN_CHAIN_SQL),
    (warehouse.row_counts_job, warehouse_sql.ROW_COUNTS_SQL),
    (warehouse.date_dim_observed_job, warehouse_sql.DATE_DIM_OBSERVED_SQL),
    (warehouse.order_warehouse_job, warehouse_sql.ORDER_WAREHOUSE_SQL),
    (warehouse.order_warehouse_wide_job, warehouse_sql.ORDER_WAREHOUSE_WIDE_SQL),
    (warehouse.seller_dim_lookup_job, warehouse_sql.SELLER_DIM_LOOKUP_SQL),
    (warehouse.describe_numeric_job, warehouse_sql.DESCRIBE_NUMERIC_SQL),
    (warehouse.profile_dataset_job, warehouse_sql.PROFILE_DATASET_SQL),
    (warehouse.incremental_order_pull_job, warehouse_sql.INCREMENTAL_ORDER_PULL_SQL),
    (warehouse.sales_rollup_job, warehouse_sql.SALES_ROLLUP_SQL),
    (warehouse.buyer_cohorts_job, warehouse_sql.BUYER_COHORTS_SQL),
    (warehouse.delivery_times_job, warehouse_sql.DELIVERY_TIMES_SQL),
    (members.detect_changes_job, members_sql.DETECT_CHANGES_SQL),
    (members.scd2_close_job, members_sql.SCD2_CLOSE_SQL),
    (members.scd2_merge_job, members_sql.SCD2_MERGE_SQL),
    (members.scd2_current_job, members_sql.SCD2_CURRENT_SQL),
    (members.insert_if_absent_job, members_sql.INSERT_IF_ABSENT_SQL),
    (members.append_with_ids_job, members_sql.APPEND_WITH_IDS_SQL),
    (members.lookup_first_job, members_sql.LOOKUP_FIRST_SQL),
    (members.staging_csv_roundtrip_job, members_sql.STAGING_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)

"""Customer history and table maintenance on small made-up rows."""

import datetime as dt
import os
import shutil

from lakeforge.operators.joins import lookup_with_default
from lakeforge.operators.scd2 import current_violations, scd2_merge, split_staging
from lakeforge.operators.tables import append_with_ids, delete_by_keys, insert_if_absent
from lakeforge.plans import incidents, members, warehouse

D = dt.date
HIST = members.HISTORY_SCHEMA
STAGE = members.STAGING_SCHEMA


def history(spark):
    rows = [
        (1, "A", "a@x", "1", "1 Road, Town", "2020-01-01", D(2020, 1, 1), None, True),
        (2, "B", "b@x", "2", "2 Road, Town", "2020-01-01", D(2019, 1, 1), D(2020, 1, 1), False),
        (2, "B", "b@x", "2", "2 Lane, Town", "2020-01-01", D(2020, 1, 1), None, True),
        (3, "C", None, "3", "3 Road, Town", "2020-01-01", D(2020, 1, 1), None, True),
        (4, "D", "d@x", "4", "4 Road, Town", "2020-01-01", D(2020, 1, 1), None, True),
    ]
    return spark.createDataFrame(rows, HIST)


def staging(spark):
    rows = [
        (1, "A", "a@x", "1", "1 Road, Town", "2021-01-01"),      # join date only: unchanged
        (2, "B", "b@x", "2", "9 Lane, Town", "2020-01-01"),      # address changed
        (3, "C", "c@x", "3", "3 Road, Town", "2020-01-01"),      # null email -> value
        (5, "E", "e@x", "5", "5 Road, Town", "2020-01-01"),      # new key
        (6, "F", "f@x", "6", "6 Road", "2020-01-01"),            # repeated key
        (6, "F", "f@x", "6", "7 Road", "2020-01-01"),
        (None, "G", "g@x", "7", "8 Road", "2020-01-01"),         # null key
    ]
    return spark.createDataFrame(rows, STAGE)


def test_scd2_merge_paths_and_properties(spark):
    valid, rejects = split_staging(staging(spark), "customer_id")
    got = sorted((r.customer_id or 0, r.reason) for r in rejects.collect())
    assert got == [(0, "null_key"), (6, "repeated_key"), (6, "repeated_key")]
    merged = scd2_merge(history(spark), valid, "customer_id", members.TRACKED, "2025-06-01")
    rows = {(r.customer_id, r.start_date): r for r in merged.collect()}
    assert len(rows) == 8
    assert rows[(1, D(2020, 1, 1))].is_current and rows[(1, D(2020, 1, 1))].join_date == "2020-01-01"
    assert not rows[(2, D(2020, 1, 1))].is_current and rows[(2, D(2020, 1, 1))].end_date == D(2025, 6, 1)
    assert rows[(2, D(2025, 6, 1))].address == "9 Lane, Town" and rows[(2, D(2025, 6, 1))].is_current
    assert rows[(3, D(2025, 6, 1))].email == "c@x"
    assert rows[(4, D(2020, 1, 1))].is_current
    assert rows[(5, D(2025, 6, 1))].is_current and rows[(5, D(2025, 6, 1))].end_date is None
    assert current_violations(merged, "customer_id").count() == 0
    again = scd2_merge(merged, valid, "customer_id", members.TRACKED, "2025-06-01")
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_merge_into_table_repoints_snapshot(spark, tmp_path):
    out = members.merge_into_table(spark, "hist_test_table", history(spark), staging(spark),
                                   str(tmp_path))
    assert out.where("is_current").count() == 5
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 3
    out2 = members.merge_into_table(spark, "hist_test_table", spark.table("hist_test_table"),
                                    staging(spark), str(tmp_path))
    assert out2.count() == 8
    spark.sql("DROP TABLE hist_test_table")


def test_insert_append_delete(spark):
    hist = history(spark)
    new = insert_if_absent(hist, staging(spark), "customer_id", ["address"])
    got = {r.customer_id: r.address for r in new.collect()}
    assert got == {5: "5 Road, Town", 6: "6 Road"}
    ids = {r.customer_id: r.new_id for r in append_with_ids(hist, new, "customer_id").collect()}
    assert ids == {5: 5, 6: 6}
    empty = hist.limit(0)
    assert {r.new_id for r in append_with_ids(empty, new, "customer_id").collect()} == {1, 2}
    keys = spark.createDataFrame([(2,), (2,), (99,), (None,)], "customer_id long")
    report, remaining = delete_by_keys(hist, keys, "customer_id")
    assert sorted((r.customer_id, r.found, r.rows_deleted) for r in report.collect()) == [
        (2, True, 2), (99, False, 0)]
    assert remaining.count() == 3 and remaining.where("customer_id = 2").count() == 0


def test_lookup_with_default(spark):
    items = spark.createDataFrame([("o1", "s1"), ("o2", "s2"), ("o3", None)], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s1", None, "SP")], "seller_id string, seller_city string, seller_state string")
    got = {r.order_id: (r.seller_city, r.seller_state) for r in
           lookup_with_default(items, sellers, "seller_id", ["seller_city", "seller_state"], "unknown").collect()}
    assert got == {"o1": (None, "SP"), "o2": ("unknown", "unknown"), "o3": ("unknown", "unknown")}


def test_staging_csv_round_trip(spark, tmp_path):
    rows = [(1, "Ann ", "", "1", 'A "quoted", address', "2020"),
            (2, None, None, "2", "line\nbreak, here", ""),
            (2, " Bob", "b@x", "3", "back\\slash", None)]
    df = spark.createDataFrame(rows, STAGE)
    path = str(tmp_path / "csv")
    members.write_staging_csv(df, path)
    back = members.read_staging_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_bronze_all_formats_round_trip(spark, tmp_path, root):
    feed = incidents.read_bronze(spark, root.replace("sf0.01", "sf0.001"))
    odd = spark.createDataFrame(
        [("s", "a,b", None, "", 'q"uote', "line\nbreak", float("nan"), None, "t", " x ", None,
          None, None, None, None)], feed.schema)
    df = feed.unionByName(odd).unionByName(odd)
    counts = {r.format: r.rows for r in
              incidents.bronze_all_formats(df, str(tmp_path / "b")).collect()}
    n = df.count()
    assert counts == {"csv": n, "json": n, "parquet": n}
    for fmt, reader in [("csv", spark.read.schema(df.schema).option("header", True)
                         .option("escape", '"').option("multiLine", True)
                         .option("nullValue", "\u0000").csv),
                        ("json", spark.read.schema(df.schema).json)]:
        back = reader(str(tmp_path / "b" / fmt))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, fmt
    empty = incidents.bronze_all_formats(df.limit(0), str(tmp_path / "e"))
    assert empty.count() == 0 and not os.path.exists(tmp_path / "e")


def test_incremental_pull_advances_mark(spark, tmp_path):
    orders = spark.createDataFrame(
        [("o1", "2018-06-30 23:59:59"), ("o2", "2018-07-01 00:00:00"), ("o3", "junk"),
         ("o4", None), ("o5", "2018-08-01 10:00:00")], "order_id string, order_purchase_timestamp string")
    state, target = str(tmp_path / "mark"), str(tmp_path / "out")
    first = warehouse.incremental_pull(orders, "order_purchase_timestamp", state, target,
                                       "2018-06-30 23:59:59")
    assert sorted(r.order_id for r in first.collect()) == ["o2", "o5"]
    assert warehouse.stored_mark(spark, state) == "2018-08-01 10:00:00"
    second = warehouse.incremental_pull(orders, "order_purchase_timestamp", state, target,
                                        "2018-06-30 23:59:59")
    assert second.count() == 0
    assert spark.read.parquet(target).count() == 2
    # A stop before the mark is stored: the restart pulls into the same folder again.
    shutil.rmtree(state)
    again = warehouse.incremental_pull(orders, "order_purchase_timestamp", state, target,
                                       "2018-06-30 23:59:59")
    assert again.count() == 2 and spark.read.parquet(target).count() == 2


def test_report_rows_equal_star_view(spark, root):
    star = incidents.IncidentStar(incidents.read_bronze(spark, root))
    a, b = star.star, star.report_rows
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_load_appends_then_replaces(spark, tmp_path):
    from lakeforge.operators.tables import load_into_table, register_table
    df = staging(spark)
    members.write_staging_csv(df, str(tmp_path / "csv"))
    register_table(spark, "staging_load_test", STAGE, location=str(tmp_path / "table"))
    load_into_table(members.read_staging_csv(spark, str(tmp_path / "csv")), "staging_load_test")
    load_into_table(members.read_staging_csv(spark, str(tmp_path / "csv")), "staging_load_test")
    assert spark.table("staging_load_test").count() == 2 * df.count()
    load_into_table(members.read_staging_csv(spark, str(tmp_path / "csv")), "staging_load_test",
                    replace=True)
    assert spark.table("staging_load_test").count() == df.count()
    spark.sql("DROP TABLE staging_load_test")

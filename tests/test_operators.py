"""Operators on small hand-built rows, each compared with a brute-force answer."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import epoch_or_iso_date, season
from lakeforge.functions.text import bucket_by_keyword, descending_text_key, extract_price
from lakeforge.operators.cleaning import (coerce_types, dedup_by_key, impute_median,
                                          impute_mode, sentinels_to_null)
from lakeforge.operators.profiling import describe_numeric, profile_columns, row_counts
from lakeforge.operators.quality import quality_report
from lakeforge.operators.ranking import leading_label, top_k, with_global_position


def test_epoch_or_iso_dates(spark):
    rows = [("1735689600000",), ("1735689600000.0",), ("2025-03-04T05:06:07.000",),
            ("junk",), ("20250102",), ("2025-02-30",), (None,), ("",), ("2025-05-10",)]
    df = spark.createDataFrame(rows, "s string").select(epoch_or_iso_date("s").alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 3, 4), None,
                   dt.date(1970, 1, 1), None, None, None, dt.date(2025, 5, 10)]


def test_bucket_first_keyword_wins(spark):
    rows = [("Burglary and theft",), ("simple assault ",), ("Noise - Street",), (None,),
            ("Fire",)]
    df = spark.createDataFrame(rows, "t string").select(bucket_by_keyword("t").alias("b"))
    assert [r.b for r in df.collect()] == ["THEFT", "ASSAULT", "NOISE COMPLAINT", None, "FIRE"]


def test_descending_text_key_orders_reverse(spark):
    words = ["b", "a", "ab", "", "ba", "é", "z", "aa"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.w for r in df.orderBy(descending_text_key("w")).collect()]
    assert got == sorted(words, key=lambda w: w.encode(), reverse=True)


def test_dedup_by_key_prefers_then_newest_then_smallest(spark):
    # Key k1 is hot; k2 ties on everything but the payload; k3 has only null payloads.
    rows = [("k1", 1.0, "2025-01-01", "x")] * 50 + [
        ("k1", None, "2025-02-01", "y"),
        ("k1", 2.0, "2025-01-02", "z"),
        ("k2", 1.0, "2025-01-01", "b"),
        ("k2", 1.0, "2025-01-01", "a"),
        ("k3", None, "2025-01-01", None),
        ("k3", None, "2025-01-01", "c"),
    ]
    df = spark.createDataFrame(rows, "k string, lat double, ts string, v string")
    out = dedup_by_key(df, ["k"], prefer=[F.col("lat").isNull()], newest_text="ts")
    got = {r.k: (r.lat, r.ts, r.v) for r in out.collect()}
    assert got == {"k1": (2.0, "2025-01-02", "z"), "k2": (1.0, "2025-01-01", "a"),
                   "k3": (None, "2025-01-01", "c")}


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_position_matches_row_number(spark, partitions):
    random.seed(7)
    rows = [(random.choice(["a", "b", None, "c"]), random.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("g").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    got = with_global_position(df, order, "pos", start=1, partitions=partitions)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    joined = got.join(want, "id")
    assert joined.where(F.col("pos") != F.col("want")).count() == 0
    assert joined.count() == 500


def test_leading_label_ties_go_to_smallest(spark):
    rows = [("c1", "THEFT", 2), ("c1", "ASSAULT", 2), ("c1", None, 1),
            ("c2", None, 5), ("c2", "FIRE", 3), ("c3", None, 2), ("c3", "X", 2)]
    df = spark.createDataFrame(rows, "city string, label string, n long")
    out = leading_label(df, ["city"], "label", "n", "total", "top", "top_n")
    got = {r.city: (r.total, r.top, r.top_n) for r in out.collect()}
    assert got == {"c1": (5, "ASSAULT", 2), "c2": (8, None, 5), "c3": (4, "X", 2)}


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "l string, n int")
    out = top_k(df, [F.col("n").desc(), F.col("l").asc()], 3)
    assert [(r["rank"], r.l) for r in out.orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_sales_cleaning_cases(spark):
    rows = [("t1", "1", "b", "x"), ("t2", "2", "a", "error"), ("t3", "3", "b", "UNKNOWN"),
            ("t4", "10", "a", ""), ("t5", "ERROR", None, None), ("t5", "ERROR", None, None),
            ("t6", " 4 ", "c", "y"), ("t7", "nan", "c", "y")]
    raw = spark.createDataFrame(rows, "id string, q string, pay string, loc string")
    nulled = sentinels_to_null(raw)
    assert [r.loc for r in nulled.orderBy("id").collect()] == [
        "x", "error", None, None, None, None, "y", "y"]
    typed = coerce_types(nulled, {"q": "double"})
    assert [r.q for r in typed.orderBy("id").collect()] == [
        1.0, 2.0, 3.0, 10.0, None, None, 4.0, None]
    filled = impute_median(typed, ["q"])
    # Non-null values 1, 2, 3, 10, 4: the median is 3.
    assert sorted(r.q for r in filled.collect()) == [1.0, 2.0, 3.0, 3.0, 3.0, 3.0, 4.0, 10.0]
    moded = impute_mode(nulled, ["pay"])
    # a: 2, b: 2, c: 2 rows -> ties go to the smallest text.
    assert [r.pay for r in moded.orderBy("id").collect()] == ["b", "a", "b", "a", "a", "a", "c", "c"]


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "q double")
    assert sorted(r.q for r in impute_median(df, ["q"]).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_season(spark):
    df = spark.createDataFrame([(dt.date(2024, m, 1),) for m in range(1, 13)] + [(None,)], "d date")
    got = [r.s for r in df.select(season("d").alias("s")).collect()]
    assert got == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer",
                   "Summer", "Fall", "Fall", "Fall", "Winter", None]


def test_describe_numeric(spark):
    rows = [(1.0, 5), (2.0, None), (3.0, 7), (10.0, None), (None, None), (float("nan"), None)]
    df = spark.createDataFrame(rows, "x double, y int")
    got = {r.column_name: r for r in describe_numeric(df, ["x", "y"]).collect()}
    x = got["x"]
    assert (x["count"], x["min"], x["p25"], x["p50"], x["p75"], x["max"]) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert math.isclose(x["std"], 4.082483, rel_tol=1e-6) and x["mean"] == 4.0
    assert got["y"]["count"] == 2 and got["y"]["p50"] == 6.0


def test_describe_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = describe_numeric(df, ["x"]).collect()[0]
    assert row["count"] == 0 and row["mean"] is None and row["std"] is None


def test_profile_and_row_counts(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a", 1)], "s string, n int")
    got = {r.column_name: (r.data_type, r.null_count, r.non_null_count)
           for r in profile_columns(df).collect()}
    assert got == {"s": ("string", 1, 2), "n": ("int", 2, 1)}
    counts = {r.table_name: r.rows for r in row_counts({"t1": df, "t2": df.limit(1)}).collect()}
    assert counts == {"t1": 3, "t2": 1, None: 4}


def test_quality_report_cases(spark):
    schema = "incident_id string, incident_date date, type_id long, location_id long, latitude double, longitude double"
    d = dt.date(2025, 1, 1)
    fact = spark.createDataFrame([("a", d, 1, 1, 50.0, -60.0), ("b", d, 1, 1, 51.5, -0.1),
                                  ("c", d, 1, 1, float("nan"), -70.0)], schema)
    report = {r.check: r for r in quality_report(
        fact, ["incident_id", "incident_date", "type_id", "location_id"],
        {"latitude": (20.0, 50.0), "longitude": (-130.0, -60.0)}).collect()}
    assert report["bounds"].bad_rows == 2 and report["bounds"].passed
    assert report["not_empty"].overall_pass
    empty = quality_report(fact.limit(0), ["incident_id"], {"latitude": (20.0, 50.0)})
    rows = {r.check: r for r in empty.collect()}
    assert not rows["not_empty"].passed and not rows["not_empty"].overall_pass


def test_extract_price(spark):
    rows = [("£51.77",), ("£1,234.50",), ("£5",), (None,), ("12.5 and 3.25",)]
    df = spark.createDataFrame(rows, "p string").select(extract_price("p").alias("v"))
    assert [r.v for r in df.collect()] == [51.77, 234.5, None, None, 12.5]


def test_approximate_quantile_options(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)] + [(None,)], "x double")
    row = describe_numeric(df, ["x"], approx_accuracy=10000).collect()[0]
    assert abs(row["p50"] - 500.5) <= 1 and abs(row["p25"] - 250.75) <= 1
    filled = impute_median(df, ["x"], approx_accuracy=10000).where("x between 499 and 502")
    assert filled.count() == 5  # 499..502 plus the filled median

"""Exact quantiles equal Spark's one-task percentile, on columns large enough to be bracketed."""

from pyspark.sql import functions as F

from lakeforge.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


def test_equal_percentile(spark):
    columns = {"spread": F.rand(1) * 1e6, "ties": F.floor(F.rand(2) * 5), "one": F.lit(7), "ids": F.col("id") + 10**12,
               "hot": F.when(F.col("id") % 3 > 0, F.lit(0.5)).otherwise(F.randn(3)), "some": F.when(F.col("id") < 11, F.col("id"))}
    df = spark.range(60_000).select([c.cast("double").alias(name) for name, c in columns.items()])
    values = df.unpivot([], list(columns), "name", "value").cache()
    got = {r["name"]: r.quantiles for r in exact_quantiles(values, "name", "value", SHARES).collect()}
    want = {r["name"]: r.q for r in values.groupBy("name").agg(F.percentile("value", F.array(*map(F.lit, SHARES))).alias("q")).collect()}
    assert got == want


def test_only_a_small_part_is_ordered(spark):
    plan = exact_quantiles(spark.range(10).select(F.lit("x").alias("g"), F.col("id").cast("double").alias("v")), "g", "v", [0.5])
    assert "percentile(" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_empty_and_single(spark):
    one = spark.createDataFrame([("a", 3.0), ("b", None), (None, 1.0), (None, 2.0)], "g string, v double")
    assert {r.g: r.quantiles for r in exact_quantiles(one, "g", "v", [0.5]).collect()} == {"a": [3.0], None: [1.5]}
    assert exact_quantiles(one.where("false"), "g", "v", [0.5]).count() == 0

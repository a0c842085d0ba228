"""Surges of emergency calls: days on which a precinct gets far more calls than usual."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.tables import repoint_table
from lakeforge.plans.calls import parse_calls
from lakeforge.session import scratch_path, use_utc
from lakeforge.sources.tables import read_table

#: A number of calls this close to the limit is a tie, and a tie is no surge.
TIE = 1e-6

ALERT_SCHEMA = ("alert_type string, precinct string, severity string, message string, "
                "time timestamp, acknowledged boolean")


def call_surges(messages: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Calls per precinct and UTC day, beside the mean and deviation of the ``days`` days before.

    Messages with the same value are one call; calls without precinct or readable time are left out.
    Days without calls count as 0 but have no row. ``surge`` says whether the calls exceed the mean by
    more than ``deviations`` deviations. The last three columns are null until a precinct has been
    seen for ``days`` days. The windows see one row per precinct and day, however many calls there are.
    """
    calls = parse_calls(messages.dropDuplicates(["value"]))
    daily = (calls.where("precinct is not null and incident_date is not null")
             .groupBy("precinct", F.col("incident_date").alias("call_date")).agg(F.count(F.lit(1)).alias("calls"))
             .withColumn("day", F.unix_date("call_date")))
    of_precinct = Window.partitionBy("precinct").orderBy("day")
    earlier = of_precinct.rangeBetween(-days, -1)
    total, squares = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in (F.col("calls"), F.col("calls") * F.col("calls")))
    known = F.col("day") - F.min("day").over(of_precinct) >= days
    # Whole numbers up to the root, so equal days have a deviation of exactly 0.
    usual = F.when(known, total / days)
    deviation = F.when(known, F.sqrt(days * squares - total * total) / days)
    return (daily.withColumns({"usual_calls": usual, "deviation": deviation})
            .withColumn("surge", F.col("calls") - F.col("usual_calls") - deviations * F.col("deviation") >= TIE)
            .drop("day"))


def surge_alerts(surges: DataFrame) -> DataFrame:
    """An open alert for each surge; critical if the calls are at least twice the usual number."""
    return surges.where("surge").select(
        F.lit("call_surge").alias("alert_type"), "precinct",
        F.when(F.col("calls") >= 2 * F.col("usual_calls"), "critical").otherwise("warning").alias("severity"),
        F.format_string("%s: %d calls, usually %.1f", "precinct", "calls", "usual_calls").alias("message"),
        F.col("call_date").cast("timestamp").alias("time"), F.lit(False).alias("acknowledged"))


def add_alerts(spark: SparkSession, table: str, alerts: DataFrame, base: str) -> DataFrame:
    """Add to ``table`` the alerts whose type, precinct and time it lacks; returns all its alerts.

    Stored alerts stay as they are, acknowledged or not. The new contents are written to a folder of
    their own under ``base``, then the table is pointed to it, so a stopped run can be repeated.
    """
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
        alerts = stored.unionByName(alerts.join(stored, ["alert_type", "precinct", "time"], "left_anti"))
    snapshot = f"{base.rstrip('/')}/alerts-{uuid.uuid4().hex}"
    alerts.write.parquet(snapshot)
    repoint_table(spark, table, ALERT_SCHEMA, snapshot)
    return spark.table(table)


def call_surges_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls per precinct, stored, with an alert for each surge in a table of its own."""
    use_utc(spark)
    base = scratch_path(spark, "call_surges")
    call_surges(read_table(spark, root, "call_messages")).write.parquet(f"{base}/days")
    surges = spark.read.parquet(f"{base}/days")
    add_alerts(spark, "call_alerts_" + base.rsplit("-", 1)[-1], surge_alerts(surges), base)
    return surges

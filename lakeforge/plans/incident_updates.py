"""Incidents over time: the versions of each incident from pull to pull, and the daily update of the gold star."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.cleaning import missing_id
from lakeforge.operators.tables import append_with_ids, repoint_table, table_location
from lakeforge.plans import incidents
from lakeforge.plans.feeds import bronze_from_pages
from lakeforge.session import scratch_path, use_utc
from lakeforge.sources.tables import read_table

#: A change in any of these opens a new version of an incident.
TRACKED = ["source", "incident_type", "incident_date", "latitude", "longitude", "street_name", "outcome_status"]


def incident_versions(pulls: DataFrame) -> DataFrame:
    """One row per version of each incident, with the ingestion times from and to which it held.

    ``pulls`` are bronze rows in any order; rows without a usable id are ignored. Of pulls of one id
    at the same time, the smallest over the tracked columns counts, nulls last. NaN is null, and a
    value that comes back opens a version too.

    Pulls without a change are dropped within each day first, so an id that is pulled very often
    reaches its own task with its changes and one row per day only.
    """
    number = {c: F.when(~F.isnan(c), F.col(c)) for c in ("latitude", "longitude")}
    order = F.struct(*[x for c in TRACKED for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    states = (pulls.where(~missing_id(F.col("incident_id"))).withColumns(number)
              .groupBy("incident_id", F.col("ingestion_timestamp").alias("valid_from"))
              .agg(F.min(order).alias("state"))
              .withColumn("day", F.substring("valid_from", 1, 10)))
    changed = states
    for keys in (["incident_id", "day"], ["incident_id"]):
        before = F.lag("state").over(Window.partitionBy(*keys).orderBy("valid_from"))
        changed = changed.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    in_time = Window.partitionBy("incident_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(in_time)
    return changed.select("incident_id", F.row_number().over(in_time).alias("version"), *[f"state.{c}" for c in TRACKED],
                          "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def extend_dimension(dim: DataFrame, rows: DataFrame, names: dict[str, str], id_col: str) -> DataFrame:
    """``dim`` with all its ids, and a row for each natural key of ``rows`` that it lacks.

    New rows get the ids after the largest one, in ascending order of the key, nulls last; null
    equals null. ``names`` maps columns of ``rows`` to those of ``dim``.
    """
    keys = rows.select(*[F.col(c).alias(name) for c, name in names.items()]).distinct()
    known = dim.select(*[F.col(name).alias(f"_lf_{name}") for name in names.values()])
    same = [F.col(name).eqNullSafe(F.col(f"_lf_{name}")) for name in names.values()]
    new = append_with_ids(dim, keys.join(known, same, "left_anti"), id_col, id_col, list(names.values()))
    return dim.unionByName(new.select(dim.columns))


def read_gold(spark: SparkSession, fact_table: str) -> dict[str, DataFrame]:
    """Both dimensions and the fact of the published gold star; the dimensions lie beside the fact."""
    folder = os.path.dirname(table_location(spark, fact_table).rstrip("/"))
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("dim_incident_type", "dim_location", "fact_incidents")}


def publish_gold(spark: SparkSession, fact_table: str, folder: str) -> DataFrame:
    """Make the complete gold star in ``folder`` the current one, in one step; returns its fact."""
    fact = spark.read.parquet(f"{folder}/fact_incidents")
    repoint_table(spark, fact_table, incidents.ddl(fact), f"{folder}/fact_incidents")
    return fact


def upsert_gold(spark: SparkSession, fact_table: str, silver: DataFrame, base: str) -> DataFrame:
    """Bring the published gold star up to date with merged ``silver``; returns the new fact.

    Dimension rows keep their ids, also those that no incident uses any more. The new star is
    written to a folder of its own under ``base`` and published once complete, so after a stop the
    old one is still whole and a rerun gives the same ids.
    """
    old = read_gold(spark, fact_table)
    folder = f"{base.rstrip('/')}/gold-{uuid.uuid4().hex}"
    names = {"dim_incident_type": ({"incident_type_clean": "type_name", "source": "category"}, "type_id"),
             "dim_location": ({"city": "city"}, "location_id")}
    keys = incidents.natural_keys(silver)
    for name, (columns, id_col) in names.items():
        extend_dimension(old[name], keys, columns, id_col).write.parquet(f"{folder}/{name}")
    dims = [spark.read.parquet(f"{folder}/{name}") for name in names]
    incidents.incident_fact(silver, *dims).write.parquet(f"{folder}/fact_incidents")
    return publish_gold(spark, fact_table, folder)


# Jobs over a data root holding incident_feed and raw_feed_pages.

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return bronze_from_pages(read_table(spark, root, "raw_feed_pages")).drop("page_id", "record_index")


def incident_history_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ["incident_id", "ingestion_timestamp", *TRACKED]
    return incident_versions(incidents.read_bronze(spark, root).select(columns)
                             .unionByName(_pages(spark, root).select(columns)))


def gold_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """A day's run: build silver and gold from the bronze feed, merge the fetched pages, and update gold."""
    use_utc(spark)
    base = scratch_path(spark, "gold_upsert")
    silver_table, fact_table = (f"{name}_{base.rsplit('-', 1)[-1]}" for name in ("silver_daily", "gold_fact_daily"))
    incidents.gold_star(spark, incidents.read_bronze(spark, root), f"{base}/first", fail_on_critical=False)
    repoint_table(spark, silver_table, incidents.ddl(spark.read.parquet(f"{base}/first/silver")), f"{base}/first/silver")
    publish_gold(spark, fact_table, f"{base}/first")
    merged = incidents.upsert_silver(spark, silver_table, _pages(spark, root), base)
    return upsert_gold(spark, fact_table, merged, base)

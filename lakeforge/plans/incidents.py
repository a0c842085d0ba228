"""Incident analytics: bronze feeds to a silver table, a gold star schema, and the
dashboard reports over batch incidents and live calls together."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import epoch_or_iso_date, year_month
from lakeforge.functions.text import bucket_by_keyword, city_label, display_city, normalize_text
from lakeforge.operators.cleaning import dedup_by_key, missing_id
from lakeforge.operators.dimensions import build_dimension, resolve_keys
from lakeforge.operators.partitioning import spread_small_input
from lakeforge.operators.profiling import value_counts
from lakeforge.operators.quality import failed_critical, quality_report
from lakeforge.operators.ranking import leading_label, top_k
from lakeforge.operators.tables import repoint_table
from lakeforge.plans.calls import parse_calls, to_live_rows
from lakeforge.plans.feeds import bronze_from_pages, split_pages
from lakeforge.session import ensure_checkpoint_dir, scratch_path, use_utc
from lakeforge.sources.tables import CSV_NULL, read_table

log = logging.getLogger(__name__)

# Declared schema of the bronze incident table (the union of all feeds).
BRONZE_SCHEMA = ("source string, city string, country string, incident_id string, "
                 "incident_type string, incident_date string, latitude double, "
                 "longitude double, ingestion_timestamp string, street_name string, "
                 "outcome_status string, incident_time string, priority string, "
                 "response_time int, status string")

SILVER_COLUMNS = ["incident_id", "source", "city", "country", "incident_type",
                  "incident_type_clean", "incident_date", "incident_date_clean", "latitude",
                  "longitude", "ingestion_timestamp", "street_name", "outcome_status",
                  "incident_time", "priority", "response_time", "status"]

# Coordinate ranges the quality report expects for the served region.
LATITUDE_RANGE = (20.0, 50.0)
LONGITUDE_RANGE = (-130.0, -60.0)

LIVE_CITY = "New_York"


def has_coordinates(df: DataFrame) -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze incident table read with its declared schema."""
    return spread_small_input(
        spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/incident_feed.parquet"))


def silver_incidents(bronze: DataFrame) -> DataFrame:
    """Bronze to silver.

    1. Drop rows whose id is null, or empty, ``nan`` or ``None`` after trimming.
    2. Keep one row per id: a row whose coordinates are both usable if there
       is one, then the latest ingestion time (text order), then the smallest row over
       all columns.
    3. Drop rows without usable coordinates (null or NaN), so an id whose survivor lacks
       them disappears.
    4. Add the trimmed, upper-cased type and the cleaned date (epoch milliseconds or ISO).
    """
    with_id = bronze.where(~missing_id(F.col("incident_id")))
    both_present = has_coordinates(with_id)
    one = dedup_by_key(with_id, ["incident_id"], prefer=[~both_present],
                       newest_text="ingestion_timestamp")
    return _cleaned(one.where(has_coordinates(one))).select(SILVER_COLUMNS)


def _cleaned(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"incident_type_clean": normalize_text("incident_type"),
                             "incident_date_clean": epoch_or_iso_date("incident_date")})


def merge_silver(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Silver with newly pulled bronze rows merged in, and ``change`` (new, updated or kept) per id.

    Equals ``silver_incidents`` over all bronze rows ever pulled, but reads only silver and the
    batch: a row with coordinates always wins over one without, so silver holds the best of all
    earlier rows. Columns that the batch lacks are null. Of equal rows the stored one counts.
    """
    bronze_columns = [f.split()[0] for f in BRONZE_SCHEMA.split(", ")]
    usable = batch.where(~missing_id(F.col("incident_id")) & has_coordinates(batch))
    rows = (silver.select(*bronze_columns, F.lit(False).alias("_lf_pulled"))
            .unionByName(usable.withColumn("_lf_pulled", F.lit(True)), allowMissingColumns=True))
    one = dedup_by_key(rows, ["incident_id"], prefer=[], newest_text="ingestion_timestamp",
                       also={"_lf_all_new": F.min("_lf_pulled")})
    change = (F.when(~F.col("_lf_pulled"), "kept").when(F.col("_lf_all_new"), "new").otherwise("updated"))
    return _cleaned(one).select(*SILVER_COLUMNS, change.alias("change"))


def upsert_silver(spark: SparkSession, table: str, batch: DataFrame, base: str) -> DataFrame:
    """Merge a batch into the stored silver ``table`` and return the merged rows with their ``change``.

    The merged rows are written to a folder of their own under ``base``; then the table is pointed
    to it in one step. After a stop before that step the table is as it was, and after a stop
    behind it a rerun finds every row kept.
    """
    snapshot = f"{base.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    silver = spark.table(table)
    merge_silver(silver, batch).write.parquet(snapshot)
    repoint_table(spark, table, ddl(silver), snapshot)
    return spark.read.parquet(snapshot)


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def natural_keys(silver: DataFrame) -> DataFrame:
    """The distinct natural keys of both dimensions together, stored: each dimension is built
    from these few rows instead of reading silver again."""
    ensure_checkpoint_dir(silver.sparkSession)
    return silver.select("incident_type_clean", "source", "city").distinct().checkpoint(eager=True)


def incident_type_dim(silver: DataFrame, stored: bool = False) -> DataFrame:
    """One surrogate id per distinct (cleaned type, source), dense from 1 in that order.
    ``stored`` says silver is already a written or checkpointed table."""
    dim = build_dimension(silver, ["incident_type_clean", "source"], "type_id",
                          rename={"incident_type_clean": "type_name", "source": "category"},
                          materialize=not stored)
    return dim.select("type_id", "type_name", "category")


def location_dim(silver: DataFrame, stored: bool = False) -> DataFrame:
    """One surrogate id per distinct city (null included), dense from 1 in city order."""
    return build_dimension(silver, ["city"], "location_id",
                           materialize=not stored).select("location_id", "city")


def incident_fact(silver: DataFrame, type_dim: DataFrame, loc_dim: DataFrame) -> DataFrame:
    """Silver rows with natural keys swapped for dimension ids; a null type or city
    matches no dimension row and drops out."""
    typed = resolve_keys(silver, type_dim, {"incident_type_clean": "type_name",
                                            "source": "category"}, "type_id")
    located = resolve_keys(typed, loc_dim, {"city": "city"}, "location_id")
    return located.select("incident_id", F.col("incident_date_clean").alias("incident_date"),
                          "type_id", "location_id", "latitude", "longitude")


def star_view(fact: DataFrame, type_dim: DataFrame, loc_dim: DataFrame) -> DataFrame:
    """The fact denormalised for dashboards: type name, source and city by left joins."""
    types = type_dim.select("type_id", "type_name", F.col("category").alias("source"))
    return (fact.join(types, "type_id", "left").join(loc_dim, "location_id", "left")
            .select("incident_id", "incident_date", "type_name", "source", "city",
                    "latitude", "longitude"))


def _bucketed_rows(star: DataFrame, live: DataFrame, live_city: str,
                   require_city: bool) -> DataFrame:
    batch = star.where(F.col("city").isNotNull()) if require_city else star
    b = batch.select("city", bucket_by_keyword("type_name").alias("bucket"))
    lv = live.select(F.lit(live_city).alias("city"),
                     bucket_by_keyword("incident_type").alias("bucket"))
    return b.unionByName(lv)


def city_type_counts(star: DataFrame, live: DataFrame, live_city: str = LIVE_CITY) -> DataFrame:
    """Rows per (raw city, type bucket) over batch and live rows. One grouped count over
    the union: each side is pre-aggregated in its own tasks before the shuffle, which is
    the same as summing per-side counts."""
    rows = _bucketed_rows(star, live, live_city, require_city=True)
    return (rows.groupBy("city", F.col("bucket").alias("incident_type"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def city_summary(star: DataFrame, live: DataFrame, city_points: DataFrame,
                 live_city: str = LIVE_CITY) -> DataFrame:
    """Per city: coordinates, total incidents, the leading type bucket, its count and a
    display label. Live calls all count under ``live_city``; nothing is deduplicated
    between or within the two sides."""
    counts = city_type_counts(star, live, live_city)
    lead = leading_label(counts, ["city"], "incident_type", "incident_count",
                         "total_incidents", "top_incident", "top_incident_count")
    points = city_points.select("city", F.col("latitude").alias("_lf_lat"),
                                F.col("longitude").alias("_lf_lon"))
    joined = lead.join(points, "city", "left")
    shown = display_city("city")
    return joined.select(
        shown.alias("city"),
        F.coalesce("_lf_lat", F.lit(0.0)).alias("latitude"),
        F.coalesce("_lf_lon", F.lit(0.0)).alias("longitude"),
        "total_incidents", "top_incident", "top_incident_count",
        city_label(shown, F.col("top_incident")).alias("label"))


def batch_and_live(fact: DataFrame, live: DataFrame) -> DataFrame:
    """UNION ALL of fact and live incidents (id and date); duplicates stay."""
    return (fact.select("incident_id", "incident_date")
            .unionByName(live.select("incident_id", "incident_date")))


def incident_kpis(fact: DataFrame, live: DataFrame) -> DataFrame:
    """Total rows and the latest date over batch and live incidents."""
    return batch_and_live(fact, live).agg(
        F.count(F.lit(1)).alias("total_incidents"), F.max("incident_date").alias("latest_date"))


def daily_counts(fact: DataFrame, live: DataFrame) -> DataFrame:
    """Incidents with an id per date, ascending with the null date last; gaps stay gaps."""
    return (batch_and_live(fact, live).groupBy("incident_date")
            .agg(F.count("incident_id").alias("incident_count"))
            .orderBy(F.col("incident_date").asc_nulls_last()))


def top_types(star: DataFrame, live: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest type buckets over batch and live rows; ties to the smaller label."""
    rows = _bucketed_rows(star, live, LIVE_CITY, require_city=False)
    counts = (rows.where(F.col("bucket").isNotNull())
              .groupBy(F.col("bucket").alias("incident_type"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    ranked = top_k(counts, [F.col("incident_count").desc(), F.col("incident_type").asc()], k)
    return ranked.select("rank", "incident_type", "incident_count")


def daily_type_source(silver: DataFrame) -> DataFrame:
    """Per date, type and source: count and mean coordinates, with year and month."""
    return (silver.groupBy(F.col("incident_date_clean").alias("incident_date"),
                           F.col("incident_type_clean").alias("incident_type"), "source")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.avg("latitude").alias("avg_latitude"),
                 F.avg("longitude").alias("avg_longitude"))
            .select("incident_date", "incident_type", "source",
                    F.year("incident_date").alias("year"), F.month("incident_date").alias("month"),
                    "incident_count", "avg_latitude", "avg_longitude"))


def source_extent(silver: DataFrame) -> DataFrame:
    """Per source: count, centroid and bounding box of its incidents."""
    return silver.groupBy("source").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("latitude").alias("avg_latitude"), F.avg("longitude").alias("avg_longitude"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"))


def incidents_in_period(silver: DataFrame, start: str, end: str,
                        include_end: bool = False) -> DataFrame:
    """Silver rows whose cleaned date is in [start, end), or [start, end] when
    ``include_end``; null dates never qualify. The bounds are literals, so a table
    partitioned or sorted by date prunes files."""
    d = F.col("incident_date_clean")
    upper = d <= F.lit(end).cast("date") if include_end else d < F.lit(end).cast("date")
    return (silver.where((d >= F.lit(start).cast("date")) & upper)
            .select("incident_id", "source", "city", "incident_type_clean",
                    "incident_date_clean"))


def silver_loss_by_source(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per source: bronze rows read, rows without a usable id, rows kept in silver, and
    the rest (repeats of an id and survivors without coordinates) as other drops. Both
    sides are counted by one grouped aggregate each and joined on the few sources."""
    read = bronze.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(missing_id(F.col("incident_id"))).alias("missing_id"))
    kept = silver.groupBy("source").agg(F.count(F.lit(1)).alias("rows_kept"))
    joined = read.join(kept, "source", "left")
    kept_n = F.coalesce("rows_kept", F.lit(0))
    return joined.select("source", "rows_read", "missing_id", kept_n.alias("rows_kept"),
                         (F.col("rows_read") - F.col("missing_id") - kept_n).alias("other_drops"))


def incident_quality_report(fact: DataFrame) -> DataFrame:
    """Not empty and required fields (critical), coordinate bounds (warning)."""
    return quality_report(fact, ["incident_id", "incident_date", "type_id", "location_id"],
                          {"latitude": LATITUDE_RANGE, "longitude": LONGITUDE_RANGE})


def resolvable_rows(silver: DataFrame) -> DataFrame:
    """Star-view rows computed straight from silver.

    Dimension ids are built from the distinct natural keys of silver itself, so a silver
    row reaches the fact exactly when its (type, source) and city are non-null, and the
    view's type name, source and city are those natural keys. Reports that need no ids
    read this instead of joining the fact back to its dimensions: no global numbering,
    no id joins, one pass over silver.
    """
    keyed = silver.where(F.col("incident_type_clean").isNotNull()
                         & F.col("source").isNotNull() & F.col("city").isNotNull())
    return keyed.select("incident_id", F.col("incident_date_clean").alias("incident_date"),
                        F.col("incident_type_clean").alias("type_name"), "source", "city",
                        "latitude", "longitude")


class IncidentStar:
    """Silver, dimensions, fact and view over one bronze frame, each built on first use."""

    def __init__(self, bronze: DataFrame):
        self.bronze = bronze
        self._silver = None
        self._dims = None

    @property
    def silver(self) -> DataFrame:
        if self._silver is None:
            self._silver = silver_incidents(self.bronze)
        return self._silver

    def _dimensions(self):
        if self._dims is None:
            # Silver feeds both dimensions and the fact: materialise it once in the shared
            # checkpoint storage instead of repeating the dedup shuffle for each consumer.
            ensure_checkpoint_dir(self.bronze.sparkSession)
            self._silver = self.silver.checkpoint(eager=True)
            self._dims = (incident_type_dim(self._silver, stored=True),
                          location_dim(self._silver, stored=True))
        return self._dims

    @property
    def type_dim(self) -> DataFrame:
        return self._dimensions()[0]

    @property
    def loc_dim(self) -> DataFrame:
        return self._dimensions()[1]

    @property
    def fact(self) -> DataFrame:
        return incident_fact(self.silver, self.type_dim, self.loc_dim)

    @property
    def star(self) -> DataFrame:
        return star_view(self.fact, self.type_dim, self.loc_dim)

    @property
    def report_rows(self) -> DataFrame:
        """Star-view rows without building ids (see ``resolvable_rows``)."""
        return resolvable_rows(self.silver)


def gold_star(spark: SparkSession, bronze: DataFrame, root: str,
              fail_on_critical: bool = True) -> DataFrame:
    """The daily batch: write silver, both dimensions and the fact under ``root``
    (each replaced as a whole, so a rerun after a stop writes the same data), write the
    fact's quality report beside them, log failed critical checks as an error (and stop there
    unless ``fail_on_critical`` is off), and return the row count of each dataset."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in
             ("silver", "dim_incident_type", "dim_location", "fact_incidents")}
    silver = write_silver(bronze, paths["silver"])
    keys = natural_keys(silver)
    incident_type_dim(keys, stored=True).write.mode("overwrite").parquet(
        paths["dim_incident_type"])
    location_dim(keys, stored=True).write.mode("overwrite").parquet(paths["dim_location"])
    type_dim = spark.read.parquet(paths["dim_incident_type"])
    loc_dim = spark.read.parquet(paths["dim_location"])
    incident_fact(silver, type_dim, loc_dim).write.mode("overwrite").parquet(
        paths["fact_incidents"])
    fact = spark.read.parquet(paths["fact_incidents"])
    check_fact_keys(fact, type_dim, loc_dim)
    report_path = f"{root.rstrip('/')}/quality_report"
    incident_quality_report(fact).write.mode("overwrite").parquet(report_path)
    failures = failed_critical(spark.read.parquet(report_path)).select("check").collect()
    if failures:
        message = f"critical quality checks failed: {', '.join(r.check for r in failures)}"
        log.error(message)
        if fail_on_critical:
            raise ValueError(message)
    counts = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


MONTH_TABLE_COLUMNS = ["month", "incident_id", "incident_date", "type_name", "source", "city",
                       "latitude", "longitude"]


def fact_month_reload(spark: SparkSession, star: DataFrame, table: str, location: str) -> DataFrame:
    """Reload the serving fact: create the table if missing, replace its contents with
    every star-view row plus ``month`` (``yyyy-MM``), laid out in month folders and
    sorted by date, city and type inside each file.

    Range partitioning on (month, date, city, type) spreads a busy month over several
    tasks instead of one, while every file still holds a sorted run.
    """
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (
        incident_id STRING, incident_date DATE, type_name STRING, source STRING,
        city STRING, latitude DOUBLE, longitude DOUBLE, month STRING)
        USING parquet PARTITIONED BY (month) LOCATION '{location}'""")
    rows = star.withColumn("month", year_month("incident_date"))
    order = ["month", "incident_date", "city", "type_name"]
    laid_out = (rows.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order])
                .sortWithinPartitions(*order)
                .select("incident_id", "incident_date", "type_name", "source", "city",
                        "latitude", "longitude", "month"))
    laid_out.write.insertInto(table, overwrite=True)
    return spark.table(table).select(MONTH_TABLE_COLUMNS)


def bronze_all_formats(df: DataFrame, base: str) -> DataFrame:
    """Land a feed as CSV, JSON lines and Parquet under ``base``, replacing old versions,
    and return the rows each format holds when read back with the feed's schema. Empty
    input writes nothing."""
    spark = df.sparkSession
    schema = df.schema
    if df.isEmpty():
        return spark.createDataFrame([], "format string, rows bigint")
    base = base.rstrip("/")
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{base}/csv"))
    df.write.mode("overwrite").json(f"{base}/json")
    df.write.mode("overwrite").parquet(f"{base}/parquet")
    readers = {
        "csv": spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("multiLine", True).option("nullValue", CSV_NULL).csv(f"{base}/csv"),
        "json": spark.read.schema(schema).json(f"{base}/json"),
        "parquet": spark.read.schema(schema).parquet(f"{base}/parquet"),
    }
    out = None
    for name, r in readers.items():
        one = r.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("format"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


# Jobs over a data root holding incident_feed, call_messages and city_points.

def _star(spark: SparkSession, root: str) -> IncidentStar:
    use_utc(spark)
    return IncidentStar(read_bronze(spark, root))


def _live(spark: SparkSession, root: str) -> DataFrame:
    messages = spread_small_input(read_table(spark, root, "call_messages"))
    return to_live_rows(parse_calls(messages))


def city_summary_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _star(spark, root).report_rows
    return city_summary(rows, _live(spark, root), read_table(spark, root, "city_points"))


def city_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return city_type_counts(_star(spark, root).report_rows, _live(spark, root))


def incident_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_kpis(_star(spark, root).report_rows, _live(spark, root))


def daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_counts(_star(spark, root).report_rows, _live(spark, root))


def top_types_job(spark: SparkSession, root: str) -> DataFrame:
    return top_types(_star(spark, root).report_rows, _live(spark, root))


def write_replacing(df: DataFrame, path: str) -> DataFrame:
    """Write a dataset as Parquet, replacing an older version, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_silver(bronze: DataFrame, path: str) -> DataFrame:
    """Write silver (replacing the previous one) and log rows read and rows kept, both
    observed during the single write."""
    read_obs, kept_obs = Observation("bronze_rows"), Observation("silver_rows")
    observed = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    silver = silver_incidents(observed).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    out = write_replacing(silver, path)
    log.info("silver: %s rows read, %s rows kept", read_obs.get["rows"], kept_obs.get["rows"])
    return out


def check_fact_keys(fact: DataFrame, type_dim: DataFrame, loc_dim: DataFrame) -> None:
    """Fail unless every fact row resolves to exactly one row of each dimension.

    The fact is read once: its rows are counted per pair of ids, and the pairs are looked up.
    """
    keys = {"type_id": type_dim, "location_id": loc_dim}
    pairs = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lf_rows"))
    for key, dim in keys.items():
        pairs = pairs.join(dim.groupBy(key).agg(F.count(F.lit(1)).alias(f"_lf_{key}")), key, "left")
    found = {key: F.sum(F.col("_lf_rows") * F.coalesce(f"_lf_{key}", F.lit(0))) for key in keys}
    total = pairs.agg(F.sum("_lf_rows").alias("rows"), *[n.alias(key) for key, n in found.items()]).first()
    for key in keys:
        if total[key] != total["rows"]:
            raise ValueError(f"fact rows do not resolve to exactly one {key}")


def silver_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return write_silver(read_bronze(spark, root), scratch_path(spark, "silver"))


def incident_type_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return write_replacing(_star(spark, root).type_dim, scratch_path(spark, "dim_incident_type"))


def location_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return write_replacing(_star(spark, root).loc_dim, scratch_path(spark, "dim_location"))


def incident_fact_job(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    fact = write_replacing(star.fact, scratch_path(spark, "fact_incidents"))
    check_fact_keys(fact, star.type_dim, star.loc_dim)
    return fact


def star_view_job(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).star


def incident_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_quality_report(_star(spark, root).fact)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return silver_incidents(read_bronze(spark, root))


def silver_loss_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    bronze = read_bronze(spark, root)
    return silver_loss_by_source(bronze, silver_incidents(bronze))


def daily_type_source_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_type_source(_silver(spark, root))


def source_extent_job(spark: SparkSession, root: str) -> DataFrame:
    return source_extent(_silver(spark, root))


def incidents_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_in_period(_silver(spark, root), "2025-03-01", "2025-04-01")


def city_value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_bronze(spark, root), "city")


def gold_star_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    # Unparsable incident dates stay in the fact as nulls, which the required-fields
    # check counts, so this run records the report instead of stopping on it.
    return gold_star(spark, read_bronze(spark, root), scratch_path(spark, "gold"),
                     fail_on_critical=False)


def fact_month_reload_job(spark: SparkSession, root: str) -> DataFrame:
    location = scratch_path(spark, "serving_fact")
    table = "serving_fact_" + location.rsplit("-", 1)[-1]
    return fact_month_reload(spark, _star(spark, root).report_rows, table, location)


def bronze_all_formats_job(spark: SparkSession, root: str) -> DataFrame:
    return bronze_all_formats(read_bronze(spark, root), scratch_path(spark, "bronze"))


def feeds_to_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages as bronze rows, landed in three formats, with rejected pages and counts beside them."""
    records, rejected = split_pages(read_table(spark, root, "raw_feed_pages"))
    base = scratch_path(spark, "bronze_pages")
    records.write.parquet(f"{base}/records")
    rejected.write.parquet(f"{base}/rejected_pages")
    landed = spark.read.parquet(f"{base}/records")
    bronze_all_formats(landed, f"{base}/bronze")
    landed.rollup("source").count().write.parquet(f"{base}/counts")
    for r in spark.read.parquet(f"{base}/counts").orderBy("source").collect():
        log.info("records from %s: %d", r["source"] or "all sources", r["count"])
    return landed


def silver_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the fetched pages into a silver table built from the bronze feed."""
    use_utc(spark)
    base = scratch_path(spark, "silver_upsert")
    table = "silver_incidents_" + base.rsplit("-", 1)[-1]
    silver = write_silver(read_bronze(spark, root), f"{base}/first")
    repoint_table(spark, table, ddl(silver), f"{base}/first")
    batch = bronze_from_pages(read_table(spark, root, "raw_feed_pages")).drop("page_id", "record_index")
    return upsert_silver(spark, table, batch, base)

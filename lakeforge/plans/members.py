"""Customer history: a type-2 dimension maintained from staged CSV batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.records import preview
from lakeforge.operators.scd2 import (current_violations, detect_changes, scd2_close,
                                      scd2_merge, split_staging)
from lakeforge.operators.tables import (append_batch, append_with_ids, insert_if_absent,
                                        load_into_table, lookup_first, register_table,
                                        repoint_table, table_kind, table_location)
from lakeforge.session import scratch_path, use_utc
from lakeforge.sources.tables import CSV_NULL, read_table

KEY = "customer_id"
TRACKED = ["name", "email", "phone_number", "address"]
AS_OF = "2025-06-01"

HISTORY_SCHEMA = ("customer_id BIGINT, name STRING, email STRING, phone_number STRING, "
                  "address STRING, join_date STRING, start_date DATE, end_date DATE, "
                  "is_current BOOLEAN")
STAGING_SCHEMA = ("customer_id BIGINT, name STRING, email STRING, phone_number STRING, "
                  "address STRING, join_date STRING")


def changes(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Current rows whose staged tracked values differ, with old and new address and
    email; a key staged twice yields two rows."""
    current = history.where(F.col("is_current"))
    pairs = detect_changes(current, staged, KEY, TRACKED)
    return pairs.select(F.col(f"h.{KEY}").alias(KEY),
                        F.col("h.address").alias("old_address"),
                        F.col("s.address").alias("new_address"),
                        F.col("h.email").alias("old_email"),
                        F.col("s.email").alias("new_email"))


def closed_copies(history: DataFrame, staged: DataFrame, as_of: str = AS_OF) -> DataFrame:
    valid, _ = split_staging(staged, KEY)
    return scd2_close(history.where(F.col("is_current")), valid, KEY, TRACKED, as_of)


def merged_history(history: DataFrame, staged: DataFrame, as_of: str = AS_OF) -> DataFrame:
    valid, _ = split_staging(staged, KEY)
    return scd2_merge(history, valid, KEY, TRACKED, as_of)


def merge_into_table(spark: SparkSession, table: str, history: DataFrame, staged: DataFrame,
                     base: str, as_of: str = AS_OF) -> DataFrame:
    """Quarantine staged rows with a null or repeated key, write the merged history as a
    fresh snapshot, check one current row per key, then repoint ``table`` to it."""
    base = base.rstrip("/")
    valid, rejects = split_staging(staged, KEY)
    run = uuid.uuid4().hex
    rejects.write.parquet(f"{base}/rejects/run={run}")
    snapshot = f"{base}/snapshots/{run}"
    scd2_merge(history, valid, KEY, TRACKED, as_of).write.parquet(snapshot)
    bad = current_violations(spark.read.parquet(snapshot), KEY)
    if not bad.isEmpty():
        raise ValueError(f"merged history has keys without exactly one current row: "
                         f"{[r[KEY] for r in bad.limit(10).collect()]}")
    repoint_table(spark, table, HISTORY_SCHEMA, snapshot)
    return spark.table(table)


def write_staging_csv(staged: DataFrame, path: str) -> None:
    """Write a staged batch as CSV; fields holding commas, quotes or line breaks are
    quoted and quotes are doubled, so addresses survive."""
    (staged.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(STAGING_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("nullValue", CSV_NULL)
            .csv(path))


# Jobs over a data root holding member_history and member_updates.

def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "member_history"), read_table(spark, root, "member_updates")


def detect_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return changes(*_tables(spark, root))


def scd2_close_job(spark: SparkSession, root: str) -> DataFrame:
    return closed_copies(*_tables(spark, root))


def scd2_merge_job(spark: SparkSession, root: str) -> DataFrame:
    history, staged = _tables(spark, root)
    base = scratch_path(spark, "member_dim")
    table = "member_dim_" + base.rsplit("-", 1)[-1]
    return merge_into_table(spark, table, history, staged, base)


def scd2_current_job(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_history(*_tables(spark, root))
    return merged.where(F.col("is_current")).select(KEY, "name", "email", "phone_number",
                                                    "address", "start_date")


def preview_job(spark: SparkSession, root: str) -> DataFrame:
    """The first ten current rows of the customer history."""
    history, _ = _tables(spark, root)
    return preview(history.where("is_current"), 10, [KEY, "start_date"])


def insert_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """New staged customers appended to the dimension's additions; returns them."""
    history, staged = _tables(spark, root)
    new = insert_if_absent(history, staged, KEY, ["address"])
    added = append_batch(new, scratch_path(spark, "member_additions"), "staged")
    return added.select(KEY, "name", "email", "address")


def append_with_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """New staged customers appended with the next integer ids; returns them."""
    history, staged = _tables(spark, root)
    new = insert_if_absent(history, staged, KEY, ["address"])
    numbered = append_with_ids(history, new, KEY)
    added = append_batch(numbered, scratch_path(spark, "member_ids"), "staged")
    return added.select("new_id", KEY, "name")


def lookup_first_job(spark: SparkSession, root: str) -> DataFrame:
    history, staged = _tables(spark, root)
    return lookup_first(history, staged, "name", [KEY, "start_date"],
                        [KEY, "start_date", "email"])


def staging_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    _, staged = _tables(spark, root)
    base = scratch_path(spark, "staging")
    write_staging_csv(staged, f"{base}/csv")
    table = "member_staging_" + base.rsplit("-", 1)[-1]
    register_table(spark, table, STAGING_SCHEMA, location=f"{base}/table")
    # Append the file to the (new) staging table; reloading with replace=True replaces it.
    load_into_table(read_staging_csv(spark, f"{base}/csv"), table)
    return spark.table(table)


def register_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the same history files as an external table and copy them into a managed
    table, drop both, and report which data survived the drop."""
    history, _ = _tables(spark, root)
    base = scratch_path(spark, "registered")
    history.write.mode("overwrite").parquet(f"{base}/files")
    suffix = base.rsplit("-", 1)[-1]
    external, managed = f"member_external_{suffix}", f"member_managed_{suffix}"
    register_table(spark, external, HISTORY_SCHEMA, location=f"{base}/files")
    spark.sql(f"CREATE TABLE {managed} USING parquet AS SELECT * FROM {external}")
    report = []
    for name in (external, managed):
        kind, location = table_kind(spark, name), table_location(spark, name)
        rows = spark.table(name).count()
        spark.sql(f"DROP TABLE {name}")
        try:
            kept = spark.read.parquet(location).count() == rows
        except Exception:
            kept = False
        report.append((name, kind, rows, kept))
    return spark.createDataFrame(report, "table_name string, table_type string, rows bigint, "
                                         "data_kept_after_drop boolean")

"""Table maintenance: registering, loading, appending, keyed inserts and deletes.

Parquet tables have no in-place DELETE or MERGE, so changes are written as a new
snapshot folder and the catalog table is repointed to it once the snapshot is complete
and validated; readers never see a half-written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.ranking import with_global_position


def register_table(spark: SparkSession, name: str, schema: str, fmt: str = "parquet",
                   location: str | None = None, options: dict[str, str] | None = None,
                   partitioned_by: Sequence[str] = ()) -> None:
    """Create a table if it does not exist. With a ``location`` it is external and a
    drop keeps the files; without one it is managed and a drop deletes them."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}{opts}{part}{loc}")


def table_kind(spark: SparkSession, name: str) -> str:
    """``MANAGED`` or ``EXTERNAL``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Type")
    return rows.first()["data_type"]


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location")
    return rows.first()["data_type"]


def load_into_table(df: DataFrame, name: str, replace: bool = False) -> None:
    """Append rows to a table, or replace its contents; columns go by position."""
    df.write.insertInto(name, overwrite=replace)


def repoint_table(spark: SparkSession, name: str, schema: str, snapshot: str) -> None:
    """Point a Parquet table at a complete snapshot folder, creating it if needed."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
        spark.catalog.refreshTable(name)
    else:
        register_table(spark, name, schema, location=snapshot)


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str,
                     tie_break: Sequence[str]) -> DataFrame:
    """Rows with a non-null key absent from ``table``; a key repeated in the batch keeps
    the row smallest by ``tie_break`` and then by the remaining columns.

    The batch is reduced per key with a partial aggregate (a hot key is cut down inside
    every task), and an anti join drops keys the table already has.
    """
    others = [c for c in rows.columns if c != key and c not in tie_break]
    order = [*tie_break, *others]
    best = (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_lf_b"))
            .select(key, *[F.col(f"_lf_b.{c}").alias(c) for c in order]))
    existing = table.select(key).where(F.col(key).isNotNull())
    return best.join(existing, key, "left_anti").select(rows.columns)


def append_batch(rows: DataFrame, table_path: str, batch: str) -> DataFrame:
    """Append a batch of rows to a Parquet table as the folder ``batch=<batch>``; writing
    the same batch again replaces that folder instead of adding its rows twice. Returns
    the rows as written."""
    folder = f"{table_path.rstrip('/')}/batch={batch}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def append_with_ids(table: DataFrame, new_rows: DataFrame, key: str, id_col: str = "new_id",
                    order: Sequence[str] | None = None) -> DataFrame:
    """Give each new row the next integer id after the table's maximum ``key``, in
    ascending ``order`` (default: the key); an empty table starts at 1."""
    base = F.coalesce(table.agg(F.max(key)).scalar(), F.lit(0))
    numbered = with_global_position(new_rows, list(order or [key]), "_lf_pos", start=1)
    return numbered.withColumn(id_col, (base + F.col("_lf_pos")).cast("long")).drop("_lf_pos")


def delete_by_keys(table: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Remove every row whose ``key`` is listed. Returns (report, remaining): the report
    has one row per distinct key with ``found`` and ``rows_deleted``; ``remaining`` is
    the table without those rows (an anti join, so nothing is collected)."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("_lf_n"))
    report = wanted.join(counts, key, "left").select(
        key, F.col("_lf_n").isNotNull().alias("found"),
        F.coalesce("_lf_n", F.lit(0)).cast("long").alias("rows_deleted"))
    remaining = table.join(wanted, key, "left_anti")
    return report, remaining


def lookup_first(table: DataFrame, wanted: DataFrame, match: str,
                 order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each wanted ``match`` value present in ``table``, the row smallest by
    ``order``; a partial ``min`` per value keeps hot values from piling into one task."""
    values = wanted.select(match).where(F.col(match).isNotNull()).distinct()
    hits = table.join(values, match, "left_semi")
    picked = [F.col(c) for c in [*order, *[c for c in columns if c not in order]]]
    best = hits.groupBy(match).agg(F.min(F.struct(*picked)).alias("_lf_b"))
    return best.select(match, *[F.col(f"_lf_b.{c}").alias(c) for c in columns])



def write_layer(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Replace the ``name`` dataset of a bronze, silver or gold layer; returns its path."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_month_clustered(df: DataFrame, date_col: str, sort_cols: Sequence[str], path: str,
                          month_col: str = "month") -> None:
    """Write Parquet in ``month=yyyy-MM`` folders with rows sorted by date and
    ``sort_cols`` inside each file, so date and month filters skip files.

    Range partitioning on (month, date, sort columns) splits a busy month over several
    tasks instead of sending it to one.
    """
    rows = df.withColumn(month_col, F.date_format(F.col(date_col), "yyyy-MM"))
    order = [month_col, date_col, *sort_cols]
    (rows.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order])
     .sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(month_col).parquet(path))


def write_ragged(df: DataFrame, fixed: Sequence[str], array_col: str, path: str,
                 sep: str = ",") -> None:
    """Write headerless lines of fixed fields followed by every element of an array as
    trailing fields (``name,id,g1,g2,...``)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fixed]
    tail = F.array_join(F.transform(array_col, lambda x: x.cast("string")), sep)
    line = F.when(F.size(array_col) > 0, F.concat_ws(sep, *parts, tail)).otherwise(
        F.concat_ws(sep, *parts))
    df.select(line.alias("value")).write.mode("overwrite").text(path)

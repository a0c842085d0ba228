"""Relational sources and targets over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column so executors
pull the table in parallel; filters on the returned frame are pushed into those queries.
Writes go out from the executors in batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole table, split on ``partition_column`` between ``lower`` and ``upper``
    when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_jdbc_tables(spark: SparkSession, url: str, names: Sequence[str],
                     properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Several whole tables of one database."""
    return {n: read_jdbc_table(spark, url, n, properties) for n in names}


def read_jdbc_incremental(spark: SparkSession, url: str, table: str, column: str, last,
                          properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows whose ``column`` is above the stored ``last`` value; the comparison reaches the
    database as a pushed-down WHERE clause."""
    return read_jdbc_table(spark, url, table, properties).where(F.col(column) > F.lit(last))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 5000, properties: Mapping[str, str] | None = None) -> None:
    """Replace or append to a table, inserting ``batch_size`` rows per round trip."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

"""Readers for stored tables and delimited text.

CSV written by these jobs marks null as an unquoted empty field and empty text as a
quoted empty field. Readers set ``nullValue`` to a NUL character, which never occurs in
text, so a quoted empty field stays empty text while an unquoted one is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeforge.session import table_path


CSV_NULL = "\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Scan a Parquet folder, file or glob; filters and projections reach the scan."""
    return spark.read.parquet(path_or_glob)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with a header. Without a schema every column is text, so nothing is
    guessed from a sample; pass a schema for typed columns."""
    reader = (spark.read.option("header", header).option("escape", '"')
              .option("multiLine", True).option("nullValue", CSV_NULL))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | str,
                    sep: str = ",", quote: str = '"', escape: str = "\\",
                    header: bool = False) -> DataFrame:
    """Read delimited text whose quoted fields may hold the separator or line breaks."""
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("quote", quote)
            .option("escape", escape).option("multiLine", True)
            .option("nullValue", CSV_NULL).csv(path))

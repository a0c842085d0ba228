"""Loading CSV exports of other systems into tables with named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.tables import load_into_table, register_table
from lakeforge.sources.tables import read_csv, read_csv_quoted

SALES_COLUMNS = ["transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method", "location",
                 "transaction_date"]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone_number", "address", "join_date"]


def load_export(spark: SparkSession, rows: DataFrame, table: str, location: str) -> DataFrame:
    """Store text columns in a new table; null and empty text both become null."""
    rows = rows.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])
    register_table(spark, table, ", ".join(f"{c} string" for c in rows.columns), location=location)
    load_into_table(rows, table)
    return spark.table(table)


def load_exports(spark: SparkSession, sales_csv: str, customers_csv: str, base: str, suffix: str = "") -> DataFrame:
    """Load both kinds of export and return all records as lists of text values.

    ``sales_csv`` has a header line and doubles quotes inside quoted fields; ``customers_csv`` has no
    header, quotes every field and puts a backslash before quotes and backslashes. Each goes to a
    table of its own, ``export_sales`` and ``export_customers`` with ``suffix``, stored under ``base``.
    """
    def text(columns: Sequence[str]) -> str:
        return ", ".join(f"{c} string" for c in columns)

    loaded = {
        "sales": load_export(spark, read_csv(spark, sales_csv, text(SALES_COLUMNS)), f"export_sales{suffix}", f"{base}/sales"),
        "customers": load_export(spark, read_csv_quoted(spark, customers_csv, text(CUSTOMER_COLUMNS)), f"export_customers{suffix}",
                                 f"{base}/customers"),
    }
    sales, customers = (rows.select(F.lit(name).alias("export"), F.array(*rows.columns).alias("fields")) for name, rows in loaded.items())
    return sales.unionByName(customers)

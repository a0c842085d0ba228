"""Table writers and record helpers on small made-up rows."""

import os

from pyspark.sql import functions as F
from lakeforge.operators.tables import write_month_clustered


def test_write_month_clustered_layout(spark, tmp_path):
    rows = [("i1", "2025-01-05", "B"), ("i2", "2025-01-02", "A"), ("i3", None, "C"),
            ("i4", "2025-02-01", "A")]
    df = spark.createDataFrame(rows, "id string, d string, city string").withColumn("d", F.col("d").cast("date"))
    path = str(tmp_path / "t")
    write_month_clustered(df, "d", ["city"], path)
    folders = sorted(x for x in os.listdir(path) if x.startswith("month="))
    assert folders == ["month=2025-01", "month=2025-02", "month=__HIVE_DEFAULT_PARTITION__"]
    back = spark.read.parquet(path)
    assert back.count() == 4
    assert back.where("month = '2025-01'").orderBy("d").first().id == "i2"

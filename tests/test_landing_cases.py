"""Landing-file parsers on small files made up for the tests, with answers written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.dates import epoch_or_iso_date
from lakeforge.sources.paged import read_paged


def files(spark, folder, *contents):
    rows = [(f"/landing/{folder}/{i}.x", dt.datetime(2025, 1, 1 + i), len(c), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content string")


@pytest.mark.parametrize("text, want", [
    ("2025-01-01 rubbish", None), ("2025-01-01T23:30:00-02:00", "2025-01-02"), ("2025-01-01", "2025-01-01"),
    ("2025-02-30", None), ("1735689600000.0", "2025-01-01"), ("2025-01-01T05:00:00.123", "2025-01-01"), ("junk", None)])
def test_dates(spark, text, want):
    got = spark.createDataFrame([(text,)], "d string").select(epoch_or_iso_date(F.col("d")).cast("string")).first()[0]
    assert got == want


def test_short_page_before_the_end_fails(spark):
    schema = spark.createDataFrame([], "n int").schema
    pages = {0: [{"n": 0}], 2: [{"n": 2}, {"n": 3}]}
    with pytest.raises(Exception, match="short but not its last"):
        read_paged(spark, lambda offset, limit: pages.get(offset, []), schema, 2, 2).collect()
    assert read_paged(spark, lambda offset, limit: [{"n": offset}] * (limit if offset < 6 else 1 if offset == 6 else 0),
                      schema, 2, 2).count() == 7

"""Paged feeds read in parallel on executors through a Python data source.

A feed is a function ``fetch(offset, limit) -> list[dict]`` (an HTTP call in production).
The reader has ``parallelism`` partitions; partition ``i`` fetches pages ``i``,
``i + parallelism``, ``i + 2 * parallelism`` ... and stops at its first short page, so
pages are pulled concurrently on executors and nothing passes through the driver. A page
that fails raises, failing the task so Spark retries it, and so does a short page with more
rows behind it.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def http_json_fetcher(url_template: str, timeout: float = 60.0) -> Callable[[int, int], list]:
    """Fetch pages from a URL with ``{offset}`` and ``{limit}`` placeholders returning a
    JSON array."""

    def fetch(offset: int, limit: int) -> list:
        url = url_template.format(offset=offset, limit=limit)
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    return fetch


def read_paged(spark: SparkSession, fetch: Callable[[int, int], list], schema: StructType,
               page_size: int = 10000, parallelism: int = 8,
               format_name: str = "lakeforge_paged") -> DataFrame:
    """Rows of every page of a feed, pulled in parallel until a short page."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    names = [f.name for f in schema.fields]

    class PagedReader(DataSourceReader):
        def partitions(self):
            return [InputPartition(i) for i in range(parallelism)]

        def read(self, partition):
            page = partition.value
            while True:
                rows = fetch(page * page_size, page_size)
                for r in rows:
                    yield tuple(r.get(n) for n in names) if isinstance(r, dict) else tuple(r)
                if len(rows) < page_size:
                    # A feed ends with a short or empty page; rows behind one would be lost.
                    if fetch((page + 1) * page_size, page_size):
                        raise ValueError(f"page {page} of the feed is short but not its last")
                    return
                page += parallelism

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return schema

        def reader(self, schema):
            return PagedReader()

    spark.dataSource.register(PagedSource)
    return spark.read.format(format_name).load()

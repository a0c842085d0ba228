"""Helpers shared by the text operators: bounded text batches and stored intermediates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from lakeforge.session import scratch_path


#: With this setting a query's shuffle files go when it ends, not when the driver next cleans its memory.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: With these a join with a far smaller table drops most rows without a partner before the shuffle, by a
#: Bloom filter over the smaller table's keys (8 MB, made for up to 4 million of them).
BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
DROP_UNMATCHED = {f"{BLOOM}.enabled": "true", f"{BLOOM}.applicationSideScanSizeThreshold": "0", f"{BLOOM}.creationSideThreshold": "1g",
                  f"{BLOOM}.expectedNumItems": "4000000", f"{BLOOM}.numBits": "67108864"}


def text_groups(texts: Sequence[str | None], max_chars: int = 1_000_000
                ) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of texts with at most ``max_chars`` characters together.

    Yields (index of the first text, texts); null becomes the empty text. A text longer
    than the bound forms a run of its own, so Python objects made per word stay bounded
    by one run and not by the Arrow batch.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > max_chars:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def stored(df: DataFrame, name: str, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Write a table to the shared checkpoint storage and read it back.

    Cuts the lineage: later steps read the files, also after executors were lost. The shuffles that
    made the table are dropped, so the disk does not hold those of all steps at once. ``settings`` of
    the session hold while the table is written.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    settings = {DROP_SHUFFLES: "true", **(settings or {})}
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores in front until no existing column has it."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name

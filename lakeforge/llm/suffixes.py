"""Exact removal of repeated byte strings, found by hashes of runs of strings.

Every string of the given length is covered by the suffix with the smallest q-gram hash inside it,
which every copy of the string enters too. Neighbouring strings mostly enter the same suffix and
form a run. Runs fall into buckets by their suffix's first bytes; whole runs are compared by hash
first, and only where a bucket still mixes different runs are their single strings compared. The
buckets are worked through in shares, so that the disk holds the runs of one share at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name, stored

GRAM = 24
#: Low bits of a packed number hold the position in a block, the others the hash.
PLACE_BITS = 22
BLOCK = 1 << (PLACE_BITS - 1)
#: The buckets are dealt into so many shares; each reads the texts again.
SHARES = 2
#: An odd number; its powers weigh the places of a string in its hash.
WEIGHT = 0xD6E8FEB86659FD93


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values * np.uint64(WEIGHT)


@cache
def _weights(length: int) -> np.ndarray:
    """Powers of ``WEIGHT`` for all places in a block of strings."""
    return np.cumprod(np.append(np.uint64(1), np.full(BLOCK + length, WEIGHT, np.uint64)))


class Block:
    """Part of a text in which up to ``BLOCK`` strings start, with running sums of its bytes' hashes."""

    def __init__(self, text: bytes, base: int, length: int):
        part = text[base:base + BLOCK + length - 1]
        eight = np.empty(len(part) - 7, "<u8")
        for o in range(8):
            eight[o::8] = np.frombuffer(part, "<u8", (len(part) - o) // 8, o)
        self.base, self.weights = base, _weights(length)
        self.mixed = _mix(eight)
        self.sums = np.append(np.uint64(0), np.cumsum(self.mixed * self.weights[:len(eight)]))

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes at ``start`` (in the block), equal wherever they stand."""
        return ((self.sums[start + size - 7] - self.sums[start]) * self.weights[len(self.weights) - 1 - start]).view(np.int64)


def blocks(text: bytes, length: int) -> Iterator[Block]:
    return (Block(text, base, length) for base in range(0, len(text) - length + 1, BLOCK))


def entered_suffixes(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The suffixes to enter for all strings of ``length`` bytes in a text.

    Neighbouring strings mostly enter the same suffix and form a run. Per run: the bucket (hash
    of the suffix's first bytes), where its first string starts, how many strings it has, and a
    hash of the bytes that they cover together.
    """
    found = [(np.zeros(0, np.int64),) * 4]
    for block in blocks(text, length):
        m = block.mixed
        packed = _mix(_mix(m[:-16] ^ m[8:-8] >> np.uint64(1)) ^ m[16:])
        packed = packed >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(packed), dtype=np.uint64)
        width, wanted = 1, length - GRAM + 1
        while width < wanted:  # minima over windows of doubling width
            step = min(width, wanted - width)
            packed = np.minimum(packed[:-step], packed[step:])
            width += step
        first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
        counts = np.diff(np.append(first, len(packed)))
        found.append(((packed[first] >> np.uint64(PLACE_BITS)).astype(np.int64), first + block.base, counts,
                      block.hashes(first, counts + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def string_hashes(text: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every string in the given runs of a text, run after run; runs are in order."""
    found = [np.zeros(0, np.int64)]
    for block in blocks(text, length):
        lo, hi = np.searchsorted(starts, [block.base, block.base + BLOCK])
        found.append(block.hashes(_each(starts[lo:hi], counts[lo:hi]) - block.base, length))
    return np.concatenate(found)


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Byte spans (doc, start, end) covered by a string that also starts in a smaller id's text.

    Spans of one document may overlap. ``length`` is at least 32 bytes. Rows with a null id or
    text have no spans and cause none; rows with one id are one document.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    texts = docs.where(docs[id_col].isNotNull() & docs[text_col].isNotNull()).select(
        docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("bytes"))

    found = []
    for share in range(SHARES):
        found += _spans_of_share(texts, length, share)
    return reduce(DataFrame.unionByName, found)


def _spans_of_share(texts: DataFrame, length: int, share: int) -> tuple[DataFrame, DataFrame]:
    """The repeated spans that the buckets of one share show: copies of whole runs, and single strings."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 200):
                part = batch.iloc[lo:lo + 200]
                found = [entered_suffixes(b, length) for b in part["bytes"]]
                bucket, start, strings, run = (np.concatenate(x) for x in zip(*found))
                doc = np.repeat(part["doc"].to_numpy(), [len(f[0]) for f in found])
                own = bucket % SHARES == share
                yield pd.DataFrame({"bucket": bucket[own], "run": run[own], "doc": doc[own], "place": (start * length + strings)[own]})

    # One number holds where a run starts and how many strings it has, which keeps the shuffle small.
    start, strings = F.expr(f"place div {length}"), F.col("place") % length
    # Runs in buckets of several documents; of those, copies of an earlier document's run, and
    # first copies in buckets that also hold other runs.
    bucket, same_run = Window.partitionBy("bucket"), Window.partitionBy("bucket", "run")
    runs = stored(texts.mapInPandas(enter, "bucket long, run long, doc long, place long")
                  .withColumns({"low": F.min("doc").over(bucket), "high": F.max("doc").over(bucket),
                                "mixed": F.min("run").over(bucket) != F.max("run").over(bucket)})
                  .where("low < high").withColumn("first", F.min("doc").over(same_run))
                  .where("doc > first or mixed")
                  .select("doc", "place", "first", F.when(F.col("doc") == F.col("first"), F.col("bucket")).alias("bucket")),
                  "suffix-runs")
    whole = runs.where("doc > first").select("doc", start.alias("start"), (start + strings + (length - 1)).alias("end"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every string of the listed runs."""
        for batch in batches:
            for lo in range(0, len(batch), 200):
                found = []
                for doc, text, listed in batch.iloc[lo:lo + 200].itertuples(index=False):
                    place, bucket = np.asarray(listed, np.int64).reshape(-1, 2).T
                    order = np.argsort(place)
                    start, strings = place[order] // length, place[order] % length
                    strings = np.clip(len(text) - length + 1 - start, 0, strings)  # another row of this id may be longer
                    found.append((np.repeat(bucket[order], strings), string_hashes(text, start, strings, length),
                                  np.full(strings.sum(), doc), _each(start, strings)))
                yield pd.DataFrame(dict(zip(("bucket", "string", "doc", "start"), map(np.concatenate, zip(*found)))))

    # First copies may still share some of their strings with other runs of the bucket.
    listed = runs.where("doc = first").groupBy("doc").agg(F.flatten(F.collect_list(F.array("place", "bucket"))).alias("runs"))
    single = stored(texts.join(listed, "doc").select("doc", "bytes", "runs")
                    .mapInPandas(split, "bucket long, string long, doc long, start long")
                    .withColumn("first", F.min("doc").over(Window.partitionBy("bucket", "string"))).where("doc > first")
                    .select("doc", "start", (F.col("start") + length).alias("end")), "string-spans")
    return whole, single


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 50) -> DataFrame:
    """``docs`` with the bytes that are left of each text and the spans removed from it.

    New columns: ``kept`` (binary, as a cut may fall inside a character) and ``removed``
    (array<struct<start: long, end: long>>, maximal runs in order). Null and empty texts keep no
    bytes. Columns of ``docs`` with these names are replaced.
    """
    key, spans, cut = (fresh_name(docs.columns, n) for n in ("span_doc", "spans", "cut"))
    found = (repeated_spans(docs, id_col, text_col, length).groupBy(F.col("doc").alias(key))
             .agg(F.collect_list(F.struct("start", "end")).alias(spans)))

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def remove(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        rows = []
        for text, some in zip(texts, lists):
            gone = merge_spans([(s["start"], s["end"]) for s in some]) if some is not None else []
            edges = [0, *(x for span in gone for x in span), len(text or b"")]
            rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if text else b"",
                         [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    joined = docs.join(found, docs[id_col] == F.col(key), "left")
    return (joined.withColumn(cut, remove(docs[text_col].cast("binary"), F.col(spans)))
            .withColumns({"kept": F.col(cut)["kept"], "removed": F.col(cut)["removed"]}).drop(key, spans, cut))

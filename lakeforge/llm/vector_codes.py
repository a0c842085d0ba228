"""Short codes for vectors: each is cut into parts, and each part becomes a codebook entry's index.

Components are whole numbers, so codebooks and codes are exact and do not depend on how rows are
spread over tasks. The distinct parts at one position, in lexicographic order, form a trie with
one level per component. Distances to all codebook entries are summed up on the way down, so parts
that begin alike share that work. At a leaf the nearest entry is chosen, and the part is added to
that entry's sum as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name, stored

#: Steps per unit of a component.
SCALE = 4096
#: Components count as at most this many steps, so that squared distances fit into 64 bits.
LARGEST = 1 << 28
#: Leaves below which the nodes of all levels are held at once.
LEAVES = 4096


def to_steps(values: np.ndarray) -> np.ndarray:
    """Whole steps of each component, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, how often each occurs, and which one each row is."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], np.diff(np.append(first, len(parts))), which


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each distinct, ordered part and its squared distance; ties to the lower index.

    Goes through the trie depth first, one bundle of neighbouring leaves after the other. In a
    bundle, all nodes of a level take their parent's distances and add their own component.
    """
    n, depth = parts.shape
    branches = np.ones((n, depth), bool)  # where a node of each level begins
    np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1, out=branches[1:])
    index, distance = np.empty(n, np.int64), np.empty(n, np.int64)
    for lo in range(0, n, LEAVES):
        bundle, begins = parts[lo:lo + LEAVES], branches[lo:lo + LEAVES]
        far, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(bundle), np.int64)
        for level in range(depth):
            begin = begins[:, level].copy()
            begin[0] = True
            first = np.flatnonzero(begin)
            far = far[node[first]] + (bundle[first, level, None] - entries[:, level]) ** 2
            node = np.cumsum(begin) - 1
        index[lo:lo + LEAVES], distance[lo:lo + LEAVES] = far.argmin(axis=1), far.min(axis=1)
    return index, distance


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def _steps_of(column: pa.Array, size: int) -> np.ndarray:
    return to_steps(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has a value in every component and the length that most vectors have.

    Null vectors and null, infinite and not-a-number components are dropped. Of lengths that
    are equally common the larger one counts.
    """
    lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(_usable(F.col(vector_col), common["size"]) if common else F.lit(False))


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (parts x entries x components of a part) of usable vectors.

    The parts of the ``entries`` smallest ids are the first entries. In each round every part goes to
    its nearest entry, and each entry becomes the mean of its parts, rounded down; an entry
    without parts stays. Every vector counts. With fewer vectors than entries there are fewer
    entries, and none without vectors. Only sums per entry reach the driver.
    """
    head = vectors.select(id_col, vector_col).orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries).collect()
    if not head:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(head[0][vector_col])
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    width = size // parts
    books = to_steps(np.array([r[vector_col] for r in head])).reshape(-1, parts, width).swapaxes(0, 1)

    def collect_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct_parts(p) for p in _steps_of(batch.column(0), size).reshape(-1, parts, width).swapaxes(0, 1)]
            yield pa.RecordBatch.from_pydict({
                "position": pa.array(range(parts), pa.int32()),
                "leaves": [f[0].astype(np.int32).tobytes() for f in found], "copies": [f[1].astype(np.int32).tobytes() for f in found]})

    # Sorted once; each round only reads the tries again.
    tries = stored(vectors.select(vector_col).mapInArrow(collect_parts, "position int, leaves binary, copies binary"), "vector-parts")
    for _ in range(rounds):
        books = _mean_entries(tries, books)
    return books


def _mean_entries(tries: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # components, then the number of parts
        for batch in batches:
            for position, leaves, copies in batch.itertuples(index=False):
                leaves = np.frombuffer(leaves, np.int32).reshape(-1, width).astype(np.int64)
                copies = np.frombuffer(copies, np.int32)
                index, _ = nearest_entries(leaves, books[position])
                # One batch's sums stay below 2^53, so floating-point weights add up exactly.
                for i, values in enumerate([*leaves.T, np.ones(len(leaves), np.int64)]):
                    sums[position, :, i] += np.bincount(index, values * copies, entries).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = tries.mapInPandas(add_up, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for r in totals:
        sums[r["cell"]] = r["total"]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", code_col: str = "code",
                   error_col: str = "error") -> DataFrame:
    """Add each usable vector's code (binary, one byte per part) and its squared error, in steps.

    No shuffle. Columns with these names are replaced.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte per part, so at most 256 entries")

    @F.arrow_udf("code binary, error long")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), parts), np.uint8), np.zeros(len(column), np.int64)
        for position, own in enumerate(_steps_of(column, parts * width).reshape(-1, parts, width).swapaxes(0, 1) if len(column) else ()):
            leaves, _, which = distinct_parts(own)
            index, distance = nearest_entries(leaves, books[position])
            codes[:, position] = index[which]
            errors += distance[which]
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    both = fresh_name(vectors.columns, "coded")
    return (vectors.withColumn(both, encode(vector_col))
            .withColumns({code_col: F.col(both)["code"], error_col: F.col(both)["error"]}).drop(both))


def decode_vectors(codes: DataFrame, books: np.ndarray, code_col: str = "code", vector_col: str = "decoded") -> DataFrame:
    """Add the vector that each code stands for (array<double>); a null code gives null."""
    @F.pandas_udf("array<double>")
    def decode(column: pd.Series) -> pd.Series:
        place = np.arange(len(books))
        return pd.Series([None if c is None else (books[place, np.frombuffer(c, np.uint8)] / SCALE).ravel() for c in column], dtype=object)

    return codes.withColumn(vector_col, decode(code_col))

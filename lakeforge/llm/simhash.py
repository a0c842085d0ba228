"""Near-duplicates by SimHash with meet-in-the-middle ball hashing.

Two fingerprints that differ in up to ``2r`` bits have a common variant within ``r`` bits of
each. For an odd distance the bits are also split into three blocks, of which one is left out
in turn: some block holds a differing bit, and without it an even distance remains. So every
fingerprint emits its variants within half the radius, variants are shuffled, and what meets is
compared over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import stored, text_groups
from lakeforge.llm.components import connected_components

SEED = 42


def simhash(text: str, shingle: int) -> int:
    """64-bit fingerprint: each bit is set if it is in over half of the shingles' hashes.

    Words are separated by ASCII white space; ASCII letters are lower-cased. Fewer words than
    ``shingle`` make one shingle; no words give 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    one = xxhash.xxh64_intdigest
    hashes = np.array([one(joined[i:j], SEED) for i, j in zip(starts, ends[size - 1:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):  # bounds the memory for one very long text
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint as a long (its 64 bits read as a signed number); null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [simhash(t, shingle) for _, run in text_groups(texts) for t in run]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def ball_masks(distance: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) of each variant that finds all pairs within ``distance``."""
    radius = distance // 2
    edges = [0, 64] if distance % 2 == 0 else [0, 21, 42, 64]
    out = []
    for low, high in zip(edges, edges[1:]):
        kept = [b for b in range(64) if distance % 2 == 0 or not low <= b < high]
        keep = sum(1 << b for b in kept)
        out += [(keep, sum(1 << b for b in flips)) for r in range(radius + 1) for flips in combinations(kept, r)]
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_bucket(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect a bucket's fingerprints exactly as all close pairs would.

    Walks from each fingerprint to those not reached yet, so there are fewer links than
    members, however many of them are alike.
    """
    rest = members
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count((rest ^ here).view(np.uint64)) <= distance  # signed counts drop the sign
            for other in rest[near]:
                yield int(here), int(other)
                queue.append(other)
            rest = rest[~near]


def close_fingerprints(prints: DataFrame, column: str, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits."""
    masks = F.array(*[F.struct(F.lit(_signed(k)).alias("keep"), F.lit(_signed(f)).alias("flip"))
                      for k, f in ball_masks(distance)])
    variants = (prints.select(F.col(column).alias("print")).distinct()
                .select("print", F.explode(masks).alias("m"))
                .select("print", F.col("print").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant")))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches come sorted by variant; a bucket may go on in the next batch."""
        seen: set[tuple[int, int]] = set()
        held_print = held_variant = np.zeros(0, np.int64)
        for batch in _with_end(batches):
            last = batch is None
            if not last:
                held_print = np.concatenate([held_print, batch["print"].to_numpy()])
                held_variant = np.concatenate([held_variant, batch["variant"].to_numpy()])
            if not len(held_variant):
                continue
            border = np.flatnonzero(np.append(True, held_variant[1:] != held_variant[:-1]))
            ends = np.append(border[1:], len(held_variant))
            if not last:
                border, ends = border[:-1], ends[:-1]
            found = [link for i in np.flatnonzero(ends - border > 1)
                     for link in link_bucket(np.unique(held_print[border[i]:ends[i]]), distance)]
            new = list(set(found) - seen)
            if len(seen) < 1_000_000:  # only spares repeated output
                seen.update(new)
            yield pd.DataFrame(new, columns=["a", "b"], dtype="int64")
            done = ends[-1] if len(ends) else 0
            held_print, held_variant = held_print[done:], held_variant[done:]

    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInPandas(meet, "a long, b long").distinct())


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``distance`` differing bits reach.
    Texts without words have fingerprint zero and link like any other. Null ids are reported
    with the component of their text but never name one.
    """
    prints = stored(docs.select(docs[id_col].alias("doc_id"), simhash_column(docs[text_col], shingle).alias("print")), "simhash")
    # One node per fingerprint, named by its smallest id: copies make no links of their own.
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    links = stored(close_fingerprints(prints, "print", distance), "simhash-links")
    ends = (links.join(nodes.select(F.col("print").alias("a"), F.col("node").alias("u")), "a")
            .join(nodes.select(F.col("print").alias("b"), F.col("node").alias("v")), "b"))
    parts = connected_components(ends, "u", "v")
    named = (nodes.join(parts, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "print")
            .select(F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    The ids to leave out are few against the texts; documents with a null id are kept.
    """
    marked = near_duplicates(docs, id_col, text_col, shingle, distance)
    extra = marked.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)

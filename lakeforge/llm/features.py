"""Hashed character n-gram counts of whole texts, for the models trained here."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _byte_table(lower: bool, shape: bool) -> bytes:
    """How each UTF-8 byte counts: letters as themselves or as their case, others as given."""
    table = bytearray(range(256))
    for b in range(128):
        c = chr(b)
        if shape:
            table[b] = ord("a") if c.islower() else ord("A") if c.isupper() else ord("0") if c.isdigit() else b
        elif lower:
            table[b] = ord(c.lower()) if c.isalpha() else ord(" ")
    if shape:
        table[128:] = b"a" * 128
    return bytes(table)


LETTERS = _byte_table(lower=True, shape=False)
SHAPES = _byte_table(lower=False, shape=True)


def ngram_counts(text: str, table: bytes, n: int, width: int) -> np.ndarray:
    """Counts of all byte ``n``-grams (n up to 4) of a text in ``width`` hashed cells.

    ``table`` maps the bytes first: LETTERS keeps lower-case letters and turns the rest to
    blanks, SHAPES keeps punctuation and only the case of letters. ``width`` is a power of two.
    """
    raw = f" {text} ".lower() if table is LETTERS else f" {text} "
    codes = np.frombuffer(raw.encode("utf-8", "replace").translate(table), np.uint8).astype(np.uint32)
    if len(codes) < n:
        return np.zeros(width, np.float32)
    gram = codes[:len(codes) - n + 1].copy()
    for i in range(1, n):
        gram = (gram << np.uint32(8)) | codes[i:len(codes) - n + 1 + i]
    if table is LETTERS:
        gram = gram[(gram & np.uint32(0xFFFF)) != 0x2020]  # runs of blanks say nothing
    cells = (gram * np.uint32(2654435761)) >> np.uint32(33 - width.bit_length())
    return np.bincount(cells, minlength=width).astype(np.float32)


def text_vectors(texts: Iterable[str | None], table: bytes, n: int, width: int) -> np.ndarray:
    """One row per text: damped n-gram counts, scaled to length one; no n-grams give zeros."""
    rows = [np.sqrt(ngram_counts(t or "", table, n, width)) for t in texts]
    out = np.array(rows, np.float32).reshape(-1, width)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def joined_vectors(texts: Iterable[str | None], features: Sequence[tuple[bytes, int, int]]) -> np.ndarray:
    """The vectors of several kinds of n-grams (table, n, width) side by side, each of equal weight."""
    texts = list(texts)
    return np.hstack([text_vectors(texts, *f) for f in features]) / np.float32(len(features) ** 0.5)


def sample_vectors(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str, label_col: str,
                   *features: tuple[bytes, int, int]) -> tuple[np.ndarray, list]:
    """Vectors and labels of the documents named in ``sample`` (id, label), on the driver.

    ``sample`` must be bounded by its caller; it is broadcast, so ``docs`` is not shuffled.
    """
    picked = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
              .join(F.broadcast(sample.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))), "id"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = joined_vectors(batch["text"], features)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"].astype(str), "vector": [zlib.compress(r.tobytes(), 1) for r in rows]})

    kind = docs.schema[id_col].dataType.simpleString()
    # Sorted, so that the model does not depend on the order in which tasks end.
    rows = picked.mapInPandas(vectors, f"id {kind}, label string, vector binary").toPandas()
    rows = rows.sort_values(["id", "label"], kind="stable")
    # Mostly zeros: unpacked one by one, so that the driver holds the full vectors only once.
    matrix = np.zeros((len(rows), sum(width for _, _, width in features)), np.float32)
    for i, packed in enumerate(rows["vector"]):
        matrix[i] = np.frombuffer(zlib.decompress(packed), np.float32)
    return matrix, rows["label"].tolist()

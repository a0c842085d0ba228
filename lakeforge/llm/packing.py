"""Packing token sequences of documents into training sequences of a fixed capacity.

Harmonic packing: a piece of length ``capacity / k`` belongs to class ``k``, and a bin of that
class holds exactly ``k`` pieces. A bin is thus known to be full by counting, so every task
packs its own documents while it reads them, without looking at other bins or other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeforge.llm.bpe import default_tokenizer, load

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

#: A document is cut to pieces of a power of two; what is left below this stays in one piece.
LEAST_CUT = 64

#: Sequence ids of one task start at its partition number times this.
IDS_PER_TASK = 1 << 40


class HarmonicPacker:
    """Deals the pieces of one task to bins; ``capacity`` is a power of two.

    An open bin holds less than ``capacity`` ids and there is one per piece length, so the
    memory used does not depend on how many documents the task reads.
    """

    def __init__(self, capacity: int, first_id: int):
        if capacity < LEAST_CUT or capacity & (capacity - 1):
            raise ValueError(f"capacity must be a power of two from {LEAST_CUT}, not {capacity}")
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}  # piece length -> pieces of the open bin

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Cut one document; yields the pieces of every bin that it fills."""
        start, total = 0, len(ids)
        while start < total:
            rest = total - start
            length = min(self.capacity, 1 << (rest.bit_length() - 1)) if rest >= LEAST_CUT else rest
            yield from self._put(length, (doc_id, start, ids[start:start + length], total))
            start += length

    def finish(self) -> Iterator[tuple]:
        """Close the open bins without padding: as sequences whose length is a power of two."""
        for length in [n for n in self.open if n & (n - 1)]:
            for doc_id, start, ids, total in self.open.pop(length):
                while len(ids):
                    cut = 1 << (len(ids).bit_length() - 1)
                    yield from self._put(cut, (doc_id, start, ids[:cut], total))
                    start, ids = start + cut, ids[cut:]
        for pieces in self.open.values():
            while pieces:
                n = 1 << (len(pieces).bit_length() - 1)
                yield from self._close(pieces[:n])
                pieces = pieces[n:]
        self.open = {}

    def _put(self, length: int, piece: tuple) -> Iterator[tuple]:
        pieces = self.open.setdefault(length, [])
        pieces.append(piece)
        if len(pieces) == self.capacity // length:
            yield from self._close(self.open.pop(length))

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next_id, offset)
            offset += len(ids)
        self.next_id += 1


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096,
         end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids.

    Each text is encoded and followed by ``end_id``, so null and empty texts are one id long.
    One row per piece: its document, where it starts there and its length, the CRC-32 of its
    ids, the ids of the document, and its sequence and offset in it. A sequence is shorter
    than ``capacity`` by less than ``LEAST_CUT`` ids, or its length is a power of two.

    The work is one pass without a shuffle. Repeated rows are packed as often as they occur;
    a null id stays null. Sequence ids are unique, with gaps between tasks.
    """
    path = tokenizer or default_tokenizer()

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() * IDS_PER_TASK)

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=COLUMNS)
            return out.astype({c: "int64" for c in COLUMNS[1:]}).astype({COLUMNS[0]: "Int64"})

        for batch in batches:
            at, rows = 0, []
            ids, counts = bpe.encode(batch["text"])
            for doc_id, n in zip(batch["id"], counts.tolist()):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                rows.extend(packer.add(doc_id, np.append(ids[at:at + n], np.int32(end_id))))
                at += n
            yield frame(rows)
        yield frame(list(packer.finish()))

    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return source.mapInPandas(pack_task, ", ".join(f"{c} long" for c in COLUMNS))

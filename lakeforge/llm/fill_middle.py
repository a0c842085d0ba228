"""Fill-in-the-middle examples: a document's middle is moved behind its prefix and suffix.

A text is cut into lines, two places between lines are drawn from a digest of its id, and the
three pieces are written down with a marker before each. The pieces of a whole batch are made
at once: all lines lie in one flat Arrow array with the row that each belongs to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Texts are worked on in runs of at most this many bytes, or one text if it is longer.
RUN_BYTES = 16_000_000


def runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with at most ``RUN_BYTES`` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(texts):
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + RUN_BYTES, "right")))
        yield lo, hi
        lo = hi


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their line breaks, the text that each belongs to, and the lines per text."""
    pieces = pc.split_pattern(texts, "\n")
    flat, parent = pieces.flatten(), pc.list_parent_indices(pieces).to_numpy()
    last = np.append(parent[1:] != parent[:-1], True) if len(parent) else np.zeros(0, bool)
    # What follows the last line break is a line only if there is something.
    lines = pc.binary_join_element_wise(flat, pc.if_else(pa.array(last), "", "\n").cast(flat.type), pa.scalar("", flat.type))
    some = pc.greater(pc.binary_length(lines), 0)
    parent = parent[some.to_numpy(zero_copy_only=False)]
    return lines.filter(some), parent, np.bincount(parent, minlength=len(texts))


def rearrange(texts: pa.Array, draws: np.ndarray, percent: int, suffix_first_percent: int,
              markers: tuple[str, str, str]) -> pa.StructArray:
    """The pieces of each text in their new order; ``draws`` holds four whole numbers per text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lines, parent, n = split_lines(texts)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    ordinal = np.arange(len(lines)) - (np.cumsum(n) - n)[parent]
    role = (ordinal >= cuts[parent, 0]).astype(int) + (ordinal >= cuts[parent, 1])

    nothing = pa.scalar("", pa.large_string())

    def joined(wanted: int) -> pa.Array:
        own = role == wanted
        ends = np.append(0, np.cumsum(np.bincount(parent[own], minlength=len(texts))))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines.filter(pa.array(own))), nothing)

    prefix, middle, suffix = (joined(i) for i in range(3))
    before_prefix, before_suffix, before_middle = (pa.scalar(m, pa.large_string()) for m in markers)
    plain = (n == 0) | (draws[:, 2] % 100 >= percent)
    for m in markers:
        plain |= pc.match_substring(texts, m).to_numpy(zero_copy_only=False)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
    suffix_first = pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, nothing)
    prefix_first = pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, nothing)
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(form == "spm"), suffix_first, prefix_first))
    chars = [pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(form, pa.string()), output.cast(pa.string()), *chars],
                                      ["n", "form", "output", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add the rearranged text of every document, and how it was made.

    New columns: ``n`` (lines of the text), ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix first; ``plain``: the text as it is), ``output``, ``prefix_chars`` and ``middle_chars``
    (null if plain). ``percent`` of the documents are rearranged, ``suffix_first_percent`` of those
    with the suffix first. Empty texts and texts that hold a marker stay plain; null counts as
    empty. The draws depend on the id and ``seed`` alone, so rows that repeat an id are cut at
    equal draws; a null id counts as empty. Columns with these names are replaced. No shuffle.
    """
    digest, made = fresh_name(docs.columns, "digest"), fresh_name(docs.columns, "made")

    @F.arrow_udf("n long, form string, output string, prefix_chars long, middle_chars long")
    def make(texts: pa.Array, digests: pa.Array) -> pa.Array:
        draws = np.frombuffer(bytes.fromhex("".join(d[:32] for d in digests.to_pylist())), ">u4").reshape(-1, 4).astype(np.int64)
        parts = [rearrange(texts[lo:hi], draws[lo:hi], percent, suffix_first_percent, markers) for lo, hi in runs(pc.fill_null(texts, ""))]
        return pa.concat_arrays(parts or [rearrange(texts, draws, percent, suffix_first_percent, markers)])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    new = {c: F.col(made)[c] for c in ("n", "form", "output", "prefix_chars", "middle_chars")}
    return (docs.withColumn(digest, F.sha2(key.cast("binary"), 256)).withColumn(made, make(text_col, digest))
            .withColumns(new).drop(digest, made))


def restore_text(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``fill_in_middle`` made an output of the given form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    pieces = F.split(output, "|".join(re.escape(m) for m in markers))  # nothing stands before the first marker
    first, second = (F.when(form == "spm", pieces[i]).otherwise(pieces[j]) for i, j in ((2, 1), (1, 2)))
    return F.when(form == "plain", output).otherwise(F.concat(first, pieces[3], second))

"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed; from each window of ``window`` neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position. Two texts that share
``k + window - 1`` words in a row share a fingerprint, whatever stands around them. In scripts
that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.llm.licenses import let

#: Words are runs of letters and digits of any script.
SEPARATORS = r"[^\p{L}\p{N}]+"
#: Characters of scripts written without spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"
LOW = 0xFFFFFFFF


def _packed_grams(hashes: Column, k: int) -> Column:
    """Per run of ``k`` words: 31 bits of its hash, then the position counted down from the top.

    The minimum of such numbers is the smallest hash and, among equal ones, the rightmost. A
    text of fewer than ``k`` words is one run.
    """
    def gram(i: Column) -> Column:
        value = F.xxhash64(*[F.get(hashes, i + j) for j in range(k)])
        return F.shiftleft(value.bitwiseAND(F.lit(0x7FFFFFFF)), 32) + (F.lit(LOW) - i)

    last = F.greatest(F.size(hashes) - k, F.lit(0))
    return F.when(F.size(hashes) > 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(
        F.array().cast("array<bigint>"))


def _window_minima(grams: Column, window: int) -> Column:
    """Minimum of every full window, or of the whole text if it is shorter.

    Widths double: the minimum over 2n neighbours is that of two minima over n.
    """
    def widen(minima: Column, width: int) -> Column:
        if width == window:
            return F.slice(minima, 1, F.greatest(F.size(minima) - window + 1, F.least(F.size(minima), F.lit(1))))
        step = min(width, window - width)
        return let(F.transform(minima, lambda x, i: F.least(x, F.get(minima, i + step))),
                   lambda wider: widen(wider, width + step))

    return let(grams, lambda g: widen(g, 1))


def fingerprint(text: Column | str, k: int = 3, window: int = 4) -> Column:
    """Fingerprints of a whole text: array<struct<hash: bigint, at: bigint>>, by position.

    ``at`` is the first word of the run, from 0. Null, empty and wordless texts give an empty
    array. Equal texts give equal fingerprints.
    """
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $1 ")
    words = F.array_remove(F.split(F.lower(spaced), SEPARATORS), "")
    chosen = let(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda hashes: F.array_distinct(_window_minima(_packed_grams(hashes, k), window)))
    return F.transform(chosen, lambda x: F.struct(
        F.shiftright(x, 32).alias("hash"), (F.lit(LOW) - x.bitwiseAND(F.lit(LOW))).alias("at")))


def fingerprint_text(prints: Column | str) -> Column:
    """Fingerprints as text: ``hash@position`` in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(prints, lambda p: F.concat_ws("@", F.lower(F.hex(p["hash"])), F.lower(F.hex(p["at"])))), " ")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Shared share (0 to 1) of the hashes of two fingerprints; 1 if both are empty."""
    hashes = [F.transform(x, lambda p: p["hash"]) for x in (a, b)]
    both = F.size(F.array_union(*hashes))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(*hashes)) / both)

"""Passages that documents share, also with many small edits, by collinear chaining.

Words become 16-bit codes. Runs of ``SEED_WORDS`` words are hashed, and of ``WINDOW``
neighbouring hashes the smallest is a seed, so every few unchanged words have a shared seed.
Each seed links a document to the first one that holds it: links grow with the text, not with
the square of how often it is repeated. Links in the same order in both documents are chained,
and the words between and around the links of each chain are aligned in a narrow band.

Seeds are shuffled once, as packed arrays for ranges of their hashes. A seed that very many
documents of one batch hold is linked to the first of them there and then, so that no range
fills up with it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name, stored, text_groups
from lakeforge.llm.tokens import WORD, split_words

SEED_WORDS = 5
WINDOW = 4
#: Words whose seeds are sorted together, and words per range of seed hashes.
BATCH_WORDS, RANGE_WORDS = 1_500_000, 1_000_000
#: Documents of one batch that send the same seed on; the others are linked to the first of them.
HOLDERS = 100
#: Cost of each word between two links of a chain, on both sides together.
GAP_COST = 0.1
#: Words by which a passage can grow beyond its outer links, whose seeds may all have been held
#: first by other documents.
GROWTH = 200
#: Most words that one edit adds, drops or replaces, unless a link stands behind it.
BAND = 8
#: Price of a differing word against a matching one where a passage ends, and the score below
#: the best one at which growing stops.
DIFFER_COST, DROP = 1.5, 20.0


class WordCodes:
    """16-bit codes of lower-case words; remembers those it has seen, up to a bound."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = split_words(text.lower())
        if len(self.known) > 250_000:
            self.known = {}
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh64_intdigest(w) & 0xFFFF
        return np.fromiter(map(self.known.__getitem__, words), np.uint16, len(words))


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each seed of a document."""
    n = len(codes) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        hashes = (hashes ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    window = min(WINDOW, n)
    first = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    at = np.unique(first + np.arange(len(first)))
    return hashes[at], at


def _to_planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(packed: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for p in packed])


def batch_seeds(docs: np.ndarray, codes: list[np.ndarray], ranges: int) -> Iterator[dict]:
    """Packed seeds of a batch of documents, one row per range, and the links within the batch.

    Links are rows of ranges of their own, numbered from ``ranges`` on.
    """
    found = [seeds(c) for c in codes]
    hashes, at = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    doc = np.repeat(docs, [len(f[0]) for f in found])
    place = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    seed = place << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
    order = np.lexsort((at, doc, seed))
    seed, doc, at = seed[order], doc[order], at[order].astype(np.int32)
    new = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])[:len(seed)])
    first = np.repeat(new, np.diff(np.append(new, len(seed))))
    sent = (np.arange(len(seed)) - first < HOLDERS) | (doc == doc[first])
    rest = np.flatnonzero(~sent)
    seed, own, own_at = seed[sent], doc[sent], at[sent]
    borders = np.flatnonzero(np.append(True, np.diff(seed >> np.uint64(32)) != 0)[:len(seed)])
    for lo, hi in zip(borders, np.append(borders[1:], len(seed))):
        yield {"range": int(seed[lo] >> np.uint64(32)), "docs": _to_planes(own[lo:hi]), "at": _to_planes(own_at[lo:hi]),
               "seeds": _to_planes(seed[lo:hi].astype(np.uint32))}
    for lo in range(0, len(rest), RANGE_WORDS):
        part = rest[lo:lo + RANGE_WORDS]
        yield {"range": ranges + int(doc[part[0]] % ranges), "docs": _to_planes(doc[part]), "at": _to_planes(at[part]),
               "sources": _to_planes(doc[first[part]]), "source_at": _to_planes(at[first[part]])}


def range_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links to the first document that holds each seed of a range, or the links that came with the rows."""
    doc, at = _from_planes(rows["docs"], np.int64), _from_planes(rows["at"], np.int32)
    if rows["sources"].notna().all():
        return pd.DataFrame({"doc": doc, "source": _from_planes(rows["sources"], np.int64), "at": at,
                             "source_at": _from_planes(rows["source_at"], np.int32)})
    seed = _from_planes(rows["seeds"], np.uint32)
    order = np.lexsort((at, doc, seed))
    seed, doc, at = seed[order], doc[order], at[order]
    new = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
    first = np.repeat(new, np.diff(np.append(new, len(seed))))
    later = np.flatnonzero(doc > doc[first])
    return pd.DataFrame({"doc": doc[later], "source": doc[first[later]], "at": at[later], "source_at": at[first[later]]})


def chain(at: np.ndarray, source_at: np.ndarray, words: np.ndarray | None = None) -> list[list[int]]:
    """Chains of links (indexes into the arrays) that go forward in both documents.

    ``words`` are the lengths of the links, by default one seed each. Each link joins the chain
    before it that scores best after the cost of the gap, found in a Fenwick tree of maxima over
    the source positions.
    """
    if len(at) == 1:
        return [[0]]
    size = [SEED_WORDS] * len(at) if words is None else words.tolist()
    order = np.lexsort((source_at, at)).tolist()
    places = np.unique(source_at).tolist()
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(places) + 1)
    score, before = {}, {}
    for j in order:
        here = int(at[j]) + int(source_at[j])
        rank = bisect_left(places, int(source_at[j]))  # places before this one
        best, i = (-1e18, -1), rank
        while i:
            best, i = max(best, tree[i]), i & (i - 1)
        gain = best[0] - GAP_COST * here
        score[j], before[j] = size[j] + max(gain, 0.0), best[1] if gain > 0 else -1
        entry, i = (score[j] + GAP_COST * (here + 2 * (size[j] - SEED_WORDS)), j), rank + 1
        while i < len(tree):
            tree[i] = max(tree[i], entry)
            i += i & -i
    chains, used = [], set()
    for j in sorted(order, key=lambda j: -score[j]):
        links = []
        while j >= 0 and j not in used:
            used.add(j)
            links.append(j)
            j = before[j]
        if links:
            chains.append(links[::-1])
    return chains


def document_chains(source: np.ndarray, at: np.ndarray, source_at: np.ndarray) -> list[dict]:
    """All chains of one document. Seeds that overlap or touch alike in both texts are one link."""
    order = np.lexsort((at, at - source_at, source))
    source, at, source_at = source[order], at[order], source_at[order]
    same = (np.diff(source) == 0) & (np.diff(at - source_at) == 0) & (np.diff(at) <= SEED_WORDS)
    first = np.flatnonzero(np.r_[True, ~same])
    last = np.r_[first[1:], len(at)] - 1
    words = at[last] - at[first] + SEED_WORDS
    source, at, source_at = source[first], at[first], source_at[first]
    borders = np.flatnonzero(np.r_[True, np.diff(source) != 0, True]).tolist()
    return [{"source": int(source[lo]), "links": [
                {"at": int(at[lo + i]), "source_at": int(source_at[lo + i]), "words": int(words[lo + i])} for i in c]}
            for lo, hi in zip(borders, borders[1:]) for c in chain(at[lo:hi], source_at[lo:hi], words[lo:hi])]


#: Ways past an edit (words to skip on both sides) by preference: short ones first.
PREFERENCE = {step: rank for rank, step in enumerate(
    (i, j) for n in range(1, BAND + 1) for i, j in [(n, n), *((n, k) for k in range(n)), *((k, n) for k in range(n))])}


def _past_edit(a: list[int], b: list[int]) -> tuple[int, int] | None:
    """Words to skip on both sides until the texts agree again: in two words if they shift against each other."""
    places: dict[int, list[int]] = {}
    for j, word in enumerate(b[:BAND + 1]):
        places.setdefault(word, []).append(j)
    ways = [(PREFERENCE[i, j], i, j) for i, word in enumerate(a[:BAND + 1]) for j in places.get(word, ())]
    for _, i, j in sorted(ways):
        if i == j or (i + 1 < len(a) and j + 1 < len(b) and a[i + 1] == b[j + 1]):
            return i, j
    return None


def follow(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Runs of equal words (start in a, start in b, length) from the start of both texts on.

    Ends where the texts have nothing in common for longer than an edit, or too little.
    """
    runs, i, j, score, best = [], 0, 0, 0.0, 0.0
    n_a, n_b = len(a), len(b)
    while True:
        start = i
        while i < n_a and j < n_b and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i > start:
            runs.append((start, j - i + start, i - start))
            score += i - start
            best = max(best, score)
        step = _past_edit(a[i:i + BAND + 2], b[j:j + BAND + 2])
        if step is None:
            return runs
        i, j, score = i + step[0], j + step[1], score - DIFFER_COST * max(step)
        if score < best - DROP:
            return runs


def _follow_back(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """As ``follow``, from the end of both texts back; runs in the order of the text."""
    return [(len(a) - i - n, len(b) - j - n, n) for i, j, n in reversed(follow(a[::-1], b[::-1]))]


def matching_runs(target: list[int], source: list[int], links: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs of equal words along a chain of links, between them and beyond the outer ones."""
    runs = _follow_back(target[:links[0][0]], source[:links[0][1]])
    i = j = None
    for at, source_at, n in links:
        if i is not None:
            skip = max(i - at, j - source_at, 0)  # what the link before has taken
            if skip >= n:
                continue
            at, source_at, n = at + skip, source_at + skip, n - skip
            gap, source_gap = target[i:at], source[j:source_at]
            ahead = follow(gap, source_gap)
            x, y = (ahead[-1][0] + ahead[-1][2], ahead[-1][1] + ahead[-1][2]) if ahead else (0, 0)
            runs += [(i + p, j + q, m) for p, q, m in ahead]
            runs += [(i + x + p, j + y + q, m) for p, q, m in _follow_back(gap[x:], source_gap[y:])]
        runs.append((at, source_at, n))
        i, j = at + n, source_at + n
    return runs + [(i + p, j + q, m) for p, q, m in follow(target[i:], source[j:])]


def align(target: list[int], source: list[int], links: list[tuple[int, int, int]], min_words: int,
          similarity: float) -> Iterator[tuple[int, int, int, float]]:
    """Passages along a chain: start and end in the target, start in the source, similarity.

    The longest stretch that is similar enough is taken, without ends that mostly differ, and
    what is left on both sides is looked at again.
    """
    runs = matching_runs(target, source, links)
    if runs[-1][0] + runs[-1][2] - runs[0][0] < min_words:
        return
    at, source_at, words = np.array(runs).T
    ends = at + words
    differ = np.r_[0, np.maximum(at[1:] - ends[:-1], source_at[1:] - (source_at + words)[:-1])]
    same, wrong = np.cumsum(words), np.cumsum(differ)
    # A stretch from run i to run j is similar enough if high[j] >= low[i].
    price = similarity / max(1 - similarity, 1e-9)
    high, low = same - price * wrong, same - words - price * wrong
    end_high, end_low = same - DIFFER_COST * wrong, same - words - DIFFER_COST * wrong
    todo = [(0, len(at))]
    while todo:
        lo, hi = todo.pop()
        if hi <= lo or ends[hi - 1] - at[lo] < min_words:
            continue
        reach = np.maximum.accumulate(high[lo:hi][::-1])  # best end from each run on, from the last back
        far = hi - 1 - np.searchsorted(reach, low[lo:hi] - 1e-6)
        i = lo + int(np.argmax(ends[far] - at[lo:hi]))
        j = int(far[i - lo])
        j = i + int(np.argmax(end_high[i:j + 1]))
        i += int(np.argmin(end_low[i:j + 1]))
        if ends[j] - at[i] >= min_words:
            equal = int(same[j] - same[i] + words[i])
            yield int(at[i]), int(ends[j]), int(source_at[i]), equal / (equal + int(wrong[j] - wrong[i]))
        todo += [(lo, i), (j + 1, hi)]


def align_document(codes: np.ndarray, chains: list[dict], min_words: int, similarity: float) -> Iterator[tuple]:
    """Passages of one document, from its longest chains on.

    A chain whose links lie in passages found before says nothing new and is left out. The
    copies of an edited text chain to many documents, but most of it to one.
    """
    covered = np.zeros(len(codes), bool)
    for c in sorted(chains, key=lambda c: (-sum(x["words"] for x in c["links"]), c["source"], c["links"][0]["at"])):
        links = [(x["at"], x["source_at"], x["words"]) for x in c["links"]]
        if all(covered[a:a + n].all() for a, _, n in links):
            continue
        low = max(0, links[0][0] - GROWTH)
        target = codes[low:links[-1][0] + links[-1][2] + GROWTH].tolist()
        for start, end, source_start, share in align(
                target, np.frombuffer(c["source_codes"], np.uint16).tolist(),
                [(a - low, b - c["source_from"], n) for a, b, n in links], min_words, similarity):
            if not covered[low + start:low + end].all():
                covered[low + start:low + end] = True
                yield low + start, low + end, c["source"], source_start + c["source_from"], share


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (smaller id) also holds.

    One row per passage: the id, ``start`` and ``end`` (words, from 0, end exclusive),
    ``source_id`` and ``source_start`` (the earlier document) and ``similarity``, the share of
    aligned words that agree (at least the given one). Words are separated by white space, in scripts
    without it each character is a word; case does not count. Rows with a null id or text have no passages; repeated rows with one id are one
    document.
    """
    texts = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text"))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for batch in batches:
            yield pd.Series([codes(t).tobytes() for _, run in text_groups(batch) for t in run], dtype=object)

    coded = stored(texts.select("doc", encode("text").alias("codes")).withColumn("words", F.octet_length("codes") / 2), "word-codes")
    words = coded.agg(F.sum("words")).first()[0] or 0
    ranges = int(words // RANGE_WORDS) + 1

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["range", "docs", "at", "seeds", "sources", "source_at"]
        for batch in batches:
            part = np.cumsum(batch["words"].to_numpy()) // BATCH_WORDS
            for _, rows in batch.groupby(part, sort=False):
                found = batch_seeds(rows["doc"].to_numpy(), [np.frombuffer(c, np.uint16) for c in rows["codes"]], ranges)
                yield pd.DataFrame(found, columns=columns)

    packed = coded.mapInPandas(find_seeds, "range long, docs binary, at binary, seeds binary, sources binary, source_at binary")
    links = packed.groupBy("range").applyInPandas(range_links, "doc long, source long, at int, source_at int")

    @F.pandas_udf("array<struct<source: long, links: array<struct<at: int, source_at: int, words: int>>>>")
    def chains(source: pd.Series, at: pd.Series, source_at: pd.Series) -> pd.Series:
        return pd.Series([document_chains(*(np.asarray(x, np.int64) for x in d)) for d in zip(source, at, source_at)])

    # A group holds each seed of one document once. All three lists have the order of the rows.
    lists = [F.collect_list(c).alias(c) for c in ("source", "at", "source_at")]
    chained = stored(links.groupBy("doc").agg(*lists).select("doc", F.explode(chains("source", "at", "source_at")).alias("chain"))
                     .select("doc", "chain.*"), "chains")

    def cut(codes: str, place: str, side: str) -> list[Column]:
        """The words from the first link to the last, with room to grow."""
        first, last = F.col("links")[0][place], F.element_at("links", -1)[place] + F.element_at("links", -1)["words"]
        start = F.greatest(first - GROWTH, F.lit(0))
        return [F.substring(F.col(codes), 2 * start + 1, 2 * (last - start + GROWTH)).alias(f"{side}_codes"),
                start.alias(f"{side}_from")]

    with_source = (chained.join(coded.select(F.col("doc").alias("source"), "codes"), "source")
                   .select("doc", F.struct("source", "links", *cut("codes", "source_at", "source")).alias("chain")))
    # The chains of a document together hold each of its seeds once.
    both = with_source.groupBy("doc").agg(F.collect_list("chain").alias("chains")).join(coded.select("doc", "codes"), "doc")

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 200):  # few at once: Python objects take much more room than Arrow's
                rows = [(d["doc"], *p) for d in batch.slice(lo, 200).to_pylist()
                        for p in align_document(np.frombuffer(d["codes"], np.uint16), d["chains"], min_words, similarity)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    names, kinds = ["doc", "start", "end", "source_id", "source_start", "similarity"], [pa.int64()] * 5 + [pa.float64()]
    found = both.mapInArrow(align_all, "doc long, start long, end long, source_id long, source_start long, similarity double")
    return found.withColumnRenamed("doc", id_col)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given spans and the white space after them."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    keep, at = [], 0
    for start, end in sorted(spans):
        start, end = max(start, at), min(end, len(words) - 1)
        if end > start:
            keep.append(text[words[at] if at else 0:words[start]])
            at = end
    return "".join(keep) + text[words[at] if at else 0:]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                           similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that holds it.

    Documents without such a passage keep their text as it is; none are dropped, so a document
    that only repeats others stays with an empty text.
    """
    passages, key = fresh_name(docs.columns, "passages"), fresh_name(docs.columns, "passage_doc")
    spans = (repeated_passages(docs, id_col, text_col, min_words, similarity)
             .groupBy(F.col(id_col).alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(passages)))

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or f is None else cut_words(t, [(s["start"], s["end"]) for s in f])
                          for t, f in zip(texts, found)], dtype=object)

    joined = docs.join(spans, docs[id_col] == F.col(key), "left")
    return joined.withColumn(text_col, shorten(text_col, passages)).select(*docs.columns)

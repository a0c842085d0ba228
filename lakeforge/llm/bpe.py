"""Byte-pair encoding and decoding with batched numpy merge rounds.

Reads tokenizers whose words end in a suffix (``</w>``). The symbols of many words lie in
one flat array; each round looks up all neighbouring pairs by binary search over the sorted
pair keys and merges the lowest-ranked pair of every word, so the number of numpy calls
depends on the longest merge history and not on the number of words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm.batches import text_groups

#: Words remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """One vocabulary, ready to encode and decode many texts at a time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if not suffix or model.get("unk_token"):
            raise ValueError(f"{path}: only vocabularies with a word-end suffix and no unknown token")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.uint32)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.uint32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if self.size > 1 << 16:
            raise ValueError(f"{path}: pairs of more than 65,536 ids do not fit 32 bits")
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.uint32)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.uint32)
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for text, i in self.special.items():
            self._remember([f" {text}"], np.array([i], np.int32), np.array([1]))

    def _remember(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none empty) in one array, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        done_ids, done_words = [], []
        none = len(self.merged)
        while len(symbols):
            keys = symbols[:-1] * np.uint32(self.size) + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), none - 1)
            ranks = np.where((self.pair_keys[at] == keys) & (word[:-1] == word[1:]), self.pair_ranks[at], np.int32(none))
            ranks = np.append(ranks, np.int32(none))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            over = best == none
            done_ids.append(symbols[over])
            done_words.append(word[over])
            symbols, word, ranks, best = symbols[~over], word[~over], ranks[~over], best[~over]
            hit = ranks == best
            # In a run of hits (one symbol repeated) every second pair merges, from the left.
            spot = np.arange(len(hit))
            hit &= (spot - np.maximum.accumulate(np.where(hit, -1, spot))) % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.append(True, ~hit[:-1]) if len(hit) else hit
            symbols, word = symbols[keep], word[keep]
        ids, word = np.concatenate([*done_ids, symbols]), np.concatenate([*done_words, word])
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks, which may hold any number of words."""
        chunks = list(chunks)
        # Up to U+00FF nothing composes and lower case is plain; the rest takes the library's way.
        plain = [c.lower() if c.isascii() or max(c) < "\u0100" else self.normalize(c) for c in chunks]
        split = [[c] if c.isalpha() else self.pieces(c) for c in plain]
        words = [w.encode() for pieces in split for w in pieces]
        ids, counts = self.merge(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        chunk = np.repeat(np.arange(len(chunks)), [len(p) for p in split])
        self._remember(chunks, ids, np.bincount(chunk, counts, len(chunks)).astype(np.int64))

    def _chunks(self, text: str) -> list[str]:
        """Cut at blanks and line feeds, which no word spans and no accent joins with.

        Only ASCII is lower-cased here. Chunks are normalised when first seen, not in every
        text; other white space stays inside a chunk until then. A special token gets a blank in
        front, which no other chunk has.
        """
        if not any(s in text for s in self.special):
            return text.encode().lower().replace(b"\n", b" ").decode().split(" ")
        return [c for i, part in enumerate(self.split_special(text))
                for c in ([f" {part}"] if i % 2 else self._chunks(part))]

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each; null is empty."""
        all_ids, all_counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, run in text_groups(texts):
            chunks = [self._chunks(t) for t in run]
            new = set().union(*chunks).difference(self.known)
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.forget()
                new = set().union(*chunks).difference(self.known)
            if new:
                self._learn(new)
            sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
            which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64, sizes.sum())
            counts = self.counts[which]
            shift = self.starts[which] - (np.cumsum(counts) - counts)
            all_ids.append(self.ids[np.repeat(shift, counts) + np.arange(counts.sum())])
            ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes))]
            all_counts.append(np.diff(ends))
        return np.concatenate(all_ids), np.concatenate(all_counts)

    def decode(self, ids: Sequence[int]) -> str:
        """Tokens joined by spaces: the vocabulary names no decoder that would join words."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, kept by each Python worker between tasks."""
    return WordBpe(path)


def encode_column(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an empty array.

    ``tokenizer`` is a path that every executor can open, by default the word-level
    vocabulary in TOKENIZER_DIR. Texts of any length are encoded whole.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = load(path).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids)

    return encode(text)


def decode_column(ids: Column | str, tokenizer: str | None = None) -> Column:
    """Text of an array<int> column of token ids; null and empty arrays give the empty text."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        one = load(path).decode
        return pa.array([one(a.values.to_numpy()) if a.is_valid else "" for a in arrays], pa.string())

    return decode(ids)

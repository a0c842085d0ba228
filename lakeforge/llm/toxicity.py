"""Toxicity by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of hashed vectors for the word and for its beginnings, so that other
endings of a known word are known too. Filters of several widths slide over the whole text; the
largest response of each, wherever it stands, decides. The network is trained here on all labelled
texts: groups of them in parallel tasks, whose networks are averaged after each pass. The threshold is
set for each language on texts that the network was not trained on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import DROP_UNMATCHED, stored, text_groups
from lakeforge.llm.language import LanguageModel
from lakeforge.llm.tokens import PLAIN_WORD

#: Rows of the embedding table; row 0 stays zero.
CELLS = 1 << 15
DIMENSIONS = 16
#: Letters of the beginnings that count beside the whole word.
BEGINNINGS = (3, 4, 5, 6)
#: Words that one filter sees, and filters of each width.
WIDTHS, FILTERS = (1, 2, 3), 8
#: Score at which a text counts as toxic in every language.
THRESHOLD = 0.3
ALARM_COST = 3
#: Words whose responses a worker remembers, more or less.
REMEMBERED = 200_000
#: Longer texts (in characters) are read in spans of so many words.
LONG_TEXT, SPAN = 1_000_000, 100_000
#: Texts that one task trains on, more or less; least passes over all texts, and least steps of all tasks together.
GROUP_TEXTS, PASSES, STEPS = 8000, 2, 700
#: Texts of one step.
BATCH = 32
#: Cuts are looked for among logits rounded to one part in so many, up to this size.
LOGIT_PARTS, LARGEST_LOGIT = 64, 64
BLANKS = [""] * (max(WIDTHS) - 1)


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _cell(letters: str) -> int:
    return 1 + zlib.crc32(letters.encode("utf-8", "replace")) % (CELLS - 1)


@lru_cache(1 << 16)
def _beginning_cells(start: str) -> tuple[int, ...]:
    """Embedding rows of a word's beginnings, of which ``start`` is the longest; many words share them."""
    return tuple(_cell(start[:n]) if len(start) >= n else 0 for n in BEGINNINGS)


def word_cells(words: Iterable[str]) -> np.ndarray:
    """Embedding rows of each word: the word itself and its beginnings (0 where it is shorter, or blank)."""
    rows = ((_cell(f"{w}$") if w else 0, *_beginning_cells(w[:BEGINNINGS[-1]])) for w in words)
    return np.fromiter(chain.from_iterable(rows), np.int64).reshape(-1, 1 + len(BEGINNINGS))


def text_words(text: str) -> list[str]:
    """Lower-case words of a text, with blanks behind them so that no filter reaches into the next text."""
    return PLAIN_WORD.findall(text.lower()) + BLANKS


def text_cells(texts: list[str]) -> list[bytes]:
    """Embedding rows of all words of each text, as 16-bit numbers; each different word is looked up once."""
    numbers = Numbers()
    places = [numbers.of(text_words(t)) for t in texts]
    cells = word_cells(numbers).astype(np.uint16)
    return [cells[p].tobytes() for p in places]


@dataclass
class Network:
    """Embeddings, filters (one array of width x dimensions x filters each) and the last layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.05, (CELLS, DIMENSIONS)).astype(np.float32)
        embeddings[0] = 0
        filters = [rng.normal(0, (w * DIMENSIONS) ** -0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(embeddings, filters, np.zeros(n, np.float32), rng.uniform(0.2, 0.6, n).astype(np.float32),
                   np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.biases, self.weights, self.bias]

    def word_responses(self, cells: np.ndarray) -> np.ndarray:
        """What each word adds to every filter at every place that it can have there."""
        own = sum(self.embeddings[c] for c in cells.T)
        return np.hstack([own @ f[i] for f in self.filters for i in range(len(f))])

    def pooled(self, responses: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each text, and all responses by width."""
        column, largest, each = 0, [], []
        for w in WIDTHS:
            total = np.zeros((len(responses), FILTERS), np.float32)
            for i in range(w):
                total[:len(total) - i] += responses[i:, column:column + FILTERS]
                column += FILTERS
            largest.append(np.maximum.reduceat(total, starts, axis=0))
            each.append(total)
        return np.hstack(largest) + self.biases, each

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.weights + self.bias


def strongest(net: Network, texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Largest response of each filter in each text, and by width the embedding rows of the words under it.

    Texts with over ``SPAN`` words together are read one by one, and longer ones in overlapping spans.
    """
    sizes = np.array([len(t) for t in texts])
    if sizes.sum() > SPAN + 2 * len(BLANKS):
        if len(texts) > 1:
            parts = [strongest(net, [t]) for t in texts]
            return np.concatenate([p[0] for p in parts]), [np.concatenate(u) for u in zip(*(p[1] for p in parts))]
        blanks = np.zeros((len(BLANKS), texts[0].shape[1]), texts[0].dtype)
        parts = [strongest(net, [np.concatenate([texts[0][max(lo - len(BLANKS), 0):lo + SPAN], blanks])]) for lo in range(0, sizes[0], SPAN)]
        best = np.concatenate([p[0] for p in parts]).argmax(axis=0)
        filters = np.arange(len(best))
        under = [np.concatenate(u)[best[k * FILTERS:(k + 1) * FILTERS], filters[:FILTERS]][None] for k, u in enumerate(zip(*(p[1] for p in parts)))]
        return np.concatenate([p[0] for p in parts])[best, filters][None], under
    text, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
    known = np.flatnonzero(text[:, 0])
    responses = np.zeros((len(text), FILTERS * sum(WIDTHS)), np.float32)
    responses[known] = net.word_responses(text[known])
    pooled, each = net.pooled(responses, starts)
    under = []
    for w, total in zip(WIDTHS, each):
        at = np.array([s + total[s:s + n].argmax(axis=0) for s, n in zip(starts, sizes)])
        under.append(text[np.minimum(at[:, :, None] + np.arange(w), len(text) - 1)])  # texts x filters x words x cells
    return pooled, under


def train(net: Network, moved: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, share: np.ndarray, passes: int = 1,
          rate: float = 0.05, blanked: float = 0.5, seed: int = 0) -> None:
    """Fit a network to texts, each given as the embedding rows of its words; all are seen ``passes`` times.

    ``share`` is the weight of each text. Steps are scaled down for parameters that have ``moved`` much
    (Adagrad). A gradient only reaches the words under the largest response of a filter, so in each
    step a share of all words is blanked: this way the network also learns words that mostly stand
    beside stronger ones.
    """
    rng, sums = np.random.default_rng(seed), {id(p): m for p, m in zip(net.parameters(), moved)}

    def step(parameter: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        sums[id(parameter)][rows] += gradient ** 2
        parameter[rows] -= rate * gradient / np.sqrt(sums[id(parameter)][rows])

    for _ in range(passes):
        order = rng.permutation(len(toxic))
        for lo in range(0, len(order), BATCH):
            picked = order[lo:lo + BATCH]
            shown = rng.random(CELLS) >= blanked
            pooled, under = strongest(net, [texts[i] * shown[texts[i][:, :1]] for i in picked])
            wrong = (1 / (1 + np.exp(-net.logits(pooled))) - toxic[picked]) * share[picked] / len(picked)
            back = (wrong[:, None] * net.weights * (pooled > 0)).astype(np.float32)  # texts x filters
            rows, gradients = [], []
            for k, (words, f) in enumerate(zip(under, net.filters)):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                change = np.zeros_like(f)
                for i in range(len(f)):
                    change[i] = np.einsum("tfd,tf->df", net.embeddings[words[:, :, i]].sum(axis=2), own)
                    rows.append(words[:, :, i].reshape(-1, words.shape[-1]))
                    gradients.append((own[:, :, None] * f[i].T).reshape(-1, DIMENSIONS))
                step(f, change)
            touched, place = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(touched), DIMENSIONS), np.float32)
            gradients = np.concatenate(gradients)
            for column in place.reshape(len(gradients), -1).T:
                np.add.at(total, column, gradients)
            step(net.embeddings, total, touched)
            net.embeddings[0] = 0
            step(net.weights, (np.maximum(pooled, 0) * wrong[:, None]).sum(axis=0).astype(np.float32))
            step(net.biases, back.sum(axis=0))
            sums[id(net.bias)] += np.float32(wrong.sum() ** 2)
            net.bias -= np.float32(rate * wrong.sum())


def train_in_groups(texts: DataFrame, counts: dict[int, int]) -> Network:
    """Fit a network to all ``texts`` (id, label, cells), of which ``counts`` gives the number by label.

    Each task trains a copy of the network on one group of texts. After each pass the copies are
    averaged, each parameter weighted by how much the group had to say about it, so that a word that
    only one group knows is not watered down by the others. Both labels have the same weight.
    """
    n = sum(counts.values())
    groups = -(-n // GROUP_TEXTS)
    passes = max(PASSES, -(-STEPS // -(-n // BATCH)))
    net = Network.fresh()
    moved = [np.full(p.shape, 1e-3, np.float32) for p in net.parameters()]
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")).groupBy("part")
    for done in range(passes if groups > 1 else 1):
        shared = texts.sparkSession.sparkContext.broadcast((net, moved))  # bounded by the embedding table

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["id", "label"], kind="stable")
            own, sums = deepcopy(shared.value)
            toxic = rows["label"].to_numpy(float)
            train(own, sums, [np.frombuffer(c, np.uint16).reshape(-1, 1 + len(BEGINNINGS)) for c in rows["cells"]], toxic,
                  np.where(toxic == 1, n / 2 / counts[1], n / 2 / counts[0]), passes if groups == 1 else 1, seed=done)
            return pd.DataFrame({"learnt": [np.stack([_flat(own.parameters()), _flat(sums)]).tobytes()]})

        before = _flat(moved)

        def weighted(row) -> np.ndarray:
            values, sums = np.frombuffer(row.learnt, np.float32).reshape(2, -1).astype(float)
            weight = sums - before
            return np.stack([weight * values, weight * sums, weight])

        # In double precision, so that the order in which tasks end does not show.
        values, sums, weight = stored(grouped.applyInPandas(learn, "learnt binary"), "networks").rdd.map(weighted).treeReduce(np.add, 3)
        for arrays, total in ((net.parameters(), values), (moved, sums)):
            _fill(arrays, np.where(weight > 0, total / np.where(weight > 0, weight, 1), _flat(arrays)))
    return net


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _fill(arrays: list[np.ndarray], values: np.ndarray) -> None:
    for a, part in zip(arrays, np.split(values, np.cumsum([a.size for a in arrays])[:-1])):
        a[...] = part.reshape(a.shape)


def best_cut(logits: np.ndarray, toxic: np.ndarray, counts: np.ndarray | int = 1) -> float:
    """The value that parts the labels with the smallest shares of errors, in the widest gap of equally good ones.

    Each value stands for ``counts`` texts. A false alarm counts as much as ``ALARM_COST`` misses, as clean texts
    are far commoner.
    """
    order = np.argsort(logits, kind="stable")
    z, n = logits[order], np.broadcast_to(counts, len(order))[order]
    y, no = n * (toxic[order] == 1), n * (toxic[order] != 1)
    missed, alarms = np.cumsum(y) / max(y.sum(), 1), 1 - np.cumsum(no) / max(no.sum(), 1)
    gaps = np.diff(z)
    errors = np.where(gaps > 0, (missed + ALARM_COST * alarms)[:-1], np.inf)
    if not len(gaps) or np.isinf(errors.min()):
        return 0.0
    i = int(np.argmax(np.where(errors <= errors.min() + 1e-9, gaps, 0)))
    return float(z[i] + z[i + 1]) / 2


@dataclass
class ToxicityModel:
    """The network, the languages that it tells apart and the cut for each of them."""

    network: Network | None = None
    languages: LanguageModel | None = None
    cuts: dict[str, float] = field(default_factory=dict)
    common_cut: float = 0.0
    known: Numbers = field(default_factory=Numbers)
    responses: np.ndarray | None = None

    def _pooled(self, texts: list[list[str]]) -> np.ndarray:
        """Largest filter responses of texts given as words; remembers the words' responses."""
        if len(self.known) > REMEMBERED:
            self.known, self.responses = Numbers(), None
        before = len(self.known)
        rows = self.known.of([w for t in texts for w in t])
        if len(self.known) > before:
            found = self.network.word_responses(word_cells(islice(self.known, before, None)))
            self.responses = found if self.responses is None else np.concatenate([self.responses, found])
        sizes = np.array([len(t) for t in texts])
        return self.network.pooled(self.responses[rows], np.cumsum(sizes) - sizes)[0]

    def logits(self, texts: list[str]) -> np.ndarray:
        if len(texts) == 1 and len(texts[0]) > LONG_TEXT:  # in overlapping spans, so that memory stays bounded
            found, before, matches = [], [], PLAIN_WORD.finditer(texts[0].lower())
            while span := [m.group() for m in islice(matches, SPAN)]:
                found.append(self._pooled([before + span + BLANKS]))
                before = span[1 - max(WIDTHS):]
            return self.network.logits(np.max(found or [self._pooled([BLANKS])], axis=0))
        return self.network.logits(self._pooled([text_words(t) for t in texts]))

    def score(self, texts: list[str]) -> np.ndarray:
        """0 to 1; ``THRESHOLD`` lies at the cut of each text's language."""
        if self.network is None:
            return np.zeros(len(texts))
        cuts = self.common_cut
        if self.cuts:
            cuts = np.array([self.cuts.get(lang, self.common_cut) for lang in self.languages.predict(texts)[0]])
        return 1 / (1 + np.exp(cuts - self.logits(texts)) * (1 - THRESHOLD) / THRESHOLD)


def fit_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel | None = None, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", fewest: int = 10) -> ToxicityModel:
    """Learn from the whole texts of all rows of ``labels`` (id, label 0 or 1).

    A quarter of the texts, picked by a hash of the id, sets the cuts: one for each language (as
    ``languages`` predicts it from the text) with at least ``fewest`` texts of both labels there, and one
    for all others. The others train the network. Null ids, labels and texts are left out; without
    texts of both labels every score is 0.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    # Both sides are shuffled also where few labels would fit each task: this spreads the texts, whose words
    # take most of the time, evenly over the tasks. Texts without a label mostly stay out of the shuffle.
    picked = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null").join(known.hint("merge"), "id")
    picked = picked.withColumn("aside", F.pmod(F.xxhash64("id"), F.lit(4)) == 0)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in text_groups(batch["text"]):
                rows = batch.iloc[start:start + len(texts)]
                lang, aside = np.full(len(texts), "", object), np.flatnonzero(rows["aside"])
                if languages:
                    lang[aside] = languages.predict([texts[i] for i in aside])[0]
                yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "aside": rows["aside"], "lang": lang, "cells": text_cells(texts)})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = stored(picked.mapInPandas(prepare, f"id {kind}, label int, aside boolean, lang string, cells binary"), "labelled-texts", DROP_UNMATCHED)
    counts = {(r.aside, r.label): r["count"] for r in texts.groupBy("aside", "label").count().collect()}
    # Few texts may all fall on one side: then all of them train the network and set one common cut.
    parted = len(counts) == 4
    if len({label for _, label in counts}) < 2:
        return ToxicityModel()
    own, rest = (texts.where("not aside"), texts.where("aside")) if parted else (texts, texts)
    network = train_in_groups(own, {v: sum(n for (aside, label), n in counts.items() if label == v and not (parted and aside)) for v in (0, 1)})
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pooled = [strongest(shared.value, [np.frombuffer(c, np.uint16).reshape(-1, 1 + len(BEGINNINGS))])[0] for c in batch["cells"]]
            logits = shared.value.logits(np.concatenate(pooled)) if pooled else np.zeros(0)
            yield pd.DataFrame({"lang": batch["lang"], "label": batch["label"],
                                "place": np.rint(np.clip(logits, -LARGEST_LOGIT, LARGEST_LOGIT) * LOGIT_PARTS).astype(int)})

    # At most one row for each language, label and rounded logit.
    found = (rest.select("lang", "label", "cells").mapInPandas(place, "lang string, label int, place int")
             .groupBy("lang", "label", "place").count().orderBy("lang", "label", "place").toPandas())
    logits, toxic, n, lang = found["place"].to_numpy() / LOGIT_PARTS, found["label"].to_numpy(), found["count"].to_numpy(), found["lang"].to_numpy(object)
    cuts = {}
    for name in sorted(set(lang)) if languages and parted else ():
        there = lang == name
        if min(n[there & (toxic == v)].sum() for v in (0, 1)) >= fewest:
            cuts[name] = best_cut(logits[there], toxic[there], n[there])
    return ToxicityModel(network, languages, cuts, best_cut(logits, toxic, n))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity (0 to 1) of each whole text; ``THRESHOLD`` and above counts as toxic.

    Null texts count as empty. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the embedding table

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(run) for _, run in text_groups(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn(score_col, score(text_col))

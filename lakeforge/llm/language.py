"""Language identification in two steps: the family first, then the language within it.

Closely related languages share most letter groups. A linear support vector machine per
family decides between families. Within a family there is one machine for every two languages,
trained on these two alone, and the language that wins most of its comparisons is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import text_groups
from lakeforge.llm.features import LETTERS, sample_vectors, text_vectors

FEATURES = (LETTERS, 3, 2048)
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu se",
    "semitic": "am ar he mt ti",
    "iranian": "fa ku ps tg",
    "austronesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def train_svm(x: np.ndarray, y: np.ndarray, classes: int, cost: float = 10.0, steps: int = 150) -> np.ndarray:
    """One-versus-rest linear machines with squared hinge loss: weights (features x classes).

    Accelerated gradient steps on the whole sample; the loss is smooth and convex, so the
    result does not depend on a random start.
    """
    sign = np.where(y[:, None] == np.arange(classes), 1.0, -1.0).astype(np.float32)
    share = np.where(sign > 0, 0.5 / np.maximum((sign > 0).sum(0), 1), 0.5 / np.maximum((sign < 0).sum(0), 1))
    share = share.astype(np.float32) * cost
    step = 1 / (1 + 2 * cost)  # rows have length one, and the shares add up to the cost
    w = ahead = np.zeros((x.shape[1], classes), np.float32)
    for i in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (ahead / len(x) - 2 * x.T @ (share * sign * slack))
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w


def language_pairs(languages: int) -> list[tuple[int, int]]:
    return list(combinations(range(languages), 2))


def train_pairs(x: np.ndarray, y: np.ndarray, languages: int) -> np.ndarray:
    """One machine for every two languages (features x pairs); above zero means the first."""
    found = [np.zeros((x.shape[1], 0), np.float32)]
    for a, b in language_pairs(languages):
        own = (y == a) | (y == b)
        found.append(train_svm(x[own], np.where(y[own] == a, 0, 1), 1))
    return np.hstack(found)


def vote(margins: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """The language that wins most comparisons (ties: by the larger margins) and each one's mean margin."""
    wins, mean = np.zeros((len(margins), languages)), np.zeros((len(margins), languages))
    for (a, b), margin in zip(language_pairs(languages), margins.T):
        for language, own in ((a, margin), (b, -margin)):
            wins[:, language] += own > 0
            mean[:, language] += own / (languages - 1)
    most = wins == wins.max(axis=1, keepdims=True)
    return np.where(most, mean, -np.inf).argmax(axis=1), mean


@dataclass
class LanguageModel:
    """Weights of the family machines and, per family, of its pairs of languages."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    weights: dict[str, np.ndarray]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text."""
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        has_letter = np.array([regex.search(r"\p{L}", t) is not None for t in texts], bool)
        rows = np.flatnonzero(has_letter)
        if not self.families or not len(rows):
            return lang, score
        x = np.concatenate([_vectors([texts[i]]) for i in rows])
        margins = x @ self.family_weights
        best = margins.argmax(1)
        sure = _sure(margins)
        for f, family in enumerate(self.families):
            at = np.flatnonzero(best == f)
            winner, mean = vote(x[at] @ self.weights[family], len(self.languages[family]))
            lang[rows[at]] = np.array(self.languages[family], object)[winner]
            score[rows[at]] = sure[at] * _sure(mean)
        return lang, score


def _vectors(texts: list[str]) -> np.ndarray:
    return text_vectors(texts, *FEATURES)


def _sure(margins: np.ndarray) -> np.ndarray:
    """Share of the largest margin after a softmax."""
    return 1 / np.exp(3 * (margins - margins.max(1, keepdims=True))).sum(1)


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 rows_per_language: int = 2000, sample_rows: int = 16_000) -> LanguageModel:
    """Learn from the texts and languages of a bounded sample of ``docs``.

    Rows are picked by a hash of their id, about ``rows_per_language`` of each language and at
    most ``sample_rows`` together. Rows whose id, text or
    language is null teach nothing. Without any such row every text is ``und``.
    """
    known = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()
                       ).select(id_col, lang_col)
    counts = known.groupBy(lang_col).count()
    # An even share of each language by hash: no task has to see all rows of a common one.
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) / (1 << 40)
    sample = (known.join(counts, lang_col).where(part * F.col("count") < rows_per_language)
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    x, found = sample_vectors(docs, sample, id_col, text_col, lang_col, FEATURES)
    lang = np.array(found, object)
    names = sorted(set(found))
    family = np.array([FAMILY_OF.get(x, x) for x in found], object)
    families = sorted(set(family))
    languages = {f: [n for n in names if FAMILY_OF.get(n, n) == f] for f in families}
    weights = {}
    for f in families:
        own = family == f
        weights[f] = train_pairs(x[own], np.searchsorted(languages[f], lang[own].astype(str)), len(languages[f]))
    return LanguageModel(families, train_svm(x, np.searchsorted(families, family.astype(str)), len(families)),
                         languages, weights)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and how sure the model is (0 to 1).

    ``und`` with score 0 if the text is null or has no letter. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by features x languages

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(run) for _, run in text_groups(texts)]
            yield pd.DataFrame({"lang": np.concatenate([p[0] for p in parts]) if parts else [],
                                "score": np.concatenate([p[1] for p in parts]) if parts else []})

    both = "_predicted"
    while both in docs.columns:
        both = f"_{both}"
    return (docs.withColumn(both, predict(text_col))
            .withColumns({lang_col: F.col(both)["lang"], score_col: F.col(both)["score"]}).drop(both))

"""Text quality by nearest-neighbour voting in a latent semantic space.

A bounded sample of labelled documents is projected to a few dimensions and broadcast. Every
document is compared with all of them by exact cosine products, computed in blocks, and the
nearest vote with a weight that grows with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import text_groups
from lakeforge.llm.features import LETTERS, SHAPES, joined_vectors, sample_vectors

#: Quality shows in what a text says, in any script, and in its punctuation, case and word lengths.
FEATURES = ((LETTERS, 4, 2048), (SHAPES, 4, 1024))


@dataclass
class NeighbourVoter:
    """Labelled documents in the latent space, with the projection into it."""

    projection: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, each of length one
    labels: np.ndarray  # 0 or 1 each
    neighbours: int = 5
    sharpness: int = 8

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of the nearest neighbours' votes for label 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        x = joined_vectors(texts, FEATURES) @ self.projection
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        near = np.clip(x @ self.vectors.T, 0, None)
        k = min(self.neighbours, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(near, best, axis=1).astype(float) ** self.sharpness
        total = weight.sum(axis=1)
        votes = (weight * self.labels[best]).sum(axis=1)
        return np.where(total > 1e-12, votes / np.maximum(total, 1e-12), self.labels.mean())


def fit_voter(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample_rows: int = 4000, dimensions: int = 64) -> NeighbourVoter:
    """Learn from the texts of at most ``sample_rows`` rows of ``labels`` (id, label 0 or 1).

    The rows with the smallest hashes of their ids are taken, which is the same sample on
    every run. Null ids and labels are left out. Without any labelled text every score is 0.5.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(id_col, F.col(label_col).cast("int").alias(label_col))
              .orderBy(F.xxhash64(id_col), id_col, label_col).limit(sample_rows))
    matrix, found = sample_vectors(docs, sample, id_col, text_col, label_col, *FEATURES)
    if not len(matrix):
        return NeighbourVoter(np.zeros((matrix.shape[1], 1), np.float32), matrix, np.zeros(0))
    # The right singular vectors of the largest singular values, from the smaller square matrix.
    _, axes = np.linalg.eigh(matrix.T @ matrix)
    projection = np.ascontiguousarray(axes[:, ::-1][:, :dimensions])
    vectors = matrix @ projection
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return NeighbourVoter(projection, vectors, np.array(found, float))


def score_quality(docs: DataFrame, voter: NeighbourVoter, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add the quality score (0 to 1, higher is better) of each whole text.

    Null and empty texts get the mean label of the sample. No shuffle; each task holds the
    products of one block of texts with the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voter)  # bounded by sample_rows x dimensions

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(run) for _, run in text_groups(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn(score_col, score(text_col))

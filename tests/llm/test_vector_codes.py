"""Vector codes against plain loops over whole numbers."""

import math
import random

import numpy as np
import pytest

from lakeforge.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, coded int"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, with Python's own integers."""
    steps = {i: [math.floor(x * 4096) for x in v] for i, v in rows}
    width = len(next(iter(steps.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in steps.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for i in cut:
                own[nearest(cut[i][p], books[p])[1]].append(cut[i][p])
            books[p] = [tuple(sum(c) // len(o) for c in zip(*o)) if o else e for o, e in zip(own, books[p])]
    return {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}, books


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors on a coarse grid, so that ties are common, with copies and unusable rows."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.3, 0.0, 0.1, 0.7, 2.0]) for _ in range(8)], i % 3 or None) for i in range(300)]
    rows += [(i + 300, rows[7][1], 5) for i in range(100)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 4, 1), (-5, [float("nan")] * 8, 1), (-6, [float("inf")] * 8, 1), (903, [1.0], 1)]
    return spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA), [r[:2] for r in rows]


def test_codes_equal_plain_loops(vectors):
    df, rows = vectors
    usable = vector_codes.usable_vectors(df)
    books = vector_codes.fit_codebooks(usable, parts=4, entries=5, rounds=3)
    want, want_books = plain_codes([(i, np.float32(v).tolist()) for i, v in rows], 4, 5, 3)
    assert books.tolist() == [[list(e) for e in b] for b in want_books]
    got = vector_codes.encode_vectors(usable, books)
    assert sorted(got.columns) == sorted([*df.columns, "error"])
    found = {r.vec_id: (list(r.code), r.error) for r in got.collect()}
    assert found == {i: ([e for _, e in w], sum(d for d, _ in w)) for i, w in want.items()}


def test_decoded_vectors_have_the_stated_error(vectors):
    usable = vector_codes.usable_vectors(vectors[0])
    books = vector_codes.fit_codebooks(usable, parts=2, entries=16)
    for r in vector_codes.decode_vectors(vector_codes.encode_vectors(usable, books), books).collect():
        steps = np.floor(np.array(r.embedding) * 4096)
        assert ((steps - np.array(r.decoded) * 4096) ** 2).sum() == r.error


def test_trie_walk_over_several_bundles(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    parts, copies, which = vector_codes.distinct_parts(rng.integers(-3, 4, (500, 3)))
    entries = rng.integers(-3, 4, (6, 3))
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, distance = vector_codes.nearest_entries(parts, entries)
    assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
    assert copies.sum() == len(which) == 500 and sorted(map(tuple, parts.tolist())) == list(map(tuple, parts.tolist()))


def test_huge_components_do_not_overflow(spark):
    df = spark.createDataFrame([(i, [3e38 * (-1) ** i] * 8) for i in range(4)], "vec_id long, embedding array<float>")
    books = vector_codes.fit_codebooks(df, parts=1, entries=2)
    assert {r.error for r in vector_codes.encode_vectors(df, books).collect()} == {0}


def test_no_usable_vectors(spark, vectors):
    for none in (vectors[0].where("false"), vectors[0].where("embedding is null")):
        usable = vector_codes.usable_vectors(none)
        assert vector_codes.encode_vectors(usable, vector_codes.fit_codebooks(usable)).count() == 0


def test_job_over_the_embeddings(spark, root):
    got = {r.vec_id: r for r in jobs.compress_vectors(spark, root).collect()}
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want, books = plain_codes([(i, v) for i, v, _ in rows], 8, 16, 6)
    totals = {}
    for i, _, label in rows:
        totals[label] = totals.get(label, 0) + sum(d for d, _ in want[i])
    for i, _, label in rows:
        assert got[i].code == "".join(f"{e:02x}" for _, e in want[i]) and got[i].label_error == totals[label]
        assert got[i].error == sum(d for d, _ in want[i])

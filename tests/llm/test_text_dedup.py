"""Deduplication operators against brute force, on small made-up texts with odd rows."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from lakeforge.llm import exact, passages, simhash, suffixes
from lakeforge.llm.batches import stored
from lakeforge.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, block string, removed int"


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, an edited copy, shared passages, null, empty and long texts."""
    base, passage = words(1, 300), words(2, 70)
    edited = base[:100] + ["changed"] + base[101:200] + ["too"] + base[201:]
    texts = [" ".join(base), " ".join(edited), " ".join(base), None, "", "", "short", "short", "ab" * 400,
             "x " + "ab" * 300, " ".join(words(3, 40) + passage + words(4, 40)),
             " ".join(words(5, 10) + passage), "é" * 60, "ü" + "é" * 60, " ".join(words(6, 9000)), "one two"]
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], SCHEMA)


def rows(df):
    return df.collect()


def test_exact_copies(docs):
    texts = {r.doc_id: r.text or "" for r in rows(docs)}
    for r in rows(exact.mark_copies(docs)):
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_drop_exact_copies_keeps_columns(docs):
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in rows(left)]
    assert sorted(texts) == sorted({r.text or "" for r in rows(docs)})


def test_exact_copies_with_null_and_repeated_ids(spark):
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (2, "b"), (2, "b"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.kept) for r in rows(exact.mark_copies(odd)))
    assert got == [(-1, False), (-1, True), (1, True), (2, True), (2, True)]
    assert exact.drop_copies(odd).count() == 3


def test_filter_lets_unique_rows_pass(spark):
    many = spark.range(5000).selectExpr("id as doc_id", "cast(id % 4900 as string) as text")
    digests = many.select("doc_id", exact.text_digest("text").alias("d"))
    maybe = exact.RepeatFilter(digests, "d").mark(digests, "d", "maybe").where("maybe").count()
    assert 200 <= maybe < 400


def test_simhash_matches_definition():
    text = "One two\tthree Four five"
    grams = ["one two three", "two three four", "three four five"]
    hashes = [simhash.xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash(text, 3) == want
    assert simhash.simhash(" \n", 3) == 0


def test_ball_hashing_finds_all_close_pairs(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(40)]
    # Pairs at every distance up to five, also with all differing bits next to each other.
    values += [v ^ sum(1 << b for b in rng.sample(range(64), d)) for v in values[:20] for d in (1, 2, 3, 4, 5)]
    values += [v ^ (7 << s) for v in values[:10] for s in (0, 18, 40, 61)]
    prints = np.unique(np.array(values, np.uint64)).view(np.int64)
    for distance in (2, 3):
        frame = spark.createDataFrame([(int(p),) for p in prints], "p long")
        links = [(r.a, r.b) for r in rows(simhash.close_fingerprints(frame, "p", distance))]
        assert all((a ^ b & (1 << 64) - 1) and bin((a ^ b) & (1 << 64) - 1).count("1") <= distance for a, b in links)
        close = {(int(a), int(b)) for a in prints for b in prints
                 if a < b and bin(int(a ^ b) & (1 << 64) - 1).count("1") <= distance}
        assert groups(prints, links) == groups(prints, close)


def groups(nodes, links):
    parent = {int(n): int(n) for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in parent}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 75), (200, 200), (7, None)]
    got = {r.node: r.component for r in rows(connected_components(spark.createDataFrame(links, "a long, b long")))}
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 75: 50, 100: 50}


def test_near_duplicates(docs):
    got = {r.doc_id: r.component_id for r in rows(simhash.near_duplicates(docs))}
    assert got[2] == 0 and got[4] == got[5] == got[3] == 3 and got[7] == 6 and got[10] == 10
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(got.values()))


def test_passages(docs):
    found = {(r.doc_id, r.source_id): r for r in rows(passages.repeated_passages(docs))}
    assert set(found) == {(1, 0), (2, 0), (11, 10)}
    shared = found[11, 10]
    assert (shared.start, shared.end, shared.source_start, shared.similarity) == (10, 80, 40, 1.0)
    assert (found[1, 0].start, found[1, 0].end) == (0, 300) and 0.99 < found[1, 0].similarity < 1


def test_copy_of_a_text_built_on_a_common_template(spark):
    """The template alone, shared with a still earlier text, must not hide the whole copy."""
    texts = []
    for case in range(20):
        template = [words(f"{case} {i}", 35) for i in range(7)]
        # Made-up texts: the parts of the template with 20 other words between them.
        other, original = (" ".join(" ".join(words(f"{case} {i} {name}", 20 if i else 0) + part) for i, part in enumerate(template))
                           for name in ("other", "original"))
        texts += [other, original, original]
    copied = np.zeros((len(texts), 365), bool)
    for r in rows(passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))):
        copied[r.doc_id, r.start:r.end] = True
    assert copied[2::3].mean(axis=1).min() > 0.9


def test_passages_with_many_edits(spark):
    """Made-up passages with a changed, added or missing word every few words."""
    rng, texts, spans = random.Random(9), [], []
    for length in (60, 300):
        for every in (6, 8, 11, 15):
            for _ in range(5):
                passage = words(rng.random(), length)
                edited = list(passage)
                for i in range(length - every // 2, 0, -every):
                    edited[i:i + 1] = rng.choice([["changed"], [edited[i], "added"], []])
                texts += [" ".join(words(rng.random(), 30) + p + words(rng.random(), 30)) for p in (passage, edited)]
                spans.append((30, 30 + len(edited)))
    found = {}
    for r in rows(passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))):
        assert r.source_id == r.doc_id - 1 and r.similarity >= 0.8
        found[r.doc_id] = r.start, r.end
    for i, (start, end) in enumerate(spans):
        got = found[2 * i + 1]
        assert abs(got[0] - start) <= 8 and abs(got[1] - end) <= 8


def test_passages_without_spaces(spark):
    """A made-up text in a script without spaces, copied whole and in part."""
    rng = random.Random(8)
    first, other = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400)) for _ in range(2))
    docs = spark.createDataFrame([(1, first), (2, first), (3, other[:200] + first[100:180] + other[200:])], "doc_id long, text string")
    got = {r.doc_id: (r.start, r.end, r.source_id) for r in rows(passages.repeated_passages(docs))}
    assert got == {2: (0, 400, 1), 3: (200, 280, 1)}
    assert {r.text for r in rows(passages.drop_repeated_passages(docs))} == {first, "", other}


def test_passage_that_very_many_documents_hold(spark, monkeypatch):
    """Most holders of a common passage are linked within their batch; none of them is lost."""
    monkeypatch.setattr(passages, "HOLDERS", 2)
    common = " ".join(words("common", 60))
    docs = spark.createDataFrame([(i, " ".join(f"own{i}x{j}" for j in range(20)) + " " + common) for i in range(200)], "doc_id long, text string")
    got = rows(passages.repeated_passages(docs.coalesce(2)))
    assert {r.doc_id for r in got} == set(range(1, 200))
    # Two words in 65,536 pairs have the same code, so a passage may begin a word early.
    assert all(r.start in (19, 20) and r.end == 80 and r.source_id < r.doc_id for r in got)


def test_drop_passages_leaves_other_texts_alone(docs):
    before = {r.doc_id: r.text for r in rows(docs)}
    left = passages.drop_repeated_passages(docs)
    assert left.columns == docs.columns
    after = {r.doc_id: r.text for r in rows(left)}
    assert after.pop(1) == "" and after.pop(2) == "" and after.pop(11).split() == words(5, 10)
    assert after == {i: before[i] for i in after}


def test_chain_takes_links_in_order():
    at, source_at = np.array([0, 10, 20, 30, 40]), np.array([100, 110, 5, 130, 140])
    assert passages.chain(at, source_at)[0] == [0, 1, 3, 4]


def test_stored_tables_leave_no_shuffles(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return {f for f in files.split() if "/shuffle_" in f}

    before = shuffles()
    assert stored(spark.range(1000).repartition(4), "numbers").count() == 1000
    time.sleep(1)  # files go in the background
    assert not {f for f in shuffles() - before if os.path.getsize(f) > 1000}


def test_repeated_strings(docs):
    first = {}
    for r in sorted(rows(suffixes.drop_repeated_strings(docs)), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first.setdefault(text[p:p + 50], r.doc_id) != r.doc_id:
                gone[p:p + 50] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s.end - s.start for s in r.removed) == gone.sum()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact.mark_copies(none), exact.drop_copies(none), simhash.near_duplicates(none),
                   simhash.drop_near_duplicates(none), passages.repeated_passages(none),
                   passages.drop_repeated_passages(none), suffixes.drop_repeated_strings(none)):
        assert result.count() == 0

"""The toxicity network on held-out documents, on made-up texts and on odd rows."""

import os
import random
import zlib

import numpy as np
import pytest

from lakeforge.llm import jobs, toxicity

CLEAN, RUDE = "river house garden letter morning market window teacher paper bridge".split(), "glorbing snatter".split()


@pytest.fixture(scope="module")
def made(spark):
    """Made-up texts; the toxic ones hold one invented rude word, with changing endings."""
    rng, rows = random.Random(2), []
    for i in range(400):
        text = rng.choices(CLEAN, k=rng.randint(5, 60))
        if i % 2:
            text.insert(rng.randint(0, len(text)), rng.choice(RUDE) + rng.choice(["", "s", "ed", "ish"]))
        rows.append((i, " ".join(text), i % 2, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


@pytest.fixture(scope="module")
def model(made):
    known = made.where("doc_id < 300")
    return toxicity.fit_toxicity(known, known)


def test_made_up_texts(made, model):
    got = toxicity.score_toxicity(made.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == r.toxic for r in got]) > 0.97


def test_other_endings_and_odd_rows(spark, made, model):
    texts = ["the snatterous bridge", "garden " * 300 + "glorbing", None, "", "!?", "house"]
    got = toxicity.score_toxicity(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"), model)
    assert [r.score >= toxicity.THRESHOLD for r in got.orderBy("doc_id").collect()] == [True, True, False, False, False, False]


def test_long_texts_in_spans_score_alike(model, monkeypatch):
    text = "river house " * 50 + "glorbing letter " + "market " * 70
    whole = model.logits([text])
    monkeypatch.setattr(toxicity, "LONG_TEXT", 10)
    monkeypatch.setattr(toxicity, "SPAN", 7)
    assert np.allclose(model.logits([text]), whole, atol=1e-4)


def test_groups_learn_together(made, monkeypatch):
    """Groups of texts, trained apart and averaged, and texts read in spans give as good a model."""
    monkeypatch.setattr(toxicity, "GROUP_TEXTS", 100)
    monkeypatch.setattr(toxicity, "SPAN", 1000)
    monkeypatch.setattr(toxicity, "STEPS", 120)
    known = made.where("doc_id < 300")
    got = toxicity.score_toxicity(made.where("doc_id >= 300"), toxicity.fit_toxicity(known, known)).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == r.toxic for r in got]) > 0.97


def test_every_labelled_text_teaches(spark, made, monkeypatch):
    """An invented rude word that only stands in very long texts is learnt as well."""
    monkeypatch.setattr(toxicity, "STEPS", 200)
    rng = random.Random(4)
    long = [(1000 + i, " ".join(rng.choices(CLEAN, k=8000) + ["quabbling"] * (i % 2)), i % 2, "x") for i in range(40)]
    known = made.where("doc_id < 100").union(spark.createDataFrame(long, made.schema))
    model = toxicity.fit_toxicity(known, known)
    assert (model.score(["the quabbling bridge", "the paper bridge"]) >= toxicity.THRESHOLD).tolist() == [True, False]


def test_texts_without_label_stay_out_of_the_shuffle(spark, made, tmp_path, monkeypatch):
    made.write.parquet(str(tmp_path / "made"))
    docs, plans, stored = spark.read.parquet(str(tmp_path / "made")), [], toxicity.stored

    def look(df, name, settings=None):
        before = {k: spark.conf.get(k) for k in settings or {}}
        for k, v in (settings or {}).items():
            spark.conf.set(k, v)
        plans.append(df.select("*")._jdf.queryExecution().optimizedPlan().toString())
        for k, v in before.items():
            spark.conf.set(k, v)
        return stored(df, name, settings)

    monkeypatch.setattr(toxicity, "stored", look)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many labels
    try:
        toxicity.fit_toxicity(docs, docs.where("doc_id < 100"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "might_contain" in plans[0]


def test_embedding_rows_of_words():
    def cell(letters):
        return 1 + zlib.crc32(letters.encode()) % (toxicity.CELLS - 1)

    rows = [[cell("gärtner$"), cell("gär"), cell("gärt"), cell("gärtn"), cell("gärtne")], [cell("am$"), 0, 0, 0, 0], [0] * 5]
    assert toxicity.word_cells(["gärtner", "am", ""]).tolist() == rows
    got = [np.frombuffer(c, np.uint16).reshape(-1, 5).tolist() for c in toxicity.text_cells(["Am Gärtner", "", "gärtner!"])]
    blanks = [rows[2]] * 2
    assert got == [[rows[1], rows[0], *blanks], blanks, [rows[0], *blanks]]


def test_spans_find_the_strongest_words(monkeypatch):
    rng, net = np.random.default_rng(1), toxicity.Network.fresh()
    texts = [np.concatenate([rng.integers(1, toxicity.CELLS, (n, 5)), np.zeros((2, 5), int)]) for n in (3, 40, 25)]
    whole = toxicity.strongest(net, texts)
    monkeypatch.setattr(toxicity, "SPAN", 8)
    spans = toxicity.strongest(net, texts)
    # The words that stand alone are the same; wider filters may also see a span's edge.
    assert np.allclose(whole[0][:, :toxicity.FILTERS], spans[0][:, :toxicity.FILTERS], atol=1e-5)
    assert (whole[1][0] == spans[1][0]).all() and [u.shape for u in whole[1]] == [u.shape for u in spans[1]]


def test_no_labels(spark, made):
    for labels in (made.where("false"), made.where("toxic = 0")):
        scores = toxicity.score_toxicity(made.limit(5), toxicity.fit_toxicity(made, labels)).collect()
        assert [r.score for r in scores] == [0.0] * 5


def test_cut_lies_between_the_labels():
    logits, toxic = np.array([-3.0, -2, -1, 3, 4, 5]), np.array([0, 0, 0, 1, 1, 1])
    assert toxicity.best_cut(logits, toxic) == 1.0
    assert toxicity.best_cut(logits[:1], toxic[:1]) == 0.0
    assert toxicity.best_cut(np.array([0.0, 1, 2]), np.array([0, 1, 0]), np.array([9, 9, 1])) == 0.5


def test_held_out_documents(spark, root):
    larger = os.path.join(os.path.dirname(root), "sf0.1")
    labels = spark.read.parquet(os.path.join(larger, "labels.parquet"))
    rows = jobs.score_toxic_documents(spark, larger).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    found, toxic = np.array([r.predicted for r in rows]), np.array([r.toxic for r in rows])
    assert found[toxic == 1].mean() > 0.85 and found[toxic == 0].mean() < 0.05

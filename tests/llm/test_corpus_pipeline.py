"""The whole pipeline on made-up documents, stage by stage."""

import random

import pytest

import corpus_pipeline
from lakeforge.llm import bpe


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage leaves, by name."""
    root, passage = str(tmp_path_factory.mktemp("corpus")), prose("shared", 70)
    edited = prose("near", 400).split()
    edited[200] = "changed"
    texts = {i: prose(i, 150) for i in range(40)}
    texts |= {i: "%%% ### " * 60 + str(i) for i in range(100, 140)}  # junk
    texts |= {40: texts[7], 41: texts[7], 50: prose("near", 400), 51: " ".join(edited),
              60: prose("x", 60) + " " + passage, 61: prose("y", 60) + " " + passage}
    rows = [(i, t, "x", 0.5, 1) for i, t in texts.items()]
    # Extra columns with names that the stages use themselves, and a repeated row.
    spark.createDataFrame(rows + rows[:1], "doc_id long, text string, digest string, quality_score double, passages int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in texts], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, root).cache()
        assert name == "packing" or docs.columns == columns
        left[name] = docs
    return texts, passage, left


def test_each_stage_takes_effect(stages):
    texts, passage, left = stages
    ids = {name: sorted(r.doc_id for r in df.collect()) for name, df in left.items() if name != "packing"}
    good = sorted(i for i in texts if i < 100)
    assert sorted(set(ids["quality classifier"])) == good
    assert ids["exact dedup"] == [i for i in good if i not in (7, 40)]
    assert len(set(ids["near dedup"]) & {50, 51}) == 1 and len(ids["near dedup"]) == len(ids["exact dedup"]) - 1
    assert ids["substring dedup"] == ids["near dedup"]
    after = {r.doc_id: r.text for r in left["substring dedup"].collect()}
    assert after[60] == texts[60] and after[61].split() == texts[61].replace(passage, "").split()


def test_packed_ids_are_those_of_the_texts(spark, stages):
    _, _, left = stages
    pieces = left["packing"].groupBy("doc_id").sum("length").collect()
    tokens = left["substring dedup"].select("doc_id", bpe.encode_column("text").alias("ids")).collect()
    assert {r[0]: r[1] for r in pieces} == {r.doc_id: len(r.ids) + 1 for r in tokens}


def test_empty_and_null_texts(spark, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([(1, None), (2, ""), (3, None)], schema).write.parquet(f"{tmp_path}/odd/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name, pieces in (("odd", 1), ("none", 0)):
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() == pieces

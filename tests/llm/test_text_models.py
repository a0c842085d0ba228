"""Tokens, packing, licenses, fingerprints and the trained models."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm import bpe, fingerprints, jobs, language, licenses, packing, quality

ODD = ["Hello,  World's 12 it's aÉ́é\n<|endoftext|> x<|startoftext|>", "", "  ", None, "a\u0000b 日本語 ΑΣ Σ İI ſt",
       "<|ENDOFTEXT|> <| a b\u0085c\x1cd", "a" * 5001, "abab" * 30 + " aaaa!!!!!!", "don't 'S 'LL KK"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(ODD)) + [(None, "no id")], "doc_id long, text string")


def test_bpe_equals_library(texts):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    got = texts.select("text", bpe.encode_column("text").alias("ids")).withColumn("back", bpe.decode_column("ids"))
    for r in got.collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.back == library.decode(want, skip_special_tokens=False)


def test_packing_holds_every_id_once(texts):
    many = texts.unionByName(texts.selectExpr("doc_id + 100 as doc_id", "repeat(text, 40) as text"))
    library = Tokenizer.from_file(bpe.default_tokenizer())
    ids = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in many.collect() if r.doc_id is not None}
    pieces = packing.pack(many, capacity=1024).collect()
    sequences = {}
    for doc, want in ids.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == len(want) == own[0].doc_tokens
        for p in own:
            raw = b"".join(i.to_bytes(4, "little") for i in want[p.start:p.start + p.length])
            assert p.ids_crc32 == zlib.crc32(raw)
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert 1024 - packing.LEAST_CUT < total <= 1024 or total & (total - 1) == 0


def test_licenses(spark):
    # Made-up notices.
    rows = [("Released under the MIT-License; under the mit license", 9, 2, 1, 5, "mit", "mit"),
            ("Apache License, Version 2.0. GNU General Public License, version 3", 11, 1, 0, 0, "apache-2", "apache-2,gpl-3"),
            ("cc-by-nc é 4.0 / license", 7, 1, 0, 0, "cc-by-nc", "cc-by-nc"), ("under the mit", 3, 0, None, None, "", ""),
            ("", 0, 0, None, None, "", ""), (None, 0, 0, None, None, "", "")]
    docs = spark.createDataFrame([(r[0], "x") for r in rows], "text string, scan string")
    got = licenses.scan_licenses(docs)
    found = {r.text: r for r in got.collect()}
    for text, n, base, first, last, base_labels, labels in rows:
        r = found[text]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (n, base, first, last, base_labels, labels)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)


def test_license_texts_with_other_names_and_line_breaks(spark):
    made, rng = [], random.Random(6)
    for i, t in enumerate(licenses.TEMPLATES):
        apache = "the Apache License applies. " if t.label == "apache-2" else ""
        text = "Copyright 2020 Made Up Person\n" + apache + t.text.replace("the following", "each of the following", 1)
        lines = "".join(w + rng.choice([" ", "\n * ", "  "]) for w in text.split())
        made.append((f"{'some other words ' * 50}{lines}\nand more", t.label))
        made.append((" ".join(rng.sample(text.split(), len(text.split()))), None))  # the same words in disorder
        made.append((" ".join(text.split()[:8]), None))
    got = licenses.scan_licenses(spark.createDataFrame(made, "text string, label string")).collect()
    for r in got:
        assert (r.label is None and r.score == 0) or (r.label in r.labels.split(",") and 0.5 < r.score <= 1), r


def test_fingerprints_by_hand(spark):
    text = " ".join(str(i * i % 97) for i in range(120))
    docs = spark.createDataFrame([(text,), (None,), ("a b",)], "text string")
    hashes = F.transform(F.split("text", " "), lambda w: F.xxhash64(w))
    grams = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - 5, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(5)]))
    one = docs.limit(1).select(fingerprints.fingerprint("text", 5, 16).alias("f"), grams.alias("g")).first()
    g = [v & 0x7FFFFFFF for v in one.g]
    want = []
    for i in range(len(g) - 15):
        at = max(range(i, i + 16), key=lambda j: (-g[j], j))
        if (g[at], at) not in want:
            want.append((g[at], at))
    assert [(f["hash"], f["at"]) for f in one.f] == want
    sizes = [len(r.f) for r in docs.select(fingerprints.fingerprint("text").alias("f")).collect()]
    assert sizes[1:] == [0, 1]


def test_short_and_unspaced_texts_keep_their_likeness(spark):
    """Made-up texts of which the last third is replaced."""
    pairs = [("the quick brown fox jumps over the lazy ", "dog by noon", "cat at dawn"),
             ("今天上午市议会讨论了新的公交线路和票价", "结果明天公布。", "会议没有结论。"),
             ("วันนี้อากาศดีมากเราไปเดินเล่น", "ที่สวน", "ริมทะเล")]
    docs = spark.createDataFrame([(start + a, start + b) for start, a, b in pairs], "a string, b string")
    got = docs.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("x"))
    assert all(0.2 < r.x < 1 for r in got.collect())


def test_models_on_held_out_documents(spark, root):
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    found = jobs.identify_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = jobs.score_documents(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()


def test_family_of_three_languages(spark):
    """Made-up texts of three related languages, and one of another family, that share most words."""
    rng = random.Random(5)
    common = "casa mare sole porta libro tempo notte".split()
    own = {"es": "llueve siempre hacia".split(), "pt": "chuva sempre não".split(), "it": "piove della che".split(), "de": "über straße nicht".split()}
    rows = []
    for i in range(600):
        lang = list(own)[i % 4]
        rows.append((i, " ".join(rng.choices(common, k=12) + rng.choices(own[lang], k=5)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id < 400"))
    assert model.languages["romance"] == ["es", "it", "pt"] and model.weights["romance"].shape[1] == 3
    got = language.predict_language(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)


def test_votes_decide_before_margins():
    # The first language wins both of its comparisons narrowly, the third wins one by far.
    winner, _ = language.vote(np.array([[0.1, 0.1, -5.0]]), 3)
    assert winner.tolist() == [0]


def test_quality_tells_unspaced_texts_apart(spark):
    """Made-up Chinese texts and advertisements with the same punctuation and lengths."""
    plain = ["市议会讨论公交", "学校今天开学了", "河水上涨两厘米", "研究人员测量温", "图书馆延长开放", "农民开始收小麦"]
    adverts = ["限时优惠快抢购", "点击链接领红包", "全场最低价包邮", "加微信免费赠送", "立即下单打五折", "名额有限先到得"]
    rng = random.Random(4)
    made = [(i, "，".join(rng.choices((adverts, plain)[i % 2], k=8)) + "。", i % 2) for i in range(80)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    voter = quality.fit_voter(docs.where("doc_id < 60"), docs.where("doc_id < 60"))
    for r in quality.score_quality(docs.where("doc_id >= 60"), voter).collect():
        assert abs(r.score - r.quality) < 0.1


def test_models_without_examples(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    model = language.fit_language(none)
    assert {r.lang_pred for r in language.predict_language(texts, model).collect()} == {"und"}
    voter = quality.fit_voter(none, none)
    assert {r.score for r in quality.score_quality(texts, voter).collect()} == {0.5}
    assert packing.pack(none).count() == 0 and licenses.scan_licenses(none).count() == 0

"""Fill-in-the-middle examples against a plain version, and back to the text."""

import hashlib
import re

import pytest

from lakeforge.llm import fill_middle


def plain_version(doc_id, text, percent=100, suffix_first=50, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or any(m in text for m in fill_middle.MARKERS) or h[2] % 100 >= percent:
        return len(lines), "plain", text, None, None
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(lines), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n\n日本語\r\nx y\u0085z\n", "has <M> in it\nx", "<P", "P>\n<", "<\n<\n<\n<\n",
             "long " * 5000 + "\nend", *("\n".join(f"{i} {j}" for j in range(i)) for i in range(40))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a\nb\nc\nd", "x", 1), (5, "a\nb", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, made string, digest int")


@pytest.mark.parametrize("settings", [{}, {"percent": 40, "suffix_first_percent": 0, "seed": 3}])
def test_equals_plain_version(docs, settings, monkeypatch):
    got = fill_middle.fill_in_middle(docs, **settings).withColumn("back", fill_middle.restore_text("output", "form"))
    assert got.columns[:4] == docs.columns
    rows = got.collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain_version(r.doc_id, r.text, settings.get("percent", 100), settings.get("suffix_first_percent", 50), settings.get("seed", 7))
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == want
        assert r.back == (r.text or "")


def test_runs_are_bounded(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(fill_middle, "RUN_BYTES", 10)
    texts = pa.array(["a" * 4, "b" * 4, "c" * 4, "d" * 50, "", "e"])
    assert list(fill_middle.runs(texts)) == [(0, 2), (2, 3), (3, 4), (4, 6)]


def test_empty_table(docs):
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0

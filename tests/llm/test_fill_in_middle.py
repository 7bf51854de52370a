"""Fill-in-the-middle texts against a direct construction, and the way back."""

from __future__ import annotations

import hashlib
import re

import pytest

from creditlens.llm import fill_in_middle as fim
from tests.llm.rows import ODD, documents, prose


def direct(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def texts():
    long = "\n".join(prose(1, 3, 9000) * 2 + ["é🙂" * 9000])
    return ODD + prose(60, 4) + ["a\n\nb\n", "\n", "x <M> y\nz", "<P", "<S\n>\n<\nP>", long, "line\n" * 5000]


def test_texts_and_digests(spark, texts):
    pieces = fim.training_pieces(documents(spark, texts))
    joined = {r.id: r for r in fim.training_texts(pieces).collect()}
    hashed = {r.id: r for r in fim.digests(pieces).collect()}
    assert len(joined) == len(hashed) == len(texts)
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = direct(i, text)
        for row in (joined[i], hashed[i]):
            assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle), text
        assert joined[i].text == output
        assert hashed[i].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert hashed[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_shares_of_forms(spark, texts):
    rows = fim.training_texts(fim.training_pieces(documents(spark, texts), rate=60, suffix_first=0)).collect()
    assert {r.id: r.text for r in rows} == {i: direct(i, t, 60, 0)[4] for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm"}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\nd\n"), (None, "e\nf"), (None, "g"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = fim.training_pieces(docs)
    want = sorted(direct(*r)[4] for r in rows)
    assert sorted(r.text for r in fim.training_texts(pieces).collect()) == want
    assert sorted(r.restored_sha256 for r in fim.digests(pieces).collect()) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    assert fim.digests(fim.training_pieces(docs.limit(0))).count() == 0


def test_one_shuffle(spark, texts):
    plan = fim.digests(fim.training_pieces(documents(spark, texts).coalesce(1)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_report(spark, scratch, texts):
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    report = fim.fill_in_middle_report(spark, scratch)
    assert report.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert report.count() == len(texts)

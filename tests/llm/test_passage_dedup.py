"""Removal of repeated passages against a direct search."""

from __future__ import annotations

import random

import pytest

from creditlens.llm import passage_dedup
from tests.llm.rows import ODD, documents, prose


def brute(texts, length):
    seen, out = set(), []
    for text in texts:
        letters = (text or "").encode()
        gone = bytearray(len(letters))
        for s in range(len(letters) - length + 1):
            window = letters[s : s + length]
            if window in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(window)
        out.append(bytes(x for x, g in zip(letters, gone) if not g))
    return out


@pytest.mark.parametrize("length", [100, 50])
def test_repeats_go(spark, length):
    draw, texts = random.Random(5), prose(120, 12, 80)
    passage = texts[3] * 2
    texts += [t[: draw.randrange(1, 400)] + passage[draw.randrange(200) :][: draw.randint(60, 300)] + t[50:] for t in prose(60, 13)]
    texts += ODD + ["é" * 300, "ab" * 400, "🙂 " * 60, "x" * 99, "x" * 100, texts[5], texts[5] + "!"]
    got = {r.id: r for r in passage_dedup.without_repeats(documents(spark, texts), length=length).collect()}
    for i, want in enumerate(brute(texts, length)):
        letters = (texts[i] or "").encode()
        assert (bytes(got[i].kept) if i in got else letters) == want, i
        if i in got:
            assert sum(s.end - s.start for s in got[i].spans) == len(letters) - len(want) > 0
            assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))


def test_no_rows(spark):
    assert passage_dedup.without_repeats(documents(spark, ["x"]).limit(0)).count() == 0


def test_long_texts_are_parsed_in_pieces(monkeypatch):
    text = prose(1, 3, 900)[0].encode()
    whole = passage_dedup.phrases(text, 100)
    monkeypatch.setattr(passage_dedup, "_PIECE", 500)
    pieces = passage_dedup.phrases(text, 100)
    assert sum(whole[1]) == sum(pieces[1]) == len(text) - 99 and set(whole[2]) == set(pieces[2])


def test_rows_given_twice_or_without_id(spark):
    texts = prose(6, 21, 60)
    once = documents(spark, [*texts, texts[0]])
    lost = once.filter("doc_id is null").union(once.limit(1).selectExpr("cast(null as long)", *once.columns[1:]))
    got = passage_dedup.without_repeats(once.union(once).union(lost)).orderBy("id").collect()
    assert got == passage_dedup.without_repeats(once).orderBy("id").collect() and got[-1].kept == b""

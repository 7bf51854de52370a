"""Groups of near duplicates against all pairs compared."""

from __future__ import annotations

import random
import re

import pytest

from creditlens.llm import near_dedup
from creditlens.llm.components import components
from tests.llm.rows import ODD, documents, prose


def sets_of(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute(texts, size):
    sets, low = [sets_of(t, size) for t in texts], list(range(len(texts)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((root(i), root(j)))
                low[b] = a
    return [(len(x), root(i)) for i, x in enumerate(sets)]


@pytest.mark.parametrize("size, crowd", [(2, 1_000_000), (5, 20)])
def test_near_duplicates(spark, size, crowd):
    base, draw = prose(1, 9, 120)[0].split(" "), random.Random(6)
    copies = []
    for _ in range(80):  # one large group, each with a few words of its own
        words = list(base)
        for _ in range(draw.randint(1, 4)):
            words[draw.randrange(len(words))] = f"own{draw.random()}"
        copies.append(" ".join(words))
    texts = ODD + prose(200, 5, 90) + copies + ODD + ["The Cat", "the cat", "THE CAT É", "the cat é"]
    rows = {r.id: r for r in near_dedup.near_duplicates(documents(spark, texts), size=size, crowd=crowd).collect()}
    want = brute(texts, size)
    assert {i: (rows[i].n_shingles, rows[i].component) for i in rows} == dict(enumerate(want))
    assert all(r.kept == (r.component == r.id) for r in rows.values())


def test_copies_that_resemble_only_their_original(spark):
    draw = random.Random(4)
    original = [f"w{k}" for k in range(300)]
    texts = [" ".join(original)]
    for _ in range(3000):  # 0.85 like the original, 0.73 like each other
        words = list(original)
        for k in draw.sample(range(300), 24):
            words[k] = f"own{draw.random()}"
        texts.append(" ".join(words))
    draw.shuffle(texts)
    found = near_dedup.near_duplicates(documents(spark, texts), size=1)
    assert found.filter("kept").count() == 1


def test_largest_component_needs_no_window_over_a_region(spark):
    inside = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (2, 5)], "region long, id long")
    known = spark.createDataFrame([(1, 1), (2, 1), (4, 4), (5, 4)], "id long, component long")
    found = near_dedup._members(inside, known)
    assert {(r.region, r.id) for r in found.filter("apart").collect()} == {(1, 3), (2, 3)}
    assert "Window" not in found._jdf.queryExecution().toString()


def test_no_rows(spark):
    assert near_dedup.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100, 200: 200, 201: 200}

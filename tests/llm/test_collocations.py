"""Collocations against counts of all phrases of the whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from creditlens.llm import collocations as co
from tests.llm.rows import ODD, prose


def direct(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in kept.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        for p, a in kept.items():
            if p in longer and 100 * longer[p] >= covered * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def corpus():
    draw = random.Random(2)
    common = "the of an in to it on by up at new york city state san jose".split()
    texts = ODD + prose(60, 3)
    for _ in range(300):
        words = [draw.choice(common) + draw.choice(["", "", "", "", ",", "!\n", "\t"]) for _ in range(draw.randint(1, 60))]
        texts.append(" ".join(words).replace("new", "New York" if draw.random() < 0.5 else "new"))
    texts += [texts[-1]] * 30 + ["z " * 500, "Ünï cöde Ünï cöde " * 9, "İI iİ " * 12]
    return [(draw.choice(["en", "fr", "und", None]), t) for t in texts]


def test_equals_direct_count(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, a int, score int").repartition(5)
    for longest, least, covered, top in ((3, 10, 50, 2000), (4, 2, 80, 25), (2, 3, 50, 7)):
        got = sorted(map(tuple, co.collocations(docs, longest=longest, least=least, covered=covered, top=top).collect()))
        assert got == direct(rows, longest, least, covered, top)
    assert co.collocations(docs.limit(0)).count() == 0


def test_each_phrase_begins_in_one_chunk():
    for _, text in corpus():
        whole, found = Counter(), Counter()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            whole.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        if parts := co.chunks(text or "", 3):
            words = co.Words(parts)
            found.update(x.decode() for n in (1, 2, 3) for x in words.phrases(words.places(n, None), n))
        assert found == whole, text


def test_large_frequencies_are_exact(spark, monkeypatch):
    a, left, right = 10**12 + 7, 3 * 10**12 + 1, 10**14 + 3
    counts = spark.createDataFrame([("en", "new york", a), ("en", "new", left), ("en", "york", right), ("en", "", 10**15)], "lang string, phrase string, a long")
    monkeypatch.setattr(co, "phrase_counts", lambda *_: counts)
    row = co.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 1_000_000 * a * a // (left * right) and (row.l, row.r) == (left, right)


def test_report(spark, scratch):
    spark.createDataFrame(corpus(), "lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, co.collocation_report(spark, scratch).collect()))
    assert got == direct(corpus(), 3, 10, 50, 2000)

"""Language identification on texts in made-up languages, none of which was learned from."""

from __future__ import annotations

import random
import zlib

from creditlens.llm import language
from tests.llm.rows import ODD

# Syllables of three made-up languages.
SYLLABLES = {"aa": "ka lo mi ren tos vu", "bb": "schu bre ost ein gla pfe", "cc": "ção ñi ües œu zha ylk"}


def texts(count, seed):
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        lang = draw.choice(list(SYLLABLES))
        parts = SYLLABLES[lang].split()
        words = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(draw.choice([4, 40, 400]))]
        out.append((lang, " ".join(words).capitalize() + draw.choice([".", " 12 %", "\n"])))
    return out


def test_held_out_accuracy(spark, scratch):
    rows = [(i, lang if i % 9 else None, text, "x", lang) for i, (lang, text) in enumerate(texts(600, 1))]
    odd = [(1000 + i, None, t, None, None) for i, t in enumerate([*ODD, "12 345 !", "²½", "aa " * 200_000])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, language string, truth string").repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in language.language_report(spark, scratch).collect()}
    assert len(found) == len(rows) + len(odd)
    held_out = [r for r in rows if found[r[0]].held_out]
    assert all(found[r[0]].held_out == (zlib.crc32(str(r[0]).encode()) % 4 == 2) for r in rows + odd)
    assert sum(found[r[0]].lang_pred == r[4] for r in held_out) >= 0.99 * len(held_out) > 100
    assert all(0 <= r.score <= 1 for r in found.values())
    for i, _, text, *_ in odd:
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text


def test_labels_of_a_text_do_not_matter(spark):
    rows = [(i, lang, text) for i, (lang, text) in enumerate(texts(90, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    learned = language.learn_languages(docs.union(docs))
    assert learned.keys() == SYLLABLES.keys() and all(len(d) <= 32_768 for d in learned.values())
    moved = docs.selectExpr("-doc_id as doc_id", "'zz' as lang", "text")
    one, two = (language.identify_language(d, learned).selectExpr("text", "language.*").collect() for d in (docs, moved))
    assert sorted(map(str, one)) == sorted(map(str, two))


def test_close_calls_are_rejected(spark):
    half = " ".join(t for lang, t in texts(12, 5) if lang == "aa")[:300]
    other = " ".join(t for lang, t in texts(12, 5) if lang == "bb")[:300]
    docs = spark.createDataFrame([(1, "aa", half), (2, "bb", other), (3, None, half)], "doc_id long, lang string, text string")
    learned = language.learn_languages(docs)
    clear, strict = (language.identify_language(docs, learned, margin=m).filter("doc_id = 3").first().language for m in (0.01, 50.0))
    assert clear.lang == clear.closest == strict.closest == "aa" and strict.lang is None


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, None, "a b"), (2, None, None)], "doc_id long, lang string, text string")
    rows = language.identify_language(docs, language.learn_languages(docs)).collect()
    assert [(r.language.closest, r.language.score) for r in rows] == [(None, 0.0)] * 2
    assert language.identify_language(docs.limit(0), {}).count() == 0

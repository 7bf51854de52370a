"""Operators that read texts in Python workers."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from creditlens.llm import bpe, quality, toxicity
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_ledger_and_policies(spark):
    passage = " ".join(prose(1, 5)[0].split()[:12])
    texts = ODD + prose(40) + [f"{passage} {k} {passage}" for k in range(5)] + ["# $ " * 30, "same line\n" * 30, "w " * 19, "w " * 20]
    ledger = quality.quality_ledger(documents(spark, texts))
    rows = {r.id: r for r in quality.apply_policy(ledger, "v2").collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(repeated),
                sum(a == b for a, b in zip(words, words[1:])))
        assert tuple(rows[i][m] for m in quality.MEASURES) == want, text
        assert bool(rows[i].failed & 1) == (len(words) < 20) and bool(rows[i].failed & 2) == (100 * len(repeated) > 30 * len(words))
        assert rows[i].kept == (rows[i].failed & quality.policy_mask("v2") == 0)
    effects = {r.rule: r for r in quality.ablation(ledger, "v2").collect()}
    mask = quality.policy_mask("v2")
    assert effects["few_words"].only_this == sum(r.failed & mask == 1 for r in rows.values())
    assert effects["symbols"].failed == sum(bool(r.failed & 4) for r in rows.values())


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_library(spark, vocabulary):
    draw = random.Random(3)
    texts = ODD + prose(50) + ["".join(draw.choices("aab!'sthe AÉéñ.<|>🙂 1", k=draw.randint(1, 60))) for _ in range(3000)]
    texts += ["a" * n for n in range(60)] + ["<|endoftext|> x<|startoftext|>'s", "ΑΣ Σ", "lower newest " * 3000]
    rows = {r.id: r for r in bpe.bpe_round_trip(documents(spark, texts), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids, skip_special_tokens=False), text
    assert bpe.bpe_round_trip(documents(spark, ["x"]).limit(0), vocabulary).count() == 0


def test_bpe_of_every_character(vocabulary):
    encoder, library = bpe.WordBPE(open(vocabulary, encoding="utf-8").read()), Tokenizer.from_file(vocabulary)
    letters = [f"a{chr(c)}b" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    wrong = [x for x in letters if encoder.encode(x).tolist() != library.encode(x, add_special_tokens=False).ids]
    assert not wrong


# The insults are made-up words, so that the test shows learning and not a list.
def test_lexicon_learns_stems_disguises_and_exceptions(spark):
    draw, clean = random.Random(4), prose(600, 8)
    texts, toxic = [], []
    for k, text in enumerate(clean):
        words = text.split()
        bad = k % 4 == 0
        for _ in range(draw.randint(1, 3) if bad else 0):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["zorglik", "Zorgle", "vlissom", "zorglack!"]))
        if not bad and k % 5 == 0:
            words.append("zorglift")
        texts.append(" ".join(words))
        toxic.append(int(bad))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] + [(401, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    extra = ["z0rg1ik", "ｚｏｒｇｌｅ", "vlіssоm", "a harmless zorglift", None, ""]
    rows = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts + extra), lexicon).collect()}
    right = sum((rows[i] >= 0.5) == toxic[i] for i in range(400, 600))
    assert right >= 196
    assert [rows[600 + k] >= 0.5 for k in range(6)] == [True, True, True, False, False, False]


def test_scores_without_labels(spark):
    docs = documents(spark, ["a b"])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, none)).first().score < 0.5

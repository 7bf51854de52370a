"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, kept boolean, shard int"
ODD = [None, "", " ", "\n\n", "a", "é", "x" * 5000, "tab\tand\x0bfeed\x0c\r\nend", " ", "the the the", "Σ İ ǅ 中文 🙂", "a b", "b a"]


def documents(spark, texts, sources=None):
    """A table of ``texts`` with ids from 0 and two columns whose names the operators' results also use."""
    sources = sources or [["src0", "src1", None][i % 3] for i in range(len(texts))]
    rows = [(i, t, None, s, None, 7) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def prose(count: int, seed: int = 1, words: int = 60) -> list[str]:
    """Random texts over a small vocabulary, some of them copies and some slightly changed."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 8))) for _ in range(400)]
    texts: list[str] = []
    for _ in range(count):
        kind = draw.random()
        if texts and kind < 0.15:
            texts.append(draw.choice(texts))
        elif texts and kind < 0.4:
            parts = draw.choice(texts).split(" ")
            for _ in range(draw.randint(1, 6)):
                parts[draw.randrange(len(parts))] = draw.choice(vocabulary)
            texts.append(" ".join(parts))
        else:
            size = max(1, int(draw.gauss(words, words / 2)))
            texts.append(" ".join(draw.choice(vocabulary) + draw.choice(["", "", "", ".", "\n"]) for _ in range(size)))
    return texts

"""Toxicity by a weighted lexicon, matched after disguises such as look-alike letters and digits are folded away."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import free_name, read_table, scratch

#: Letters of other scripts, digits and signs that stand in for Latin letters.  ``l`` is folded to ``i`` because ``1``
#: and ``|`` may mean either.
LOOK_ALIKES = {
    "а": "a", "α": "a", "@": "a", "4": "a", "в": "b", "β": "b", "8": "b", "с": "c", "ϲ": "c", "ԁ": "d", "е": "e", "ε": "e",
    "3": "e", "ɡ": "g", "9": "g", "һ": "h", "і": "i", "ι": "i", "1": "i", "!": "i", "|": "i", "l": "i", "ӏ": "i", "ı": "i",
    "ј": "j", "к": "k", "κ": "k", "м": "m", "п": "n", "η": "n", "о": "o", "ο": "o", "σ": "o", "0": "o", "р": "p", "ρ": "p",
    "ѕ": "s", "$": "s", "5": "s", "т": "t", "τ": "t", "7": "t", "υ": "u", "ν": "v", "ѵ": "v", "ԝ": "w", "ω": "w", "х": "x",
    "χ": "x", "у": "y", "γ": "y",
}
STEMS = range(3, 9)  # letters
PHRASES = (2, 3)  # words


class _Folding(dict):
    """Translation table, filled as characters occur: letters to plain lower case, anything else to a blank."""

    def __missing__(self, code: int) -> str | None:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        if unicodedata.category(chr(code)) in ("Cf", "Mn"):  # invisible characters and detached accents
            folded = ""
        else:
            folded = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else " ") for c in char)
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text's words in folded letters, with a blank before and after each."""
    return " " + " ".join((text or "").translate(_FOLDING).split()) + " "


@dataclass
class Lexicon:
    """Stems and phrases with their weights, and how three figures of a text turn into a score.

    An entry begins at the start of a word.  An entry of weight 0 is an exception: what it covers does not count.  Of
    the other entries that begin at one word, the longest counts.
    """

    weights: dict[str, float] = field(default_factory=dict)
    scale: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton | None:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(" " + entry, (len(entry), weight))
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton


def counting_entries(folded: str, matcher: ahocorasick.Automaton | None) -> dict[int, float]:
    """Weight of the entry that counts at each place of a folded text; a place is the blank before a word."""
    found = sorted((end - size, -end, weight) for end, (size, weight) in (matcher.iter(folded) if matcher else ()))
    counting: dict[int, float] = {}
    covered = -1  # where the exceptions so far end
    for start, end, weight in found:
        if weight == 0:
            covered = max(covered, -end)
        elif -end > covered:
            counting.setdefault(start, weight)
    return counting


def figures(text: str | None, matcher: ahocorasick.Automaton | None) -> tuple[float, float, float]:
    """Largest weight, and the sum of weights for a text of its length, damped in two ways."""
    folded = fold(text)
    weights = counting_entries(folded, matcher).values()
    total, words = sum(weights), folded.count(" ") - 1
    return max(weights, default=0.0), math.log1p(total), 10 * total / (10 + words)


def _stems_and_words(folded: str) -> set[str]:
    """Beginnings of a text's words, and its whole words with a blank after them."""
    words = set(folded.split())
    return {w[:k] for w in words for k in STEMS if k <= len(w)} | {w + " " for w in words}


def _phrases_around(folded: str, matcher: ahocorasick.Automaton) -> set[str]:
    """Phrases of two and three words, with a blank after them, that hold a word where an entry counts."""
    places, words = counting_entries(folded, matcher), folded.split()
    starts = accumulate((len(w) + 1 for w in words), initial=0)
    hits = [k for k, start in enumerate(starts) if start in places]
    return {" ".join(words[a : a + n]) + " " for k in hits for n in PHRASES for a in range(max(0, k - n + 1), k + 1) if a + n <= len(words)}


def _term_counts(terms_of: Callable[[], Callable[[str], set[str]]]):
    """Labelled texts of each class that have a term, counted by batch; ``terms_of`` is called once in each task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms_in = terms_of()
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(terms_in(fold(text)))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})
    return count


def _fit_scale(x: np.ndarray, y: np.ndarray, steps: int = 40) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held back a little so that it also converges on separable labels."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    hold = np.diag([1e-3, *[0.05] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + hold, x.T @ (y - p) - hold @ beta)
        beta += np.clip(step, -5, 5)
    return tuple(map(float, beta))


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", sample: int = 20_000, least: int = 3) -> Lexicon:
    """Learn stems, exceptions and the scale from labelled texts.

    At most ``sample`` labelled rows are used, chosen by a hash of the id.  This
    bounds what the driver holds: every entry occurs in ``least`` of these texts.
    A stem must be far more frequent in toxic texts.  Exceptions are longer
    forms of a stem, and phrases of two or three words around one, that clean
    texts use more than toxic ones.

    Rows without a label, or whose id has no text, are left out, and repeated
    rows count as often as they occur.  Without toxic or without clean rows
    every text scores low.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = scratch(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                   .join(F.broadcast(chosen), "id").select("text", "toxic").hint("rebalance"), "toxicity-labelled")
    of = dict(rows.groupBy("toxic").count().collect())
    if not of.get(1) or not of.get(0):
        return Lexicon()

    def share(column: str):
        return (F.col(column) + 0.5) / (of[int(column == "toxic")] + 1)

    def weighed(terms_of: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
        return (rows.mapInPandas(_term_counts(terms_of), "term string, clean long, toxic long").groupBy("term")
                .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                .withColumn("weight", F.log(share("toxic") / share("clean"))))

    harmless = (F.col("weight") < 0) & (F.col("clean") >= least)
    terms = scratch(weighed(lambda: _stems_and_words), "toxicity-terms")
    toxic = terms.filter((F.col("toxic") >= least) & (F.col("weight") > 2))
    weights = {r.term: r.weight for r in toxic.collect()}
    stems = toxic.select(F.rtrim("term").alias("stem")).distinct()
    words = (terms.filter(harmless & F.col("term").endswith(" "))
             .withColumn("stem", F.explode(F.array(*[F.substring("term", 1, k) for k in STEMS])))
             .join(stems, "stem", "left_semi").select("term").distinct())
    weights |= {r.term: 0.0 for r in words.collect()}
    # A stem adds nothing where a shorter one has about its weight.
    short = {t: w for t, w in weights.items() if w == 0 or not any(weights.get(t[:k], 0) >= w - 0.5 for k in STEMS if k < len(t))}
    lexicon = Lexicon(short)
    if short:
        def around() -> Callable[[str], set[str]]:
            matcher = Lexicon(short).matcher()
            return lambda folded: _phrases_around(folded, matcher)

        lexicon = Lexicon(short | {r.term: 0.0 for r in weighed(around).filter(harmless).select("term").collect()})

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = lexicon.matcher()
        for batch in batches:
            out = pd.DataFrame([figures(t, matcher) for t in batch["text"]], columns=["a", "b", "c"], dtype=float)
            yield out.assign(toxic=batch["toxic"].to_numpy())

    fit = rows.mapInPandas(measured, "a double, b double, c double, toxic int").toPandas()
    lexicon.scale = _fit_scale(fit[["a", "b", "c"]].to_numpy(), fit["toxic"].to_numpy())
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1, as the last column.  There is no shuffle.

    Null texts score like empty ones, and equal texts alike.  If the table has a
    column named ``out``, that stays, and the new one's name gets underscores.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, (base, *scale) = lexicon.matcher(), lexicon.scale
        for texts in batches:
            sums = [base + sum(a * b for a, b in zip(scale, figures(t, matcher))) for t in texts]
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype=float)

    return docs.withColumn(free_name(docs, out), score(F.col(text_col).cast("string")))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning and marked."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(docs, read_table(spark, root, "labels").filter(~held_out))
    return (toxicity_scores(docs, lexicon)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

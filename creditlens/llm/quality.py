"""Quality rules as a ledger: every rule is evaluated once, and policies are bit operations on what failed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import WORD, read_table

_WORD, _SYMBOL = re.compile(WORD), re.compile(r"[#*$%&|<>]")
WINDOW = 8

#: Name of each rule and the condition, over the measurements, under which a text fails it.  Bit numbers follow the
#: order, and stored ledgers depend on them: append new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "stuttering": "100 * n_same_next > 20 * n_words",
}
#: Versions of the policy: the rules that a kept text has passed.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "word_length"),
    "v2": ("few_words", "repeated_passages", "symbols", "word_length", "repeated_lines", "stuttering"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_same_next")


def repeated_words(words: list[str]) -> int:
    """Words in windows of eight words that the text has twice or more, the first time included."""
    if len(words) <= WINDOW:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += keys[k : k + len(windows)]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : k + len(starts)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [x for x in text.split("\n") if _WORD.search(x)]
    return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), sum(map(eq, words, words[1:])))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(x.as_py()) for x in batch.column(1)]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *MEASURES])


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every text and ``failed``, a number whose bit k is set if rule k failed.

    Returns ``id``, the columns of ``MEASURES`` and ``failed``, one row per
    document.  Null texts are measured like empty ones: they have no words, and
    fail ``few_words``.  There is no shuffle.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {narrow.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    bits = " | ".join(f"(case when {rule} then {1 << k}L else 0L end)" for k, rule in enumerate(RULES.values()))
    return narrow.mapInArrow(_measure_batches, schema).withColumn("failed", F.expr(bits))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str, out: str = "kept") -> DataFrame:
    """Add whether each text passes a version of the policy; nothing is measured again."""
    return ledger.withColumn(out, F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: texts that fail it, and texts that only this rule rejects.

    The ledger is counted by ``failed`` first, which leaves at most one row for
    each set of rules.
    """
    mask = policy_mask(policy)
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).agg(F.count("*").alias("n"))
    names = [(1 << k, rule) for k, rule in enumerate(RULES) if mask >> k & 1]
    rules = F.explode(F.array(*[F.struct(F.lit(b).cast("long").alias("bit"), F.lit(r).alias("rule")) for b, r in names]))
    return (sets.select("failed", "n", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its measurements, the rules it failed, and whether the current policy keeps it."""
    ledger = apply_policy(quality_ledger(read_table(spark, root, "documents")), "base", "passed")
    return (apply_policy(ledger, "v2")
            .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (~F.col("passed")).alias("base_failed"), "kept", F.col("failed").alias("failed_rules")))

"""Remove passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks triggers, and triggers cut every text into overlapping
phrases.  The choice depends only on the bytes around a trigger, so repeated
text is cut alike wherever it stands.  A phrase that occurred before is settled
as a whole.  Only the dictionary, one occurrence of each distinct phrase, is
compared in detail, and there only phrases with the same trigger and the same
bytes on one side of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, scratch, text_or_empty

TRIGGER = 32  # bytes; a power of two
_draw = np.random.default_rng(31)
_BYTES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_PLACE = np.uint64((1 << 24) - 1)
_PIECE = 1 << 23  # a longer text is parsed in pieces, so that places fit in 24 bits


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Hashes:
    """Hashes of all substrings of one text, from sums over its beginnings."""

    up, down = _powers(_FACTOR, 1), _powers(_INVERSE, 1)

    def __init__(self, letters: np.ndarray):
        if len(self.up) <= len(letters):
            count = max(1 << 16, 2 * len(letters))
            _Hashes.up, _Hashes.down = _powers(_FACTOR, count), _powers(_INVERSE, count)
        self.sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_BYTES[letters] * self.up[: len(letters)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return found ^ (found >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _side(hashes: _Hashes, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A short hash from 1 of the bytes beside a trigger; 0 if the phrase does not reach so far."""
    found = hashes.of(np.where(inside, starts, 0), np.where(inside, ends, 0)) % np.uint64(65_521) + np.uint64(1)
    return np.where(inside, found, np.uint64(0)).astype(np.int32)


def phrases(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a text: first window, number of windows, hash of the trigger, hash of the phrase, and its sides.

    A window is a string of ``length`` bytes.  Its trigger is the substring of
    ``TRIGGER`` bytes with the smallest rolling hash, and neighbouring windows
    with the same trigger are one phrase.  The other bytes of a window lie at
    least half on one side of the trigger, so two phrases that share a window
    also share the hash of that many bytes on the left or on the right.
    """
    out, half = [], (length - TRIGGER + 1) // 2
    for base in range(0, max(1, len(text) - length + 1), _PIECE):
        letters = np.frombuffer(text, np.uint8)[base : base + _PIECE + length - 1]
        if len(letters) < length:
            continue
        rolling, step = _BYTES[letters], 1
        while step < TRIGGER:
            rolling = rolling[:-step] * np.uint64(_FACTOR + 2 * step) + rolling[step:]
            rolling ^= rolling >> np.uint64(29)
            step *= 2
        placed = (rolling & ~_PLACE) | np.arange(len(rolling), dtype=np.uint64)
        trigger = (_sliding_min(placed, length - TRIGGER + 1) & _PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
        windows = np.diff(np.append(starts, len(trigger)))
        at, ends, hashes = trigger[starts], starts + windows + length - 1, _Hashes(letters)
        whole = (hashes.of(starts, ends) + (at - starts).astype(np.uint64)) * np.uint64(_FACTOR) + windows.astype(np.uint64)
        after = at + TRIGGER
        out.append((starts + base, windows, rolling[at].view(np.int64), whole.view(np.int64),
                    _side(hashes, at - half, at, at - half >= starts), _side(hashes, after, after + half, after + half <= ends)))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.array([], np.int64),) * 6


def _bytes(value) -> bytes:
    return (value.as_py() or "").encode()


def _parse(length: int):
    """The first occurrence of each phrase in a text; later ones, merged into runs, have no phrase and a key of their own."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                start, windows, trigger, phrase, left, right = phrases(_bytes(text), length)
                if not len(start):
                    continue
                again = np.ones(len(start), bool)
                again[np.unique(phrase, return_index=True)[1]] = False
                row = again & ~np.concatenate([[False], again[:-1]]) | ~again  # first of a run, or no repeat
                sums = np.add.reduceat(windows, np.flatnonzero(row))
                keys = np.where(again, start * 0x9E3779B1 + (name or 0), trigger)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(row.sum(), name, np.int64)), pa.array(start[row]), pa.array(sums), pa.array(keys[row]),
                     pa.array(phrase[row], mask=again[row]), pa.array(left[row], pa.int32()), pa.array(right[row], pa.int32())],
                    ["id", "start", "windows", "trigger", "phrase", "left", "right"])
    return parse


def _windows(length: int):
    """Start and hash of each window in the given phrases, and whether the same text has it before."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                letters = np.frombuffer(_bytes(text), np.uint8)
                at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs]))
                at = at[at + length <= len(letters)]
                found = _Hashes(letters).of(at, at + length).view(np.int64)
                later = np.ones(len(at), bool)
                later[np.unique(found, return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), name, np.int64)), pa.array(at), pa.array(found), pa.array(later)],
                    ["id", "start", "hash", "again"])
    return windows


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            spans, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                letters, merged = _bytes(text), []
                for start, end in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in runs.as_py()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(letters[a:b] for a, b in zip([0, *[m[1] for m in merged]], [*[m[0] for m in merged], len(letters)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             ["id", "spans", "kept"])
    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means in a text with a smaller id, or before in the same text.
    Texts are compared as UTF-8 and judged as they come, not after removals.
    Returns ``id, spans, kept`` for the documents that lose something: the
    removed stretches (``start, end`` in bytes) and the bytes that remain, which
    may begin or end inside a character.

    1. Texts are cut into phrases, and these are brought together by trigger,
       one row for some 35 bytes.  All but the first occurrence of a phrase go as a whole.
    2. First occurrences of different phrases that may share a window are
       compared window by window, and again all but the first go.

    Null texts count as empty; texts under ``length`` bytes never lose anything.
    Ids must be whole numbers; rows without one are left out, and rows that
    repeat an id are taken once.  An empty table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    parsed = narrow.filter(F.octet_length("text") >= length).mapInArrow(
        _parse(length), "id long, start long, windows long, trigger long, phrase long, left int, right int")

    def differ(side: str) -> Column:
        beside = Window.partitionBy("trigger", side)
        return (F.col(side) > 0) & (F.min("phrase").over(beside) != F.max("phrase").over(beside))

    # One shuffle by trigger serves all windows here.  Equal ranks are the same row, given twice.
    alike = Window.partitionBy("trigger", "phrase").orderBy("id", "start")
    judged = (parsed.withColumn("times", F.count("*").over(Window.partitionBy("trigger"))).filter("times > 1 or phrase is null")
              .withColumn("copy", F.col("phrase").isNull() | (F.rank().over(alike) > 1))
              .withColumn("open", ~F.col("copy") & (differ("left") | differ("right"))).filter("copy or open"))
    run = F.struct("start", "windows")
    runs = scratch(judged.groupBy("id").agg(F.collect_list(F.when(F.col("copy"), run)).alias("copies"),
                                            F.collect_list(F.when(F.col("open"), run)).alias("open")), "passages-runs")

    windows = narrow.join(runs.filter(F.size("open") > 0).select("id", "open"), "id").select("id", "text", "open").mapInArrow(
        _windows(length), "id long, start long, hash long, again boolean")
    repeated = (windows.withColumn("first", F.min("id").over(Window.partitionBy("hash"))).filter("again or id > first")
                .groupBy("id").agg(F.collect_list(F.struct("start", F.lit(1).cast("long").alias("windows"))).alias("more")))

    none = F.array().cast("array<struct<start:long,windows:long>>")
    gone = (runs.select("id", "copies").join(repeated, "id", "left")
            .select("id", F.concat("copies", F.coalesce("more", none)).alias("runs")).filter(F.size("runs") > 0))
    return (narrow.join(gone, "id").dropDuplicates(["id"]).select("id", "text", "runs")
            .mapInArrow(_cut(length), "id long, spans array<struct<start:long,end:long>>, kept binary"))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its bytes, how many of them repeat earlier passages, and a digest of what remains."""
    docs = read_table(spark, root, "documents")
    text = text_or_empty("text")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"))
    lost = without_repeats(docs).select(
        F.col("id").alias("doc_id"), F.octet_length("kept").alias("rest"), F.size("spans").alias("runs"), F.sha2("kept", 256).alias("sha"))
    return (whole.join(lost, "doc_id", "left")
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("rest", "n_bytes")).alias("n_removed"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256")))

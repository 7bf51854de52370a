"""Phrases whose words stand together more often than their parts suggest, counted by prefix-free parsing.

A rolling hash of the text picks triggers, and each begins a new chunk, so
repeated text is cut alike wherever it stands.  A chunk also has the next few
words, so that every phrase lies whole in the chunk in which it begins and is
counted there only.  Each distinct chunk is then read with its frequency as
weight, however often the corpus repeats it.

Phrases are counted by length.  A phrase can only be frequent if it is without
its first and without its last word, so longer ones are counted where both are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.topk import top_k_per_group
from creditlens.llm.common import read_table, scratch
from creditlens.llm.passage_dedup import _Hashes

_SPACE, _END, _TAB = b" \n\t"
#: Capitals become small, a tab becomes a blank, and whatever ends a stretch of words becomes a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0B\x0C\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_ENDS, _BLANKS = re.compile(rb" *\n[ \n]*"), re.compile(rb"  +")
TRIGGERS = 16  # one in so many words begins a chunk
#: Bits of the filter that tells frequent phrases.  With more phrases it lets more rare ones pass, which are then counted in vain.
FILTER = 1 << 27


def _gaps(letters: np.ndarray) -> np.ndarray:
    return np.flatnonzero((letters == _SPACE) | (letters == _END) | (letters == _TAB))


def chunks(text: str, longest: int) -> list[bytes]:
    """The chunks of a text: its own words, then a tab and up to ``longest - 1`` words that go on from them, if any.

    Words are divided by blanks, and by a line feed where a phrase cannot go on.
    """
    plain = _BLANKS.sub(b" ", _ENDS.sub(b"\n", text.encode().translate(_PLAIN))).strip(b" \n")
    if not plain:
        return []
    letters = np.frombuffer(plain + bytes(4), np.uint8)
    starts = np.append(0, _gaps(letters) + 1)
    begun = letters[starts[:, None] + np.arange(4)].astype(np.uint32) @ np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
    cuts = np.flatnonzero((begun >> np.uint32(16)) % np.uint32(TRIGGERS) == 0)
    cuts = cuts[cuts > 0]
    after = np.append(starts, [len(plain) + 1] * longest)[cuts + longest - 1] - 1
    out, begin = [], 0
    for cut, end in zip(starts[cuts].tolist(), after.tolist()):
        own = plain[begin : cut - 1]
        out.append(own if plain[cut - 1] == _END else own + b"\t" + plain[cut:end].partition(b"\n")[0])
        begin = cut
    return [*out, plain[begin:]]


class Words:
    """The words of some chunks and the phrases that begin with each."""

    def __init__(self, found: list[bytes]):
        self.text = b"\n".join(found)
        letters = np.frombuffer(self.text, np.uint8)
        gaps = _gaps(letters)
        self.starts, self.ends = np.append(0, gaps + 1), np.append(gaps, len(letters))
        self.chunk = np.searchsorted(np.cumsum([len(x) + 1 for x in found]), self.starts, "right")
        kind = np.append(letters[gaps], _END)
        last = np.flatnonzero(kind == _END)
        sizes = np.diff(np.append(-1, last))
        self.room = np.repeat(last, sizes) - np.arange(len(kind)) + 1  # words up to the end of the stretch
        tabs = np.append(0, np.cumsum(kind == _TAB))[:-1]
        self.own = tabs == np.repeat(tabs[last - sizes + 1], sizes)
        self.text = self.text.replace(b"\t", b" ")
        self.hashes = _Hashes(np.frombuffer(self.text, np.uint8))

    def places(self, size: int, frequent: np.ndarray | None) -> np.ndarray:
        """Where own phrases of ``size`` words begin that may be frequent."""
        begin = self.own & (self.room >= size)
        if frequent is not None:
            at = np.flatnonzero(self.room >= size - 1)
            known = np.zeros(len(begin) + 1, bool)
            known[at] = _is_set(frequent, self.hashes.of(self.starts[at], self.ends[at + size - 2]))
            begin &= known[:-1] & known[1:]
        return np.flatnonzero(begin)

    def phrases(self, places: np.ndarray, size: int) -> list[bytes]:
        return [self.text[a:b] for a, b in zip(self.starts[places].tolist(), self.ends[places + size - 1].tolist())]


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(FILTER)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def _frequent(counts: DataFrame) -> np.ndarray:
    """One bit for each hash of a phrase in ``counts``, in an array of fixed size."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [x.encode() for x in batch.column(0).to_pylist()]
            ends = np.cumsum([len(x) for x in phrases], dtype=np.int64)
            hashes = _Hashes(np.frombuffer(b"".join(phrases), np.uint8)).of(np.append(0, ends[:-1]), ends)
            yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(FILTER)).astype(np.int64))], ["place"])

    # Spark's bitmaps have 4,096 bytes each and count places from 1.
    place = F.col("place") + 1
    maps = (counts.select("phrase").mapInArrow(hashed, "place long")
            .groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    out = np.zeros(FILTER // 8, np.uint8)
    for row in maps.collect():
        begin = (row.bucket - 1) * 4096
        out[begin : begin + 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def chunk_dictionary(docs: DataFrame, text_col: str, group: Column, longest: int) -> DataFrame:
    """``lang, chunk, times``: every distinct chunk of a language's texts and its frequency."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((lang, chunk) for chunk in chunks(text.as_py() or "", longest))
            langs, parts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary()), pa.array(found.values(), pa.int64())],
                                             ["lang", "chunk", "times"])

    return (docs.select(group.alias("lang"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(parse, "lang string, chunk binary, times long")
            .groupBy("lang", "chunk").agg(F.sum("times").alias("times")))


def count_phrases(dictionary: DataFrame, size: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """``lang, phrase, a`` for phrases of ``size`` words found ``least`` times or more.

    ``shorter`` has those with a word less.  Without it, each language's number
    of words is added under an empty phrase.
    """
    frequent = None if shorter is None else dictionary.sparkSession.sparkContext.broadcast(_frequent(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            found, times = np.array(batch.column(1).to_pylist(), object), batch.column(2).to_numpy()
            for lang in set(langs):
                mine = langs == lang
                words = Words(found[mine].tolist())
                places = words.places(size, frequent and frequent.value)
                phrases = pa.array(words.phrases(places, size), pa.binary()).dictionary_encode()
                weights = np.zeros(len(phrases.dictionary), np.int64)
                np.add.at(weights, phrases.indices.to_numpy(), times[mine][words.chunk[places]])
                texts = phrases.dictionary.cast(pa.string())
                if frequent is None:
                    texts, weights = pa.concat_arrays([texts, pa.array([""])]), np.append(weights, weights.sum())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts), pa.string()), texts, pa.array(weights)], ["lang", "phrase", "a"])

    return (dictionary.mapInArrow(count, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")).filter((F.col("a") >= least) | (F.col("phrase") == "")))


def phrase_counts(docs: DataFrame, text_col: str, group: Column, longest: int, least: int) -> DataFrame:
    """``lang, phrase, a`` for phrases of up to ``longest`` words, and each language's number of words under an empty phrase."""
    dictionary = scratch(chunk_dictionary(docs, text_col, group, longest), "collocation-chunks")
    counts = known = scratch(count_phrases(dictionary, 1, least, None), "collocation-words")
    for size in range(2, longest + 1):
        known = scratch(count_phrases(dictionary, size, least, known), "collocation-phrases")
        counts = counts.union(known)
    return counts


def _part(begin: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), begin, size), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase has 2 to ``longest`` words without punctuation between them and
    occurs ``least`` times or more.  Cut into two parts found ``l`` and ``r``
    times, a phrase found ``a`` times scores a million times ``a * a / (l * r)``,
    rounded down, at its weakest cut (the first of equal ones).  A phrase goes if
    a longer one that contains it has at least ``covered`` percent of its frequency.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the language's
    number of words.  Equal scores are ordered by frequency, then by phrase.
    Latin capitals A to Z count as small letters.  Null texts have no words; a
    null language is called ``und``.  Every row counts, also one given twice,
    and an empty table gives an empty result.
    """
    group = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    counts = phrase_counts(docs, text_col, group, longest, least)
    found = counts.filter("phrase != ''")
    size = F.size(F.split("phrase", " "))
    candidates = found.withColumn("size", size).filter("size > 1")

    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), _part(1, k).alias("first"), _part(k + 1, F.col("size") - k).alias("rest")))
    sides = candidates.select("lang", "phrase", "a", F.inline(cuts))
    for side, name in (("first", "l"), ("rest", "r")):
        sides = sides.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # 38 digits hold the products of frequencies up to 10 ** 15.
    square, product = (f"cast({x} as decimal(15,0)) * cast({y} as decimal(15,0))" for x, y in (("a", "a"), ("l", "r")))
    score = F.expr(f"cast(1000000 as decimal(7,0)) * ({square}) div ({product})")
    scored = (sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda begin: _part(begin, k))))
    longer = (candidates.filter("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    best = top_k_per_group(free, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    totals = counts.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, root, "documents"))

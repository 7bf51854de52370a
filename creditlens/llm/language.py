"""Language of a text by compression: the language whose common words shorten it most."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.topk import top_k_per_group
from creditlens.llm.common import free_name, read_table

_LETTERS = regex.compile(r"\p{L}+")
LEVEL = 7
BLOCK = 4096  # bytes encoded at a time, so that a long text does not become its own dictionary


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts: Counter = Counter()
            for text in texts:
                counts.update(words_of(text))
            yield pd.DataFrame({"lang": lang, "word": list(counts), "times": list(counts.values())})


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample: int = 500, size: int = 32_768) -> dict[str, bytes]:
    """A dictionary for each language: its most frequent words, the commonest last, in at most ``size`` bytes.

    Words are counted in ``sample`` texts of each language, chosen by a hash of
    the id.  Languages come in order of their number of documents.  Rows without
    a language are left out.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text")).filter("lang is not null")
    order = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    names = known.select("lang", "id", F.xxhash64("id").alias("draw"))
    chosen = top_k_per_group(names, ["lang"], [F.asc("draw"), F.asc("id")], sample, "id").select("lang", "id").distinct()
    # At most ``sample`` ids of each language are broadcast; joining in any other way would shuffle all texts.
    counts = (known.join(F.broadcast(chosen), ["lang", "id"], "left_semi").select("lang", "text")
              .mapInPandas(_word_counts, "lang string, word string, times long")
              .groupBy("lang", "word").agg(F.sum("times").alias("times")))
    by_use = Window.partitionBy("lang").orderBy(F.desc("times"), "word")
    common = counts.withColumn("upto", F.sum(F.octet_length("word") + 1).over(by_use)).filter(F.col("upto") < size)
    words: dict[str, list[str]] = {lang: [] for lang in order}
    for row in common.orderBy("lang", F.desc("upto")).select("lang", "word").collect():
        words[row.lang].append(row.word)
    return {lang: f" {' '.join(found)} ".encode() for lang, found in words.items() if found}


def encoders(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return out


def encoded_sizes(text: str | None, by_lang: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    """Bytes that the letters of a whole text take with each language's dictionary; none for a text without letters."""
    words = words_of(text)
    if not words:
        return {}
    letters = f" {' '.join(words)} ".encode()
    blocks = [letters[k : k + BLOCK] for k in range(0, len(letters), BLOCK)]
    return {lang: sum(len(encoder.compress(b)) for b in blocks) for lang, encoder in by_lang.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", margin: float = 0.01,
                      out: str = "language") -> DataFrame:
    """Add a column ``out`` of ``lang, closest, score``.

    ``closest`` is the language with the shortest encoding, the first in
    ``dictionaries`` if several are equal.  ``lang`` is the same, but null where
    the next language needs less than ``margin`` more, relative to the shortest.
    ``score`` goes from 0 to 1: the weight of ``closest`` among all languages if
    each further byte halves a language's weight.  Texts that are null or have no
    letter get null languages and score 0, as do all if nothing was learned.
    All rows and other columns stay, and there is no shuffle.
    """
    @F.pandas_udf("lang string, closest string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_lang = encoders(dictionaries)
        for texts in batches:
            rows = []
            for text in texts:
                sizes = encoded_sizes(text, by_lang)
                if not sizes:
                    rows.append((None, None, 0.0))
                    continue
                best = min(sizes, key=sizes.__getitem__)
                least = sizes.pop(best)
                clear = all(s - least >= margin * least for s in sizes.values())
                rows.append((best if clear else None, best, 1 / (1 + sum(2.0 ** max(-60, least - s) for s in sizes.values()))))
            yield pd.DataFrame(rows, columns=["lang", "closest", "score"])

    return docs.withColumn(out, identify(F.col(text_col).cast("string")))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning and marked."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = free_name(docs, "language")
    return (identify_language(docs.select("doc_id", "text"), learn_languages(docs.filter(~held_out)), out=found)
            .select("doc_id", held_out.alias("held_out"), F.coalesce(f"{found}.closest", F.lit("und")).alias("lang_pred"),
                    F.col(f"{found}.score").alias("score"), (F.col(f"{found}.lang").isNull()).alias("rejected")))

"""Prepare a text corpus for training: clean it, remove repeats, mix its sources and encode it.

``STAGES`` lists the steps.  Each is a function of the session, the documents
that the step before kept and the folder of input tables, and returns a table
that is written before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.bpe import bpe_round_trip
from creditlens.llm.common import free_name, read_table, scratch
from creditlens.llm.line_dedup import drop_boilerplate
from creditlens.llm.mixing import curriculum_mix, training_order
from creditlens.llm.near_dedup import near_duplicates
from creditlens.llm.toxicity import learn_lexicon, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones finds more likely harmless than toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "_toxicity")
    return toxicity_scores(docs, lexicon, out=score).filter(F.col(score) < 0.5).drop(score)


def drop_source_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that over a tenth of their source's documents repeat."""
    return drop_boilerplate(docs, host_col="source", id_col="doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    gone = near_duplicates(docs).filter("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order; the curriculum repeats those of scarce sources and leaves some of others out."""
    return training_order(docs, curriculum_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    coded = bpe_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_source_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result but the last is written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

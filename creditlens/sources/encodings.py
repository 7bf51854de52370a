"""Category dictionaries of model versions.

A dictionary document is JSON ``{feature: {code: label}}``.  Models consume
the inverse, label -> code.  When a label appears under several codes, the
entry that comes last in the document wins.  Labels compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def invert_encoding_docs(docs: DataFrame) -> DataFrame:
    """Invert dictionary documents to rows (model_version, feature, label, code).

    ``from_json`` into nested maps keeps the document's key order, so
    ``posexplode`` numbers entries in document order and ``max_by(code, pos)``
    picks the last code of a repeated label.
    """
    parsed = docs.select(
        "model_version",
        F.from_json("doc", "map<string,map<string,string>>").alias("m"))
    per_feature = parsed.select("model_version", F.explode("m").alias("feature", "entries"))
    entries = per_feature.select(
        "model_version", "feature",
        F.posexplode("entries").alias("pos", "code_text", "label"))
    return (entries.groupBy("model_version", "feature", "label")
            .agg(F.max_by(F.col("code_text").cast("int"), F.col("pos")).alias("code"))
            .select("model_version", "feature", "label", "code"))


def read_encodings(docs: DataFrame, model_version: str) -> DataFrame:
    """Label -> code rows (feature, label, code) of one model version."""
    return (invert_encoding_docs(docs.filter(F.col("model_version") == model_version))
            .select("feature", "label", "code"))


def encoding_lookup(encodings: DataFrame) -> dict[str, dict[str, int]]:
    """Collect a (feature, label, code) dictionary, part of a model like its trees, to the driver."""
    out: dict[str, dict[str, int]] = {}
    for r in encodings.collect():
        if r["label"] is not None:
            out.setdefault(r["feature"], {})[r["label"]] = int(r["code"])
    return out


def encoding_doc_text(encodings: DataFrame) -> DataFrame:
    """Serialise (feature, label, code) rows into one document ``{feature: {code: label}}``.

    Built with Spark aggregates: entries per feature, sorted by code, become a map.
    """
    per_feature = (encodings.groupBy("feature")
                   .agg(F.map_from_entries(F.array_sort(F.collect_list(
                       F.struct(F.col("code"), F.col("label"))))).alias("entries")))
    per_feature = per_feature.select(
        "feature", F.transform_keys("entries", lambda k, v: k.cast("string")).alias("entries"))
    return per_feature.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("feature", "entries")))).alias("doc"))

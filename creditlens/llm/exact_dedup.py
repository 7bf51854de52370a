"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import BLANKS, read_table, scratch, text_or_empty


def without_blanks(text: str) -> Column:
    return F.translate(text_or_empty(text), BLANKS, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 128,
                     cells: int = 1 << 18, digest_all: bool = False) -> DataFrame:
    """Groups of texts that are equal once blanks and line breaks are removed.

    Returns ``id, keep_id, group_size, kept, digest``, one row per document.
    The longest original text of a group stays, then the smallest id.

    The first pass counts documents by length and beginning, in ``cells``
    hashed cells; the list of crowded cells is broadcast, and ``cells`` bounds
    its size.  The second pass hashes whole texts in crowded cells only, unless
    ``digest_all`` asks for the digest of every text.  Only those documents are
    grouped, and texts themselves are never shuffled.

    Null texts count as empty, so all of them form one group.  Repeated rows
    are members like any others.  An empty table gives an empty result.
    """
    plain = without_blanks(text_col)
    cell = F.pmod(F.xxhash64(F.length("_plain"), F.substring("_plain", 1, prefix_chars)), F.lit(cells)).alias("_cell")
    crowded = (docs.select(plain.alias("_plain")).select(cell).groupBy("_cell").count()
               .filter("count > 1").select("_cell", F.lit(True).alias("_crowded")))
    whole = F.sha2(F.col("_plain").cast("binary"), 256)
    needed = F.lit(True) if digest_all else F.col("_crowded").isNotNull()
    hashed = scratch(
        docs.select(F.col(id_col).alias("id"), F.length(text_or_empty(text_col)).alias("chars"), plain.alias("_plain"))
        .select("id", "chars", "_plain", cell).join(F.broadcast(crowded), "_cell", "left")
        .select("id", "chars", F.col("_crowded").isNotNull().alias("candidate"), F.when(needed, whole).alias("digest")),
        "exact-dedup-hashes")
    candidates = hashed.filter("candidate")
    groups = scratch(
        candidates.groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("less"), "id")).alias("best"))
        .filter("group_size > 1").select("digest", F.col("best.id").alias("keep_id"), "group_size"), "exact-dedup-groups")
    found = hashed.filter("candidate").join(groups, "digest", "left").unionByName(
        hashed.filter("not candidate").select("*", F.lit(None).cast("long").alias("group_size"), F.col("id").alias("keep_id")))
    keep = F.coalesce("keep_id", "id")
    return found.select("id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("id")).alias("kept"), "digest")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the copy that stays, its group's size and the digest of its text without blanks."""
    found = exact_duplicates(read_table(spark, root, "documents"), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))

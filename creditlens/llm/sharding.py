"""Cut a corpus into shards that all have the mixture of the whole, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import free_name, read_table, running_total, scratch, text_or_empty


def interleaved_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", seed: int = 23, buckets: int = 1024) -> DataFrame:
    """Shard and slot of every document: ``id, size, crc, shard, slot``.

    The rows of each source are shuffled by a seeded hash and ranked; the rank
    as a fraction of the source orders the whole corpus, which is cut into
    ``shards`` pieces whose row counts differ by one at most.  So every shard
    has its proportion of every source.  ``slot`` counts from 0 in each shard.

    Null sources are a source of their own.  Null texts have ``size`` 1 and the
    checksum of an empty text.  Equal rows take neighbouring ranks in any order.
    With fewer rows than shards, some shards stay empty.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    source = F.when(F.col(source_col).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(source_col).cast("string")))
    rows = scratch(docs.select(
        F.col(id_col).alias("id"), source.alias("name"), draw.alias("draw"), F.pmod(draw, F.lit(buckets)).alias("bucket"),
        (F.octet_length(text_or_empty(text_col)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty(text_col).cast("binary")).alias("crc"), F.lit(1).cast("long").alias("one")), "shard-rows")
    ranked = running_total(rows, ["name"], "bucket", ["draw", "id"], "one", "rank",
                           facts=rows.groupBy("name").agg(F.count("*").alias("of")))
    part = (F.col("rank") + 0.5) / F.col("of")
    ranked = ranked.select("id", "size", "crc", "draw", "one", part.alias("part"), F.floor(part * buckets).alias("band"),
                           F.lit(0).alias("all"))
    placed = running_total(ranked, ["all"], "band", ["part", "draw", "id"], "one", "place",
                           facts=rows.groupBy(F.lit(0).alias("all")).agg(F.count("*").alias("total")))
    shard = F.expr(f"(place * {shards}) div total")
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
            .select("id", "size", "crc", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents below ``path``, one folder per shard, ordered by slot.

    Every row is written once, with all its columns and its slot.  Rows with a
    repeated id, or without one, go where the first of them goes.  The folders
    are named ``shard=N``; if the table has a column ``shard`` or ``slot``
    itself, the new one's name gets underscores.
    """
    shard, slot, key = free_name(docs, "shard"), free_name(docs, "slot"), free_name(docs, "_placed_id")
    where = (placed.groupBy(F.col("id").alias(key)).agg(F.min(F.struct("shard", "slot")).alias(slot))
             .select(key, F.col(slot)["shard"].alias(shard), F.col(slot)["slot"].alias(slot)))
    strings = [c for c in docs.columns if docs.schema[c].dataType.typeName() == "string"]
    (docs.join(where, docs[id_col].eqNullSafe(where[key])).drop(key)
     .repartitionByRange(shard, slot, F.xxhash64(id_col, *strings))  # the hash spreads rows that share a slot
     .sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path))


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where every document goes when the corpus is cut into eight shards of equal row counts."""
    placed = interleaved_shards(read_table(spark, root, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Mix sources to target weights along a curriculum whose weights change during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, running_total, scratch, word_count

#: Weight of a source at the start and the end of training, for the first, second and third source and so on in turn.
#: The weight moves evenly between the two; over the whole run they mean 3, 1 and 2.
CURRICULUM = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))


def source_targets(sized: DataFrame, curriculum=CURRICULUM, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``name, source_size, target, start_weight, end_weight``.

    ``sized`` has ``name`` (the sources' order, never null) and ``size``.
    ``budget`` times all words are shared by the integral of each source's
    schedule.  No source gives more than ``most`` times its words; what it can't
    give goes to the others by weight.  With sources ordered by how soon they
    are exhausted, the first that isn't sets the common level of all that follow.
    """
    ramps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in curriculum])
    turn = F.row_number().over(Window.orderBy("name")) - 1
    sources = (sized.groupBy("name").agg(F.sum("size").alias("source_size"))
               .withColumn("ramp", F.element_at(ramps, (turn % len(curriculum) + 1).cast("int")))
               .withColumn("weight", (F.col("ramp.a") + F.col("ramp.b")) / 2)
               .withColumn("cap", F.col("source_size") * F.lit(float(most)))
               .withColumn("reach", F.col("cap") / F.col("weight")))
    soonest = Window.orderBy("reach", "name")
    full = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) * budget - full) / weights)
    first = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "name", "level"))).over(Window.partitionBy())
    return (levels.withColumn("level", first["level"])
            .select("name", "source_size", F.col("ramp.a").alias("start_weight"), F.col("ramp.b").alias("end_weight"),
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target")))


def curriculum_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   curriculum=CURRICULUM, budget: float = 1.5, most: float = 2.0, seed: int = 17,
                   buckets: int = 1024) -> DataFrame:
    """What the mix takes of each document, and when training reads it.

    Returns ``id, size, source_size, target, copies``, one row per document.
    ``copies`` has an entry for each time that the document is read: ``copy``
    number, ``words`` taken and training ``position`` from 0 to 1.

    Documents of a source stand in a seeded order, repeated until the source's
    target is met; the last one is cut there.  A document's place in that row of
    words is its share of the source's cumulative demand, and inverting the
    integrated schedule at that share gives the position.

    Null sources form one source, the last.  Documents without words are never
    taken.  Equal rows may change places, with the same totals.  An empty table
    gives an empty result.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    named = F.when(F.col(source_col).isNull(), "2").otherwise(F.concat(F.lit("1"), F.col(source_col).cast("string")))
    sized = scratch(docs.select(F.col(id_col).alias("id"), named.alias("name"), word_count(text_col).alias("size"),
                                draw.alias("draw"), F.pmod(draw, F.lit(buckets)).alias("bucket")), "mix-sizes")
    placed = running_total(sized, ["name"], "bucket", ["draw", "id"], "size", "before",
                           facts=source_targets(sized, curriculum, budget, most))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    placed = (placed.withColumn("rounds", rounds)
              .withColumn("rest", F.floor("target") - F.col("rounds") * F.col("source_size")))

    def one(copy):
        words = F.when(copy < F.col("rounds"), F.col("size")).otherwise(
            F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))).cast("long")
        share = F.least(F.lit(1.0), (copy * F.col("source_size") + F.col("before") + words / 2) / F.greatest("target", F.lit(1.0)))
        a, b = F.col("start_weight"), F.col("end_weight")
        position = share * (a + b) / (a + F.sqrt(a * a + (b * b - a * a) * share))
        return F.struct(copy.alias("copy"), words.alias("words"), position.alias("position"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.col("rounds")), one), lambda c: c["words"] > 0)
    return placed.select("id", "size", "source_size", "target", copies.alias("copies"))


def training_order(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as training reads them: repeated or left out as the mix says, range-sorted by position.

    Documents stay whole, so a source may exceed its target by less than one document.  Rows with a repeated id stand
    side by side in the mix, and all of them are read like the one that is read most.
    """
    most = mix.groupBy(F.col("id").alias("_mix_id")).agg(F.max(F.struct(F.size("copies").alias("times"), "copies"))["copies"].alias("_copies"))
    reads = most.select("_mix_id", F.inline("_copies").alias("_copy", "_words", "_position"))
    return (docs.join(reads, docs[id_col].eqNullSafe(reads["_mix_id"]))
            .orderBy("_position", "_mix_id", "_copy").select(*[docs[c] for c in docs.columns]))


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes, in training order."""
    mix = curriculum_mix(read_table(spark, root, "documents"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return (mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"),
                       F.transform("copies", lambda c: c["position"]).alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))

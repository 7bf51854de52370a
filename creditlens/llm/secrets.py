"""Find credentials in texts: clear ones by pattern, weak candidates where complementary parts stand close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, scratch, text_or_empty

#: Clear kinds, reported wherever they occur: pattern, then the group to measure and its least length.
CLEAR = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kinds, each harmless alone.
WEAK = {
    "login": (r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 6),
    "blob": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{20,}={0,2}", 0, 20),
    "endpoint": (r"(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9_.:@/-]+", 0, 10),
}
#: What each kind is a part of, and which other parts must stand near a weak candidate.
PART = {"assign": "secret", "hex": "secret", "blob": "secret", "access": "identifier", "login": "identifier", "endpoint": "endpoint"}
NEEDS = {"login": ["secret"], "blob": ["identifier"], "endpoint": ["identifier", "secret"]}


def _hits(text: Column, pattern: str, group: int, least: int) -> Column:
    """Every match as ``(gap, size, good)``: characters since the match before, length, and whether it is long enough."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), F.arrays_zip(found.alias("m"), measured.alias("v")),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit["m"]).alias("size"),
                                                 (F.length(hit["v"]) >= least).alias("good")))
    return F.when(text.rlike(pattern), pairs)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """Spans of credentials: ``row, id, spans``, one row per document; ``row`` tells repeated ids apart.

    ``spans`` is an array of ``(start, order, kind, end, clear)`` sorted by start
    and then kind; positions count characters, ``end`` is exclusive.  Clear kinds
    are always reported.  A login needs a secret, a random-looking string needs
    an identifier, and an endpoint needs both, at most ``scope`` characters away
    in the same text.

    That search is an interval join on cells of ``scope`` characters.  Spans of a
    kind don't overlap, so a cell holds a bounded number of them, however long
    or full of secrets a text is.  Null and empty texts have no spans.
    """
    kinds = CLEAR | WEAK
    text = text_or_empty(text_col)
    rows = scratch(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               *[_hits(text, *rule).alias(kind) for kind, rule in kinds.items()]), "secret-hits")
    each = rows.select("row", F.explode(F.filter(F.array(*[
        F.struct(F.lit(i).alias("order"), F.lit(k).alias("kind"), F.lit(k in CLEAR).alias("clear"), F.lit(PART[k]).alias("part"),
                 F.col(k).alias("hits")) for i, k in enumerate(kinds)]), lambda x: x["hits"].isNotNull())).alias("k"))
    each = each.select("row", "k.*").select("row", "order", "kind", "clear", "part", F.posexplode("hits").alias("nth", "hit"))
    upto = Window.partitionBy("row", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(upto)
    spans = scratch(each.withColumn("end", end).filter("hit.good")
                    .select("row", "order", "kind", "clear", "part", (F.col("end") - F.col("hit.size")).alias("start"), "end"),
                    "secret-spans")

    cell = F.floor(F.col("start") / scope)
    weak = None
    for kind, parts in NEEDS.items():
        own = spans.filter(F.col("kind") == kind).withColumn("cell", F.explode(F.sequence(cell - 1, F.floor(F.col("end") / scope) + 1)))
        for part in parts:
            near = spans.filter(F.col("part") == part).select(
                F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"),
                F.explode(F.sequence(cell, F.floor(F.col("end") / scope))).alias("c"))
            own = own.join(near, (F.col("row") == F.col("r")) & (F.col("cell") == F.col("c"))
                           & (F.col("s") <= F.col("end") + scope) & (F.col("start") <= F.col("e") + scope), "left_semi")
        own = own.drop("cell").distinct()
        weak = own if weak is None else weak.unionByName(own)
    found = (spans.filter("clear").unionByName(weak).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "order", "kind", "end", "clear"))).alias("spans")))
    return (rows.select("row", "id").join(found, "row", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many clear credentials of each kind it has, and where all that were found stand."""
    found = secret_spans(read_table(spark, root, "documents"))
    clear = F.filter("spans", lambda s: s["clear"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in CLEAR],
                        F.sha2(listed(clear).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Near duplicates by an LSH forest: documents are sorted by several orders of their MinHash signature.

Documents that are alike share the beginning of the order in some of the trees,
and stand near each other there.  Neighbours are candidates; the links among
them are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, scratch
from creditlens.llm.components import components

HASHES, TREES, DEPTH, DEEPER = 128, 25, 5, 2
_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.concatenate([_draw.permutation(HASHES)[: TREES * DEPTH].reshape(TREES, DEPTH),
                          _draw.integers(0, HASHES, (TREES, DEEPER))], axis=1)
_FINE = _draw.integers(1, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS: dict[bytes, int] = {}


def shingles(text: str | None, size: int) -> np.ndarray:
    """The set of a text's ``size``-word shingles as sorted 64-bit hashes.

    Only A-Z are lower-cased.  A text with fewer words has one shingle, all its
    words; one without words has none.
    """
    words = (text or "").encode().lower().split()  # for bytes, both know ASCII letters and blanks only
    if not words:
        return np.array([], np.uint64)
    if len(_WORDS) > 500_000:
        _WORDS.clear()
    known = _WORDS
    for word in set(words):
        if word not in known:
            known[word] = xxhash.xxh3_64_intdigest(word)
    keys = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(keys))
    out = np.full(len(keys) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ keys[k : k + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(found: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 256):
        np.minimum(low, np.multiply.outer(factors, found[start : start + 256]).min(axis=1), out=low)
    return low >> np.uint64(32)


def fine_sketch(found: np.ndarray) -> bytes:
    """One bit of each of 1,024 MinHash values: as long as the sketch of 128 bytes, with half its error."""
    return np.packbits((signature(found, _FINE) & np.uint64(1)).astype(np.uint8)).tobytes()


def _places(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In each tree: the region, which is the first ``DEPTH`` values of the order, and the values that follow."""
    values = low[_ORDERS]
    region = np.arange(1, TREES + 1, dtype=np.uint64)
    for k in range(DEPTH):
        region = (region ^ values[:, k]) * _MIX
        region ^= region >> np.uint64(31)
    return region.view(np.int64), (values[:, DEPTH] << np.uint64(31) | values[:, DEPTH + 1] >> np.uint64(1)).view(np.int64)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "digest", "sketch", "regions", "deeper"]
        kinds = [None, pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                low = signature(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), low.astype(np.uint8).tobytes(), *_places(low)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds[1:])]], names)
    return sign


def _likely(least: float):
    """Keep pairs whose sketches agree often enough, with the share that agrees."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, HASHES) for k in (2, 3))
                agree = (a == b).mean(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(agree)],
                                                 ["a", "b", "agree"]).filter(pa.array(agree >= least))
    return likely


def _alike(x: bytes, y: bytes, similarity: int) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    common = len(x) + len(y) - len(np.union1d(x, y))
    return 100 * common >= similarity * (len(x) + len(y) - common)


def _across(similarity: int, least: float):
    """Links between the documents that ask and the others of a group, as many as connect all that links connect.

    The likeliest pairs come first, and pairs that are connected by then are
    passed over.  Two documents are compared in the first region they share.
    """
    def across(group: pa.Table) -> pa.Table:
        column = {name: group[name].combine_chunks() for name in group.column_names}
        ids, n, component, region = (column[k].to_numpy() for k in ("id", "n", "component", "region"))
        asks = column["asks"].to_numpy(zero_copy_only=False)
        sketch = np.frombuffer(b"".join(column["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        regions = column["regions"].flatten().to_numpy().reshape(len(ids), TREES)
        one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
        x, y = np.repeat(one, len(other)), np.tile(other, len(one))
        open_yet = (component[x] != component[y]) & (100 * np.minimum(n[x], n[y]) >= similarity * np.maximum(n[x], n[y]))
        x, y = x[open_yet], y[open_yet]
        differ = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64)  # half of the unequal values
        likely = np.flatnonzero(1 - 2 * differ / len(_FINE) >= least)
        likely = likely[np.argsort(differ[likely], kind="stable")]
        x, y = x[likely], y[likely]
        shared = regions[x] == regions[y]
        here = regions[x, shared.argmax(axis=1)] == region[0]
        low: dict[int, int] = {}

        def root(name: int) -> int:
            while name in low:
                name = low[name]
            return name

        links = []
        for i, j in zip(x[here].tolist(), y[here].tolist()):
            a, b = root(component[i]), root(component[j])
            if a != b and _alike(column["found"][i].as_py(), column["found"][j].as_py(), similarity):
                low[max(a, b)] = min(a, b)
                links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return across


def _confirm(similarity: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [_alike(x.as_py(), y.as_py(), similarity) for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))
    return confirm


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary()),
                 pa.array(map(fine_sketch, found), pa.binary()),
                 pa.array([_places(signature(x))[0] for x in found], pa.list_(pa.int64()))], ["id", "n", "found", "sketch", "regions"])
    return sets


def _with_both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    one = pairs.join(facts.select(F.col("id").alias("a"), F.col(column).alias("x")), "a")
    return one.join(facts.select(F.col("id").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y")


def _members(inside: DataFrame, known: DataFrame) -> DataFrame:
    """Add each document's component, and whether it is ``apart`` from the largest one of its region.

    Sizes are aggregated before they are dealt by region, so that no task gets all documents of a large one.
    """
    named = inside.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (named.groupBy("region", "component").agg(F.count("*").alias("members"))
               .groupBy("region").agg(F.max(F.struct("members", "component"))["component"].alias("largest")))
    return named.join(largest, "region").withColumn("apart", F.col("component") != F.col("largest")).drop("largest")


def _links_in_regions(members: DataFrame, sets: DataFrame, similarity: int, block: int) -> DataFrame:
    """Compare the ``apart`` documents of each region with its ``told`` ones: a task gets up to some ``block`` of each at a time."""
    size = members.groupBy("region").agg(F.ceil(F.count_if("apart") / block).alias("rows"), F.ceil(F.count_if("told") / block).alias("columns"))
    placed = members.join(size.filter("rows > 0 and columns > 0"), "region")
    place, every = "pmod(xxhash64(id), {0})", "explode(sequence(0, {0} - 1))"
    asking = placed.filter("apart").selectExpr("region", "id", "component", "true as asks", place.format("rows") + " as row", every.format("columns") + " as column")
    told = placed.filter("told").selectExpr("region", "id", "component", "false as asks", every.format("rows") + " as row", place.format("columns") + " as column")
    return (asking.unionByName(told).join(sets, "id").groupBy("region", "row", "column")
            .applyInArrow(_across(similarity, similarity / 100 - 0.08), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: int = 80,
                    ahead: int = 3, block: int = 256,
                    crowd: int = 1_000_000) -> DataFrame:
    """Groups of near duplicates: ``id, n_shingles, component, kept``, one row per document.

    Two documents are linked if their sets of ``size``-word shingles have a
    similarity of at least ``similarity`` percent.  A component holds all that
    links connect, and its smallest id stays.

    * Documents with equal sets are one node, so copies cost one row each.
    * In every tree, documents of a region are sorted by the deeper values of
      the order, and each is paired with the next ``ahead``.  Regions of more than
      ``crowd`` documents are divided at a greater depth.
    * Pairs whose sketches disagree are dropped: at 128 hashes, 0.6 lies over
      five standard deviations below a similarity of 0.8.
    * Each document's two likeliest pairs are confirmed first.  Of the others,
      only those that would join two components still matter, and all of them
      are confirmed as well.
    * Documents that then stand outside their region's largest component are
      compared with its members that have most links, which settles copies of
      one original, and those still outside with all of its members.  Finer
      sketches drop pairs over 0.08, four standard deviations, below ``similarity``.

    A pair at exactly 0.8 meets in no region with a probability of 5 in 100,000.
    Null texts and texts without words have no shingles and no links.  An empty
    table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = scratch(narrow.mapInArrow(_sign(size), "id long, n long, digest binary, sketch binary, regions array<long>, deeper array<long>"),
                     "near-dedup-signatures")
    classes = scratch(signed.filter("n > 0").groupBy("digest").agg(F.min("id").alias("class")), "near-dedup-classes")
    nodes = signed.join(classes, F.col("id") == F.col("class"), "left_semi").dropDuplicates(["id"])

    forest = scratch(nodes.select("id", F.inline(F.arrays_zip("regions", "deeper")).alias("region", "deeper")), "near-dedup-forest")
    crowded = forest.groupBy("region").count().filter(F.col("count") > crowd).select("region", F.lit(True).alias("crowded"))
    forest = forest.join(crowded, "region", "left").withColumn("part", F.when(F.col("crowded"), F.col("deeper")).otherwise(0))
    order = Window.partitionBy("region", "part").orderBy("deeper", "id")
    pairs = (forest.select("id", F.array_compact(F.array(*[F.lead("id", k).over(order) for k in range(1, ahead + 1)])).alias("next"))
             .select("id", F.explode("next").alias("next"))
             .select(F.greatest("id", "next").alias("a"), F.least("id", "next").alias("b")).distinct())
    likely = scratch(_with_both(pairs, nodes.select("id", "sketch"), "sketch")
                     .mapInArrow(_likely(similarity / 100 - 0.2), "a long, b long, agree double"), "near-dedup-pairs")

    ends = likely.select("a", "b", "agree", F.explode(F.array("a", "b")).alias("end"))
    best = Window.partitionBy("end").orderBy(F.desc("agree"), "a", "b")
    first = ends.withColumn("nth", F.row_number().over(best)).filter("nth <= 2").select("a", "b").distinct()
    # In smaller regions, all pairs are neighbours.
    wide = forest.groupBy("region").count().filter(F.col("count") > ahead + 1).select("region")
    inside = scratch(forest.join(wide, "region").select("region", "id"), "near-dedup-regions")
    needed = ends.select(F.col("end").alias("id")).unionByName(inside.select("id")).distinct()
    sets = scratch(narrow.join(needed.hint("merge"), "id", "left_semi").mapInArrow(_sets(size), "id long, n long, found binary, sketch binary, regions array<long>").dropDuplicates(["id"]),
                   "near-dedup-sets")
    links = scratch(_with_both(first, sets, "found").mapInArrow(_confirm(similarity), "a long, b long"), "near-dedup-links")
    known = scratch(components(links), "near-dedup-components")

    def apart(pairs: DataFrame) -> DataFrame:
        named = pairs.join(known.toDF("a", "ca"), "a", "left").join(known.toDF("b", "cb"), "b", "left")
        return named.filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")

    others = apart(likely.select("a", "b")).join(first, ["a", "b"], "left_anti")
    more = _with_both(others, sets, "found").mapInArrow(_confirm(similarity), "a long, b long")

    # Copies of one original may resemble only that.  It has the most links, so it is among the members picked here.
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    central = (inside.join(degree, "id").groupBy("region", F.expr("pmod(xxhash64(id), 16)").alias("nth"))
               .agg(F.max(F.struct("links", "id"))["id"].alias("id")).select("region", "id", F.lit(True).alias("told")))
    near = _members(inside, known).join(central, ["region", "id"], "left").withColumn("told", F.coalesce("told", F.lit(False)))
    more = more.unionByName(_links_in_regions(near, sets, similarity, block))
    known = scratch(components(known.toDF("a", "b").unionByName(more)), "near-dedup-components")
    rest = _links_in_regions(_members(inside, known).withColumn("told", F.lit(True)), sets, similarity, block)
    known = components(known.toDF("a", "b").unionByName(rest))

    member = (signed.select("id", "n", "digest").join(classes, "digest", "left")
              .select("id", "n", F.when(F.col("n") > 0, F.col("class")).otherwise(F.col("id")).alias("class")))
    component = F.coalesce("component", "class")
    return (member.join(known.toDF("class", "component"), "class", "left")
            .select("id", F.col("n").alias("n_shingles"), component.alias("component"), (component == F.col("id")).alias("kept")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many pairs of words it has, its group of near duplicates and whether it stays."""
    found = near_duplicates(read_table(spark, root, "documents"), size=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")

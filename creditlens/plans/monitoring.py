"""Checks before and after a model goes live: version comparison, drift, own data against supplied fields, comment language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.operators import features as feat
from creditlens.operators import transactions as tx
from creditlens.operators.risk import label_risk
from creditlens.operators.scoring import THRESHOLD
from creditlens.operators.snapshots import SNAPSHOT_KEY, with_period_changes
from creditlens.plans.cardfeed import counted_txns
from creditlens.plans.risk import DEFAULT_MODEL, load_risk_model, valid_current, with_probability
from creditlens.session import work_dir
from creditlens.sources.sinks import write_and_read, write_table
from creditlens.sources.tables import SCHEMAS, read_table


def model_version_comparison(spark: SparkSession, root: str, old_version: str = "risk_gbt_v1", new_version: str = DEFAULT_MODEL,
                             old_dir: str | None = None, new_dir: str | None = None) -> DataFrame:
    """Per quarter, whose risk label would change with another model version, and by how much the scores move.

    A trained version is found in the folder of models ``old_dir`` or ``new_dir``.
    """
    scored = valid_current(spark, root)
    for name, version, folder in (("__old", old_version, old_dir), ("__new", new_version, new_dir)):
        scored = with_probability(scored, load_risk_model(spark, root, version, model_dir=folder), name)
    old, new = F.col("__old") > THRESHOLD, F.col("__new") > THRESHOLD
    return scored.groupBy("quarter_order").agg(
        F.count("*").alias("snapshots"), F.count_if(old & new).alias("both_flagged"), F.count_if(old & ~new).alias("only_old"),
        F.count_if(~old & new).alias("only_new"), F.count_if(~old & ~new).alias("neither"),
        F.avg("__old").alias("mean_old"), F.avg("__new").alias("mean_new"), F.max(F.abs(F.col("__new") - F.col("__old"))).alias("largest_change"))


RANGES = 200


def decile_cuts(counts: DataFrame, groups: list[str]) -> DataFrame:
    """``cuts``: for k = 1 to 9, the smallest ``value`` of a group with at least k tenths of its rows at or below; equal ones once.

    ``counts`` has each value of a group once, with its number of rows in
    ``times``.  Approximate quantiles divide the values into ranges, which are
    ranked apart, so the exact cut points need no task that sees a whole group.
    """
    about = counts.groupBy(*groups).agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 10 * RANGES).alias("about"),
                                        F.sum("times").alias("total"))
    ranged = counts.join(about, groups).withColumn("range", F.size(F.filter("about", lambda x: x < F.col("value")))).drop("about")
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*groups, "range").agg(F.sum("times").alias("in_range"))
               .select(*groups, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("offset")))
    inside = Window.partitionBy(*groups, "range").orderBy("value")
    upto = ranged.withColumn("upto", F.sum("times").over(inside)).join(offsets, [*groups, "range"])
    share = 10 * (F.col("upto") + F.col("offset"))
    cuts = F.array(*[F.min(F.when(share >= k * F.col("total"), F.col("value"))) for k in range(1, 10)])
    return upto.groupBy(*groups).agg(F.array_distinct(cuts).alias("cuts"))


def stability_index(own: Column, base: Column, bins: Column) -> Column:
    """Population stability index of two maps from bin to share; a missing bin counts as 0.0001."""
    def share(of: Column, k: Column) -> Column:
        return F.coalesce(F.try_element_at(of, k), F.lit(0.0001))

    return F.aggregate(F.sequence(F.lit(0), bins), F.lit(0.0), lambda s, k: s + (share(own, k) - share(base, k)) * F.log(share(own, k) / share(base, k)))


def model_drift_report(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Per model version, quarter and feature, how far scored snapshots have moved from the quarter the version was fitted on.

    Snapshots are counted by bin before anything is shuffled.  A version without
    snapshots in its fitting quarter gives no rows.
    """
    valid, parts = valid_current(spark, root), []
    fits = read_table(spark, root, "model_fits").filter("fit_quarter_order is not null").collect()
    for version, fitted in sorted((r.model_version, r.fit_quarter_order) for r in fits):
        model = load_risk_model(spark, root, version, model_dir=model_dir)
        inputs = {n: c for n, c in feat.feature_columns(valid, model.lookup).items() if n not in ("BAS_YH", "quarter_order")}
        pairs = [F.struct(F.lit(n).alias("feature"), c.cast("double").alias("value")) for n, c in inputs.items()]
        pairs.append(F.struct(F.lit("probability").alias("feature"), F.col("probability").alias("value")))
        parts.append(with_probability(valid, model).select(
            F.lit(version).alias("model_version"), F.lit(fitted).alias("fitted"), "quarter_order", F.inline(F.array(*pairs))))
    if not parts:
        return spark.createDataFrame([], "model_version string, quarter_order int, feature string, snapshots long, psi double")
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    groups = ["model_version", "feature"]
    values = write_and_read(values.groupBy(*groups, "fitted", "quarter_order", "value").agg(F.count("*").alias("times")), work_dir(spark, "drift-values"))
    cuts = decile_cuts(values.filter("quarter_order = fitted"), groups)
    binned = (values.join(cuts, groups).withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
              .groupBy(*groups, "fitted", "quarter_order", F.size("cuts").alias("bins"), "bin").agg(F.sum("times").alias("n")))
    quarters = binned.groupBy(*groups, "fitted", "quarter_order", "bins").agg(
        F.sum("n").alias("snapshots"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    shares = quarters.withColumn("shares", F.transform_values("counts", lambda _, n: n / F.col("snapshots")))
    fitted_shares = shares.filter("quarter_order = fitted").select(*groups, F.col("shares").alias("base"))
    return shares.join(fitted_shares, groups).select(
        "model_version", "quarter_order", "feature", "snapshots", stability_index(F.col("shares"), F.col("base"), F.col("bins")).alias("psi"))


def score_from_card_feed(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL, out_dir: str | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Each snapshot's score as supplied, and with spending and trend fields computed from the bank's own data.

    Writes the rebuilt snapshots in the layout of ``quarter_snapshots``.
    Spending is 0 in quarters without a card transaction.
    """
    out_dir = out_dir or work_dir(spark, "score_from_card_feed")
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)

    def labelled(df: DataFrame, name: str) -> DataFrame:
        return (label_risk(with_probability(df, model), model.version)
                .withColumnsRenamed({"delinquency_probability": f"{name}_probability", "delinquency_label": f"{name}_label"})
                .drop("probability", "threshold", "model_version"))

    feed = tx.quarterly_spend(counted_txns(spark, root)).drop("BAS_YH")
    spending = [c for c in feed.columns if c not in SNAPSHOT_KEY]
    feed = feed.select(*SNAPSHOT_KEY, *[F.col(c).alias(f"__{c}") for c in spending], F.lit(True).alias("has_feed"))
    own = with_period_changes(labelled(valid_current(spark, root), "supplied")).join(feed, SNAPSHOT_KEY, "left")
    own = own.withColumns({c: F.coalesce(f"__{c}", F.lit(0).cast("decimal(18,4)")) for c in spending} | {"has_feed": F.coalesce("has_feed", F.lit(False))})
    own = write_and_read(own.drop(*[f"__{c}" for c in spending]), f"{out_dir}/compared")
    write_table(own.select(*SCHEMAS["quarter_snapshots"].names), f"{out_dir}/quarter_snapshots")
    return labelled(own, "rebuilt").select(
        *SNAPSHOT_KEY, "has_feed", "supplied_probability", "supplied_label", "rebuilt_probability", "rebuilt_label")


def reply_language_check(spark: SparkSession, root: str) -> DataFrame:
    """Per kind, how many sent comments are not one or two Korean sentences.

    Letters of the Hangul script are Korean, also decomposed ones.  A sentence
    ends at full stops, exclamation or question marks before white space or the
    end of the text; parts without a letter or digit are no sentences.
    """
    comments = read_table(spark, root, "sent_comments").filter("comment is not null")
    korean, other = F.col("comment").rlike(r"[\p{L}&&\p{IsHangul}]"), F.col("comment").rlike(r"[\p{L}&&\P{IsHangul}]")
    sentences = F.size(F.filter(F.split("comment", r"(?U)[.!?]+(?=\s|\z)"), lambda s: s.rlike(r"[\p{L}\p{Nd}]")))
    wrong = ~sentences.between(1, 2)
    counts = comments.groupBy("kind").agg(
        F.count("*").alias("comments"), F.count_if(~korean).alias("no_korean"), F.count_if(korean & other).alias("mixed_script"),
        F.count_if(wrong).alias("wrong_length"), F.count_if(~korean | other | wrong).alias("failed"))
    return counts.withColumn("failed_share", F.col("failed") / F.col("comments"))

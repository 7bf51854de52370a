"""Portfolio reports over predictions, model evaluation and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.functions.metrics import roc_auc
from creditlens.operators.scoring import THRESHOLD
from creditlens.plans.risk import (
    DEFAULT_MODEL, latest_predictions, load_risk_model, predictions, valid_current, with_probability,
)
from creditlens.sources.encodings import invert_encoding_docs
from creditlens.sources.tables import read_table

REASONS = ["LOW_RISK", "HIGH_SPENDING", "LOW_LIQUIDITY", "MODERATE_RISK"]


def portfolio_risk_by_quarter(spark: SparkSession, root: str,
                              model_version: str = DEFAULT_MODEL,
                              model_dir: str | None = None) -> DataFrame:
    """Per quarter: scored snapshots, flagged count, mean rounded probability, reason counts."""
    p = predictions(spark, root, model_version, model_dir=model_dir)
    return p.groupBy("quarter_order").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum("delinquency_label").cast("long").alias("flagged"),
        F.avg("delinquency_probability").alias("mean_probability"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r.lower()) for r in REASONS])


def risk_score_histogram(spark: SparkSession, root: str,
                         model_version: str = DEFAULT_MODEL,
                         model_dir: str | None = None) -> DataFrame:
    """Rounded probabilities per quarter in ten equal-width bins (1.0 falls in bin 9)."""
    p = predictions(spark, root, model_version, model_dir=model_dir)
    bin_ = F.least(F.floor(F.col("delinquency_probability") * 10), F.lit(9)).cast("int")
    return p.groupBy("quarter_order", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("delinquency_label").cast("long").alias("flagged"))


def risk_migration(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                   model_dir: str | None = None) -> DataFrame:
    """Label moves of customers scored in consecutive quarters q and q + 1."""
    p = predictions(spark, root, model_version, model_dir=model_dir).select(
        "customer_id", "quarter_order", "delinquency_label")
    nxt = p.select("customer_id", (F.col("quarter_order") - 1).alias("quarter_order"),
                   F.col("delinquency_label").alias("to_label"))
    moves = p.join(nxt, ["customer_id", "quarter_order"])
    return moves.groupBy("quarter_order", F.col("delinquency_label").alias("from_label"),
                         "to_label").agg(F.count(F.lit(1)).alias("customers"))


def reason_by_peer_group(spark: SparkSession, root: str,
                         model_version: str = DEFAULT_MODEL,
                         model_dir: str | None = None) -> DataFrame:
    """Latest risk reasons counted per peer group (borrowers only; null group kept)."""
    latest = latest_predictions(spark, root, model_version, model_dir=model_dir)
    borrowers = read_table(spark, root, "borrowers").select("customer_id", "peer_group")
    return (latest.join(borrowers, "customer_id")
            .groupBy("peer_group", "reason").agg(F.count(F.lit(1)).alias("customers")))


def loan_risk_watchlist(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                        top: int = 100,
                        model_dir: str | None = None) -> DataFrame:
    """The active loans with the most remaining principal among currently flagged customers.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``top`` rows per partition; ranks are numbered over those rows.
    """
    latest = latest_predictions(spark, root, model_version, model_dir=model_dir).filter(
        F.col("delinquency_label") == 1).select("customer_id", "delinquency_probability")
    loans = read_table(spark, root, "loan_accounts").filter(F.col("status") == "ACTIVE").select(
        "loan_id", "customer_id", "remaining_principal")
    ordered = loans.join(latest, "customer_id").orderBy(
        F.col("remaining_principal").desc(), F.col("loan_id").asc()).limit(top)
    w = Window.orderBy(F.col("remaining_principal").desc(), F.col("loan_id").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "loan_id",
                          "customer_id", "remaining_principal", "delinquency_probability")


def _labelled_scores(spark: SparkSession, root: str, versions: list[str], model_dir: str | None = None) -> DataFrame:
    valid = valid_current(spark, root).filter(F.col("is_delinquent").isNotNull())
    frames = []
    for v in versions:
        model = load_risk_model(spark, root, v, model_dir=model_dir)
        frames.append(with_probability(valid, model).select(
            F.lit(v).alias("model_version"), "is_delinquent", "probability"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def evaluate_risk_model(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every stored model version against observed delinquency: counts, precision, recall, AUC."""
    versions = sorted(r[0] for r in read_table(spark, root, "model_trees")
                      .select("model_version").distinct().collect())
    scores = _labelled_scores(spark, root, versions)
    flagged = F.col("probability") > threshold
    pos = F.col("is_delinquent") == 1
    # Counting from the list of versions gives each its row, also without a labelled snapshot.
    listed = spark.createDataFrame([(v,) for v in versions], "model_version string")
    counts = listed.join(scores, "model_version", "left").groupBy("model_version").agg(
        F.count("probability").alias("rows"),
        F.count(F.when(pos, 1)).alias("positives"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.count(F.when(flagged & pos, 1)).alias("true_positives"))
    counts = counts.withColumns({
        "precision": F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")),
        "recall": F.when(F.col("positives") > 0, F.col("true_positives") / F.col("positives")),
    })
    return counts.join(roc_auc(scores, "probability", "is_delinquent", ["model_version"]),
                       "model_version", "left")


def threshold_sweep(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                    model_dir: str | None = None) -> DataFrame:
    """Flagged counts, precision and recall of one model version at thresholds 0.05 ... 0.95."""
    scores = _labelled_scores(spark, root, [model_version], model_dir)
    grid = F.array(*[F.lit(round(0.05 * i, 2)) for i in range(1, 20)])
    pos = F.col("is_delinquent") == 1
    # Scores are counted once by how many thresholds they exceed; those few counts are then added up per threshold.
    above = F.size(F.filter(grid, lambda t: F.col("probability") > t))
    counts = scores.groupBy(above.alias("above")).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(pos, 1)).alias("pos"))
    none = spark.range(1).select(F.lit(0).alias("above"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("pos"))
    swept = counts.unionByName(none).select("*", F.posexplode(grid).alias("place", "threshold"))
    flagged = F.col("above") > F.col("place")
    per = swept.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("rows")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("true_positives"),
        F.sum("pos").alias("positives"))
    return per.select(
        "threshold", "flagged", "true_positives",
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("true_positives") / F.col("positives")).alias("recall"))


def encoding_version_diff(spark: SparkSession, root: str, old_version: str = "risk_gbt_v1",
                          new_version: str = DEFAULT_MODEL) -> DataFrame:
    """Labels added, removed or recoded per feature between two dictionary versions."""
    inv = invert_encoding_docs(read_table(spark, root, "encoding_docs"))
    old = inv.filter(F.col("model_version") == old_version).select(
        "feature", "label", F.col("code").alias("old_code"))
    new = inv.filter(F.col("model_version") == new_version).select(
        "feature", "label", F.col("code").alias("new_code"))
    both = old.join(new, ["feature", "label"], "full_outer")
    change = (F.when(F.col("old_code").isNull(), "ADDED")
              .when(F.col("new_code").isNull(), "REMOVED")
              .when(F.col("old_code") != F.col("new_code"), "RECODED")
              .otherwise("SAME"))
    return both.select("feature", "label", "old_code", "new_code", change.alias("change"))


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct customers per customer-keyed table without a borrower record."""
    borrowers = read_table(spark, root, "borrowers").select("customer_id").distinct()
    parts = []
    for name in ["card_txns", "quarter_snapshots", "loan_accounts", "scenario_changes"]:
        # Count rows per customer first: a customer holding a large share of a
        # table collapses map-side to one row before the anti-join shuffles.
        per_customer = (read_table(spark, root, name).groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("n")))
        orphans = per_customer.join(borrowers, "customer_id", "left_anti")
        parts.append(orphans.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_customers")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarter_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quarter labels of valid snapshots that a model version's dictionary does not code.

    Such labels (other spellings such as ``2022q3`` or quarters after the
    model was fitted) silently encode to -1; this report counts them per
    version so that data or dictionary can be fixed.  Snapshots are counted
    per label first; the model versions (a short list of artifacts) are then
    attached to each label as a literal array, and coded labels are removed
    with an anti-join on the small dictionary rows.
    """
    docs = read_table(spark, root, "encoding_docs")
    versions = sorted(r[0] for r in docs.select("model_version").distinct().collect())
    labels = (valid_current(spark, root).groupBy(F.col("BAS_YH").alias("label"))
              .agg(F.count(F.lit(1)).alias("snapshots"),
                   F.countDistinct("customer_id").alias("customers")))
    per_version = labels.withColumn("model_version",
                                    F.explode(F.array(*[F.lit(v) for v in versions])))
    coded = (invert_encoding_docs(docs).filter(F.col("feature") == "BAS_YH")
             .select("model_version", "label"))
    return per_version.join(coded, ["model_version", "label"], "left_anti").select(
        "model_version", "label", "snapshots", "customers")

"""Risk scoring jobs: current snapshots -> validated -> features -> scores -> predictions.

Scoring is a chain of projections over the validated snapshots, so all that
follows the snapshot merge runs in one stage without a shuffle.  Only the model node table and its
dictionary are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.operators import features as feat
from creditlens.operators import scoring
from creditlens.operators.contributions import contributions
from creditlens.operators.risk import explain_risk, label_risk, spending_ratio
from creditlens.operators.snapshots import (
    SNAPSHOT_KEY, base_snapshots, period_changes, upsert_snapshots,
    valid_snapshots, validate_snapshots,
)
from creditlens.session import tune_for_scoring, work_dir
from creditlens.sources.encodings import encoding_lookup, read_encodings as invert_doc
from creditlens.sources.sinks import write_and_read, write_table
from creditlens.sources.stored import StoredTables
from creditlens.sources.tables import SCHEMAS, read_table

DEFAULT_MODEL = "risk_gbt_v2"
PREDICTION_COLUMNS = ["customer_id", "quarter_order", "BAS_YH", "delinquency_probability",
                      "delinquency_label", "threshold", "model_version", "reason",
                      "spending_ratio", "explanation"]


@dataclass
class RiskModel:
    """A scoring model version: its trees, its dictionary and its ordered feature list."""

    version: str
    trees: scoring.TreeModel
    lookup: dict[str, dict[str, int]]

    @property
    def names(self) -> list[str]:
        return feat.feature_names(self.lookup)


_MODELS: dict[tuple[str, str, str], RiskModel] = {}


def load_risk_model(spark: SparkSession, root: str, version: str = DEFAULT_MODEL,
                    trees: DataFrame | None = None, docs: DataFrame | None = None,
                    model_dir: str | None = None) -> RiskModel:
    """Collect a model version (trees and dictionary) once per application, folder and version.

    Stored model versions are immutable artifacts, so a loaded model is reused
    by later jobs of the same application instead of being collected again.
    ``model_dir`` is the ``out_dir`` of the training that made the version;
    without it the version is one of those among the input tables.
    """
    tune_for_scoring(spark)
    if model_dir is not None:
        stored = StoredTables(spark, f"{model_dir.rstrip('/')}/{version}")
        trees, docs = (stored.read(name, SCHEMAS[name]) for name in ("model_trees", "encoding_docs"))
    key = (spark.sparkContext.applicationId, root, version)
    if trees is None and docs is None and key in _MODELS:
        return _MODELS[key]
    trees_df = trees if trees is not None else read_table(spark, root, "model_trees")
    docs_df = docs if docs is not None else read_table(spark, root, "encoding_docs")
    model = RiskModel(version, scoring.load_tree_model(trees_df, version),
                      encoding_lookup(invert_doc(docs_df, version)))
    if trees is None and docs is None:
        _MODELS[key] = model
    return model


def features_array(df: DataFrame, model: RiskModel) -> str:
    """SQL text of a snapshot's model input as one array of float32 values."""
    return f"array({', '.join(feat.features_sql(df, model.lookup).values())})"


def with_probability(df: DataFrame, model: RiskModel, out: str = "probability",
                     margin_out: str | None = None) -> DataFrame:
    """Add the unrounded delinquency probability of each row of a snapshot-shaped frame."""
    name = margin_out or "__margin"
    walk = scoring.walk_of(model.trees, model.names)
    scored = df.withColumn(name, F.expr(scoring.margin_sql(walk, features_array(df, model))))
    scored = scored.withColumn(out, scoring.probability(name))
    return scored if margin_out else scored.drop(name)


def score(df: DataFrame, model: RiskModel, out: str = "probability") -> DataFrame:
    return with_probability(df, model, out)


# ---------------------------------------------------------------- stages

def current_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return upsert_snapshots(read_table(spark, root, "quarter_snapshots"))


def merge_snapshot_load(spark: SparkSession, table: str, load: DataFrame) -> DataFrame:
    """Merge a snapshot load into the current snapshot table at ``table`` and return it.

    Later ``loaded_at`` wins per (customer, quarter).  Re-running a load changes
    nothing, and only quarters with new or restated rows are written again.
    """
    stored = StoredTables(spark, table)
    stored.merge("snapshots", load, SNAPSHOT_KEY, "loaded_at", "quarter_order").unpersist()
    stored.commit()
    return stored.read("snapshots", load.schema)


def validated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return validate_snapshots(current_snapshots(spark, root))


def valid_current(spark: SparkSession, root: str) -> DataFrame:
    return valid_snapshots(validated_snapshots(spark, root))


def predict(valid: DataFrame, model: RiskModel) -> DataFrame:
    """Prediction records with reasons for every row of a valid snapshot frame."""
    scored = score(valid, model)
    labelled = label_risk(scored, model.version)
    return explain_risk(labelled)


def predictions(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                model_dir: str | None = None) -> DataFrame:
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    return predict(valid_current(spark, root), model).select(*PREDICTION_COLUMNS)


# ---------------------------------------------------------------- queries

def snapshot_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge all snapshot loads into the stored current table: one row per customer and quarter, the latest load winning."""
    out_dir = out_dir or work_dir(spark, "snapshot_upsert")
    merged = merge_snapshot_load(spark, f"{out_dir}/snapshots", read_table(spark, root, "quarter_snapshots"))
    return merged.select("customer_id", "quarter_order", "BAS_YH", "TOT_USE_AM", "balance", "salary", "is_delinquent", "loaded_at")


def snapshot_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sort current snapshots into a validated table and a quarantine, which also names the required fields that are missing.

    They are the partitions ``valid=true`` and ``valid=false`` of one table.  Returns the result for every snapshot.
    """
    out_dir = out_dir or work_dir(spark, "snapshot_validation")
    checked = write_and_read(validated_snapshots(spark, root), f"{out_dir}/checked", ["valid"])
    # A partition's value is read back as text.
    return checked.select("customer_id", "quarter_order", F.col("valid").cast("boolean").alias("valid"), "errors", "salary_diff")


def period_change_features(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-on-quarter change of salary, balance and principals per valid snapshot."""
    return period_changes(valid_current(spark, root))


def read_encodings(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """A model version's dictionary inverted to (feature, label, code)."""
    return invert_doc(read_table(spark, root, "encoding_docs"), model_version)


def encode_categories(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                      model_dir: str | None = None) -> DataFrame:
    """Quarter labels of valid snapshots replaced by dictionary codes (-1 when unseen)."""
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    valid = valid_current(spark, root)
    return feat.encode_categories(valid, model.lookup).select(
        "customer_id", "quarter_order", F.col("BAS_YH_code").cast("int").alias("BAS_YH_code"))


def prepare_features(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                     model_dir: str | None = None) -> DataFrame:
    """The ordered float32 model input of every valid snapshot."""
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    return feat.prepare_features(valid_current(spark, root), model.lookup)


def score_risk(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
               model_dir: str | None = None) -> DataFrame:
    """Margin and unrounded probability of every valid snapshot."""
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    scored = with_probability(valid_current(spark, root), model, "probability", "margin")
    return scored.select("customer_id", "quarter_order", "margin", "probability")


def prediction_contributions(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                             model_dir: str | None = None) -> DataFrame:
    """How much each feature raised or lowered each valid snapshot's margin, strongest first.

    ``base`` is the mean margin of all valid snapshots; with a snapshot's
    contributions it adds up to the snapshot's own margin.
    """
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    walk, valid = scoring.walk_of(model.trees, model.names), valid_current(spark, root)
    reached = valid.select(*SNAPSHOT_KEY, F.expr(scoring.reached_leaves_sql(walk, features_array(valid, model))).alias("leaves"))
    stored = write_and_read(reached, work_dir(spark, "prediction_contributions"))  # read twice
    return contributions(stored, walk, model.names, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "feature", "contribution", "base", "rank")


def label_risk_query(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                     model_dir: str | None = None) -> DataFrame:
    """Prediction fields (rounded probability, label, threshold, version) per valid snapshot."""
    scored = score_risk(spark, root, model_version, model_dir=model_dir)
    return label_risk(scored, model_version).select(
        "customer_id", "quarter_order", "delinquency_probability", "delinquency_label",
        "threshold", "model_version")


def risk_spending_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Spending-to-salary ratio of each valid snapshot, as used to explain predictions."""
    return valid_current(spark, root).select(
        "customer_id", "quarter_order",
        spending_ratio("TOT_USE_AM", "salary").alias("spending_ratio"))


def explain_risk_query(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                       model_dir: str | None = None) -> DataFrame:
    """Reason code, ratio percent and explanation of each prediction."""
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    return predict(valid_current(spark, root), model).select(
        "customer_id", "quarter_order", "reason", "ratio_pct", "explanation")


def feature_importance(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                       k: int = 38) -> DataFrame:
    """Features of a model version ranked by mean split gain (top k)."""
    splits = (read_table(spark, root, "model_trees")
              .filter((F.col("model_version") == model_version) & F.col("feature").isNotNull())
              .dropDuplicates(["tree", "node"]))
    per_feature = splits.groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), F.avg("gain").alias("mean_gain"))
    # One row per distinct feature of one model: a small, bounded window.
    w = Window.orderBy(F.col("mean_gain").desc(), F.col("feature").asc())
    return (per_feature.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("feature", "splits", "mean_gain", "rank"))


def risk_scoring_job(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                     out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score every current, valid snapshot and write predictions; quarantine invalid snapshots.

    Writes ``validated``, ``quarantine`` and ``predictions`` tables under
    ``out_dir`` and returns the prediction table as read back.
    """
    out_dir = out_dir or work_dir(spark, "risk_scoring_job")
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    validated = write_and_read(validated_snapshots(spark, root), f"{out_dir}/validated")
    write_table(validated.filter(~F.col("valid")), f"{out_dir}/quarantine")
    valid = valid_snapshots(validated)
    preds = predict(valid, model).select(*PREDICTION_COLUMNS)
    return write_and_read(preds, f"{out_dir}/predictions")


def latest_customer_risk_from(preds: DataFrame) -> DataFrame:
    """Each customer's prediction for the highest scored quarter (map-side combinable)."""
    packed = F.max(F.struct("quarter_order", *[c for c in PREDICTION_COLUMNS
                                               if c not in ("customer_id", "quarter_order")]))
    return (preds.groupBy("customer_id").agg(packed.alias("p"))
            .select("customer_id", "p.*"))


def latest_predictions(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL, model_dir: str | None = None) -> DataFrame:
    """Prediction records of each customer's latest valid snapshot; earlier ones are not scored."""
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    return predict(base_snapshot_frame(spark, root), model).select(*PREDICTION_COLUMNS)


def latest_customer_risk(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL, model_dir: str | None = None) -> DataFrame:
    """Each customer's prediction for their latest valid quarter."""
    return latest_predictions(spark, root, model_version, model_dir).select(
        "customer_id", "quarter_order", "delinquency_probability", "delinquency_label", "reason")


def base_snapshot_frame(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest valid snapshot: the base of what-if analysis."""
    return base_snapshots(valid_current(spark, root))



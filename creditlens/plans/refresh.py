"""Operational jobs: daily refresh, incremental re-scoring and prediction export.

Tables are plain Parquet folders written through Spark's commit protocol.  A
stage counts as finished when its ``_SUCCESS`` marker exists, so a stopped run
resumes after the last finished stage, and re-running a finished stage writes
the same rows again.  Scores that are kept current are a log by load: a load
writes only the keys it changed (including deletions), and the current view
is the latest entry per key, so unchanged keys are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.snapshots import SNAPSHOT_KEY, latest_by_key, upsert_snapshots, \
    valid_snapshots, validate_snapshots
from creditlens.plans import whatif
from creditlens.plans.risk import (
    DEFAULT_MODEL, PREDICTION_COLUMNS, latest_customer_risk_from, load_risk_model, predict,
    predictions,
)
from creditlens.session import work_dir
from creditlens.sources.records import write_results
from creditlens.sources.sinks import read_latest, stage
from creditlens.sources.stored import StoredTables, in_loads
from creditlens.sources.tables import read_table

STAGES = ["current_snapshots", "quarantine", "predictions", "what_if", "latest_risk"]


def input_state(spark: SparkSession, root: str) -> str:
    """A fingerprint of the snapshots and scenarios: it differs as soon as a row is added or changed."""
    state = []
    for name in ("quarter_snapshots", "scenario_changes"):
        table = read_table(spark, root, name)
        row = F.xxhash64(*table.columns).cast("decimal(20,0)")
        state += table.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return "_".join(str(x) for x in state).replace("-", "m")


def daily_risk_refresh(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                       out_dir: str | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Apply snapshots and scenarios, re-score, refresh what-if and latest-risk tables.

    Returns one row per stage with the number of rows its table holds.  Each
    state of the input and each model version has a run of its own below
    ``out_dir``: a stopped run resumes, and new data or another model starts a
    new one.
    """
    out_dir = out_dir or work_dir(spark, "daily_risk_refresh")
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    run_dir = f"{out_dir}/model={model_version}/input={input_state(spark, root)}"
    path = {s: f"{run_dir}/{s}" for s in STAGES}

    def run(name: str, build) -> DataFrame:
        return stage(spark, path[name], build)

    current = run("current_snapshots",
                  lambda: upsert_snapshots(read_table(spark, root, "quarter_snapshots")))
    validated = validate_snapshots(current)
    run("quarantine", lambda: validated.filter(~F.col("valid")))
    preds = run("predictions",
                lambda: predict(valid_snapshots(validated), model).select(*PREDICTION_COLUMNS))

    def build_what_if() -> DataFrame:
        base = latest_by_key(valid_snapshots(validated), ["customer_id"], "quarter_order")
        base = whatif.with_probability(base, model, "__p")
        base = base.withColumn("base_risk_score", whatif.round_double("__p", 4)).drop("__p")
        sums = whatif.sum_changes(spark, root)
        return whatif.what_if_frame(base, sums, model).select(*whatif.WHAT_IF_COLUMNS)

    run("what_if", build_what_if)
    run("latest_risk", lambda: latest_customer_risk_from(preds))
    counts = None
    for name in STAGES:
        c = read_latest(spark, path[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


SCORE_LOG = ("customer_id long, quarter_order int, delinquency_probability double, delinquency_label int, "
             "loaded_at timestamp, deleted boolean, load_id long")


def incremental_rescoring(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                          cutoffs: list[int] | None = None, out_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Apply snapshot loads in time order, re-scoring only new or restated customer quarters.

    ``cutoffs`` are ``loaded_at`` instants in epoch microseconds; load ``i``
    holds rows loaded after cut-off ``i-1`` and up to cut-off ``i``.  After
    each load the prediction view equals a full scoring of the snapshots
    loaded so far.  A load's snapshots, scores and time are committed together,
    so a run that stops is continued as if its last load had not begun.  Rows
    that arrive later with an earlier time are applied by the next run.  Each
    model version has its own tables below ``out_dir``.
    """
    tables = StoredTables(spark, f"{out_dir or work_dir(spark, 'incremental_rescoring')}/model={model_version}")
    model = load_risk_model(spark, root, model_version, model_dir=model_dir)
    snapshots = read_table(spark, root, "quarter_snapshots")
    for upto, load in in_loads(snapshots, "loaded_at", cutoffs, tables.marked("applied")):
        changed = tables.merge("snapshots", load, SNAPSHOT_KEY, "loaded_at", "quarter_order")
        validated = validate_snapshots(changed)
        scored = predict(valid_snapshots(validated), model).withColumn("deleted", F.lit(False))
        gone = validated.filter(~F.col("valid")).select(*SNAPSHOT_KEY, "loaded_at", F.lit(True).alias("deleted"))
        entries = scored.select(*SNAPSHOT_KEY, "delinquency_probability", "delinquency_label", "loaded_at", "deleted").unionByName(
            gone, allowMissingColumns=True)
        if not changed.isEmpty():
            number = len(tables.parts("scores"))
            tables.put("scores", str(number), entries.withColumn("load_id", F.lit(number).cast("long")))
            tables.mark("applied", max(upto, tables.marked("applied") or upto))
            tables.commit()
        changed.unpersist()
    log = tables.read("scores", SCORE_LOG)
    return latest_by_key(log, SNAPSHOT_KEY, "load_id").filter(~F.col("deleted")).select(
        *SNAPSHOT_KEY, "delinquency_probability", "delinquency_label", "loaded_at")


def prediction_records_export(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL,
                              out_dir: str | None = None,
                              model_dir: str | None = None) -> DataFrame:
    """Write each prediction as a JSON record (numbers as numbers) and return the records read back."""
    out_dir = out_dir or work_dir(spark, "prediction_records_export")
    return write_results(predictions(spark, root, model_version, model_dir=model_dir), "prediction", f"{out_dir}/records",
                         keys=["customer_id", "BAS_YH"])

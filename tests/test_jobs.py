"""Whole jobs on the test tables: restartable stages, incremental re-scoring, round trips."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from creditlens.plans import models, refresh, risk


def test_incremental_rescoring_equals_full_scoring(spark, sf0001, scratch):
    inc = refresh.incremental_rescoring(spark, sf0001, out_dir=scratch)
    full = risk.predictions(spark, sf0001).select(
        "customer_id", "quarter_order", "delinquency_probability", "delinquency_label")
    assert sorted(map(tuple, inc.drop("loaded_at").collect())) == sorted(map(tuple, full.collect()))
    # a restart after the last load changes nothing
    again = refresh.incremental_rescoring(spark, sf0001, out_dir=scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, inc.collect()))


def test_daily_refresh_resumes_and_is_stable(spark, sf0001, scratch):
    first = {r.stage: r.rows for r in refresh.daily_risk_refresh(spark, sf0001, out_dir=scratch).collect()}
    assert list(first) == refresh.STAGES and first["predictions"] > 0
    second = {r.stage: r.rows for r in refresh.daily_risk_refresh(spark, sf0001, out_dir=scratch).collect()}
    assert first == second


def test_later_data_and_other_models_are_applied(spark, sf0001, scratch):
    """A first part of the snapshots, then all of them in the same folder, gives what a fresh run gives."""
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for name in ("scenario_changes", "encoding_docs", "model_trees"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    snapshots = spark.read.parquet(f"{sf0001}/quarter_snapshots.parquet")
    middle = snapshots.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]
    snapshots.filter(F.unix_micros("loaded_at") <= middle).write.parquet(f"{root}/quarter_snapshots.parquet")
    early = refresh.incremental_rescoring(spark, root, out_dir=out).count()
    first = refresh.daily_risk_refresh(spark, root, out_dir=out).collect()
    snapshots.filter(F.unix_micros("loaded_at") > middle).write.mode("append").parquet(f"{root}/quarter_snapshots.parquet")
    spark.catalog.clearCache()
    full = risk.predictions(spark, sf0001).select("customer_id", "quarter_order", "delinquency_probability", "delinquency_label")
    late = refresh.incremental_rescoring(spark, root, out_dir=out).drop("loaded_at").collect()
    assert early < len(late) and sorted(map(tuple, late)) == sorted(map(tuple, full.collect()))
    second = refresh.daily_risk_refresh(spark, root, out_dir=out).collect()
    fresh = refresh.daily_risk_refresh(spark, sf0001, out_dir=os.path.join(scratch, "fresh")).collect()
    assert first != second and second == fresh


def test_rows_that_arrive_late_are_scored(spark, sf0001, scratch):
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for name in ("encoding_docs", "model_trees"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    snapshots, late = spark.read.parquet(f"{sf0001}/quarter_snapshots.parquet"), F.col("customer_id") % 5 == 0
    snapshots.filter(~late).write.parquet(f"{root}/quarter_snapshots.parquet")
    early = refresh.incremental_rescoring(spark, root, out_dir=out).count()
    snapshots.filter(late).write.mode("append").parquet(f"{root}/quarter_snapshots.parquet")
    full = risk.predictions(spark, sf0001).select("customer_id", "quarter_order", "delinquency_probability", "delinquency_label")
    found = refresh.incremental_rescoring(spark, root, out_dir=out).drop("loaded_at").collect()
    assert early < len(found) and sorted(map(tuple, found)) == sorted(map(tuple, full.collect()))


def test_dictionary_round_trip_and_export(spark, sf0001, scratch):
    fitted = models.fit_encoding_dictionary(spark, sf0001, out_dir=scratch).collect()
    codes = sorted(r.code for r in fitted)
    assert codes == list(range(len(codes)))
    export = refresh.prediction_records_export(spark, sf0001, out_dir=os.path.join(scratch, "x"))
    assert export.count() == risk.predictions(spark, sf0001).count()
    records = os.path.join(scratch, "x", "records")
    folder = os.path.join(records, os.listdir(records)[0])
    lines = [line for f in os.listdir(folder) if f.endswith(".json")
             for line in open(os.path.join(folder, f)) if line.strip()]
    record = json.loads(lines[0])
    assert isinstance(record["delinquency_probability"], float)
    assert isinstance(record["delinquency_label"], int)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_merge_idempotently(spark, sf0001, scratch):
    from creditlens.plans import cardfeed
    from creditlens.sources.tables import read_table

    feed = read_table(spark, sf0001, "card_txns")
    a, b = feed.randomSplit([0.5, 0.5], seed=3)
    table = os.path.join(scratch, "txns")
    cardfeed.merge_transaction_load(spark, table, b)
    cardfeed.merge_transaction_load(spark, table, a)
    again = cardfeed.merge_transaction_load(spark, table, a)  # the same load twice
    whole = cardfeed.current_txns(spark, sf0001)
    assert _rows(again.select(*whole.columns)) == _rows(whole)

    snaps = read_table(spark, sf0001, "quarter_snapshots")
    first, second = snaps.randomSplit([0.5, 0.5], seed=4)
    stable = os.path.join(scratch, "snaps")
    risk.merge_snapshot_load(spark, stable, second)
    risk.merge_snapshot_load(spark, stable, first)
    merged = risk.merge_snapshot_load(spark, stable, first)
    assert _rows(merged) == _rows(risk.current_snapshots(spark, sf0001))


class FailingBackend:
    """Fails for every prompt whose monthly income starts with 3 (a made-up outage)."""

    model_version = "failing-1"

    def generate(self, batch, max_new_tokens=250):
        out = []
        for messages in batch:
            if "- Monthly income: 3," in messages[-1]["content"]:
                raise RuntimeError("outage")
            out.append("A made-up comment long enough to keep.")
        return out


def test_failed_comments_regenerate_without_duplicates(spark, sf0001, scratch):
    from creditlens.operators.commentary import TemplateBackend
    from creditlens.plans import commentary

    table = commentary.spending_insight_job(spark, sf0001, backend=FailingBackend(), out_dir=scratch)
    failed = table.filter(F.col("error").isNotNull()).count()
    total = table.count()
    assert failed > 0 and table.filter(F.col("error").isNull()).count() == total - failed
    redone = commentary.regenerate_failed(spark, sf0001, table, "2024-12", TemplateBackend(),
                                          os.path.join(scratch, "redone"))
    assert redone.count() == total
    assert redone.select("customer_id", "month").distinct().count() == total
    assert redone.filter(F.col("error").isNotNull()).count() == 0


def test_result_records_write_numbers(spark, scratch):
    from decimal import Decimal

    from creditlens.sources.records import write_results

    df = spark.createDataFrame([(1, Decimal("0.5"), Decimal("0.75"), 0.25, "UP: rises")],
                               "customer_id long, base_risk_score decimal(18,4), "
                               "simulated_risk_score decimal(18,4), delta double, explanation string")
    back = write_results(df, "what_if", os.path.join(scratch, "w"), keys=["customer_id"]).collect()
    assert back[0].base_risk_score == 0.5 and back[0].simulated_risk_score == 0.75
    folder = os.path.join(scratch, "w", os.listdir(os.path.join(scratch, "w"))[0])
    lines = [line for f in os.listdir(folder) if f.endswith(".json")
             for line in open(os.path.join(folder, f)) if line.strip()]
    assert json.loads(lines[0])["base_risk_score"] == 0.5

"""Physical plans: scoring stays a projection, peers are broadcast, filters reach the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from creditlens.operators import spending as sp
from creditlens.plans import risk, spending


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_a_projection(spark, sf0001, scratch):
    path = os.path.join(scratch, "valid")
    risk.valid_current(spark, sf0001).write.parquet(path)
    valid = spark.read.parquet(path)
    model = risk.load_risk_model(spark, sf0001)
    plan = plan_text(risk.predict(valid, model))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_peer_rows_are_broadcast(spark, sf0001):
    prof = spending.profiles(spark, sf0001)
    joined = sp.join_peers(sp.with_totals(prof), spark.read.parquet(os.path.join(sf0001, "peer_averages.parquet")))
    plan = plan_text(joined)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_month_filter_reaches_the_card_scan(spark, sf0001):
    plan = plan_text(spending.profiles(spark, sf0001, "2024-12").filter(F.col("month") == "2024-12"))
    assert "GreaterThanOrEqual(txn_ts" in plan and "LessThan(txn_ts" in plan

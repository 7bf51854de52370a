"""Snapshot merge, validation, base snapshots and spending ratio reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from creditlens.operators.risk import explain_risk
from creditlens.operators.snapshots import (
    base_snapshots, merge_snapshots, upsert_snapshots, validate_snapshots,
)
from creditlens.sources.tables import SCHEMAS, SNAPSHOT_FIELDS, snapshot_field_type


def snapshot(cid, q, loaded, **over):
    row = {}
    for f in SNAPSHOT_FIELDS:
        t = snapshot_field_type(f).simpleString()
        row[f] = "2022Q1" if t == "string" else (1 if t == "int" else Decimal("100"))
    row.update(customer_id=cid, quarter_order=q, is_delinquent=0,
               loaded_at=dt.datetime(2024, 1, loaded), repayment_date=None)
    row.update(over)
    return row


def frame(spark, rows):
    cols = SCHEMAS["quarter_snapshots"].fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS["quarter_snapshots"])


def test_latest_load_wins_and_merge_is_idempotent(spark):
    rows = [snapshot(1, 1, 1), snapshot(1, 1, 1),                      # exact repeat
            snapshot(1, 1, 2, TOT_USE_AM=Decimal("7")),                 # restatement
            snapshot(1, 2, 1, BAS_YH=" 2022Q2"), snapshot(2, 1, 3)]
    loads = frame(spark, rows)
    cur = upsert_snapshots(loads)
    got = {(r.customer_id, r.quarter_order): r for r in cur.collect()}
    assert len(got) == 3
    assert got[(1, 1)].TOT_USE_AM == Decimal("7")
    assert got[(1, 2)].BAS_YH == " 2022Q2"
    again = merge_snapshots(cur, loads)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cur.collect()))


def test_validation_lists_missing_required_fields_in_order(spark):
    rows = [snapshot(1, 1, 1, salary=None, AGE=None, salary_diff=None, repayment_date=None),
            snapshot(2, 1, 1)]
    v = {r.customer_id: r for r in validate_snapshots(frame(spark, rows)).collect()}
    assert v[1].errors == ["AGE", "salary"] and not v[1].valid
    assert v[2].errors == [] and v[2].valid
    assert v[1].salary_diff == Decimal("0")


def test_base_snapshot_is_latest_valid_quarter(spark):
    rows = [snapshot(1, 1, 1), snapshot(1, 5, 1), snapshot(1, 3, 1)]
    base = base_snapshots(frame(spark, rows)).collect()
    assert [(r.customer_id, r.quarter_order) for r in base] == [(1, 5)]


def test_reason_rules_and_ratio_rounding(spark):
    df = spark.createDataFrame(
        [(0, 300.0, 100.0, 50.0), (1, 505.0, 1000.0, 10.0), (1, 504.0, 1000.0, 10.0),
         (1, 500.0, 1000.0, 1000.0), (1, 5.0, 0.0, 0.0)],
        "delinquency_label int, TOT_USE_AM double, salary double, balance double")
    rows = explain_risk(df).collect()
    assert [r.spending_ratio for r in rows] == [3.0, 0.51, 0.5, 0.5, 0.0]
    assert [r.reason for r in rows] == ["LOW_RISK", "HIGH_SPENDING", "LOW_LIQUIDITY",
                                        "MODERATE_RISK", "MODERATE_RISK"]
    assert rows[0].ratio_pct == 300 and "300%" in rows[0].explanation
    assert "51%" in rows[1].explanation

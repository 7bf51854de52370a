"""Scoring queries against a plain-Python walk over the same small tables."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq

from creditlens.plans import risk
from creditlens.sources.tables import REQUIRED_SNAPSHOT_FIELDS, TREND_FIELDS

FEATURES = ["BAS_YH", "AGE", "SEX_CD", "MBR_RK", "TOT_USE_AM", "CRDSL_USE_AM", "CNF_USE_AM",
            "INTERIOR_AM", "INSUHOS_AM", "OFFEDU_AM", "TRVLEC_AM", "FSBZ_AM", "SVCARC_AM", "DIST_AM",
            "PLSANIT_AM", "CLOTHGDS_AM", "AUTO_AM", "salary", "balance", "loan_type",
            "principal_amount", "remaining_principal", "interest_rate", "interest_type",
            "repayment_method", "is_completed", "quarter_order", *TREND_FIELDS]


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def python_model(root, version="risk_gbt_v2"):
    trees = {}
    for r in _rows(root, "model_trees"):
        if r["model_version"] == version:
            trees.setdefault(r["tree"], {})[r["node"]] = r
    doc = next(r["doc"] for r in _rows(root, "encoding_docs") if r["model_version"] == version)
    codes = {label: int(code) for code, label in json.loads(doc)["BAS_YH"].items()}
    return trees, codes


def python_score(snap, trees, codes):
    x = {}
    for f in FEATURES:
        v = snap[f]
        if f == "BAS_YH":
            v = codes.get(v, -1)
        v = 0.0 if v is None else float(v)
        x[f] = np.float32(v)
    margin = 0.0
    for t in sorted(trees):
        node = trees[t][0]
        while node["feature"] is not None:
            go_yes = x[node["feature"]] < np.float32(node["threshold"])
            node = trees[t][node["yes"] if go_yes else node["no"]]
        margin += node["leaf"]
    return 1 / (1 + math.exp(-margin))


def valid_current(root):
    latest = {}
    for r in _rows(root, "quarter_snapshots"):
        key = (r["customer_id"], r["quarter_order"])
        if key not in latest or r["loaded_at"] > latest[key]["loaded_at"]:
            latest[key] = r
    return {k: r for k, r in latest.items() if all(r[f] is not None for f in REQUIRED_SNAPSHOT_FIELDS)}


def test_score_risk_matches_python_walk(spark, sf001):
    trees, codes = python_model(sf001)
    expected = {k: python_score(r, trees, codes) for k, r in valid_current(sf001).items()}
    got = {(r.customer_id, r.quarter_order): r for r in risk.score_risk(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, p in expected.items():
        assert math.isclose(got[k].probability, p, rel_tol=1e-12)
    labels = {(r.customer_id, r.quarter_order): r for r in risk.label_risk_query(spark, sf001).collect()}
    for k, p in expected.items():
        assert labels[k].delinquency_probability == round(p, 4)
        assert labels[k].delinquency_label == int(p > 0.88)


def _auc(pairs):
    """Area under the ROC curve, ties counted half (plain O(n log n) ranking)."""
    pos = [p for p, y in pairs if y == 1]
    neg = sorted(p for p, y in pairs if y != 1)
    if not pos or not neg:
        return None
    import bisect
    area = 0.0
    for p in pos:
        lo, hi = bisect.bisect_left(neg, p), bisect.bisect_right(neg, p)
        area += lo + (hi - lo) / 2
    return area / (len(pos) * len(neg))


def test_evaluate_risk_model_matches_python(spark, sf001):
    from creditlens.plans import reports

    got = {r.model_version: r for r in reports.evaluate_risk_model(spark, sf001).collect()}
    valid = [r for r in valid_current(sf001).values() if r["is_delinquent"] is not None]
    for version in ("risk_gbt_v1", "risk_gbt_v2"):
        trees, codes = python_model(sf001, version)
        pairs = [(python_score(r, trees, codes), r["is_delinquent"]) for r in valid]
        flagged = [y for p, y in pairs if p > 0.88]
        g = got[version]
        assert g.rows == len(pairs) and g.positives == sum(1 for _, y in pairs if y == 1)
        assert g.flagged == len(flagged) and g.true_positives == sum(1 for y in flagged if y == 1)
        assert math.isclose(g.auc, _auc(pairs), rel_tol=1e-12)


def test_peer_averages_and_approximate_statistics(spark, sf001):
    from collections import defaultdict
    from decimal import ROUND_HALF_EVEN, Decimal

    from creditlens.operators import spending as sp
    from creditlens.plans import cardfeed, spending

    profiles = spending.profiles(spark, sf001).collect()
    by_group = defaultdict(list)
    for p in profiles:
        by_group[p.peer_group].append(p)
    got = {r.peer_group: r for r in spending.peer_average_build(spark, sf001).collect()}
    assert set(got) == {g for g in by_group if g is not None}
    q = Decimal("0.0001")
    for g, rows in by_group.items():
        if g is None:
            continue
        assert got[g].profiles == len(rows)
        for c in sp.PROFILE_COLUMNS:
            mean = (sum(r[c] for r in rows) / Decimal(len(rows))).quantize(q, ROUND_HALF_EVEN)
            assert got[g][c] == mean, (g, c)
        incomes = [r.income for r in rows if r.income is not None]
        want = (sum(incomes) / Decimal(len(incomes))).quantize(q, ROUND_HALF_EVEN) if incomes else None
        assert got[g].income == want

    # quantiles: the returned total's rank lies within 1% of n around p * n
    totals = defaultdict(list)
    for r in sp.with_totals(spending.profiles(spark, sf001)).select("peer_group", "total").collect():
        totals[r.peer_group].append(r.total)
    for r in spending.approx_spend_quantiles(spark, sf001).collect():
        values = sorted(totals[r.peer_group])
        n = len(values)
        assert r.profiles == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1

    # distinct merchants: exact
    exact = defaultdict(set)
    counts = defaultdict(int)
    from creditlens.functions.timeparts import utc_quarter_order
    from pyspark.sql import functions as F
    from creditlens.operators.transactions import counted
    rows = (counted(cardfeed.current_txns(spark, sf001)).filter(F.col("merchant_id").isNotNull())
            .select("customer_id", utc_quarter_order(F.col("txn_ts")).alias("q"), "merchant_id").collect())
    for r in rows:
        exact[(r.customer_id, r.q)].add(r.merchant_id)
        counts[(r.customer_id, r.q)] += 1
    for r in cardfeed.approx_distinct_merchants(spark, sf001).collect():
        key = (r.customer_id, r.quarter_order)
        assert r.transactions == counts[key]
        assert r.merchants == len(exact[key])


def test_approximate_peer_median_gap(spark, sf001):
    from collections import defaultdict

    from creditlens.operators import spending as sp
    from creditlens.plans import spending

    gaps = defaultdict(list)
    for r in sp.category_gap_rows(spending.compared(spark, sf001)).select(
            "peer_group", "category", "gap_pct").collect():
        gaps[(r.peer_group, r.category)].append(r.gap_pct)
    got = spending.approx_peer_median_gap(spark, sf001).collect()
    assert {(r.peer_group, r.category) for r in got} == set(gaps)
    for r in got:
        values = sorted(gaps[(r.peer_group, r.category)])
        n = len(values)
        assert r.rows == n
        ranks = [i + 1 for i, x in enumerate(values) if x == r.median_gap_pct]
        assert ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1


def test_period_changes_match_python(spark, sf0001):
    from decimal import Decimal

    valid = valid_current(sf0001)
    by_customer = {}
    for (cid, q), r in valid.items():
        by_customer.setdefault(cid, []).append((q, r))
    expected = {}
    for cid, rows in by_customer.items():
        rows.sort(key=lambda t: t[0])
        prev = None
        for q, r in rows:
            diffs = {}
            for x in ["salary", "balance", "principal_amount", "remaining_principal"]:
                diffs[x] = Decimal(0) if prev is None else r[x] - prev[x]
            expected[(cid, q)] = diffs
            prev = r
    got = {(r.customer_id, r.quarter_order): r for r in risk.period_change_features(spark, sf0001).collect()}
    assert set(got) == set(expected)
    for k, diffs in expected.items():
        for x, d in diffs.items():
            assert got[k][f"{x}_diff"] == d, (k, x)

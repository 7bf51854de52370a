"""Model and comment checks against plain Python over the same small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from creditlens.plans import cardfeed, models, monitoring, reports, risk
from creditlens.sources.stored import StoredTables
from creditlens.sources.tables import SCHEMAS, read_table
from tests.test_bruteforce import FEATURES, _auc, _rows, python_model, python_score, valid_current


def test_version_comparison(spark, sf0001):
    old, new = python_model(sf0001, "risk_gbt_v1"), python_model(sf0001)
    quarters = defaultdict(list)
    for (_, quarter), r in valid_current(sf0001).items():
        quarters[quarter].append((python_score(r, *old), python_score(r, *new)))
    got = {r.quarter_order: r for r in monitoring.model_version_comparison(spark, sf0001).collect()}
    assert got.keys() == quarters.keys()
    for q, pairs in quarters.items():
        flags = Counter((a > 0.88, b > 0.88) for a, b in pairs)
        assert (got[q].both_flagged, got[q].only_old, got[q].only_new, got[q].neither) == tuple(
            flags[k] for k in ((True, True), (True, False), (False, True), (False, False)))
        assert math.isclose(got[q].mean_old, np.mean([a for a, _ in pairs])) and math.isclose(got[q].mean_new, np.mean([b for _, b in pairs]))
        assert math.isclose(got[q].largest_change, max(abs(a - b) for a, b in pairs), abs_tol=1e-12)


def test_drift(spark, sf001):
    snapshots, want = valid_current(sf001), {}
    for fit in _rows(sf001, "model_fits"):
        trees, codes = python_model(sf001, fit["model_version"])
        values = defaultdict(lambda: defaultdict(list))
        for (_, quarter), r in snapshots.items():
            for f in FEATURES:
                if f not in ("BAS_YH", "quarter_order"):
                    values[f][quarter].append(float(np.float32(r[f] or 0)))
            values["probability"][quarter].append(python_score(r, trees, codes))
        for f, quarters in values.items():
            base = sorted(quarters.get(fit["fit_quarter_order"], []))
            cuts = sorted({base[math.ceil(k * len(base) / 10) - 1] for k in range(1, 10)}) if base else []

            def shares(xs):
                bins = Counter(sum(c < x for c in cuts) for x in xs)
                return [bins[k] / len(xs) or 0.0001 for k in range(len(cuts) + 1)]

            for q, xs in quarters.items() if base else ():
                want[fit["model_version"], q, f] = len(xs), sum((p - b) * math.log(p / b) for p, b in zip(shares(xs), shares(base)))
    got = {(r.model_version, r.quarter_order, r.feature): r for r in monitoring.model_drift_report(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    for k, (count, psi) in want.items():
        # Two ways to compute a probability may differ in the last bit and so put a row on the other side of a cut.
        assert got[k].snapshots == count and math.isclose(got[k].psi, psi, abs_tol=1e-9 if k[2] != "probability" else 0.02), k


def test_scores_from_the_card_feed(spark, sf0001, scratch):
    got = {(r.customer_id, r.quarter_order): r for r in monitoring.score_from_card_feed(spark, sf0001, out_dir=scratch).collect()}
    feed = {(r.customer_id, r.quarter_order): r.asDict() for r in cardfeed.quarterly_spend_features(spark, sf0001).collect()}
    changes = {(r.customer_id, r.quarter_order): r.asDict() for r in risk.period_change_features(spark, sf0001).collect()}
    snapshots, model = valid_current(sf0001), python_model(sf0001)
    spending = [f for f in FEATURES if f.endswith("_AM")]
    assert got.keys() == snapshots.keys()
    for k, r in snapshots.items():
        own = {**r, **{f: feed.get(k, {}).get(f, 0) for f in spending}, **{f: v for f, v in changes[k].items() if f in FEATURES and f != "quarter_order"}}
        assert got[k].has_feed == (k in feed)
        assert got[k].supplied_probability == round(python_score(r, *model), 4) and got[k].rebuilt_probability == round(python_score(own, *model), 4)
    assert any(r.supplied_probability != r.rebuilt_probability for r in got.values())


def test_retraining_publishes_whole_versions(spark, sf001, scratch):
    first = models.retrain_and_score(spark, sf001, scratch).collect()
    stored = StoredTables(spark, f"{scratch}/models/{first[0].model_version}")
    assert stored.read("model_trees", SCHEMAS["model_trees"]).filter("feature is not null").count() > 0
    labelled = read_table(spark, sf001, "quarter_snapshots").filter("is_delinquent is not null and customer_id % 5 != 0")
    fitted = stored.read("model_fits", SCHEMAS["model_fits"]).first()
    assert (fitted.model_version, fitted.fit_quarter_order) == (first[0].model_version, labelled.selectExpr("max(quarter_order)").first()[0])
    second = models.retrain_and_score(spark, sf001, scratch, max_iter=2).first()
    assert second.model_version != first[0].model_version
    again = {(r.customer_id, r.quarter_order): r.probability for r in
             risk.score_risk(spark, sf001, first[0].model_version, model_dir=f"{scratch}/models").collect()}
    assert len(again) == len(first) and all(abs(again[r.customer_id, r.quarter_order] - r.delinquency_probability) < 0.0001 for r in first)
    snapshots = valid_current(sf001)
    pairs = [(r.delinquency_probability, snapshots[r.customer_id, r.quarter_order]["is_delinquent"]) for r in first if r.customer_id % 5 == 0]
    pairs = [p for p in pairs if p[1] is not None]
    assert _auc(pairs) >= (0.7 if len(pairs) >= 200 else 0.5)


def test_versions_without_labelled_snapshots_have_a_row(spark, sf0001, scratch):
    for name in ("model_trees", "encoding_docs"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, sf0001, "quarter_snapshots").drop("is_delinquent").selectExpr("*", "cast(null as int) is_delinquent").write.parquet(f"{scratch}/quarter_snapshots.parquet")
    rows = reports.evaluate_risk_model(spark, scratch).collect()
    assert {r.model_version for r in rows} == {"risk_gbt_v1", "risk_gbt_v2"}
    assert all((r.rows, r.flagged, r.precision, r.auc) == (0, 0, None, None) for r in rows)


def test_comment_language(spark, scratch):
    """Made-up comments, each with the groups that it belongs to."""
    cases = [("이번 달 지출은 12.5% 늘었어요.", ""), ("지출이 늘었어요! 정말요?! 네...", "L"), ("하나. 둘.", ""), ("Spending rose.", "N"), ("지출 up.", "M"),
             ("지출 中.", "M"), ("\u1112\u1161\u11ab글", ""), ("🙂 12 🙂", "N"), ("...", "NL"), ("", "NL"), ("늘었어요 🙂!", ""), ("하나. 둘. 셋. four", "ML"),
             ("끝.\u3000또", ""), ("3.5만 원을 썼어요.그래요", ""), ("é", "N"), (None, None)]
    rows = [(i, i, "loan", c, "m") for i, (c, _) in enumerate(cases)] + [(99, 1, "Loan", "네", "m")]
    spark.createDataFrame(rows, "comment_id long, customer_id long, kind string, comment string, text_model string").selectExpr(
        "*", "current_timestamp() created_at").write.parquet(f"{scratch}/sent_comments.parquet")
    got = {r.kind: r for r in monitoring.reply_language_check(spark, scratch).collect()}
    groups = [g for c, g in cases if c is not None]
    loan = got["loan"]
    assert (loan.comments, loan.no_korean, loan.mixed_script, loan.wrong_length, loan.failed) == (
        len(groups), sum("N" in g for g in groups), sum("M" in g for g in groups), sum("L" in g for g in groups), sum(bool(g) for g in groups))
    assert loan.failed_share == loan.failed / loan.comments and got["Loan"].failed == 0

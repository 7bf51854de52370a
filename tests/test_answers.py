"""Prompts, comments and answers to logged requests, worked out in plain Python from the same small tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import numpy as np
import pytest

from creditlens.operators.spending import PROFILE_COLUMNS
from creditlens.plans import commentary, reports, risk, spending
from creditlens.sources.tables import REQUIRED_SNAPSHOT_FIELDS, SNAPSHOT_FIELDS, TREND_FIELDS, snapshot_field_type
from tests.test_bruteforce import FEATURES, _rows, python_model, valid_current


def by_id(df, key):
    found = df.collect()
    rows = {r[key]: r for r in found}
    assert len(rows) == len(found) > 0
    return rows


def test_prepared_features(spark, sf0001):
    _, codes = python_model(sf0001)
    got = {(r.customer_id, r.quarter_order): r.features for r in risk.prepare_features(spark, sf0001).collect()}
    snapshots = valid_current(sf0001)
    assert got.keys() == snapshots.keys()
    for k, r in snapshots.items():
        assert got[k] == [float(np.float32(codes.get(r[f], -1) if f == "BAS_YH" else r[f] or 0)) for f in FEATURES]


def test_dictionary_changes(spark, sf0001):
    codes = defaultdict(dict)
    for row in _rows(sf0001, "encoding_docs"):
        for feature, entries in json.loads(row["doc"]).items():
            codes[row["model_version"]] |= {(feature, label): int(code) for code, label in entries.items()}
    old, new = codes["risk_gbt_v1"], codes["risk_gbt_v2"]
    want = {k: (old.get(k), new.get(k), "ADDED" if k not in old else "REMOVED" if k not in new else "SAME" if old[k] == new[k] else "RECODED")
            for k in old.keys() | new.keys()}
    assert {(r.feature, r.label): (r.old_code, r.new_code, r.change) for r in reports.encoding_version_diff(spark, sf0001).collect()} == want


def reply(row):
    if row["messages"]:
        return "messages", row["messages"][-1]["content"] or ""
    if row["generated_text"] is not None:
        return "text", row["generated_text"]
    if row["raw_output"] is not None:
        return "bytes", row["raw_output"].decode("utf-8", errors="ignore")
    return "none", ""


def test_reply_quality(spark, sf001):
    want = defaultdict(Counter)
    for row in _rows(sf001, "generated_replies"):
        source, text = reply(row)
        error = text.startswith("[LLM Error]")
        short = len(text.strip().split("\n")[0].replace("\ufffd", "").strip()) < 5
        want[row["kind"]].update({"replies": 1, f"from_{source}": 1, "errors": error, "fallbacks": short and not error,
                                  "multi_line": "\n" in text, "replaced": "\ufffd" in text})
    got = {r.kind: r.asDict() for r in commentary.reply_quality_report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for kind, counts in want.items():
        assert {k: v for k, v in got[kind].items() if k != "kind"} == {k: counts[k] for k in got[kind] if k != "kind"}


def loan_facts(r, probability):
    return {"name_text": "대출 상품" if r["loan_name"] is None else r["loan_name"], "rate_text": f"{r['interest_rate']:.2f}",
            "progress_text": f"{r['repayment_ratio']:.1f}", "probability_text": f"{probability or 0:.2f}", "due_text": r["next_due_date"] or "",
            "remaining_text": f"{r['remaining_principal']:,.0f}", "total_text": f"{r['principal_amount']:,.0f}"}


def in_order(text, facts):
    place = 0
    for fact in facts:
        place = text.index(fact, place) + len(fact)
    return True


def test_loan_prompts_and_comments(spark, sf001):
    got, loans = by_id(commentary.loan_prompts(spark, sf001), "loan_id"), {r["loan_id"]: r for r in _rows(sf001, "loan_accounts")}
    comments = by_id(commentary.loan_insight_job(spark, sf001), "loan_id")
    assert got.keys() == loans.keys() == comments.keys()
    for i, r in loans.items():
        facts = loan_facts(r, r["delinquency_probability"])
        assert {k: got[i][k] for k in facts} == facts and in_order(got[i].user_message, facts.values()) and got[i].system_message
        c = comments[i]
        assert (c.rate_text, c.probability_text, c.error, c.model_version) == (facts["rate_text"], facts["probability_text"], None, "template-1")
        assert len(c.comment) >= 5 and c.comment == c.comment.strip() and "\n" not in c.comment and "\ufffd" not in c.comment


def test_loan_comments_with_current_scores(spark, sf0001):
    current = {r.customer_id: r.delinquency_probability for r in risk.latest_customer_risk(spark, sf0001).collect()}
    got = by_id(commentary.loan_insight_fresh_scores(spark, sf0001), "loan_id")
    for r in _rows(sf0001, "loan_accounts"):
        own, row = r["customer_id"] in current, got.pop(r["loan_id"])
        used = current[r["customer_id"]] if own else r["delinquency_probability"]
        assert row.source == ("MODEL" if own else "STORED") and (row.probability_used == used or str(row.probability_used) == str(used))
        assert row.probability_text == f"{used or 0:.2f}" and row.comment
    assert not got


def test_spending_prompts(spark, sf0001):
    def month(df):
        return {r.customer_id: r for r in df.filter("month = '2024-12'").collect()}

    got, totals, gaps = by_id(commentary.spending_prompts(spark, sf0001), "customer_id"), month(spending.spending_totals(spark, sf0001)), month(
        spending.peer_total_gap(spark, sf0001))
    top, profile = month(spending.top_gap_category(spark, sf0001)), month(spending.monthly_spending_profiles(spark, sf0001))
    peers = {r["peer_group"]: r for r in _rows(sf0001, "peer_averages")}
    assert got.keys() == totals.keys()
    for i, r in got.items():
        peer, amounts = peers.get(profile[i].peer_group), profile[i]
        assert (r.income_text, r.total_text) == (f"{amounts.income or 0:,.0f}", f"{totals[i].total:,.0f}")
        assert r.ratio_text == f"{totals[i].spending_ratio * 100:.1f}" and r.peer_label == (peer["peer_label"] if peer else "20대 후반")
        assert r.total_gap_text == (None if gaps[i].gap_pct is None else f"{abs(gaps[i].gap_pct):.1f}")
        assert r.top_gap_text == (None if top[i].top_gap_pct is None else f"{abs(top[i].top_gap_pct):.1f}")
        facts = [r.income_text, r.total_text, r.ratio_text, r.peer_label, r.total_gap_text or "no information", r.top_gap_text or "no information",
                 *(f"{amounts[c] or 0:,.0f}" for c in PROFILE_COLUMNS), *(f"{peer[c] or 0:,.0f}" for c in [*PROFILE_COLUMNS, "income"] if peer)]
        assert in_order(r.user_message, facts)


# ------------------------------------------------------------------ logged requests

BAD = object()


def number(value, whole=False):
    """A number, or text that is one, as a decimal; ``BAD`` if it is neither, not finite or not whole as asked."""
    try:
        read = BAD if isinstance(value, bool) or not isinstance(value, (int, float, str)) else Decimal(str(value).strip())
    except InvalidOperation:
        return BAD
    return BAD if read is BAD or not read.is_finite() or (whole and read != int(read)) else read


def snapshot(body):
    """The typed fields of a predict body and the names of the wrong ones."""
    out, errors = {}, []
    for f in SNAPSHOT_FIELDS:
        kind = snapshot_field_type(f).simpleString()
        if f not in body:
            value = BAD if f in REQUIRED_SNAPSHOT_FIELDS else Decimal(0) if f in TREND_FIELDS else None
        elif kind == "string":
            value = body[f] if isinstance(body[f], str) or (body[f] is None and f == "repayment_date") else BAD
        else:
            value = number(body[f], kind == "int")
            value = value if value is BAD else round(value, 8 if "18,8" in kind else 4)
        out[f] = value
        errors += [f] if value is BAD else []
    return out, errors


@pytest.fixture(scope="module")
def requests(sf001):
    out = defaultdict(dict)
    for r in _rows(sf001, "api_requests"):
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        out[r["endpoint"]][r["request_id"]] = body if isinstance(body, dict) else None
    return out

"""Spending totals, peer gaps and top categories on small made-up profiles."""

from __future__ import annotations

from decimal import Decimal

from creditlens.operators import spending as sp

COLS = ", ".join(f"{c} decimal(18,4)" for c in sp.PROFILE_COLUMNS)
PROFILE_SCHEMA = f"customer_id long, month string, peer_group string, {COLS}, income decimal(18,4)"
PEER_SCHEMA = f"peer_group string, peer_label string, {COLS}, income decimal(18,4)"


def profile(cid, group, amounts, income):
    return (cid, "2024-12", group, *[None if a is None else Decimal(a) for a in amounts],
            None if income is None else Decimal(income))


def compare(spark, profiles, peers):
    p = spark.createDataFrame(profiles, PROFILE_SCHEMA)
    q = spark.createDataFrame(peers, PEER_SCHEMA)
    joined = sp.join_peers(sp.with_totals(p), q)
    out = sp.with_top_spend(sp.with_top_gap(sp.category_gap_array(sp.with_total_gap(joined))))
    return {r.customer_id: r for r in out.collect()}


def test_totals_ratio_half_even_and_missing(spark):
    rows = compare(spark, [
        profile(1, "G", ["505"] + ["0"] * 8, "1000"),
        profile(2, "G", [None] + ["10"] * 8, "1000"),
        profile(3, "G", ["1"] * 9, "0"),
    ], [])
    assert rows[1].total == Decimal("505") and rows[1].spending_ratio == Decimal("0.50")
    assert rows[2].total == Decimal("80") and rows[2].has_missing
    assert rows[3].spending_ratio == Decimal("0")


def test_total_gap_with_and_without_peer_income(spark):
    rows = compare(spark, [profile(1, "G", ["100"] * 9, "2100")],
                   [("G", "label", *[Decimal("100")] * 9, Decimal("2100"))])
    r = rows[1]
    assert r.has_peers and r.peer_total == Decimal("3000")
    assert abs(r.gap_pct - (-70.0)) < 1e-12 and r.direction == "LESS"
    assert r.gap_pct_excl_income == 0.0 and r.direction_excl_income == "LESS"


def test_top_gap_ties_missing_peers_and_top_spend(spark):
    amounts = ["50", "100", "100", "100", "150", "100", "100", "100", "100"]
    rows = compare(spark, [
        profile(1, "G", amounts, "1000"),
        profile(2, "Z", ["7"] * 9, "1000"),       # unpublished group
        profile(3, "E", ["7"] * 9, "1000"),       # peers publish zeros only
    ], [("G", "g", *[Decimal("100")] * 9, Decimal("0")),
        ("E", "e", *[Decimal("0")] * 9, Decimal("0"))])
    assert rows[1].top_gap_category == "interior_am" and rows[1].top_gap_pct == -50.0
    assert rows[1].top_gap_direction == "LESS"
    assert rows[1].top_category == "fsbz_am" and rows[1].top_amount == Decimal("150")
    for cid in (2, 3):
        assert rows[cid].top_gap_category is None and rows[cid].gaps == []
    assert not rows[2].has_peers and rows[2].gap_pct is None
    assert rows[3].top_category == "interior_am"

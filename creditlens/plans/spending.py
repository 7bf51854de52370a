"""Spending jobs: monthly profiles, peer comparisons and peer-group reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.topk import top_k_per_group
from creditlens.operators import spending as sp
from creditlens.operators import transactions as tx
from creditlens.plans.cardfeed import SPEND_COLUMNS, counted_txns
from creditlens.session import work_dir
from creditlens.sources.sinks import write_and_read
from creditlens.sources.tables import read_table

DEFAULT_MONTH = "2024-12"
KEYS = ["customer_id", "month"]


def profiles(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Monthly spending profiles; with ``month``, only that month is read in full."""
    if month is None:
        txns = counted_txns(spark, root)
    else:
        start, end = tx.month_bounds(month)
        feed = read_table(spark, root, "card_txns").select(*SPEND_COLUMNS)
        txns = tx.counted(tx.current_in_period(feed, start, end))
    return sp.monthly_profiles(txns, read_table(spark, root, "borrowers"))


def compared(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Profiles with totals, peer row, total gap, category gaps, top gap and top spend."""
    prof = profiles(spark, root, month)
    if month is not None:
        prof = prof.filter(F.col("month") == month)
    return sp.compare_with_peers(prof, read_table(spark, root, "peer_averages"))


def monthly_spending_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each borrower's monthly spending profile, partitioned by month."""
    out_dir = out_dir or work_dir(spark, "monthly_spending_profiles")
    prof = profiles(spark, root)
    return write_and_read(prof, f"{out_dir}/profiles", ["month"]).select(*prof.columns)


def unpivot_spending(spark: SparkSession, root: str) -> DataFrame:
    """Nine long rows (category, ordinal, amount) per profile, income alongside."""
    return sp.unpivot(profiles(spark, root))


def spending_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total spending per profile and its share of income."""
    return sp.with_totals(profiles(spark, root)).select(*KEYS, "total", "spending_ratio", "has_missing")


def peer_total_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's total against its peer group's published total, with and without peer income."""
    return compared(spark, root).select(
        *KEYS, "has_peers", "peer_total", "gap_pct", "direction", "gap_pct_excl_income",
        "direction_excl_income")


def peer_category_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per-category gap (percent) of each profile where the peer amount is positive."""
    return sp.category_gap_rows(compared(spark, root)).select(
        *KEYS, "category", "ordinal", "amount", "peer_amount", "gap_pct")


def top_gap_category(spark: SparkSession, root: str) -> DataFrame:
    """The category where each profile differs most from its peers."""
    return compared(spark, root).select(*KEYS, "top_gap_category", "top_gap_pct", "top_gap_direction")


def top_spend_category(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's largest spending category and amount."""
    return sp.with_top_spend(profiles(spark, root)).select(*KEYS, "top_category", "top_amount")


def peer_average_build(spark: SparkSession, root: str) -> DataFrame:
    """Monthly peer-group averages computed from the borrower profiles."""
    return sp.peer_averages_from(profiles(spark, root))


def customers_without_peers(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers whose peer group is null or has no published peer figures."""
    borrowers = read_table(spark, root, "borrowers").select("customer_id", "peer_group")
    published = read_table(spark, root, "peer_averages").select("peer_group").distinct()
    unmatched = borrowers.join(published, "peer_group", "left_anti")
    return unmatched.select(
        "customer_id", "peer_group",
        F.when(F.col("peer_group").isNull(), "NULL_GROUP").otherwise("UNPUBLISHED").alias("reason"))


def top_spenders_by_peer(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                         k: int = 10) -> DataFrame:
    """The k highest-spending customers of each peer group in a month."""
    totals = sp.with_totals(profiles(spark, root, month).filter(
        (F.col("month") == month) & F.col("peer_group").isNotNull()))
    ranked = top_k_per_group(totals, ["peer_group"],
                             [F.col("total").desc(), F.col("customer_id").asc()], k, "customer_id")
    return ranked.select("peer_group", "rank", "customer_id", "total")


def peer_gap_distribution(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """For one month: customers per peer group, total-gap direction and top-gap category."""
    c = compared(spark, root, month)
    direction = F.coalesce(F.col("direction"), F.lit("NONE"))
    return c.groupBy("peer_group", direction.alias("direction"), "top_gap_category").agg(
        F.count(F.lit(1)).alias("customers"))


def approx_spend_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of monthly total spending per peer group (rank error <= 1/accuracy)."""
    totals = sp.with_totals(profiles(spark, root))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    out = totals.groupBy("peer_group").agg(F.count(F.lit(1)).alias("profiles"), q.alias("q"))
    return out.select("peer_group", "profiles",
                      *[F.col("q")[i].cast("decimal(18,4)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_peer_median_gap(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median category gap per peer group and category (all months)."""
    gaps = sp.category_gap_rows(compared(spark, root))
    return gaps.groupBy("peer_group", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("gap_pct", 0.5, accuracy).alias("median_gap_pct"))

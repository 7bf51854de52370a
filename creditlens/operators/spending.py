"""Monthly spending profiles compared with published peer-group averages.

A profile is one customer's month: nine category amounts in won plus monthly
income and peer group.  Peer figures are one row per group, joined once, so
every comparison is a projection on the profile row: totals, gaps, the top-gap and top-spend categories need no
shuffle.  Ties go to the first category in profile order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.timeparts import utc_month
from creditlens.sources.tables import MONEY

# Profile columns and the card categories they collect, in profile (tie-break) order.
PROFILE_CATEGORIES = [
    ("interior_am", "INTERIOR"), ("insuhos_am", "INSUHOS"), ("offedu_am", "OFFEDU"),
    ("trvlec_am", "TRVLEC"), ("fsbz_am", "FSBZ"), ("svcarc_am", "SVCARC"),
    ("plsanit_am", "PLSANIT"), ("clothgds_am", "CLOTHGDS"), ("auto_am", "AUTO"),
]
PROFILE_COLUMNS = [c for c, _ in PROFILE_CATEGORIES]
PEER_PREFIX = "peer_"


def monthly_profiles(counted_txns: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One profile per (borrower, month) with a counted transaction; amounts are exact won sums.

    Transactions are aggregated first (map-side combine), then the much
    smaller aggregate is joined to borrowers.
    """
    cat = F.upper(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    sums = [F.coalesce(F.sum(F.when(cat == card, F.col("amount"))), F.lit(0)).cast(MONEY).alias(col)
            for col, card in PROFILE_CATEGORIES]
    monthly = (counted_txns.withColumn("month", utc_month(F.col("txn_ts")))
               .groupBy("customer_id", "month").agg(*sums))
    people = borrowers.select("customer_id", "peer_group", F.col("monthly_income").alias("income"))
    return monthly.join(people, "customer_id").select(
        "customer_id", "month", "peer_group", *PROFILE_COLUMNS, "income")


def unpivot(profiles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nine long rows per profile: category (column name), ordinal 1-9, amount; income repeated."""
    keys = keys or ["customer_id", "month"]
    items = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(i + 1).alias("ordinal"),
                               F.col(c).cast(MONEY).alias("amount"))
                      for i, c in enumerate(PROFILE_COLUMNS)])
    return profiles.select(*keys, F.inline(items), F.col("income"))


def total_spending(cols: list[str] | None = None) -> Column:
    cols = cols or PROFILE_COLUMNS
    total = F.lit(0).cast(MONEY)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0).cast(MONEY))
    return total.cast(MONEY)


def with_totals(profiles: DataFrame) -> DataFrame:
    """Add ``total`` (nulls as 0), ``spending_ratio`` (half-even, 2 places) and ``has_missing``."""
    income = F.col("income")
    ratio = F.when(income.isNull() | (income == 0), F.lit(0).cast("decimal(18,2)")).otherwise(
        F.bround(F.try_divide(F.col("total"), income), 2).cast("decimal(18,2)"))
    missing = income.isNull()
    for c in PROFILE_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (profiles.withColumn("total", total_spending())
            .withColumns({"spending_ratio": ratio, "has_missing": missing}))


def peer_rows(peers: DataFrame) -> DataFrame:
    """Peer figures renamed with a prefix, ready to sit beside profile columns."""
    return peers.select(F.col("peer_group").alias("__peer_key"),
                        F.col("peer_label"),
                        *[F.col(c).alias(PEER_PREFIX + c) for c in [*PROFILE_COLUMNS, "income"]])


def join_peers(profiles: DataFrame, peers: DataFrame, group_col: str = "peer_group") -> DataFrame:
    """Left-join each profile to its peer row (exact group match); Spark broadcasts peers that are small."""
    p = peer_rows(peers).withColumn("has_peers", F.lit(True))
    joined = profiles.join(p, F.col(group_col) == F.col("__peer_key"), "left")
    return joined.withColumn("has_peers", F.coalesce(F.col("has_peers"), F.lit(False))).drop("__peer_key")


def _pct_gap_decimal(value: Column, base: Column) -> Column:
    """``(value - base) / base * 100`` as a decimal, null unless base > 0."""
    # decimal(19,4) / decimal(18,4) keeps 19 fractional digits.
    ratio = F.try_divide((value.cast(MONEY) - base.cast(MONEY)).cast("decimal(19,4)"), base.cast(MONEY))
    return F.when(base > 0, ratio * 100)


def _pct_gap(value: Column, base: Column) -> Column:
    """``(value - base) / base * 100`` as a double, null unless base > 0."""
    return _pct_gap_decimal(value, base).cast("double")


def _direction(gap: Column) -> Column:
    return F.when(gap.isNull(), F.lit(None).cast("string")).when(gap > 0, "MORE").otherwise("LESS")


def with_total_gap(joined: DataFrame) -> DataFrame:
    """Total gap against peers, with peer income included (as published) and excluded."""
    peer_cats = total_spending([PEER_PREFIX + c for c in PROFILE_COLUMNS])
    peer_income = F.coalesce(F.col(PEER_PREFIX + "income"), F.lit(0).cast(MONEY))
    peer_total = F.when(F.col("has_peers"), (peer_cats + peer_income).cast(MONEY))
    out = joined.withColumns({"peer_total": peer_total,
                              "__peer_total_excl": F.when(F.col("has_peers"), peer_cats)})
    out = out.withColumns({"gap_dec": _pct_gap_decimal(F.col("total"), F.col("peer_total")),
                           "gap_pct": _pct_gap(F.col("total"), F.col("peer_total")),
                           "gap_pct_excl_income": _pct_gap(F.col("total"), F.col("__peer_total_excl"))})
    return out.withColumns({"direction": _direction(F.col("gap_pct")),
                            "direction_excl_income": _direction(F.col("gap_pct_excl_income"))}
                           ).drop("__peer_total_excl")


def category_gap_array(joined: DataFrame) -> DataFrame:
    """Add ``gaps``: per category with a positive peer amount, (category, ordinal, amount, peer, gap)."""
    items = F.array(*[F.struct(
        F.lit(c).alias("category"), F.lit(i + 1).alias("ordinal"),
        F.col(c).cast(MONEY).alias("amount"), F.col(PEER_PREFIX + c).cast(MONEY).alias("peer_amount"),
        _pct_gap(F.coalesce(F.col(c), F.lit(0).cast(MONEY)), F.col(PEER_PREFIX + c)).alias("gap_pct"),
        _pct_gap_decimal(F.coalesce(F.col(c), F.lit(0).cast(MONEY)), F.col(PEER_PREFIX + c))
        .alias("gap_dec"))
        for i, c in enumerate(PROFILE_COLUMNS)])
    return joined.withColumn("gaps", F.filter(items, lambda g: g["peer_amount"] > 0))


def with_top_gap(gapped: DataFrame) -> DataFrame:
    """The category with the largest absolute gap (lowest ordinal on ties), its signed gap, direction."""
    keyed = F.transform(F.col("gaps"), lambda g: F.struct(
        F.abs(g["gap_pct"]).alias("k"), (-g["ordinal"]).alias("o"),
        g["category"].alias("category"), g["gap_pct"].alias("gap_pct"), g["gap_dec"].alias("gap_dec")))
    top = F.array_max(keyed)
    out = gapped.withColumns({"top_gap_category": top["category"], "top_gap_pct": top["gap_pct"],
                              "top_gap_dec": top["gap_dec"]})
    return out.withColumn("top_gap_direction", F.when(F.col("top_gap_pct").isNull(), None)
                          .when(F.col("top_gap_pct") > 0, "MORE").otherwise("LESS"))


def with_top_spend(profiles: DataFrame) -> DataFrame:
    """The largest category (null as 0; lowest ordinal on ties) and its amount."""
    items = F.array(*[F.struct(F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias("a"),
                               F.lit(-(i + 1)).alias("o"), F.lit(c).alias("category"))
                      for i, c in enumerate(PROFILE_COLUMNS)])
    top = F.array_max(items)
    return profiles.withColumns({"top_category": top["category"],
                                 "top_amount": top["a"].cast(MONEY)})


def compare_with_peers(profiles: DataFrame, peers: DataFrame) -> DataFrame:
    """Profiles with totals, peer row, total gap, category gaps, top gap and top spend."""
    gapped = category_gap_array(with_total_gap(join_peers(with_totals(profiles), peers)))
    return with_top_spend(with_top_gap(gapped))


def category_gap_rows(gapped: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Long rows of the per-category gaps (only categories with a positive peer amount)."""
    keys = keys or ["customer_id", "month"]
    return gapped.select(*keys, "peer_group", F.inline("gaps"))


def peer_averages_from(profiles: DataFrame) -> DataFrame:
    """Mean profile per non-null peer group, half-even to 4 places; income over non-null rows."""
    def mean(c: str):
        """Whole ten-thousandths divided with remainder, so that the mean is rounded only once."""
        units, n = (F.sum(F.col(c).cast(MONEY)) * 10_000).cast("decimal(38,0)"), F.count(c).cast("decimal(20,0)")
        rest = F.pmod(units, n)
        floor = F.try_divide(units - rest, n).cast("decimal(34,0)")
        up = (2 * rest > n) | ((2 * rest == n) & (F.pmod(floor, F.lit(2)) == 1))
        return F.when(n > 0, (floor + F.when(up, 1).otherwise(0)) / 10_000).cast(MONEY).alias(c)

    means = [mean(c) for c in [*PROFILE_COLUMNS, "income"]]
    return (profiles.filter(F.col("peer_group").isNotNull())
            .groupBy("peer_group").agg(F.count(F.lit(1)).alias("profiles"), *means))

"""The card transaction feed: de-duplicate deliveries and build spending features.

The feed repeats deliveries exactly, re-sends transactions later under the
same ``txn_id`` (sometimes cancelled), arrives late and spells categories
loosely.  The current transaction table keeps, per ``txn_id``, the delivery
with the latest ``ingest_ts``; counted transactions are those not CANCELLED
(a null status counts).  Feature sums are conditional aggregates keyed by
(customer, period): they combine map-side, so a customer holding a large
share of the feed collapses to a few partial rows per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.timeparts import (
    label_of_quarter_order, next_quarter_start, utc_month, utc_quarter_order, utc_wall_clock,
)
from creditlens.operators.snapshots import latest_by_key
from creditlens.sources.tables import MONEY

# Card spending categories of the feed, in snapshot column order.
CARD_CATEGORIES = ["INTERIOR", "INSUHOS", "OFFEDU", "TRVLEC", "FSBZ", "SVCARC", "DIST",
                   "PLSANIT", "CLOTHGDS", "AUTO"]
UNIT = 1000  # won per thousand won


def current_transactions(feed: DataFrame) -> DataFrame:
    """One row per txn_id: the latest delivery, columns unchanged, plus ``month`` of txn_ts (UTC)."""
    return latest_by_key(feed, ["txn_id"], "ingest_ts").withColumn("month", utc_month(F.col("txn_ts")))


def current_in_period(feed: DataFrame, start, end) -> DataFrame:
    """Current transactions purchased in ``[start, end)``, reading only that period in full.

    The purchase-time range is a plain predicate on ``txn_ts``, so it reaches
    the Parquet scan and prunes row groups.  A delivery kept from the period
    must also be the transaction's latest delivery overall; that is checked
    against a narrow (``txn_id``, ``ingest_ts``) scan of the whole feed, so
    a transaction re-sent with another purchase time is never miscounted.
    """
    in_period = feed.filter((F.col("txn_ts") >= F.lit(start)) & (F.col("txn_ts") < F.lit(end)))
    candidates = latest_by_key(in_period, ["txn_id"], "ingest_ts")
    latest = feed.groupBy("txn_id").agg(F.max("ingest_ts").alias("ingest_ts"))
    return (candidates.join(latest, ["txn_id", "ingest_ts"], "left_semi")
            .withColumn("month", utc_month(F.col("txn_ts"))))


def month_bounds(month: str):
    """First instants (UTC) of a ``yyyy-MM`` month and of the next month."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.datetime(year, mon, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def counted(current: DataFrame) -> DataFrame:
    """Current transactions that count towards spending: status is not CANCELLED (null counts)."""
    return current.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED"))


def normalized_category(col: str = "category") -> Column:
    """Category compared after trimming blanks, case ignored."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def _sum_where(cond: Column, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0))


def quarterly_spend(counted_txns: DataFrame) -> DataFrame:
    """Quarterly spending fields of the snapshot schema, in thousands of won.

    One row per (customer_id, quarter) with a counted transaction; refunds
    subtract; ETC and null categories count only in the total.
    """
    cat = normalized_category()
    amt = F.col("amount")
    sums = [F.coalesce(F.sum(amt), F.lit(0)).alias("TOT_USE_AM"),
            _sum_where(F.col("pay_kind") == "CRDSL", amt).alias("CRDSL_USE_AM"),
            _sum_where(F.col("pay_kind") == "CNF", amt).alias("CNF_USE_AM")]
    sums += [_sum_where(cat == c, amt).alias(f"{c}_AM") for c in CARD_CATEGORIES]
    # Only fixed-width buffers (decimal sums), so Spark uses a hash aggregate with
    # map-side combining; the quarter label is derived after aggregation.
    keyed = counted_txns.withColumn("quarter_order", utc_quarter_order(F.col("txn_ts")))
    agg = keyed.groupBy("customer_id", "quarter_order").agg(*sums)
    money = ["TOT_USE_AM", "CRDSL_USE_AM", "CNF_USE_AM", *[f"{c}_AM" for c in CARD_CATEGORIES]]
    return agg.select("customer_id", "quarter_order",
                      label_of_quarter_order(F.col("quarter_order")).alias("BAS_YH"),
                      *[(F.col(c) / UNIT).cast(MONEY).alias(c) for c in money])


def late_arrivals(current: DataFrame) -> DataFrame:
    """Per purchase quarter: rows, rows that arrived after the quarter closed, their amount, max delay."""
    late = utc_wall_clock(F.col("ingest_ts")) >= next_quarter_start(F.col("txn_ts"))
    delay = F.floor((F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("txn_ts")))
                    / F.lit(86_400_000_000))
    keyed = current.withColumn("quarter_order", utc_quarter_order(F.col("txn_ts")))
    return keyed.groupBy("quarter_order").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(MONEY).alias("late_amount"),
        F.max(delay).cast("int").alias("max_delay_days"))


def delivery_report(feed: DataFrame) -> DataFrame:
    """Per purchase month: rows, distinct transactions, exact repeats, re-sent ids, status changes.

    Three small aggregation levels (delivery, transaction, month); each
    combines map-side and none gathers a month's rows into one task.  Status
    values are compared through a 64-bit hash (null is its own value) so that
    every aggregation buffer is fixed-width and Spark can hash-aggregate.
    """
    month = utc_month(F.col("txn_ts"))
    status_hash = F.xxhash64(F.coalesce(F.col("status"), F.lit("\u0000null")), F.col("status").isNull())
    deliveries = feed.groupBy(month.alias("month"), "txn_id", "ingest_ts").agg(
        F.count(F.lit(1)).alias("n"), F.max(status_hash).alias("status_hash"))
    per_txn = deliveries.groupBy("month", "txn_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("ingests"),
        F.min("status_hash").alias("lo"), F.max("status_hash").alias("hi"))
    changed = F.col("lo") != F.col("hi")
    return per_txn.groupBy("month").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_txns"),
        (F.sum("rows") - F.sum("ingests")).cast("long").alias("exact_repeats"),
        F.count(F.when(F.col("ingests") > 1, 1)).alias("resent_ids"),
        F.count(F.when(changed, 1)).alias("changed_status"))


def distinct_merchants(counted_txns: DataFrame) -> DataFrame:
    """Per (customer, quarter): transactions and distinct merchants.

    Counting each customer's merchants first keeps one small row for each,
    where a sketch would need kilobytes for customers with few merchants.
    """
    keyed = counted_txns.filter(F.col("merchant_id").isNotNull()).withColumn(
        "quarter_order", utc_quarter_order(F.col("txn_ts")))
    merchants = keyed.groupBy("customer_id", "quarter_order", "merchant_id").agg(F.count(F.lit(1)).alias("n"))
    return merchants.groupBy("customer_id", "quarter_order").agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("merchants"))

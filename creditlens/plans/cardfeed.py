"""Card-feed jobs: the de-duplicated transaction table, quarterly features and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.timeparts import utc_month
from creditlens.operators import transactions as tx
from creditlens.plans.risk import current_snapshots
from creditlens.session import work_dir
from creditlens.sources.sinks import write_and_read
from creditlens.sources.stored import StoredTables
from creditlens.sources.tables import read_table

TXN_COLUMNS = ["txn_id", "customer_id", "txn_ts", "ingest_ts", "amount", "category",
               "status", "month"]


#: What spending figures need.  Merging deliveries carries every column it is given, so it gets no others.
SPEND_COLUMNS = ["txn_id", "customer_id", "txn_ts", "ingest_ts", "amount", "category", "pay_kind", "status"]


def current_txns(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    feed = read_table(spark, root, "card_txns")
    return tx.current_transactions(feed.select(*columns) if columns else feed)


def counted_txns(spark: SparkSession, root: str, columns: list[str] = SPEND_COLUMNS) -> DataFrame:
    return tx.counted(current_txns(spark, root, columns))


def txn_dedup_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the card feed into the stored transaction table: latest delivery per txn_id, partitioned by month."""
    out_dir = out_dir or work_dir(spark, "txn_dedup_load")
    return merge_transaction_load(spark, f"{out_dir}/transactions", read_table(spark, root, "card_txns")).select(*TXN_COLUMNS)


def merge_transaction_load(spark: SparkSession, table: str, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the current transaction table at ``table`` and return it.

    The latest delivery per txn_id wins, so loading pieces in any order gives the
    same table, and a repeated load changes nothing.  Only months that gain or
    lose a transaction are written again.  A run that stops leaves the table as it was.
    """
    stored = StoredTables(spark, table)
    load = deliveries.withColumn("month", utc_month(F.col("txn_ts")))
    stored.merge("transactions", load, ["txn_id"], "ingest_ts", "month").unpersist()
    stored.commit()
    return stored.read("transactions", load.schema)


def quarterly_spend_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each customer's quarterly spending fields (thousands of won), partitioned by quarter."""
    out_dir = out_dir or work_dir(spark, "quarterly_spend_features")
    feats = tx.quarterly_spend(counted_txns(spark, root))
    table = write_and_read(feats, f"{out_dir}/quarterly_spend", ["quarter_order"])
    return table.select(*feats.columns)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase quarter: how much spending arrived after the quarter closed."""
    return tx.late_arrivals(current_txns(spark, root, ["txn_id", "txn_ts", "ingest_ts", "amount"]))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: repeated and re-sent card deliveries."""
    return tx.delivery_report(read_table(spark, root, "card_txns"))


def approx_distinct_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merchants per customer and quarter."""
    return tx.distinct_merchants(counted_txns(spark, root, ["txn_id", "customer_id", "txn_ts", "ingest_ts", "merchant_id", "status"]))


def snapshot_txn_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot spending totals against totals rebuilt from the card feed."""
    snaps = current_snapshots(spark, root).select(
        "customer_id", "quarter_order", F.col("TOT_USE_AM").alias("snapshot_total"),
        F.lit(True).alias("__snap"))
    feed = tx.quarterly_spend(counted_txns(spark, root)).select(
        "customer_id", "quarter_order", F.col("TOT_USE_AM").alias("feed_total"),
        F.lit(True).alias("__feed"))
    both = snaps.join(feed, ["customer_id", "quarter_order"], "full_outer")
    status = (F.when(F.col("__feed").isNull(), "NO_FEED")
              .when(F.col("__snap").isNull(), "NO_SNAPSHOT")
              .when(F.col("snapshot_total").eqNullSafe(F.col("feed_total")), "MATCH")
              .otherwise("MISMATCH"))
    return both.select("customer_id", "quarter_order", "snapshot_total", "feed_total",
                       (F.col("snapshot_total") - F.col("feed_total")).cast("decimal(18,4)")
                       .alias("difference"), status.alias("status"))

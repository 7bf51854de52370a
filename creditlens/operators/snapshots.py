"""Borrower snapshots: merge loads, validate against the request schema, derive trends.

A snapshot is one borrower's features for one quarter.  Loads may repeat rows
or restate a quarter later; the current table keeps, per (customer, quarter),
the row with the latest ``loaded_at``.  All merges are aggregations keyed by
(customer, quarter), so they combine map-side and never gather a customer's
rows into one task beyond its handful of quarters.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.sources.tables import (
    MONEY, RATE, REQUIRED_SNAPSHOT_FIELDS, TREND_FIELDS, snapshot_field_type,
)

SNAPSHOT_KEY = ["customer_id", "quarter_order"]


def latest_by_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` (then greatest row as tie-break).

    ``max(struct(order, ...))`` is an ordinary aggregate: Spark pre-aggregates
    it on the map side, so repeated or hot keys shrink before the shuffle.
    """
    others = [c for c in df.columns if c not in key and c != order]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return (df.groupBy(*key).agg(packed)
            .select(*key, F.col(f"_latest.{order}").alias(order),
                    *[F.col(f"_latest.{c}").alias(c) for c in others])
            .select(*df.columns))


def upsert_snapshots(loads: DataFrame) -> DataFrame:
    """Current snapshots: one row per (customer_id, quarter_order), the latest load wins.

    Idempotent: the union of any loads, in any order or split, merges to the
    same table, and merging a table with itself changes nothing.
    """
    return latest_by_key(loads, SNAPSHOT_KEY, "loaded_at")


def merge_snapshots(current: DataFrame, new_loads: DataFrame) -> DataFrame:
    """Merge new loads into an existing current table (same rule as ``upsert_snapshots``)."""
    return upsert_snapshots(current.unionByName(new_loads.select(*current.columns)))


def validate_snapshots(current: DataFrame) -> DataFrame:
    """Check snapshots against the 36-field request schema.

    Adds ``errors`` (required fields that are null, in schema order) and
    ``valid``; fills null trend fields with 0, as an absent field defaults to 0.
    Values are not range-checked and quarter text is not checked.

    ``valid`` is a chain of checks of one field each, not a test of ``errors``.
    Spark restates a filter for every renamed column in it, one by one: the
    chain grows by a check each time, a single test of all fields would double.
    """
    missing = F.array_compact(F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) for f in REQUIRED_SNAPSHOT_FIELDS]))
    filled = {f: F.coalesce(F.col(f), F.lit(0).cast(snapshot_field_type(f))) for f in TREND_FIELDS}
    return (current.withColumns(filled)
            .withColumn("errors", missing)
            .withColumn("valid", reduce(and_, [F.col(f).isNotNull() for f in REQUIRED_SNAPSHOT_FIELDS])))


def valid_snapshots(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("valid")).drop("valid", "errors")


def base_snapshots(valid: DataFrame) -> DataFrame:
    """Each customer's valid snapshot with the highest quarter_order (the what-if base)."""
    return latest_by_key(valid, ["customer_id"], "quarter_order")


def period_changes(valid: DataFrame) -> DataFrame:
    """Change of salary, balance, principal and remaining principal against the previous snapshot.

    The previous snapshot is the same customer's valid snapshot with the
    greatest smaller quarter_order (gaps allowed).  ``X_diff`` is 0 without a
    previous snapshot; ``X_pct_change`` is the relative change, 0 when the
    previous value is 0 or absent.  The window spans one customer's quarters,
    a small bounded set.
    """
    w = Window.partitionBy("customer_id").orderBy("quarter_order")
    cols = []
    for x in ["salary", "balance", "principal_amount", "remaining_principal"]:
        prev = F.lag(F.col(x)).over(w)
        diff = F.coalesce((F.col(x) - prev).cast(MONEY), F.lit(0).cast(MONEY))
        pct = F.coalesce(F.try_divide(F.col(x) - prev, F.when(prev != 0, prev)).cast(RATE),
                         F.lit(0).cast(RATE))
        cols += [diff.alias(f"{x}_diff"), pct.alias(f"{x}_pct_change")]
    out = valid.select(*SNAPSHOT_KEY, *cols)
    order = ["salary_diff", "balance_diff", "principal_amount_diff", "remaining_principal_diff",
             "salary_pct_change", "balance_pct_change", "principal_amount_pct_change",
             "remaining_principal_pct_change"]
    return out.select(*SNAPSHOT_KEY, *order)


def with_period_changes(valid: DataFrame) -> DataFrame:
    """Replace the supplied trend inputs of ``valid`` with ones derived from the snapshots."""
    derived = period_changes(valid)
    return valid.drop(*TREND_FIELDS).join(derived, SNAPSHOT_KEY, "left").select(*valid.columns)

"""Pieces that the corpus operators share: words, scratch tables and running totals that no single task holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import work_dir

#: A word is a longest run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words in a text column; a null text has none."""
    trimmed = F.btrim(text_or_empty(text), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, _GAP))).cast("long")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no recomputation, and several readers share one computation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def running_total(df: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, out: str,
                  facts: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come earlier.

    Rows of a group are ordered by ``bucket``, then ``order``.  Buckets are
    summed first, and only rows of one bucket meet in a task, so that a group
    with a third of all rows is spread over as many tasks as it has buckets.
    ``groups`` and ``bucket`` must not be null.  Columns of ``facts``, one row
    per group, are handed to the rows with the bucket sums, also without skew.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    if facts is not None:
        offsets = offsets.join(facts, groups)
    return (df.join(offsets, keys)
            .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_offset"))

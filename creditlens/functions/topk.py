"""Top-k per group without gathering a whole group into one task.

A group (such as a peer group) can hold a large share of all rows.  Rows are
first spread over ``salt`` sub-groups by a hash of a row key; each sub-group
keeps its own top k; the final ranking then sees at most ``k * salt`` rows
per group.  Ordering must be total (include a unique key) for exact ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    salt_key: str, salt: int = 64, rank_col: str = "rank") -> DataFrame:
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt)))
    local = Window.partitionBy(*groups, "__salt").orderBy(*order)
    candidates = (salted.withColumn("__r", F.row_number().over(local))
                  .filter(F.col("__r") <= k).drop("__r", "__salt"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))

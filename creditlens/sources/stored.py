"""Tables that jobs keep current load by load, and that change together or not at all.

A table is a set of Parquet folders, one for each partition or load.  A commit
is a small table that names the folders which count from now on, so readers
never see a load that was not finished, and a load rewrites only the partitions
that it touches.  Nothing is overwritten or removed: folders that no longer
count stay until the owner clears them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens.operators.snapshots import latest_by_key
from creditlens.sources.sinks import children, latest_version, new_folder, write_version

_MARK = ""  # marks are kept like the folders of a table without a name


class StoredTables:
    """The tables below ``base`` as of their last commit, with the changes made here since."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        commit = latest_version(spark, f"{self.base}/commits")
        rows = spark.read.parquet(commit).collect() if commit else []
        self._folders: dict[tuple[str, str], str] = {(r["table"], r["part"]): r["folder"] for r in rows}

    def parts(self, table: str) -> dict[str, str]:
        """The folder of each part of a table."""
        return {part: folder for (name, part), folder in self._folders.items() if name == table}

    def read(self, table: str, schema: StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its parts; no rows if nothing was stored yet."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders = [f for part, f in self.parts(table).items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.base}/data").parquet(*folders).select(*schema.names)

    def replace(self, table: str, df: DataFrame, by: str, parts: Iterable[str] = ()) -> None:
        """Write ``df`` with a folder for each value of ``by``, in place of these and of ``parts``."""
        folder = new_folder(f"{self.base}/data", "write")
        df.hint("rebalance", by).write.partitionBy(by).parquet(folder)
        for part in parts:
            self._folders.pop((table, part), None)
        for child in children(self.spark, folder):
            self._folders[table, child.partition("=")[2]] = f"{folder}/{child}"

    def put(self, table: str, part: str, df: DataFrame) -> None:
        """Write ``df`` as one part of a table, in place of an earlier part of that name."""
        folder = new_folder(f"{self.base}/data", "write")
        df.write.parquet(folder)
        self._folders[table, part] = folder

    def merge(self, table: str, load: DataFrame, key: list[str], order: str, by: str) -> DataFrame:
        """Merge a load into a table that keeps, for each ``key``, the row with the greatest ``order``.

        Returns the load's rows that are new or newer than what the table holds.
        They are found from the key and order columns alone, and only partitions
        that gain or lose one of them are written again, so a load that was
        merged before changes nothing.
        """
        if not self.parts(table):
            self.replace(table, latest_by_key(load, key, order), by)
            return self.read(table, load.schema)
        held = self.read(table, load.schema).select(*key, F.col(order).alias("__held"), F.col(by).cast("string").alias("__part"))
        news = (latest_by_key(load, key, order).join(held, key, "left")
                .filter(F.col("__held").isNull() | (F.col(order) > F.col("__held"))).persist())
        touched = {r[0] for r in news.select(F.explode(F.array(F.col(by).cast("string"), "__part"))).distinct().collect()} - {None}
        news = news.drop("__held", "__part")
        if touched:
            kept = self.read(table, load.schema, touched).join(news.select(*key), key, "left_anti").select(*load.columns)
            self.replace(table, kept.unionByName(news), by, touched)
        return news

    def mark(self, name: str, value: int) -> None:
        """Note how far a job has come; the note becomes valid with the next commit."""
        self._folders[_MARK, name] = str(value)

    def marked(self, name: str) -> int | None:
        value = self._folders.get((_MARK, name))
        return None if value is None else int(value)

    def commit(self) -> None:
        """Make all changes since the last commit visible at once."""
        rows = [(table, part, folder) for (table, part), folder in self._folders.items()]
        commits = self.spark.createDataFrame(rows, "table string, part string, folder string").coalesce(1)
        write_version(commits, f"{self.base}/commits")


def in_loads(table: DataFrame, time: str, cutoffs: list[int] | None, applied: int | None, loads: int = 4) -> Iterator[tuple[int, DataFrame]]:
    """Split a table by a time column into loads, in time order, each with its latest time in epoch microseconds.

    ``cutoffs`` are the latest times of the loads; the rest forms a last one.
    Without them the rows go into ``loads`` loads of about equal size.  Loads up
    to ``applied`` are not repeated, but the first load has all earlier rows, as
    some may have arrived since; merging them again does no harm.
    """
    at = F.unix_micros(time)
    newest = table.agg(F.max(at)).first()[0]
    if newest is None:
        return
    if cutoffs is None:
        shares = [i / loads for i in range(1, loads)]
        cutoffs = [int(t) for t in table.select(at.cast("double").alias("t")).approxQuantile("t", shares, 0.001)]
    bounds = sorted(c for c in {*cutoffs, newest} if c <= newest and (applied is None or c > applied)) or [newest]
    for k, upto in enumerate(bounds):
        yield upto, table.filter((at <= upto) & (at > bounds[k - 1]) if k else at <= upto)

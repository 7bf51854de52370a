"""Model input: encode dictionary-coded labels, coerce, impute and narrow to float32.

Order matters and follows the scoring service: encode, coerce to numbers,
replace null/NaN/infinity with 0, then round each value to the nearest float32.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.sources.tables import SNAPSHOT_FIELDS, TREND_FIELDS

# Model features in input order when the dictionary does not code repayment_date.
BASE_FEATURES = [f for f in SNAPSHOT_FIELDS if f != "repayment_date" and f not in TREND_FIELDS]
# Columns that travel alongside the features but are never model input.
NON_FEATURES = ["customer_id", "is_delinquent", "loaded_at", "repayment_date"]

_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def feature_names(lookup: dict[str, dict[str, int]]) -> list[str]:
    """Ordered feature list: 35 fields, plus repayment_date after quarter_order if coded."""
    names = list(BASE_FEATURES)
    if "repayment_date" in lookup:
        names.append("repayment_date")
    return names + list(TREND_FIELDS)


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal_map_sql(entries: dict[str, int]) -> str:
    if not entries:
        return "CAST(map() AS MAP<STRING, INT>)"
    return "map(" + ", ".join(f"{sql_string(k)}, {int(v)}" for k, v in entries.items()) + ")"


def encoded_sql(col: str, entries: dict[str, int]) -> str:
    """Integer code of the exactly equal label; unseen or null gives -1.

    Spark searches a map entry by entry.  So the labels are dealt by checksum
    over maps of some four entries, and a row is looked up in one of them.
    """
    maps: list[dict[str, int]] = [{} for _ in range(len(entries) // 4 + 1)]
    for label, code in entries.items():
        maps[zlib.crc32(label.encode()) % len(maps)][label] = code
    dealt = f"crc32(CAST(CAST(`{col}` AS STRING) AS BINARY)) % {len(maps)}"
    return f"coalesce(try_element_at(get(array({', '.join(map(_literal_map_sql, maps))}), CAST({dealt} AS INT)), `{col}`), -1)"


def encoded(col: str, entries: dict[str, int]) -> Column:
    return F.expr(encoded_sql(col, entries))


def encode_categories(df: DataFrame, lookup: dict[str, dict[str, int]]) -> DataFrame:
    """Add ``<feature>_code`` for every dictionary feature that is a column of ``df``.

    Dictionary features missing from the table are skipped.  The dictionary
    is part of the plan, so the lookup is a projection with no join.
    """
    cols = {f"{f}_code": encoded(f, entries) for f, entries in lookup.items() if f in df.columns}
    return df.withColumns(cols) if cols else df


def numeric_value_sql(df: DataFrame, name: str, lookup: dict[str, dict[str, int]]) -> str:
    """A feature as a double: dictionary code, number, or numeric text; else null."""
    if name in lookup and name in df.columns:
        return f"CAST({encoded_sql(name, lookup[name])} AS DOUBLE)"
    if df.schema[name].dataType.simpleString() == "string":
        return (f"CASE WHEN `{name}` RLIKE {sql_string(_NUMERIC_TEXT)} "
                f"THEN try_cast(trim(`{name}`) AS DOUBLE) END")
    return f"CAST(`{name}` AS DOUBLE)"


def float32_sql(value: str) -> str:
    """Replace null, NaN and +-infinity with 0, then round to the nearest float32."""
    v = f"({value})"
    return (f"CAST(CASE WHEN {v} IS NULL OR isnan({v}) OR abs({v}) = double('inf') "
            f"THEN 0.0D ELSE {v} END AS FLOAT)")


def features_sql(df: DataFrame, lookup: dict[str, dict[str, int]]) -> dict[str, str]:
    """SQL text of the ordered float32 features, keyed by feature name."""
    def text(name: str) -> str:
        value = numeric_value_sql(df, name, lookup)
        # Whole numbers, decimals and codes are always finite, so null is all that needs replacing.
        may_be_infinite = name not in lookup and df.schema[name].dataType.simpleString() in ("string", "float", "double")
        return float32_sql(value) if may_be_infinite else f"CAST(coalesce({value}, 0.0D) AS FLOAT)"

    return {n: text(n) for n in feature_names(lookup)}


def feature_columns(df: DataFrame, lookup: dict[str, dict[str, int]]) -> dict[str, Column]:
    """Ordered float32 feature columns keyed by feature name."""
    return {n: F.expr(text) for n, text in features_sql(df, lookup).items()}


def prepare_features(df: DataFrame, lookup: dict[str, dict[str, int]],
                     keys: list[str] | None = None) -> DataFrame:
    """The ordered float32 model input as ``features array<float>``, keys alongside."""
    keys = keys if keys is not None else ["customer_id", "quarter_order"]
    cols = feature_columns(df, lookup)
    return df.select(*keys, F.array(*cols.values()).alias("features"))

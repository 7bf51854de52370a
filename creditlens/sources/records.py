"""Response records of the four service calls, written as JSON lines.

Each kind projects a result table to its response fields plus the keys that
identify a row; decimals are written as JSON numbers, never strings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = {
    "prediction": ["delinquency_probability", "delinquency_label", "threshold", "model_version",
                   "explanation"],
    "what_if": ["base_risk_score", "simulated_risk_score", "delta", "explanation"],
    "spending": ["comment"],
    "loan": ["comment", "model_version"],
}


def result_records(df: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """Keys plus the response fields of ``kind``, with decimals turned into doubles."""
    cols = [*keys, *RECORD_FIELDS[kind]]
    out = []
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, T.DecimalType):
            col = col.cast("double")
        out.append(col.alias(c))
    return df.select(*out)


def write_results(df: DataFrame, kind: str, path: str, keys: list[str]) -> DataFrame:
    """Write the records of ``kind`` as JSON into a new folder below ``path``; returns them read back."""
    records = result_records(df, kind, keys)
    folder = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    records.write.mode("errorifexists").json(folder)
    return df.sparkSession.read.schema(records.schema).json(folder)

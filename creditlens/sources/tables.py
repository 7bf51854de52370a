"""Declared schemas of the bank's tables and a reader that applies them.

Money is ``decimal(18,4)`` and rates ``decimal(18,8)``.  Reading with the
declared schema (instead of inferring it) keeps every job's types stable and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)

# The 36 borrower-snapshot fields of a prediction request, in model order.
SNAPSHOT_FIELDS = [
    "BAS_YH", "AGE", "SEX_CD", "MBR_RK",
    "TOT_USE_AM", "CRDSL_USE_AM", "CNF_USE_AM",
    "INTERIOR_AM", "INSUHOS_AM", "OFFEDU_AM", "TRVLEC_AM", "FSBZ_AM",
    "SVCARC_AM", "DIST_AM", "PLSANIT_AM", "CLOTHGDS_AM", "AUTO_AM",
    "salary", "balance", "loan_type", "principal_amount", "remaining_principal",
    "interest_rate", "interest_type", "repayment_method", "repayment_date",
    "is_completed", "quarter_order",
    "salary_diff", "salary_pct_change", "balance_diff", "balance_pct_change",
    "principal_amount_diff", "principal_amount_pct_change",
    "remaining_principal_diff", "remaining_principal_pct_change",
]

# Trend inputs: absent means 0.
TREND_FIELDS = [
    "salary_diff", "salary_pct_change", "balance_diff", "balance_pct_change",
    "principal_amount_diff", "principal_amount_pct_change",
    "remaining_principal_diff", "remaining_principal_pct_change",
]

OPTIONAL_SNAPSHOT_FIELDS = ["repayment_date", *TREND_FIELDS]
REQUIRED_SNAPSHOT_FIELDS = [f for f in SNAPSHOT_FIELDS if f not in OPTIONAL_SNAPSHOT_FIELDS]

_INT_FIELDS = {"AGE", "SEX_CD", "MBR_RK", "loan_type", "interest_type",
               "repayment_method", "is_completed", "quarter_order"}
_STRING_FIELDS = {"BAS_YH", "repayment_date"}
_RATE_FIELDS = {"interest_rate", *[f for f in TREND_FIELDS if f.endswith("_pct_change")]}


def snapshot_field_type(name: str) -> T.DataType:
    """Spark type of one of the 36 snapshot fields."""
    if name in _INT_FIELDS:
        return T.IntegerType()
    if name in _STRING_FIELDS:
        return T.StringType()
    if name in _RATE_FIELDS:
        return RATE
    return MONEY


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_TS = T.TimestampType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "borrowers": _schema(
        ("customer_id", _L), ("birth_year", _I), ("sex_cd", _I), ("mbr_rk", _I),
        ("peer_group", _S), ("monthly_income", MONEY), ("joined_at", _TS),
        ("updated_at", _TS), ("memo", _S)),
    "card_txns": _schema(
        ("txn_id", _L), ("customer_id", _L), ("txn_ts", _TS), ("ingest_ts", _TS),
        ("amount", MONEY), ("category", _S), ("pay_kind", _S), ("merchant_id", _L),
        ("merchant_name", _S), ("status", _S)),
    "quarter_snapshots": _schema(
        ("customer_id", _L),
        *[(f, snapshot_field_type(f)) for f in SNAPSHOT_FIELDS],
        ("is_delinquent", _I), ("loaded_at", _TS)),
    "loan_accounts": _schema(
        ("loan_id", _L), ("customer_id", _L), ("loan_name", _S), ("loan_type", _I),
        ("principal_amount", MONEY), ("remaining_principal", MONEY),
        ("interest_rate", _D), ("repayment_ratio", _D), ("delinquency_probability", _D),
        ("next_due_date", _S), ("status", _S), ("updated_at", _TS)),
    "scenario_changes": _schema(
        ("change_id", _L), ("customer_id", _L), ("scenario_id", _I), ("type", _S),
        ("name", _S), ("amount", MONEY), ("created_at", _TS)),
    "api_requests": _schema(
        ("request_id", _L), ("received_at", _TS), ("endpoint", _S), ("body", _S)),
    "generated_replies": _schema(
        ("reply_id", _L), ("request_id", _L), ("kind", _S),
        ("messages", T.ArrayType(_schema(("role", _S), ("content", _S)))),
        ("generated_text", _S), ("raw_output", T.BinaryType()), ("created_at", _TS)),
    "sent_comments": _schema(
        ("comment_id", _L), ("customer_id", _L), ("kind", _S), ("comment", _S), ("text_model", _S), ("created_at", _TS)),
    "peer_averages": _schema(
        ("peer_group", _S), ("peer_label", _S),
        *[(c, MONEY) for c in ["interior_am", "insuhos_am", "offedu_am", "trvlec_am",
                               "fsbz_am", "svcarc_am", "plsanit_am", "clothgds_am",
                               "auto_am", "income"]],
        ("published_at", _TS)),
    "encoding_docs": _schema(("model_version", _S), ("doc", _S), ("created_at", _TS)),
    "model_trees": _schema(
        ("model_version", _S), ("tree", _I), ("node", _I), ("feature", _S),
        ("threshold", T.FloatType()), ("yes", _I), ("no", _I), ("leaf", _D), ("gain", _D)),
    "model_fits": _schema(("model_version", _S), ("fit_quarter_order", _I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _stream(spark: SparkSession, name: str, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, one file or a folder of files, as a stream with the declared schema.

    A batch takes all files that wait, or at most ``max_files``.  Each batch plans, starts and commits its own
    jobs, so a backlog in batches of a few files takes time for each of them, however small they are.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(root, name), name, max_files)
    return _stream(spark, name, max_files).option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = 1) -> DataFrame:
    """Read a landing folder of Parquet files of table ``name`` as a stream."""
    return _stream(spark, name, max_files).parquet(folder)

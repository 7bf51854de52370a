"""Session helpers: a configured local session and the shared work folder.

Jobs that persist tables (validated snapshots, predictions, what-if results,
stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test run) do we create a private folder and register it as the checkpoint
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "creditlens") -> SparkSession:
    """A local session tuned for small machines: few shuffle partitions, AQE on, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )


def configured_session(app: str = "creditlens") -> SparkSession:
    """A session on the master that spark-submit or Spark's configuration names, with its settings; all local cores if none does."""
    return SparkSession.builder.appName(app).config("spark.sql.session.timeZone", "UTC").getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session's ``spark.checkpoint.dir``.

    Without that setting a local session gets a private temporary folder.  A
    cluster session is refused: its executors would each write to their own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="creditlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` under the shared checkpoint folder; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/creditlens/{job}/{uuid.uuid4().hex}"


def tune_for_scoring(spark: SparkSession) -> None:
    """Session settings that scoring plans need.

    The walk through the trees is a nest of lambdas, and Python-style rounding a
    large conditional expression.  Catalyst's constraint propagation compares
    every alias below a join with all parts of such expressions, which can take
    minutes and exhaust the driver's heap, so it is switched off.  It only infers extra ``IS NOT NULL`` filters; results do not change.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")

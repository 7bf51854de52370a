"""Spending insights that are kept current as card deliveries arrive, and the customer table of the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.timeparts import utc_month
from creditlens.operators import commentary as cm
from creditlens.operators import prompts as pr
from creditlens.operators import spending as sp
from creditlens.operators.transactions import counted
from creditlens.plans.cardfeed import SPEND_COLUMNS
from creditlens.plans.commentary import (
    SPENDING_INSIGHT_COLUMNS, loan_insight_job, spending_comments, spending_insight_job,
)
from creditlens.plans.risk import DEFAULT_MODEL, latest_customer_risk
from creditlens.plans.spending import DEFAULT_MONTH
from creditlens.plans.whatif import what_if_job
from creditlens.session import work_dir
from creditlens.sources.sinks import write_and_read
from creditlens.sources.stored import StoredTables, in_loads
from creditlens.sources.tables import read_table

FIGURES = ["customer_id", "month", "total", "spending_ratio", "gap_pct", "direction", "top_gap_category"]
REPLY = ["comment", "used_fallback", "error"]
INSIGHTS = (
    "customer_id long, month string, total decimal(18,4), spending_ratio decimal(18,2), gap_pct double, direction string, "
    "top_gap_category string, comment string, used_fallback boolean, error string, prompt string, text_model string")


def refreshed_insights(prompts: DataFrame, stored: DataFrame, backend) -> DataFrame:
    """Insights for all ``prompts``, with the comments of ``stored`` where they still hold.

    The backend is called for customers who are new, whose prompt or text model
    has changed, or whose last call failed.  Figures are always those of the prompts.
    """
    asked = prompts.withColumns({
        "prompt": F.sha2(F.concat_ws("\n", "system_message", "user_message"), 256), "text_model": F.lit(backend.model_version)})
    known = stored.filter(F.col("error").isNull()).select(
        "customer_id", "month", "prompt", "text_model", F.struct(*REPLY).alias("earlier"))
    both = asked.join(known, ["customer_id", "month", "prompt", "text_model"], "left")
    # A row without messages passes the backend by.
    messages = F.when(F.col("earlier").isNull(), pr.messages(both))
    answered = spending_comments(both, backend, ["prompt", "text_model", "earlier"], messages)
    reply = [F.when(F.col("earlier").isNull(), F.col(c)).otherwise(F.col(f"earlier.{c}")).alias(c) for c in REPLY]
    return answered.select(*FIGURES, *reply, "prompt", "text_model")


def incremental_spending_insights(spark: SparkSession, root: str, cutoffs: list[int] | None = None, month: str = DEFAULT_MONTH,
                                  backend=None, out_dir: str | None = None) -> DataFrame:
    """Apply card deliveries load by load and refresh the month's insights that they change.

    ``cutoffs`` are arrival times in epoch microseconds that divide the feed
    into loads.  After each, the table equals ``spending_insight_job`` over all
    deliveries so far, but the text backend is called only where a comment is
    missing, outdated or failed.  Deliveries, insights and progress are committed
    together, so a run that stops is continued after its last finished load.
    """
    backend = backend or cm.TemplateBackend()
    tables = StoredTables(spark, f"{out_dir or work_dir(spark, 'incremental_spending_insights')}/month={month}")
    feed = read_table(spark, root, "card_txns").select(*SPEND_COLUMNS).withColumn("month", utc_month(F.col("txn_ts")))
    borrowers, peers = read_table(spark, root, "borrowers"), read_table(spark, root, "peer_averages")
    for upto, load in in_loads(feed, "ingest_ts", cutoffs, tables.marked("applied")):
        tables.merge("transactions", load, ["txn_id"], "ingest_ts", "month").unpersist()
        current = counted(tables.read("transactions", feed.schema, [month]))
        prompts = pr.spending_prompts(sp.compare_with_peers(sp.monthly_profiles(current, borrowers), peers))
        tables.put("insights", month, refreshed_insights(prompts, tables.read("insights", INSIGHTS), backend))
        tables.mark("applied", max(upto, tables.marked("applied") or upto))
        tables.commit()
    return tables.read("insights", INSIGHTS).select(*SPENDING_INSIGHT_COLUMNS)


def customer_insight_feed(spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL, month: str = DEFAULT_MONTH, backend=None,
                          out_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Write one record per borrower with current risk, what-if results, spending comparison and loan comments.

    A customer who lacks a part has nulls there, and empty lists of scenarios
    and loans.  A failed generation leaves only its own comment null.
    """
    out_dir = out_dir or work_dir(spark, "customer_insight_feed")
    risk = latest_customer_risk(spark, root, model_version, model_dir=model_dir)
    scenarios = (what_if_job(spark, root, model_version, f"{out_dir}/what_if", model_dir).filter(F.col("scenario_id").isNotNull())
                 .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("scenario_id", "simulated_risk_score"))).alias("what_if")))
    spending = spending_insight_job(spark, root, month, backend, f"{out_dir}/spending").select(
        "customer_id", "total", "gap_pct", "top_gap_category", F.col("comment").alias("spending_comment"))
    comments = loan_insight_job(spark, root, backend, f"{out_dir}/loans").select("loan_id", "comment")
    loans = (read_table(spark, root, "loan_accounts").select("loan_id", "customer_id").join(comments, "loan_id")
             .groupBy("customer_id").agg(F.count("*").alias("loans"), F.array_sort(F.collect_list(F.struct("loan_id", "comment"))).alias("loan_comments")))
    feed = read_table(spark, root, "borrowers").select("customer_id")
    for part in (risk, scenarios, spending, loans):
        feed = feed.join(part, "customer_id", "left")
    return write_and_read(feed.select(
        "customer_id", "quarter_order", "delinquency_probability", "delinquency_label", "reason",
        F.coalesce("what_if", F.array().cast("array<struct<scenario_id:int,simulated_risk_score:double>>")).alias("what_if"),
        "total", "gap_pct", "top_gap_category", "spending_comment", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("loan_comments", F.array().cast("array<struct<loan_id:bigint,comment:string>>")).alias("loan_comments")),
        f"{out_dir}/customers")

"""Commentary jobs: loan and spending comments through a pluggable text backend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import commentary as cm
from creditlens.operators import prompts as pr
from creditlens.plans.risk import DEFAULT_MODEL, latest_predictions
from creditlens.plans.spending import DEFAULT_MONTH, compared
from creditlens.session import work_dir
from creditlens.sources.sinks import write_and_read
from creditlens.sources.tables import read_table

# Shown when a reply is too short to use.
LOAN_FALLBACK = "이번 달에도 갚기로 한 일정에 맞추어 대출금을 잘 갚고 계세요."
SPENDING_FALLBACK = "이번 달 지출은 또래 고객이 쓴 금액과 크게 다르지 않아요."


def spending_fallback(label):
    """Fallback naming the peer label: spending is similar to that group's average."""
    return F.concat(F.lit("이번 달 지출은 "), label, F.lit(" 고객이 쓴 금액과 크게 다르지 않아요."))


def last_reply(spark: SparkSession, root: str) -> DataFrame:
    """The reply text of each raw model output and the form it came in."""
    return cm.last_reply(read_table(spark, root, "generated_replies")).select(
        "reply_id", "kind", "source", "reply_text")


def cleaned_replies(spark: SparkSession, root: str) -> DataFrame:
    replies = cm.last_reply(read_table(spark, root, "generated_replies"))
    fallback = F.when(F.col("kind") == "loan", F.lit(LOAN_FALLBACK)).otherwise(F.lit(SPENDING_FALLBACK))
    return cm.clean_comments(replies, "reply_text", fallback)


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each reply cleaned to one line, with fallback and error flags."""
    return cleaned_replies(spark, root).select(
        "reply_id", "kind", "cleaned", "used_fallback", "error", "comment")


def reply_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per comment kind: reply forms, errors, fallbacks, multi-line and U+FFFD replies."""
    r = cleaned_replies(spark, root)
    src = F.col("source")
    return r.groupBy("kind").agg(
        F.count(F.lit(1)).alias("replies"),
        *[F.count(F.when(src == s, 1)).alias(f"from_{s.lower()}")
          for s in ["MESSAGES", "TEXT", "BYTES", "NONE"]],
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("errors"),
        F.count(F.when(F.col("used_fallback"), 1)).alias("fallbacks"),
        F.count(F.when(F.col("reply_text").contains("\n"), 1)).alias("multi_line"),
        F.count(F.when(F.col("reply_text").contains(cm.REPLACEMENT_CHAR), 1)).alias("replaced"))


def loan_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Formatted facts and chat messages for a comment on every loan."""
    return pr.loan_prompts(read_table(spark, root, "loan_accounts")).select(
        "loan_id", "name_text", "rate_text", "progress_text", "probability_text", "due_text",
        "remaining_text", "total_text", "system_message", "user_message")


def generate_text(spark: SparkSession, root: str, backend=None) -> DataFrame:
    """Run the text backend over the loan prompts: one generated reply or error per loan."""
    backend = backend or cm.TemplateBackend()
    prompts = pr.loan_prompts(read_table(spark, root, "loan_accounts"))
    gen = cm.generate_text(prompts.withColumn("messages", pr.messages(prompts)), backend, ["loan_id"])
    return gen.withColumn("model_version", F.lit(backend.model_version))


def loan_comments(prompts: DataFrame, backend, carry: list[str] | None = None) -> DataFrame:
    carry = carry or ["loan_id", "rate_text", "probability_text"]
    gen = cm.generate_text(prompts.withColumn("messages", pr.messages(prompts)), backend, carry)
    out = cm.comment_from_generation(gen, F.lit(LOAN_FALLBACK))
    return out.withColumn("model_version", F.lit(backend.model_version))


def loan_insight_job(spark: SparkSession, root: str, backend=None,
                     out_dir: str | None = None) -> DataFrame:
    """Write a one-line comment for every loan, with the backend's model version."""
    backend = backend or cm.TemplateBackend()
    out_dir = out_dir or work_dir(spark, "loan_insight_job")
    prompts = pr.loan_prompts(read_table(spark, root, "loan_accounts"))
    out = loan_comments(prompts, backend).select(
        "loan_id", "rate_text", "probability_text", "comment", "used_fallback", "error",
        "model_version")
    return write_and_read(out, f"{out_dir}/loan_comments")


def loan_insight_fresh_scores(spark: SparkSession, root: str, backend=None,
                              model_version: str = DEFAULT_MODEL,
                              model_dir: str | None = None) -> DataFrame:
    """Loan comments using the customer's current model probability where one exists."""
    backend = backend or cm.TemplateBackend()
    loans = read_table(spark, root, "loan_accounts")
    latest = latest_predictions(spark, root, model_version, model_dir=model_dir).select(
        "customer_id", F.col("delinquency_probability").alias("__model_p"))
    joined = loans.join(latest, "customer_id", "left")
    joined = joined.withColumns({
        "source": F.when(F.col("__model_p").isNotNull(), "MODEL").otherwise("STORED"),
        "probability_used": F.when(F.col("__model_p").isNotNull(), F.col("__model_p"))
                             .otherwise(F.col("delinquency_probability")),
    }).withColumn("delinquency_probability", F.col("probability_used"))
    prompts = pr.loan_prompts(joined)
    return loan_comments(prompts, backend, ["loan_id", "customer_id", "probability_used", "source",
                                            "probability_text"]).select(
        "loan_id", "customer_id", "probability_used", "source", "probability_text", "comment")


def spending_prompts(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Formatted facts and chat messages comparing each profile of a month with its peers."""
    return pr.spending_prompts(compared(spark, root, month)).select(
        "customer_id", "month", "income_text", "total_text", "ratio_text", "total_gap_text",
        "top_gap_text", "peer_label", "system_message", "user_message")


SPENDING_INSIGHT_COLUMNS = ["customer_id", "month", "total", "spending_ratio", "gap_pct",
                            "direction", "top_gap_category", "comment", "used_fallback", "error"]


def spending_comments(prompts: DataFrame, backend, carry: Sequence[str] = (), messages: Column | None = None) -> DataFrame:
    """A comment for each prompt; ``carry`` names further columns to keep, and ``messages`` replaces the prompts' own."""
    carry = ["customer_id", "month", "total", "spending_ratio", "gap_pct", "direction",
             "top_gap_category", "peer_label", *carry]
    messages = pr.messages(prompts) if messages is None else messages
    gen = cm.generate_text(prompts.withColumn("messages", messages), backend, carry)
    return cm.comment_from_generation(gen, spending_fallback(F.col("peer_label")))


def spending_insight_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, backend=None,
                         out_dir: str | None = None) -> DataFrame:
    """Write one comment per profile of a month comparing the customer with peers."""
    backend = backend or cm.TemplateBackend()
    out_dir = out_dir or work_dir(spark, "spending_insight_job")
    prompts = pr.spending_prompts(compared(spark, root, month))
    out = spending_comments(prompts, backend).select(*SPENDING_INSIGHT_COLUMNS)
    return write_and_read(out, f"{out_dir}/spending_insights")


def regenerate_failed(spark: SparkSession, root: str, table: DataFrame, month: str, backend,
                      out_path: str) -> DataFrame:
    """Re-run generation only for rows whose ``error`` is set; other rows are kept as they are.

    Writes a new version of the insight table to ``out_path`` (one row per key).
    """
    keys = ["customer_id", "month"]
    failed = table.filter(F.col("error").isNotNull()).select(*keys)
    prompts = pr.spending_prompts(compared(spark, root, month)).join(failed, keys, "left_semi")
    redone = spending_comments(prompts, backend).select(*SPENDING_INSIGHT_COLUMNS)
    kept = table.filter(F.col("error").isNull()).select(*SPENDING_INSIGHT_COLUMNS)
    return write_and_read(kept.unionByName(redone), out_path)

"""Prediction fields and reasons: label at a threshold, spending ratio, reason codes.

Reasons follow the first matching rule: a label of 0 is LOW_RISK; a spending
ratio above 0.5 is HIGH_SPENDING; a balance below salary is LOW_LIQUIDITY;
otherwise MODERATE_RISK.  Explanations quote only what was tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rounding import round_double, round_double_sql, round_exact
from creditlens.operators.scoring import THRESHOLD, label_expression


def label_risk(scored: DataFrame, model_version: str, threshold: float = THRESHOLD) -> DataFrame:
    """Prediction fields from ``probability``: rounded probability, label, threshold, version."""
    return scored.withColumns({
        "delinquency_probability": round_double("probability", 4),
        "delinquency_label": label_expression(F.col("probability"), threshold),
        "threshold": F.lit(float(threshold)),
        "model_version": F.lit(model_version),
    })


def spending_ratio(spending: str, salary: str) -> Column:
    """``spending / salary`` in doubles, rounded to 2 places like Python; 0 when salary is 0 or null.

    Both arguments are column names.
    """
    s = f"coalesce(CAST(`{spending}` AS DOUBLE), 0.0D)"
    pay = f"CAST(`{salary}` AS DOUBLE)"
    return F.expr(f"CASE WHEN {pay} IS NULL OR {pay} = 0 THEN 0.0D "
                  f"ELSE {round_double_sql(f'{s} / {pay}', 2)} END")


def ratio_percent(ratio: str) -> Column:
    """Spending ratio (a column name) times 100 as a whole number, nearest (``f"{r*100:.0f}"``)."""
    return round_exact(f"`{ratio}` * 100", 0).cast("int")


def reason_code(label: Column, ratio: Column, balance: Column, salary: Column) -> Column:
    return (F.when(label == 0, F.lit("LOW_RISK"))
            .when(ratio > 0.5, F.lit("HIGH_SPENDING"))
            .when(F.coalesce(balance, F.lit(0)) < F.coalesce(salary, F.lit(0)), F.lit("LOW_LIQUIDITY"))
            .otherwise(F.lit("MODERATE_RISK")))


def explanation_text(reason: Column, pct: Column) -> Column:
    pct_text = F.concat(pct.cast("string"), F.lit("%"))
    return (F.when(reason == "LOW_RISK", F.concat(
                F.lit("LOW_RISK: the score is at or below the threshold; spending is "), pct_text,
                F.lit(" of salary.")))
            .when(reason == "HIGH_SPENDING", F.concat(
                F.lit("HIGH_SPENDING: the score is above the threshold and spending is "), pct_text,
                F.lit(" of salary, more than half.")))
            .when(reason == "LOW_LIQUIDITY", F.lit(
                "LOW_LIQUIDITY: the score is above the threshold and the deposit balance is below salary."))
            .otherwise(F.lit(
                "MODERATE_RISK: the score is above the threshold; spending is at most half of salary "
                "and the balance covers salary.")))


def explain_risk(labelled: DataFrame, spending: str = "TOT_USE_AM", salary: str = "salary",
                 balance: str = "balance") -> DataFrame:
    """Add ``spending_ratio``, ``ratio_pct``, ``reason`` and ``explanation`` from raw inputs."""
    out = labelled.withColumn("spending_ratio", spending_ratio(spending, salary))
    out = out.withColumn("ratio_pct", ratio_percent("spending_ratio"))
    out = out.withColumn("reason", reason_code(F.col("delinquency_label"), F.col("spending_ratio"),
                                               F.col(balance), F.col(salary)))
    return out.withColumn("explanation", explanation_text(F.col("reason"), F.col("ratio_pct")))

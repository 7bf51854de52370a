"""Chat prompts for loan and spending commentary, with the service's number formats.

Money is shown with comma groups and no decimals, percents with one decimal,
rates with two; doubles round by their exact binary value as Python does and
decimals round half-even.  The wording is ours and can be replaced by passing
other templates; only the order of the facts is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rounding import format_fixed, format_grouped, format_grouped_decimal
from creditlens.operators.commentary import chat
from creditlens.operators.spending import PEER_PREFIX, PROFILE_COLUMNS

# Shown when a loan has no product name ("loan product").
DEFAULT_LOAN_NAME = "대출 상품"
# Peer label used when a group publishes none ("late twenties").
DEFAULT_PEER_LABEL = "20대 후반"

LOAN_SYSTEM = ("The borrower opens their loan in the bank's app and reads your note above it. Answer in Korean, "
               "courteously, with no more than two sentences that only use the figures below.")
SPENDING_SYSTEM = ("The customer opens their monthly card summary and reads your note above it. Answer in Korean, "
                   "courteously, with no more than two sentences. Say who the customer is compared with, and which "
                   "kinds of spending differ most.")


def _lines(*parts: Column) -> Column:
    return F.concat_ws("\n", *parts)


def _money_text(df: DataFrame, col: str) -> Column:
    """Comma-grouped whole amount: half-even for decimals, exact-binary rounding for doubles."""
    if df.schema[col].dataType.typeName() == "decimal":
        return format_grouped_decimal(F.col(col), 0)
    return format_grouped(f"`{col}`", 0)


def loan_prompts(loans: DataFrame, system: str = LOAN_SYSTEM) -> DataFrame:
    """Formatted loan facts and the system and user messages, one row per loan."""
    out = loans.withColumns({
        "name_text": F.coalesce(F.col("loan_name"), F.lit(DEFAULT_LOAN_NAME)),
        "rate_text": format_fixed("interest_rate", 2),
        "progress_text": format_fixed("repayment_ratio", 1),
        "probability_text": format_fixed("coalesce(delinquency_probability, 0.0D)", 2),
        "due_text": F.coalesce(F.col("next_due_date"), F.lit("")),
        "remaining_text": _money_text(loans, "remaining_principal"),
        "total_text": _money_text(loans, "principal_amount"),
    })
    user = _lines(
        F.lit("Loan status:"),
        F.concat(F.lit("- Product: "), F.col("name_text")),
        F.concat(F.lit("- Interest rate: "), F.col("rate_text"), F.lit("%")),
        F.concat(F.lit("- Repayment progress: "), F.col("progress_text"), F.lit("%")),
        F.concat(F.lit("- Delinquency probability: "), F.col("probability_text")),
        F.concat(F.lit("- Next due date: "), F.col("due_text")),
        F.concat(F.lit("- Remaining principal: "), F.col("remaining_text"), F.lit(" won of "),
                 F.col("total_text"), F.lit(" won")),
        F.lit("Write one or two sentences in Korean."))
    return out.withColumns({"system_message": F.lit(system), "user_message": user})


def _gap_text(dec: Column) -> Column:
    """``abs(gap)`` with one decimal, half-even on the exact decimal gap."""
    return F.bround(F.abs(dec), 1).cast("decimal(38,1)").cast("string")


def _direction_word(gap: Column) -> Column:
    return F.when(gap > 0, F.lit("more")).otherwise(F.lit("less"))


def spending_prompts(compared: DataFrame, system: str = SPENDING_SYSTEM) -> DataFrame:
    """Formatted spending facts and messages for profiles already compared with peers."""
    label = F.coalesce(F.col("peer_label"), F.lit(DEFAULT_PEER_LABEL))
    out = compared.withColumns({
        "income_text": format_grouped_decimal(F.coalesce(F.col("income"), F.lit(0)), 0),
        "total_text": format_grouped_decimal(F.col("total"), 0),
        "ratio_text": F.bround(F.col("spending_ratio") * 100, 1).cast("decimal(38,1)").cast("string"),
        "total_gap_text": F.when(F.col("gap_dec").isNotNull(), _gap_text(F.col("gap_dec"))),
        "top_gap_text": F.when(F.col("top_gap_dec").isNotNull(), _gap_text(F.col("top_gap_dec"))),
        "peer_label": label,
    })
    total_gap = F.when(F.col("total_gap_text").isNull(), F.lit("no information")).otherwise(
        F.concat(F.col("total_gap_text"), F.lit("% "), _direction_word(F.col("gap_pct")),
                 F.lit(" than peers")))
    top_gap = F.when(F.col("top_gap_text").isNull(), F.lit("no information")).otherwise(
        F.concat(F.col("top_gap_category"), F.lit(" "), F.col("top_gap_text"), F.lit("% "),
                 _direction_word(F.col("top_gap_pct")), F.lit(" than peers")))
    amounts = [F.concat(F.lit(f"- {c}: "), format_grouped_decimal(F.coalesce(F.col(c), F.lit(0)), 0),
                        F.lit(" won")) for c in PROFILE_COLUMNS]
    peer_values = _lines(F.lit("Peer average:"), *[
        F.concat(F.lit(f"- {c}: "), format_grouped_decimal(F.coalesce(F.col(PEER_PREFIX + c), F.lit(0)), 0),
                 F.lit(" won")) for c in [*PROFILE_COLUMNS, "income"]])
    user = _lines(
        F.lit("Customer:"),
        F.concat(F.lit("- Monthly income: "), F.col("income_text"), F.lit(" won")),
        F.concat(F.lit("- Total spending: "), F.col("total_text"), F.lit(" won ("),
                 F.col("ratio_text"), F.lit("% of income)")),
        F.concat(F.lit("- Top category: "), F.col("top_category"), F.lit(" ("),
                 format_grouped_decimal(F.col("top_amount"), 0), F.lit(" won)")),
        F.concat(F.lit("- Peer group: "), F.col("peer_label")),
        F.concat(F.lit("- Total against peers: "), total_gap),
        F.concat(F.lit("- Largest category gap: "), top_gap),
        F.lit("Categories:"), *amounts,
        F.when(F.col("has_peers"), peer_values),
        F.lit("Write one or two sentences in Korean."))
    return out.withColumns({"system_message": F.lit(system), "user_message": user})


def messages(df: DataFrame) -> Column:
    return chat(F.col("system_message"), F.col("user_message"))

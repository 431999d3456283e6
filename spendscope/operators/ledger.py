"""Clean a raw accounting ledger and map it to the commodity taxonomy.

``crosswalk`` maps each procurement category (``source_category``) to a ``category`` and an
``unspsc_code``. It is joined without a hint: Spark knows its size and broadcasts it if it is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.functions.numbers import sum_or_zero
from spendscope.functions.text import null_as_false, strip
from spendscope.plans.ordered import with_rank
from spendscope.schemas import MONEY, OK

KEPT = "kept"
BAD_AMOUNT = "bad_amount"
CLEAN_COLUMNS = (
    "ledger_id",
    "payee",
    "purpose",
    "amount",
    "source_category",
    "category",
    "unspsc_code",
    "risk",
)

# Reversals up to this dollar amount are medium risk.
SMALL_REVERSAL = 1000

_AMOUNT_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?\d{1,14}(?:\.\d+)?)\p{IsWhite_Space}*+\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount and round it to cents, allowing commas and surrounding whitespace. Return null if invalid."""
    return F.regexp_extract(F.replace(text, F.lit(",")), _AMOUNT_PATTERN, 1).try_cast(
        MONEY
    )


def map_taxonomy(
    ledger: DataFrame, crosswalk: DataFrame, how: str = "inner"
) -> DataFrame:
    """Rename ``category`` to ``source_category`` and join the crosswalk to add the mapped category and code."""
    return ledger.withColumnRenamed("category", "source_category").join(
        crosswalk, "source_category", how
    )


def assign_base_risk(lines: DataFrame) -> DataFrame:
    """Add ``risk``: ``MEDIUM`` for a small reversal, otherwise ``LOW``. Real ledger lines are never ``HIGH``."""
    amount = F.col("amount")
    return lines.withColumn(
        "risk",
        F.when((amount >= -SMALL_REVERSAL) & (amount < 0), "MEDIUM").otherwise("LOW"),
    )


def classify_ledger_lines(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Clean all lines without filtering and add ``outcome``: kept, or the rejection reason."""
    lines = map_taxonomy(ledger, crosswalk, "left").withColumnRenamed(
        "amount", "raw_amount"
    )
    lines = lines.withColumn("amount", evaluate_once(parse_amount(F.col("raw_amount"))))
    outcome = (
        F.when(F.col("category").isNull(), "unmapped")
        .when(~null_as_false(F.col("purpose") != ""), "no_purpose")
        .when(F.col("amount").isNull(), BAD_AMOUNT)
        .otherwise(KEPT)
    )
    cleaned_columns = {
        "outcome": outcome,
        "payee": F.nullif("payee", F.lit("")),
        "purpose": strip(F.col("purpose")),
    }
    return assign_base_risk(lines.withColumns(cleaned_columns))


def clean_ledger(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return procurement lines with a purpose and a parseable amount. This excludes payroll."""
    return (
        classify_ledger_lines(ledger, crosswalk)
        .filter(F.col("outcome") == KEPT)
        .drop("outcome", "raw_amount")
    )


def validate_ledger(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the ``clean_ledger`` lines with ``status`` ok, plus lines rejected only for an unparseable amount."""
    lines = classify_ledger_lines(ledger, crosswalk).filter(
        F.col("outcome").isin(KEPT, BAD_AMOUNT)
    )
    is_valid = F.col("outcome") == KEPT
    return lines.withColumns(
        {
            "status": F.when(is_valid, OK).otherwise(BAD_AMOUNT),
            "rejected_amount": F.when(~is_valid, F.col("raw_amount")),
        }
    ).drop("outcome", "raw_amount")


def ledger_reconciliation(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reconcile kept and dropped lines with counts and total amounts per source category and outcome."""
    return (
        classify_ledger_lines(ledger, crosswalk)
        .groupBy("source_category", "outcome")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def risk_distribution(lines: DataFrame) -> DataFrame:
    """Count cleaned lines per base risk level, ranked by descending frequency."""
    counts = lines.groupBy("risk").agg(F.count("*").alias("line_count"))
    return with_rank(counts, [], [F.desc("line_count"), "risk"], "frequency_rank")


def commodity_spend(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned spend by office and commodity, reporting reversals separately."""
    amount = F.col("amount")
    return lines.groupBy("office", "category", "unspsc_code").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("payee").alias("payee_count"),
        sum_or_zero(F.when(amount > 0, amount)).alias("gross_spend"),
        sum_or_zero(F.when(amount < 0, amount)).alias("reversals"),
        sum_or_zero(amount).alias("net_spend"),
    )

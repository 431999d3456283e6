"""Keyword classifiers that apply the first rule with a keyword found anywhere in the text.

These are not language models, but a cheap baseline for trained models. They use case-insensitive
substring matching, so "tax" matches "taxi".
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.functions.text import contains_any
from spendscope.operators.payments import select_distinct_payments


class KeywordRule(NamedTuple):
    """Labels for text containing any of the keywords. A rule set ends with a default rule that has no keywords."""

    keywords: tuple[str, ...]
    category: str
    unspsc_code: str
    risk_assessment: str | None
    confidence: Decimal


# Broad rules that assign only the commodity family.
BASELINE_RULES = (
    KeywordRule(
        ("cloud", "subscription"),
        "IT Software & Cloud",
        "43230000",
        None,
        Decimal("0.72"),
    ),
    KeywordRule(
        ("flight", "hotel"), "Travel & Lodging", "90120000", None, Decimal("0.78")
    ),
    KeywordRule(
        ("consulting", "audit"),
        "Professional Services",
        "84110000",
        None,
        Decimal("0.65"),
    ),
    KeywordRule(
        ("macbook", "monitors"),
        "Hardware & Equipment",
        "43210000",
        None,
        Decimal("0.81"),
    ),
    KeywordRule((), "Uncategorized", "99999900", None, Decimal("0.45")),
)

# Procurement-specific rules that assign the commodity class and a risk level.
DOMAIN_RULES = (
    KeywordRule(
        ("cloud", "ec2", "subscription"),
        "IT Software & Cloud",
        "43232800",
        "LOW",
        Decimal("0.98"),
    ),
    KeywordRule(
        ("office chairs", "desks"),
        "Office Supplies",
        "56110000",
        "LOW",
        Decimal("0.96"),
    ),
    KeywordRule(
        ("flight", "hotel"), "Travel & Lodging", "90121500", "LOW", Decimal("0.97")
    ),
    KeywordRule(
        ("audit", "legal", "tax"),
        "Professional Services",
        "84110000",
        "MEDIUM",
        Decimal("0.94"),
    ),
    KeywordRule(
        ("advertising", "google search"),
        "Marketing & Advertising",
        "82101800",
        "LOW",
        Decimal("0.95"),
    ),
    KeywordRule(
        ("macbook", "laptops"),
        "Hardware & Equipment",
        "43211500",
        "MEDIUM",
        Decimal("0.96"),
    ),
    KeywordRule((), "Uncategorized", "99999900", "HIGH", Decimal("0.92")),
)

_PREDICTION_SCHEMA = "struct<category:string,unspsc_code:string,risk_assessment:string,confidence:decimal(3,2),matched:boolean>"


def classify(
    df: DataFrame,
    text_column: str,
    rules: Sequence[KeywordRule],
    output_column: str = "verdict",
) -> DataFrame:
    """Add a struct with the first matching rule's labels and confidence, and whether any keyword ``matched``."""

    def build_prediction(rule: KeywordRule) -> Column:
        keywords, *labels = rule
        return F.struct(*map(F.lit, labels), F.lit(bool(keywords))).cast(
            _PREDICTION_SCHEMA
        )

    matches = [
        F.when(contains_any(F.col("_lowered"), rule.keywords), index)
        for index, rule in enumerate(rules)
    ]
    return (
        df.withColumn("_lowered", F.lower(text_column))
        .withColumn(
            "_winner", evaluate_once(F.coalesce(*matches, F.lit(len(rules) - 1)))
        )
        .withColumn(
            output_column, F.get(F.array(*map(build_prediction, rules)), "_winner")
        )
        .drop("_lowered", "_winner")
    )


def classify_baseline(
    df: DataFrame, text_column: str = "input_text", output_column: str = "verdict"
) -> DataFrame:
    """Classify text using ``BASELINE_RULES``."""
    return classify(df, text_column, BASELINE_RULES, output_column)


def classify_domain(
    df: DataFrame, text_column: str = "input_text", output_column: str = "verdict"
) -> DataFrame:
    """Classify text using ``DOMAIN_RULES``."""
    return classify(df, text_column, DOMAIN_RULES, output_column)


def recategorize_spend(
    payments: DataFrame, rules: Sequence[KeywordRule] = DOMAIN_RULES
) -> DataFrame:
    """Suggest the keyword-matched category for each distinct payment whose current category is null or different."""
    suggested_category = F.col("verdict.category")
    mismatched = classify(payments, "description", rules).filter(
        F.col("verdict.matched") & ~suggested_category.eqNullSafe(F.col("category"))
    )
    suggestion_columns = (
        suggested_category.alias("suggested_category"),
        "verdict.unspsc_code",
    )
    return select_distinct_payments(
        mismatched, "category", "amount", *suggestion_columns
    )

"""Inject known anomalies into real payments to test a detector against ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED, RowRandomGenerator
from spendscope.functions.times import parse_time, interval_seconds
from spendscope.operators.anomalies import detect_anomalies
from spendscope.operators.payments import deduplicate_payments
from spendscope.plans.storage import materialize
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import (
    DUPLICATE_INVOICE,
    NORMAL,
    OFF_HOURS_HIGH_SPEND,
    POLICY_LIMIT_NO_PO,
    REIMBURSEMENT,
    TEXT,
    UNCATEGORIZED,
    UNCATEGORIZED_HIGH_VALUE,
)
from spendscope.sources.transactions import REQUIRED_COLUMNS

ANOMALY_TYPES = (
    DUPLICATE_INVOICE,
    POLICY_LIMIT_NO_PO,
    UNCATEGORIZED_HIGH_VALUE,
    OFF_HOURS_HIGH_SPEND,
)
DEFAULT_RATE = 0.03

# Injected values: the duplicate's delay, the off-hours time of day, and the amount range per anomaly type.
DUPLICATE_DELAY_MINUTES = 45
OFF_HOURS_TIME = "03:15"
AMOUNT_RANGES = {
    POLICY_LIMIT_NO_PO: (15_000, 60_000),
    UNCATEGORIZED_HIGH_VALUE: (12_000, 48_000),
    OFF_HOURS_HIGH_SPEND: (8_000, 35_000),
}

_DUPLICATE_SUFFIX = "-DUP"


def inject_anomalies(
    payments: DataFrame,
    rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    kinds: Sequence[str] = ANOMALY_TYPES,
) -> DataFrame:
    """Deduplicate payments and inject one of ``kinds``, with probability ``rate``, into each with a valid timestamp.

    ``planted`` holds the anomaly type or ``NORMAL``, and ``source_id`` holds the original transaction id.
    Injecting a duplicate invoice adds a later copy with an unused id and labels both rows.
    """
    if not kinds or not set(kinds) <= set(ANOMALY_TYPES):
        raise ValueError(f"kinds must be some of {', '.join(ANOMALY_TYPES)}")
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    rng = RowRandomGenerator(seed, "source_id")
    event_time = parse_time(F.col("txn_time"))
    anomaly_type = F.when(
        rng.chance("target", rate) & event_time.isNotNull(),
        rng.choice("kind", F.lit(list(kinds))),
    )
    labelled = deduplicate_payments(payments).withColumn(
        "source_id", F.col("transaction_id")
    )
    labelled = labelled.withColumn("planted", anomaly_type.otherwise(NORMAL))

    def has_anomaly(kind: str) -> Column:
        return F.col("planted") == kind

    def apply_overrides(column: str, *cases: tuple[Column, object]) -> Column:
        value = F.col(column)
        for condition, new_value in cases:
            value = F.when(condition, new_value).otherwise(value)
        return value

    is_copy = F.col("_is_copy")
    overrides = {
        "transaction_id": [
            (is_copy, F.concat("transaction_id", F.lit(_find_unused_suffix(payments))))
        ],
        "txn_time": [
            (
                is_copy,
                (event_time + interval_seconds(DUPLICATE_DELAY_MINUTES * 60)).cast(
                    TEXT
                ),
            ),
            (
                has_anomaly(OFF_HOURS_HIGH_SPEND),
                F.overlay("txn_time", F.lit(OFF_HOURS_TIME), 12),
            ),
        ],
        "amount": [
            (has_anomaly(kind), rng.amount("amount", *bounds))
            for kind, bounds in AMOUNT_RANGES.items()
        ],
        "po_number": [(has_anomaly(POLICY_LIMIT_NO_PO), None)],
        "category": [(has_anomaly(UNCATEGORIZED_HIGH_VALUE), UNCATEGORIZED)],
        "payment_method": [(has_anomaly(OFF_HOURS_HIGH_SPEND), REIMBURSEMENT)],
    }
    copy_flags = F.when(has_anomaly(DUPLICATE_INVOICE), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        labelled.withColumn("_is_copy", F.explode(copy_flags))
        .withColumns(
            {
                column: apply_overrides(column, *cases)
                for column, cases in overrides.items()
            }
        )
        .drop("_is_copy")
    )


def inject_duplicates(
    payments: DataFrame, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject only duplicate invoice payments."""
    return inject_anomalies(payments, rate, seed, [DUPLICATE_INVOICE])


def inject_no_po(
    payments: DataFrame, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject only high-value payments without a purchase order."""
    return inject_anomalies(payments, rate, seed, [POLICY_LIMIT_NO_PO])


def inject_uncategorized(
    payments: DataFrame, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject only high-value uncategorized payments."""
    return inject_anomalies(payments, rate, seed, [UNCATEGORIZED_HIGH_VALUE])


def inject_off_hours(
    payments: DataFrame, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject only high-value off-hours reimbursements."""
    return inject_anomalies(payments, rate, seed, [OFF_HOURS_HIGH_SPEND])


def detect_planted_anomalies(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject anomalies, run the detector on the full dataset, and return each injected anomaly with its flag."""
    injected = materialize(
        inject_anomalies(payments.select(*REQUIRED_COLUMNS), rate, seed)
    )
    is_original = (F.col("planted") == DUPLICATE_INVOICE) & (
        F.col("transaction_id") == F.col("source_id")
    )
    return (
        detect_anomalies(injected, policy)
        .filter((F.col("planted") != NORMAL) & ~is_original)
        .select("source_id", "planted", "txn_time", "amount", "spark_risk_flag")
    )


def _find_unused_suffix(payments: DataFrame) -> str:
    """Return a suffix that no transaction id ends with, even if the input already has injected duplicates."""
    existing_suffix = F.regexp_extract(
        "transaction_id", rf"(?:{_DUPLICATE_SUFFIX})++\z", 0
    )
    suffixed = payments.filter(F.col("transaction_id").endswith(_DUPLICATE_SUFFIX))
    return (suffixed.agg(F.max(existing_suffix)).first()[0] or "") + _DUPLICATE_SUFFIX

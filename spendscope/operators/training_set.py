"""Build balanced train and eval sets from a cleaned ledger."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED, RowRandomGenerator
from spendscope.functions.numbers import floor_fraction
from spendscope.functions.text import format_template
from spendscope.operators.examples import TEXT_COLUMNS, UNLISTED_VENDOR, build_examples
from spendscope.operators.sampling import (
    TRAIN_FRACTION,
    Strata,
    random_sample,
    split_by_group,
    is_sample_candidate,
    stratified_sample,
)
from spendscope.plans.joins import join_lookup
from spendscope.plans.skew import DEFAULT_MIN_HOT_ROWS
from spendscope.plans.storage import materialize
from spendscope.schemas import EVAL, MONEY, TRAIN

REAL = "REAL"

# Corruption kinds, mapped to the remark that each appends to the purpose.
REMARK_BY_KIND = {
    "MISSING_VENDOR": "no vendor on file, no supporting documentation",
    "EXTREME_AMOUNT": "amount significantly exceeds typical range for this category",
    "DUPLICATE_INVOICE": "duplicate submission — same invoice already paid this period",
}
# An extreme amount is the original amount (or this base, if it is not positive) times a factor in this range.
EXTREME_BASE = 500
EXTREME_FACTORS = (8, 20)
UNKNOWN_VENDOR = "Unknown Vendor"

_HIGH_RISK_POOL = "high-risk pool"


@dataclass(frozen=True)
class TrainingSetSpec:
    """Configuration for set sizes, the share of synthetic high-risk examples, and the train/eval split by purpose."""

    train_size: int = 2000
    eval_size: int = 300
    high_risk_share: float = 0.15
    train_fraction: float = TRAIN_FRACTION
    with_remarks: bool = True
    seed: int = DEFAULT_SEED


def inject_high_risk(
    lines: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    with_remarks: bool = True,
    line_count: int | None = None,
) -> DataFrame:
    """Generate ``n`` high-risk examples by corrupting random ledger lines, reusing lines only if there are too few.

    Remarks leak the label. Set ``with_remarks=False`` to test whether a model detects the corruption itself.
    Pass ``line_count``, if known, to avoid an extra scan.
    """
    sampled_lines = _sample_for_corruption(
        lines, n, lines.count() if line_count is None else line_count, seed
    )
    return build_examples(_corrupt(sampled_lines, seed, with_remarks))


def build_training_set(
    lines: DataFrame, spec: TrainingSetSpec = TrainingSetSpec()
) -> DataFrame:
    """Split cleaned lines by purpose, sample each split evenly by source category, add high-risk examples and shuffle.

    Corruption is applied after splitting and uses only each split's own lines, so no phrasing leaks into eval.
    ``lines`` is scanned three times: to split it, to count the strata, and to materialize the small set of
    sampling candidates. Pass a materialized DataFrame if it is expensive to compute.
    """
    split_lines = split_by_group(lines, "purpose", spec.train_fraction, spec.seed)
    split_lines = split_lines.withColumn(
        "stratum", F.concat_ws(" ", "split", "source_category")
    )
    target_sizes = {TRAIN: spec.train_size, EVAL: spec.eval_size}
    rng = RowRandomGenerator(spec.seed, "ledger_id")
    stratum_sizes = Strata.of(split_lines, "stratum").sizes
    strata = {split: Strata(stratum_sizes, split) for split in target_sizes}

    def is_split_candidate(split: str) -> Column:
        in_pool = is_sample_candidate(
            target_sizes[split], strata[split].rows(), rng, _HIGH_RISK_POOL
        )
        return (F.col("split") == split) & (
            in_pool | strata[split].may_be_sampled(target_sizes[split], rng)
        )

    candidates = stratum_sizes.add_to(split_lines).filter(
        is_split_candidate(TRAIN) | is_split_candidate(EVAL)
    )
    candidates = materialize(candidates.drop("stratum_size"))
    if candidates.count() <= DEFAULT_MIN_HOT_ROWS:
        # Small enough to rank in a single partition, which avoids a shuffle for each sample.
        candidates = candidates.coalesce(1)
    train_lines, eval_lines = (
        _sample_split_lines(
            candidates.filter(F.col("split") == split), size, strata[split], spec
        )
        for split, size in target_sizes.items()
    )
    examples = build_examples(
        _corrupt(train_lines.unionByName(eval_lines), spec.seed, spec.with_remarks)
    )
    return examples.select("split", "position", "ledger_id", "kind", *TEXT_COLUMNS)


def training_set_report(examples: DataFrame) -> DataFrame:
    """Count real examples, synthetic examples and risk labels per split. Requires ``parse_targets`` output."""
    risk_counts = examples.groupBy("split", "risk_assessment").agg(
        F.count("*").alias("count"), F.count_if(F.col("kind") == REAL).alias("real")
    )
    return risk_counts.groupBy("split").agg(
        F.sum("real").alias("real_count"),
        F.sum(F.col("count") - F.col("real")).alias("made_up_count"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("risk_assessment", "count")))
        ).alias("risk_counts"),
    )


def _sample_split_lines(
    lines: DataFrame, size: int, strata: Strata, spec: TrainingSetSpec
) -> DataFrame:
    """Sample the source lines for one split's examples, adding ``kind`` and ``position`` columns."""
    synthetic_count = floor_fraction(size, spec.high_risk_share)
    real_lines = stratified_sample(
        lines, "stratum", size - synthetic_count, "ledger_id", spec.seed, strata
    )
    real_lines = real_lines.drop("picked").withColumns(
        {"kind": F.lit(REAL), "example_no": F.lit(0)}
    )
    sampled_lines = real_lines.unionByName(
        _sample_for_corruption(lines, synthetic_count, strata.rows(), spec.seed)
    )
    # Randomize the order with a sample large enough to keep every row, even if each stratum adds an extra one.
    keyed_lines = sampled_lines.withColumn(
        "_example", F.struct("ledger_id", "example_no")
    )
    return random_sample(
        keyed_lines,
        size + strata.rows(1),
        0,
        RowRandomGenerator(spec.seed, "_example"),
        "order",
        ["split"],
    )


def _sample_for_corruption(
    lines: DataFrame, n: int, line_count: int, seed: int
) -> DataFrame:
    """Sample ``n`` random lines and assign each an ``example_no`` and a corruption ``kind``."""
    pool = random_sample(
        lines, n, line_count, RowRandomGenerator(seed, "ledger_id"), _HIGH_RISK_POOL
    )
    if 0 < line_count < n:
        example_positions = lines.sparkSession.range(n).select(
            F.col("id") + 1, F.col("id") % line_count + 1
        )
        sampled_lines = join_lookup(
            example_positions.toDF("example_no", "position"), pool, ["position"]
        ).drop("position")
    else:
        sampled_lines = pool.withColumnRenamed("position", "example_no")
    return sampled_lines.withColumn(
        "kind",
        RowRandomGenerator(seed, "example_no").choice(
            "kind", F.lit(list(REMARK_BY_KIND))
        ),
    )


def _corrupt(lines: DataFrame, seed: int, with_remarks: bool) -> DataFrame:
    """Corrupt each line according to its ``kind``, leaving ``REAL`` lines unchanged."""
    kind, amount, payee, purpose = map(F.col, ["kind", "amount", "payee", "purpose"])
    low, high = EXTREME_FACTORS
    factor = (
        low + (high - low) * RowRandomGenerator(seed, "example_no").uniform("factor")
    ).cast("decimal(11,9)")
    inflated_amount = (
        F.when(amount > 0, amount).otherwise(EXTREME_BASE) * factor
    ).cast(MONEY)
    remark = F.coalesce(
        *[F.when(kind == name, text) for name, text in REMARK_BY_KIND.items()]
    )
    corrupted_columns = {
        "payee": F.when(kind == "MISSING_VENDOR", UNLISTED_VENDOR).otherwise(
            F.coalesce(payee, F.lit(UNKNOWN_VENDOR))
        ),
        "amount": F.when(kind == "EXTREME_AMOUNT", inflated_amount).otherwise(
            F.abs(amount)
        ),
        "purpose": (
            format_template("{purpose} ({remark})", purpose=purpose, remark=remark)
            if with_remarks
            else purpose
        ),
        "risk": F.lit("HIGH"),
    }
    is_real = kind == REAL
    return lines.withColumns(
        {
            name: F.when(is_real, F.col(name)).otherwise(expr)
            for name, expr in corrupted_columns.items()
        }
    )

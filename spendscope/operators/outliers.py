"""Iterative z-score outlier detection: remove outliers and repeat until none are found.

Long-tailed amounts take dozens of iterations, but the payments need not be rescanned for each. An
iteration removes only a category's highest amounts, so the remainder is always all amounts up to some
upper bound (``ceiling``). One cumulative sum over the distinct amounts gives the mean and standard
deviation for every possible upper bound, reducing the iterations to a descending scan of that table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import null_as_false
from spendscope.operators.anomalies import OUTLIER_Z_THRESHOLD
from spendscope.operators.payments import select_distinct_payments
from spendscope.plans.joins import GroupLookup, join_lookup
from spendscope.plans.ordered import with_running_sums
from spendscope.plans.storage import checkpoint

# Maximum number of distinct amounts per category that a task scans in one batch.
STRIDE = 250_000


def iterative_outliers(
    payments: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD, stride: int = STRIDE
) -> DataFrame:
    """Return distinct outlier payments, with the iteration that removed each and its z-score in that iteration."""
    valid_payments = payments.dropna(subset=["category", "amount"])
    cutoffs = _find_cutoffs(
        _compute_cumulative_stats(valid_payments), z_threshold, stride
    )
    joined = join_lookup(
        valid_payments.select("transaction_id", "category", "amount"),
        cutoffs,
        ["category"],
    )
    # The last cutoff is the lowest, so it alone determines whether any iteration removes a payment.
    outliers = joined.filter(
        _z_score(F.col("amount"), F.element_at("cuts", -1)) > z_threshold
    )
    iteration = F.array_position(
        F.transform(
            "cuts", lambda cutoff: _z_score(F.col("amount"), cutoff) > z_threshold
        ),
        True,
    )
    return select_distinct_payments(
        outliers.withColumn("round_no", iteration.cast("int")),
        "category",
        "amount",
        "round_no",
        _z_score(F.col("amount"), F.element_at("cuts", F.col("round_no"))).alias(
            "z_score"
        ),
    )


def _z_score(amount: Column, stats: Column) -> Column:
    return F.try_divide(
        (amount - stats["amount"]).cast("double") + stats["above_mean"], stats["spread"]
    )


def _compute_cumulative_stats(payments: DataFrame) -> DataFrame:
    """Compute each distinct amount's ascending rank and cumulative mean and standard deviation within its category."""
    counts = checkpoint(
        select_distinct_payments(payments, "category", "amount")
        .groupBy("category", "amount")
        .count()
    )
    min_amounts = counts.groupBy("category").agg(F.min("amount").alias("lowest"))
    # Every cumulative range includes the minimum, so shifting by it keeps the sum of squares numerically stable.
    offset = (F.col("amount") - F.col("lowest")).cast("double")
    terms = {
        "rank": F.lit(1),
        "n": F.col("count"),
        "s1": F.col("count") * offset,
        "s2": F.col("count") * offset**2,
    }
    sums = with_running_sums(
        GroupLookup(min_amounts, "category").add_to(counts),
        ["category"],
        ["amount"],
        terms,
    )

    n, s1, s2 = F.col("n"), F.col("s1"), F.col("s2")
    stddev = F.sqrt(F.greatest(F.try_divide(s2 - s1 * s1 / n, n - 1), F.lit(0.0)))
    stats = F.struct(
        "rank", "amount", (offset - s1 / n).alias("above_mean"), stddev.alias("spread")
    )
    return checkpoint(sums.select("category", stats.alias("ceiling")))


def _find_cutoffs(
    cumulative_stats: DataFrame, z_threshold: float, stride: int
) -> DataFrame:
    """Return each category's cutoffs in order: the upper bound and statistics of each iteration that removes outliers.

    An amount that is an inlier under its own upper bound is also an inlier under any higher one, so the
    scan stops at the highest such amount (``floor``).
    """
    empty_cutoffs = F.array().cast(
        f"array<{cumulative_stats.schema['ceiling'].dataType.simpleString()}>"
    )
    scan_state = cumulative_stats.groupBy("category").agg(
        empty_cutoffs.alias("cuts"),
        _max_inlier_rank(F.col("ceiling"), z_threshold).alias("floor"),
        F.max("ceiling.rank").alias("top"),
    )
    is_converged = F.col("top") - stride <= F.col("floor")
    results = []
    while True:
        updated_state = checkpoint(
            _advance_cutoffs(cumulative_stats, scan_state, z_threshold, stride)
        )
        results.append(
            updated_state.filter(is_converged & (F.size("cuts") > 0)).select(
                "category", "cuts"
            )
        )
        pending = updated_state.filter(~is_converged)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, results)
        # Start the next batch below all amounts removed by the last cutoff, however many ranks that skips.
        next_top = _max_inlier_rank(F.element_at("cuts", -1), z_threshold).alias("top")
        scan_state = (
            join_lookup(cumulative_stats, pending, ["category"])
            .groupBy("category", "cuts", "floor")
            .agg(next_top)
        )


def _advance_cutoffs(
    cumulative_stats: DataFrame, scan_state: DataFrame, z_threshold: float, stride: int
) -> DataFrame:
    """Scan up to ``stride`` amounts down from ``top``. An inlier under the last cutoff becomes the next cutoff."""

    def append_if_inlier(cutoffs: Column, stats: Column) -> Column:
        already_removed = (
            _z_score(stats["amount"], F.try_element_at(cutoffs, F.lit(-1)))
            > z_threshold
        )
        return F.when(already_removed, cutoffs).otherwise(
            F.concat(cutoffs, F.array(stats))
        )

    rank = F.col("ceiling.rank")
    candidates = F.collect_list(F.when(rank > F.col("floor"), F.col("ceiling")))
    return (
        join_lookup(cumulative_stats, scan_state, ["category"])
        .filter(rank.between(F.col("top") - stride + 1, F.col("top")))
        .groupBy(*scan_state.columns)
        .agg(F.sort_array(candidates, asc=False).alias("stretch"))
        .withColumn("cuts", F.aggregate("stretch", "cuts", append_if_inlier))
        .drop("stretch")
    )


def _max_inlier_rank(cutoff: Column, z_threshold: float) -> Column:
    return F.max(
        F.when(
            ~null_as_false(_z_score(F.col("ceiling.amount"), cutoff) > z_threshold),
            F.col("ceiling.rank"),
        )
    )

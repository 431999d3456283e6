"""Weighted sampling with replacement from a table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.plans.joins import Lookup
from spendscope.plans.ordered import with_running_sums
from spendscope.plans.skew import find_hot_keys


class WeightedSampler:
    """Samples from the rows with a positive integer ``weight``. Falsy if there are no such rows.

    Rows are ordered by their columns and assigned consecutive cumulative weight ranges. The total weight is split into
    one bucket per row, so sampling is an equi-join on the bucket that matches fewer than two rows on average.
    """

    def __init__(self, population: DataFrame, weight: Column | int = 1):
        weighted = population.withColumn("_weight", F.lit(weight).cast("long")).filter(
            F.col("_weight") > 0
        )
        self._count, self._lots = weighted.agg(
            F.count("*"), F.coalesce(F.sum("_weight"), F.lit(1))
        ).first()
        self._bucket_lots = self._lots // max(self._count, 1)
        hot_keys = find_hot_keys(weighted, [], row_count=self._count)
        ranges = with_running_sums(
            weighted, [], population.columns, {"_end": F.col("_weight")}, hot_keys
        )
        buckets = F.sequence(self._bucket("_end - _weight"), self._bucket("_end - 1"))
        self._ranges = Lookup(
            ranges.withColumn("_bucket", F.explode(buckets)), ["_bucket"]
        )

    def __bool__(self) -> bool:
        return self._count > 0

    def draw_for(self, df: DataFrame, random_int: Column) -> DataFrame:
        """Join each row to the population row selected by ``random_int``, or add nulls if the sampler is empty."""
        draws = df.withColumn("_lot", F.pmod(random_int, F.lit(self._lots))).withColumn(
            "_bucket", self._bucket("_lot")
        )
        joined = self._ranges.join_to(draws, "left").filter(
            "_end IS NULL OR _lot BETWEEN _end - _weight AND _end - 1"
        )
        return joined.drop("_lot", "_bucket", "_weight", "_end")

    def _bucket(self, offset_expr: str) -> Column:
        return F.expr(f"({offset_expr}) DIV {self._bucket_lots}")

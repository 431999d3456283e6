"""Deterministic random values derived from a seed and a row key.

``rand`` and ``sample`` depend on partitioning, so their results can change on a task retry or a
different cluster. Hashing the key makes the results reproducible.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.schemas import MONEY

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RowRandomGenerator:
    """Per-row random generator based on the ``key`` column. Draws with different names are independent."""

    seed: int
    key: str

    def ticket(self, name: str) -> Column:
        """Hash the seed, draw name and row key to a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{name}"), self.key)

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return F.shiftrightunsigned(self.ticket(name), 11) / float(2**53)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(name) < probability

    def below(self, name: str, upper_bound: Column | int) -> Column:
        """Return a uniformly distributed integer from 0 to ``upper_bound - 1``."""
        return F.pmod(self.ticket(name), F.lit(upper_bound))

    def choice(self, name: str, options: Column) -> Column:
        """Pick an element uniformly at random from a non-empty array."""
        return F.get(options, self.below(name, F.size(options)).cast("int"))

    def amount(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed amount from ``low`` to ``high`` inclusive, in one-cent steps."""
        num_values = ((F.lit(high) - F.lit(low)) * 100).cast("long") + 1
        return (
            F.lit(low) + self.below(name, num_values) * F.lit(Decimal("0.01"))
        ).cast(MONEY)

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from spendscope.queries import spend
from spendscope.queries.common_sql import PAYMENTS_CTE
from tests.support import run_sql


@pytest.fixture(params=["large sample", "awkward_dir", "empty_dir"])
def folder(request, data_root):
    """Return each test data directory. Only the large sample exceeds the capacity of the sketches."""
    return (
        str(data_root / "sf0.1")
        if request.param == "large sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    statement = """
        SELECT category, list(amount ORDER BY amount) AS amounts FROM spend_transactions WHERE amount NOTNULL GROUP BY 1
    """
    amounts = {
        row["category"]: row["amounts"]
        for row in run_sql(folder, statement).to_pylist()
    }
    estimates = spend.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == {
        (name, pct): 1 for name in amounts for pct in (50, 90, 99)
    }
    for category, percentile, count, amount in estimates:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row in run_sql(
        folder, f"WITH {PAYMENTS_CTE} FROM deliveries WHERE event_time NOTNULL"
    ).to_pylist():
        for month in (row["spend_month"], "all"):
            groups[row["department"], month].append(row)
    estimates = spend.approx_distinct_vendors(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == {
        (*group, len(rows)): 1 for group, rows in groups.items()
    }
    for row in estimates:
        for column, estimate in [
            ("vendor_name", row.vendor_count),
            ("employee_id", row.employee_count),
        ]:
            exact_count = len({payment[column] for payment in groups[row[:2]]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_frequent_vendors_includes_all_frequent_and_excludes_rare(spark, folder):
    counts = Counter(
        run_sql(folder, "FROM spend_transactions WHERE vendor_name NOTNULL")[
            "vendor_name"
        ].to_pylist()
    )
    total = counts.total()
    estimates = spend.approx_frequent_vendors(spark, folder).collect()
    assert {name for name in counts if counts[name] >= 0.005 * total} <= {
        row.vendor_name for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert (
            counts[name] >= 0.003 * total
            and abs(estimate - counts[name]) <= 0.001 * total
            and total_rows == total
        )

"""Collect manually maintained configuration tables for use as literals in a query plan."""

from pyspark.sql import DataFrame, Row

MAX_PARAMETER_ROWS = 10_000


def collect_if_small(table: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect the table to the driver, or return None if it has more than ``max_rows`` rows."""
    rows = table.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_parameters(
    table: DataFrame, description: str, max_rows: int = MAX_PARAMETER_ROWS
) -> list[Row]:
    """Collect a configuration table, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = collect_if_small(table, max_rows)
    if rows is None:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows

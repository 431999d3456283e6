"""Spend policy thresholds and lists shared by the anomaly detector and the invoice audit."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import Any, Self

from pyspark.sql import SparkSession

from spendscope.sources import files

_THRESHOLDS = (
    "max_receiptless_amount",
    "mandatory_po_threshold",
    "high_risk_uncategorized_threshold",
)


@dataclass(frozen=True)
class OffHours:
    """Hours in which large expense claims are flagged. The range is inclusive and does not wrap past midnight."""

    start_hour: int = 1
    end_hour: int = 4
    max_expense_amount: Decimal = Decimal(1000)


@dataclass(frozen=True)
class Policy:
    """Spend limits in dollars. Only an amount strictly above a limit is a violation."""

    max_receiptless_amount: Decimal = Decimal(50)
    mandatory_po_threshold: Decimal = Decimal(5000)
    high_risk_uncategorized_threshold: Decimal = Decimal(10000)
    restricted_vendors: tuple[str, ...] = ("Apex Global Vendor LLC",)
    department_monthly_budget_limits: Mapping[str, Decimal] = field(
        default_factory=dict
    )
    off_hours: OffHours = OffHours()

    @property
    def amount_limits(self) -> list[Decimal]:
        """All limits that apply to a single payment's amount."""
        return [
            *(getattr(self, name) for name in _THRESHOLDS),
            self.off_hours.max_expense_amount,
        ]

    def overridden(self, settings: Mapping[str, Any]) -> Self:
        """Return a copy of this policy with the overrides in ``settings`` applied.

        Missing or null settings keep their current values, including those in the off-hours window.
        The restricted vendors and the budget limits are replaced rather than merged.
        """
        settings = _drop_none_values(settings)
        changes: dict[str, Any] = {
            name: _to_decimal(settings[name])
            for name in _THRESHOLDS
            if name in settings
        }
        if "restricted_vendors" in settings:
            names = settings["restricted_vendors"]
            if isinstance(names, str):
                raise ValueError("restricted_vendors must be a list of names")
            changes["restricted_vendors"] = tuple(
                name for name in names if name and name.strip()
            )
        if "department_monthly_budget_limits" in settings:
            limits = _drop_none_values(settings["department_monthly_budget_limits"])
            changes["department_monthly_budget_limits"] = {
                name: _to_decimal(limits[name]) for name in limits
            }
        window = _drop_none_values(settings.get("off_hours_restriction_window", {}))
        changes["off_hours"] = OffHours(
            int(window.get("start_hour", self.off_hours.start_hour)),
            int(window.get("end_hour", self.off_hours.end_hour)),
            _to_decimal(
                window.get("max_expense_amount", self.off_hours.max_expense_amount)
            ),
        )
        return replace(self, **changes)


DEFAULT_POLICY = Policy()


def load_policy(spark: SparkSession, path: str | None) -> Policy:
    """Load a JSON policy from any Spark-accessible file system. Return the defaults if the file is missing."""
    if path is None or not files.exists(spark, path):
        return DEFAULT_POLICY
    try:
        return DEFAULT_POLICY.overridden(
            json.loads(files.read_text(spark, path), parse_float=Decimal)
        )
    except (ValueError, TypeError, AttributeError, ArithmeticError) as error:
        raise ValueError(f"{path} is not a valid policy: {error}") from error


def _drop_none_values(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {name: value for name, value in settings.items() if value is not None}


def _to_decimal(value: Any) -> Decimal:
    return Decimal(str(value))

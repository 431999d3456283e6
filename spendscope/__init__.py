"""Procurement spend analytics on Apache Spark."""

from spendscope.policy import OffHours, Policy, load_policy

__all__ = ["OffHours", "Policy", "load_policy"]

"""Check department spend against calendar-month budgets.

``budgets`` is either a table of ``department`` and ``monthly_limit`` or a policy that defines the limits.
The join needs no hint because Spark knows the table's size and broadcasts it when it is small enough.
Budget points are not included in an invoice's risk score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numbers import format_money, sum_or_zero
from spendscope.functions.text import format_template, null_as_false
from spendscope.operators.payments import filter_valid_event_time
from spendscope.plans.joins import Lookup
from spendscope.plans.ordered import with_running_sums
from spendscope.plans.skew import find_hot_keys
from spendscope.policy import Policy
from spendscope.schemas import TABLE_SCHEMAS, TOTAL

BUDGET_KEYS = ("department", "spend_month")

# Points and message template for the budget rule.
OVER_BUDGET_POINTS = 20
OVER_BUDGET_MESSAGE = "Department '{department}' cumulative spend ${spend} exceeds monthly budget limit ${limit}"


def monthly_totals(payments: DataFrame) -> DataFrame:
    """Count and sum payments per department and month. Requires event time columns and supports streaming input."""
    return payments.groupBy(*BUDGET_KEYS).agg(
        F.count("*").alias("tx_count"), sum_or_zero("amount").alias("total_spend")
    )


def with_budget_status(
    df: DataFrame, budgets: DataFrame | Policy, spend_col: str
) -> DataFrame:
    """Add ``monthly_limit``, ``over_budget``, ``points`` and ``message`` by comparing ``spend_col`` with the budget."""
    if isinstance(budgets, Policy):
        limits = list(budgets.department_monthly_budget_limits.items())
        budgets = df.sparkSession.createDataFrame(
            limits, TABLE_SCHEMAS["department_budgets"]
        )
    over_budget = null_as_false(F.col(spend_col) > F.col("monthly_limit"))
    message = format_template(
        OVER_BUDGET_MESSAGE,
        department=F.col("department"),
        spend=format_money(spend_col),
        limit=format_money("monthly_limit"),
    )
    return df.join(budgets, "department", "left").withColumns(
        {
            "over_budget": over_budget,
            "points": F.when(over_budget, OVER_BUDGET_POINTS).otherwise(0),
            "message": F.when(over_budget, message),
        }
    )


def department_budget(payments: DataFrame, budgets: DataFrame | Policy) -> DataFrame:
    """Compare each department's monthly spend with its limit. Departments without a limit are never over budget."""
    monthly_status = with_budget_status(
        monthly_totals(filter_valid_event_time(payments)), budgets, "total_spend"
    )
    return monthly_status.select(
        *BUDGET_KEYS, "total_spend", "monthly_limit", "over_budget", "points", "message"
    )


def running_budget(payments: DataFrame, budgets: DataFrame | Policy) -> DataFrame:
    """Compute the department's month-to-date spend at each payment and flag payments made over budget.

    Partitioning by department and month would produce a few large partitions. Instead, running sums are
    computed within each hour and offset by the total of the earlier hours in that month.
    """
    order_cols = ["event_second", "transaction_id"]
    hour_keys = ["department", "hour_no"]
    bucketed = filter_valid_event_time(payments).select(
        *BUDGET_KEYS,
        *order_cols,
        F.floor(F.col("event_second") / 3600).alias("hour_no"),
        F.coalesce("amount", F.lit(0)).alias("amount"),
    )
    hourly_totals = bucketed.groupBy(*hour_keys, "spend_month").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("spend")
    )
    prior_spend = F.sum("spend").over(
        Window.partitionBy(*BUDGET_KEYS).orderBy("hour_no")
    ) - F.col("spend")
    offsets = Lookup(
        hourly_totals.select(
            *hour_keys, "rows", prior_spend.cast(TOTAL).alias("opening")
        ),
        hour_keys,
        match_nulls=True,
    )

    hot_keys = find_hot_keys(offsets.table, hour_keys, F.col("rows"))
    running_totals = with_running_sums(
        offsets.join_to(bucketed),
        hour_keys,
        order_cols,
        {"in_hour": F.col("amount")},
        hot_keys,
    )
    running_totals = running_totals.withColumn(
        "spend_to_date", (F.col("opening") + F.col("in_hour")).cast(TOTAL)
    )
    return with_budget_status(running_totals, budgets, "spend_to_date").select(
        "transaction_id", *BUDGET_KEYS, "spend_to_date", "over_budget", "points"
    )

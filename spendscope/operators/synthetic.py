"""Generate synthetic test data of any size from category profiles.

Every value depends only on the seed and row number, so the output is reproducible on any cluster.
Profiles, templates and departments are sorted deterministically and sampled by random number. Their count is
not limited, and the generated rows are not shuffled as long as these tables are small enough to broadcast.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED, RowRandomGenerator
from spendscope.functions.text import format_template
from spendscope.functions.times import interval_seconds, timestamp_literal
from spendscope.operators.examples import TEXT_COLUMNS, build_examples
from spendscope.plans.urn import WeightedSampler
from spendscope.schemas import PAYMENT_SCHEMA, PAYMENT_METHODS, TEXT

# Payment generation settings.
START_DATE = date(2025, 1, 1)
DAYS = 91
FIRST_TRANSACTION_NO = 100_000
FIRST_INVOICE_NO = 800_000
EMPLOYEE_NUMBER_RANGE = range(1001, 1501)
PO_NUMBER_RANGE = range(50_000, 100_000)
PO_AMOUNT_THRESHOLD = 3000
PO_PROBABILITY = 0.7
RECEIPT_PROBABILITY = 0.85
DESCRIPTION_TEMPLATE = (
    "{category} purchase from {vendor} for {department} team operations."
)
GENERIC_VENDOR = "Generic Vendor Inc"

# Minimum and maximum amount of a generated example.
EXAMPLE_AMOUNT_RANGE = (100, 50_000)


def expand_profiles(
    profiles: DataFrame,
    departments: DataFrame,
    n: int,
    start_date: date = START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n`` payments, sampling categories by positive profile weight. Empty if no weight is positive."""
    rng = RowRandomGenerator(seed, "id")
    row_id = F.col("id")
    bound_columns = ("min_amount", "max_amount")
    amount_bounds = [
        F.least(*bound_columns).alias("low"),
        F.greatest(*bound_columns).alias("high"),
    ]
    category_sampler = WeightedSampler(
        profiles.select("category", "weight", _vendors_or_default(), *amount_bounds),
        F.col("weight"),
    )
    df = profiles.sparkSession.range(n if category_sampler else 0)
    df = category_sampler.draw_for(df, rng.ticket("category"))
    df = WeightedSampler(departments.select("department").dropna()).draw_for(
        df, rng.ticket("department")
    )

    def generate_id(prefix: str, id_range: range) -> Column:
        return F.concat(
            F.lit(prefix), id_range.start + rng.below(prefix, len(id_range))
        )

    minute_offset = rng.below("minute", DAYS * 24 * 60)
    base_columns = {
        "transaction_id": F.concat(F.lit("TXN-"), row_id + FIRST_TRANSACTION_NO),
        "invoice_number": F.concat(F.lit("INV-"), row_id + FIRST_INVOICE_NO),
        "txn_time": (
            timestamp_literal(datetime.combine(start_date, time()))
            + minute_offset * interval_seconds(60)
        ).cast(TEXT),
        "vendor_name": rng.choice("vendor", F.col("vendors")),
        "employee_id": generate_id("EMP-", EMPLOYEE_NUMBER_RANGE),
        "amount": rng.amount("amount", F.col("low"), F.col("high")),
        "receipt_attached": rng.chance("receipt", RECEIPT_PROBABILITY),
        "payment_method": rng.choice("method", F.lit(list(PAYMENT_METHODS))),
    }
    derived_columns = {
        "po_number": F.when(
            (F.col("amount") > PO_AMOUNT_THRESHOLD) & rng.chance("po", PO_PROBABILITY),
            generate_id("PO-", PO_NUMBER_RANGE),
        ),
        "description": format_template(
            DESCRIPTION_TEMPLATE,
            category=F.col("category"),
            vendor=F.col("vendor_name"),
            department=F.col("department"),
        ),
    }
    return (
        df.withColumns(base_columns)
        .withColumns(derived_columns)
        .select(PAYMENT_SCHEMA.names)
    )


def expand_templates(
    profiles: DataFrame, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` examples, each from a uniformly sampled complete template and a vendor in its category."""
    templates = profiles.select(
        "category", "vendor_names", F.posexplode("templates").alias("place", "template")
    )
    complete_templates = templates.select(
        "category", "place", "template.*", _vendors_or_default()
    ).dropna()
    template_sampler = WeightedSampler(
        complete_templates.withColumnRenamed("description", "purpose")
    )
    rng = RowRandomGenerator(seed, "example_no")
    example_ids = profiles.sparkSession.range(1, n + 1 if template_sampler else 1).toDF(
        "example_no"
    )
    lines = template_sampler.draw_for(example_ids, rng.ticket("template")).withColumns(
        {
            "payee": rng.choice("vendor", F.col("vendors")),
            "amount": rng.amount("amount", *EXAMPLE_AMOUNT_RANGE),
        }
    )
    return build_examples(lines).select("example_no", *TEXT_COLUMNS)


def _vendors_or_default() -> Column:
    non_null_vendors = F.array_compact("vendor_names")
    return (
        F.when(F.size(non_null_vendors) > 0, non_null_vendors)
        .otherwise(F.lit([GENERIC_VENDOR]))
        .alias("vendors")
    )

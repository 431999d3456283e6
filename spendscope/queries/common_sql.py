"""Shared SQL expressions and CTEs for the DuckDB reference queries.

The queries are written for clarity, with plain windows and joins, and deliberately share no
constants with the Spark code they validate.
"""

WHITE_SPACE = r"[\t-\r \x85\p{Z}]"


def parse_time_sql(text: str, digits: str = r"\d\d") -> str:
    """Build SQL that parses a timestamp whose fields after the year match ``digits``, or yields null if invalid."""
    pattern = rf"\d{{4}}-{digits}-{digits} {digits}:{digits}:{digits}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


def is_blank_sql(text: str) -> str:
    """Build SQL that checks whether the text is empty or only whitespace."""
    return f"regexp_full_match({text}, '{WHITE_SPACE}*')"


def strip_sql(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def format_money_sql(amount: str) -> str:
    """Build SQL that formats an amount with comma thousands separators and two decimal places."""
    dollars = f"format('{{:,}}', CAST(trunc(abs({amount})) AS HUGEINT))"
    return f"(CASE WHEN {amount} < 0 THEN '-' ELSE '' END || {dollars} || right(CAST({amount} AS VARCHAR), 3))"


def total(amount: str = "amount", condition: str = "true") -> str:
    """Build SQL for an exact decimal sum that defaults to 0 when there are no values."""
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(28, 2))"


def rounded_divide_sql(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL that divides non-negative integers, rounding half up, or yields null if the divisor is 0."""
    unscaled = f"(2 * CAST({dividend} AS HUGEINT) * {10**scale} + ({divisor})) // (2 * nullif({divisor}, 0))"
    return f"CAST(CAST({unscaled} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percent_sql(numerator: str, denominator: str = "count(*)") -> str:
    """Build SQL for one count as a percentage of another."""
    return rounded_divide_sql(f"100 * ({numerator})", denominator, 5, 2)


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two counts, or 0 if the denominator is 0."""
    return f"CAST(coalesce({rounded_divide_sql(numerator, denominator, 5, 4)}, 0) AS DECIMAL(5, 4))"


def json_object_sql(text: str) -> str:
    """Build SQL that nulls out text unless it is one strict JSON object, as DuckDB allows trailing commas and NaN."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, ',\s*[}}\]]|(?i)nan|inf')"
    return rf"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{') AND NOT {is_nonstandard} THEN {text} END"


def json_text_sql(document: str, key: str) -> str:
    """Build SQL that extracts a top-level JSON field, or yields null if it is missing or not a string."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN json_extract_string({document}, '$.{key}') END"


# ``deliveries`` contains all rows with parsed timestamps; ``payments`` deduplicates them.
PAYMENTS_CTE = f"""
deliveries AS (
    SELECT *, {parse_time_sql("txn_time")} AS event_time, strftime(event_time, '%Y-%m') AS spend_month
    FROM spend_transactions
),
payments AS (SELECT DISTINCT * FROM deliveries)"""


def detector_flags_cte(name: str, source: str) -> str:
    """Build a CTE called ``name`` that adds the anomaly detection columns to ``source``."""
    return f"""
{name} AS (
    SELECT *,
        coalesce(z_score > 3, false) AS is_outlier,
        CASE
            WHEN is_duplicate THEN 'DUPLICATE_INVOICE'
            WHEN no_po THEN 'POLICY_LIMIT_NO_PO'
            WHEN uncategorized THEN 'UNCATEGORIZED_HIGH_VALUE'
            WHEN off_hours THEN 'OFF_HOURS_HIGH_SPEND'
            WHEN z_score > 3 THEN 'STATISTICAL_OUTLIER'
            ELSE 'NORMAL'
        END AS spark_risk_flag
    FROM (
        SELECT *,
            CASE WHEN category IS NOT NULL AND min(amount) OVER peers < max(amount) OVER peers
                THEN (amount - avg(amount) OVER peers) / stddev_samp(amount) OVER peers ELSE 0 END AS z_score,
            coalesce(epoch(event_time) - epoch(lag(event_time) OVER same) <= 172800, false) AS is_duplicate,
            coalesce(amount > 5000 AND po_number IS NULL, false) AS no_po,
            coalesce(amount > 10000 AND category = 'Uncategorized', false) AS uncategorized,
            coalesce(amount > 1000 AND payment_method = 'Employee Expense Reimbursement'
                AND hour(event_time) BETWEEN 1 AND 4, false) AS off_hours
        FROM {source}
        WINDOW peers AS (PARTITION BY category),
            same AS (PARTITION BY vendor_name, amount ORDER BY event_time, transaction_id)
    )
)"""


DETECTED_CTE = f"{PAYMENTS_CTE}, {detector_flags_cte('detected', 'deliveries')}"

# Examples with their labels parsed from the JSON output text.
TARGETS_CTE = f"""
targets AS (
    SELECT *,
        {json_text_sql("answer", "category")} AS category,
        {json_text_sql("answer", "unspsc_code")} AS unspsc_code,
        {json_text_sql("answer", "risk_assessment")} AS risk_assessment,
        category IS NOT NULL AND unspsc_code IS NOT NULL AS usable
    FROM (SELECT *, {json_object_sql(strip_sql("output_text"))} AS answer FROM spend_examples)
)"""

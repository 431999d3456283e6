"""The spend reports in DuckDB SQL."""

from spendscope.queries.common_sql import (
    DETECTED_CTE,
    PAYMENTS_CTE,
    format_money_sql,
    percent_sql,
    rounded_divide_sql,
    total,
)
from spendscope.queries.detection_sql import FLAGGED_TRANSACTIONS

_FLAGGED = "spark_risk_flag <> 'NORMAL'"

DEPARTMENT_SPEND = f"""
SELECT department, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend,
    CAST(sign(sum(amount)) * {rounded_divide_sql("abs(sum(amount)) * 100", "100 * count(amount)", 24, 2)} AS DECIMAL(18, 2))
        AS avg_spend,
    count(*) AS tx_count,
    CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, department NULLS LAST) AS INTEGER) AS spend_rank
FROM spend_transactions
GROUP BY department
"""

TOP_VENDORS = """
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, vendor_name NULLS LAST) AS INTEGER) AS spend_rank,
    vendor_name AS vendor, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend, count(*) AS tx_count
FROM spend_transactions
GROUP BY vendor_name
QUALIFY spend_rank <= 10
"""

ANOMALY_BREAKDOWN = f"""
WITH {DETECTED_CTE}
SELECT spark_risk_flag, replace(spark_risk_flag, '_', ' ') AS anomaly_type, count(*) AS tx_count,
    CASE WHEN {_FLAGGED} THEN {percent_sql("count(*)", f"(SELECT count(*) FROM detected WHERE {_FLAGGED})")} END
        AS share_pct
FROM detected
GROUP BY spark_risk_flag
"""

SPEND_SUMMARY = f"""
SELECT CAST(coalesce(sum(tx_count), 0) AS BIGINT) AS total_transactions,
    CAST(coalesce(sum(tx_count) FILTER ({_FLAGGED}), 0) AS BIGINT) AS flagged_total_count,
    coalesce(list(struct_pack(flag := spark_risk_flag, tx_count) ORDER BY spark_risk_flag), []) AS anomalies,
    (
        SELECT coalesce(list(struct_pack(department, total_spend, avg_spend, tx_count) ORDER BY spend_rank), [])
        FROM ({DEPARTMENT_SPEND})
    ) AS department_spend,
    (
        SELECT coalesce(list(struct_pack(vendor, total_spend, tx_count) ORDER BY spend_rank), []) FROM ({TOP_VENDORS})
    ) AS top_vendors
FROM ({ANOMALY_BREAKDOWN})
"""

SPEND_KPIS = f"""
WITH {DETECTED_CTE}
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend,
    count(*) FILTER ({_FLAGGED}) AS flagged_count, {percent_sql("flagged_count")} AS anomaly_rate
FROM detected
"""

FLAGGED_SAMPLE = (
    f"{FLAGGED_TRANSACTIONS} ORDER BY transaction_id, spark_risk_flag LIMIT 100"
)

MONTHLY_SPEND_ROLLUP = f"""
WITH {DETECTED_CTE}
SELECT CAST(3 - grouping(spend_month) - grouping(department) - grouping(category) AS INTEGER) AS depth,
    spend_month, department, category, count(*) AS tx_count, {total()} AS total_spend,
    count(*) FILTER ({_FLAGGED}) AS flagged_count, {total("amount", _FLAGGED)} AS flagged_spend
FROM detected
GROUP BY ROLLUP (spend_month, department, category)
HAVING count(*) > 0
"""

TOP_VENDORS_PER_DEPARTMENT = """
SELECT department,
    CAST(row_number() OVER (PARTITION BY department ORDER BY sum(amount) DESC, vendor_name NULLS LAST) AS INTEGER)
        AS spend_rank,
    vendor_name, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend, count(*) AS tx_count,
    CAST(sum(amount) AS DOUBLE) / nullif(sum(sum(amount)) OVER (PARTITION BY department), 0) AS spend_share
FROM spend_transactions
WHERE amount IS NOT NULL
GROUP BY department, vendor_name
QUALIFY spend_rank <= 10
"""

DEPARTMENT_BUDGET = f"""
WITH {PAYMENTS_CTE},
months AS (
    SELECT department, spend_month, {total()} AS total_spend FROM deliveries WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT department, spend_month, total_spend, monthly_limit,
    coalesce(total_spend > monthly_limit, false) AS over_budget,
    CASE WHEN over_budget THEN 20 ELSE 0 END AS points,
    CASE WHEN over_budget THEN 'Department ''' || department || ''' cumulative spend $' || {format_money_sql("total_spend")}
        || ' exceeds monthly budget limit $' || {format_money_sql("monthly_limit")} END AS message
FROM months LEFT JOIN department_budgets USING (department)
"""

RUNNING_BUDGET = f"""
WITH {PAYMENTS_CTE},
running AS (
    SELECT transaction_id, department, spend_month,
        CAST(sum(coalesce(amount, 0)) OVER (
            PARTITION BY department, spend_month ORDER BY event_time, transaction_id ROWS UNBOUNDED PRECEDING
        ) AS DECIMAL(28, 2)) AS spend_to_date
    FROM deliveries
    WHERE event_time IS NOT NULL
)
SELECT running.*, coalesce(spend_to_date > monthly_limit, false) AS over_budget,
    CASE WHEN over_budget THEN 20 ELSE 0 END AS points
FROM running LEFT JOIN department_budgets USING (department)
"""

CONSOLIDATE_VENDORS = rf"""
WITH RECURSIVE {PAYMENTS_CTE},
names AS (
    SELECT vendor_name, count(*) AS tx_count, sum(amount) AS spend,
        regexp_replace(lower(nfc_normalize(vendor_name)), '[^\pL\p{{Nd}}]', '', 'g') AS core
    FROM payments WHERE vendor_name IS NOT NULL GROUP BY vendor_name
),
long_cores AS (SELECT DISTINCT core FROM names WHERE length(core) >= 10),
deletions AS (
    SELECT core, place, left(core, place - 1) || substr(core, place + 1) AS rest
    FROM (SELECT core, unnest(range(1, length(core) + 1)) AS place FROM long_cores)
),
links AS (
    SELECT x.core AS a, y.core AS b FROM deletions x JOIN deletions y USING (place, rest)
    UNION SELECT unnest([core, rest]), unnest([rest, core]) FROM deletions WHERE rest IN (FROM long_cores)
),
reach(core, other) AS (SELECT core, core FROM names UNION SELECT core, b FROM reach JOIN links ON other = a),
vendors AS (SELECT core, min(other) AS vendor FROM reach GROUP BY core)
SELECT vendor_name, tx_count,
    first(vendor_name) OVER (same_vendor ORDER BY tx_count DESC, vendor_name) AS canonical_name,
    count(*) OVER same_vendor AS name_count,
    CAST(coalesce(sum(spend) OVER same_vendor, 0) AS DECIMAL(28, 2)) AS vendor_spend
FROM names JOIN vendors USING (core)
WINDOW same_vendor AS (PARTITION BY vendor, if(core = '', vendor_name, NULL))
"""

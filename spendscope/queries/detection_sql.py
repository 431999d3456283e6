"""DuckDB reference SQL for the detection queries."""

from spendscope.queries.common_sql import (
    DETECTED_CTE,
    PAYMENTS_CTE,
    detector_flags_cte,
    ratio_sql,
)

DETECT_ANOMALIES = (
    f"WITH {DETECTED_CTE} SELECT transaction_id, z_score, spark_risk_flag FROM detected"
)

FLAGGED_TRANSACTIONS = f"""
WITH {DETECTED_CTE}
SELECT transaction_id, invoice_number, txn_time, vendor_name, department, category, amount, po_number,
    payment_method, z_score, spark_risk_flag
FROM detected
WHERE spark_risk_flag <> 'NORMAL'
"""

SPEND_ANOMALY_JOB = FLAGGED_TRANSACTIONS

INCREMENTAL_ANOMALY_REFRESH = f"""
WITH {PAYMENTS_CTE},
{detector_flags_cte("earlier", "(FROM payments WHERE posted_at < TIMESTAMP '2025-06-01')")},
{detector_flags_cte("later", "payments")}
SELECT transaction_id, earlier.spark_risk_flag AS previous_flag, later.spark_risk_flag
FROM later LEFT JOIN earlier USING (transaction_id)
"""

CATEGORY_STATS = """
SELECT category, count(*) AS tx_count, count(amount) AS amount_count,
    avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount
FROM spend_transactions
GROUP BY category
"""

STATISTICAL_OUTLIERS = f"""
WITH {DETECTED_CTE} SELECT transaction_id, category, amount, z_score FROM detected WHERE is_outlier
"""

# Each iteration recomputes z-scores over the payments not yet flagged as outliers.
ITERATIVE_OUTLIERS = """
WITH RECURSIVE steps AS (
    SELECT DISTINCT transaction_id, category, amount, 0 AS round_no, CAST(0 AS DOUBLE) AS z_score, true AS goes_on
    FROM spend_transactions
    WHERE category IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT transaction_id, category, amount, round_no + 1, score, max(score) OVER (PARTITION BY category) > 3
    FROM (
        SELECT *, coalesce((amount - avg(amount) OVER peers) / nullif(stddev_samp(amount) OVER peers, 0), 0) AS score
        FROM steps
        WHERE goes_on AND z_score <= 3
        WINDOW peers AS (PARTITION BY category)
    )
)
SELECT transaction_id, category, amount, round_no, z_score FROM steps WHERE z_score > 3
"""

POLICY_BREACHES = f"""
WITH {DETECTED_CTE}
SELECT transaction_id, amount, no_po, uncategorized, off_hours FROM detected WHERE no_po OR uncategorized OR off_hours
"""

RULE_OVERLAP = f"""
WITH {DETECTED_CTE}
SELECT is_duplicate, no_po, uncategorized, off_hours, is_outlier,
    count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend
FROM detected
GROUP BY ALL
"""

DUPLICATE_PAYMENTS = f"""
WITH {PAYMENTS_CTE}
SELECT transaction_id, vendor_name, amount, event_time, lag(transaction_id) OVER same AS previous_id,
    date_diff('second', lag(event_time) OVER same, event_time) AS gap_seconds
FROM deliveries
WHERE event_time IS NOT NULL
WINDOW same AS (PARTITION BY vendor_name, amount ORDER BY event_time, transaction_id)
QUALIFY gap_seconds <= 172800
"""

DUPLICATE_CHAINS = f"""
WITH {PAYMENTS_CTE}, {detector_flags_cte("flagged", "payments")},
numbered AS (
    SELECT *, count(*) FILTER (NOT is_duplicate)
        OVER (PARTITION BY vendor_name, amount ORDER BY event_time, transaction_id) AS chain_no
    FROM flagged
    WHERE event_time IS NOT NULL
)
SELECT first(transaction_id ORDER BY event_time, transaction_id) AS first_id, vendor_name, amount,
    min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS payment_count,
    CAST(amount * (count(*) - 1) AS DECIMAL(28, 2)) AS excess_amount
FROM numbered
GROUP BY vendor_name, amount, chain_no
HAVING count(*) > 1
"""

REPEATED_INVOICE_NUMBERS = f"""
WITH {PAYMENTS_CTE}
SELECT vendor_name, invoice_number, count(*) AS payment_count, count(DISTINCT amount) AS distinct_amounts,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_paid, min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM payments
WHERE vendor_name <> '' AND invoice_number <> ''
GROUP BY ALL
HAVING count(*) > 1
"""

# Find connected components by propagating the minimum ID, starting only from payments with no lower-ID neighbour.
DUPLICATE_CASE_GROUPS = f"""
WITH RECURSIVE {PAYMENTS_CTE}, {detector_flags_cte("flagged", "(FROM payments WHERE vendor_name <> '')")},
runs AS (
    SELECT *, count(*) FILTER (NOT is_duplicate)
        OVER (PARTITION BY vendor_name, amount ORDER BY event_time, transaction_id) AS run_no
    FROM flagged
),
links AS (
    SELECT transaction_id AS a, min(transaction_id) OVER (PARTITION BY vendor_name, amount, run_no) AS b
    FROM runs WHERE amount IS NOT NULL
    UNION
    SELECT transaction_id, min(transaction_id) OVER (PARTITION BY vendor_name, invoice_number)
    FROM runs WHERE invoice_number <> ''
),
edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached AS (
    SELECT a AS transaction_id, a AS origin FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = transaction_id WHERE origin < b
)
SELECT transaction_id, case_id, count(*) OVER same_case AS case_size,
    CAST(coalesce(sum(amount) OVER same_case, 0) AS DECIMAL(28, 2)) AS case_spend
FROM (SELECT transaction_id, min(origin) AS case_id FROM reached GROUP BY ALL) JOIN payments USING (transaction_id)
WINDOW same_case AS (PARTITION BY case_id)
"""

DETECTOR_LABEL_METRICS = f"""
WITH {DETECTED_CTE},
mentions AS (
    SELECT anomaly_flag, spark_risk_flag, unnest(list_distinct([anomaly_flag, spark_risk_flag])) AS label
    FROM detected
    WHERE anomaly_flag IS NOT NULL
),
counts AS (
    SELECT label, count(*) FILTER (anomaly_flag = label) AS labelled_count,
        count(*) FILTER (spark_risk_flag = label) AS flagged_count,
        count(*) FILTER (anomaly_flag = spark_risk_flag) AS agreed_count
    FROM mentions
    GROUP BY label
)
SELECT *, {ratio_sql("agreed_count", "flagged_count")} AS class_precision,
    {ratio_sql("agreed_count", "labelled_count")} AS class_recall
FROM counts
"""

SPLIT_PURCHASES = f"""
WITH {PAYMENTS_CTE},
candidates AS (
    SELECT * FROM payments
    WHERE po_number IS NULL AND amount > 0 AND amount <= 5000 AND vendor_name <> '' AND employee_id <> ''
)
SELECT own.transaction_id, vendor_name, employee_id, own.txn_time, own.amount,
    first(other.transaction_id ORDER BY other.event_time, other.transaction_id) AS first_id,
    count(*) AS payment_count, CAST(sum(other.amount) AS DECIMAL(28, 2)) AS purchase_total
FROM candidates own JOIN candidates other USING (vendor_name, employee_id)
WHERE epoch(own.event_time) - epoch(other.event_time) BETWEEN 0 AND 172800
GROUP BY ALL
HAVING purchase_total > 5000
"""

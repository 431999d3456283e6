"""The ingestion, export and data quality queries in DuckDB SQL."""

from spendscope.queries.common_sql import (
    DETECTED_CTE,
    PAYMENTS_CTE,
    TARGETS_CTE,
    is_blank_sql,
)

_NAMES = (
    "transaction_id invoice_number txn_time vendor_name employee_id department category amount po_number "
    "receipt_attached payment_method description"
).split()
_COLUMNS = ", ".join(_NAMES)
_RECORD = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_NAMES)) + "$"
_UNQUOTED = ", ".join(
    f"""nullif(if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS {name}"""
    for name in _NAMES
)

_LINES = rf"""
judged AS (
    SELECT line_id, {_UNQUOTED},
        CASE
            WHEN NOT regexp_matches(line_text, '{_RECORD}') THEN 'malformed'
            WHEN transaction_id = 'transaction_id' THEN 'header'
            WHEN transaction_id IS NULL THEN 'no_id'
            WHEN NOT regexp_full_match(amount, '-?\d{{1,14}}(\.\d+)?') THEN 'bad_amount'
            WHEN lower(receipt_attached) NOT IN ('true', 'false') THEN 'bad_receipt'
            ELSE 'ok'
        END AS status
    FROM (SELECT *, regexp_extract(line_text, '{_RECORD}', {_NAMES}) AS raw FROM spend_csv_lines)
),
good AS (
    SELECT * REPLACE (
        try_cast(amount AS DECIMAL(18, 2)) AS amount, lower(receipt_attached) = 'true' AS receipt_attached
    )
    FROM judged
    WHERE status = 'ok'
)"""

INGEST_SPEND_CSV = f"""
WITH {_LINES}
SELECT line_id, status, {_COLUMNS} FROM (SELECT line_id, status FROM judged) LEFT JOIN good USING (line_id, status)
"""

MERGE_SPEND_CORRECTIONS = f"""
WITH {_LINES},
stored AS (SELECT DISTINCT transaction_id, struct_pack({_COLUMNS}) AS was FROM spend_transactions),
sent AS (SELECT transaction_id, arg_max(struct_pack({_COLUMNS}), line_id) AS becomes FROM good GROUP BY transaction_id)
SELECT unnest(coalesce(becomes, was)),
    CASE WHEN was IS NULL THEN 'inserted' WHEN coalesce(becomes, was) IS DISTINCT FROM was THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN sent USING (transaction_id)
"""

TRANSACTION_QUALITY_REPORT = f"""
WITH {PAYMENTS_CTE},
counts AS (
    SELECT count(*) AS total_rows,
        count(*) - count(DISTINCT transaction_id) AS repeated_row,
        count(*) FILTER (event_time IS NULL) AS bad_time,
        count(*) FILTER (posted_at > event_time + INTERVAL 172800 SECOND) AS late,
        count(*) FILTER (amount IS NULL) AS no_amount,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (vendor_name IS NULL OR {is_blank_sql("vendor_name")}) AS no_vendor,
        count(*) FILTER ({is_blank_sql("po_number")} OR lower(po_number) = 'none') AS placeholder_po,
        count(*) FILTER (weight IS NULL) AS unknown_category,
        count(*) FILTER (
            coalesce(payment_method, '') NOT IN ('Corporate Card', 'Direct Invoice', 'Employee Expense Reimbursement')
        ) AS unknown_method
    FROM deliveries LEFT JOIN category_profiles USING (category)
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
"""

EXPORT_TRANSACTIONS = (
    f"SELECT {_COLUMNS}, anomaly_flag, posted_at FROM spend_transactions"
)

REFRESH_ALL_STAGES = f"""
WITH {DETECTED_CTE}, {TARGETS_CTE},
outputs AS (
    SELECT 'store' AS stage, count(*) AS row_count FROM spend_transactions
    UNION ALL SELECT 'detect', count(*) FROM detected WHERE spark_risk_flag <> 'NORMAL'
    UNION ALL SELECT 'benchmark', count(*) FROM targets WHERE usable
)
SELECT run_no, stage, if(run_no = 2 AND stage = 'store', 'skipped', 'ran') AS action, row_count
FROM outputs JOIN (VALUES (1), (2), (3)) AS runs (run_no) ON run_no > 1 OR stage = 'store'
"""

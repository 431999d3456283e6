"""DuckDB SQL for the expected contents of each streaming output table after a backfill."""

from spendscope.queries.audit_sql import AUDIT_INVOICES, AUDITS, CURRENT_INVOICES
from spendscope.queries.common_sql import (
    PAYMENTS_CTE,
    detector_flags_cte,
    percent_sql,
    total,
)
from spendscope.queries.models_sql import SCORED_REPLIES

AUDIT_INVOICE_STREAM = AUDIT_INVOICES

STREAM_AUDIT_HOURLY = f"""
WITH {AUDITS}
SELECT date_trunc('hour', invoices.received_at) AS hour_start, coalesce(risk_level, invoices.status) AS outcome,
    count(*) AS message_count, CAST(sum(audits.amount) AS DECIMAL(28, 2)) AS total_amount
FROM invoices LEFT JOIN audits USING (message_id)
GROUP BY ALL
"""

STREAM_INVOICE_STATUS = f"""
WITH {AUDITS}, {CURRENT_INVOICES}
SELECT vendor_name, invoice_number, message_id, received_at, amount, risk_score, recommended_action, submission_count
FROM current_invoices
"""

STREAM_EXPLAINED_AUDITS = f"""
WITH {AUDITS}
SELECT a.message_id, risk_score, call_id, coalesce(reply_text, explanation) AS explanation
FROM audits a
LEFT JOIN audit_replies r ON r.message_id = a.message_id AND error_code IS NULL AND reply_text <> ''
    AND replied_at BETWEEN received_at AND received_at + INTERVAL 30 SECOND
QUALIFY row_number() OVER (PARTITION BY a.message_id ORDER BY replied_at, call_id) = 1
"""

STREAM_DUPLICATE_PAYMENTS = f"""
WITH {PAYMENTS_CTE}, {detector_flags_cte("flagged", "payments")}
SELECT transaction_id, vendor_name, amount, event_time FROM flagged WHERE is_duplicate
"""

STREAM_DEPARTMENT_BUDGET = f"""
WITH {PAYMENTS_CTE}
SELECT department, spend_month, count(*) AS tx_count, {total()} AS total_spend,
    coalesce(total_spend > any_value(monthly_limit), false) AS over_budget
FROM payments LEFT JOIN department_budgets USING (department)
WHERE event_time IS NOT NULL
GROUP BY department, spend_month
"""

STREAM_MODEL_ACCURACY = f"""
WITH {SCORED_REPLIES}
SELECT model_name, CAST(replied_at AS DATE) AS reply_date, count(*) AS reply_count,
    count(*) FILTER (is_right) AS exact_count, count(*) FILTER (parse_error) AS parse_error_count,
    {percent_sql("exact_count")} AS exact_match_accuracy
FROM scored
GROUP BY model_name, reply_date
"""

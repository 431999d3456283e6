"""DuckDB reference SQL for the audit queries."""

from spendscope.queries.common_sql import (
    DETECTED_CTE,
    PAYMENTS_CTE,
    is_blank_sql,
    json_object_sql,
    json_text_sql,
    format_money_sql,
    parse_time_sql,
    total,
)


def _field_sql(key: str, default: str, value: str | None = None) -> str:
    value_expr = value or f"json_extract_string(document, '$.{key}')"
    return f"CASE WHEN json_exists(document, '$.{key}') THEN {value_expr} ELSE {default} END AS {key}"


def _hour_sql(text: str) -> str:
    return f"coalesce(hour({parse_time_sql(text, digits=r'\d\d?')}), -1)"


def _audit_score_sql(rows: str) -> str:
    """Build SQL that adds rule flags, risk score, level and action. ``rows`` must have invoice and policy columns."""
    return f"""
    SELECT *,
        CAST(least(100, 35 * no_order::INT + 50 * restricted::INT + 20 * no_receipt::INT + 25 * unfiled::INT
            + 30 * at_night::INT) AS INTEGER) AS risk_score,
        CASE WHEN risk_score >= 70 THEN 'CRITICAL' WHEN risk_score >= 35 THEN 'HIGH'
            WHEN risk_score >= 15 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
        CASE risk_level WHEN 'CRITICAL' THEN 'AUTOMATIC_REJECT' WHEN 'LOW' THEN 'APPROVE'
            ELSE 'FLAG_FOR_HUMAN_REVIEW' END AS recommended_action
    FROM (
        SELECT *,
            coalesce(amount > po_limit AND (po_number IS NULL OR {is_blank_sql("po_number")} OR lower(po_number) = 'none'),
                false) AS no_order,
            len([name FOR name IN names IF NOT {is_blank_sql("name")} AND contains(lower(stated_vendor), lower(name))]) > 0
                AS restricted,
            coalesce(amount > receipt_limit AND receipt_attached IS NOT TRUE, false) AS no_receipt,
            coalesce(amount > unfiled_limit AND lower(category) = 'uncategorized', false) AS unfiled,
            coalesce(amount > night_limit AND payment_method = 'Employee Expense Reimbursement'
                AND invoice_hour BETWEEN night_start AND night_end, false) AS at_night
        FROM {rows}
    )"""


_POLICY = """
policy AS (
    SELECT 5000 AS po_limit, 50 AS receipt_limit, 10000 AS unfiled_limit, 1 AS night_start, 4 AS night_end,
        1000 AS night_limit, coalesce(list(restricted_name), []) AS names
    FROM restricted_vendors
)"""

_AMOUNT = r"""CASE WHEN json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR regexp_full_match(json_extract_string(document, '$.amount'), '[+-]?\d+(\.\d+)?')
    THEN try_cast(json_extract_string(document, '$.amount') AS DECIMAL(18, 2)) END"""

_INVOICES = f"""
fields AS (
    SELECT message_id, received_at, document,
        {_field_sql("invoice_number", "'INV-UNKNOWN'", json_text_sql("document", "invoice_number"))},
        {_field_sql("vendor_name", "'Unknown Vendor'", json_text_sql("document", "vendor_name"))},
        {_field_sql("amount", "0", _AMOUNT)},
        {_field_sql("po_number", "NULL")},
        {_field_sql("receipt_attached", "true", "json_extract(document, '$.receipt_attached') = 'true'")},
        {_field_sql("category", "'Uncategorized'")},
        {_field_sql("payment_method", "'Direct Invoice'")},
        CAST({_hour_sql("json_extract_string(document, '$.timestamp')")} AS INTEGER) AS invoice_hour,
        {json_text_sql("document", "vendor_name")} AS stated_vendor
    FROM (SELECT DISTINCT message_id, received_at, {json_object_sql("payload")} AS document FROM invoice_payloads)
),
invoices AS (
    SELECT *, CASE WHEN document IS NULL THEN 'malformed'
        WHEN invoice_number IS NULL OR vendor_name IS NULL OR amount IS NULL THEN 'invalid' ELSE 'ok' END AS status
    FROM fields
)"""

AUDITS = f"""{_POLICY}, {_INVOICES},
audits AS (
    SELECT *,
        [finding FOR finding IN [
            CASE WHEN no_order THEN struct_pack(rule := 'MISSING_PO', points := 35,
                message := 'Purchase Order (PO) missing for spend exceeding $5,000.00') END,
            CASE WHEN restricted THEN struct_pack(rule := 'RESTRICTED_VENDOR', points := 50,
                message := 'Vendor ''' || vendor_name || ''' is on company restricted vendor list') END,
            CASE WHEN no_receipt THEN struct_pack(rule := 'MISSING_RECEIPT', points := 20,
                message := 'Receipt required for expense exceeding $50.00') END,
            CASE WHEN unfiled THEN struct_pack(rule := 'UNCATEGORIZED', points := 25,
                message := 'High value transaction ($10,000+) tagged as Uncategorized') END,
            CASE WHEN at_night THEN struct_pack(rule := 'OFF_HOURS', points := 30,
                message := 'Employee expense reimbursement of $' || {format_money_sql("amount")}
                    || ' submitted between 01:00-04:00 exceeds off-hours limit of $1,000.00') END
        ] IF finding IS NOT NULL] AS findings,
        [finding.message FOR finding IN findings] AS violations,
        'Rule-based enterprise risk audit applied. ' || len(findings) || ' policy violations flagged.' AS explanation
    FROM ({_audit_score_sql("invoices, policy WHERE status = 'ok'")})
)"""

CURRENT_INVOICES = """
current_invoices AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_name, invoice_number) AS submission_count
    FROM audits
    WHERE invoice_number NOT IN ('', 'INV-UNKNOWN')
    QUALIFY row_number() OVER (PARTITION BY vendor_name, invoice_number ORDER BY received_at DESC, message_id DESC) = 1
)"""

_AUDITED_PAYMENTS = f"""{_POLICY},
as_invoices AS (SELECT *, vendor_name AS stated_vendor, {_hour_sql("txn_time")} AS invoice_hour FROM payments),
audited AS ({_audit_score_sql("as_invoices, policy")})"""

NORMALIZE_INVOICES = f"""
WITH {_INVOICES}
SELECT message_id, status, invoice_number, vendor_name, amount, po_number, receipt_attached, category,
    payment_method, invoice_hour
FROM (SELECT message_id, status FROM invoices) LEFT JOIN (FROM invoices WHERE status = 'ok') USING (message_id, status)
"""

AUDIT_INVOICES = f"""
WITH {AUDITS}
SELECT message_id, invoice_number, vendor_name, amount, risk_score, risk_level, violations, recommended_action,
    explanation
FROM audits
"""

INVOICE_VIOLATIONS = (
    f"WITH {AUDITS} SELECT message_id, unnest(findings, recursive := true) FROM audits"
)

AUDIT_PROMPTS = f"""
WITH {AUDITS}
SELECT message_id,
    'You are an enterprise spend auditor. Review invoice ' || invoice_number || ' from Vendor ''' || vendor_name
    || ''' for $' || regexp_replace(CAST(amount AS VARCHAR), '0$', '') || ' in category '''
    || coalesce(category, 'None') || '''. Rule Violations identified: ['
    || coalesce(
        array_to_string([if(contains(v, ''''), '"' || v || '"', '''' || v || '''') FOR v IN violations], ', '), ''
    )
    || ']. Provide a 2-sentence executive summary of the risk.' AS prompt
FROM audits
"""

EXPLAIN_AUDITS = f"""
WITH {AUDITS},
comments AS (
    SELECT message_id, CASE WHEN error_code IS NULL THEN nullif(reply_text, '') END AS remark
    FROM audit_replies
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY replied_at DESC, call_id DESC) = 1
)
SELECT message_id, risk_score, risk_level, coalesce(remark, explanation) AS explanation,
    if(remark IS NULL, 'rules', 'model') AS explained_by
FROM audits LEFT JOIN comments USING (message_id)
"""

INVOICE_PAYMENT_MATCH = f"""
WITH {AUDITS}, {CURRENT_INVOICES}, {PAYMENTS_CTE}
SELECT vendor_name, invoice_number, message_id, i.amount, recommended_action,
    count(transaction_id) AS payment_count, {total("p.amount")} AS paid_amount,
    payment_count > 0 AND paid_amount > i.amount AS overpaid,
    payment_count > 0 AND recommended_action = 'AUTOMATIC_REJECT' AS paid_despite_reject
FROM current_invoices i LEFT JOIN payments p USING (vendor_name, invoice_number)
GROUP BY vendor_name, invoice_number, message_id, i.amount, recommended_action
"""

AUDIT_TRANSACTIONS = f"""
WITH {PAYMENTS_CTE}, {_AUDITED_PAYMENTS}
SELECT transaction_id,
    list_where(['MISSING_PO', 'RESTRICTED_VENDOR', 'MISSING_RECEIPT', 'UNCATEGORIZED', 'OFF_HOURS'],
        [no_order, restricted, no_receipt, unfiled, at_night]) AS rules,
    risk_score, risk_level, recommended_action, amount IS NULL AS invalid_amount
FROM audited
"""

POLICY_WHAT_IF = f"""
WITH {PAYMENTS_CTE}, {_AUDITED_PAYMENTS},
proposals AS (
    SELECT policy_name, coalesce(mandatory_po_threshold, po_limit) AS po_limit,
        coalesce(max_receiptless_amount, receipt_limit) AS receipt_limit,
        coalesce(high_risk_uncategorized_threshold, unfiled_limit) AS unfiled_limit,
        coalesce(off_hours.start_hour, night_start) AS night_start,
        coalesce(off_hours.end_hour, night_end) AS night_end,
        coalesce(off_hours.max_expense_amount, night_limit) AS night_limit,
        coalesce(restricted_names, names) AS names
    FROM policy_variants, policy
),
replayed AS ({_audit_score_sql("as_invoices, proposals")})
SELECT policy_name, replayed.risk_level, count(*) AS tx_count, {total("replayed.amount")} AS total_spend,
    count(*) FILTER (replayed.risk_level <> audited.risk_level) AS changed_count
FROM replayed JOIN audited USING (transaction_id)
GROUP BY ALL
"""

VENDOR_RISK_SCORECARD = f"""
WITH {DETECTED_CTE}, {_AUDITED_PAYMENTS}
SELECT vendor_name, count(*) AS tx_count, {total()} AS total_spend,
    count(*) FILTER (spark_risk_flag <> 'NORMAL') AS flagged_count,
    {total("amount", "spark_risk_flag <> 'NORMAL'")} AS flagged_spend,
    count(*) FILTER (is_duplicate) AS duplicate_count, max(risk_score) AS max_risk_score,
    bool_or(restricted) AS restricted
FROM detected JOIN (SELECT transaction_id, risk_score, restricted FROM audited) USING (transaction_id)
GROUP BY vendor_name
"""

EMPLOYEE_EXPENSE_REVIEW = f"""
WITH {PAYMENTS_CTE}
SELECT employee_id, spend_month, count(*) AS claim_count, {total()} AS claim_total,
    count(*) FILTER (amount > 1000 AND hour(event_time) BETWEEN 1 AND 4) AS off_hours_count,
    count(*) FILTER (amount > 50 AND receipt_attached IS NOT TRUE) AS no_receipt_count
FROM payments
WHERE payment_method = 'Employee Expense Reimbursement'
    AND employee_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING off_hours_count > 0 OR no_receipt_count > 0
"""

DETECTOR_AUDIT_CROSSCHECK = f"""
SELECT transaction_id, 'MISSING_PO' AS rule, po_number AS raw_value, amount
FROM spend_transactions
WHERE amount > 5000 AND ({is_blank_sql("po_number")} OR lower(po_number) = 'none')
UNION
SELECT transaction_id, 'UNCATEGORIZED', category, amount
FROM spend_transactions
WHERE amount > 10000 AND lower(category) = 'uncategorized' AND category <> 'Uncategorized'
"""

# DuckDB computes edit distance on bytes, so each pair of names is first re-encoded with one byte per character.
NEAR_RESTRICTED_VENDORS = f"""
WITH {PAYMENTS_CTE},
names AS (
    SELECT DISTINCT lower(restricted_name) AS restricted_name
    FROM restricted_vendors
    WHERE NOT {is_blank_sql("restricted_name")}
),
vendors AS (
    SELECT vendor_name, count(*) AS tx_count, {total()} AS total_spend
    FROM payments
    GROUP BY vendor_name
    HAVING NOT EXISTS (FROM names WHERE contains(lower(vendor_name), restricted_name))
),
pairs AS (
    SELECT *, string_split(lower(vendor_name), '') AS a, string_split(restricted_name, '') AS b
    FROM vendors JOIN names ON abs(length(lower(vendor_name)) - length(restricted_name)) <= 2
)
SELECT vendor_name, restricted_name,
    CAST(levenshtein(
        array_to_string([chr(list_position(a || b, letter)) FOR letter IN a], ''),
        array_to_string([chr(list_position(a || b, letter)) FOR letter IN b], '')
    ) AS INTEGER) AS distance,
    tx_count, total_spend
FROM pairs
WHERE distance IN (1, 2)
"""

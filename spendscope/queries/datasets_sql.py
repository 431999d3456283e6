"""DuckDB reference SQL for the ledger and example queries that involve no randomness."""

from spendscope.queries.common_sql import (
    TARGETS_CTE,
    format_money_sql,
    strip_sql,
    total,
)

_LEDGER = rf"""
judged AS (
    SELECT ledger_id, office, nullif(payee, '') AS payee, {strip_sql("l.purpose")} AS purpose, parsed AS amount,
        l.category AS source_category, c.category, unspsc_code,
        if(parsed >= -1000 AND parsed < 0, 'MEDIUM', 'LOW') AS risk,
        CASE WHEN c.category IS NULL THEN 'unmapped' WHEN coalesce(l.purpose, '') = '' THEN 'no_purpose'
            WHEN parsed IS NULL THEN 'bad_amount' ELSE 'kept' END AS outcome
    FROM (
        SELECT *, {strip_sql("replace(amount, ',', '')")} AS digits,
            CASE WHEN regexp_full_match(digits, '[+-]?\d{{1,14}}(\.\d+)?') THEN CAST(digits AS DECIMAL(18, 2)) END
                AS parsed
        FROM ledger_lines
    ) l
    LEFT JOIN category_crosswalk c ON l.category = c.source_category
),
cleaned AS (FROM judged WHERE outcome = 'kept')"""

CLEAN_LEDGER = f"""
WITH {_LEDGER} SELECT ledger_id, payee, purpose, amount, source_category, category, unspsc_code, risk FROM cleaned
"""

LEDGER_RECONCILIATION = f"""
WITH {_LEDGER}
SELECT source_category, outcome, count(*) AS line_count, {total()} AS total_amount FROM judged GROUP BY ALL
"""

LEDGER_RISK_DISTRIBUTION = f"""
WITH {_LEDGER}
SELECT risk, count(*) AS line_count, CAST(row_number() OVER (ORDER BY count(*) DESC, risk) AS INTEGER) AS frequency_rank
FROM cleaned
GROUP BY risk
"""

LEDGER_COMMODITY_SPEND = f"""
WITH {_LEDGER}
SELECT office, category, unspsc_code, count(*) AS line_count, count(DISTINCT payee) AS payee_count,
    {total("amount", "amount > 0")} AS gross_spend, {total("amount", "amount < 0")} AS reversals, {total()} AS net_spend
FROM cleaned
GROUP BY ALL
"""

# Assumes an ASCII-only crosswalk, because DuckDB does not escape non-ASCII characters.
_INSTRUCTION = """'You are a Business Spend Management AI assistant. '
    || 'Categorize the procurement transaction into UNSPSC standard code, category, and risk level.'"""

LEDGER_EXAMPLES = f"""
WITH {_LEDGER}
SELECT ledger_id, {_INSTRUCTION} AS instruction,
    'Categorize procurement spend item from Vendor ''' || coalesce(payee, 'Unknown/Unlisted Vendor')
        || ''' (Amount: $' || {format_money_sql("amount")} || '): ''' || purpose || '''' AS input_text,
    concat('{{"category": ', to_json(category), ', "unspsc_code": ', to_json(unspsc_code),
        ', "risk_assessment": ', to_json(risk), '}}') AS output_text
FROM cleaned
"""

PARSE_TARGETS = f"WITH {TARGETS_CTE} SELECT example_id, category, unspsc_code, risk_assessment, usable FROM targets"

EXPORT_TRAINER_FILES = f"""
WITH {TARGETS_CTE}
SELECT source_set, coalesce(instruction, {_INSTRUCTION}) AS instruction, input_text AS input, output_text AS output
FROM targets
WHERE source_set IN ('train', 'eval') AND input_text IS NOT NULL AND usable
"""

LABEL_COVERAGE = f"""
WITH {TARGETS_CTE}
SELECT category, count(*) FILTER (source_set = 'train') AS train_count,
    count(*) FILTER (source_set = 'eval') AS eval_count, train_count = 0 AS only_in_eval
FROM targets
WHERE source_set IN ('train', 'eval') AND category IS NOT NULL
GROUP BY category
"""

FORMAT_CHAT_TEXTS = r"""
SELECT example_id,
    e'<|user|>\n' || instruction || e'\nContext: ' || input_text || e'<|end|>\n<|assistant|>\n' AS prompt_text,
    prompt_text || output_text || '<|end|>' AS training_text
FROM spend_examples
"""

RENDER_CHAT = r"""
WITH pieces AS (
    SELECT *,
        CASE WHEN role IN ('system', 'user', 'assistant') THEN '<|' || role || e'|>\n' || text || e'<|end|>\n' END
            AS piece
    FROM conversations
),
bodies AS (
    SELECT conv_id, count(piece) AS turn_count,
        coalesce(string_agg(piece, '' ORDER BY turn NULLS LAST, role, text), '') AS body
    FROM pieces
    GROUP BY conv_id
)
SELECT conv_id, turn_count, body || '<|endoftext|>' AS training_text, body || e'<|assistant|>\n' AS prompt_text
FROM bodies
"""

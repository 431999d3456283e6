"""The keyword classifiers and the evaluation queries in DuckDB SQL."""

from spendscope.queries.common_sql import (
    TARGETS_CTE,
    json_object_sql,
    json_text_sql,
    percent_sql,
    ratio_sql,
    strip_sql,
)

_BASELINE = """CASE
    WHEN regexp_matches(lower(input_text), 'cloud|subscription') THEN ['IT Software & Cloud', '43230000', '0.72']
    WHEN regexp_matches(lower(input_text), 'flight|hotel') THEN ['Travel & Lodging', '90120000', '0.78']
    WHEN regexp_matches(lower(input_text), 'consulting|audit') THEN ['Professional Services', '84110000', '0.65']
    WHEN regexp_matches(lower(input_text), 'macbook|monitors') THEN ['Hardware & Equipment', '43210000', '0.81']
    ELSE ['Uncategorized', '99999900', '0.45']
END"""

_DOMAIN = """CASE
    WHEN regexp_matches(words, 'cloud|ec2|subscription') THEN ['IT Software & Cloud', '43232800', 'LOW', '0.98']
    WHEN regexp_matches(words, 'office chairs|desks') THEN ['Office Supplies', '56110000', 'LOW', '0.96']
    WHEN regexp_matches(words, 'flight|hotel') THEN ['Travel & Lodging', '90121500', 'LOW', '0.97']
    WHEN regexp_matches(words, 'audit|legal|tax') THEN ['Professional Services', '84110000', 'MEDIUM', '0.94']
    WHEN regexp_matches(words, 'advertising|google search') THEN ['Marketing & Advertising', '82101800', 'LOW', '0.95']
    WHEN regexp_matches(words, 'macbook|laptops') THEN ['Hardware & Equipment', '43211500', 'MEDIUM', '0.96']
    ELSE ['Uncategorized', '99999900', 'HIGH', '0.92']
END"""


def _label_sql(key: str, default: str) -> str:
    return f"CASE WHEN json_exists(answer, '$.{key}') THEN {json_text_sql('answer', key)} ELSE '{default}' END AS {key}"


_PREDICTIONS = rf"""
predictions AS (
    SELECT *, {_label_sql("category", "Uncategorized")}, {_label_sql("unspsc_code", "99999900")},
        {_label_sql("risk_assessment", "HIGH")}, answer IS NULL AS parse_error
    FROM (
        SELECT *, regexp_extract(raw_output, '(?s)\{{.*\}}') AS span, {json_object_sql("span")} AS answer FROM model_replies
    )
)"""

SCORED_REPLIES = f"""{TARGETS_CTE}, {_PREDICTIONS},
scored AS (
    SELECT p.*, t.category AS actual_category, t.risk_assessment AS actual_risk,
        coalesce(p.unspsc_code = t.unspsc_code, false) AS code_right,
        coalesce(code_right AND p.category = t.category, false) AS is_right
    FROM predictions p JOIN targets t USING (example_id)
    WHERE usable
)"""

_CLASSES = f"""{SCORED_REPLIES},
compared AS (
    SELECT model_name, 'category' AS target, actual_category AS actual, coalesce(category, '(none)') AS predicted
    FROM scored
    UNION ALL
    SELECT model_name, 'risk', actual_risk, coalesce(risk_assessment, '(none)')
    FROM scored
    WHERE actual_risk IS NOT NULL
),
class_labels AS (SELECT DISTINCT model_name, target, unnest([actual, predicted]) AS label FROM compared),
classes AS (
    SELECT model_name, target, label, count(*) FILTER (actual = label) AS support,
        count(*) FILTER (predicted = label) AS given, count(*) FILTER (actual = label AND predicted = label) AS hits
    FROM class_labels JOIN compared USING (model_name, target)
    GROUP BY ALL
)"""

CLASSIFY_BASELINE = f"""
SELECT example_id, verdict[1] AS category, verdict[2] AS unspsc_code, CAST(verdict[3] AS DECIMAL(3, 2)) AS confidence
FROM (SELECT *, {_BASELINE} AS verdict FROM spend_examples)
"""

CLASSIFY_DOMAIN = f"""
SELECT example_id, verdict[1] AS category, verdict[2] AS unspsc_code, verdict[3] AS risk_assessment,
    CAST(verdict[4] AS DECIMAL(3, 2)) AS confidence
FROM (SELECT *, lower(input_text) AS words, {_DOMAIN} AS verdict FROM spend_examples)
"""

KEYWORD_BENCHMARK = f"""
WITH {TARGETS_CTE}
SELECT count(*) FILTER (usable) AS dataset_size, count(*) FILTER (NOT usable) AS skipped,
    {percent_sql("count(*) FILTER (baseline[1:2] = [category, unspsc_code])", "dataset_size")} AS baseline_accuracy,
    {percent_sql("count(*) FILTER (by_domain[1:2] = [category, unspsc_code])", "dataset_size")} AS domain_accuracy,
    CAST(domain_accuracy - baseline_accuracy AS DECIMAL(5, 2)) AS accuracy_gain
FROM (SELECT *, lower(input_text) AS words, {_BASELINE} AS baseline, {_DOMAIN} AS by_domain FROM targets)
"""

RECATEGORIZE_SPEND = f"""
SELECT DISTINCT transaction_id, category, amount, verdict[1] AS suggested_category, verdict[2] AS unspsc_code
FROM (SELECT *, lower(description) AS words, {_DOMAIN} AS verdict FROM spend_transactions)
WHERE verdict[1] <> 'Uncategorized' AND verdict[1] IS DISTINCT FROM category
"""

PARSE_PREDICTIONS = f"""
WITH {_PREDICTIONS}
SELECT reply_id, category, unspsc_code, risk_assessment, parse_error,
    CASE WHEN parse_error THEN raw_output END AS raw_output
FROM predictions
"""

MODEL_ACCURACY = f"""
WITH {SCORED_REPLIES}
SELECT model_name, count(*) AS dataset_size, {percent_sql("count(*) FILTER (is_right)")} AS exact_match_accuracy,
    {percent_sql("count(*) FILTER (code_right)")} AS code_accuracy,
    {percent_sql("count(*) FILTER (parse_error)")} AS parse_error_rate,
    round(avg(latency_ms) FILTER (isfinite(latency_ms)), 2) AS avg_latency_ms
FROM scored
GROUP BY model_name
"""

COMPARE_MODELS = f"""
WITH {SCORED_REPLIES},
latest AS (
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY model_name, example_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT a.model_name AS base_model, b.model_name AS candidate_model, count(*) AS shared_count,
    {percent_sql("count(*) FILTER (a.is_right)")} AS base_accuracy,
    {percent_sql("count(*) FILTER (b.is_right)")} AS candidate_accuracy,
    CAST(candidate_accuracy - base_accuracy AS DECIMAL(5, 2)) AS accuracy_gain,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_base_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_candidate_right
FROM latest a JOIN latest b ON a.example_id = b.example_id AND a.model_name < b.model_name
GROUP BY base_model, candidate_model
"""

CONFUSION_MATRIX = f"""
WITH {_CLASSES},
cells AS (
    SELECT model_name, target, a.label AS actual, b.label AS predicted
    FROM class_labels a JOIN class_labels b USING (model_name, target)
)
SELECT cells.*, count(compared.actual) AS reply_count
FROM cells LEFT JOIN compared USING (model_name, target, actual, predicted)
GROUP BY ALL
"""

PER_CLASS_METRICS = f"""
WITH {_CLASSES}
SELECT model_name, target, label, {ratio_sql("hits", "given")} AS class_precision,
    {ratio_sql("hits", "support")} AS class_recall, {ratio_sql("2 * hits", "support + given")} AS f1, support
FROM classes
"""

MACRO_METRICS = f"""
WITH {_CLASSES}
SELECT model_name, target, count(*) AS label_count,
    avg(if(given = 0, 0, hits / given))::DECIMAL(14, 13)::DECIMAL(5, 4) AS macro_precision,
    avg(if(support = 0, 0, hits / support))::DECIMAL(14, 13)::DECIMAL(5, 4) AS macro_recall,
    avg(2 * hits / (support + given))::DECIMAL(14, 13)::DECIMAL(5, 4) AS macro_f1
FROM classes
GROUP BY ALL
"""

CLASS_LEADERBOARD = f"""
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, label) AS INTEGER) AS f1_rank,
    {strip_sql("label")} AS category, CAST(100 * class_precision AS DECIMAL(4, 1)) AS precision_pct,
    CAST(100 * class_recall AS DECIMAL(4, 1)) AS recall_pct, f1, support
FROM ({PER_CLASS_METRICS})
WHERE target = 'category' AND support > 0
"""

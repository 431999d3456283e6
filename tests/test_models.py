"""The examples and model replies built in these tests are synthetic unless a test says otherwise."""

import json
from decimal import Decimal
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F

from spendscope.jobs import models as jobs
from spendscope.operators import chat, keywords, learning, metrics, predictions, scoring
from spendscope.operators.classifier import (
    SMOOTHING,
    TextClassifier,
    text_terms,
    train_classifier,
)
from spendscope.operators.examples import INSTRUCTION, LABELS, parse_targets
from spendscope.queries import datasets, detection, models, models_sql
from spendscope.queries.common_sql import PAYMENTS_CTE, TARGETS_CTE
from spendscope.queries.detection import CURRENT_LOAD_START
from spendscope.schemas import TEXT, make_schema
from spendscope.sources.tables import load, get_table_path
from tests.support import (
    LARGE_DATA_SETTINGS,
    START_TIME,
    assert_matches_sql,
    assert_same_rows,
    collect_column_by_key,
    make_df,
    collect_dicts,
    run_sql,
    settings,
    write_parquet,
)

DEFAULT_LABELS = ("Uncategorized", "99999900", "HIGH")


@pytest.mark.parametrize(
    ("reply", "expected"),
    [
        (
            'Sure!\n{"category": "A",\n"unspsc_code": "1"} Done.',
            ("A", "1", "HIGH", False),
        ),
        ("{}", (*DEFAULT_LABELS, False)),
        (
            '{"category": "A", "category": "B", "unspsc_code": 1, "risk_assessment": null}',
            ("B", None, None, False),
        ),
        ('{"category": "A"} or {"category": "B"}', (*DEFAULT_LABELS, True)),
        ("{'category': 'A'}", (*DEFAULT_LABELS, True)),
        pytest.param("{" * 200_000, (*DEFAULT_LABELS, True), id="runaway"),
        ("no idea", (*DEFAULT_LABELS, True)),
    ],
)
def test_parses_labels_from_single_json_object_in_reply(spark, reply, expected):
    parsed_df = predictions.parse_predictions(
        make_df(spark, [(reply,)], make_schema(raw_output=TEXT))
    )
    assert parsed_df.select(*LABELS, "parse_error").first() == expected


def test_metrics_for_published_confusion_matrix(spark):
    # Real data: the published confusion matrix of a fine-tuned language model on 300 held-out examples.
    matrix = {
        "Hardware & Equipment": {
            "Hardware & Equipment": 8,
            "Hardware": 23,
            "Office Supplies": 11,
            " professional services": 1,
        },
        "IT Software & Cloud": {
            "IT Software & Cloud": 79,
            "Marketing & Advertising": 1,
        },
        "Marketing & Advertising": {"Marketing & Advertising": 4},
        "Office Supplies": {"Office Supplies": 13, "Travel & Lodging": 30},
        "Professional Services": {
            "Professional Services": 61,
            "Hardware & Equipment": 1,
            "IT Software & Cloud": 1,
        },
        "Travel & Lodging": {"Travel & Lodging": 67},
    }
    rows = [
        (actual, pred)
        for actual in matrix
        for pred, count in matrix[actual].items()
        for _ in range(count)
    ]
    pairs_df = metrics.label_pairs(
        make_df(spark, rows, make_schema(truth=TEXT, guess=TEXT)), "truth", "guess"
    )
    assert metrics.macro_metrics(pairs_df).first() == (
        8,
        Decimal("0.6136"),
        Decimal("0.5555"),
        Decimal("0.5466"),
    )
    cells = metrics.confusion_matrix(pairs_df).collect()
    assert (
        len(cells) == 64
        and sum(count for actual, pred, count in cells if actual == pred) == 232
    )
    leaderboard = (
        metrics.class_leaderboard(metrics.per_class_metrics(pairs_df))
        .orderBy("f1_rank")
        .collect()
    )
    assert [str(row.f1) for row in leaderboard] == [
        "0.9875",
        "0.9839",
        "0.8889",
        "0.8171",
        "0.3881",
        "0.3077",
    ]
    assert leaderboard[-1][1:4] == (
        "Hardware & Equipment",
        Decimal("88.9"),
        Decimal("18.6"),
    )


def test_evaluation_report_matches_long_form_sql_results(spark, folder, tmp_path):
    input_paths = get_table_path(folder, "model_replies"), get_table_path(
        folder, "spend_examples"
    )
    report = jobs.evaluate_models(spark, *input_paths, str(tmp_path))
    macro_rows = [
        {"model_name": row["model_name"], "target": target, **row[f"{target}_metrics"]}
        for row in collect_dicts(report.models)
        for target in ("category", "risk")
    ]
    assert_same_rows(macro_rows, run_sql(folder, models_sql.MACRO_METRICS).to_pylist())
    assert_matches_sql(
        report.models.select(report.models.columns[:6]),
        folder,
        models_sql.MODEL_ACCURACY,
    )
    assert_matches_sql(
        report.confusion,
        folder,
        f"FROM ({models_sql.CONFUSION_MATRIX}) WHERE reply_count > 0",
    )
    assert_matches_sql(report.classes, folder, models_sql.PER_CLASS_METRICS)


def test_evaluation_report_handles_thousands_of_hallucinated_labels(spark, tmp_path):
    def make_label_json(category):
        return json.dumps({"category": category, "unspsc_code": "1"})

    replies = [
        (i, 1, "babbles", START_TIME, make_label_json(f"label {i}"), 1.0)
        for i in range(5000)
    ]
    input_paths = (
        write_parquet(
            tmp_path / "replies",
            [*replies, (-1, 1, "sober", START_TIME, make_label_json("A"), 1.0)],
            "model_replies",
        ),
        write_parquet(
            tmp_path / "examples",
            [(1, "eval", None, None, make_label_json("A"))],
            "spend_examples",
        ),
    )
    report = jobs.evaluate_models(
        spark, *input_paths, str(tmp_path / "report"), base_model="sober"
    )
    scores_df = report.models.select(
        "model_name", "accuracy_gain", "category_metrics.label_count"
    )
    assert sorted(scores_df.collect()) == [("babbles", -100, 5001), ("sober", 0, 1)]
    assert (report.classes.count(), report.confusion.count()) == (5002, 5001)


def test_failed_or_skipped_model_call_does_not_affect_other_rows(spark, folder):
    prompts = keywords.classify_domain(
        datasets.format_chat_texts(spark, folder), "prompt_text"
    ).collect()
    predictions_by_id = {
        row.example_id: row for row in models.predict_batch(spark, folder).collect()
    }
    assert len(predictions_by_id) == len(prompts)
    for prompt in prompts:
        row = predictions_by_id[prompt.example_id]
        if prompt.prompt_text is None or len(prompt.prompt_text) > 2000:
            assert row[1:6] == (None, *DEFAULT_LABELS, True)
        else:
            assert row[1:6] == (
                f"Answer: {json.dumps(dict(zip(LABELS, prompt.verdict)))}",
                *prompt.verdict[:3],
                False,
            )
        assert (
            row.latency_ms is None
            if prompt.prompt_text is None
            else row.latency_ms >= 0
        )


@pytest.mark.parametrize(
    ("fault", "expected_calls"),
    [(None, 3), ("raise", 3 + 4), ("skip", 3 + 4)],
    ids=["sound", "raises", "too few"],
)
def test_inference_batches_prompts_and_isolates_failures(spark, fault, expected_calls):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(prompts):
        call_count.add(1)
        if any("raise" in prompt for prompt in prompts):
            raise RuntimeError("refused")
        return ["{}" for prompt in prompts if "skip" not in prompt]

    rows = [
        (i, "eval", "Classify.", (i == 5 and fault) or "text", None) for i in range(12)
    ]
    examples_df = make_df(spark, rows, "spend_examples", partitions=1)
    parsed_df = predictions.predict_batch(
        examples_df, lambda: fake_model, batch_size=4
    ).filter("NOT parse_error")
    assert {row.example_id for row in parsed_df.collect()} == set(range(12)) - (
        {5} if fault else set()
    )
    assert call_count.value == expected_calls


def test_multiple_model_runs_share_one_table_and_report(spark, folder):
    runs = models.evaluate_model_runs(spark, folder).collect()
    eval_df = load(spark, folder, "spend_examples").filter("source_set = 'eval'")
    inputs_df = eval_df.withColumn("instruction", F.lit(INSTRUCTION)).fillna(
        "", "input_text"
    )
    prompts_df = chat.format_inference_prompt(inputs_df)
    assert len({row.reply_id for row in runs}) == len(runs) == 2 * eval_df.count()
    scores = scoring.keyword_benchmark(
        prompts_df.withColumn("input_text", F.col("prompt_text"))
    ).first()
    for name, run_no, rules in [
        ("baseline", 3, keywords.BASELINE_RULES),
        ("domain", 2, keywords.DOMAIN_RULES),
    ]:
        classified_df = keywords.classify(prompts_df, "prompt_text", rules)
        labels_df = classified_df.select(
            "example_id", "prompt_text", "verdict.*"
        ).fillna("HIGH")
        expected = {
            row.example_id: (run_no, *row[1:5], scores[f"{name}_accuracy"])
            for row in labels_df.collect()
        }
        assert {
            row.example_id: (*row[3:8], row[9])
            for row in runs
            if row.model_name == name
        } == expected


def test_stored_replies_can_be_scored(spark, data_dir):
    replies_df = models.generate_model_replies(spark, data_dir)
    eval_set = run_sql(
        data_dir,
        f"WITH {TARGETS_CTE} SELECT example_id, usable FROM targets WHERE source_set = 'eval'",
    )
    assert sorted(row.example_id for row in replies_df.collect()) == sorted(
        eval_set["example_id"].to_pylist()
    )
    scored_df = scoring.score_replies(
        replies_df, scoring.build_ground_truth(load(spark, data_dir, "spend_examples"))
    )
    accuracy = scoring.model_accuracy(scored_df).first()
    assert accuracy.dataset_size == sum(eval_set["usable"].to_pylist())
    assert accuracy.exact_match_accuracy >= 80 and accuracy.parse_error_rate == 0
    assert replies_df.filter("raw_output IS NULL OR latency_ms IS NULL").isEmpty()


def test_keyword_benchmark_rejects_missing_input_and_reports_method(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="spend_examples"):
        jobs.run_keyword_benchmark(
            spark, str(tmp_path / "absent"), str(tmp_path / "report")
        )
    report_df = jobs.run_keyword_benchmark(
        spark, f"{awkward_dir}/spend_examples.parquet", str(tmp_path / "report")
    )
    assert "Keyword rules" in report_df.first().method


def compute_accuracy(pairs):
    pairs = list(pairs)
    return sum(actual == pred for actual, pred in pairs) / len(pairs)


def test_spend_classifier_is_accurate_on_held_out_examples(spark, data_dir):
    predictions_by_id = {
        row["example_id"]: row
        for row in collect_dicts(models.train_spend_classifier(spark, data_dir))
    }
    eval_rows = run_sql(
        data_dir, f"WITH {TARGETS_CTE} FROM targets WHERE source_set = 'eval'"
    ).to_pylist()
    assert set(predictions_by_id) == {row["example_id"] for row in eval_rows}
    for label, min_accuracy in zip(LABELS, (0.85, 0.80, 0.80)):
        labelled_rows = [
            row
            for row in eval_rows
            if row["usable"] and row["input_text"] and row[label]
        ]
        assert (
            compute_accuracy(
                (row[label], predictions_by_id[row["example_id"]][label])
                for row in labelled_rows
            )
            >= min_accuracy
        )


def test_trained_classifier_outperforms_keyword_rules_on_same_examples(spark, data_dir):
    scores = {
        row.model_name: row
        for row in models.classifier_comparison(spark, data_dir).collect()
    }
    benchmark = scoring.keyword_benchmark(
        load(spark, data_dir, "spend_examples").filter("source_set = 'eval'")
    ).first()
    assert {row.dataset_size for row in scores.values()} == {benchmark.dataset_size}
    assert (
        scores["baseline_keywords"].exact_match_accuracy == benchmark.baseline_accuracy
    )
    assert scores["domain_keywords"].exact_match_accuracy == benchmark.domain_accuracy
    assert all(
        model_score > rule_score
        for model_score, rule_score in zip(
            scores["learned"][2:], scores["domain_keywords"][2:]
        )
    )


def test_confidence_is_the_naive_bayes_posterior(spark):
    train_df = make_df(
        spark,
        [("taxi fare", "A"), ("taxi", "A"), ("ink", "B")],
        make_schema(text=TEXT, label=TEXT),
    )
    terms = text_terms(F.col("text"))
    eval_df = make_df(spark, [("Taxi, taxi! Unseen 7",), ("",)], make_schema(text=TEXT))
    predictions_df = train_classifier(train_df, terms, ["label"]).predict(
        eval_df, terms, ["label"]
    )
    score_a = 2 * (2 + SMOOTHING) / (3 + 3 * SMOOTHING)
    score_b = SMOOTHING / (1 + 3 * SMOOTHING)
    expected = {"Taxi, taxi! Unseen 7": score_a / (score_a + score_b), "": 2 / 3}
    assert collect_column_by_key(
        predictions_df, "text", "label_confidence"
    ) == pytest.approx(expected)


def test_save_and_load_preserve_predictions_with_many_one_or_no_labels(spark, tmp_path):
    filler = "lorem " * 5000
    rows = [
        (filler + "hotel", "travel", "LOW", None),
        (filler + "paper", "office", "LOW", None),
        (None,) * 4,
    ]
    examples_df = make_df(
        spark, rows, make_schema(text=TEXT, many=TEXT, one=TEXT, none=TEXT)
    )
    terms = text_terms(F.col("text"))
    with pytest.raises(FileNotFoundError, match="No saved classifier"):
        TextClassifier.load(spark, str(tmp_path))
    targets = ["many", "one", "none"]
    classifier = train_classifier(examples_df, terms, targets)
    classifier.save(str(tmp_path))
    predicted_rows = collect_dicts(
        TextClassifier.load(spark, str(tmp_path)).predict(examples_df, terms, targets)
    )
    assert_same_rows(
        predicted_rows, collect_dicts(classifier.predict(examples_df, terms, targets))
    )
    assert all(
        row["predicted_many"] == row["many"] for row in predicted_rows if row["text"]
    )
    assert {
        (row["predicted_one"], row["predicted_none"]) for row in predicted_rows
    } == {("LOW", None)}


def test_high_cardinality_codes_do_not_affect_category_predictions(spark):
    def make_train_df(num_codes):
        word_expr = (
            "translate(string(pmod(hash(id, {}), 3000)), '0123456789', 'abcdefghij')"
        )
        columns = [
            f"concat_ws(' ', {word_expr.format(1)}, {word_expr.format(2)}) AS text",
            f"string(id % {num_codes}) AS code",
        ]
        return spark.range(40_000).selectExpr(
            "id", *columns, "string(pmod(hash(id, 1), 3000) % 7) AS category"
        )

    terms = text_terms(F.col("text"))
    targets = ["category", "code"]
    low_cardinality_df, high_cardinality_df = (
        train_classifier(make_train_df(num_codes), terms, targets).predict(
            make_train_df(num_codes).filter("id < 200"), terms, targets
        )
        for num_codes in (20, 40_000)
    )
    category_cols = ["id", "predicted_category", "category_confidence"]
    assert sorted(low_cardinality_df.select(category_cols).collect()) == sorted(
        high_cardinality_df.select(category_cols).collect()
    )
    assert (
        compute_accuracy(high_cardinality_df.select("code", "predicted_code").collect())
        > 0.95
    )


def test_model_too_large_to_broadcast_gives_same_predictions(spark, data_dir):
    examples_df = parse_targets(load(spark, data_dir, "spend_examples"))
    terms = text_terms(F.col("input_text"))
    examples_df = examples_df.withColumn(
        "unspsc_code", F.expr("string(example_id % 200)")
    )
    classifier = train_classifier(examples_df, terms, LABELS)
    inputs_df = examples_df.select("example_id", "input_text")
    with settings(spark, LARGE_DATA_SETTINGS):
        blockwise_df = classifier.predict(inputs_df, terms, LABELS)
    assert "spendscope-stage" in blockwise_df.inputFiles()[0]
    assert_same_rows(
        collect_dicts(blockwise_df),
        collect_dicts(classifier.predict(inputs_df, terms, LABELS)),
    )


def test_examples_without_source_set_do_not_leak_between_train_and_eval(
    spark, tmp_path
):
    words = ["".join(letters) for letters in product("abcde", repeat=3)]
    examples = [
        {"input": word, "output": json.dumps({"category": word, "unspsc_code": "1"})}
        for word in words
    ] * 2
    (tmp_path / "set.json").write_text(json.dumps(examples))
    input_path, model_path, report_path = (
        str(tmp_path / name) for name in ("set.json", "model", "report")
    )
    jobs.train_spend_classifier(spark, input_path, model_path, "json")
    num_train_labels = (
        TextClassifier.load(spark, model_path)
        .counts.filter("target = 'category' AND feature IS NULL")
        .count()
    )
    scores = (
        jobs.compare_classifiers(spark, input_path, model_path, report_path, "json")
        .filter("model_name = 'learned'")
        .first()
    )
    assert (scores.dataset_size, scores.exact_match_accuracy) == (
        2 * (len(words) - num_train_labels),
        0,
    )
    assert (
        jobs.compare_classifiers(
            spark, input_path, model_path, report_path, "json", unnamed_set="eval"
        )
        .first()
        .dataset_size
        == 250
    )


def test_saved_model_classifies_raw_descriptions_with_confidence_scores(
    spark, data_dir
):
    predicted_rows = models.classify_payments(spark, data_dir).collect()
    assert len(predicted_rows) == load(spark, data_dir, "spend_transactions").count()
    assert len({(row.description or "", *row[3:]) for row in predicted_rows}) == len(
        {row[1] or "" for row in predicted_rows}
    )
    train_set = run_sql(
        data_dir,
        f"WITH {TARGETS_CTE} SELECT category FROM targets WHERE source_set = 'train' AND usable",
    )
    categories = set(train_set["category"].to_pylist()) - {"Uncategorized"}
    eval_rows = [
        row for row in predicted_rows if row.description and row.category in categories
    ]
    correct_scores = [
        row.confidence for row in eval_rows if row.predicted_category == row.category
    ]
    incorrect_scores = [
        row.confidence for row in eval_rows if row.predicted_category != row.category
    ]
    assert (
        len(correct_scores) >= 0.8 * len(eval_rows)
        and 0 <= min(incorrect_scores)
        and mean(incorrect_scores) < mean(correct_scores)
        and max(correct_scores) <= 1
    )


def test_classify_table_accepts_any_text_column_and_reports_missing_column(
    spark, awkward_dir, tmp_path
):
    model_path, table_path, output_path = (
        str(tmp_path / name) for name in ("model", "table", "output")
    )
    write_parquet(
        table_path,
        [("hotel", "mine", ""), (None, "mine", "")],
        make_schema(memo=TEXT, row=TEXT, confidence=TEXT),
    )
    with pytest.raises(FileNotFoundError, match="No saved classifier"):
        jobs.classify_table(spark, model_path, table_path, "memo", output_path)
    jobs.train_spend_classifier(
        spark, get_table_path(awkward_dir, "spend_examples"), model_path
    )
    with pytest.raises(ValueError, match="no column 'note'"):
        jobs.classify_table(spark, model_path, table_path, "note", output_path)
    classified_df = jobs.classify_table(
        spark, model_path, table_path, "memo", output_path
    )
    assert classified_df.columns == [
        "memo",
        "row",
        "predicted_category",
        "unspsc_code",
        "risk_assessment",
        "confidence",
    ]
    assert classified_df.filter("row = 'mine' AND confidence > 0").count() == 2


def test_ledger_classifier_is_accurate_on_unseen_purposes(spark, data_dir, tmp_path):
    output_paths = str(tmp_path / "model"), str(tmp_path / "report")
    lines_df = jobs.learn_ledger_category(
        spark, *datasets.ledger_paths(data_dir), *output_paths
    )
    split_df = datasets.split_by_purpose(spark, data_dir)
    assert_same_rows(
        collect_dicts(lines_df.select(split_df.columns)), collect_dicts(split_df)
    )
    assert lines_df.filter(
        "(split = 'train') <> (predicted_category IS NULL)"
    ).isEmpty()
    accuracy = compute_accuracy(
        lines_df.filter("split = 'eval'")
        .select("category", "predicted_category")
        .collect()
    )
    assert accuracy >= 0.75
    assert spark.read.json(output_paths[1]).first().accuracy == pytest.approx(
        100 * accuracy, abs=0.005
    )
    assert (
        TextClassifier.load(spark, output_paths[0]).counts.first().target == "category"
    )


def get_distinct_payments(folder):
    return {
        row["transaction_id"]: row
        for row in run_sql(folder, f"WITH {PAYMENTS_CTE} FROM payments").to_pylist()
    }


def test_predicts_new_payment_categories_from_categorized_history(spark, data_dir):
    payments = get_distinct_payments(data_dir)
    predicted_rows = models.learn_uncategorized_spend(spark, data_dir).collect()
    is_categorized = {
        txn_id: (row["category"] or "").strip().lower() not in ("", "uncategorized")
        for txn_id, row in payments.items()
    }
    expected_ids = [
        txn_id
        for txn_id, row in payments.items()
        if not is_categorized[txn_id] or row["posted_at"] >= CURRENT_LOAD_START
    ]
    assert sorted(row[:2] for row in predicted_rows) == sorted(
        (txn_id, is_categorized[txn_id]) for txn_id in expected_ids
    )
    assert all(0 <= row.confidence <= 1 for row in predicted_rows)
    eval_rows = [
        row
        for row in predicted_rows
        if row.filed and payments[row.transaction_id]["description"]
    ]
    assert (
        compute_accuracy(
            (payments[row.transaction_id]["category"], row.predicted_category)
            for row in eval_rows
        )
        >= 0.85
    )


def test_anomaly_scores_for_new_payments_meet_auc_threshold(spark, data_dir):
    payments = get_distinct_payments(data_dir)
    scores = detection.learn_anomaly_score(spark, data_dir).collect()
    new_ids = [
        txn_id
        for txn_id, row in payments.items()
        if row["posted_at"] >= CURRENT_LOAD_START
    ]
    assert sorted(txn_id for txn_id, _ in scores) == sorted(new_ids)
    assert all(0 <= score <= 1 for _, score in scores)
    positives = [
        score
        for txn_id, score in scores
        if payments[txn_id]["anomaly_flag"] not in (None, "NORMAL")
    ]
    negatives = [
        score
        for txn_id, score in scores
        if payments[txn_id]["anomaly_flag"] == "NORMAL"
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / len(positives) / len(negatives) >= 0.85


@pytest.mark.parametrize(
    ("learn", "label"),
    [
        (learning.learn_anomaly_score, "anomaly_flag"),
        (learning.learn_uncategorized_spend, "category"),
    ],
)
def test_new_payment_labels_do_not_leak_into_predictions(
    spark, awkward_dir, learn, label
):
    payments_df = load(spark, awkward_dir, "spend_transactions")
    relabelled_df = payments_df.withColumn(
        label, F.when(F.month("posted_at") < 6, F.col(label)).otherwise("Changed")
    )
    before_df, after_df = (
        learn(df, CURRENT_LOAD_START) for df in (payments_df, relabelled_df)
    )
    score_col = before_df.columns[-1]
    assert collect_column_by_key(
        after_df, "transaction_id", score_col
    ) == pytest.approx(collect_column_by_key(before_df, "transaction_id", score_col))


@pytest.mark.parametrize(
    "query",
    [
        models.train_spend_classifier,
        models.classify_payments,
        models.generate_model_replies,
        models.classifier_comparison,
        models.learn_ledger_category,
        models.learn_uncategorized_spend,
        detection.learn_anomaly_score,
    ],
)
def test_model_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

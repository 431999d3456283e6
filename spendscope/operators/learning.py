"""Train models on payments posted before a cutoff and score later payments."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import null_as_false, strip
from spendscope.operators.anomalies import POLICY_CONDITIONS, with_policy_conditions
from spendscope.operators.cases import with_duplicate_links
from spendscope.operators.classifier import purchase_terms, train_classifier
from spendscope.operators.payments import select_distinct_payments, posted_before
from spendscope.plans.storage import checkpoint
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import DOUBLE, NORMAL, UNCATEGORIZED

_NUM_CROSSED_FEATURES = 2**12
_REGULARISATION = 1e-3
_MAX_ITERATIONS = 25


def learn_uncategorized_spend(payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on categorized payments before the cutoff and predict a category for all remaining payments."""
    is_categorized = null_as_false(
        ~F.lower(strip(F.col("category"))).isin("", UNCATEGORIZED.lower())
    )
    label = F.when(is_categorized & posted_before(cutoff), F.col("category"))
    input_columns = ("description", "vendor_name", "amount")
    labelled = payments.withColumns({"filed": is_categorized, "category": label})

    training = select_distinct_payments(
        labelled.filter(F.col("category").isNotNull()), *input_columns, "category"
    )
    classifier = train_classifier(
        training, purchase_terms(*input_columns), ["category"]
    )
    unlabelled = select_distinct_payments(
        labelled.filter(F.col("category").isNull()), *input_columns, "filed"
    )
    return classifier.predict(
        unlabelled, purchase_terms(*input_columns), ["category"]
    ).select(
        "transaction_id",
        "filed",
        "predicted_category",
        F.col("category_confidence").alias("confidence"),
    )


def learn_anomaly_score(
    payments: DataFrame, cutoff: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the anomaly probability of each payment posted at or after the cutoff.

    Most rule violations are false positives, so a logistic regression learns which ones matter from historical
    ``anomaly_flag`` labels. All features have low cardinality, so payments are first counted per feature
    combination, and the solver iterates over those weighted rows instead of individual payments.
    """
    features = {
        "breaches": sum(
            F.col(name).cast("int") * 2**bit
            for bit, name in enumerate(POLICY_CONDITIONS)
        ),
        "size": F.floor(2 * F.log2("amount")),
        "hour": F.when(F.col("off_hours"), F.col("event_hour")),
        "run": _log2_bucket(F.col("chain_size") - 1),
        "invoice": _log2_bucket(F.col("invoice_size") - 1),
        "same_amount": F.col("invoice_amounts") < F.col("invoice_size"),
    }
    label = F.when(posted_before(cutoff), F.col("anomaly_flag") != NORMAL).cast(DOUBLE)
    featurized = with_policy_conditions(
        with_duplicate_links(payments), policy
    ).withColumns({**features, "label": label, "is_new": ~posted_before(cutoff)})
    labelled = select_distinct_payments(
        featurized.dropna(subset=["label"]), *features, "label"
    )
    counts = checkpoint(labelled.groupBy(*features, "label").count())
    new_payments = select_distinct_payments(featurized.filter("is_new"), *features)

    classes = counts.agg(F.collect_set("label")).first()[0]
    if len(classes) < 2:
        return new_payments.select(
            "transaction_id", F.lit(max(classes, default=0.0)).alias("score")
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
    )
    scored = estimator.fit(_with_crossed_features(counts)).transform(
        _with_crossed_features(new_payments)
    )
    return scored.select(
        "transaction_id", vector_to_array("probability")[1].alias("score")
    )


def _log2_bucket(value: Column) -> Column:
    """Return the log-scale bucket ``floor(log2(value))``, or null if the value is not positive."""
    return F.floor(F.log2(value))


def _with_crossed_features(df: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector of individual features and the feature crosses that capture interactions."""
    crosses = [
        ("breaches",),
        ("breaches", "size"),
        ("hour",),
        ("run",),
        ("run", "invoice", "same_amount"),
    ]
    terms = F.array(
        *[
            F.concat(F.lit("+".join(cross)), F.struct(*cross).cast("string"))
            for cross in crosses
        ]
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_CROSSED_FEATURES
    )
    return hashing_tf.transform(df.withColumn("terms", terms))

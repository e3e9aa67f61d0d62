"""Training, scoring and evaluation of binary logistic regression models.

A model is a human-readable table with one weight per term, such as ``events`` or ``location=Online``.
It includes every category seen in training and is joined to the input for scoring.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    ln,
    pmod,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_window_columns
from tallyworks.sources.scratch import materialize

INTERCEPT = "intercept"

# Categories are hashed into this many buckets to bound the coefficient count. Colliding categories share a weight.
_NUM_HASH_BUCKETS = 1 << 20
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class FeatureSpec:
    """Named categorical (``labels``) and numeric (``numbers``) features. Nulls don't contribute to the score."""

    labels: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)


def fit_logistic_regression(
    df: DataFrame, features: FeatureSpec, target: Column
) -> DataFrame:
    """Fit a logistic regression on rows with a non-null ``target`` and return a table of ``term`` and ``weight``.

    Rows with identical features and target are aggregated into one weighted example. If the numeric
    features have low cardinality, the table is read once and the optimizer iterates over a small aggregate.
    """
    feature_columns = [
        expr.alias(name)
        for name, expr in {**features.labels, **features.numbers}.items()
    ]
    labelled_df = df.filter(target.isNotNull()).select(
        *feature_columns, target.cast("int").alias("label")
    )
    examples_df = materialize(labelled_df.groupBy(*labelled_df.columns).count())
    # Laplace smoothing: one featureless example per class keeps the fit finite on single-class or empty data.
    smoothing_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), lit(1).alias("count")
    )
    # Every example includes the intercept term, so the vocabulary is never empty.
    categorical_terms = [concat(lit(f"{name}="), name) for name in features.labels]
    terms = array_compact(array(lit(INTERCEPT), *categorical_terms))
    training_df = (
        examples_df.unionByName(smoothing_df, allowMissingColumns=True)
        .fillna(0)
        .withColumn("terms", terms)
    )
    stages = [
        CountVectorizer(
            inputCol="slots", outputCol="indicators", vocabSize=_NUM_HASH_BUCKETS
        ),
        VectorAssembler(
            inputCols=[*features.numbers, "indicators"], outputCol="features"
        ),
        LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-3),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        training_df.withColumn("slots", transform("terms", _hash_bucket))
    )
    vectorizer, _, lr_model = pipeline_model.stages
    coefficients = lr_model.coefficients.toArray().tolist()
    spark = df.sparkSession
    numeric_weights = dict(zip(features.numbers, coefficients)) | {
        INTERCEPT: lr_model.intercept
    }
    bucket_weights = dict(
        zip(vectorizer.vocabulary, coefficients[len(features.numbers) :], strict=True)
    )
    terms_df = (
        examples_df.select(explode(terms).alias("term"))
        .filter(col("term") != INTERCEPT)
        .distinct()
    )
    categorical_weights_df = terms_df.join(
        _weights_to_df(spark, bucket_weights, "slot"),
        _hash_bucket(col("term")) == col("slot"),
    ).drop("slot")
    return materialize(
        categorical_weights_df.union(_weights_to_df(spark, numeric_weights, "term"))
    )


def with_probability(
    df: DataFrame, features: FeatureSpec, weights_df: DataFrame, name: str
) -> DataFrame:
    """Add the predicted probability of the positive class. ``features`` must match those used in training."""
    numeric_weights = dict(
        weights_df.filter(col("term").isin(INTERCEPT, *features.numbers)).collect()
    )
    contributions = [
        coalesce(expr * numeric_weights[feature], lit(0.0))
        for feature, expr in features.numbers.items()
    ]
    scored_df = df.withColumn(name, sum(contributions, lit(numeric_weights[INTERCEPT])))
    for feature, expr in features.labels.items():
        keyed_df = scored_df.withColumn("_term", concat(lit(f"{feature}="), expr))
        weighted_df = lookup_join(
            keyed_df, weights_df.toDF("_term", "_weight"), ["_term"]
        )
        scored_df = weighted_df.select(
            *df.columns, (col(name) + coalesce("_weight", lit(0.0))).alias(name)
        )
    return scored_df.withColumn(name, 1 / (1 + exp(-col(name))))


def _hash_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), lit(_NUM_HASH_BUCKETS)).cast("string")


def _weights_to_df(
    spark: SparkSession, weights: Mapping[str, float], key: str
) -> DataFrame:
    weight_map = from_json(lit(json.dumps(weights)), "map<string, double>")
    return spark.range(1, numPartitions=1).select(
        explode(weight_map).alias(key, "weight")
    )


def evaluate_predictions(
    scored_df: DataFrame, probability: Column, target: Column
) -> DataFrame:
    """Return one row of evaluation metrics for predictions with a non-null ``target``.

    ``constant_log_loss`` is the baseline loss of the best constant prediction on these rows. ROC AUC
    is exact, with ties counting as 0.5. Only the distinct scores are sorted, in blocks.
    """
    log_loss = -ln(
        greatest(when(target, probability).otherwise(1 - probability), lit(1e-15))
    )
    score_stats_df = materialize(
        scored_df.filter(target.isNotNull())
        .groupBy(probability.alias("chance"))
        .agg(
            count_if(target).alias("yes"),
            count_if(~target).alias("no"),
            F.sum(probability).alias("predicted"),
            F.sum(log_loss).alias("loss"),
        )
    )
    ranked_df = with_window_columns(
        score_stats_df, [], ["chance"], total_before={"no_below": col("no")}
    )
    outranked_negatives = col("no_below") + col("no") / 2
    positives, negatives = F.sum("yes"), F.sum("no")
    positive_rate = try_divide(positives, positives + negatives)
    return ranked_df.select(
        coalesce(positives + negatives, lit(0)).alias("rows"),
        positive_rate.alias("observed_share"),
        try_divide(F.sum("predicted"), positives + negatives).alias("predicted_share"),
        try_divide(F.sum("loss"), positives + negatives).alias("log_loss"),
        (
            -positive_rate * ln(positive_rate)
            - (1 - positive_rate) * ln(1 - positive_rate)
        ).alias("constant_log_loss"),
        try_divide(
            F.sum(col("yes") * outranked_negatives),
            positives.cast("double") * negatives,
        ).alias("roc_auc"),
    )

"""Returning users: retention after event expiry, and return prediction for new users."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    log2,
    when,
)

from tallyworks.functions.dates import days_before
from tallyworks.operators.cohorts import DAYS_PER_WEEK, retention_report
from tallyworks.operators.scoring import (
    FeatureSpec,
    fit_logistic_regression,
    evaluate_predictions,
    with_probability,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, replace

# Event types whose presence on a user's first day is used as a model feature.
EVENT_TYPES = ["login", "logout", "purchase", "signup"]


def _returned_within_week() -> Column:
    return bool_or(datediff("day", "day_0").between(1, DAYS_PER_WEEK))


def compute_retention_after_expiry(
    events: DataFrame, as_of: datetime, ttl_days: int
) -> DataFrame:
    """Compute retention from only the events that have not expired.

    Expiry makes an existing user look new on the day of their first unexpired event. ``users_seen_before``
    counts these users and indicates how reliable each cohort is.
    """
    is_unexpired = col("event_time") > days_before(as_of, ttl_days)
    user_days = events.select(
        "user_id", when(is_unexpired, col("event_time").cast("date")).alias("day")
    ).distinct()
    users = (
        user_days.withColumn("day_0", F.min("day").over(Window.partitionBy("user_id")))
        .dropna(subset="day_0")
        .groupBy("user_id", "day_0")
        .agg(
            _returned_within_week().alias("came_back"),
            bool_or(col("day").isNull()).alias("seen_before"),
        )
    )
    cohort_counts = users.groupBy("day_0").agg(
        count("*").alias("members"),
        count_if("came_back").alias("returned"),
        count_if("seen_before").alias("users_seen_before"),
    )
    return retention_report(cohort_counts)


def summarize_first_days(events: DataFrame) -> DataFrame:
    """Return one row per user: ``day_0``, that day's event counts, and whether they ``returned`` within a week."""
    count_exprs = {
        "day_0_events": count("*"),
        **{
            f"day_0_{event_type}s": count_if(col("event_type") == event_type)
            for event_type in EVENT_TYPES
        },
    }
    daily_counts = events.groupBy(
        "user_id", col("event_time").cast("date").alias("day")
    ).agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    day_0_counts = [
        F.max(when(col("day") == col("day_0"), col(name))).alias(name)
        for name in count_exprs
    ]
    return (
        daily_counts.withColumn(
            "day_0", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("user_id", "day_0")
        .agg(*day_0_counts, _returned_within_week().alias("returned"))
    )


def build_return_features() -> FeatureSpec:
    """Build the features for ``summarize_first_days`` rows: event type indicators and the log2 event count."""
    indicators = {
        event_type: (col(f"day_0_{event_type}s") > 0).cast("string")
        for event_type in EVENT_TYPES
    }
    return FeatureSpec(labels=indicators, numbers={"events": log2("day_0_events")})


def forecast_returns(
    events: DataFrame, store: TableStore, score_from: date, as_of: date
) -> DataFrame:
    """Predict the 7-day return probability for each user first seen on or after ``score_from``.

    Features come only from a user's first day. The model is trained on users whose 7-day window ended
    before ``score_from`` and is saved to the ``return_model`` table. The ``return_quality`` table holds
    evaluation metrics for the scored users whose window ended before ``as_of``.
    """
    users = materialize(summarize_first_days(events))
    features = build_return_features()
    window_end = date_add("day_0", DAYS_PER_WEEK)
    label = col("returned")
    weights = fit_logistic_regression(
        users.filter(window_end < score_from), features, label
    )
    scored = with_probability(
        users.filter(col("day_0") >= score_from),
        features,
        weights,
        "return_probability",
    )
    metrics = evaluate_predictions(
        scored.filter(window_end < as_of), col("return_probability"), label
    )
    store.commit(replace("return_model", weights), replace("return_quality", metrics))
    return scored.select("user_id", "day_0", "day_0_events", "return_probability")

"""ML models for cleaned sales: discount flag imputation and customer segmentation."""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    ln,
    log1p,
    log2,
    nanvl,
    rint,
    signum,
    stddev_samp,
)

from tallyworks.functions.dates import calendar_features
from tallyworks.functions.numbers import exact_sum, finite_or_null
from tallyworks.operators.columns import unpivot_metrics
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import top_n_rows
from tallyworks.operators.scoring import (
    FeatureSpec,
    fit_logistic_regression,
    evaluate_predictions,
    with_probability,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, replace


def _log_bucket(amount: Column) -> Column:
    """Bucket ``amount`` on a signed log2 scale in steps of 0.5, so that many sales share each bucket."""
    amount = finite_or_null(amount.cast("double"))
    return signum(amount) * rint(2 * log2(1 + F.abs(amount))) / 2


def build_discount_features() -> FeatureSpec:
    """Build the discount model's categorical features. IDs and items are excluded due to high cardinality."""
    weekday, month = calendar_features(col("transaction_date"))
    features = {
        "category": col("category"),
        "payment_method": col("payment_method"),
        "location": col("location"),
        "weekday": weekday,
        "month": month,
        "quantity_class": _log_bucket(col("quantity")),
        "price_class": _log_bucket(col("price_per_unit")),
    }
    return FeatureSpec(
        labels={name: value.cast("string") for name, value in features.items()}
    )


def impute_discounts(
    sales_df: DataFrame, store: TableStore, train_before: date
) -> DataFrame:
    """Add ``discount_probability``, and ``discount_filled``: the flag, or the likelier value if it is null.

    The model learns from the flagged sales dated before ``train_before``. It is stored as the table
    ``discount_model``, and the table ``discount_quality`` judges it on the later sales.
    """
    label = col("discount_applied")
    sale_date = col("transaction_date")
    features = build_discount_features()
    weights_df = fit_logistic_regression(
        sales_df.filter(sale_date < train_before), features, label
    )
    scored_df = with_probability(sales_df, features, weights_df, "discount_probability")
    probability = col("discount_probability")
    store.commit(
        replace("discount_model", weights_df),
        replace(
            "discount_quality",
            evaluate_predictions(
                scored_df.filter(sale_date >= train_before), probability, label
            ),
        ),
    )
    return scored_df.withColumn("discount_filled", coalesce(label, probability >= 0.5))


def compute_rfm(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, ignoring sales with a null customer or date."""
    return (
        sales_df.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            count("*").alias("sale_count"),
            exact_sum(col("total_spent")).alias("clv"),
        )
    )


def _rfm_features() -> dict[str, Column]:
    """Return the RFM features. Frequency and value are log-scaled so an outlier doesn't form its own segment."""
    clamped_clv = least(
        greatest(nanvl("clv", lit(0.0)), lit(0.0)), lit(sys.float_info.max)
    )
    return {
        "recency": col("recency_days"),
        "log_frequency": ln("sale_count"),
        "log_value": log1p(clamped_clv),
    }


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centroid closest to ``point``."""
    distances = [
        sum((x - float(c)) ** 2 for x, c in zip(point, centroid, strict=True))
        for centroid in centroids
    ]
    return array_position(array(*distances), array_min(array(*distances)))


def segment_customers(
    sales_df: DataFrame, store: TableStore, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and value with k-means. Segment 1 has the highest mean value.

    Writes the ``segment_scaling`` and ``segment_means`` tables, which are enough to assign new customers to segments.
    """
    rfm_df = materialize(compute_rfm(sales_df, as_of))
    features = _rfm_features()
    stats = {
        name: {"mean": avg(value), "stddev": stddev_samp(value)}
        for name, value in features.items()
    }
    scaling_df = materialize(rfm_df.select(unpivot_metrics("trait", stats)))
    z_scores = {
        name: (features[name] - mean) / stddev
        for name, mean, stddev in scaling_df.take(len(features))
        if stddev
    }
    scaled_features = [z_scores.get(name, lit(0.0)) for name in features]

    centroids = [[0.0] * len(scaled_features)]
    if z_scores:
        features_df = rfm_df.select(
            array_to_vector(array(*scaled_features)).alias("features")
        )
        centroids = (
            KMeans(k=num_segments, maxIter=100, tol=0.01, seed=1)
            .fit(features_df)
            .clusterCenters()
        )
    clustered_df = rfm_df.withColumn(
        "cluster", _nearest_centroid(scaled_features, centroids)
    )

    cluster_means_df = clustered_df.groupBy("cluster").agg(
        count("*").alias("customers"),
        avg("clv").alias("mean_clv"),
        *[
            avg(x).alias(name)
            for name, x in zip(features, scaled_features, strict=True)
        ],
    )
    ranked_df = top_n_rows(
        cluster_means_df, [desc("mean_clv"), asc("cluster")], num_segments, "segment"
    )
    store.commit(
        replace("segment_scaling", scaling_df), replace("segment_means", ranked_df)
    )
    segments_df = store.read("segment_means").select("cluster", "segment")
    return lookup_join(clustered_df, segments_df, ["cluster"]).select(
        *rfm_df.columns, "segment"
    )

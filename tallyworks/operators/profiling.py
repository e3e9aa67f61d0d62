"""Column profiling. Each profile takes one scan and returns one row per column or pattern."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    from_json,
    inline,
    isnan,
    lit,
    percentile_approx,
    stddev_samp,
    to_json,
)
from pyspark.sql.types import NumericType, StringType

from tallyworks.functions.numbers import finite_or_null, percent
from tallyworks.operators.columns import build_metric_structs, unpivot_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUARTILE_ACCURACY = 10_000


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls, empty strings and NaNs in each column."""
    return df.select(inline(_missing_counts(df)))


def observe_missing_values(df: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return the observed ``df`` and a callback that, after a write, gives its ``profile_missing_values`` without a rescan."""
    observation = Observation()
    counts = _missing_counts(df)

    def get_profile() -> DataFrame:
        dtype = df.select(counts).schema[0].dataType
        observed_counts = from_json(lit(observation.get["counts"]), dtype)
        return df.sparkSession.range(1, numPartitions=1).select(inline(observed_counts))

    return df.observe(observation, to_json(counts).alias("counts")), get_profile


def _missing_counts(df: DataFrame) -> Column:
    row_count = count("*")
    zero = lit(0).cast("long")

    def build_counts(name: str, dtype: str) -> dict[str, Column]:
        column = df[name]
        null_count = row_count - count(column)
        return {
            "row_count": row_count,
            "null_count": null_count,
            "empty_count": count_if(column == "") if dtype == "string" else zero,
            "nan_count": (
                count_if(isnan(column)) if dtype in ("float", "double") else zero
            ),
            "null_percent": percent(null_count, row_count),
        }

    return build_metric_structs(
        "column_name", {name: build_counts(name, dtype) for name, dtype in df.dtypes}
    )


def count_patterns(df: DataFrame, patterns: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named condition. A row may match several."""
    return df.select(
        unpivot_metrics(
            "pattern",
            {name: {"row_count": count_if(c)} for name, c in patterns.items()},
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of numeric and string columns.

    Unlike ``DataFrame.describe``, this doesn't cast the statistics to strings.
    """
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    numeric_aggs = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    string_aggs = {"min_text": F.min, "max_text": F.max}
    numeric_columns = _numeric_columns(df)
    column_names = [
        f.name
        for f in df.schema
        if f.name in numeric_columns or isinstance(f.dataType, StringType)
    ]
    metrics = {
        name: {
            "value_count": count(name),
            **{
                metric: agg_fn(name) if name in numeric_columns else null_double
                for metric, agg_fn in numeric_aggs.items()
            },
            **{
                metric: null_string if name in numeric_columns else agg_fn(name)
                for metric, agg_fn in string_aggs.items()
            },
        }
        for name in column_names
    }
    return df.withColumns(numeric_columns).select(
        unpivot_metrics("column_name", metrics)
    )


def summarize(df: DataFrame) -> DataFrame:
    """Extend ``describe`` with approximate quartiles, which are actual column values rather than interpolated.

    Intended for raw data: NaN and infinite values are ignored like nulls so they don't corrupt the statistics.
    """
    numeric_columns = {
        name: finite_or_null(column) for name, column in _numeric_columns(df).items()
    }
    stats_df = describe(df.withColumns(numeric_columns))
    if not numeric_columns:
        return stats_df.withColumns(dict.fromkeys(QUARTILES, lit(None).cast("double")))
    percentiles = {
        n: percentile_approx(v, list(QUARTILES.values()), _QUARTILE_ACCURACY)
        for n, v in numeric_columns.items()
    }
    metrics = {
        name: {metric: percentiles[name][i] for i, metric in enumerate(QUARTILES)}
        for name in numeric_columns
    }
    return stats_df.join(
        df.select(unpivot_metrics("column_name", metrics)), "column_name", "left"
    )


def _numeric_columns(df: DataFrame) -> dict[str, Column]:
    return {
        f.name: df[f.name].cast("double")
        for f in df.schema
        if isinstance(f.dataType, NumericType)
    }

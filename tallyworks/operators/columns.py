"""Column-level DataFrame transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from tallyworks.functions.text import snake_case


def snake_case_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[snake_case(name) for name in rows.columns])


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that uses it,
    which would re-parse a file for each of its records. Wrapping it in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def unpivot_metrics(
    label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per entry of ``metrics``, keyed by ``label_column``.

    The metrics may be aggregates, so a report over many columns needs only one scan.
    """
    return inline(build_metric_structs(label_column, metrics))


def build_metric_structs(
    label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return the rows of ``unpivot_metrics`` as an array of structs."""
    structs = [
        struct(
            lit(name).alias(label_column),
            *[expr.alias(column) for column, expr in exprs.items()]
        )
        for name, exprs in metrics.items()
    ]
    return array(*structs)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``. The condition and all assignments are evaluated against the original row."""
    return rows.withColumns(
        {
            name: when(condition, expr).otherwise(col(name))
            for name, expr in assignments.items()
        }
    )


def with_defaults(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Conform ``rows`` to ``schema``. Missing columns get their default or null; existing nulls are preserved."""
    exprs = {**defaults, **{name: rows[name] for name in rows.columns}}
    return rows.select(
        *[exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )

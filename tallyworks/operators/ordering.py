"""Skew-resistant row numbering, ranking and lag/lead operations.

A window partitioned by key sorts all of a key's rows in one task, and an unpartitioned window does
so for the whole table. This module splits each hot key into blocks at sampled range boundaries and
evaluates windows within each block. Each block gets an extra carry row that summarizes the key's
other blocks. The number of boundaries is capped, which bounds both the sample and the carry rows.

Sampling affects only the partitioning, never the result. A row's block depends only on its own
values, so the assignment is deterministic across task retries.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    from_json,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyworks.operators.joins import lookup_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize
from tallyworks.sources.storage import has_input_files

_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 50_000
_BLOCK, _IS_CARRY = "_block", "_is_carry"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    total_before: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and ordered by ``order_by``, with nulls sorting lowest.

    Each mapping pairs output column names with input expressions:

    * ``total_before``: the running sum over the key's preceding rows, or 0 for its first row.
    * ``previous``: the nearest preceding non-null value. To get the previous row's value even
      when it is null, wrap the expression in a struct.
    * ``following``: likewise, the nearest following non-null value.

    ``df`` is shuffled once but scanned several times, so ``materialize`` it if it is expensive. Inputs
    that aren't file-backed are materialized automatically, as a database could change between scans.
    """
    df = df if has_input_files(df) else materialize(df)
    window_columns = _WindowColumns(
        total_before or {}, previous or {}, following or {}, descending
    )
    input_df = df.withColumns(
        {
            **window_columns.total_before,
            **window_columns.previous,
            **window_columns.following,
        }
    )
    hot_keys, boundaries = _sample_boundaries(df, keys, order_by)
    if not hot_keys:
        return input_df.withColumns(window_columns.along(keys, order_by))

    is_hot = _key_hash(keys).isin(hot_keys)
    blocks_df = input_df.withColumn(
        _BLOCK,
        when(is_hot, _find_range_index(df, [*keys, *order_by], boundaries)).otherwise(
            0
        ),
    )
    summary_df = (
        blocks_df.filter(is_hot)
        .groupBy(*keys, _BLOCK)
        .agg(*window_columns.summaries(order_by))
    )
    carry_df = summary_df.withColumns(
        {**window_columns.along(keys, [_BLOCK]), _IS_CARRY: lit(True)}
    )
    combined_df = blocks_df.unionByName(carry_df, allowMissingColumns=True)
    windowed_df = combined_df.withColumns(
        window_columns.along(
            [*keys, _BLOCK], order_by, first=[asc_nulls_last(_IS_CARRY)]
        )
    )
    return windowed_df.filter(isnull(_IS_CARRY)).drop(_BLOCK, _IS_CARRY)


@dataclass(frozen=True)
class _WindowColumns:
    """Columns added by ``with_window_columns``. Each holds its input expression until the window result overwrites it."""

    total_before: Mapping[str, Column]
    previous: Mapping[str, Column]
    following: Mapping[str, Column]
    descending: bool

    def along(
        self,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        first: Sequence[Column] = (),
    ) -> dict[str, Column]:
        """Build the window expressions. The ``first`` sort keys precede ``order_by`` in both window directions."""

        def build_window(sort_descending: bool) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *first, *map(desc if sort_descending else asc, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        preceding_window = build_window(self.descending)
        following_window = build_window(not self.descending)
        return {
            **{
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in self.total_before
            },
            **{
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            },
            **{
                name: last(name, ignorenulls=True).over(following_window)
                for name in self.following
            },
        }

    def summaries(self, order_by: Sequence[str]) -> list[Column]:
        """Build the per-block aggregates for the carry rows: sums and first/last non-null values."""

        def get_boundary_value(name: str, use_max: bool) -> Column:
            agg_fn = max_by if use_max else min_by
            return agg_fn(name, when(isnotnull(name), struct(*order_by))).alias(name)

        return [
            *[F.sum(name).alias(name) for name in self.total_before],
            *[
                get_boundary_value(name, use_max=not self.descending)
                for name in self.previous
            ],
            *[
                get_boundary_value(name, use_max=self.descending)
                for name in self.following
            ],
        ]


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[set[int], set[str]]:
    """Return the hashes of the hot keys and their JSON-encoded range boundaries.

    A key is hot if it is sampled at least twice. The sample targets sixteen rows per evenly sized
    partition, so an undetected key makes up only a small fraction of a partition.
    """
    sample_size = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        _MAX_BOUNDARIES,
    )
    sample_df = df.select(*keys, *order_by).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    sample_rows = sample_df.select(
        _key_hash(keys), to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS)
    ).collect()
    hot_keys = {
        key
        for key, count in Counter(key for key, _ in sample_rows).items()
        if count > 1
    }
    return hot_keys, {boundary for key, boundary in sample_rows if key in hot_keys}


def _find_range_index(
    df: DataFrame, columns: Sequence[str], boundaries: set[str]
) -> Column:
    """Count the ``boundaries`` less than or equal to a row's ``columns``, using binary search."""
    boundary_array = from_json(
        lit(f"[{','.join(sorted(boundaries))}]"),
        ArrayType(df.select(*columns).schema),
        _JSON_TIMESTAMP_OPTIONS,
    )
    step_sizes = lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(sort_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(sort_array(boundary_array), index + step - 1) <= sort_key,
                index + step,
            ).otherwise(index)

        return aggregate(step_sizes, lit(0), advance)

    # Wrap the struct in an array so it is built once rather than at every search step.
    return transform(array(struct(*columns)), binary_search)[0]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    descending: bool = False,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, per key or globally if ``keys`` is empty."""
    numbered_df = with_window_columns(
        df, keys, order_by, descending=descending, total_before={name: lit(1)}
    )
    return numbered_df.withColumn(name, col(name) + start)


def assign_serial_ids(
    df: DataFrame, order_by: Sequence[str], after: DataFrame, name: str = "id"
) -> DataFrame:
    """Assign sequential ids following the maximum id in ``after``, or starting at 1 if there is none."""
    max_id = after.agg(F.max(name)).first()[0]
    return number_rows(df, [], order_by, name, start=(max_id or 0) + 1)


def rank_descending(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rank rows as 1 plus the number of rows with a higher ``value``. Ties share a rank; nulls get a null rank."""
    values_df = df.withColumn("_value", value)
    counts_df = materialize(values_df.groupBy("_value").count())
    ranks_df = with_window_columns(
        counts_df, [], ["_value"], descending=True, total_before={name: col("count")}
    )
    ranks_df = ranks_df.select("_value", (col(name) + 1).alias(name))
    return lookup_join(values_df, ranks_df, ["_value"]).drop("_value")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows with their row number as the first column. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key by ``order_by``, aggregating as in ``first_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], agg_fn
) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(non_key_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)

"""Range-partition rows into size-balanced shards using sampled splitters and only built-in functions.

Keys are sampled with weights proportional to record size, and the sample's quantiles split the key
space into ranges. Each range is then measured, and oversized ranges are resampled and subdivided.
A range is oversized if it is too large for one task, or if it spans a shard boundary and is too
coarse to place that boundary within tolerance. Each shard consists of consecutive ranges.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tallyworks.llm.rows import constant_array, pack_row, unpack_row, uniform
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize
from tallyworks.sources.storage import has_input_files

_LOWEST_TIE = -(1 << 63)
_HIGHEST_TIE = (1 << 63) - 1
# Expected sample count for a range at its size limit. Samples are split into ranges of half that size.
_SAMPLES_PER_FULL_RANGE = 32
_SAMPLES_PER_RANGE = 16
_MAX_TASKS = 4096
_MIN_ROWS_PER_TASK = 500

type _Place = tuple[int | str | None, int]


@dataclass(frozen=True)
class _Range:
    size: int
    rows: int
    size_before: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tiebreak: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (the consecutive row index within the shard), ordered by ``key``.

    ``key`` must be an integer or string, and the integer ``tiebreak`` orders rows with equal keys.
    Nulls sort first in both, and a ``size`` that is null or below 1 counts as 1. Shard sizes deviate
    by at most ``tolerance`` times the mean, or by one record. Equal keys stay together unless they are too
    skewed for that bound or for one task; rows equal in both columns are never split. Small inputs
    may leave some shards empty. Other columns pass through unless an output column has the same name.

    Sample and splitter counts scale with the number of shards and tasks, not with data volume.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    non_null_tiebreak = coalesce(tiebreak.cast("long"), lit(_LOWEST_TIE))
    keyed_df = pack_row(
        df,
        place=struct(key.alias("k"), non_null_tiebreak.alias("t")),
        size=greatest(size.cast("long"), lit(1)),
    )
    if not isinstance(
        keyed_df.schema["place"].dataType["k"].dataType, IntegralType | StringType
    ):
        raise TypeError("the key must be a whole number or text")
    # The input is read twice, so materialize non-file sources, which could change between reads.
    keyed_df = keyed_df if has_input_files(keyed_df) else materialize(keyed_df)
    splitters, ranges = _choose_ranges(
        materialize(keyed_df.drop("row")), num_shards, tolerance
    )

    total_size = sum(key_range.size for key_range in ranges)
    rows_per_shard = Counter()
    assignments = []
    for key_range in ranges:
        shard = min(
            (2 * key_range.size_before + key_range.size)
            * num_shards
            // max(2 * total_size, 1),
            num_shards - 1,
        )
        assignments.append({"shard": shard, "slot": rows_per_shard[shard]})
        rows_per_shard[shard] += key_range.rows
    assignment = constant_array(assignments, "struct<shard: int, slot: long>")[
        col("range")
    ]
    offset_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    )
    return unpack_row(
        _with_range_index(keyed_df, splitters),
        shard=assignment["shard"],
        slot=assignment["slot"] + offset_in_range,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Multiple tasks may write to a shard; each file is sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _choose_ranges(
    df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[_Place], list[_Range]]:
    """Split oversized ranges until none remain or none can be split. Range ``i + 1`` starts at splitter ``i``."""
    splitters: list[_Place] = []
    ranges = [full_range] = _compute_range_stats(df, splitters)
    num_tasks = max(
        2 * num_shards, min(get_shuffle_partitions(df.sparkSession), _MAX_TASKS)
    )
    max_size = full_range.size / num_tasks
    max_rows = max(full_range.rows / num_tasks, _MIN_ROWS_PER_TASK)

    def compute_sampling_rates(key_range: _Range) -> dict[str, float]:
        endpoints = key_range.size_before, key_range.size_before + key_range.size - 1
        first_shard, last_shard = (
            endpoint * num_shards // full_range.size for endpoint in endpoints
        )
        at_shard_boundary = first_shard != last_shard and key_range.size <= max_size
        size_limit = (
            tolerance * full_range.size / num_shards if at_shard_boundary else max_size
        )
        return {
            "size": (
                _SAMPLES_PER_FULL_RANGE / size_limit
                if key_range.size > size_limit
                else 0
            ),
            "row": (
                _SAMPLES_PER_FULL_RANGE / max_rows if key_range.rows > max_rows else 0
            ),
        }

    while True:
        rates = [
            (
                compute_sampling_rates(key_range)
                if key_range.rows > 1
                else {"size": 0, "row": 0}
            )
            for key_range in ranges
        ]
        needs_split = any(rate["size"] or rate["row"] for rate in rates)
        new_splitters = (
            _sample_splitters(df, splitters, rates) - set(splitters)
            if needs_split
            else set()
        )
        if not new_splitters:
            return splitters, ranges
        splitters = sorted([*splitters, *new_splitters], key=_nulls_first)
        ranges = _compute_range_stats(df, splitters)


def _nulls_first(place: _Place) -> tuple:
    return place[0] is not None, *place


def _with_range_index(df: DataFrame, splitters: list[_Place]) -> DataFrame:
    """Add ``range``, the number of splitters at or before each row's sort key, using binary search."""
    sort_key_type = df.schema["place"].dataType.simpleString()
    bounds = constant_array(
        [{"k": key, "t": tiebreak} for key, tiebreak in splitters], sort_key_type
    )
    steps = constant_array(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("place"), index + step
        ).otherwise(index)

    return df.withColumn("range", aggregate(steps, lit(0), advance))


def _compute_range_stats(df: DataFrame, splitters: list[_Place]) -> list[_Range]:
    sizes = [0] * (len(splitters) + 1)
    row_counts = [0] * (len(splitters) + 1)
    stats_df = (
        _with_range_index(df, splitters)
        .groupBy("range")
        .agg(F.sum("size"), F.count("*"))
    )
    for range_index, size, count in stats_df.collect():
        sizes[range_index], row_counts[range_index] = size, count
    return list(map(_Range, sizes, row_counts, accumulate(sizes, initial=0)))


def _sample_splitters(
    df: DataFrame, splitters: list[_Place], rates: list[dict[str, float]]
) -> set[_Place]:
    """Choose splitters by sampling each range at its rates. A large record may be sampled multiple times."""
    rate = constant_array(rates, "struct<size: double, row: double>")[col("range")]
    sample_count = floor(
        col("size") * rate["size"] + rate["row"] + uniform("place", lit(len(splitters)))
    )
    sampled_df = (
        _with_range_index(df, splitters)
        .withColumn("hits", sample_count)
        .filter("hits > 0")
    )
    samples = defaultdict(dict)
    for range_index, sort_key, weight in (
        sampled_df.groupBy("range", "place").sum("hits").collect()
    ):
        samples[range_index][tuple(sort_key)] = weight
    return {
        splitter
        for sample in samples.values()
        for splitter in _quantile_boundaries(sample)
    }


def _quantile_boundaries(sample: dict[_Place, int]) -> list[_Place]:
    """Split a sample into equal-weight ranges. A key is split by tiebreak only if it fills a range on its own."""
    weight_by_key = Counter()
    for (key, _), weight in sample.items():
        weight_by_key[key] += weight
    boundaries, range_weight = [], 0
    for key, tiebreak in sorted(sample, key=_nulls_first):
        weight = sample[key, tiebreak]
        is_hot_key = weight_by_key[key] >= _SAMPLES_PER_RANGE
        range_weight += weight
        if range_weight > _SAMPLES_PER_RANGE:
            boundaries.append((key, tiebreak if is_hot_key else _LOWEST_TIE))
            range_weight = weight
        if weight >= _SAMPLES_PER_RANGE:
            boundaries += [(key, tiebreak), (key, min(tiebreak + 1, _HIGHEST_TIE))]
    return boundaries

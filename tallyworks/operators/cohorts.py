"""Cohort retention analysis, with cohorts defined by first activity date.

A member's ``day_0`` is their first active day. They count as retained if they are active on any of
the next ``horizon`` days. Events are pre-aggregated before the first shuffle into one bitmap of active
days per member and 31-day bucket, so even the most active member produces only about 12 rows a year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from tallyworks.functions.numbers import percent_half_even
from tallyworks.operators.joins import lookup_join

DAYS_PER_WEEK = 7

# Chosen so that two adjacent bitmaps fit in a signed long.
_DAYS_PER_BITMAP = 31


def get_first_seen(events: DataFrame, member_col: str, time_col: str) -> DataFrame:
    """Return each member's ``first_event_time`` and its date as ``day_0``."""
    first_seen_df = events.groupBy(member_col).agg(
        F.min(time_col).alias("first_event_time")
    )
    return first_seen_df.withColumn("day_0", col("first_event_time").cast("date"))


def with_cohort(events: DataFrame, member_col: str, time_col: str) -> DataFrame:
    """Add the member's ``day_0``, the ``event_date`` and the ``day_offset`` between them to every event."""
    joined_df = lookup_join(
        events,
        get_first_seen(events, member_col, time_col).select(member_col, "day_0"),
        [member_col],
    )
    event_date = col(time_col).cast("date")
    return joined_df.withColumns(
        {"event_date": event_date, "day_offset": datediff(event_date, "day_0")}
    )


def opening_days(
    events: DataFrame, member_col: str, time_col: str, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return each member's ``day_0`` and an ``active`` bitmap, where bit n marks activity n days later.

    This is enough state to compute retention even if earlier events arrive late, because an earlier
    ``day_0`` only moves the horizon earlier. Horizons over 30 days continue in ``active_1``,
    ``active_2`` and so on, with 31 days per column.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least a day")
    day, bits = col("_day"), col("bits")
    bit_index = pmod(day, lit(_DAYS_PER_BITMAP))
    bitmaps_df = (
        events.dropna(subset=[member_col, time_col])
        .select(member_col, unix_date(col(time_col).cast("date")).alias("_day"))
        .groupBy(member_col, (day - bit_index).alias("start"))
        .agg(bit_or(_shift_left(lit(1).cast("long"), bit_index)).alias("bits"))
    )

    def build_bitmap(index: int) -> Column:
        offset = col("start") - col("first_day") - index * _DAYS_PER_BITMAP
        aligned = when(offset >= 0, _shift_left(bits, offset)).otherwise(
            call_function("shiftright", bits, -offset)
        )
        merged = bit_or(when(F.abs(offset) < _DAYS_PER_BITMAP, aligned).otherwise(0))
        return merged.bitwiseAND(_days_in(index, 0, horizon)).alias(_bitmap_name(index))

    trailing_zeros = bit_count(bits.bitwiseAND(-bits) - 1)
    with_first_day_df = bitmaps_df.withColumn(
        "first_day",
        F.min(col("start") + trailing_zeros).over(Window.partitionBy(member_col)),
    )
    members = with_first_day_df.filter(col("start") - col("first_day") <= horizon)
    members = members.groupBy(
        member_col, date_from_unix_date("first_day").alias("day_0")
    )
    return members.agg(*map(build_bitmap, range(horizon // _DAYS_PER_BITMAP + 1)))


def _bitmap_name(index: int) -> str:
    return f"active_{index}" if index else "active"


def _days_in(index: int, first_day: int, last_day: int) -> int:
    """Return the bitmask for day offsets ``first_day`` to ``last_day`` inclusive within bitmap ``index``."""
    return (
        2 ** (last_day + 1) - 2**first_day >> index * _DAYS_PER_BITMAP
    ) % 2**_DAYS_PER_BITMAP


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", bits, num_bits)


def merge_first_week_activity(left: Column, right: Column) -> Column:
    """Merge two partial aggregates for a member into a struct of ``day_0`` and the first-week ``active`` bitmap.

    Either input may be null.
    """
    day_0 = least(left["day_0"], right["day_0"])

    def align_bitmap(activity: Column) -> Column:
        offset = datediff(activity["day_0"], day_0)
        return when(
            offset <= DAYS_PER_WEEK, _shift_left(activity["active"], offset)
        ).otherwise(0)

    active = (
        align_bitmap(left)
        .bitwiseOR(align_bitmap(right))
        .bitwiseAND(_days_in(0, 0, DAYS_PER_WEEK))
    )
    return struct(day_0.alias("day_0"), active.alias("active"))


def _active_between(first_day: int, last_day: int) -> Column:
    bitmap_indices = range(
        first_day // _DAYS_PER_BITMAP, last_day // _DAYS_PER_BITMAP + 1
    )
    return (
        greatest(
            lit(0),
            *[
                col(_bitmap_name(i)).bitwiseAND(_days_in(i, first_day, last_day))
                for i in bitmap_indices
            ],
        )
        > 0
    )


def cohort_counts(members: DataFrame, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Aggregate the output of ``opening_days`` into ``members`` and ``returned`` counts per ``day_0``."""
    returned_count = count_if(_active_between(1, horizon))
    return members.groupBy("day_0").agg(
        count("*").alias("members"), returned_count.alias("returned")
    )


def retention_report(counts: DataFrame, horizon: int = DAYS_PER_WEEK) -> DataFrame:
    """Rename the ``cohort_counts`` columns for reporting, add the retention percentage and sort by date."""
    return counts.select(
        "day_0",
        col("members").alias("total_users_day_0"),
        col("returned").alias(f"returned_in_{horizon}_days"),
        percent_half_even(col("returned"), col("members")).alias(
            f"retention_{horizon}d_percent"
        ),
        *counts.drop("day_0", "members", "returned").columns,
    ).orderBy("day_0")


def retention(
    events: DataFrame, member_col: str, time_col: str, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute each cohort's size and retention, including cohorts whose horizon has not yet elapsed."""
    return retention_report(
        cohort_counts(opening_days(events, member_col, time_col, horizon), horizon),
        horizon,
    )


def retention_curve(
    events: DataFrame, member_col: str, time_col: str, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return daily active and cumulative retained member counts for each cohort and day of the horizon."""
    points = [
        struct(
            lit(offset).alias("day_offset"),
            count("*").alias("cohort_users"),
            count_if(_active_between(offset, offset)).alias("active_users"),
            count_if(_active_between(1, offset)).alias("returned_so_far"),
        )
        for offset in range(1, horizon + 1)
    ]
    curves_df = (
        opening_days(events, member_col, time_col, horizon)
        .groupBy("day_0")
        .agg(array(*points).alias("curve"))
    )
    return curves_df.select("day_0", inline("curve"))

"""Update statements that match accounts by name.

A statement matches the accounts whose name equals its ``match_name`` at execution time, including
those renamed by earlier statements. Running them sequentially would take one job per statement.

However, all accounts matched by a statement end up with the same name, so they share the same next
statement: the first later one matching that name. This links the statements into chains independently
of the accounts, and each account follows the chain that starts at its name. Pointer doubling
resolves all chains at once in O(log n) passes, where n is the length of the longest chain.

The audit log is derived by reversing the doubling: each account's chain is repeatedly split in half,
and halves that change nothing are pruned. No step therefore has more rows than the log.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyworks.functions.text import differs
from tallyworks.operators.columns import unpivot_metrics
from tallyworks.operators.joins import fits_broadcast, lookup_join
from tallyworks.operators.ordering import first_per_key, with_window_columns
from tallyworks.plans.accounts.updates import (
    FIELDS,
    STATEMENT_ORDER,
    assigned_fields,
    wrap_assignment,
    change_columns,
    with_assignments,
)
from tallyworks.sources.scratch import materialize, materialize_with_metrics

_ASSIGNMENTS = [f"set_{field}" for field in FIELDS]
# A chain span's effect: each field's last assignment, and whether any field gets two different values (``wavers``).
_SPAN_COLUMNS = [*STATEMENT_ORDER, "executed_by", *_ASSIGNMENTS, "wavers"]


@dataclass(frozen=True)
class StatementChains:
    """Statement chains resolved by pointer doubling.

    ``outcomes`` holds, for each ``name``, the combined effect of the full chain starting at that name.
    ``halves[k]`` holds, for each statement with at least 2**k successors, the ``first`` span of 2**k
    statements starting at it and the ``second`` span that follows.
    """

    outcomes: DataFrame
    halves: list[DataFrame]


def resolve_statement_chains(statements: DataFrame) -> StatementChains:
    """Link the statements, then apply pointer doubling until every span reaches the end of its chain."""
    has_next = isnotnull("next_id")
    spans, metrics = materialize_with_metrics(
        _link_statements(statements), unfinished=count_if(has_next)
    )
    halves, finished = [], []
    while metrics["unfinished"]:
        doubled = _extend_spans(
            spans.filter(has_next), reduce(DataFrame.unionByName, [spans, *finished])
        )
        finished.append(spans.filter(~has_next))
        doubled, metrics = materialize_with_metrics(
            doubled, unfinished=count_if(has_next)
        )
        halves.append(doubled.select("update_id", "first", "second"))
        spans = doubled.drop("first", "second")
    outcomes = first_per_key(
        reduce(DataFrame.unionByName, [spans, *finished]),
        ["match_name"],
        STATEMENT_ORDER,
    )
    return StatementChains(
        materialize(outcomes.withColumnRenamed("match_name", "name")), halves
    )


def _link_statements(statements: DataFrame) -> DataFrame:
    """Add ``next_id``, the id of the first later statement that matches each statement's resulting name."""
    matchable = with_assignments(statements).filter(isnotnull("match_name"))
    resulting_name = when(isnull("set_name"), col("match_name")).otherwise(
        col("set_name.value")
    )
    link_sources = matchable.withColumns(
        {"at_name": resulting_name, "leaves": lit(True)}
    )
    link_targets = matchable.select(
        *STATEMENT_ORDER, col("match_name").alias("at_name"), lit(False).alias("leaves")
    )
    timeline = with_window_columns(
        link_sources.unionByName(link_targets, allowMissingColumns=True),
        ["at_name"],
        [*STATEMENT_ORDER, "leaves"],
        following={"next_id": when(~col("leaves"), col("update_id"))},
    )
    initial = {
        "statements_applied": lit(1).cast("long"),
        "last_at": col("executed_at"),
        "wavers": lit(False),
    }
    return timeline.filter("leaves").drop("at_name", "leaves").withColumns(initial)


def _extend_spans(spans: DataFrame, all_spans: DataFrame) -> DataFrame:
    """Merge each span with the next span in its chain. Later assignments take precedence."""
    span_end = col("reach")
    first = struct(*_SPAN_COLUMNS)
    second = col("second")
    next_spans = all_spans.select(
        col("update_id").alias("next_id"),
        struct("next_id", "statements_applied", "last_at").alias("reach"),
        struct(*_SPAN_COLUMNS).alias("second"),
    )
    merged_columns = {
        "first": first,
        "next_id": span_end["next_id"],
        "last_at": span_end["last_at"],
        "statements_applied": col("statements_applied")
        + span_end["statements_applied"],
        "wavers": col("wavers") | _changes_any(second, first),
        **{name: coalesce(second[name], name) for name in _ASSIGNMENTS},
    }
    return (
        lookup_join(spans, next_spans, ["next_id"], "inner")
        .withColumns(merged_columns)
        .drop("reach")
    )


def _changes_any(span: Column, before: Column) -> Column:
    """Return whether any statement in ``span`` changes a value, given the prior assignments in ``before``."""
    changed_flags = [
        coalesce(span[name] != before[name], lit(False)) for name in _ASSIGNMENTS
    ]
    return reduce(operator.or_, changed_flags, span["wavers"])


def apply_chains(accounts: DataFrame, chains: StatementChains) -> DataFrame:
    """Apply all statements to the accounts and add a ``statements_applied`` count to each."""
    return lookup_join(accounts, chains.outcomes, ["name"]).select(
        "id",
        *assigned_fields(),
        coalesce("last_at", "updated_at").alias("updated_at"),
        coalesce("statements_applied", lit(0)).alias("statements_applied"),
    )


def get_chain_changes(accounts: DataFrame, chains: StatementChains) -> DataFrame:
    """Return one row per statement, account and changed field, excluding no-op assignments."""
    span, before = col("span"), col("before")
    original = struct(
        *[wrap_assignment(col(field)).alias(f"set_{field}") for field in FIELDS]
    )
    matched = lookup_join(accounts, chains.outcomes, ["name"], "inner")
    spans = matched.select(
        col("id").alias("user_id"),
        struct(*_SPAN_COLUMNS).alias("span"),
        original.alias("before"),
    )
    for halves in reversed(chains.halves):
        spans = _split_spans(spans.filter(_changes_any(span, before)), halves)
    transitions = {
        field: {"before": before[f"set_{field}"], "after": span[f"set_{field}"]}
        for field in FIELDS
    }
    transitions = spans.select(
        "user_id", "span.*", unpivot_metrics("field_changed", transitions)
    )
    return transitions.filter(
        isnotnull("after") & differs(before, col("after"))
    ).select(*change_columns())


def _split_spans(spans: DataFrame, halves: DataFrame) -> DataFrame:
    """Split each ``span`` found in ``halves``. The second half starts from the state after the first."""
    # A non-broadcast join scans its input twice, once to detect skewed keys (chains shared by many accounts).
    spans = spans if fits_broadcast(halves) else materialize(spans)
    after_first = struct(
        *[
            coalesce(f"first.{name}", f"before.{name}").alias(name)
            for name in _ASSIGNMENTS
        ]
    )
    subspans = array(
        struct(coalesce("first", "span").alias("span"), "before"),
        struct(col("second").alias("span"), after_first.alias("before")),
    )
    joined = lookup_join(
        spans.withColumn("update_id", col("span.update_id")), halves, ["update_id"]
    )
    return joined.select("user_id", inline(subspans)).filter(isnotnull("span"))

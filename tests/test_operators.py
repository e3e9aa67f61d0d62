"""Test generic operators against brute-force results, and for task skew when one key holds a third of the rows."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyworks.operators import changes, columns, joins, ordering
from tallyworks.operators.components import find_connected_components
from tallyworks.operators.partitioning import divide_work, repartition_if_few_splits
from tallyworks.operators.scoring import evaluate_predictions
from tallyworks.sources.scratch import materialize
from tests.awkward_tables import NAN, TEXTS, boundary_timestamps
from tests.support import (
    bag,
    make_df,
    largest_task_share,
    with_task_failures,
    get_executed_plan,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return materialize(spark.range(30_000).select("id", key.alias("key")))


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


@pytest.mark.parametrize("descending", [False, True])
def test_window_columns_match_brute_force(spark, descending):
    choice = Random(3).choice
    timestamps = [None, *boundary_timestamps("2025-03-09 02:30")]
    rows = [
        (
            choice([*TEXTS, "ann", "ann", str(n)]),
            choice(timestamps),
            n,
            choice([None] * 30 + [n]),
        )
        for n in range(3000)
    ]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first_key(*row[:3]), reverse=descending
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        for i, row in enumerate(group):
            preceding = [other[3] for other in group[:i] if other[3] is not None]
            following = [other[3] for other in group[i + 1 :] if other[3] is not None]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                )
            )
    value = col("value")
    actual_df = ordering.with_window_columns(
        make_df(spark, "key string, time timestamp_ntz, id bigint, value bigint", rows),
        ["key"],
        ["time", "id"],
        descending=descending,
        total_before={"total": value},
        previous={"previous": value},
        following={"following": value},
    )
    assert bag(actual_df) == bag(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_splits_hot_key_across_tasks(skewed, keys):
    numbered_df = ordering.number_rows(skewed, keys, ["id"], "place")
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.25


def test_serial_ids_are_contiguous_despite_task_failures(spark, skewed):
    existing_df = make_df(spark, "serial bigint", [(3,), (70,)])
    numbered_df = ordering.assign_serial_ids(
        with_task_failures(skewed), ["id"], after=existing_df, name="serial"
    )
    assert bag(
        with_task_failures(numbered_df).groupBy(col("serial") - col("id")).count()
    ) == [(71, 30_000)]


def test_ties_share_a_rank(spark):
    df = make_df(
        spark,
        "value double",
        [(5.0,), (5.0,), (0.0,), (-0.0,), (-1.0,), (NAN,), (None,)],
    )
    ranked_df = ordering.rank_descending(df, col("value"), "rank")
    assert bag(ranked_df) == bag(
        [(NAN, 1), (5.0, 2), (5.0, 2), (0.0, 4), (0.0, 4), (-1.0, 6), (None, None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    choice = Random(4).choice
    df = make_df(
        spark,
        "a string, b double",
        [(choice(TEXTS), choice([0.0, -0.0, NAN, None, 1.0])) for _ in range(4000)],
    )
    lookup_df = make_df(
        spark,
        "a string, b double, n int",
        [(choice(TEXTS), choice([0.0, NAN, None]), n) for n in range(40)],
    )
    assert bag(joins.salted_join(df, lookup_df, ["a", "b"], how)) == bag(
        df.join(lookup_df, ["a", "b"], how)
    )


def test_lookup_join_broadcasts_below_threshold_and_salts_above_it(spark, skewed):
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup_join(skewed, totals_df, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        joined_df = joins.lookup_join(skewed, totals_df, ["key"], "inner")
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert largest_task_share(joined_df) < 0.25


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="would repeat"):
        joins.lookup_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("limit", ["10MB", "1KB", "-1"])
def test_existing_keys_are_dropped_regardless_of_broadcast_threshold(
    spark, skewed, limit
):
    batch_df = make_df(
        spark,
        "note string, id bigint",
        [("old", 5), ("new", 30_000), ("again", 30_000), ("none", None)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert bag(joins.drop_existing_keys(batch_df, skewed, "id")) == bag(
            batch_df.filter("note != 'old'")
        )


def test_repartitions_only_when_input_has_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_split_df, many_splits_df = (
        spark.range(10_000, numPartitions=splits) for splits in (1, 4 * parallelism)
    )
    assert (
        largest_task_share(repartition_if_few_splits(single_split_df, "id"))
        < 2 / parallelism
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_few_splits(many_splits_df, "id")
    )


def test_connected_components_match_brute_force(spark):
    rng = Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [
        *zip(chain, chain[1:]),
        *[(2999, leaf) for leaf in range(2000, 2300)],
        (5000, 5000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert bag(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges), "a", "b")
    ) == bag(expected)


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (3, 4), (None, 5)])
    swapped_df = columns.update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")})
    assert bag(swapped_df) == bag([(2, 1), (3, 4), (None, 5)])


def test_with_defaults_fills_missing_columns_but_preserves_nulls(spark):
    target_df = make_df(spark, "a int, b string, c string", [])
    actual_df = columns.with_defaults(
        make_df(spark, "a int", [(None,)]),
        target_df.schema,
        {"a": lit(1), "b": lit("x")},
    )
    assert bag(actual_df) == [(None, "x", None)]


def test_changed_fields_ignores_map_key_order(spark):
    df = spark.sql(
        """SELECT struct(map('a', 1, 'b', 2) AS same, array(map('a', 1)) AS other) AS old,
                  struct(map('b', 2, 'a', 1) AS same, array(map('a', 2)) AS other) AS new"""
    )
    changed_names = changes.changed_fields(
        col("old"), col("new"), df.schema["old"].dataType
    )
    assert df.select(changed_names).first()[0] == ["other"]


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rng = Random(0)
    rows = [
        (0.5 + step * 1e-9, rng.random() < step / 200)
        for step in rng.choices(range(200), k=600)
    ]
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (True, False)
    )
    expected_auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    scored_df = make_df(spark, "chance double, outcome boolean", [*rows, (0.9, None)])
    for predictions_df, expected in [
        (scored_df, (600, pytest.approx(expected_auc))),
        (scored_df.limit(0), (0, None)),
    ]:
        metrics = evaluate_predictions(
            predictions_df, col("chance"), col("outcome")
        ).first()
        assert (metrics.rows, metrics.roc_auc) == expected


def test_divide_work_scales_tasks_with_row_count_and_isolates_hot_key(skewed):
    num_tasks, should_preaggregate = divide_work(
        skewed, "key", col("id"), rows_per_task=2_000, full_group=2
    )
    assert num_tasks >= 14
    assert (
        skewed.filter(~should_preaggregate).filter("key = 0").isEmpty()
        and skewed.filter(should_preaggregate).count() < 10_020
    )

"""Test exact and approximate vector search against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.block_search import BlockSizes
from tallyworks.llm.exact_search import quantise_vectors, top_inner_products
from tallyworks.llm.learned_index import (
    build_index,
    nearest_neighbours,
    probes_for_recall,
    select_valid_vectors,
)
from tallyworks.llm.partition_router import partition_graph, build_knn_graph
from tallyworks.llm.queries import approximate_neighbours, exact_top_matches
from tallyworks.llm.sql import TOP_MATCHES_SQL
from tests.llm.support import brute_force_top_k, read_table_rows
from tests.support import (
    assert_matches_sql,
    bag,
    data_folder,
    make_df,
    get_executed_plan,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPARSE_VECTOR_SCHEMA = "id long, vector array<struct<term: long, weight: long>>"
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def embeddings(scale: str) -> dict[int, list[float]]:
    return {
        row["vec_id"]: row["embedding"] for row in read_table_rows(scale, "embeddings")
    }


def make_clustered_vectors(count: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((num_clusters, 16))
    points = centres[np.arange(count) % num_clusters] + 0.15 * rng.standard_normal(
        (count, 16)
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def recall(actual, expected) -> float:
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_exact_search_matches_brute_force(spark):
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in embeddings("sf0.01").items()
    }
    matches_df = exact_top_matches(spark, data_folder("sf0.01"))
    assert bag(matches_df) == bag(
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    assert_matches_sql(matches_df.toArrow(), data_folder("sf0.01"), TOP_MATCHES_SQL)
    assert not any(
        operator in get_executed_plan(matches_df)
        for operator in ("Cartesian", "Broadcast")
    )


@pytest.mark.parametrize("largest", [2, 3000, 10**8])
def test_exact_search_handles_sparse_vectors_with_ties_in_small_blocks(spark, largest):
    rng = random.Random(0)
    sparse = {
        n: {t: rng.randint(-largest, largest) for t in rng.sample(range(90), n % 5)}
        for n in range(-50, 200)
    }
    vectors_df = make_df(
        spark,
        SPARSE_VECTOR_SCHEMA,
        [(n, [(term << 40, row[term]) for term in row]) for n, row in sparse.items()],
    )
    dense = {n: [row.get(term, 0) for term in range(90)] for n, row in sparse.items()}
    matches_df = top_inner_products(
        vectors_df.filter("id % 2 = 0"),
        vectors_df,
        7,
        BlockSizes(queries=70, vectors=60),
    )
    assert bag(matches_df) == bag(brute_force_top_k(dense, range(-50, 200, 2), 7))


def test_exact_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (1, [2.0, 0.0]),
        (2, []),
        (3, [0.5, 1.0, 9.0]),
        (4, [3e38, 0.0]),
    ]
    vectors_df = quantise_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, valid_rows + INVALID_EMBEDDINGS).withColumn(
            "id", lit("clash")
        ),
        64,
    )
    matches_df = top_inner_products(
        vectors_df.filter("id = 1"), vectors_df, 20, BlockSizes(queries=1, vectors=1)
    )
    assert bag(matches_df) == [
        (1, 1, 4, (1 << 63) - 1),
        (1, 2, 3, 64 * 32 - 64),
        (1, 3, 2, 0),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_learned_index_reaches_90_percent_recall_with_exact_scores(spark, scale):
    vectors = embeddings(scale)
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = (
        approximate_neighbours(spark, data_folder(scale))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9


def test_graph_partitions_are_balanced_and_preserve_clusters():
    graph = build_knn_graph(make_clustered_vectors(1001, 8), 10)
    partitions = partition_graph(graph, 3, np.random.default_rng(0))
    assert (
        set(np.bincount(partitions)) == {125, 126}
        and (partitions[graph] == partitions[:, None]).mean() > 0.95
    )


def test_clustered_vectors_need_few_probes_despite_duplicates(spark):
    points = make_clustered_vectors(2000, 32).tolist()
    vectors = dict(enumerate(points + points[:1] * 1000))
    valid_df = select_valid_vectors(make_df(spark, EMBEDDINGS_SCHEMA, vectors.items()))
    index = build_index(valid_df, partitions=16, sample_rows=1000)
    queries_df = valid_df.filter("id % 50 = 0")
    probes = probes_for_recall(index, queries_df, 10)
    actual = nearest_neighbours(
        index, queries_df, 10, probes, BlockSizes(queries=8, vectors=200)
    ).collect()
    assert index.sizes.sum() == len(vectors) and len(index.sizes) == 16 and probes <= 3
    assert recall(actual, brute_force_top_k(vectors, range(0, 3000, 50), 10)) >= 0.9
    assert (
        nearest_neighbours(index, valid_df.filter("id = 1"), 2500, probes=1).count()
        == 2500
    )


@pytest.mark.parametrize(
    "vectors",
    [{}, {1: [1.0]}, {1: [1.0, 2.0], 2: [-4.0], 3: [1.0, 2.0], 4: [0.0, 0.0, 8.0]}],
)
def test_learned_index_handles_small_inputs_and_edge_case_vectors(spark, vectors):
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            *vectors.items(),
            *vectors.items(),
            (80, [0.0, -0.0]),
            (81, []),
            *INVALID_EMBEDDINGS,
        ],
    )
    valid_df = select_valid_vectors(embeddings_df.withColumn("vector", lit("clash")))
    index = build_index(valid_df)
    matches_df = nearest_neighbours(
        index, valid_df, 20, probes_for_recall(index, valid_df, 20)
    )
    assert bag(matches_df) == bag(brute_force_top_k(vectors, vectors, 20))

"""Approximate nearest neighbour search by inner product, over learned partitions.

A classifier from ``partition_router`` assigns each vector to one partition and routes each query to its
most probable partitions, whose vectors are reranked exactly. The number of probes needed depends on
the data, so it is tuned by measuring recall against brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, exists, explode, lit

from tallyworks.llm.arrays import (
    from_lists,
    counts_to_offsets,
    concat_ranges,
    runs,
    to_lists,
)
from tallyworks.llm.block_search import (
    BlockSizes,
    select_top_k_matches,
    select_finite_vectors,
    partition_sizes,
    search_in_blocks,
)
from tallyworks.llm.partition_router import Router
from tallyworks.llm.rows import uniform
from tallyworks.llm.texts import apply_arrow_udf
from tallyworks.sources.scratch import materialize

log = logging.getLogger(__name__)

_MIN_SAMPLES_PER_PARTITION = 16
_QUERIES_PER_MATMUL = 256


@dataclass(frozen=True)
class LearnedIndex:
    """``vectors`` holds each valid row's ``id``, ``vector`` and ``partition``; ``sizes`` holds row counts per partition."""

    router: Router
    vectors: DataFrame
    sizes: np.ndarray


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the (``id``, ``vector``) rows that can be indexed or used as queries; other columns are ignored.

    Rows are dropped if the id is null, or if the vector is null, all zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. Vectors may differ
    in dimension; missing components are treated as zero.
    """
    return materialize(
        select_finite_vectors(
            df.filter(exists(vector_col, lambda x: x != 0)), id_col, vector_col
        )
    )


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_rows: int = 16_384
) -> LearnedIndex:
    """Index the output of ``select_valid_vectors``, fitting the router on at most ``sample_rows`` of its rows.

    ``partitions`` defaults to a quarter of the square root of the row count, with a minimum of 64. It is rounded
    to a power of two, and reduced if a partition would get fewer than 16 distinct sample vectors.
    """
    row_count = vectors.count()
    sample = np.unique(
        _to_matrix(
            _sample_vectors(vectors, row_count, sample_rows, "fitting").toArrow()[
                "vector"
            ]
        ),
        axis=0,
    )
    target_bisections = round(
        math.log2(partitions or max(math.sqrt(row_count) / 4, 64))
    )
    router = Router.fit(
        sample,
        min(
            target_bisections,
            int(math.log2(max(len(sample) / _MIN_SAMPLES_PER_PARTITION, 1))),
        ),
    )

    def predict_partition(cells: pa.Array) -> pa.Array:
        return pa.array(router.logits(_to_matrix(cells)).argmax(axis=1), pa.int32())

    partition = apply_arrow_udf(predict_partition, "int", col("vector"))
    indexed_df = materialize(
        vectors.select("id", "vector", partition.alias("partition"))
    )
    sizes = partition_sizes(indexed_df)
    return LearnedIndex(
        router,
        indexed_df,
        np.array(
            [sizes.get(partition_id, 0) for partition_id in range(len(router.biases))]
        ),
    )


def recall_by_probes(
    index: LearnedIndex, queries: DataFrame, k: int, sample_rows: int = 256
) -> np.ndarray:
    """Return an array whose entry ``p - 1`` is the recall@k with ``p`` probes.

    Recall is measured on at most ``sample_rows`` of ``queries``, against a brute-force search of all indexed vectors.
    """
    query_sample = materialize(
        _sample_vectors(queries, queries.count(), sample_rows, "measuring")
    )
    brute_force_inputs = [
        df.withColumn("partition", lit(0)) for df in (query_sample, index.vectors)
    ]
    ground_truth_df = search_in_blocks(
        *brute_force_inputs, partial(_rerank, k), k, "double", BlockSizes()
    )
    true_neighbours = index.vectors.join(
        broadcast(ground_truth_df), col("id") == col("vec_id")
    )
    true_neighbours = true_neighbours.select("query_id", "partition").toArrow()
    if not true_neighbours.num_rows:
        return np.ones(len(index.sizes))
    query_sample = query_sample.toArrow().sort_by("id")
    partition_ranks = np.argsort(
        index.router.ranking(_to_matrix(query_sample["vector"])), axis=1
    )
    query_rows = np.searchsorted(
        query_sample["id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    hit_ranks = partition_ranks[query_rows, true_neighbours["partition"].to_numpy()]
    return (
        np.bincount(hit_ranks, minlength=len(index.sizes)).cumsum()
        / true_neighbours.num_rows
    )


def probes_for_recall(
    index: LearnedIndex, queries: DataFrame, k: int, target_recall: float = 0.94
) -> int:
    """Return the minimum number of probes whose measured recall is at least ``target_recall``."""
    recalls = recall_by_probes(index, queries, k)
    probes = int(np.searchsorted(recalls, min(target_recall, 1))) + 1
    log.info(
        "%d probes of %d partitions have a recall of %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return probes


def nearest_neighbours(
    index: LearnedIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each query searches its ``probes`` most probable partitions, plus more as needed until it has ``k``
    candidates or no partitions remain. The vector with the query's own id is excluded. The score is the
    inner product, summed sequentially in double precision, and ties go to the smaller id.
    """
    probe_partitions = apply_arrow_udf(
        partial(_route, index.router, index.sizes, probes, k),
        "array<int>",
        col("vector"),
    )
    routed_df = materialize(
        queries.select("id", "vector", probe_partitions.alias("partitions"))
    )
    probes_df = routed_df.select(
        "id", "vector", explode("partitions").alias("partition")
    )
    return search_in_blocks(
        probes_df, index.vectors, partial(_rerank, k), k, "double", sizes
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, max_rows: int, salt: str
) -> DataFrame:
    sample_key = uniform("id", lit(salt))
    return (
        vectors.select("id", "vector")
        .filter(sample_key * row_count < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _to_matrix(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components, offsets = from_lists(cells)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components.to_numpy()
    return matrix


def _route(
    router: Router, sizes: np.ndarray, probes: int, k: int, cells: pa.Array
) -> pa.Array:
    ranking = router.ranking(_to_matrix(cells))
    preceding_counts = sizes[ranking].cumsum(axis=1) - sizes[ranking]
    probe_mask = (np.arange(len(sizes)) < probes) | (preceding_counts <= k)
    return to_lists(
        ranking[probe_mask].astype(np.int32), counts_to_offsets(probe_mask.sum(axis=1))
    )


def _rerank(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    query_matrix = _to_matrix(queries["vector"])
    vector_matrix = _to_matrix(vectors["vector"])
    # Select one extra candidate, since a query may match itself.
    candidate_rows = _limit_duplicates(vector_matrix, k + 1)
    shared_dims = min(query_matrix.shape[1], vector_matrix.shape[1])
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["id"].to_numpy()[candidate_rows]
    top_candidates = _iter_top_k_candidates(
        query_matrix[:, :shared_dims],
        vector_matrix[candidate_rows, :shared_dims],
        k + 1,
    )
    return pa.concat_tables(
        select_top_k_matches(query_ids[row], vec_ids[column], score, k)
        for row, column, score in top_candidates
    )


def _limit_duplicates(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct row. Later copies lose every tie-break."""
    row_keys = matrix.view(np.dtype((np.void, matrix[0].nbytes))).ravel()
    order = np.argsort(row_keys, kind="stable")
    offsets = runs(row_keys[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), max_copies))]


def _iter_top_k_candidates(
    query_matrix: np.ndarray, vector_matrix: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, vector indices and scores of all inner products that could be in a query's top ``k``.

    Rounding error in a matrix product varies by entry, so the product is only used to shortlist candidates
    within an error bound. Their scores are then recomputed sequentially, so that equal vectors tie exactly.
    """
    k = min(k, len(vector_matrix))
    components = np.ascontiguousarray(vector_matrix.T)
    error_bound = (
        4
        * len(components)
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(vector_matrix).max(axis=0))
    )
    for start in range(0, len(query_matrix), _QUERIES_PER_MATMUL):
        chunk = slice(start, start + _QUERIES_PER_MATMUL)
        approx_scores = query_matrix[chunk] @ components
        threshold = np.partition(approx_scores, -k, axis=1)[:, -k] - error_bound[chunk]
        rows, columns = np.nonzero(~(approx_scores < threshold[:, None]))
        scores = np.zeros(len(rows))
        for query_component, vector_component in zip(query_matrix[chunk].T, components):
            scores += query_component[rows] * vector_component[columns]
        yield start + rows, columns, scores

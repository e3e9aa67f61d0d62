"""Exact top-k search by term-at-a-time accumulation.

Vectors are sparse, with integer weights. Each task builds an inverted index over its block of vectors.
For each term, it scatter-adds the postings, multiplied by the query weights, into a dense score
matrix. A partial sort selects each query's top k within the block, and the per-block results are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, struct, transform

from tallyworks.llm.arrays import from_lists, offsets_to_row_indices, runs
from tallyworks.llm.block_search import (
    BlockSizes,
    select_top_k_matches,
    select_finite_vectors,
    search_in_blocks,
)
from tallyworks.sources.scratch import materialize

_QUERIES_PER_CHUNK = 64


def quantise_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Quantise dense vectors to sparse (``id``, ``vector``) rows, where term ``i`` has weight ``floor(scale * x[i])``.

    Zero weights are omitted. Rows with a null id or vector, or a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Vectors may differ in dimension.
    """

    def to_entry(component: Column, position: Column) -> Column:
        return struct(
            position.cast("long").alias("term"),
            floor(component * scale).alias("weight"),
        )

    entries = transform("vector", to_entry)
    sparse_vector = F.filter(entries, lambda entry: entry["weight"] != 0)
    return materialize(
        select_finite_vectors(df, id_col, vector_col).select(
            "id", sparse_vector.alias("vector")
        )
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have a unique ``id`` and a ``vector`` of (``term``, ``weight``) structs with distinct terms;
    other columns are ignored. Every vector except the one with the query's id is a candidate, even if it
    shares no term with the query. Ties go to the smaller id, and scores are clipped to the int64 range.
    """
    queries, vectors = (
        df.select("id", "vector", lit(0).alias("partition"))
        for df in (queries, vectors)
    )
    return search_in_blocks(
        queries, vectors, partial(_search_tile, k), k, "long", sizes
    )


@dataclass(frozen=True)
class _Postings:
    """An inverted index from each of the sorted ``terms`` to the ``rows`` that contain it and their ``weights``."""

    terms: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    row_count: int
    longest_row: float

    @classmethod
    def of(cls, block: pa.Table) -> "_Postings":
        entries, row_offsets = from_lists(block["vector"])
        terms = entries.field("term").to_numpy()
        weights = entries.field("weight").to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = offsets_to_row_indices(row_offsets)
        offsets = runs(terms[order])
        max_norm = math.sqrt(
            np.bincount(rows, weights.astype(float) ** 2).max(initial=1)
        )
        return cls(
            terms[order[offsets[:-1]]],
            offsets,
            rows[order],
            weights[order],
            block.num_rows,
            max_norm,
        )

    def of_term(
        self, term_index: int, dtype: np.typing.DTypeLike
    ) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[term_index], self.offsets[term_index + 1])
        return self.rows[span], self.weights[span].astype(dtype)


def _search_tile(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    postings = _Postings.of(vectors)
    vec_ids = vectors["id"].to_numpy()
    matches = []
    for start in range(0, queries.num_rows, _QUERIES_PER_CHUNK):
        chunk = queries.slice(start, _QUERIES_PER_CHUNK)
        scores = _compute_inner_products(_Postings.of(chunk), postings)
        # Select one extra candidate, since a query may match itself.
        query_rows, vector_rows = _top_k_indices(scores, k + 1)
        matches.append(
            select_top_k_matches(
                chunk["id"].to_numpy()[query_rows],
                vec_ids[vector_rows],
                scores[query_rows, vector_rows],
                k,
            )
        )
    return pa.concat_tables(matches)


def _compute_inner_products(queries: _Postings, vectors: _Postings) -> np.ndarray:
    """Return the matrix of all inner products, with one row per query."""
    # Partial sums are bounded by the product of the L2 norms, so a narrow accumulator dtype is often safe.
    bound = 1.01 * queries.longest_row * vectors.longest_row
    dtype = next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound < np.iinfo(dtype).max
        ),
        object,
    )
    scores = np.zeros((vectors.row_count, queries.row_count), dtype)
    _, query_term_indices, vector_term_indices = np.intersect1d(
        queries.terms, vectors.terms, assume_unique=True, return_indices=True
    )
    for query_term, vector_term in zip(
        query_term_indices.tolist(), vector_term_indices.tolist()
    ):
        query_rows, query_weights = queries.of_term(query_term, dtype)
        vector_rows, vector_weights = vectors.of_term(vector_term, dtype)
        if 16 * len(query_rows) < queries.row_count:
            scores[np.ix_(vector_rows, query_rows)] += np.outer(
                vector_weights, query_weights
            )
        else:
            # When many queries contain the term, it is faster to update whole rows.
            dense_query_weights = np.zeros(queries.row_count, dtype)
            dense_query_weights[query_rows] = query_weights
            scores[vector_rows] += np.outer(vector_weights, dense_query_weights)
    if dtype is object:
        scores = scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    return scores.T.astype(np.int64, order="C")


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest scores. Ties go to the lower column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    return np.nonzero(
        above
        | tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )

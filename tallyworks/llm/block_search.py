"""Score queries against vectors tile by tile and merge each tile's top-k matches.

Neither side is broadcast. Both are split into blocks of bounded size and each task processes one
block from each side, so a skewed partition just produces more tiles.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
)

from tallyworks.llm.arrays import concat_ranges, runs
from tallyworks.llm.rows import constant_array


@dataclass(frozen=True)
class BlockSizes:
    """Target row counts per tile. They control task size and never affect results."""

    queries: int = 2048
    vectors: int = 8192


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles) from rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return (
        typed_df.filter(isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def partition_sizes(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("partition").count().collect())


def search_in_blocks(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    search_tile: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
    block_sizes: BlockSizes,
) -> DataFrame:
    """Return each query's top ``k`` matches in its partitions as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``id``, ``partition`` (a small 0-based integer) and ``vector`` columns. ``search_tile``
    receives one block from each, sorted by id, and returns their matches as in ``select_top_k_matches``.
    """
    num_query_blocks = _block_counts(partition_sizes(queries_df), block_sizes.queries)
    num_vector_blocks = _block_counts(partition_sizes(vectors_df), block_sizes.vectors)
    tile_keys = ["partition", "query_block", "vector_block"]

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_block_col: str,
        num_other_blocks: Column,
    ):
        replicated_df = df.filter(num_other_blocks > 0).select(
            *[col(name).alias(name) for name in ("id", "vector", "partition")],
            pmod(F.hash("id"), num_blocks).alias(block_col),
            explode(sequence(lit(0), num_other_blocks - 1)).alias(other_block_col),
        )
        return replicated_df.groupBy(*tile_keys)

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and vector_block.num_rows):
            return pa.table({})
        return search_tile(query_block.sort_by("id"), vector_block.sort_by("id"))

    tiles = group_by_tile(
        queries_df, "query_block", num_query_blocks, "vector_block", num_vector_blocks
    ).cogroup(
        group_by_tile(
            vectors_df,
            "vector_block",
            num_vector_blocks,
            "query_block",
            num_query_blocks,
        )
    )
    matches_df = tiles.applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def select_top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's ``k`` highest-scoring matches, excluding self-matches and breaking ties by smaller id."""
    candidates = np.flatnonzero(query_ids != vec_ids)
    sorted_indices = candidates[
        np.lexsort((~vec_ids[candidates], scores[candidates], query_ids[candidates]))[
            ::-1
        ]
    ]
    offsets = runs(query_ids[sorted_indices])
    top_indices = sorted_indices[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]
    return pa.table(
        {
            "query_id": query_ids[top_indices],
            "vec_id": vec_ids[top_indices],
            "score": scores[top_indices],
        }
    )


def _block_counts(sizes: Mapping[int, int], rows_per_block: int) -> Column:
    counts = [
        -(-sizes.get(partition, 0) // rows_per_block)
        for partition in range(max(sizes, default=0) + 1)
    ]
    return get(constant_array(counts, "int"), col("partition"))

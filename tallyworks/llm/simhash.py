"""Near-duplicate detection using SimHash and pivot distance tables.

If two fingerprints are within Hamming distance ``r``, their distances to any pivot differ by at most ``r``.
A table of distances to many pivots therefore prunes most pairs, and the remaining candidates are
verified by exact Hamming distance.

Pivot filtering alone would still scan every pair, so it runs within buckets, with no loss of recall:
when split into ``p`` bands, two such fingerprints match in at least ``p - r``. Skewed buckets are spread
across tasks as pairs of blocks. Each task emits only a spanning forest of its edges, never all pairs.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    iter_chunk_slices,
    concat_ranges,
    runs,
)
from tallyworks.llm.bloom import BlockedBloom
from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.llm.texts import Words, apply_arrow_udf, sanitise_text
from tallyworks.operators.components import find_connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_PIVOTS = mix64(np.arange(1, 25, dtype=np.uint64))
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_USUAL_BUCKET_ROWS = 128
_MAX_BUCKET_TABLES = 256
_ROWS_PER_CHUNK = 100_000
_PAIRS_PER_STEP = 1 << 18


def simhash(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash of a full text as a long. Each bit is a strict majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words, seed), "long", sanitise_text(text)
    )


def simhash_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts with no words are matched like any other. Rows with a
    null id have no edges and a null component. Duplicate rows are preserved, and rows that share an
    id are treated as connected. ``block_rows`` controls task size and does not affect the result.
    """
    members_df = _assign_components(
        docs, doc_id, text, shingle_words, max_distance, block_rows
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return members_df.select(
        col("id").alias("doc_id"), fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Keep one row with the minimum id from each ``simhash_groups`` component, plus all rows with a null id.

    The schema is unchanged. A Bloom filter lets documents with no duplicates skip the shuffle.
    """
    members_df = _assign_components(
        docs, doc_id, text, shingle_words, max_distance, block_rows
    ).filter(isnotnull("id"))
    id_stats_df = members_df.groupBy("id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")
    )
    is_canonical = col("id") == col("component_id")
    duplicate_ids_df = materialize(
        id_stats_df.filter(~is_canonical | (col("rows") > 1)).select(
            "id", is_canonical.alias("stays")
        )
    )

    packed_df = pack_row(docs, id=col(doc_id).cast("long"), text_hash=xxhash64(text))
    candidates_df, unique_df = BlockedBloom.of(duplicate_ids_df, "id").split(
        packed_df, "id"
    )
    joined_df = lookup_join(candidates_df, duplicate_ids_df, ["id"])
    deduplicated_df = (
        joined_df.filter("stays")
        .groupBy("id")
        .agg(min_by("row", "text_hash").alias("row"))
    )
    return (
        unpack_row(unique_df)
        .union(unpack_row(joined_df.filter(isnull("stays"))))
        .union(unpack_row(deduplicated_df))
    )


def build_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int = 2048
) -> DataFrame:
    """Build edges (``id``, ``other``) with the same connectivity as all distinct fingerprint pairs within ``max_distance``."""
    count = fingerprints_df.count()
    masks = _bucket_masks(count, max_distance)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed_df = fingerprints_df.select(
        "id", "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    skewed_buckets_df = materialize(skewed_buckets_df)
    replicated_rows = block_rows * (
        skewed_buckets_df.agg(F.sum(col("blocks") * col("blocks"))).first()[0] or 0
    )

    num_blocks = coalesce("blocks", lit(1))
    partner_block = explode(sequence(lit(0), num_blocks - 1))
    replicated_df = lookup_join(bucketed_df, skewed_buckets_df, ["bucket"]).withColumn(
        "partner", partner_block
    )
    row_block = pmod(xxhash64("fingerprint"), num_blocks)
    tile = xxhash64(
        "bucket", least(row_block, "partner"), greatest(row_block, "partner")
    )
    num_groups = max(
        4 * get_shuffle_partitions(fingerprints_df.sparkSession),
        (count * len(masks) + replicated_rows) // _ROWS_PER_CHUNK,
    )
    tiled_df = replicated_df.select(
        "id",
        "fingerprint",
        tile.alias("tile"),
        pmod(tile, lit(num_groups)).alias("call"),
    )
    return tiled_df.groupBy("call").applyInArrow(
        lambda rows: _build_spanning_edges(rows, max_distance), "id long, other long"
    )


def _assign_components(
    docs: DataFrame,
    doc_id: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    block_rows: int,
) -> DataFrame:
    fingerprints_df = docs.select(
        col(doc_id).cast("long").alias("id"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("id").alias("id"))
        .filter(isnotnull("id"))
    )
    roots_df = find_connected_components(
        build_near_duplicate_edges(distinct_df, max_distance, block_rows), "id", "other"
    )
    joined_df = distinct_df.join(roots_df, distinct_df.id == roots_df.node, "left")
    members_df = lookup_join(
        fingerprints_df,
        joined_df.select("fingerprint", coalesce("root", "id").alias("root")),
        ["fingerprint"],
    )
    return members_df.select(
        "id", "fingerprint", when(isnotnull("id"), col("root")).alias("component_id")
    )


def _compute_fingerprints(shingle_words: int, seed: int, texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    buffer, byte_offsets = words.spaced()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.offsets[1:], shingle_counts)
    )
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [hash_fn(buffer[start:stop], seed) for start, stop in spans], "<u8"
    )

    # A histogram of byte values per text takes one eighth of the operations of counting individual bits.
    bin_offsets = offsets_to_row_indices(counts_to_offsets(shingle_counts)) * 256
    histograms = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _bucket_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks wide enough to keep typical buckets small. Near-duplicates match under at least one mask."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    num_bands = max_distance + 1
    while count > _USUAL_BUCKET_ROWS * 2 ** (
        _FINGERPRINT_BITS * (num_bands - max_distance) / num_bands
    ):
        if math.comb(num_bands + 1, max_distance) > _MAX_BUCKET_TABLES:
            break
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array(
            [
                sum(subset)
                for subset in combinations(band_masks, num_bands - max_distance)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_spanning_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each tile and emit an edge from each id to the minimum id in its component."""
    fingerprints, tiles = (
        rows["fingerprint"].to_numpy().view(np.uint64),
        rows["tile"].to_numpy(),
    )
    pivot_table = np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in _PIVOTS], np.int8
    )
    order = np.lexsort((pivot_table[0], tiles))
    fingerprints, pivot_table = fingerprints[order], np.ascontiguousarray(
        pivot_table[:, order]
    )
    ids, nodes = np.unique(rows["id"].to_numpy()[order], return_inverse=True)

    # Each tile is sorted by distance to the first pivot, so the candidates that pass its filter are contiguous.
    sort_keys = (
        offsets_to_row_indices(runs(tiles[order])) * 2 * _FINGERPRINT_BITS
        + pivot_table[0]
    )
    row_indices = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - row_indices - 1
    )
    roots = np.arange(len(ids))
    for chunk in iter_chunk_slices(
        counts_to_offsets(candidate_counts), _PAIRS_PER_STEP
    ):
        left = np.repeat(row_indices[chunk], candidate_counts[chunk])
        right = concat_ranges(row_indices[chunk] + 1, candidate_counts[chunk])
        for pivot_distances in pivot_table[1:]:
            candidates = np.flatnonzero(
                np.abs(pivot_distances[left] - pivot_distances[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(roots, nodes[left[is_match]], nodes[right[is_match]])
    is_non_root = roots != np.arange(len(ids))
    return pa.table({"id": ids[is_non_root], "other": ids[roots[is_non_root]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return every node's root, the minimum node in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

"""Similarity self-join for passages not resolved by the first occurrences of their min-hashes.

Uses prefix filtering: with shingles sorted by ascending frequency, two similar passages share a prefix shingle
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Joining on the prefixes misses
no similar pair, and avoids pairing up instances of a template, which agree on most of their min-hashes.

Overlapping passages usually have the same rare shingles. Passages joined on the same occurrence of a
shingle are shuffled as one *bundle*, which stores their tokens once and is unpacked only for comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyworks.llm.arrays import (
    from_binary,
    from_lists,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    to_binary,
    to_lists,
)
from tallyworks.llm.bloom import BlockedBloom
from tallyworks.llm.texts import iter_cell_chunks
from tallyworks.operators.joins import lookup_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize

# A bundle's first passage begins at ``start`` and contains ``token`` at position ``place``. The arrays hold each
# passage's offset from ``start``. ``tokens`` spans the first passage's left margin to the last one's right margin.
_BUNDLE_SCHEMA = (
    "id long, version long, start long, token long, place long, full boolean, suits_full boolean, "
    "sought array<short>, sources array<short>, tokens binary"
)
_BUNDLE_COLUMNS = ["id", "version", "start", "place", "steps", "tokens"]
_MATCH_FLAG_COLUMNS = ["has_first", "has_last", "has_enough"]
_PAIR_SCHEMA = (
    "id long, version long, start long, has_first boolean, has_last boolean, has_enough boolean, "
    "source_id long, source_start long"
)
_PASSAGES_PER_CHUNK = 4096
_PASSAGES_PER_BLOCK = 512
# Does not affect recall: passages unresolved after this many sources are compared with all the remaining ones.
_FIRST_PASS_CANDIDATES = 16
_EPSILON = 1e-9

_Passages = dict[str, np.ndarray]


def max_missing_shingles(width: int, similarity: float) -> int:
    """Return the maximum number of a passage's shingles that can be missing from a similar passage."""
    return max(int(width * (1 - similarity) + _EPSILON), 0)


def find_similar_passages(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Return rows matching the passage at ``start`` in ``id`` to a similar one at ``start + shift`` in ``source_id``.

    Each document ``version`` has ``tokens``, the shingles of its ``passages`` and their margins. Each passage
    has a ``first_word``, a token offset ``at``, and flags for whether it is already removed (``gone``) and whether
    it is the first of its exact duplicates (``original``). Originals serve as sources. A passage not yet removed gets
    a source that also has its first and last shingle, if one exists, since unmatched boundary shingles are not removed.
    """
    bundles = materialize(
        _with_shared_token_counts(docs).mapInArrow(
            partial(_build_bundles, width, similarity), _BUNDLE_SCHEMA
        )
    )
    queries = _explode_join_keys(bundles, "sought", 2 * col("full") + col("other_full"))
    sources = _explode_join_keys(
        bundles, "sources", 2 * col("other_full") + col("full")
    )
    key_filter = BlockedBloom.of(_find_candidate_keys(queries, sources), "key")
    queries, sources = (
        materialize(key_filter.split(side, "key")[0]) for side in (queries, sources)
    )
    query_block_counts = _block_counts(queries)
    source_block_counts = _block_counts(sources)

    # Near-duplicates of a text mostly match one of its first few occurrences, which avoids an all-pairs comparison.
    block_pairs = _join_blocks(
        _group_into_blocks(queries, query_block_counts, "sought"),
        query_block_counts,
        _build_first_pass_blocks(sources),
    )
    first_pass = materialize(
        _find_earliest_matches(block_pairs, width, similarity, leading_only=True)
    )
    unresolved = _group_into_blocks(
        _drop_resolved_passages(
            queries, first_pass.filter(" AND ".join(_MATCH_FLAG_COLUMNS)), width
        ),
        query_block_counts,
        "sought",
    )
    block_pairs = _join_blocks(
        _group_into_blocks(sources, source_block_counts, "sources"),
        source_block_counts,
        unresolved.drop("block"),
    )
    second_pass = _find_earliest_matches(
        block_pairs, width, similarity, leading_only=False
    )
    return first_pass.unionByName(second_pass).selectExpr(
        "id", "start", "source_id", "source_start - start AS shift"
    )


def _with_shared_token_counts(docs: DataFrame) -> DataFrame:
    """Add the tokens ``shared`` with other documents: position, frequency, and whether an earlier document has them."""
    tokens = docs.select("id", "version", posexplode("tokens").alias("at", "token"))
    counts = tokens.groupBy("token").agg(
        count("*").alias("count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    counts = materialize(counts.filter("first_id < last_id").drop("last_id"))
    shared = collect_list(
        struct("at", "count", expr("first_id < id AS earlier"))
    ).alias("shared")
    shared_by_doc = (
        lookup_join(tokens, counts, ["token"], "inner")
        .groupBy("id", "version")
        .agg(shared)
    )
    return docs.join(shared_by_doc, ["id", "version"])


def _explode_join_keys(bundles: DataFrame, role: str, pair_type: Column) -> DataFrame:
    """Return one row per join ``key`` on which a bundle's passages in ``role`` can match a similar passage.

    A passage is ``full`` if all its shingles are distinct. Most are, and matching those needs a shorter prefix.
    """
    rows = bundles.filter(size(role) > 0).withColumns(
        {"steps": col(role), "full": col("full").cast("int")}
    )
    rows = rows.withColumn(
        "other_full", explode(sequence(lit(0), col("suits_full").cast("int")))
    )
    return rows.select((4 * col("token") + pair_type).alias("key"), *_BUNDLE_COLUMNS)


def _find_candidate_keys(queries: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the join keys for which some source has a smaller document id than some query passage."""
    max_query_ids = queries.groupBy("key").agg(F.max("id").alias("last_id"))
    min_source_ids = sources.groupBy("key").agg(F.min("id").alias("first_id"))
    return materialize(
        max_query_ids.join(min_source_ids, "key")
        .filter("first_id < last_id")
        .select("key")
    )


def _build_first_pass_blocks(sources: DataFrame) -> DataFrame:
    """Build one block per ``key`` with the earliest few source passages for each token position."""
    bundle_keys = ["key", "id", "version", "start", "place"]
    passages = sources.select(*bundle_keys, explode("steps").alias("step"))
    position_window = Window.partitionBy("key", col("place") - col("step"))
    rank = row_number().over(
        position_window.orderBy("id", col("start") + col("step"), "version")
    )
    earliest_keys = (
        passages.withColumn("turn", rank)
        .filter(col("turn") <= _FIRST_PASS_CANDIDATES)
        .select(*bundle_keys)
    )
    earliest_sources = sources.join(earliest_keys, bundle_keys, "left_semi")
    return earliest_sources.groupBy("key").agg(
        collect_list(struct(*_BUNDLE_COLUMNS)).alias("sources")
    )


def _drop_resolved_passages(
    queries: DataFrame, resolved: DataFrame, width: int
) -> DataFrame:
    """Drop ``resolved`` passages from the bundles. A passage's offset in its bundle is always less than ``width``."""
    tile = floor(col("start") / width)
    join_keys = ["id", "version", "tile"]
    resolved_by_tile = resolved.withColumn("tile", explode(array(tile - 1, tile)))
    resolved_by_tile = resolved_by_tile.groupBy(*join_keys).agg(
        collect_set("start").alias("settled")
    )
    steps = F.filter(
        "steps",
        lambda step: ~array_contains("settled", col("start") + step).eqNullSafe(True),
    )
    unresolved = (
        queries.withColumn("tile", tile)
        .join(resolved_by_tile, join_keys, "left")
        .withColumn("steps", steps)
    )
    return unresolved.filter(size("steps") > 0).select(*queries.columns)


def _block_counts(bundles: DataFrame) -> DataFrame:
    """Return the number of ``blocks`` for each ``key`` that needs more than one."""
    num_blocks = ceil(F.sum(size("steps")) / _PASSAGES_PER_BLOCK).alias("blocks")
    return materialize(bundles.groupBy("key").agg(num_blocks).filter("blocks > 1"))


def _group_into_blocks(
    bundles: DataFrame, block_counts: DataFrame, name: str
) -> DataFrame:
    """Hash-partition the bundles of each ``key`` into lists of bounded size, numbered by ``block``."""
    block = pmod(xxhash64("id", "version", "start"), coalesce("blocks", lit(1))).alias(
        "block"
    )
    with_counts = lookup_join(bundles, block_counts, ["key"])
    return with_counts.groupBy("key", block).agg(
        collect_list(struct(*_BUNDLE_COLUMNS)).alias(name)
    )


def _join_blocks(
    blocks: DataFrame, block_counts: DataFrame, other_blocks: DataFrame
) -> DataFrame:
    """Join ``blocks`` to ``other_blocks`` on a salted key, replicating the latter only for the salts a key uses."""
    num_partitions = lit(get_shuffle_partitions(blocks.sparkSession))
    salts = sequence(lit(0), least(coalesce("blocks", lit(1)), num_partitions) - 1)
    replicated = lookup_join(other_blocks, block_counts, ["key"]).withColumn(
        "lane", explode(salts)
    )
    return (
        blocks.withColumn("lane", col("block") % num_partitions)
        .join(replicated, ["key", "lane"])
        .select("sought", "sources")
    )


def _find_earliest_matches(
    block_pairs: DataFrame, width: int, similarity: float, leading_only: bool
) -> DataFrame:
    """Return each passage's earliest similar source for every combination of match flags.

    The flags say whether the source has its first shingle, its last shingle, and enough shingles counting repeats.
    """
    pairs = block_pairs.mapInArrow(
        partial(_compare_blocks, width, similarity, leading_only), _PAIR_SCHEMA
    )
    grouped = pairs.groupBy("id", "version", "start", *_MATCH_FLAG_COLUMNS)
    return (
        grouped.agg(F.min(struct("source_id", "source_start")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )


def _compare_blocks(
    width: int, similarity: float, leading_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate matches for ``_find_earliest_matches``, using one matrix product per block pair."""
    max_missing = max_missing_shingles(width, similarity)
    for batch in batches:
        for queries, sources in zip(
            *[
                _unpack_bundles(batch[name], width, max_missing)
                for name in ("sought", "sources")
            ]
        ):
            eligible = sources["id"] < queries["id"][:, None]
            if leading_only:
                eligible &= (sources["place"] == queries["place"][:, None]) & (
                    _count_prior_occurrences(sources["place"]) < _FIRST_PASS_CANDIDATES
                )
            if not eligible.any():
                continue
            vocab = np.union1d(queries["tokens"], sources["tokens"])
            left = _build_membership_matrix(queries["tokens"], vocab)
            right = _build_membership_matrix(sources["tokens"], vocab)
            min_overlap = (
                np.add.outer(left.sum(1), right.sum(1))
                * (similarity / (1 + similarity))
                - _EPSILON
            )
            in_both = left.any(0) & right.any(0)
            overlap = (
                left[:, in_both].astype(np.float32)
                @ right[:, in_both].astype(np.float32).T
            )
            query_idx, source_idx = np.nonzero((overlap >= min_overlap) & eligible)
            if len(query_idx):
                in_padded_source = right | _build_membership_matrix(
                    sources["margins"], vocab
                )
                codes, has_enough = (
                    np.searchsorted(vocab, queries["tokens"]),
                    overlap[query_idx, source_idx] >= width - max_missing,
                )
                recheck = np.flatnonzero(~has_enough)
                has_enough[recheck] = (
                    sum(
                        in_padded_source[source_idx[recheck], code[query_idx[recheck]]]
                        for code in codes.T
                    )
                    >= width - max_missing
                )
                has_first, has_last = (
                    in_padded_source[source_idx, codes[query_idx, 0]],
                    in_padded_source[source_idx, codes[query_idx, -1]],
                )
                earliest = np.unique(
                    8 * query_idx + 4 * has_first + 2 * has_last + has_enough,
                    return_index=True,
                )[1]
                yield pa.record_batch(
                    {
                        name: queries[name][query_idx[earliest]]
                        for name in ("id", "version", "start")
                    }
                    | {
                        name: flag[earliest]
                        for name, flag in zip(
                            _MATCH_FLAG_COLUMNS, (has_first, has_last, has_enough)
                        )
                    }
                    | {
                        f"source_{name}": sources[name][source_idx[earliest]]
                        for name in ("id", "start")
                    }
                )


def _unpack_bundles(blocks: pa.Array, width: int, margin: int) -> Iterator[_Passages]:
    """Yield each block's passages sorted by id and start, with one row of ``tokens`` and ``margins`` per passage."""
    bundles, offsets = from_lists(blocks)
    tokens, token_offsets = from_binary(pc.struct_field(bundles, "tokens"), np.int32)
    steps, step_offsets = from_lists(pc.struct_field(bundles, "steps"))
    steps = steps.to_numpy()
    bundle_idx = offsets_to_row_indices(step_offsets)
    fields = {
        name: pc.struct_field(bundles, name).to_numpy()[bundle_idx]
        for name in ("id", "version", "start", "place")
    }
    fields["start"] += steps
    fields["place"] -= steps
    passage_positions = np.arange(width)
    margin_positions = np.r_[-margin:0, width : width + margin]
    for low, high in pairwise(step_offsets[offsets]):
        rows = low + np.lexsort(
            [fields[name][low:high] for name in ("version", "start", "id")]
        )
        starts = (token_offsets[bundle_idx[rows]] + margin + steps[rows])[:, None]
        passages = {name: values[rows] for name, values in fields.items()}
        yield passages | {
            "tokens": tokens[starts + passage_positions],
            "margins": tokens[starts + margin_positions],
        }


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def _build_membership_matrix(tokens: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which tokens of the sorted ``vocab`` occur in each row."""
    codes = np.searchsorted(vocab, tokens)
    matrix = np.zeros((len(tokens), len(vocab)), bool)
    in_vocab = vocab.take(codes, mode="clip") == tokens
    matrix[np.nonzero(in_vocab)[0], codes[in_vocab]] = True
    return matrix


def _build_bundles(
    width: int, similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of the passages that share a prefix shingle with another document."""
    margin = max_missing_shingles(width, similarity)
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_cell_chunks(batch["tokens"])
    ):
        tokens, offsets = from_lists(docs["tokens"])
        tokens = tokens.to_numpy()
        ids = docs["id"].to_numpy()
        versions = docs["version"].to_numpy()
        doc_idx, shared = _flatten_struct_lists(docs["shared"])
        counts = np.zeros(len(tokens), np.int64)
        seen_earlier = np.zeros(len(tokens), bool)
        counts[offsets[doc_idx] + shared["at"]] = np.minimum(
            shared["count"], np.iinfo(np.int32).max
        )
        seen_earlier[offsets[doc_idx] + shared["at"]] = shared["earlier"]
        sort_keys = counts << 32 | tokens.view(np.uint32)

        doc_idx, passages = _flatten_struct_lists(docs["passages"])
        starts = offsets[doc_idx] + passages["at"]
        is_query = (
            ~passages["gone"] & seen_earlier[starts] & seen_earlier[starts + width - 1]
        )
        eligible = np.flatnonzero(is_query | passages["original"])
        for rows in np.split(
            eligible, range(_PASSAGES_PER_CHUNK, len(eligible), _PASSAGES_PER_CHUNK)
        ):
            row_idx, positions, is_full, can_match_full = _select_prefix_tokens(
                sort_keys[starts[rows, None] + np.arange(width)], similarity
            )
            bundle_keys = (
                4 * (starts[rows[row_idx]] + positions) + 2 * is_full + can_match_full
            )
            order = np.argsort(bundle_keys, kind="stable")
            members = rows[row_idx[order]]
            bounds = runs(bundle_keys[order])
            prefix_idx = order[bounds[:-1]]
            first = members[bounds[:-1]]
            last = members[bounds[1:] - 1]
            steps = (
                starts[members] - starts[first][offsets_to_row_indices(bounds)]
            ).astype(np.int16)
            lengths = starts[last] - starts[first] + width + 2 * margin
            token_doc_idx = np.repeat(doc_idx[first], lengths)
            token_idx = concat_ranges(starts[first] - margin, lengths).clip(
                offsets[token_doc_idx], offsets[token_doc_idx + 1] - 1
            )
            columns = {
                "id": ids[doc_idx[first]],
                "version": versions[doc_idx[first]],
                "start": passages["first_word"][first],
                "token": sort_keys[starts[first] + positions[prefix_idx]] & 0xFFFFFFFF,
                "place": positions[prefix_idx],
                "full": is_full[prefix_idx],
                "suits_full": can_match_full[prefix_idx],
            }
            for role, mask in (
                ("sought", is_query[members]),
                ("sources", passages["original"][members]),
            ):
                columns[role] = to_lists(steps[mask], counts_to_offsets(mask)[bounds])
            yield pa.record_batch(
                columns
                | {"tokens": to_binary(tokens[token_idx], counts_to_offsets(lengths))}
            )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten ``lists`` of structs into parent row indices and one NumPy array per field."""
    entries, offsets = from_lists(lists)
    fields = zip(entries.type, entries.flatten())
    return offsets_to_row_indices(offsets), {
        field.name: values.to_numpy(zero_copy_only=False) for field, values in fields
    }


def _select_prefix_tokens(
    sort_keys: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and position of each token that could be the rarest one shared with a similar passage.

    Also returns whether the row is full (all shingles distinct) and whether the matching passage can be full.
    A sort key packs the token in its low 32 bits and its count (0 if no other document has it) in the high bits.
    """
    order = np.argsort(sort_keys, axis=1, kind="stable")
    ordered = np.take_along_axis(sort_keys, order, axis=1)
    distinct = np.diff(ordered, axis=1, prepend=-1) != 0
    set_size = distinct.sum(axis=1, keepdims=True)
    max_overlap = set_size - distinct.cumsum(axis=1) + 1 + _EPSILON
    in_prefix = distinct & (ordered >> 32 > 0) & (max_overlap >= similarity * set_size)
    can_match_full = max_overlap >= (set_size + sort_keys.shape[1]) * similarity / (
        1 + similarity
    )
    row_idx = np.nonzero(in_prefix)[0]
    return (
        row_idx,
        order[in_prefix],
        set_size[row_idx, 0] == sort_keys.shape[1],
        can_match_full[in_prefix],
    )

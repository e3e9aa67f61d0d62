"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. ``window_links`` groups all passages by their min-hash under each of several hash functions.
2. An interval join across the hash functions finds the passages for which enough of those min-hashes
   occur earlier. Every document containing the first occurrence of one of them is a candidate source.
3. Source shingles are fetched by tile, and each passage is verified with exact Jaccard similarity.
4. The first occurrence of a min-hash may share only a common phrase with the passage, so passages
   from step 2 with no exact match in any source are matched with each other on a full-passage hash.
5. ``passage_join`` compares the remaining passages with all the others, and step 3 verifies its matches.

No exact duplicate is missed: its first occurrence either is the first to contain one of its min-hashes
and contains it only once, or is included in step 4. Likewise, if enough min-hashes agree, the source of
a near duplicate either is the first to contain one of them or is included in step 5.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    from_lists,
    interleave,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    to_binary,
    to_lists,
    to_struct,
)
from tallyworks.llm.bloom import BlockedBloom
from tallyworks.llm.compact_windows import (
    find_covered_intervals,
    overlaps_any,
    sliding_jaccard,
)
from tallyworks.llm.passage_join import max_missing_shingles, find_similar_passages
from tallyworks.llm.rows import pack_row_without_text, unpack_row
from tallyworks.llm.texts import Words, iter_cell_chunks, apply_arrow_udf, sanitise_text
from tallyworks.llm.window_links import MAX_HASH_FUNCTIONS, link_to_first_windows
from tallyworks.operators.joins import lookup_join, salted_join
from tallyworks.session import eager_shuffle_cleanup
from tallyworks.sources.scratch import materialize, materialize_result

_STARTS_PER_TILE = 256
_TOKEN_DTYPE = np.dtype("<u4")
# Positions from multiple documents share one coordinate space, with the document index packed in the high bits.
_LANE_BITS = 32
_LANE_MASK = (1 << _LANE_BITS) - 1
_PASSAGES_SCHEMA = "array<struct<first_word: long, words: long, source_id: long>>"
# A span flagged ``apart`` is not merged with others, because too much of the merged span would not match its source.
_SPANS_SCHEMA = (
    "array<struct<first_word: long, words: long, source_id: long, apart: boolean>>"
)


@dataclass(frozen=True)
class PassageRule:
    """Passages of ``words`` words match if the Jaccard similarity of their shingle sets is at least ``similarity``.

    Passages are compared if ``agreeing`` of their ``hashes`` min-hashes occur earlier. With the defaults, a
    passage right at the threshold is detected with 99% probability, and a longer one gets many such chances.
    If shingles repeat within a span, the source must also contain that fraction of them counting repeats.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self):
        lengths_valid = 1 <= self.shingle_words <= self.words < 1 << 15
        if not (
            lengths_valid and 1 <= self.agreeing <= self.hashes <= MAX_HASH_FUNCTIONS
        ):
            raise ValueError(f"not a usable rule: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from each ``text`` the passages that match one in a document with a smaller id.

    Adds ``removed_words`` and the matched ``passages``, each with its zero-based ``first_word``, its length in
    ``words`` and a ``source_id``. Passages from different sources may overlap, but one fully covered by others is
    omitted. Words are split on ASCII whitespace, and A-Z are compared as lowercase. A passage is removed with its
    trailing whitespace; all other text is unchanged. Duplicates within a single document are kept.

    Null or too-short texts and rows without an id are left unchanged and never used as sources. Rows
    with the same id are not compared with each other. Other columns pass through unless their name collides
    with an added column. A Bloom filter lets documents without duplicates skip the shuffles.
    """
    rows = pack_row_without_text(docs, text, id=col(doc_id).cast("long"))
    clean_text = sanitise_text("text")
    texts = rows.select("id", clean_text.alias("text")).filter(isnotnull("id"))
    with eager_shuffle_cleanup(docs.sparkSession):
        duplicates = materialize_result(
            docs.sparkSession, lambda: _find_repeated_passages(texts, rule)
        )
    candidate_rows, unchanged_rows = BlockedBloom.of(duplicates, "id").split(rows, "id")
    matched = salted_join(
        candidate_rows.withColumn("version", xxhash64(clean_text)),
        duplicates,
        ["id", "version"],
    )
    deduplicated = matched.withColumn(
        "cut",
        apply_arrow_udf(
            _remove_spans, "text string, words long", clean_text, col("passages")
        ),
    )
    combined = deduplicated.unionByName(unchanged_rows, allowMissingColumns=True)
    new_text = when(col("cut.words") > 0, col("cut.text")).otherwise(col("text"))
    return unpack_row(
        combined.withColumn("row", col("row").withField(text, new_text)),
        removed_words=coalesce("cut.words", lit(0)),
        passages=coalesce("passages", array().cast(_PASSAGES_SCHEMA)),
    )


def _find_repeated_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the ``passages`` to remove from each document ``version`` (the hash of its text)."""
    candidates = materialize_result(
        texts.sparkSession, lambda: _find_initial_candidates(texts, rule)
    )
    verified = _verify_candidates(texts, candidates, rule)

    unmatched = verified.select("id", "version", inline("unexplained"))
    first_seen = unmatched.groupBy("digest").agg(
        F.min("id").alias("source_id"), F.max("id").alias("last_id")
    )
    first_seen = materialize(first_seen.filter("source_id < last_id").drop("last_id"))
    prefiltered = BlockedBloom.of(first_seen, "digest").split(unmatched, "digest")[0]
    exact_matches = lookup_join(prefiltered, first_seen, ["digest"], "inner").filter(
        "source_id < id"
    )
    exact_matches = materialize(
        exact_matches.select(
            "id", "version", "first_word", lit(rule.words).alias("words"), "source_id"
        )
    )
    duplicates = materialize(
        _combine_passages(verified, exact_matches.withColumn("apart", lit(False)), rule)
    )

    extra_candidates = materialize_result(
        texts.sparkSession,
        lambda: _find_additional_candidates(verified, exact_matches, duplicates, rule),
    )
    if not extra_candidates.isEmpty():
        duplicates = _combine_passages(
            _verify_candidates(texts, extra_candidates, rule),
            duplicates.select("id", "version", inline("passages")),
            rule,
        )
    return duplicates.withColumn(
        "passages", transform("passages", lambda span: span.dropFields("apart"))
    )


def _find_initial_candidates(texts: DataFrame, rule: PassageRule) -> DataFrame:
    links = link_to_first_windows(texts, rule.shingle_words, rule.width, rule.hashes)
    links = _collect_per_document(links, "links").filter(size("links") >= rule.agreeing)
    return links.mapInArrow(
        partial(_join_intervals, rule),
        "id long, start long, end long, source_id long, shift long",
    )


def _find_additional_candidates(
    verified: DataFrame,
    exact_matches: DataFrame,
    duplicates: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return spans around unmatched passages that resemble an earlier one and are not fully in ``duplicates``."""
    docs = (
        verified.filter(size("unexplained") > 0)
        .drop("alike")
        .dropDuplicates(["id", "version"])
    )
    copies = _collect_per_document(
        exact_matches.select("id", "version", "first_word"), "copies", "version"
    )
    docs = docs.join(duplicates, ["id", "version"], "left").join(
        copies, ["id", "version"], "left"
    )
    return_type = (
        "array<struct<first_word: long, at: long, gone: boolean, original: boolean>>"
    )
    flagged = apply_arrow_udf(
        partial(_flag_unmatched_passages, rule),
        return_type,
        col("unexplained"),
        col("passages"),
        col("copies"),
    )
    docs = materialize(
        docs.select("id", "version", "tokens", flagged.alias("passages"))
    )
    # Expand neighbouring passages to the same span; verification then finds the boundaries of the matching run.
    block_start = col("start") - col("start") % rule.width
    start = greatest(block_start - rule.width, -col("shift"), lit(0))
    end = block_start + 2 * rule.width
    similar = find_similar_passages(docs, rule.width, rule.similarity)
    return similar.select(
        "id", start.alias("start"), end.alias("end"), "source_id", "shift"
    ).distinct()


def _combine_passages(
    verified: DataFrame, resolved: DataFrame, rule: PassageRule
) -> DataFrame:
    spans = verified.select("id", "version", inline("alike")).unionByName(resolved)
    spans_by_doc = _collect_per_document(spans, "parts", "version")
    passages = apply_arrow_udf(partial(_merge_spans, rule), _SPANS_SCHEMA, col("parts"))
    return spans_by_doc.select("id", "version", passages.alias("passages")).filter(
        size("passages") > 0
    )


def _collect_per_document(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Collect each document's distinct rows into an array. There are at most a few rows per word."""
    value_struct = struct(
        *[column for column in df.columns if column not in ("id", *keys)]
    )
    return df.groupBy("id", *keys).agg(collect_set(value_struct).alias(output_col))


def _join_texts(requests: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Join ``requests`` to their document texts, prefiltered with a Bloom filter of ``ids`` to reduce the shuffle."""
    return BlockedBloom.of(ids, "id").split(texts, "id")[0].join(requests, "id")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each candidate document's similar spans (``alike``) and passages with no exact match (``unexplained``).

    ``tokens`` holds the shingles of those passages and their margins; ``at`` is each passage's offset into it.
    """
    tiles = expr(
        f"sequence((start + shift) div {_STARTS_PER_TILE}, (end - 1 + shift) div {_STARTS_PER_TILE})"
    )
    tiled = candidates.filter(isnotnull("source_id")).withColumn("tile", explode(tiles))
    tile_requests = tiled.groupBy(col("source_id").alias("id")).agg(
        collect_set("tile").alias("tiles")
    )
    source_tiles = _join_texts(
        tile_requests, texts, tiled.select(col("source_id").alias("id"))
    )
    source_tiles = source_tiles.mapInArrow(
        partial(_extract_tile_shingles, rule),
        "source_id long, tile long, tokens binary",
    ).distinct()

    tile_start = col("tile") * _STARTS_PER_TILE - col("shift")
    start = greatest("start", tile_start)
    end = least("end", tile_start + _STARTS_PER_TILE)
    byte_pos = (start - tile_start) * _TOKEN_DTYPE.itemsize + 1
    num_bytes = (end - start + rule.width - 1) * _TOKEN_DTYPE.itemsize
    tokens = substring("tokens", byte_pos.cast("int"), num_bytes.cast("int"))
    with_source = salted_join(tiled, source_tiles, ["source_id", "tile"], "inner")
    with_source = with_source.select(
        "id",
        start.alias("start"),
        end.alias("end"),
        "source_id",
        tokens.alias("tokens"),
    )
    without_source = candidates.filter(isnull("source_id")).drop("shift")
    candidates_by_doc = _collect_per_document(
        with_source.unionByName(without_source, allowMissingColumns=True), "candidates"
    )

    unmatched_schema = "array<struct<first_word: long, digest: long, at: long>>"
    return_type = (
        f"alike {_SPANS_SCHEMA}, unexplained {unmatched_schema}, tokens array<int>"
    )
    result_col = apply_arrow_udf(
        partial(_verify_batch, rule), return_type, col("text"), col("candidates")
    )
    version = xxhash64("text").alias("version")
    verified = _join_texts(candidates_by_doc, texts, candidates).select(
        "id", version, result_col.alias("found")
    )
    return materialize(verified.select("id", "version", "found.*"))


def _extract_int_fields(entries: pa.Array, *names: str) -> list[np.ndarray]:
    return [
        pc.struct_field(entries, name).to_numpy().astype(np.int64) for name in names
    ]


def _merge_intervals_by_group(
    group_keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent intervals in each group. Return the group key columns, starts and ends."""
    order = np.lexsort(group_keys[::-1])
    offsets = runs(*[column[order] for column in group_keys])
    group_bases = offsets_to_row_indices(offsets) << _LANE_BITS
    starts, ends = find_covered_intervals(
        group_bases + starts[order], group_bases + ends[order]
    )
    group_rows = order[offsets[starts >> _LANE_BITS]]
    return [
        *[column[group_rows] for column in group_keys],
        starts & _LANE_MASK,
        ends & _LANE_MASK,
    ]


def _group_by_text(count: int, text: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return to_lists(to_struct(**fields), np.searchsorted(text, np.arange(count + 1)))


def _join_intervals(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the interval join. Rows with a null source are the spans in which enough min-hashes occur earlier."""
    columns = ["id", "start", "end", "source_id", "shift"]
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_cell_chunks(batch["links"])
    ):
        links, offsets = from_lists(docs["links"])
        ids = docs["id"].to_numpy()
        doc_idx = offsets_to_row_indices(offsets)
        start, end, source, shift = _extract_int_fields(
            links, "start", "end", "source_id", "shift"
        )
        packed_intervals = (doc_idx << _LANE_BITS) + start, (
            doc_idx << _LANE_BITS
        ) + end

        span_starts, span_ends = find_covered_intervals(
            *packed_intervals, depth=rule.agreeing
        )
        nulls = pa.nulls(len(span_starts), pa.int64())
        yield pa.record_batch(
            [
                ids[span_starts >> _LANE_BITS],
                span_starts & _LANE_MASK,
                span_ends & _LANE_MASK,
                nulls,
                nulls,
            ],
            columns,
        )

        start = np.maximum(start, -shift)
        valid = (
            overlaps_any(*packed_intervals, (span_starts, span_ends))
            & (source != ids[doc_idx])
            & (start < end)
        )
        doc_idx, source, shift, start, end = _merge_intervals_by_group(
            [doc_idx[valid], source[valid], shift[valid]], start[valid], end[valid]
        )
        yield pa.record_batch([ids[doc_idx], start, end, source, shift], columns)


def _extract_tile_shingles(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles of the passages that start in each requested tile of a source document."""
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_cell_chunks(batch["text"])
    ):
        shingles, offsets = Words.between_spaces(docs["text"]).shingles(
            rule.shingle_words
        )
        tiles, tile_offsets = from_lists(docs["tiles"])
        doc_idx = offsets_to_row_indices(tile_offsets)
        starts = offsets[doc_idx] + tiles.to_numpy() * _STARTS_PER_TILE
        counts = (offsets[doc_idx + 1] - starts).clip(
            0, _STARTS_PER_TILE + rule.width - 1
        )
        tokens = to_binary(
            shingles[concat_ranges(starts, counts)].astype(_TOKEN_DTYPE),
            counts_to_offsets(counts),
        )
        yield pa.record_batch(
            {"source_id": docs["id"].take(doc_idx), "tile": tiles, "tokens": tokens}
        )


def _verify_batch(rule: PassageRule, texts: pa.Array, candidates: pa.Array) -> pa.Array:
    shingles, offsets = Words.between_spaces(texts).shingles(rule.shingle_words)
    entries, entry_offsets = from_lists(candidates)
    doc_idx, (start, end) = offsets_to_row_indices(entry_offsets), _extract_int_fields(
        entries, "start", "end"
    )
    first_shingle = offsets[doc_idx] + start
    available = np.maximum(np.diff(offsets)[doc_idx] - start, 0)

    # Concatenate the spans to compare into two aligned arrays of query and source tokens.
    tokens, token_offsets = from_binary(
        pc.struct_field(entries, "tokens"), _TOKEN_DTYPE
    )
    lengths = np.minimum(np.diff(token_offsets), available)
    positions = concat_ranges(first_shingle, lengths)
    entry_idx = offsets_to_row_indices(counts_to_offsets(lengths))
    query_tokens = shingles[positions].astype(_TOKEN_DTYPE)
    source_tokens = tokens[concat_ranges(token_offsets[:-1], lengths)]
    passages = concat_ranges(
        counts_to_offsets(lengths)[:-1], np.maximum(lengths - rule.width + 1, 0)
    )

    has_no_source = (
        pc.struct_field(entries, "source_id").is_null().to_numpy(zero_copy_only=False)
    )
    unmatched = np.zeros(len(shingles), bool)
    unmatched[
        concat_ranges(
            first_shingle,
            (available - rule.width + 1).clip(0, end - start) * has_no_source,
        )
    ] = True
    cum_mismatches = counts_to_offsets(query_tokens != source_tokens)
    unmatched[
        positions[
            passages[cum_mismatches[passages + rule.width] == cum_mismatches[passages]]
        ]
    ] = False
    unmatched = np.flatnonzero(unmatched)
    unmatched_doc_idx = np.searchsorted(offsets, unmatched, "right") - 1
    margin = max_missing_shingles(rule.width, rule.similarity)
    low, high = find_covered_intervals(
        np.maximum(unmatched - margin, offsets[unmatched_doc_idx]),
        np.minimum(unmatched + rule.width + margin, offsets[unmatched_doc_idx + 1]),
    )
    output_idx = concat_ranges(low, high - low)
    output_offsets = np.searchsorted(output_idx, offsets)

    first, last, is_standalone = _find_similar_spans(
        query_tokens, source_tokens, entry_idx, passages, rule
    )
    return to_struct(
        alike=_group_by_text(
            len(texts),
            doc_idx[entry_idx[first]],
            first_word=positions[first] - offsets[doc_idx[entry_idx[first]]],
            words=last - first + rule.shingle_words,
            source_id=pc.struct_field(entries, "source_id").take(entry_idx[first]),
            apart=is_standalone,
        ),
        unexplained=_group_by_text(
            len(texts),
            unmatched_doc_idx,
            first_word=unmatched - offsets[unmatched_doc_idx],
            digest=_hash_passages(shingles, unmatched, rule),
            at=np.searchsorted(output_idx, unmatched)
            - output_offsets[unmatched_doc_idx],
        ),
        tokens=to_lists(
            shingles[output_idx].astype(_TOKEN_DTYPE).view(np.int32), output_offsets
        ),
    )


def _find_similar_spans(
    query_tokens: np.ndarray,
    source_tokens: np.ndarray,
    entry_idx: np.ndarray,
    passages: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and last position of each run of similar passages, trimming unmatched boundary shingles.

    The source must contain enough of a run's shingles, counting repeats. Otherwise each passage in the run is
    evaluated on its own. The third array flags these standalone passages.
    """
    similar = passages[
        sliding_jaccard(query_tokens, source_tokens, rule.width)[passages]
        >= rule.similarity
    ]
    entry_bases = entry_idx << _LANE_BITS
    starts, ends = find_covered_intervals(
        entry_bases[similar] + similar, entry_bases[similar] + similar + rule.width
    )
    shared = query_tokens == source_tokens
    shared[~shared] = np.isin(
        (entry_bases + query_tokens)[~shared], (entry_bases + source_tokens)[~shared]
    )
    shared = np.flatnonzero(shared)
    first, last, accepted = _find_high_overlap_spans(
        shared, starts & _LANE_MASK, ends & _LANE_MASK, rule.similarity
    )
    standalone = similar[
        ~accepted[np.searchsorted(starts, entry_bases[similar] + similar, "right") - 1]
    ]
    standalone_first, standalone_last, _ = _find_high_overlap_spans(
        shared, standalone, standalone + rule.width, rule.similarity
    )
    order = np.argsort(np.append(first, standalone_first), kind="stable")
    return (
        np.append(first, standalone_first)[order],
        np.append(last, standalone_last)[order],
        order >= len(first),
    )


def _find_high_overlap_spans(
    shared: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim intervals to their ``shared`` positions; return inclusive bounds and a mask of those meeting ``min_ratio``."""
    low = np.searchsorted(shared, starts)
    high = np.searchsorted(shared, ends)
    accepted = low < high
    accepted[low < high] = (high - low)[accepted] >= min_ratio * (
        shared[high[accepted] - 1] - shared[low[accepted]] + 1
    )
    return shared[low[accepted]], shared[high[accepted] - 1], accepted


def _hash_passages(
    shingles: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Hash each passage by combining shingles that together cover all its words."""
    digests = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, rule.width - 1, rule.shingle_words), rule.width - 1]:
        digests = mix64(digests * GOLDEN_GAMMA + shingles[starts + offset])
    return digests.view(np.int64)


def _flag_unmatched_passages(
    rule: PassageRule, unexplained: pa.Array, passages: pa.Array, copies: pa.Array
) -> pa.Array:
    """Flag each unmatched passage as ``gone`` if its document's ``passages`` to remove cover all its words.

    It is flagged ``original`` unless it is in ``copies`` (of other documents) or occurs earlier in the same document.
    """
    (entries, offsets), (removed_spans, removed_offsets) = from_lists(
        unexplained
    ), from_lists(passages)
    removed_starts, lengths = _extract_int_fields(removed_spans, "first_word", "words")
    removed_starts += offsets_to_row_indices(removed_offsets) << _LANE_BITS
    removed_starts, removed_ends = find_covered_intervals(
        removed_starts, removed_starts + lengths
    )
    first_word, digest, token_offset = _extract_int_fields(
        entries, "first_word", "digest", "at"
    )
    starts = (offsets_to_row_indices(offsets) << _LANE_BITS) + first_word
    is_removed = overlaps_any(
        starts, starts + 1, (removed_starts, removed_ends - rule.words + 1)
    )
    order = np.lexsort((digest, offsets_to_row_indices(offsets)))
    is_original = np.zeros(len(starts), bool)
    is_original[order[runs(offsets_to_row_indices(offsets), digest[order])[:-1]]] = True
    copies, copy_offsets = from_lists(copies)
    is_original &= ~np.isin(
        starts,
        (offsets_to_row_indices(copy_offsets) << _LANE_BITS)
        + _extract_int_fields(copies, "first_word")[0],
    )
    return to_lists(
        to_struct(
            first_word=first_word,
            at=token_offset,
            gone=is_removed,
            original=is_original,
        ),
        offsets,
    )


def _merge_spans(rule: PassageRule, parts: pa.Array) -> pa.Array:
    """Merge each document's spans by source, keeping those of at least ``rule.words`` words.

    A span flagged ``apart`` is left unmerged, and is kept only if it covers a word that the others do not.
    """
    entries, offsets = from_lists(parts)
    first, lengths, source = _extract_int_fields(
        entries, "first_word", "words", "source_id"
    )
    doc_idx = offsets_to_row_indices(offsets)
    is_standalone = pc.struct_field(entries, "apart").to_numpy(zero_copy_only=False)
    starts, end, accepted = (
        (doc_idx << _LANE_BITS) + first,
        first + lengths,
        ~is_standalone & (lengths >= rule.words),
    )
    covered_starts, covered_ends = find_covered_intervals(
        starts[accepted], (starts + lengths)[accepted]
    )
    uncovered = is_standalone & (
        np.append(0, covered_ends)[np.searchsorted(covered_starts, starts, "right")]
        < starts + lengths
    )
    verified_spans = set(zip(starts[accepted], lengths[accepted], source[accepted]))
    merged = _merge_intervals_by_group(
        [doc_idx[~is_standalone], source[~is_standalone]],
        first[~is_standalone],
        end[~is_standalone],
    )
    doc_idx, source, first, end = np.hstack(
        [
            merged,
            [doc_idx[uncovered], source[uncovered], first[uncovered], end[uncovered]],
        ]
    )
    order = np.lexsort((end, source, first, doc_idx))
    selected = order[(end - first)[order] >= rule.words]
    starts, lengths = (doc_idx[selected] << _LANE_BITS) + first[selected], (
        end - first
    )[selected]
    is_verified = np.array(
        [span in verified_spans for span in zip(starts, lengths, source[selected])],
        bool,
    )
    selected = selected[
        _prune_redundant_intervals(starts, starts + lengths, is_verified)
    ]
    fields = {
        "first_word": first[selected],
        "words": (end - first)[selected],
        "source_id": source[selected],
    }
    return _group_by_text(
        len(parts), doc_idx[selected], **fields, apart=selected >= len(merged[0])
    )


def _prune_redundant_intervals(
    starts: np.ndarray, ends: np.ndarray, is_verified: np.ndarray
) -> np.ndarray:
    """Return a mask that drops intervals (sorted by start) covered by others. Verified and long ones drop last."""
    keep = np.ones(len(starts), bool)
    lows = np.searchsorted(np.maximum.accumulate(ends), starts, "right")
    highs = np.searchsorted(starts, ends)
    overlapping = np.flatnonzero(highs - lows > 1)[::-1]
    for i in overlapping[
        np.lexsort(((ends - starts)[overlapping], is_verified[overlapping]))
    ]:
        keep[i] = False
        others = lows[i] + np.flatnonzero(keep[lows[i] : highs[i]])
        covered_starts, covered_ends = find_covered_intervals(
            starts[others], ends[others]
        )
        keep[i] = not ((covered_starts <= starts[i]) & (ends[i] <= covered_ends)).any()
    return keep


def _remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words, (entries, entry_offsets) = Words.between_spaces(texts), from_lists(passages)
    first, lengths = _extract_int_fields(entries, "first_word", "words")
    doc_idx, first, end = _merge_intervals_by_group(
        [offsets_to_row_indices(entry_offsets)], first, first + lengths
    )
    data, offsets = from_binary(texts, np.uint8)
    # Word start offsets include one extra byte for each preceding text.
    starts = np.append(words.starts, len(words.data))
    removed_starts = starts[words.offsets[doc_idx] + first] - doc_idx
    removed_ends = np.minimum(
        starts[words.offsets[doc_idx] + end] - doc_idx, offsets[doc_idx + 1]
    )
    segment_lengths = np.diff(
        np.concatenate([[0], interleave(removed_starts, removed_ends), [len(data)]])
    )
    output_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    bytes_removed_before = counts_to_offsets(removed_ends - removed_starts)[
        np.searchsorted(doc_idx, np.arange(len(offsets)))
    ]
    removed_words = np.bincount(doc_idx, end - first, len(texts)).astype(np.int64)
    return to_struct(
        text=to_binary(output_bytes, offsets - bytes_removed_before).cast(pa.string()),
        words=removed_words,
    )

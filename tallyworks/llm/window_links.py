"""Link each compact window in a corpus to the first window with the same signature.

There is one window per three words and almost all are unique, so windows are shuffled as packed
arrays and only duplicates are expanded into rows. Each signature group produces one link per member
instead of all pairs. To avoid skew, a signature that is hot within a task's batch is represented
only by its first window in that batch, so even a passage found in a third of all documents does
not overload one bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    to_binary,
)
from tallyworks.llm.compact_windows import compact_windows, repeats_within_window
from tallyworks.llm.texts import Words, limit_arrow_batch_size, iter_cell_chunks
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize

# A window's first and last passages start ``lead`` and ``lag`` tokens before its centre. ``tied`` is set if one
# of its passages may contain the centre token twice.
_WINDOW_DTYPES = {
    "signature": "u8",
    "id": "i8",
    "centre": "i4",
    "lead": "i2",
    "lag": "i2",
    "tied": "?",
    "role": "i1",
}
_LINK_SCHEMA = "id long, centre int, lead short, lag short, role byte, function byte, source_id long, source_centre int"
# A hot group's first window is its representative. The others link to a copy of it under a salted signature.
_ORDINARY, _DELEGATE, _IN_CROWD = 0, 1, 2
_HOT_SIGNATURE_THRESHOLD = 16
# The low bits of a signature store the index of its hash function.
MAX_HASH_FUNCTIONS = 128
_WINDOWS_PER_BATCH = 1 << 19
_WINDOWS_PER_BUCKET = 1 << 20
_MIN_BYTES_PER_WORD = 4

_Windows = dict[str, np.ndarray]


def link_to_first_windows(
    texts: DataFrame, shingle_words: int, width: int, functions: int
) -> DataFrame:
    """Return a link for each window of the (``id``, ``text``) rows whose signature occurs earlier, by ID and position.

    Passages of ``width`` shingles that start in [``start``, ``end``) in document ``id`` have their MinHash
    for ``function`` at a relative offset of ``shift`` in document ``source_id``. A first window with a
    tied centre links to itself, because a duplicate of its passage might be aligned on the other token.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_windows = 2 * functions * text_bytes // (_MIN_BYTES_PER_WORD * width)
    buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession),
        estimated_windows // _WINDOWS_PER_BUCKET,
    )
    limit_arrow_batch_size(texts.sparkSession)
    # Hot signatures are detected per batch, so a retried task must see its rows in the same order.
    packed_df = texts.sortWithinPartitions("id", "text").mapInArrow(
        partial(_iter_packed_windows, shingle_words, width, functions, buckets),
        ", ".join(["bucket long", *[f"{name} binary" for name in _WINDOW_DTYPES]]),
    )
    links_df = materialize(
        packed_df.groupBy("bucket").applyInArrow(_find_links_in_bucket, _LINK_SCHEMA)
    )

    representatives_df = links_df.filter(col("role") == _DELEGATE).select(
        col("id").alias("source_id"),
        col("centre").alias("source_centre"),
        "function",
        struct("source_id", "source_centre").alias("first"),
    )
    hot_links_df = links_df.filter(col("role") == _IN_CROWD).join(
        representatives_df.distinct(), representatives_df.columns[:-1], "left"
    )
    hot_links_df = hot_links_df.withColumns(
        {
            name: coalesce(f"first.{name}", name)
            for name in ("source_id", "source_centre")
        }
    )
    resolved_df = links_df.filter(col("role") != _IN_CROWD).unionByName(
        hot_links_df.drop("first")
    )
    range_exprs = ["centre - lead AS start", "centre - lag + 1 AS end"]
    return resolved_df.selectExpr(
        "id", "function", *range_exprs, "source_id", "source_centre - centre AS shift"
    )


def _iter_packed_windows(
    shingle_words: int,
    width: int,
    functions: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, window_count = [], 0
    for batch in batches:
        for chunk_slice in iter_cell_chunks(batch["text"]):
            for windows in _iter_windows(
                batch[chunk_slice], shingle_words, width, functions
            ):
                buffer.append(windows)
                window_count += len(windows["id"])
            if window_count >= _WINDOWS_PER_BATCH:
                yield _pack_into_buckets(
                    _add_representatives(_concat_windows(buffer)), buckets
                )
                buffer, window_count = [], 0
    if window_count:
        yield _pack_into_buckets(_add_representatives(_concat_windows(buffer)), buckets)


def _iter_windows(
    texts: pa.RecordBatch, shingle_words: int, width: int, functions: int
) -> Iterator[_Windows]:
    shingles, offsets = Words.between_spaces(texts["text"]).shingles(shingle_words)
    is_tied = repeats_within_window(
        shingles + offsets_to_row_indices(offsets).astype(np.uint64), width
    )
    for function_index, multiplier in enumerate(
        mix64(np.arange(1, functions + 1, dtype=np.uint64)) | 1
    ):
        centre, first_start, last_start = compact_windows(
            shingles * multiplier, offsets, width
        )
        text_indices = np.searchsorted(offsets, centre, "right") - 1
        windows = {
            "signature": _compute_signature(
                shingles[centre] * multiplier, function_index
            ),
            "id": texts["id"].to_numpy()[text_indices],
            "centre": centre - offsets[text_indices],
            "lead": centre - first_start,
            "lag": centre - last_start,
            "tied": is_tied[centre],
            "role": np.full(len(centre), _ORDINARY),
        }
        yield {
            name: windows[name].astype(dtype, copy=False)
            for name, dtype in _WINDOW_DTYPES.items()
        }


def _compute_signature(
    hashes: np.ndarray, function_index: int | np.ndarray
) -> np.ndarray:
    return mix64(hashes) // MAX_HASH_FUNCTIONS * MAX_HASH_FUNCTIONS + function_index


def _concat_windows(parts: list[_Windows]) -> _Windows:
    return {
        name: np.concatenate([part[name] for part in parts]) for name in _WINDOW_DTYPES
    }


def _take_windows(windows: _Windows, rows: np.ndarray) -> _Windows:
    return {name: values[rows] for name, values in windows.items()}


def _groups(windows: _Windows, min_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in signature groups of at least ``min_size`` and, for each, its group's first row."""
    order = np.argsort(windows["signature"])
    offsets = runs(windows["signature"][order])
    meets_min_size = np.diff(offsets) >= min_size
    rows = order[
        concat_ranges(offsets[:-1][meets_min_size], np.diff(offsets)[meets_min_size])
    ]
    rows = rows[
        np.lexsort([windows[name][rows] for name in ("centre", "id", "signature")])
    ]
    offsets = runs(windows["signature"][rows])
    return rows, rows[offsets[offsets_to_row_indices(offsets)]]


def _add_representatives(windows: _Windows) -> _Windows:
    hot_rows, first_rows = _groups(windows, _HOT_SIGNATURE_THRESHOLD)
    representatives = _take_windows(windows, np.unique(first_rows))
    representatives["role"][:] = _DELEGATE
    signature, doc_id, centre = (
        windows[name][first_rows].astype(np.uint64)
        for name in ("signature", "id", "centre")
    )
    windows["signature"][hot_rows] = _compute_signature(
        signature + mix64(doc_id) + centre * GOLDEN_GAMMA,
        signature % MAX_HASH_FUNCTIONS,
    )
    windows["role"][hot_rows] = _IN_CROWD
    return _concat_windows([windows, representatives])


def _pack_into_buckets(windows: _Windows, buckets: int) -> pa.RecordBatch:
    bucket_ids = (windows["signature"] // MAX_HASH_FUNCTIONS % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = runs(bucket_ids[order])
    packed = {
        name: to_binary(values[order], offsets) for name, values in windows.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _find_links_in_bucket(packed: pa.Table) -> pa.Table:
    windows = {
        name: from_binary(packed[name], dtype)[0]
        for name, dtype in _WINDOW_DTYPES.items()
    }
    rows, first_rows = _groups(windows, 2)
    is_duplicate = (windows["id"][rows] != windows["id"][first_rows]) | (
        windows["centre"][rows] != windows["centre"][first_rows]
    )
    is_self_link = windows.pop("tied") & (windows["role"] != _IN_CROWD)
    is_self_link[rows[is_duplicate]] = False
    links, sources = (
        _take_windows(
            windows, np.append(indices[is_duplicate], np.flatnonzero(is_self_link))
        )
        for indices in (rows, first_rows)
    )
    function_index = (links.pop("signature") % MAX_HASH_FUNCTIONS).astype(np.int8)
    return pa.table(
        {
            **links,
            "function": function_index,
            "source_id": sources["id"],
            "source_centre": sources["centre"],
        }
    )

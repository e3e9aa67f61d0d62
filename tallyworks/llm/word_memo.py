"""Per-task cache for tokenising each distinct word once. About 90% of words in natural text are repeats."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import from_binary, iter_chunk_slices, to_binary

ENCODE_CHUNK_BYTES = 2 << 20

_MOST_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CONVERSION = 1 << 16
# All whitespace characters, plus the SentencePiece space marker.
_WHITESPACE_CHARS = [*filter(str.isspace, map(chr, range(0x3001))), "▁"]
IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


class WordCache:
    """Cache of one result row per byte string, cleared entirely once it exceeds a fixed size."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.words, self.results = pa.array([], pa.binary()), []

    def look_up(
        self, words: pa.Array, convert: Callable[[pa.Array], pa.Table]
    ) -> pa.Table:
        """Return the result row for each of ``words``, calling ``convert`` on cache misses."""
        if (
            self.words.nbytes + sum(table.nbytes for table in self.results)
            > _MOST_REMEMBERED_BYTES
        ):
            self.forget()
        num_cached = len(self.words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self.words, words]))
        # Arrow would otherwise retain the memory of its hash table, which is several times the size of the words.
        pa.default_memory_pool().release_unused()
        self.words, new_words = encoded.dictionary, encoded.dictionary[num_cached:]
        batches = [
            new_words[chunk_slice]
            for chunk_slice in iter_chunk_slices(
                from_binary(new_words, np.uint8)[1], _BYTES_PER_CONVERSION
            )
        ]
        self.results = [
            pa.concat_tables(
                [*self.results, *map(convert, batches or [new_words])]
            ).combine_chunks()
        ]
        return self.results[0].take(encoded.indices[num_cached:])


def split_rows_at(
    values: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split rows before each of ``split_points``. Return the non-empty parts and the per-row offsets into them."""
    boundaries = np.zeros(len(values) + 1, bool)
    boundaries[split_points] = boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary(values, boundaries), np.searchsorted(boundaries, offsets)


def concat_row_parts(
    parts: pa.ChunkedArray, offsets: np.ndarray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate converted parts back into rows, returning the flat values and row offsets."""
    values, part_offsets = from_binary(parts, dtype)
    return values, part_offsets[offsets]


def configure_thread_pool(num_threads: int) -> None:
    """Set the ``tokenizers`` thread pool size. The pool cannot be resized once the process has started it."""
    os.environ.update(
        TOKENIZERS_PARALLELISM=str(num_threads > 1).lower(),
        RAYON_NUM_THREADS=str(num_threads),
    )

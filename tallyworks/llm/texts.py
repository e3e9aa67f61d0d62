"""Helpers for running vectorised Arrow UDFs on text columns, and shared word tokenisation."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    counts_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    row_sums,
)

SPACE = 0x20

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_MAX_TEXTS_PER_CHUNK = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
# The top two bits of a UTF-8 continuation byte.
_CONTINUATION_BYTE = 0b10
_LETTER_BYTES = bytes(b if b > 0x7F or chr(b).isalpha() else SPACE for b in range(256))
_LETTER_AND_DIGIT_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    The default is 64 MiB, and each task holds several copies of a batch off-heap. Results are unaffected.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    call_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``columns``, the first of which must contain strings or lists.

    ``func`` receives about ``call_bytes`` of the first column per call, which bounds its memory use.
    Each task has its own copy of ``func``. Only the given columns are sent to Python.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_cell_chunks(batch.flatten()[0], call_bytes):
                yield func(*batch[chunk_slice].flatten())

    limit_arrow_batch_size(SparkSession.active())
    input_struct = struct(
        *[column.alias(f"_{index}") for index, column in enumerate(columns)]
    )
    # The UDF is deterministic. Marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(input_struct)


def iter_cell_chunks(
    values: pa.Array, call_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``call_bytes`` bytes or list elements, without splitting any value."""
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return iter_chunk_slices(
        counts_to_offsets(sizes.fill_null(0).to_numpy()),
        call_bytes,
        _MAX_TEXTS_PER_CHUNK,
    )


def sanitise_text(text: Column | str) -> Column:
    """Make text safe for this module by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Word ``w`` is ``data[starts[w]:ends[w]]``; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls._split(*_to_space_terminated_bytes(pc.ascii_lower(texts)))

    @classmethod
    def of_letters(cls, texts: pa.Array, digits: bool = False) -> "Words":
        """Lowercase the texts and extract runs of Unicode letters, combining marks and, optionally, digits."""
        separator_pattern = (
            r"[^\x00-\x7F\p{L}\p{M}\p{N}]" if digits else r"[^\x00-\x7F\p{L}\p{M}]"
        )
        data, offsets = _to_space_terminated_bytes(
            pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")
        )
        cleaned_bytes = data.tobytes().translate(
            _LETTER_AND_DIGIT_BYTES if digits else _LETTER_BYTES
        )
        return cls._split(np.frombuffer(cleaned_bytes, np.uint8), offsets)

    @classmethod
    def _split(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their start offsets."""
        keep_mask = _is_word_byte(self.data)
        keep_mask[self.ends] = True
        joined = self.data[keep_mask]
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        joined[offsets[1:] - 1] = SPACE
        return joined.tobytes(), offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets_in_word = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_starts
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        chunk_hashes = mix64(
            (uint64_view[chunk_starts] << excess_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )
        return row_sums(chunk_hashes, counts_to_offsets(chunk_counts))

    def stems(self, lengths: Iterable[int]) -> Iterator["Words"]:
        """For each of ``lengths``, yield the words truncated to that many characters, dropping shorter words."""
        char_starts = np.flatnonzero(self.data >> 6 != _CONTINUATION_BYTE)
        first_char = np.searchsorted(char_starts, self.starts)
        for length in lengths:
            ends = char_starts.take(first_char + length, mode="clip")
            word_indices = np.flatnonzero(
                (ends <= self.ends) & (first_char + length < len(char_starts))
            )
            yield Words(
                self.data,
                self.starts[word_indices],
                ends[word_indices],
                np.searchsorted(word_indices, self.offsets),
            )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``length``-word shingle and the per-text offsets into those hashes."""
        hashes = self.hashes()
        combined = hashes[: max(len(hashes) - length + 1, 0)]
        for step in range(1, length):
            combined = combined * GOLDEN_GAMMA + hashes[step : step + len(combined)]
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return mix64(
            combined[concat_ranges(self.offsets[:-1], counts)]
        ), counts_to_offsets(counts)


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return from_binary(pc.binary_join_element_wise(texts, empty, space), np.uint8)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))

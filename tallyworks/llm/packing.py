"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are placed longest first, each in the open sequence with the smallest remaining
capacity that fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The packing is
therefore planned from a histogram of piece lengths, and each piece is joined to its placement by
its row number within its length. The result matches a single best-fit decreasing pass over the whole corpus,
while the size of the plan depends only on the capacity.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
    to_struct,
)
from tallyworks.llm.rows import constant_array, pack_row, unpack_row
from tallyworks.llm.texts import apply_arrow_udf, sanitise_text
from tallyworks.llm.token_ids import TextEncoder
from tallyworks.llm.word_memo import ENCODE_CHUNK_BYTES
from tallyworks.operators.ordering import number_rows
from tallyworks.sources.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_SCHEMA = "struct<length: long, first_piece: long, pieces: long, first_sequence: long, each: long, filled: long>"


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. The output has ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32). A null or empty text produces
    one piece containing only ``end_id``. Duplicate rows and rows with null ids are processed like any others.
    """
    split_texts = partial(
        _encode_and_split, TextEncoder(tokenizer_path), capacity, end_id
    )
    pieces = apply_arrow_udf(
        split_texts,
        "array<struct<start: long, ids: binary>>",
        sanitise_text(text_col),
        call_bytes=ENCODE_CHUNK_BYTES,
    )
    pieces_df = docs.select(col(id_col).alias("doc_id"), pieces.alias("pieces"))
    pieces_df = pieces_df.select("doc_id", posexplode("pieces").alias("piece", "part"))
    length = (octet_length("part.ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    return pieces_df.select(
        "doc_id", "piece", "part.start", length.alias("length"), "part.ids"
    )


def pack_best_fit(
    pieces_df: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Rows whose length is null or below 1 use no capacity and get nulls; a length above ``capacity`` raises an
    error. Duplicate rows are placed separately. Ties are broken by a hash of the row, so the result doesn't
    depend on partitioning. Other columns pass through unless they share a name with an added column.
    """
    keyed_df = materialize(
        pack_row(
            pieces_df,
            length=col(length_col).cast("long"),
            tie=xxhash64(struct("*").cast("string")),
        )
    )
    length_counts_df = (
        keyed_df.filter("length > 0")
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    plan = [
        asdict(placement)
        for placement in plan_best_fit(dict(length_counts_df.collect()), capacity)
    ]
    placements_df = pieces_df.sparkSession.range(1).select(
        inline(constant_array(plan, _PLACEMENT_SCHEMA))
    )
    placements_df = placements_df.withColumnRenamed("length", "planned_length")

    numbered_df = number_rows(keyed_df, ["length"], ["tie"], "number", start=0)
    piece_index = col("number") - col("first_piece")
    join_condition = (
        (col("length") == col("planned_length"))
        & (piece_index >= 0)
        & (piece_index < col("pieces"))
    )
    return unpack_row(
        numbered_df.join(broadcast(placements_df), join_condition, "left"),
        sequence_id=expr("first_sequence + (number - first_piece) div each"),
        offset=col("filled") + piece_index % col("each") * col("length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = (
        packed_df.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


@dataclass(frozen=True)
class Placement:
    """An assignment of pieces of one ``length`` to consecutive sequences that already hold ``filled`` tokens.

    ``pieces`` is the total number of pieces, and ``each`` is the maximum per sequence.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    each: int
    filled: int


class CapacityTree:
    """A segment tree that indexes open sequences, stored as runs of consecutive ids, by remaining capacity.

    Leaf ``r`` holds ``r`` if a sequence has exactly that capacity left. Internal nodes hold the maximum of their children.
    """

    def __init__(self, capacity: int):
        self.first_leaf = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.first_leaf)
        self.runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_capacity: int, sequences: range) -> None:
        if free_capacity and sequences:
            self.runs[free_capacity].append(sequences)
            self._update(free_capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting run for ``length`` and return (remaining capacity, run), or ``None`` if none fits."""
        if self.most_room[1] < length:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.most_room[2 * node] < length)
        free_capacity = node - self.first_leaf
        sequences = self.runs[free_capacity].pop()
        self._update(free_capacity)
        return free_capacity, sequences

    def _update(self, free_capacity: int) -> None:
        node = self.first_leaf + free_capacity
        self.most_room[node] = free_capacity if self.runs[free_capacity] else 0
        while node := node // 2:
            self.most_room[node] = max(
                self.most_room[2 * node], self.most_room[2 * node + 1]
            )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for ``length_counts[length]`` pieces of each length.

    A sequence remains the best fit until no more pieces of that length fit in it, so a
    whole run is filled in one step. Each length adds at most three runs.
    """
    if max(length_counts, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    open_sequences = CapacityTree(capacity)
    num_opened = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                num_needed = -((num_placed - count) // (capacity // length))
                best_fit = (capacity, range(num_opened, num_opened + num_needed))
                num_opened = num_opened + num_needed
            free_capacity, sequences = best_fit
            pieces_per_sequence = free_capacity // length
            num_pieces = min(count - num_placed, pieces_per_sequence * len(sequences))
            yield Placement(
                length,
                num_placed,
                num_pieces,
                sequences.start,
                pieces_per_sequence,
                capacity - free_capacity,
            )
            num_filled, remainder = divmod(num_pieces, pieces_per_sequence)
            num_used = num_filled + (remainder > 0)
            open_sequences.add(
                free_capacity - pieces_per_sequence * length, sequences[:num_filled]
            )
            open_sequences.add(
                free_capacity - remainder * length, sequences[num_filled:num_used]
            )
            open_sequences.add(free_capacity, sequences[num_used:])
            num_placed += num_pieces


def _encode_and_split(
    encoder: TextEncoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
    lengths = np.diff(offsets) + 1
    piece_counts = -(-lengths // capacity)
    starts = np.maximum(
        np.repeat(lengths, piece_counts)
        + concat_ranges(-piece_counts, piece_counts) * capacity,
        0,
    )
    piece_offsets = np.append(
        np.repeat(counts_to_offsets(lengths)[:-1], piece_counts) + starts, len(ids)
    )
    return to_lists(
        to_struct(start=starts, ids=to_binary(ids, piece_offsets)),
        counts_to_offsets(piece_counts),
    )

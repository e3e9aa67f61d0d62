"""SentencePiece encoding and decoding using the tokenizers library.

``piece_model`` converts the model. Each task encodes its distinct words in multithreaded batches and
can verify them against the reference SentencePiece library. Decoding is a vectorised lookup of each
piece's precomputed surface form over a whole batch of ids.
"""

import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import (
    from_binary,
    from_lists,
    counts_to_offsets,
    to_binary,
    to_lists,
    to_struct,
)
from tallyworks.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.llm.texts import SPACE, apply_arrow_udf, sanitise_text
from tallyworks.llm.word_memo import (
    ENCODE_CHUNK_BYTES,
    IS_WHITESPACE_LAST_BYTE,
    WordCache,
    split_rows_at,
    concat_row_parts,
    configure_thread_pool,
)

_ESCAPED_BYTE_PATTERN = r"[\udc80-\udcff]"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    verify: bool = True,
    threads: int = 2,
) -> DataFrame:
    """Add the token ``ids`` of each full text, without BOS or EOS tokens. ``threads`` is the thread count per task.

    With ``verify``, also add ``parity`` (the SentencePiece library returns the same ids for every word)
    and ``round_trip`` (the ids decode to the exact input, which a normalising model does not guarantee).
    Null text yields nulls and empty text yields no ids. Invalid UTF-8 is replaced with U+FFFD, and a
    literal ``<s>`` is treated as plain text. Rows are encoded independently. Other columns pass
    through unless an output column has the same name.
    """
    codec = _Codec(Path(model_path).read_bytes(), threads, verify)
    output_fields = {"ids": "array<int>"} | (
        {"parity": "boolean", "round_trip": "boolean"} if verify else {}
    )
    return_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in output_fields.items())}>"
    encoded = apply_arrow_udf(
        codec.encode,
        return_type,
        sanitise_text(text_col),
        call_bytes=ENCODE_CHUNK_BYTES,
    )
    packed_df = pack_row(docs, present=isnotnull(text_col), encoded=encoded)
    return unpack_row(
        packed_df,
        **{name: when(col("present"), col("encoded")[name]) for name in output_fields},
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column. Null arrays yield null.

    Control pieces are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and byte
    pieces that form invalid UTF-8 decode as U+FFFD. Other columns pass through.
    """
    codec = _Codec(Path(model_path).read_bytes(), threads=1, verify=False)
    decoded = apply_arrow_udf(
        codec.decode,
        "string",
        col(ids_col).cast("array<long>"),
        call_bytes=ENCODE_CHUNK_BYTES // 4,
    )
    packed_df = pack_row(df, present=isnotnull(ids_col), text=decoded)
    return unpack_row(packed_df, decoded=when(col("present"), col("text")))


class _Codec:
    """Per-task encoder and decoder with a cache of encoded words."""

    def __init__(self, message: bytes, threads: int, verify: bool):
        model = PieceModel.parse(message)
        self.tokenizer = model.tokenizer()
        self.threads = threads
        self.original = SentencePieceProcessor(model_proto=message) if verify else None
        self.by_words = model.encodes_words_apart
        self.dummy_prefix = model.dummy_prefix
        self.unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )
        self.is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self.begins_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self.surfaces = pa.array(model.surfaces(self.tokenizer), pa.binary())
        self.encoded = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        # Prepend a space to each text so every word starts with one. The dummy prefix replaces it during encoding.
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = from_binary(prefixed_texts, np.uint8)
        space_offsets = np.flatnonzero(data == SPACE)
        split_points = space_offsets[
            ~IS_WHITESPACE_LAST_BYTE[data[space_offsets - 1]] & self.by_words
        ]
        words, word_offsets = split_rows_at(
            data,
            offsets,
            split_points[~np.isin(split_points + 1, offsets, kind="table")],
        )
        encoded_words = self.encoded.look_up(words, self._encode_words)
        ids, id_offsets = concat_row_parts(encoded_words["ids"], word_offsets, np.int32)
        if self.original is None:
            return to_struct(ids=to_lists(ids, id_offsets))
        return to_struct(
            ids=to_lists(ids, id_offsets),
            parity=np.diff(
                counts_to_offsets(encoded_words["differs"].to_numpy())[word_offsets]
            )
            == 0,
            round_trip=pc.equal(self._texts(ids, id_offsets), texts.cast(pa.string())),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.is_control)), ids, self.unknown_id
        ).astype(np.int32)
        keep_mask = ~self.is_control[ids]
        return self._texts(ids[keep_mask], counts_to_offsets(keep_mask)[offsets])

    def _texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        texts = to_binary(*concat_row_parts(self.surfaces.take(ids), offsets, np.uint8))
        has_dummy_prefix = (
            np.append(self.begins_word[ids], False)[offsets[:-1]] & self.dummy_prefix
        )
        texts = pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub(_ESCAPED_BYTE_PATTERN, "\ufffd", text) for text in escaped]
            )

    def _encode_words(self, prefixed_words: pa.Array) -> pa.Table:
        configure_thread_pool(self.threads)
        words = [
            word[1:].decode() for word in prefixed_words.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        reference_ids = (
            self.original.encode(words, num_threads=self.threads)
            if self.original is not None and words
            else ids
        )
        return pa.table(
            {
                "ids": pa.array(
                    [array("i", word_ids).tobytes() for word_ids in ids], pa.binary()
                ),
                "differs": pa.array(
                    [
                        actual != expected
                        for actual, expected in zip(ids, reference_ids)
                    ],
                    pa.bool_(),
                ),
            }
        )

"""Encode texts as token IDs using a ``tokenizers`` file, with caching to avoid re-encoding repeated words."""

import json
import os
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyworks.llm.arrays import from_binary, counts_to_offsets, to_binary
from tallyworks.llm.texts import SPACE
from tallyworks.llm.word_memo import (
    IS_WHITESPACE_LAST_BYTE,
    WordCache,
    split_rows_at,
    concat_row_parts,
    configure_thread_pool,
)

_WORDS_PER_LINE = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Per-task text encoder that applies no special tokens, padding or truncation.

    A byte-level tokenizer pre-tokenises with a fixed regex and encodes each piece independently, so texts can
    be split at any boundary that regex is guaranteed to produce. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        self.description = json.dumps(config)
        self.tokenizer = None
        self.memo = WordCache()
        self.is_byte_level = _is_plain_byte_level(config)
        self.token_bytes = _token_lengths(config) if self.is_byte_level else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the per-text offsets into it."""
        data, offsets = from_binary(texts, np.uint8)
        split_points = (
            np.flatnonzero(_is_split_boundary(data[:-1], data[1:])) + 1
            if self.is_byte_level
            else offsets
        )
        words, word_offsets = split_rows_at(data, offsets, split_points)
        encoded = self.memo.look_up(
            words, self._encode_words if self.is_byte_level else self._encode_texts
        )
        return concat_row_parts(encoded["ids"], word_offsets, np.uint32)

    def _ids(self, texts: pa.Array) -> list[list[int]]:
        if self.tokenizer is None:
            configure_thread_pool(1)
            self.tokenizer = Tokenizer.from_str(self.description)
        encodings = self.tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_texts(self, texts: pa.Array) -> pa.Table:
        return pa.table(
            {
                "ids": pa.array(
                    [array("I", ids).tobytes() for ids in self._ids(texts)], pa.binary()
                )
            }
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        """Encode words in concatenated lines for speed, then map the IDs back to words by token byte length."""
        data, offsets = from_binary(words, np.uint8)
        boundaries = offsets[1:-1]
        forced_splits = boundaries[
            ~_is_split_boundary(data[boundaries - 1], data[boundaries])
        ]
        lines, _ = split_rows_at(
            data,
            offsets[[0, -1]],
            np.append(forced_splits, boundaries[::_WORDS_PER_LINE]),
        )
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.uint32)
        return pa.table(
            {
                "ids": to_binary(
                    ids,
                    np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets),
                )
            }
        )


def _is_split_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag safe split points: a space or newline after non-whitespace, or a comma or period after an ASCII letter."""
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = is_letter & ((after == ord(",")) | (after == ord(".")))
    whitespace_indices = np.flatnonzero((after == SPACE) | (after == ord("\n")))
    is_boundary[whitespace_indices] = ~IS_WHITESPACE_LAST_BYTE[
        before[whitespace_indices]
    ]
    return is_boundary


def _token_lengths(config: dict) -> np.ndarray:
    token_to_id = config["model"]["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    lengths[list(token_to_id.values())] = [len(token) for token in token_to_id]
    return lengths


def _is_plain_byte_level(config: dict) -> bool:
    """Check for lossless byte-level BPE: one byte per token character, and no split point inside an added token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["type"] == "BPE"
        and not (
            config["model"]["continuing_subword_prefix"]
            or config["model"]["end_of_word_suffix"]
        )
        and sum(len(token) == 1 for token in config["model"]["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].isascii() and set(token["content"]).isdisjoint(" \n,.")
            for token in added_tokens
        )
    )

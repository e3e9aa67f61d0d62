"""Test the rebuilt SentencePiece models for parity with the reference library."""

import random
import struct

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyworks.llm.piece_model import PieceType, PieceModel
from tallyworks.llm.queries import encode_documents
from tallyworks.llm.sentence_pieces import decode_pieces, encode_pieces
from tallyworks.llm.token_ids import resolve_tokenizer_path
from tallyworks.llm.word_memo import WordCache
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import bag, data_folder, make_df


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def field(number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7) if n > 0x7F else bytes([n])
        )

    if isinstance(value, bytes):
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(number * 8) + encode_varint(value)


def build_toy_model(
    algorithm: int, byte_fallback: bool, normaliser: bytes, more_pieces: list[str]
) -> bytes:
    """Return a small serialised SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(algorithm)
    vocab = [
        *"▁abcf<>",
        "▁a",
        "▁b",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "▁abc",
        "bca",
        "cc",
        *more_pieces,
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("[sep]", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [
        (text, -rng.uniform(2, 9), PieceType.NORMAL)
        for text in vocab
        if text != "cc" or algorithm == 2
    ]
    messages = [
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    piece_fields = b"".join(field(1, message) for message in messages)
    return (
        piece_fields
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normaliser)
    )


def assert_matches_sentencepiece(spark, path: str, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_file=path)
    rows = decode_pieces(
        encode_pieces(make_df(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1), path),
        path,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == (
            reference.encode(row.text),
            reference.decode(row.ids),
        ), row.text
        assert row.parity and row.round_trip == (row.decoded == row.text)


def test_document_token_ids_match_sentencepiece(spark, model):
    reference = SentencePieceProcessor(model_file=model)
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_table_rows("sf0.001", "documents")
    }
    rows = encode_documents(spark, data_folder("sf0.001")).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )


def test_edge_cases_long_texts_and_whitespace_runs_match_sentencepiece(spark, model):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("  aab=-\n▁é😀", k=rng.randint(1, 30))) for _ in range(1000)
    ]
    whitespace_texts = [
        template.format(" " * count)
        for count in range(60)
        for template in ("{}", "a{}b", "a{}", "{}\n")
    ]
    assert_matches_sentencepiece(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *random_texts,
            *whitespace_texts,
            generate_text(0, 40_000),
        ],
    )


@pytest.mark.parametrize(
    ("algorithm", "byte_fallback", "normaliser", "more_pieces"),
    [
        (1, True, field(4, 0), []),
        (
            1,
            False,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto(),
            [],
        ),
        (1, True, field(3, 0), ["a▁b"]),
        (2, False, b"", ["a▁b"]),
    ],
    ids=[
        "unigram",
        "unigram that normalises",
        "unigram without prefix",
        "pieces across words",
    ],
)
def test_model_variants_match_sentencepiece(
    spark, tmp_path, algorithm, byte_fallback, normaliser, more_pieces
):
    if len(normaliser) > 100:
        defaults = field(3, 1) + field(4, 1) + field(5, 1)
        model_proto = normaliser + build_toy_model(
            algorithm, byte_fallback, defaults, more_pieces
        )
    else:
        model_proto = build_toy_model(algorithm, byte_fallback, normaliser, more_pieces)
    (tmp_path / "small.model").write_bytes(model_proto)
    rng = random.Random(1)
    fragments = [*"aaabbbccc   \tzéａ", "[sep]", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(500)]
    assert_matches_sentencepiece(spark, str(tmp_path / "small.model"), texts)


def test_incorrectly_rebuilt_model_fails_parity_check(spark, model, monkeypatch):
    monkeypatch.setattr(PieceModel, "_normalising_steps", lambda self: [])
    assert (
        not encode_pieces(make_df(spark, DOCS_SCHEMA, [(1, "two words")]), model)
        .first()
        .parity
    )


def test_handles_nulls_unknown_ids_empty_input_and_column_collisions(spark, model):
    docs_df = make_df(
        spark, "text string, ids string, row int", [(None, "old", 1), ("", None, None)]
    )
    assert bag(encode_pieces(docs_df, model)) == bag(
        [(None, 1, None, None, None), ("", None, [], True, True)]
    )
    assert encode_pieces(
        docs_df.limit(0), model, verify=False
    ).toArrow().column_names == ["text", "row", "ids"]
    [word_id] = SentencePieceProcessor(model_file=model).encode("word")
    expected = [
        (None, None),
        ([], ""),
        ([1, word_id, 2, word_id], "word word"),
        ([None, 10**9], " ⁇  ⁇ "),
        ([258], "\ufffd"),
    ]
    assert bag(
        decode_pieces(
            make_df(spark, "ids array<int>", [row[:1] for row in expected]), model
        )
    ) == bag(expected)


def test_word_cache_reuses_results_until_full(monkeypatch):
    cache, cache_misses = WordCache(), []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.table({"n": pc.binary_length(words)})

    assert cache.look_up(pa.array([b"a", b"bb", b"a"]), compute_lengths)[
        "n"
    ].to_pylist() == [1, 2, 1]
    assert cache.look_up(pa.array([b"ccc", b"bb"]), compute_lengths)[
        "n"
    ].to_pylist() == [3, 2]
    monkeypatch.setattr("tallyworks.llm.word_memo._MOST_REMEMBERED_BYTES", 1)
    assert cache.look_up(pa.array([b"bb"]), compute_lengths)["n"].to_pylist() == [2]
    assert cache_misses == [b"a", b"bb", b"ccc", b"bb"]

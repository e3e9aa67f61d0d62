"""Test sequence packing against whole-text tokenisation and a sequential best-fit reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyworks.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    pack_best_fit,
    plan_best_fit,
)
from tallyworks.llm.queries import packed_documents
from tallyworks.llm.token_ids import resolve_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import bag, data_folder, make_df, largest_task_share


def sequential_best_fit(lengths, capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def check_sequence_lengths(rows) -> list[int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sorted(sequence_lengths.values())


def collect_packed_pieces(docs, path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def test_packed_documents_match_sequential_reference(spark):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows("sf0.001", "documents")
    ]
    pieces = collect_packed_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 1024
    )
    rows = packed_documents(spark, data_folder("sf0.001")).collect()
    assert bag(row[:5] for row in rows) == bag(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert check_sequence_lengths(rows) == sequential_best_fit(
        [row.length for row in rows], 1024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_and_long_texts_match_whole_text_tokenisation(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("   ab's1.,\n\u00a0\u2003àš😀", k=rng.randint(1, 25)))
        for _ in range(1000)
    ]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, None, generate_text(0, 20_000)]),
        (None, "no id"),
        (3, "One"),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, docs).coalesce(1).withColumn("piece", lit(9))
    pieces_df = tokenise_and_split(docs_df, resolve_tokenizer_path(name), 8, 2)
    assert bag(pieces_df) == bag(
        collect_packed_pieces(docs, resolve_tokenizer_path(name), 8)
    )


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_matches_sequential_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100])
    lengths = [
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 300))
    ]
    sequence_lengths = defaultdict(int)
    for placement in plan_best_fit(Counter(lengths), capacity):
        for piece_index in range(placement.pieces):
            sequence_lengths[
                placement.first_sequence + piece_index // placement.each
            ] += placement.length
    assert sorted(sequence_lengths.values()) == sequential_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randint(1, 2 * 10**9) for length in range(1, 1025)}
    plan = list(plan_best_fit(counts, 1024))
    assert (
        sum(placement.pieces for placement in plan) == sum(counts.values())
        and len(plan) < 10_000
    )


def test_skewed_length_is_distributed_across_tasks(spark):
    packed_df = pack_best_fit(
        spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 64, id % 64) AS length"),
        64,
    )
    assert largest_task_share(packed_df.filter("offset >= 0")) < 0.3
    assert max(check_sequence_lengths(packed_df.collect())) == 64


def test_packing_and_assembly_handle_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (3, b"aaa", 1),
        (2, b"bb", None),
        (2, b"bb", None),
        (4, b"cccc", 2),
        (None, None, 3),
        (0, b"", 4),
    ]
    pieces_df = make_df(spark, "length int, ids binary, number int", rows)
    packed_df = pack_best_fit(pieces_df.withColumn("offset", lit("old")), 5)
    assert packed_df.columns == ["length", "ids", "number", "sequence_id", "offset"]
    assert bag(packed_df.filter("sequence_id IS NULL").select("number")) == [(3,), (4,)]
    assert bag(assemble_sequences(packed_df)) == [
        (0, b"cccc", (0,)),
        (1, b"aaabb", (0, 3)),
        (2, b"bb", (0,)),
    ]
    assert pack_best_fit(make_df(spark, "length int", []), 5).isEmpty()
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(make_df(spark, "length int", [(6,)]), 5)

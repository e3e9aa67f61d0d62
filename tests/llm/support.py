"""Synthetic data and helpers for text and vector tests."""

import random

import pyarrow.parquet as pq

from tests.support import data_folder

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: empty and blank strings, unusual whitespace, non-Latin scripts, special tokens and long runs.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO\tthree",
    " leading and trailing  ",
    "no\u00a0break\u2003 em \u3000 wide\u0085 next\x1c line",
    "ÉCOLE École école İstanbul STRASSE straße",
    "Привет, мир! 你好，世界 😀👍🏽 \U0002f800",
    "it's we'll I'd 'quoted' 1234 56.78 $$$ ---",
    "a\x00b \ufffd c",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>  y",
    "x" * 3000,
    "gap" + " " * 70 + "over\n\n\n  indented",
]


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(
    seed: int, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(generate_words(seed, word_count, alphabet))


def read_table_rows(scale: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    """Return each query's exact top ``k`` neighbors as (query ID, rank, neighbor ID, inner product) tuples."""

    def inner_product(left: list, right: list):
        total = 0
        for x, y in zip(left, right):
            total += x * y
        return total

    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-inner_product(vectors[query_id], vectors[neighbor_id]), neighbor_id)
            for neighbor_id in vectors
            if neighbor_id != query_id
        )
        results += [
            (query_id, rank, neighbor_id, -neg_score)
            for rank, (neg_score, neighbor_id) in enumerate(ranked[:k], 1)
        ]
    return results

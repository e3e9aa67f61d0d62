"""Test SimHash grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tallyworks.llm import simhash
from tallyworks.llm.queries import near_duplicate_groups
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    build_near_duplicate_edges,
    simhash_groups,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import bag, data_folder, make_df, with_task_failures


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def expected_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    ]


def test_document_groups_match_brute_force(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows("sf0.01", "documents")
    }
    assert bag(near_duplicate_groups(spark, data_folder("sf0.01"))) == bag(
        expected_groups(texts)
    )


def test_handles_edge_case_rows_with_task_failures_and_broadcast_disabled(
    foreign_spark,
):
    long_text = generate_text(0, 80_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "ONE",
                "one two three",
                long_text,
                f"{long_text} more",
            ],
            -3,
        )
    )
    docs_df = with_task_failures(
        make_df(
            foreign_spark, DOCS_SCHEMA, [*texts.items(), (0, texts[0]), (None, "one")]
        )
    )
    expected_hex = f"{fingerprint('one'):016x}"
    assert bag(simhash_groups(docs_df)) == bag(
        [*expected_groups(texts), (0, expected_hex, 0), (None, expected_hex, None)]
    )


@pytest.mark.parametrize(
    ("distance", "usual_bucket_rows"), [(4, 128), (4, 1e-4), (7, 128), (0, 128)]
)
def test_skewed_buckets_preserve_components_without_emitting_all_pairs(
    spark, monkeypatch, distance, usual_bucket_rows
):
    monkeypatch.setattr(simhash, "_USUAL_BUCKET_ROWS", usual_bucket_rows)
    rng, values = random.Random(0), [0, (1 << 64) - 1]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    dense_cluster = [
        values[9] ^ sum(1 << bit for bit in range(0, 45, 5) if mask >> bit // 5 & 1)
        for mask in range(512)
    ]
    fingerprints = dict(enumerate({*values, *dense_cluster}))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges = build_near_duplicate_edges(
        make_df(spark, "id long, fingerprint long", signed_rows),
        distance,
        block_rows=100,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, distance)
    assert len(edges) < 20 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text, "a"),
        (3, f"{text} more", "b"),
        (3, f"{text} more", "b"),
        (7, "alone", None),
        (None, text, "c"),
    ]
    rows += [(9, None, "d"), (8, " ", "e")]
    deduped_df = drop_near_duplicates(make_df(spark, f"{DOCS_SCHEMA}, id string", rows))
    assert deduped_df.columns == ["doc_id", "text", "id"]
    assert bag(deduped_df.drop("text")) == bag(
        [(3, "b"), (7, None), (None, "c"), (8, "e")]
    )


def test_handles_empty_input(spark):
    assert simhash_groups(make_df(spark, DOCS_SCHEMA, [])).isEmpty()

"""Test passage deduplication against exhaustive searches of all earlier documents."""

import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, mode

from tallyworks.llm import passage_join
from tallyworks.llm.compact_windows import (
    compact_windows,
    find_covered_intervals,
    sliding_jaccard,
)
from tallyworks.llm.passages import PassageRule, remove_repeated_passages
from tallyworks.llm.queries import deduplicate_passages
from tallyworks.llm.window_links import link_to_first_windows
from tallyworks.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    generate_words,
    read_table_rows,
)
from tests.support import bag, data_folder, make_df, with_task_failures


def shingles(words: list[str]) -> list[tuple]:
    return list(zip(*[words[offset:] for offset in range(5)]))


def find_exact_duplicate_positions(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return each document's word positions in 50-word passages that also occur in a document with a lower ID."""
    seen, duplicates = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicates[doc_id] = {
            start + offset
            for start, h in enumerate(hashes)
            if h in seen
            for offset in range(50)
        }
        seen.update(hashes)
    return duplicates


def find_near_duplicate_positions(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in a near-duplicate 50-word passage.

    The passage must have Jaccard similarity of at least 0.8 with one in an earlier document,
    and share its first and last shingles.
    """
    postings = defaultdict(list)
    hashes_by_doc = {}
    duplicates = set()
    for doc_id, text in sorted(texts.items()):
        hashes = hashes_by_doc[doc_id] = [
            hash(shingle) for shingle in shingles(text.split())
        ]
        alignments = Counter(
            (src_id, src_pos - pos)
            for pos, h in enumerate(hashes)
            for src_id, src_pos in postings.get(h, ())
        )
        starts = set()
        for src_id, shift in (
            alignment for alignment, matches in alignments.items() if matches >= 20
        ):
            src_hashes = hashes_by_doc[src_id]
            for start in (
                set(
                    range(
                        max(0, -shift), min(len(hashes), len(src_hashes) - shift) - 45
                    )
                )
                - starts
            ):
                if (
                    hashes[start] == src_hashes[start + shift]
                    and hashes[start + 45] == src_hashes[start + shift + 45]
                ):
                    left = set(hashes[start : start + 46])
                    right = set(src_hashes[start + shift : start + shift + 46])
                    if len(left & right) >= 0.8 * len(left | right):
                        starts.add(start)
        duplicates |= {
            (doc_id, start + offset) for start in starts for offset in range(50)
        }
        for pos, h in enumerate(hashes):
            postings[h].append((doc_id, pos))
    return duplicates


def get_removed_positions(row) -> set[int]:
    return {
        pos for start, count, _ in row.passages for pos in range(start, start + count)
    }


def assert_sound_and_complete(rows, texts: dict[int, str]) -> None:
    exact_duplicates = find_exact_duplicate_positions(texts)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed = texts[row.doc_id].split(), get_removed_positions(row)
        assert exact_duplicates[row.doc_id] <= removed and row.removed_words == len(
            removed
        )
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == texts[row.doc_id]
        for start, count, src_id in row.passages:
            src_shingles = set(shingles(texts[src_id].lower().split()))
            removed_shingles = shingles(
                texts[row.doc_id].lower().split()[start : start + count]
            )
            assert (
                src_id < row.doc_id
                and count >= 50
                and sum(s in src_shingles for s in removed_shingles)
                >= 0.8 * len(removed_shingles)
            )


@pytest.mark.parametrize("distinct", [1, 3, 1 << 30])
def test_each_passage_maps_to_one_window_centred_on_its_min_hash(distinct):
    hashes = (
        np.random.default_rng(0).integers(distinct, size=900).astype(np.uint64) << 32
    )
    offsets = np.array([0, 0, 9, 19, 400, 900])
    width = 10
    windows = zip(*compact_windows(hashes, offsets, width))
    actual = sorted(
        (start, centre)
        for centre, first, last in windows
        for start in range(first, last + 1)
    )
    assert [start for start, _ in actual] == [9, *range(19, 391), *range(400, 891)]
    for start, centre in actual:
        assert (
            0 <= centre - start < width
            and hashes[centre] == hashes[start : start + width].min()
        )


def test_interval_coverage_and_sliding_jaccard_match_brute_force():
    rng = np.random.default_rng(1)
    starts = rng.integers(200, size=60)
    ends = starts + rng.integers(1, 25, size=60)
    for depth in (1, 3, 6, 99):
        actual = [
            pos
            for start, end in zip(*find_covered_intervals(starts, ends, depth))
            for pos in range(start, end)
        ]
        assert actual == [
            pos for pos in range(230) if ((starts <= pos) & (pos < ends)).sum() >= depth
        ]
    left, right = rng.integers(12, size=(2, 100)).astype(np.uint32)
    window_pairs = [
        (set(left[start : start + 7]), set(right[start : start + 7]))
        for start in range(94)
    ]
    assert sliding_jaccard(left, right, 7)[:94].tolist() == [
        len(a & b) / len(a | b) for a, b in window_pairs
    ]


def test_removes_duplicate_passages_without_false_positives(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows("sf0.01", "documents")
    }
    rows = deduplicate_passages(spark, data_folder("sf0.01")).collect()
    expected = find_near_duplicate_positions(texts)
    assert_sound_and_complete(rows, texts)
    assert len(
        expected
        - {(row.doc_id, pos) for row in rows for pos in get_removed_positions(row)}
    ) < 0.005 * len(expected)


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    passage = generate_words(0, 80)
    cases = {
        1: (passage, 0),
        2: (passage[10:60], 50),
        3: (passage[10:59], 0),
        4: ([*passage[:40], "changed", *passage[41:]], 80),
        5: ([*passage[:41], "added", *passage[41:]], 81),
        6: ([*passage[:39], *passage[40:]], 79),
        7: ([word if pos % 12 else "other" for pos, word in enumerate(passage)], 0),
        8: (generate_words(99, 60) * 3, 0),
        9: ([word.replace("a", "A") + "\n" for word in passage], 80),
    }
    padding = {
        doc_id: (generate_text(doc_id, 230 + doc_id), generate_text(-doc_id - 100, 30))
        for doc_id in cases
    }
    docs = [
        (doc_id, " ".join([padding[doc_id][0], *words, padding[doc_id][1]]))
        for doc_id, (words, _) in cases.items()
    ]
    rows = remove_repeated_passages(make_df(spark, DOCS_SCHEMA, docs)).collect()
    assert {row.doc_id: row.removed_words for row in rows} == {
        doc_id: removed for doc_id, (_, removed) in cases.items()
    }
    assert all(
        row.text == " ".join(padding[row.doc_id]) for row in rows if row.removed_words
    )


def test_finds_exact_duplicate_when_earlier_fragments_share_its_min_hashes(spark):
    passage = generate_words(0, 70)
    texts = {
        start: f"{generate_text(start + 1, 50)} {' '.join(passage[start : start + 25])}"
        for start in range(60)
    }
    texts |= dict.fromkeys([100, 101], " ".join(passage))
    changed_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, texts.items())
    ).filter("removed_words > 0")
    assert bag(changed_df) == [(101, "", 70, ((0, 70, 100),))]


def test_finds_near_duplicates_when_earlier_fragments_share_their_min_hashes(spark):
    texts, expected = {}, []
    for base_id, (inserted, num_deleted) in {
        1000: (["changed"], 1),
        2000: (["added"], 0),
        3000: ([], 1),
    }.items():
        passage = generate_words(base_id, 70)
        for start in range(66):
            prefix = generate_text(base_id + start + 1, 50)
            suffix = generate_text(base_id + start + 501, 50)
            texts[base_id + start] = " ".join(
                [prefix, *passage[max(start - 15, 0) : start + 20], suffix]
            )
        edited = [*passage[:35], *inserted, *passage[35 + num_deleted :]]
        texts |= {base_id + 100: " ".join(passage), base_id + 101: " ".join(edited)}
        expected.append(
            (base_id + 101, "", len(edited), ((0, len(edited), base_id + 100),))
        )
    changed_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, texts.items())
    ).filter("removed_words > 0")
    assert bag(changed_df) == bag(expected)


@pytest.mark.parametrize(
    "slots, values", [((15, 35), 400), ((7, 14, 21, 28, 35, 42), 3)]
)
def test_removes_templated_text_similar_to_any_earlier_instance(
    foreign_spark, slots, values
):
    template = generate_words(0, 50)
    rng = random.Random(0)
    texts = {}
    for doc_id in range(300):
        words = [
            f"{word}{rng.randrange(values)}" if pos in slots else word
            for pos, word in enumerate(template)
        ]
        texts[doc_id] = " ".join(words)
    rows = remove_repeated_passages(
        make_df(foreign_spark, DOCS_SCHEMA, texts.items()).repartition(3)
    ).collect()
    assert_sound_and_complete(rows, texts)
    assert {
        (row.doc_id, pos) for row in rows for pos in get_removed_positions(row)
    } == find_near_duplicate_positions(texts)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_overlapping_passages_share_tokens_and_shuffle_files_are_cleaned_up(
    spark, monkeypatch
):
    words = generate_words(0, 1000)
    rng = random.Random(0)
    texts = {
        n: " ".join(f"{word}{n}" if rng.random() < 0.02 else word for word in words)
        for n in range(20)
    }
    existing_files = list_shuffle_files(spark)
    token_row_counts = []
    leaked_files = set()

    def materialize_spy(df):
        materialized_df = materialize(df)
        deadline = time.monotonic() + 5
        # Poll because Spark deletes shuffle files asynchronously.
        while (
            files := list_shuffle_files(spark) - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        leaked_files.update(files)
        if "tokens" in materialized_df.columns:
            token_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(passage_join, "materialize", materialize_spy)
    assert_sound_and_complete(
        remove_repeated_passages(make_df(spark, DOCS_SCHEMA, texts.items())).collect(),
        texts,
    )
    assert 0 < max(token_row_counts) < len(texts) * len(words) / 4
    assert not leaked_files


def test_finds_all_exact_duplicates_in_highly_repetitive_texts(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 6 + seed) for seed in range(4)]
    texts = {doc_id: "\n".join(rng.choices(lines, k=14)) for doc_id in range(200)}
    for doc_id in range(200, 260, 2):
        texts |= {
            doc_id: f"{generate_text(doc_id, 11)} " * 5,
            doc_id + 1: "x " + f"{generate_text(doc_id, 11)} " * 5,
        }
    assert_sound_and_complete(
        remove_repeated_passages(make_df(spark, DOCS_SCHEMA, texts.items())).collect(),
        texts,
    )


def test_common_passage_links_are_bounded_and_independent_of_partitioning(
    spark, foreign_spark
):
    common = generate_text(0, 60)
    rng = random.Random(0)
    ids = rng.sample(range(1, 999), 400)
    texts = {
        n: f"{generate_text(n, 20)} {n} {common} {n} {generate_text(n + 5000, 20)}"
        for n in ids
    }
    links_df = link_to_first_windows(
        make_df(spark, "id long, text string", texts.items()).repartition(5), 5, 46, 8
    )
    assert links_df.count() < 400 * 8 * 4 and links_df.agg(mode("source_id")).first()[
        0
    ] == min(texts)
    repartitioned_links_df = link_to_first_windows(
        make_df(spark, "id long, text string", texts.items()).repartition(40), 5, 46, 8
    )
    assert bag(links_df) == bag(repartitioned_links_df)
    rows = remove_repeated_passages(
        with_task_failures(
            make_df(foreign_spark, DOCS_SCHEMA, texts.items()).repartition(5)
        )
    ).collect()
    assert_sound_and_complete(rows, texts)
    assert sorted(row.removed_words for row in rows) == [0] + [60] * 399


def test_handles_edge_case_rows_and_column_collisions(spark):
    text = generate_text(1, 55)
    long_text = generate_text(2, 60_000)
    cases = [
        (None, text, text),
        (1, text, text),
        (1, text, text),
        (2, text, ""),
        (2, text, ""),
        (2, "other", "other"),
    ]
    cases += [
        (3, None, None),
        (4, long_text, long_text),
        (5, f"é {long_text} ß", "é ß"),
    ]
    cases += [(6, "la " * 900, "la " * 900), (7, "la " * 70, "")]
    cases += [
        (-i, edge_case, edge_case) for i, edge_case in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs_df = make_df(spark, f"{DOCS_SCHEMA}, row string", cases).withColumns(
        {"passages": lit(1), "id": lit(None).cast("int")}
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "row",
        "id",
        "removed_words",
        "passages",
    ]
    assert bag(deduped_df.select("doc_id", "text", "row")) == bag(
        (doc_id, expected, expected) for doc_id, _, expected in cases
    )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert remove_repeated_passages(make_df(spark, DOCS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        PassageRule(words=3)

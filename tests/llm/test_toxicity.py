"""Test the toxicity model's held-out accuracy and the patterns its features capture."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.queries import document_toxicity
from tallyworks.llm.texts import Words
from tallyworks.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    generate_words,
    read_table_rows,
)
from tests.support import data_folder, make_df, settings

LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic insults: a unigram, a bigram of harmless words, and a skip-gram."""
    rng = random.Random(0)
    clean_words = [*generate_words(0, 200), *["soggy", "turnip", "go", "away"] * 2]
    insults = ["Grobnik!", "soggy turnip", "go {} away"]

    def make_text(insult: str) -> str:
        words = rng.choices(clean_words, k=41)
        return " ".join([*words[:20], insult.format(words[20]), *words[21:]])

    rows = [(make_text(insults[i % 3]), 1) for i in range(300)] + [
        (make_text(""), 0) for _ in range(1200)
    ]
    return fit_toxicity_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, 0), ("grobnik", None), ("grobnik", 7)],
        )
    )


def score_texts(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(
            make_df(spark, "text string", zip(texts)), model
        ).collect()
    ]


def test_classifies_held_out_documents_accurately(spark):
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_table_rows("sf0.1", "labels")
    }
    rows = document_toxicity(spark, data_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.9 and np.mean(clean_preds) < 0.01


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    assert (
        min(score_texts(spark, model, "«GROBNIK»…", "you soggy turnip", "go far away"))
        > 0.7
    )
    assert (
        max(score_texts(spark, model, "turnip soggy", "away far go", "soggy", "turnip"))
        < 0.3
    )
    assert len(model.weights) < 100


def test_flags_unseen_inflections_unless_stem_frequency_is_low(spark):
    # The synthetic insult is the stem "grübn" plus any suffix. Clean texts contain it once.
    rng = random.Random(1)
    clean_words = generate_words(1, 300)
    suffixes = iter(generate_words(2, 1000))

    def make_text(num_insults: int, num_clean: int = 100) -> str:
        words = rng.choices(clean_words, k=num_clean) + [
            f"grübn{next(suffixes)}" for _ in range(num_insults)
        ]
        return " ".join(rng.sample(words, len(words)))

    rows = [(make_text(4), 1) for _ in range(100)] + [
        (make_text(1), 0) for _ in range(400)
    ]
    stem_model = fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    frequent_score, single_score, diluted_score = score_texts(
        spark, stem_model, make_text(3), make_text(1), make_text(3, 5000)
    )
    assert max(single_score, diluted_score) < 0.3 < 0.7 < frequent_score


@pytest.mark.parametrize("length", [1, 4, 6])
def test_stem_length_is_measured_in_characters(length):
    def decode_words(words: Words) -> list[list[str]]:
        decoded = [
            words.data[start:end].tobytes().decode()
            for start, end in zip(words.starts, words.ends)
        ]
        return [decoded[start:end] for start, end in pairwise(words.offsets)]

    words = Words.of_letters(pa.array([*EDGE_CASE_TEXTS, "end"]))
    [stems] = words.stems([length])
    assert decode_words(stems) == [
        [word[:length] for word in text if len(word) >= length]
        for text in decode_words(words)
    ]


def test_label_table_and_label_column_produce_same_model(spark):
    # The insult is made up for the test.
    rows = [
        (n, generate_text(n % 50, 20) + " grobnik" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(200)
    ]
    rows += [(200, None, 0), (201, "grobnik", None), (None, "grobnik", None)]
    docs_df = make_df(spark, "doc_id long, text string, toxic int", rows * 2)
    edge_case_labels = [(0, 0), (1, 7), (None, 1), (999, 1)]
    labels_df = make_df(
        spark,
        "doc_id int, toxic int",
        [(doc_id, toxic) for doc_id, _, toxic in rows] + edge_case_labels,
    )
    expected = fit_toxicity_model(docs_df, sample_rows=20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        colliding_df = docs_df.selectExpr(
            "doc_id", "text", "0 AS toxic", "1 AS draw", "2 AS id"
        )
        actual = fit_toxicity_model(colliding_df, sample_rows=20, labels=labels_df)
    assert len(actual.weights) > 0 and actual.intercept == expected.intercept
    assert dict(zip(actual.features, actual.weights)) == dict(
        zip(expected.features, expected.weights)
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 100_000)
    clean_score, toxic_score = score_texts(
        spark, model, long_text, f"{long_text} grobnik"
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_handles_edge_case_texts_and_column_collisions(spark, model):
    docs_df = make_df(
        spark,
        "text string, score int, row int",
        [(text, 7, None) for text in [None, *EDGE_CASE_TEXTS * 2]],
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == ["text", "row", "score", "predicted"]
    assert [tuple(row)[1:] for row in scored_df.collect()] == [
        (None, *score_texts(spark, model, ""), 0)
    ] * docs_df.count()
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0.5), ([("a", 0), ("b", 0)], 0.25), ([("", 0), (None, 1)], 0.5)],
)
def test_predicts_class_prior_when_training_data_has_no_signal(spark, rows, share):
    model = fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert score_texts(spark, model, "a", None) == pytest.approx([share] * 2, abs=0.1)

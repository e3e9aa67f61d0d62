"""Tests for language identification: held-out accuracy and out-of-distribution rejection."""

import zlib

import numpy as np
import pytest

from tallyworks.llm.language import fit_language_model, identify_language
from tallyworks.llm.queries import document_languages
from tallyworks.llm.sampling import ClassSize, sample_per_label, sampling_columns
from tallyworks.llm.tables import read_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import bag, data_folder, make_df

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows("sf0.01", "documents")
    }
    rows = document_languages(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_out_of_distribution_texts_are_rejected_but_still_get_predictions(spark):
    model = fit_language_model(read_documents(spark, data_folder("sf0.001")))
    ood_texts = [
        generate_text(1, 200, "абвгдежзиклмн"),
        generate_text(2, 200, "qxzjkwvyfgb"),
        "你好世界" * 50,
    ]
    rows = identify_language(
        make_df(spark, DOCS_SCHEMA, enumerate(ood_texts)), model
    ).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in rows)


def test_multi_script_language_gets_centroids_for_each_script(spark):
    scripts = [("abcde", "x"), ("абвгд", "x"), ("vwxyz", "y")]
    docs = [
        (generate_text(seed, 200, alphabet), lang)
        for alphabet, lang in scripts
        for seed in range(20)
    ]
    model = fit_language_model(
        make_df(
            spark, LABELLED_SCHEMA, [*docs, (None, "z"), ("12", "z"), ("abc", None)]
        )
    )
    test_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(generate_text(99, 50_000, alphabet), lang) for alphabet, lang in scripts],
    )
    assert set(model.languages) == {"x", "y"}
    assert all(
        row.lang_pred == row.lang and row.score > 0.95
        for row in identify_language(test_df, model).collect()
    )


def test_mislabelled_outliers_get_no_centroid(spark):
    docs = [
        (generate_text(seed, 100, "abcde" if seed > 2 else "vwxyz"), "x")
        for seed in range(100)
    ]
    predictions = identify_language(
        df := make_df(spark, LABELLED_SCHEMA, docs), fit_language_model(df)
    )
    assert bag(predictions.filter("rejected").select("text", "lang")) == bag(docs[:3])


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    model = fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [("one two", "b"), ("one two", "a"), ("one two", "a")],
        )
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, None, "12 ½ … 😀 \u0301"]
    predictions = identify_language(
        make_df(
            spark, "text string, score int, row int", [(text, 7, 8) for text in texts]
        ),
        model,
    )
    assert predictions.columns == [
        "text",
        "row",
        "lang_pred",
        "score",
        "rejected",
    ] and predictions.count() == len(texts)
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == "a" if has_letter else row[2:] == ("und", 0.0, True)


def test_handles_empty_inputs_and_enforces_language_limit(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    predictions = identify_language(
        make_df(spark, DOCS_SCHEMA, [(1, "word"), (None, "")]), model
    )
    assert bag(predictions) == bag(
        [(1, "word", "und", 0.0, False), (None, "", "und", 0.0, True)]
    )
    assert identify_language(make_df(spark, DOCS_SCHEMA, []), model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 different labels"):
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]), most_languages=1
        )


def test_learns_language_with_only_duplicate_texts(spark):
    assert fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("same words", "a")] * 500), sample_rows=1
    ).languages == ["a"]


def test_sample_respects_row_and_byte_limits_when_class_sizes_are_underestimated(spark):
    rows = [
        (label, f"{i:0{width}}")
        for label, width in (("short", 4), ("long", 100))
        for i in range(500)
    ]
    class_sizes = dict.fromkeys(["short", "long"], ClassSize(1, 1, 0.0))
    labelled_df = make_df(spark, "label string, text string", rows).select(
        "*", *sampling_columns("text")
    )
    sample = sample_per_label(labelled_df, class_sizes, most_rows=50, most_bytes=1000)
    assert dict(sample.groupBy("label").count().collect()) == {"short": 50, "long": 10}

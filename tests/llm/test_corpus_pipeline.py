"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, pack_sequences, run
from tallyworks.llm.packing import assemble_sequences
from tallyworks.llm.token_ids import resolve_tokenizer_path
from tallyworks.sources.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, generate_text, read_table_rows
from tests.support import make_arrow_table, data_folder, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    docs = read_table_rows("sf0.01", "documents")
    labels = read_table_rows("sf0.01", "labels")
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    clean_ids = [
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    ]
    toxic_ids = [label["doc_id"] for label in labels if label["toxic"]]
    # Build synthetic texts from the shuffled words of clean documents.
    words = " ".join(
        doc["text"]
        for doc in docs
        if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    ).split()
    random.Random(0).shuffle(words)
    original = " ".join(words[:3000])
    overlapping = " ".join([*words[3000:3100], *words[500:560], *words[3100:3200]])
    synthetic_texts = {
        -9: None,
        -8: "",
        -7: "12 34",
        -6: generate_text(0, 99, "абвгдеж"),
        5000: original,
        5001: f"{original} the",
    }
    synthetic_texts |= {
        5002: overlapping,
        5003: " ".join(words[900:990]),
        None: " ".join(words[3200:3300]),
    }
    rows = docs + [
        {"doc_id": doc_id, "text": text, "score": 1, "row": 2}
        for doc_id, text in [*synthetic_texts.items()] * 2
    ]

    df, outputs = make_df(spark, f"{DOCUMENTS_SCHEMA}, score int, row int", rows), {}
    for name, stage in STAGES:
        input_dtypes, df = df.dtypes, materialize(
            stage(spark, df, data_folder("sf0.01"))
        )
        outputs[name] = {row.doc_id: row for row in df.collect()}
        assert df.dtypes == input_dtypes or name == "best_fit_packing"

    assert synthetic_texts.keys() & outputs["language_id"].keys() == {
        5000,
        5001,
        5002,
        5003,
        None,
    }
    assert set(clean_ids) <= outputs["toxicity"].keys() and len(
        outputs["toxicity"].keys() & toxic_ids
    ) < 0.1 * len(toxic_ids)
    assert synthetic_texts.keys() & outputs["simhash_near_dedup"].keys() == {
        5000,
        5002,
        5003,
        None,
    }
    deduplicated_texts = [
        texts[doc_id] for doc_id in outputs["simhash_near_dedup"] if doc_id in texts
    ]
    assert len(deduplicated_texts) == len(set(deduplicated_texts))
    trimmed_docs = outputs["substring_dedup"]
    assert 5003 not in trimmed_docs and trimmed_docs[5000] == (
        5000,
        original,
        None,
        None,
        None,
        1,
        2,
    )
    assert (trimmed_docs[5002].text, trimmed_docs[5002].n_chars) == (
        expected_text := " ".join(words[3000:3200]),
        len(expected_text),
    )
    assert outputs["best_fit_packing"].keys() == trimmed_docs.keys()


def test_assembles_sequences_from_packing_output_alone(spark):
    texts = {
        doc_id: generate_text(doc_id, word_count)
        for doc_id, word_count in enumerate([0, 3, 40, 150, 900])
    }
    packed_df = materialize(
        pack_sequences(
            spark, make_df(spark, DOCS_SCHEMA, texts.items()), data_folder("sf0.01")
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for chunk in packed_df.orderBy("piece").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) == 1024


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int, toxic int", []),
        tmp_path / "labels.parquet",
    )
    packed_df = run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the tables directory. Every
stage except the last preserves its input columns. All stages accept an empty DataFrame, and each
stage's docstring describes how it handles edge cases.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyworks.llm.language import fit_language_model, identify_language
from tallyworks.llm.passages import remove_repeated_passages
from tallyworks.llm.queries import packed_pieces
from tallyworks.llm.rows import pack_row, pack_row_without_text, unpack_row
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.tables import read_corpus_table, read_documents
from tallyworks.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyworks.session import build_session
from tallyworks.sources.scratch import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Labels are only used for training and may be null.
    """
    classified_df = identify_language(
        pack_row(docs, text=col("text")), fit_language_model(docs)
    )
    return unpack_row(classified_df.filter(~col("rejected")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop texts that score 0.7 or more.

    A null or empty text gets the same score as a text with no informative words.
    """
    corpus_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        pack_row(docs, text=col("text")),
        fit_toxicity_model(corpus_df, labels=labels_df),
    )
    return unpack_row(scored_df.filter(col("predicted") == 0))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster linked by Hamming distances of at most 4.

    Texts without words form one cluster, duplicate rows are kept once, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that lose every word.

    Null texts, short texts and rows with a null id are left unchanged.
    """
    deduped_df = remove_repeated_passages(
        pack_row_without_text(docs, "text", doc_id=col("doc_id"))
    )
    has_removals = col("removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(has_removals, length("text")).otherwise(col("row.n_chars"))
        )
    return unpack_row(
        deduped_df.filter(~has_removals | col("text").rlike(r"\S")).select(
            row.alias("row")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks, with their token ``ids``, into 1,024-token sequences. Null text is treated as empty."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the token ids and the place of every piece"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

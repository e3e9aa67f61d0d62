"""Corpus queries with production settings. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from tallyworks.llm.exact_search import quantise_vectors, top_inner_products
from tallyworks.llm.language import fit_language_model, identify_language
from tallyworks.llm.learned_index import (
    build_index,
    nearest_neighbours,
    probes_for_recall,
    select_valid_vectors,
)
from tallyworks.llm.packing import tokenise_and_split, pack_best_fit
from tallyworks.llm.passages import remove_repeated_passages
from tallyworks.llm.sentence_pieces import encode_pieces
from tallyworks.llm.sharding import assign_shards
from tallyworks.llm.simhash import simhash_groups
from tallyworks.llm.tables import read_corpus_table, read_documents
from tallyworks.llm.token_ids import resolve_tokenizer_path
from tallyworks.llm.toxicity import fit_toxicity_model, score_toxicity

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with reference-library parity and round-trip checks."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir),
        model_path or resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return encoded_df.select(
        "doc_id", "ids", array_size("ids").alias("n_tokens"), "parity", "round_trip"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document. Return the remaining text and removed passages."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot. Shards are text-hash ranges of nearly equal byte size."""
    content = coalesce("text", lit("")).cast("binary")
    digests_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    return assign_shards(
        digests_df, num_shards, col("text_hash"), col("size"), col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_top_matches(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Return the top ``k`` inner products for each id divisible by ``query_step``, with vectors quantised to 1/64."""
    vectors = quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"), 64)
    return top_inner_products(vectors.filter(col("id") % query_step == 0), vectors, k)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_path)


def packing_manifest(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the packed position of each piece of ``docs``. A checksum replaces the ids to avoid shuffling them."""
    return pack_best_fit(
        _build_checksummed_pieces(docs, tokenizer_path).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the pieces of ``docs`` with their ``ids`` and packed positions, as input for ``assemble_sequences``."""
    return pack_best_fit(
        _build_checksummed_pieces(docs, tokenizer_path), SEQUENCE_TOKENS
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of one third of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(3, 1)
    model = fit_toxicity_model(
        docs, labels=read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word-shingle SimHash and its component's minimum id (Hamming distance <= 4)."""
    return simhash_groups(read_documents(spark, data_dir))


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Search the learned index for the ``k`` nearest neighbours of each vector with an id divisible by ``query_step``."""
    vectors = select_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    index = build_index(vectors)
    queries = vectors.filter(col("id") % query_step == 0)
    return nearest_neighbours(index, queries, k, probes_for_recall(index, queries, k))


def _build_checksummed_pieces(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    path = tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json")
    return tokenise_and_split(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold

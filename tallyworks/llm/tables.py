"""Read the corpus tables (``documents``, ``labels``, ``pages`` and ``embeddings``), stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import get_default_parallelism
from tallyworks.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are fewer partitions than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if docs.rdd.getNumPartitions() >= get_default_parallelism(spark):
        return docs
    return materialize(docs.repartition(get_default_parallelism(spark), "doc_id"))

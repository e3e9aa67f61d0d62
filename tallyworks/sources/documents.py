"""Read and write nested document collections, their numbered versions, and write-once JSON reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from tallyworks.sources import storage

# Completion marker, written last because folder renames are not atomic on object stores.
_COMPLETE = "_COMPLETE"


def scan_documents(
    spark: SparkSession,
    path: str | None,
    schema: StructType | str,
    source_format: str = "json",
    **options: str,
) -> DataFrame:
    """Read a collection with an explicit schema. Missing fields are null; malformed documents fail the read.

    To read from a document database, set ``source_format`` to its Spark connector and pass the
    connector's ``options`` instead of a path.
    """
    return (
        spark.read.format(source_format)
        .schema(schema)
        .options(**({"mode": "FAILFAST"} | options))
        .load(path)
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write documents as JSON Lines with microsecond-precision timestamps."""
    documents.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        folder
    )


def has_report(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``write_json_once`` has marked the report ``name`` as complete."""
    return storage.exists(spark, f"{folder}/{name}/{_COMPLETE}")


def write_json_once(df: DataFrame, folder: str, name: str) -> bool:
    """Write the report ``name`` unless a complete one exists; return whether it was written.

    Partial output from an interrupted write doesn't count as an existing report.
    """
    spark = df.sparkSession
    if has_report(spark, folder, name):
        return False
    staging_path = storage.new_staging_path(folder)
    write_documents(df, staging_path)
    report_path = storage.publish_folder(spark, staging_path, folder, name)
    storage.create_text(spark, f"{report_path}/{_COMPLETE}", "")
    return True


def write_collection(documents: DataFrame, folder: str) -> str:
    """Write the next version of the JSON collection in ``folder``, and return its path.

    Earlier versions are immutable, so ``documents`` may be read from one and a failed write can't corrupt them.
    """
    version = f"{max(map(int, _list_versions(documents.sparkSession, folder)), default=0) + 1:06d}"
    write_json_once(documents, folder, version)
    return f"{folder}/{version}"


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version in ``folder``, or ``folder`` itself if there is none."""
    complete_versions = (
        name
        for name in reversed(_list_versions(spark, folder))
        if has_report(spark, folder, name)
    )
    return next((f"{folder}/{name}" for name in complete_versions), folder)


def read_collection(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest version, returning the fields parsed with ``schema`` and the raw JSON as ``document``."""
    raw_df = spark.read.text(get_latest_version_path(spark, folder)).toDF("document")
    parsed_df = raw_df.withColumn(
        "fields", from_json("document", schema, {"mode": "FAILFAST"})
    )
    return parsed_df.select("fields.*", "document")


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in storage.children(spark, folder) if name.isdigit()]

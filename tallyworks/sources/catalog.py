"""Manage Parquet tables in the Spark catalog, so that other applications can query them by name."""

from pyspark.sql import DataFrame, SparkSession


def create_table_if_absent(
    spark: SparkSession, table_name: str, schema_ddl: str, location: str
) -> None:
    """``columns`` is DDL and may give defaults, as in ``"id bigint, role string DEFAULT 'user'"``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) USING parquet LOCATION :location",
        args={"name": table_name, "location": location},
    )


def add_column_if_absent(
    spark: SparkSession, table_name: str, column: str, definition: str
) -> bool:
    """Add a column such as ``boolean DEFAULT false``; return whether it was missing.

    No file is rewritten: rows stored before the change read as the default.
    """
    if column.lower() in (
        existing.lower() for existing in spark.table(table_name).columns
    ):
        return False
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ADD COLUMN `{column}` {definition}",
        args={"name": table_name},
    )
    return True


def append_by_name(df: DataFrame, table_name: str) -> None:
    """Append rows, matching columns by name. Columns missing from ``df`` use the table's defaults."""
    df.sparkSession.sql(
        "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
        args={"name": table_name},
        rows=df,
    )

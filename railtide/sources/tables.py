"""Readers for the input tables, stored under one directory as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from railtide.sources.schemas import TABLES, to_ddl

BATCH_BYTES = 100 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily demand history per corridor, the input for features, models and the dashboard."""
    return read_table(spark, folder, "daily_demand")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read a table as a streaming file source.

    A backlog is split into micro-batches of about ``batch_bytes``, which limits reprocessing after a restart.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame from another source (JDBC, CSV, job output) to the named table's schema."""
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in TABLES[name].items()
        )
    )

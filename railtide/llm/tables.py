"""Read corpus tables stored in a single directory as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

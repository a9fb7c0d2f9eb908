"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

"""Writing job results as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmine.session import run_folder


def write_table(df: DataFrame, name: str, out: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``out`` (or a fresh run folder named after ``name``), replacing
    what was there, and return the written table read back.

    Overwriting makes a rerun idempotent: the same input gives the same table,
    never a second copy of its rows.
    """
    spark = df.sparkSession
    path = out or run_folder(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)

"""Streaming readers over folders of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.streaming.storage import is_directory

BATCH_BYTES = 1 << 38


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a file stream.

    The table may be a folder of part files (new files become new input) or a
    single file, which is picked out of its folder with a glob filter since a
    file stream needs a folder. A micro-batch takes at most ``max_files_per_trigger``
    files if given, else files of up to ``BATCH_BYTES``, so that a long backlog is
    worked off in steps.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)

"""Lines of text files with their place in the file.

A text file carries no line numbers, and a large one is read in several splits at
once. The lines of a split are numbered as they are read; the number of lines in
the splits before it then gives the rest. Only one count per split is shuffled, and
no line is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.sources.catalog import bounded_broadcast

SPLIT = ["file_uri", "split_start"]


def with_split(text: DataFrame) -> DataFrame:
    """``value`` of a text source with the file and split it comes from."""
    return text.select(
        "value", F.col("_metadata.file_path").alias("file_uri"), F.col("_metadata.file_block_start").alias("split_start")
    )


def relative_path(uri: Column, folder: str) -> Column:
    """The path of a file below ``folder``, without URI escapes."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    below = folder.rstrip("/").split("://")[-1].removeprefix("file:")
    return F.substring_index(path, f"{below}/", -1) if below else path


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``file_path, line_no, line``.

    LF, CR or CR LF ends a line. ``line_no`` counts from 1 within the file, blank lines
    included, and is the same however files are split. ``file_path`` is relative to
    ``folder``.
    """
    text = spark.read.option("recursiveFileLookup", True).text(folder)
    rows = with_split(text).withColumn("row", F.monotonically_increasing_id())
    splits = rows.groupBy(*SPLIT).agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_uri").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return rows.join(bounded_broadcast(splits), SPLIT).select(
        relative_path(F.col("file_uri"), folder).alias("file_path"),
        (F.col("before") + F.col("row") - F.col("first_row") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )

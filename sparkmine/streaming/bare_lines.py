"""Landing a feed of bare integer lines, numbered in arrival order.

The lines carry no positions, so a line's place in the feed is all there is to tell
it by. Files lie in one folder per stream, ``stream_id=<id>/``, and are read in the
order they arrive, by path where several come at once. Each micro-batch counts the
valid lines of every split and stream; the counts of earlier splits and batches are
the offset at which a split's numbers start. Batches are written by id, so a batch
that is replayed after a failure gets the same numbers again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.parsing import integer_item
from sparkmine.session import run_folder
from sparkmine.sources.text_lines import SPLIT, with_split
from sparkmine.streaming.storage import BatchLog

ITEM = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("pos", T.LongType()), T.StructField("item", T.LongType()),
])
COUNT = T.StructType([T.StructField("stream_id", T.LongType()), T.StructField("n", T.LongType())])
REJECT = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("file_uri", T.StringType()), T.StructField("value", T.StringType()),
])


class BareLineIngest:
    """Numbers the valid lines of every stream from 0 without gaps; sets the others aside."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def items(self) -> DataFrame:
        return self.log.read("items", ITEM).drop("batch_id")

    def rejects(self) -> DataFrame:
        return self.log.read("rejects", REJECT).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stream = F.regexp_extract("file_uri", r"stream_id=(-?\d+)/", 1).try_cast("bigint")
        lines = batch.withColumns({
            "row": F.monotonically_increasing_id(), "stream_id": stream, "item": integer_item("value"),
        }).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.log.write(lines.where("item is null").select("stream_id", "file_uri", "value"), "rejects", batch_id)
            valid = lines.where("item is not null")
            landed = self.log.read("counts", COUNT, before=batch_id).groupBy("stream_id").agg(F.sum("n").alias("landed"))
            earlier = Window.partitionBy("stream_id").orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)
            splits = valid.groupBy("stream_id", *SPLIT).agg(F.count(F.lit(1)).alias("n"))
            starts = splits.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(landed, "stream_id", "left")
            rank = F.row_number().over(Window.partitionBy("stream_id", *SPLIT).orderBy("row"))
            numbered = valid.withColumn("rank", rank).join(starts, ["stream_id", *SPLIT]).select(
                "stream_id", (F.coalesce("landed", F.lit(0)) + F.col("start") + F.col("rank") - 1).alias("pos"), "item"
            )
            self.log.write(numbered, "items", batch_id)
            self.log.write(splits.groupBy("stream_id").agg(F.sum("n").alias("n")), "counts", batch_id)
        finally:
            lines.unpersist()


def ingest_bare_item_lines(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land what has arrived below ``folder`` so far: ``stream_id, pos, item``.

    Calling again with the same ``root`` goes on where the last run stopped.
    """
    root = root or run_folder(spark, "ingest_bare_item_lines")
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ingest = BareLineIngest(spark, root)
    query = (
        with_split(reader.text(folder)).writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest.items()

"""Running item counts per stream and hour of sending, corrected by late arrivals.

Spark's keyed state does the work: one state remembers every position seen, so a
repeated delivery counts once whenever it comes, and one holds the count of each
stream, hour and item. There is no watermark, since an occurrence belongs to the
hour it was sent in however late it arrives. Both states are spread over all
tasks by their keys. For long logs set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider, which keeps them on disk.

Each micro-batch writes the counts it changed. The newest value of each count is
the result, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.parsing import integer_item
from sparkmine.session import run_folder
from sparkmine.sources.items import stream_settings
from sparkmine.sources.tables import read_table
from sparkmine.streaming.sources import table_stream
from sparkmine.streaming.storage import BatchLog

HOUR_COUNT = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("item", T.LongType()), T.StructField("freq", T.LongType()),
])
KEY = ["stream_id", "hour", "item"]


def hourly_item_counts(spark: SparkSession, item_events: DataFrame, root: str) -> DataFrame:
    """Count the stream ``item_events`` up to its present end: ``stream_id, hour, item, freq``.

    Calling again with the same ``root`` goes on from there with what has arrived since.
    """
    log = BatchLog(spark, root)
    counts = (
        item_events.select("stream_id", "seq", integer_item("payload").alias("item"), "sent_at")
        .where(F.col("item").isNotNull())
        .dropDuplicates(["stream_id", "seq"])
        .groupBy("stream_id", F.window("sent_at", "1 hour").alias("span"), "item")
        .agg(F.count(F.lit(1)).alias("freq"))
        .select("stream_id", F.col("span.start").alias("hour"), "item", "freq")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: log.write(changed, "hour_counts", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.read("hour_counts", HOUR_COUNT).groupBy(*KEY).agg(F.max_by("freq", "batch_id").alias("freq"))


def stream_hourly_frequent_items(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per stream and hour of sending, the items that make up at least a phi share of that hour."""
    events = table_stream(spark, tables_dir, "item_events", max_files_per_trigger)
    counts = hourly_item_counts(spark, events, root or run_folder(spark, "stream_hourly_frequent_items"))
    settings = stream_settings(read_table(spark, tables_dir, "item_streams")).select("stream_id", "phi")
    totals = counts.groupBy("stream_id", "hour").agg(F.sum("freq").cast("long").alias("total")).join(settings, "stream_id")
    return (
        counts.join(totals, ["stream_id", "hour"]).where(F.col("freq") >= F.col("phi") * F.col("total"))
        .select(*KEY, "freq", "total")
    )

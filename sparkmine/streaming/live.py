"""Frequent-item report over a live feed, taking each stream's first n arrivals.

A live feed has no end, so a stream's sample is its first ``n_items`` valid
deliveries in arrival order (``received_at``, then position), and the job
stops once every stream has that many, however long the feed pauses before
that. Only a feed that its producer has closed ends a run early. Each
micro-batch ranks only the arrivals a stream still needs, continuing from the
count already landed, and lands them with their arrival index (idempotent per
batch id; positions already landed are skipped). Samplers draw on the arrival
index, so the report reads like a run over the first n arrivals.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.geometry import col_
from sparkmine.functions.parsing import integer_item
from sparkmine.operators.selection import dense_bucket, smallest_per_group
from sparkmine.streaming.storage import BatchLog

ARRIVAL = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
# Arrival times are grouped into buckets of 2**16 microseconds for ranking.
ARRIVAL_BUCKET_MICROS = 1 << 16


def wall_micros(moment) -> Column:
    """Microseconds of a zoneless time since 1970, whatever the session's time zone.

    A cast to a timestamp with zone would misorder times around a change of the clocks.
    """
    gap = col_(moment) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(u), gap) for u in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("long")


class LiveArrivals:
    """Lands the first ``n_items`` valid arrivals of every catalogued stream."""

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.root = root
        self.settings = settings
        self.landed_rows = 0

    def arrivals(self, before: int | None = None) -> DataFrame:
        return self.log.read("arrivals", ARRIVAL, before=before).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = self.arrivals(before=batch_id)
        have = landed.groupBy("stream_id").agg(F.count(F.lit(1)).alias("have"))
        need = (
            self.settings.select("stream_id", "n_items").join(have, "stream_id", "left")
            .withColumn("have", F.coalesce("have", F.lit(0)))
            .withColumn("_need", F.col("n_items") - F.col("have"))
            .where(F.col("_need") > 0)
        )
        rows = (
            batch.select("stream_id", "seq", "received_at", integer_item("payload").alias("item"))
            .where(F.col("item").isNotNull())
            .dropDuplicates(["stream_id", "seq"])
            .join(landed.select("stream_id", "seq"), ["stream_id", "seq"], "left_anti")
            .join(need, "stream_id")
        ).persist(StorageLevel.MEMORY_AND_DISK)  # counted, then ranked
        taken = smallest_per_group(
            rows, ["stream_id"], dense_bucket(wall_micros("received_at"), ARRIVAL_BUCKET_MICROS), ["received_at", "seq"], "_need",
            rank_col="_rank",
        ).select("stream_id", "seq", (F.col("have") + F.col("_rank") - 1).alias("arrival"), "item", "received_at")
        taken = taken.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.log.write(taken, "arrivals", batch_id)
        finally:
            taken.unpersist()
            rows.unpersist()

    def full(self) -> bool:
        have = self.arrivals().groupBy("stream_id").agg(F.count(F.lit(1)).alias("have"))
        short = self.settings.join(have, "stream_id", "left").where(
            F.coalesce("have", F.lit(0)) < F.col("n_items")
        )
        return short.limit(1).count() == 0

    def run(self, stream: DataFrame, poll_seconds: float = 1.0, closed: Callable[[], bool] = lambda: False) -> None:
        """Process the feed until every stream is full, then stop although it goes on.

        Pauses of any length are waited out. Where some stream may never fill, ``closed``
        tells whether the producer has ended the feed; the run then ends once everything
        delivered is processed. Calling again with the same ``root`` resumes.
        """
        self.done = self.full()

        def process(batch: DataFrame, batch_id: int) -> None:
            if not self.done:
                self.process(batch, batch_id)
                self.done = self.full()

        if self.done:
            return
        query = (
            stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(processingTime=f"{poll_seconds} seconds")
            .start()
        )
        try:
            while not self.done and not query.awaitTermination(poll_seconds):
                if closed():
                    query.processAllAvailable()
                    break
        finally:
            query.stop()


def live_stop_report(live: LiveArrivals) -> DataFrame:
    """Per stream: arrivals taken, when it filled, distinct items and frequent ones among them.

    ``full_at`` is the arrival time of the ``n_items``-th occurrence, null if it never
    came. Streams without arrivals report zeros.
    """
    last = F.max(F.when(F.col("arrival") == F.col("n_items") - 1, F.col("received_at")))
    taken = live.arrivals().join(live.settings, "stream_id")
    totals = taken.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_taken"), last.alias("full_at"))
    items = taken.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("freq"))
    frequent = F.col("freq") >= F.col("phi") * F.col("n_taken")
    per_stream = (
        items.join(totals.select("stream_id", "n_taken"), "stream_id").join(live.settings.select("stream_id", "phi"), "stream_id")
        .groupBy("stream_id").agg(F.count(F.lit(1)).alias("distinct_items"), F.count(F.when(frequent, 1)).alias("n_frequent"))
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("distinct_items", "n_frequent")]
    return live.settings.select("stream_id").join(totals, "stream_id", "left").join(per_stream, "stream_id", "left").select(
        "stream_id", F.coalesce("n_taken", F.lit(0)).cast("long").alias("n_taken"), "full_at", *counts
    )

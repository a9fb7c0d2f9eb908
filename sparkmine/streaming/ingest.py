"""Exactly-once landing of item deliveries, with per-batch summary state.

Each micro-batch:

1. validates payloads; invalid positions go to the ``rejects`` quarantine;
2. drops positions a stream can no longer use: once a stream has ``n_items``
   landed occurrences in blocks up to ``b`` (blocks of 65,536 positions),
   nothing beyond block ``b`` can enter its first-``n`` prefix;
3. removes positions already landed by earlier batches (an anti-join that reads
   only the range of positions the batch touches) and lands the rest in ``occurrences``;
4. appends summary state computed from the fresh occurrences only: counts per
   block, counts per item and block, the earliest sticky admission per item
   and block, and the reservoir candidates of each block.

All outputs are per-batch folders overwritten on replay, so a restart at any
point neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.parsing import integer_item
from sparkmine.functions.random import RESERVOIR_TAG, STICKY_TAG, uniform_draw
from sparkmine.operators import frequent as fq
from sparkmine.operators.selection import dense_bucket, smallest_per_group, uniform_bucket
from sparkmine.streaming.storage import BatchLog

OCCURRENCE = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("block", T.LongType()),
])
# Blocks per folder of landed occurrences: 2**28 positions.
FOLDER_BLOCKS = 1 << 12
REJECT = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
])
BLOCK_COUNT = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("block", T.LongType()), T.StructField("n", T.LongType()),
])
ITEM_BLOCK = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("block", T.LongType()),
    T.StructField("item", T.LongType()), T.StructField("freq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])
ADMISSION = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("block", T.LongType()),
    T.StructField("item", T.LongType()), T.StructField("first_seq", T.LongType()),
])
CANDIDATE = T.StructType([
    T.StructField("stream_id", T.LongType()), T.StructField("block", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("item", T.LongType()),
])


class ItemEventIngest:
    """The micro-batch step shared by all item-stream jobs.

    ``settings`` has ``stream_id, n_items, phi, epsilon, delta`` per stream; with
    ``cut`` false every position is landed (no first-``n`` cut), as a plain
    ingestion job wants. ``seed`` drives the sampler state.
    """

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame, cut: bool = True, seed: int = 42):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.settings = settings
        self.cut = cut
        self.seed = seed

    # -------------------------------------------------------------- reading
    def occurrences(self) -> DataFrame:
        return self._landed().drop("batch_id", "span")

    def _landed(self, before: int | None = None) -> DataFrame:
        return self.log.read("occurrences", OCCURRENCE, before=before, partition_by=["span"])

    def rejects(self) -> DataFrame:
        return self.log.read("rejects", REJECT).drop("batch_id").dropDuplicates(["stream_id", "seq"])

    def block_counts(self, before: int | None = None) -> DataFrame:
        raw = self.log.read("blocks", BLOCK_COUNT, before=before)
        return raw.groupBy("stream_id", "block").agg(F.sum("n").alias("n"))

    def item_blocks(self) -> DataFrame:
        raw = self.log.read("item_blocks", ITEM_BLOCK)
        return raw.groupBy("stream_id", "block", "item").agg(
            F.sum("freq").alias("freq"), F.max("last_seq").alias("last_seq")
        )

    def admissions(self) -> DataFrame:
        raw = self.log.read("admissions", ADMISSION)
        return raw.groupBy("stream_id", "block", "item").agg(F.min("first_seq").alias("first_seq"))

    def candidates(self) -> DataFrame:
        return self.log.read("candidates", CANDIDATE).drop("batch_id")

    # ------------------------------------------------------------- one batch
    def _usable_blocks(self, batch_id: int) -> DataFrame:
        """Per stream, the last block that can still hold prefix positions."""
        counts = self.block_counts(before=batch_id).join(self.settings.select("stream_id", "n_items"), "stream_id")
        upto = Window.partitionBy("stream_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
        return (
            counts.withColumn("cum", F.sum("n").over(upto))
            .where(F.col("cum") >= F.col("n_items"))
            .groupBy("stream_id")
            .agg(F.min("block").alias("last_block"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("stream_id", "seq", "payload", "sent_at", "received_at").withColumn(
            "item", integer_item("payload")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(rows, batch_id)
        finally:
            rows.unpersist()

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(
            rows.where(F.col("item").isNull()).select("stream_id", "seq", "payload").dropDuplicates(["stream_id", "seq"]),
            "rejects", batch_id,
        )
        valid = (
            rows.where(F.col("item").isNotNull())
            .select("stream_id", "seq", "item", "sent_at", "received_at")
            .dropDuplicates(["stream_id", "seq"])
            .withColumn("block", dense_bucket("seq"))
            .withColumn("span", F.floor(F.col("block") / FOLDER_BLOCKS))
        )
        if self.cut:
            bounds = self._usable_blocks(batch_id)
            valid = valid.join(self.settings.select("stream_id"), "stream_id", "left_semi")
            valid = valid.join(bounds, "stream_id", "left").where(
                F.col("last_block").isNull() | (F.col("block") <= F.col("last_block"))
            ).drop("last_block")
        valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The folders and the file statistics of ``seq`` keep the search to where the batch lands.
            touched = valid.agg(*[f(c) for c in ("span", "seq") for f in (F.min, F.max)]).first()
            landed = (
                self._landed(before=batch_id)
                .where(F.col("span").between(*map(F.lit, touched[:2])) & F.col("seq").between(*map(F.lit, touched[2:])))
                .select("stream_id", "seq")
            )
            fresh = valid.join(landed, ["stream_id", "seq"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.log.write(fresh, "occurrences", batch_id, partition_by=["span"])
                self._write_state(fresh, batch_id)
            finally:
                fresh.unpersist()
        finally:
            valid.unpersist()

    def _write_state(self, fresh: DataFrame, batch_id: int) -> None:
        log = self.log
        log.write(fresh.groupBy("stream_id", "block").agg(F.count(F.lit(1)).alias("n")), "blocks", batch_id)
        log.write(
            fresh.groupBy("stream_id", "block", "item").agg(
                F.count(F.lit(1)).alias("freq"), F.max("seq").alias("last_seq")
            ),
            "item_blocks", batch_id,
        )
        if not self.cut:
            return
        drawn = fresh.join(self.settings, "stream_id")
        admitted = drawn.where(uniform_draw(self.seed, STICKY_TAG, "seq") < fq.sticky_rate())
        log.write(
            admitted.groupBy("stream_id", "block", "item").agg(F.min("seq").alias("first_seq")),
            "admissions", batch_id,
        )
        with_draw = drawn.withColumns({"_u": uniform_draw(self.seed, RESERVOIR_TAG, "seq"), "_m": fq.reservoir_size()})
        picked = smallest_per_group(with_draw, ["stream_id", "block"], uniform_bucket("_u"), ["_u", "seq"], "_m")
        log.write(picked.select("stream_id", "block", "seq", "item"), "candidates", batch_id)

    # ----------------------------------------------------------------- run
    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Drain everything available now, one micro-batch at a time, then stop."""
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

"""Frequent items of a stream's first ``n`` positions from a summary of bounded size.

Nothing of the feed is kept but three small tables, rewritten with every
micro-batch:

* ``seen``: the positions read so far, as ranges. Arrivals are merged into the
  ranges of their block of 65,536 positions; blocks read in full join into long
  runs. A stream delivered without gaps is one run and one open range, however
  long it is.
* ``parts``: occurrences counted per part of the stream. Positions below
  ``n_items`` are in the prefix whatever arrives later and form one part.
  Invalid payloads leave room for later positions, which are counted in parts of
  ``epsilon * n_items / 4`` positions, up to the part where the prefix ends.
* ``counters``: a Misra-Gries summary per part with ``2 / epsilon`` counters.

An estimate is the sum over the parts that lie wholly in the prefix. The counters
lose at most ``epsilon / 2`` of the prefix, leaving out the part where it ends
at most ``epsilon / 4``, so every estimate is at most ``epsilon * t`` too low and
never too high. Positions count from 0.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.parsing import integer_item
from sparkmine.operators.frequent import misra_gries
from sparkmine.streaming.storage import BatchLog

BLOCK_BITS = 16
SEEN = "stream_id long, lo long, hi long"
PARTS = "stream_id long, part long, n long"
COUNTERS = "stream_id long, part long, item long, est_freq long"
PART = ["stream_id", "part"]
CERTAIN = -1


def _part() -> Column:
    """The part of the stream that holds position ``seq``."""
    width = F.greatest(F.lit(1), F.floor(F.col("epsilon") * F.col("n_items") / 4))
    return F.when(F.col("seq") < F.col("n_items"), CERTAIN).otherwise(F.floor(F.col("seq") / width)).cast("long")


def _joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges with those that touch or overlap joined: ``keys, lo, hi``."""
    order = Window.partitionBy(*keys).orderBy("lo")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum(F.when(F.col("lo") <= F.col("reach") + 1, 0).otherwise(1)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.withColumn("reach", reach).withColumn("run", run)
        .groupBy(*keys, "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("run")
    )


class PrefixSummary:
    """Micro-batch step and result of the bounded summary.

    ``settings`` has ``stream_id, n_items, phi, epsilon`` per stream; other
    streams are ignored. ``root`` holds the state.
    """

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame):
        self.log = BatchLog(spark, root)
        self.settings = settings

    def state(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Table ``name`` as the last batch (before ``before``, if given) left it."""
        parts = self.log.read("parts", T.StructType.fromDDL(PARTS), before=before)
        last = parts.agg(F.max("batch_id")).first()[0]
        return self.log.read(name, T.StructType.fromDDL(schema)).where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def _filled(self, parts: DataFrame) -> DataFrame:
        """``parts`` with ``upto``, the stream's occurrences up to and including each part."""
        upto = Window.partitionBy("stream_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        return parts.withColumn("upto", F.sum("n").over(upto)).join(self.settings, "stream_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; running it again with the same id replaces its first attempt."""
        parts = self.state("parts", PARTS, batch_id)
        seen = self.state("seen", SEEN, batch_id)
        long_run = F.col("hi") - F.col("lo") >= (1 << BLOCK_BITS) - 1
        runs = seen.where(long_run)
        ends = self._filled(parts).where(F.col("upto") >= F.col("n_items")).groupBy("stream_id").agg(
            F.min("part").alias("last_part")
        )
        arrived = (
            batch.select("stream_id", "seq", integer_item("payload").alias("item"))
            .join(self.settings.select("stream_id", "n_items", "epsilon"), "stream_id")
            .select("stream_id", "seq", "item", _part().alias("part"))
            .join(ends, "stream_id", "left")
            .where(F.col("last_part").isNull() | (F.col("part") <= F.col("last_part")))
            .dropDuplicates(["stream_id", "seq"])
        )
        in_run = (arrived.stream_id == runs.stream_id) & arrived.seq.between(runs.lo, runs.hi)
        arrived = arrived.join(runs, in_run, "left_anti").select(
            "stream_id", F.col("seq").alias("lo"), F.col("seq").alias("hi"), "item", "part"
        )
        nothing = F.lit(None).cast("long")
        known = seen.where(~long_run).select("*", nothing.alias("item"), nothing.alias("part"))
        # At equal positions the known range sorts first, so that a repeated delivery finds it.
        order = Window.partitionBy("stream_id", "block").orderBy("lo", F.col("part").isNotNull())
        ranges = (
            known.unionByName(arrived).withColumn("block", F.shiftright("lo", BLOCK_BITS))
            .withColumn("reach", F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            self._write(ranges, runs, parts, batch_id)
        finally:
            ranges.unpersist()

    def _write(self, ranges: DataFrame, runs: DataFrame, parts: DataFrame, batch_id: int) -> None:
        joined = _joined(ranges.select("stream_id", "block", "lo", "hi"), ["stream_id", "block"]).drop("block")
        full = F.col("hi") - F.col("lo") == (1 << BLOCK_BITS) - 1
        all_runs = _joined(runs.unionByName(joined.where(full)), ["stream_id"])
        self.log.write(joined.where(~full).unionByName(all_runs), "seen", batch_id)

        fresh = ranges.where(
            F.col("item").isNotNull() & (F.col("reach").isNull() | (F.col("reach") < F.col("lo")))
        ).groupBy(*PART, "item").agg(F.count(F.lit(1)).alias("est_freq"))
        # Every stream has its first part from the start, so that no batch leaves an empty table.
        start = self.settings.select("stream_id", F.lit(CERTAIN).cast("long").alias("part"), F.lit(0).cast("long").alias("n"))
        added = fresh.groupBy(*PART).agg(F.sum("est_freq").alias("n"))
        kept = self._filled(
            parts.unionByName(added).unionByName(start).groupBy(*PART).agg(F.sum("n").alias("n"))
        ).where(F.col("upto") - F.col("n") < F.col("n_items")).persist(StorageLevel.MEMORY_AND_DISK)
        counted = self.state("counters", COUNTERS, batch_id).unionByName(fresh).groupBy(*PART, "item").agg(
            F.sum("est_freq").alias("freq")
        ).join(kept.select(*PART), PART, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counters = misra_gries(counted, kept.withColumn("epsilon", F.col("epsilon") / 2), PART)
            self.log.write(counters, "counters", batch_id)
            # The batch counts as done once its parts are there, so they are written last.
            self.log.write(kept.select(*PART, "n"), "parts", batch_id)
        finally:
            counted.unpersist()
            kept.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Read everything available now, one micro-batch at a time, then stop."""
        stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    def frequent(self) -> DataFrame:
        """Items whose estimate reaches ``(phi - epsilon) * t``: ``stream_id, item, est_freq``."""
        parts = self._filled(self.state("parts", PARTS))
        whole = parts.where(F.col("upto") <= F.col("n_items")).select(*PART)
        sizes = parts.groupBy("stream_id").agg(
            F.least(F.max("upto"), F.max("n_items")).alias("t"),
            (F.max("phi") - F.max("epsilon")).alias("share"),
        )
        return (
            self.state("counters", COUNTERS).join(whole, PART)
            .groupBy("stream_id", "item").agg(F.sum("est_freq").alias("est_freq"))
            .join(sizes, "stream_id").where(F.col("est_freq") >= F.col("share") * F.col("t"))
            .select("stream_id", "item", "est_freq")
        )

"""Frequent-item report over a stream of item files where every row counts.

Item bags (for example items derived from an event log) carry ``seq, item``
rows that may repeat; each row is an occurrence. The declared length ``n`` is
known up front, as sticky sampling needs it for its admission rate. Each
micro-batch lands its rows (idempotent per batch id) and appends per-batch
state: item counts, the reservoir candidates of the batch and the earliest
sticky admission per item. The union of per-batch reservoir candidates
contains the overall sample, and the earliest admission is a minimum over
batches, so the final report is the same for any batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.random import RESERVOIR_TAG, STICKY_TAG, uniform_draw
from sparkmine.operators import frequent as fq
from sparkmine.operators.selection import smallest_per_group, uniform_bucket
from sparkmine.session import run_folder
from sparkmine.streaming.storage import BatchLog

ITEM = T.StructType([T.StructField("seq", T.LongType()), T.StructField("item", T.LongType())])
COUNT = T.StructType([T.StructField("item", T.LongType()), T.StructField("freq", T.LongType())])
ADMISSION = T.StructType([T.StructField("item", T.LongType()), T.StructField("first_seq", T.LongType())])
KEY: list[str] = []


class ItemBagStream:
    """Micro-batch state for one item bag of declared length ``n``."""

    def __init__(self, spark: SparkSession, root: str, n: int, phi: float, epsilon: float, delta: float,
                 seed: int = 42):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.root = root
        self.settings = {"n_items": n, "phi": phi, "epsilon": epsilon, "delta": delta}
        self.seed = seed

    def _with_settings(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            "n_items": F.lit(self.settings["n_items"]).cast("long"),
            "phi": F.lit(self.settings["phi"]),
            "epsilon": F.lit(self.settings["epsilon"]),
            "delta": F.lit(self.settings["delta"]),
        })

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self._with_settings(batch.select(F.col("seq").cast("long"), F.col("item").cast("long"))).cache()
        try:
            self.log.write(rows.select("seq", "item"), "items", batch_id)
            self.log.write(rows.groupBy("item").agg(F.count(F.lit(1)).alias("freq")), "counts", batch_id)
            drawn = rows.withColumns({"_u": uniform_draw(self.seed, RESERVOIR_TAG, "seq"), "_m": fq.reservoir_size()})
            picked = smallest_per_group(drawn, KEY, uniform_bucket("_u"), ["_u", "seq", "item"], "_m")
            self.log.write(picked.select("seq", "item"), "candidates", batch_id)
            admitted = rows.where(uniform_draw(self.seed, STICKY_TAG, "seq") < fq.sticky_rate())
            self.log.write(admitted.groupBy("item").agg(F.min("seq").alias("first_seq")), "admissions", batch_id)
        finally:
            rows.unpersist()

    def run(self, stream: DataFrame) -> None:
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def report(self) -> DataFrame:
        """``method, item, mark`` for the exact, reservoir and sticky reports."""
        counts = self.log.read("counts", COUNT).groupBy("item").agg(F.sum("freq").alias("freq"))
        t = self.log.read("counts", COUNT).agg(F.sum("freq").alias("t"))
        sizes = self._with_settings(t)
        truth = fq.frequent(counts, sizes, KEY)
        pool = self._with_settings(self.log.read("candidates", ITEM).drop("batch_id"))
        pool = pool.withColumns({"_u": uniform_draw(self.seed, RESERVOIR_TAG, "seq"), "_m": fq.reservoir_size()})
        sample = smallest_per_group(pool, KEY, uniform_bucket("_u"), ["_u", "seq", "item"], "_m")
        first = self.log.read("admissions", ADMISSION).groupBy("item").agg(F.min("first_seq").alias("first_seq"))
        items = self.log.read("items", ITEM)
        table = (
            items.join(first, "item").where(F.col("seq") >= F.col("first_seq"))
            .groupBy("item", "first_seq").agg(F.count(F.lit(1)).alias("est_freq"))
        )
        sticky = fq.sticky_frequent(table, sizes, KEY)
        parts = [
            fq.mark_items(truth, truth, KEY).withColumn("method", F.lit("exact")),
            fq.mark_items(sample.select(*KEY, "item").distinct(), truth, KEY).withColumn("method", F.lit("reservoir")),
            fq.mark_items(sticky, truth, KEY).withColumn("method", F.lit("sticky")),
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("method", "item", "mark")


def streamed_frequent_item_marks(
    spark: SparkSession, items_dir: str, n: int, phi: float, epsilon: float, delta: float,
    seed: int = 42, root: str | None = None, files_per_batch: int = 1,
) -> DataFrame:
    """Read a folder of ``seq, item`` Parquet files as a stream and report frequent items with marks.

    Calling again with the same ``root`` resumes from its checkpoint.
    """
    root = root or run_folder(spark, "item_bag_stream")
    schema = spark.read.parquet(items_dir).select("seq", "item").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(items_dir)
    bag = ItemBagStream(spark, root, n, phi, epsilon, delta, seed)
    bag.run(stream.select("seq", "item"))
    return bag.report()

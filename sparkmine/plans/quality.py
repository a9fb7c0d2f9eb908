"""Data-quality tables: how dirty each point set and item stream is.

Late arrivals are found without sorting whole streams: positions are split
into blocks of 65,536, the earliest arrival of every later block comes from a
window over the small per-block table, and only positions of one block are
ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.geometry import is_finite
from sparkmine.functions.parsing import integer_item
from sparkmine.operators.selection import dense_bucket
from sparkmine.plans.output import write_table
from sparkmine.sources.items import payload_rejects
from sparkmine.sources.tables import read_table


def _zero_fill(base: DataFrame, parts: list[DataFrame], key: str, cols: list[str]) -> DataFrame:
    out = base
    for part in parts:
        out = out.join(part, key, "left")
    return out.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def point_set_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-D set: rows, ids, repeats, null and non-finite ids, usable points, shared coordinates."""
    points = read_table(spark, tables_dir, "points")
    sets = read_table(spark, tables_dir, "point_sets").where(F.col("dim") == 2).select("set_id")
    n_rows = points.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = points.select("set_id", "point_id", "x", "y").dropDuplicates(["point_id"])
    null = F.col("x").isNull() | F.col("y").isNull()
    usable = is_finite("x") & is_finite("y")
    per_id = ids.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(null, 1)).alias("null_ids"),
        F.count(F.when(~null & ~usable, 1)).alias("nonfinite_ids"),
        F.count(F.when(usable, 1)).alias("n_points"),
    )
    shared = (
        ids.where(usable)
        .groupBy("set_id", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .groupBy("set_id")
        .agg(F.sum("n").alias("shared_coord_points"))
    )
    table = _zero_fill(sets, [n_rows, per_id, shared], "set_id",
                       ["n_rows", "n_ids", "null_ids", "nonfinite_ids", "n_points", "shared_coord_points"])
    return table.select(
        "set_id", "n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("repeated_rows"),
        "null_ids", "nonfinite_ids", "n_points", "shared_coord_points",
    )


def point_set_quality(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The point-set quality table, written."""
    return write_table(point_set_quality_table(spark, tables_dir), "point_set_quality", out)


def late_positions(positions: DataFrame) -> DataFrame:
    """Positions received after some later position of the same stream: ``stream_id, seq``."""
    blocks = positions.withColumn("block", dense_bucket("seq"))
    # Frames grow from the end of the order (descending, preceding rows only):
    # Spark keeps a running minimum for growing frames, while a frame that
    # shrinks towards the end is recomputed for every row.
    later_in_block = (
        Window.partitionBy("stream_id", "block").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    )
    later_blocks = Window.partitionBy("stream_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    block_first = (
        blocks.groupBy("stream_id", "block")
        .agg(F.min("received_at").alias("first_arrival"))
        .withColumn("later_blocks_first", F.min("first_arrival").over(later_blocks))
        .select("stream_id", "block", "later_blocks_first")
    )
    return (
        blocks.withColumn("later_in_block_first", F.min("received_at").over(later_in_block))
        .join(block_first, ["stream_id", "block"])
        .where(F.col("received_at") > F.least("later_in_block_first", "later_blocks_first"))
        .select("stream_id", "seq")
    )


def item_stream_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: records, positions, repeats, invalid payloads, gaps and late arrivals."""
    events = read_table(spark, tables_dir, "item_events")
    streams = read_table(spark, tables_dir, "item_streams").select("stream_id")
    n_records = events.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_records"))
    positions = events.select(
        "stream_id", "seq", "received_at", integer_item("payload").isNull().alias("invalid")
    ).dropDuplicates(["stream_id", "seq"])
    per_stream = positions.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid_positions"),
        F.max("seq").alias("max_seq"),
    )
    late = late_positions(positions).groupBy("stream_id").agg(F.count(F.lit(1)).alias("late_positions"))
    joined = streams.join(n_records, "stream_id", "left").join(per_stream, "stream_id", "left").join(
        late, "stream_id", "left"
    )

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return joined.select(
        "stream_id",
        zero("n_records").alias("n_records"),
        zero("n_positions").alias("n_positions"),
        (zero("n_records") - zero("n_positions")).alias("repeated_records"),
        zero("invalid_positions").alias("invalid_positions"),
        F.col("max_seq").cast("long").alias("max_seq"),
        F.coalesce(F.col("max_seq") + 1 - zero("n_positions"), F.lit(0)).cast("long").alias("missing_positions"),
        zero("late_positions").alias("late_positions"),
    )


def item_stream_quality(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The item-stream quality table, written."""
    return write_table(item_stream_quality_table(spark, tables_dir), "item_stream_quality", out)


def item_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream positions whose payload is not a valid integer item, for the quarantine."""
    return payload_rejects(read_table(spark, tables_dir, "item_events"))

"""Occurrences of integer item streams, their first-n prefixes and derived items.

The delivery log is at-least-once and out of order: a position ``(stream_id,
seq)`` may arrive twice and late. An *occurrence* is a distinct position whose
payload is a valid 64-bit integer; the *prefix* of a stream is its ``n_items``
occurrences with the smallest ``seq`` (all of them if fewer arrived).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.geometry import is_finite
from sparkmine.functions.parsing import integer_item
from sparkmine.operators.selection import dense_bucket, smallest_per_group
from sparkmine.sources.catalog import bounded_broadcast


def occurrences(item_events: DataFrame) -> DataFrame:
    """Distinct valid positions: ``stream_id, seq, item, sent_at, received_at``.

    Invalid payloads are dropped before the de-duplication shuffle; repeated
    deliveries are identical, so any copy of a position represents it.
    """
    return (
        item_events.select("stream_id", "seq", integer_item("payload").alias("item"), "sent_at", "received_at")
        .where(F.col("item").isNotNull())
        .dropDuplicates(["stream_id", "seq"])
    )


def payload_rejects(item_events: DataFrame) -> DataFrame:
    """Distinct positions whose payload is not a valid item: ``stream_id, seq, payload``."""
    return (
        item_events.where(integer_item("payload").isNull())
        .select("stream_id", "seq", "payload")
        .dropDuplicates(["stream_id", "seq"])
    )


def stream_settings(item_streams: DataFrame) -> DataFrame:
    """Per-stream run settings: declared length and frequency parameters."""
    return item_streams.select(
        "stream_id",
        F.col("n_items").cast("long").alias("n_items"),
        F.col("phi").cast("double").alias("phi"),
        F.col("epsilon").cast("double").alias("epsilon"),
        F.col("delta").cast("double").alias("delta"),
    )


def stream_prefix(occ: DataFrame, item_streams: DataFrame) -> DataFrame:
    """The first ``n_items`` occurrences of each catalogued stream by ``seq``.

    Returns ``stream_id, seq, item`` plus the stream's settings. The cut is found
    per stream from counts per block of 65,536 positions, so no task ever sorts
    a whole stream.
    """
    settings = bounded_broadcast(stream_settings(item_streams))
    rows = occ.select("stream_id", "seq", "item").join(settings, "stream_id")
    return smallest_per_group(rows, ["stream_id"], dense_bucket("seq"), ["seq"], "n_items")


def prefix_sizes(prefix: DataFrame, item_streams: DataFrame) -> DataFrame:
    """Every catalogued stream with its settings and ``t``, the size of its prefix (0 if none)."""
    t = prefix.groupBy("stream_id").agg(F.count(F.lit(1)).alias("t"))
    return (
        stream_settings(item_streams)
        .join(t, "stream_id", "left")
        .withColumn("t", F.coalesce(F.col("t"), F.lit(0)).cast("long"))
    )


def event_items(events: DataFrame) -> DataFrame:
    """Items of an event log: ``seq = event_id``, ``item = floor(value / 10)``.

    One occurrence per row with a finite value; repeated rows count each time.
    """
    return events.where(is_finite("value")).select(
        F.col("event_id").alias("seq"), F.floor(F.col("value") / F.lit(10.0)).cast("long").alias("item")
    )

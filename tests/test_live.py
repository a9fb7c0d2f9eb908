"""The live-feed step keeps exactly each stream's first n valid arrivals, across batches."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkmine.sources.items import stream_settings
from sparkmine.sources.tables import read_table
from sparkmine.streaming.jobs_sql import LIVE_STREAM_STOP_REPORT_SQL
from sparkmine.streaming.live import LiveArrivals, live_stop_report, wall_micros
from tests.oracle import assert_same, duckdb_result

VALID = re.compile(r"[+-]?[0-9]+")


def _valid_item(payload: str):
    text = payload.strip(" \t\r\n")
    if not VALID.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _write(feed: str, log, number: int) -> None:
    """Add one file to a feed at once, as a producer that writes aside and renames."""
    aside = os.path.join(feed, f".part-{number}")
    pq.write_table(log, aside)
    os.utime(aside, (1_700_000_000 + number, 1_700_000_000 + number))
    os.rename(aside, os.path.join(feed, f"part-{number}.parquet"))


def _arrival_log(source: str):
    log = pq.read_table(os.path.join(source, "item_events.parquet"))
    return log.take(pc.sort_indices(log, [("received_at", "ascending"), ("seq", "ascending")]))


def _feed(spark, feed: str):
    return spark.readStream.schema(spark.read.parquet(feed).schema).option("maxFilesPerTrigger", 1).parquet(feed)


def _expected(log, limits: dict) -> dict:
    frame = log.to_pandas()
    frame["item"] = frame["payload"].map(_valid_item)
    frame = frame[frame["item"].notna()].drop_duplicates(["stream_id", "seq"])
    frame = frame[frame["stream_id"].isin(limits)].sort_values(["stream_id", "received_at", "seq"])
    frame["arrival"] = frame.groupby("stream_id").cumcount()
    frame = frame[frame["arrival"] < frame["stream_id"].map(limits)]
    return {(r.stream_id, r.seq): (r.arrival, int(r.item)) for r in frame.itertuples()}


def test_closed_feed_gives_all_it_has(spark, data_root):
    source = os.path.join(data_root, "odd")
    log = _arrival_log(source)
    feed = tempfile.mkdtemp(prefix="feed-")
    size = (log.num_rows + 2) // 3
    for i in range(3):
        _write(feed, log.slice(i * size, size), i)
    settings = stream_settings(read_table(spark, source, "item_streams")).cache()
    live = LiveArrivals(spark, tempfile.mkdtemp(prefix="live-"), settings)
    live.run(_feed(spark, feed), poll_seconds=0.5, closed=lambda: True)
    got = {(r.stream_id, r.seq): (r.arrival, r.item) for r in live.arrivals().collect()}
    assert got == _expected(log, {r.stream_id: r.n_items for r in settings.collect()})
    assert_same(live_stop_report(live), duckdb_result(source, LIVE_STREAM_STOP_REPORT_SQL))


def test_run_waits_through_a_pause_and_stops_while_the_feed_goes_on(spark, data_root):
    source = os.path.join(data_root, "odd")
    log = _arrival_log(source)
    counts = log.to_pandas().drop_duplicates(["stream_id", "seq"]).groupby("stream_id").size()
    settings = stream_settings(read_table(spark, source, "item_streams"))
    known = [r.stream_id for r in settings.collect() if counts.get(r.stream_id, 0) > 100]
    settings = settings.where(F.col("stream_id").isin(known)).withColumn("n_items", F.lit(60).cast("long")).cache()
    feed, stop = tempfile.mkdtemp(prefix="feed-"), threading.Event()
    _write(feed, log.slice(0, 30), 0)

    def produce():
        time.sleep(8)
        _write(feed, log.slice(30), 1)
        number = 2
        while not stop.wait(1):
            _write(feed, log.slice(0, 50), number)
            number += 1

    producer = threading.Thread(target=produce, daemon=True)
    producer.start()
    live = LiveArrivals(spark, tempfile.mkdtemp(prefix="live-"), settings)
    try:
        live.run(_feed(spark, feed), poll_seconds=0.5)
        assert producer.is_alive()
    finally:
        stop.set()
        producer.join()
    got = {(r.stream_id, r.seq): (r.arrival, r.item) for r in live.arrivals().collect()}
    assert got == _expected(log, dict.fromkeys(known, 60))
    assert all(r.n_taken == 60 and r.full_at for r in live_stop_report(live).collect())


def test_wall_clock_ignores_the_session_zone(spark):
    times = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00.000001' AS t UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = sorted(r[0] for r in times.select(wall_micros("t")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [-1_000_000, 1_711_852_200_000_001]


def test_a_batch_is_read_once(spark):
    settings = spark.createDataFrame([(1, 30, 0.1)], "stream_id long, n_items long, phi double")
    # Made-up deliveries.
    log = spark.range(50).selectExpr("1L as stream_id", "id as seq", "string(id) as payload", "timestamp_ntz'2024-01-01' as received_at")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    live = LiveArrivals(spark, tempfile.mkdtemp(prefix="live-"), settings)
    live.process(log.mapInArrow(counted, log.schema), 0)
    assert live.arrivals().count() == 30 and read.value == 50

"""Streamed item jobs equal the batch jobs, across batch boundaries and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.plans import frequent_items as batch
from sparkmine.streaming import jobs, jobs_sql
from sparkmine.streaming.bounded import COUNTERS, PARTS, SEEN, PrefixSummary
from sparkmine.streaming.hourly import stream_hourly_frequent_items
from sparkmine.streaming.jobs import PrefixParts, drain_item_events
from tests.oracle import assert_same, duckdb_result, rows


def _split_log(source_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy a tables folder, with item_events split into ``parts`` files of rising mtime."""
    target = tempfile.mkdtemp(prefix="stream-tables-")
    shutil.copy(os.path.join(source_dir, "item_streams.parquet"), target)
    table = pq.read_table(os.path.join(source_dir, "item_events.parquet"))
    size = (table.num_rows + parts - 1) // parts
    staged = []
    for i in range(parts):
        path = os.path.join(target, f"stage-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    os.makedirs(os.path.join(target, "item_events.parquet"))
    return target, staged


def _release(target: str, staged: list[str], upto: int) -> None:
    for i, path in enumerate(staged[:upto]):
        final = os.path.join(target, "item_events.parquet", f"part-{i:02d}.parquet")
        if os.path.exists(path):
            os.replace(path, final)
            stamp = 1_700_000_000 + i * 60
            os.utime(final, (stamp, stamp))
    time.sleep(0.01)


@pytest.fixture(scope="module")
def streamed(spark, data_root):
    source = os.path.join(data_root, "odd")
    target, staged = _split_log(source, 5)
    root = tempfile.mkdtemp(prefix="stream-state-")
    _release(target, staged, 2)
    drain_item_events(spark, target, "test", max_files_per_trigger=1, root=root)
    _release(target, staged, 5)
    ingest, settings = drain_item_events(spark, target, "test", max_files_per_trigger=1, root=root)
    return source, PrefixParts(ingest, settings), ingest


def _same(a, b, columns):
    assert rows(a.toPandas(), columns) == rows(b.toPandas(), columns)


def test_prefix_equals_batch(spark, streamed):
    source, parts, _ = streamed
    expected = batch.stream_inputs(spark, source)[0].select("stream_id", "seq", "item")
    _same(parts.rows().select("stream_id", "seq", "item"), expected, ["stream_id", "seq", "item"])


def test_counts_equal_batch(spark, streamed):
    source, parts, _ = streamed
    _same(parts.counts(), batch.item_counts(spark, source), ["stream_id", "item", "freq"])


def test_reservoir_equals_batch(spark, streamed):
    source, parts, _ = streamed
    _same(parts.reservoir(), batch.reservoir_sample(spark, source), ["stream_id", "seq", "item"])


def test_sticky_equals_batch(spark, streamed):
    source, parts, _ = streamed
    _same(parts.sticky(), batch.sticky_counts(spark, source), ["stream_id", "item", "first_seq", "est_freq"])


def test_sizes_equal_batch(spark, streamed):
    source, parts, _ = streamed
    expected = batch.stream_inputs(spark, source)[1]
    _same(parts.sizes.select("stream_id", "t"), expected.select("stream_id", "t"), ["stream_id", "t"])


def test_landing_has_each_position_once(spark, streamed):
    source, _, ingest = streamed
    landed = ingest.occurrences()
    assert landed.count() == landed.select("stream_id", "seq").distinct().count()


def test_sticky_over_time(spark, streamed):
    source, parts, _ = streamed
    assert_same(jobs.sticky_over_time(parts.rows(), parts.sizes), duckdb_result(source, jobs_sql.STREAM_STICKY_OVER_TIME_SQL))


def test_hourly_counts_survive_a_restart(spark, data_root):
    source = os.path.join(data_root, "odd")
    target, staged = _split_log(source, 4)
    root = tempfile.mkdtemp(prefix="hourly-state-")
    for upto in (2, 4):
        _release(target, staged, upto)
        report = stream_hourly_frequent_items(spark, target, root, max_files_per_trigger=1)
    assert_same(report, duckdb_result(source, jobs_sql.STREAM_HOURLY_FREQUENT_ITEMS_SQL))


@pytest.mark.parametrize("folder,files", [("odd", 5), ("odd", 1), ("sf0.001", 3)])
def test_approx_frequent_items_keep_their_bounds_across_restarts(spark, data_root, folder, files):
    source = os.path.join(data_root, folder)
    target, staged = _split_log(source, files)
    root = tempfile.mkdtemp(prefix="bounded-state-")
    for upto in sorted({(files + 1) // 2, files}):
        _release(target, staged, upto)
        result = jobs.stream_approx_frequent_items(spark, target, root, max_files_per_trigger=1)
    found = {(r.stream_id, r.item): r.est_freq for r in result.collect()}
    sizes = {r.stream_id: r for r in batch.stream_inputs(spark, source)[1].collect()}
    counts = {(r.stream_id, r.item): r.freq for r in batch.item_counts(spark, source).collect()}
    assert counts and set(found) <= set(counts)
    for (stream, item), freq in counts.items():
        s, est = sizes[stream], found.get((stream, item))
        assert est is not None or freq < s.phi * s.t
        assert est is None or (freq >= (s.phi - s.epsilon) * s.t and freq - s.epsilon * s.t <= est <= freq)


def _summary_after(spark, length, step, declared):
    """The summary of one made-up stream, delivered in steps with repeats; every tenth payload is invalid from 80 % on."""
    settings = spark.createDataFrame([(1, declared, 0.2, 0.1)], "stream_id long, n_items long, phi double, epsilon double")
    summary = PrefixSummary(spark, tempfile.mkdtemp(prefix="bounded-"), settings)
    payload = F.when((F.col("id") % 10 == 3) & (F.col("id") > 0.8 * declared), "x").when(F.col("id") % 4 == 0, "7").otherwise(
        F.col("id").cast("string")
    )
    for number, start in enumerate(range(0, length, step)):
        rows = spark.range(max(0, start - 100), min(length, start + step))
        summary.process(rows.select(F.lit(1).cast("long").alias("stream_id"), F.col("id").alias("seq"), payload.alias("payload")), number)
    return summary


def test_bounded_summary_does_not_grow_with_the_stream(spark):
    sizes = []
    for declared in (100_000, 400_000):
        summary = _summary_after(spark, declared * 5 // 4, declared // 2, declared)
        assert summary.state("seen", SEEN).count() <= 3
        sizes.append(summary.state("parts", PARTS).count())
        assert summary.state("counters", COUNTERS).count() <= 20 * sizes[-1]
        (row,) = summary.frequent().collect()
        assert row.item == 7 and 0.15 * declared <= row.est_freq <= 0.2501 * declared + 1000
        assert summary.state("parts", PARTS).agg(F.sum("n")).first()[0] >= declared
    assert sizes[0] == sizes[1]


def test_stream_item_counts_match_landing(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    got = jobs.stream_item_counts(spark, source)
    from sparkmine.sources.items import occurrences
    from sparkmine.sources.tables import read_table

    expected = occurrences(read_table(spark, source, "item_events")).groupBy("stream_id", "item").agg(
        F.count(F.lit(1)).alias("freq"), F.max("seq").alias("last_seq")
    )
    _same(got, expected, ["stream_id", "item", "freq", "last_seq"])


def test_sticky_over_time_ranks_the_prefix_once(spark):
    prefix = spark.range(40).selectExpr("1L as stream_id", "id as seq", "id % 4 as item")
    sizes = spark.createDataFrame([(1, 40, 0.2, 0.1, 0.1)], "stream_id long, n_items long, phi double, epsilon double, delta double")
    report = jobs.sticky_over_time(prefix, sizes)
    assert "row_number(" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.block, r.t) for r in report.collect()} == {(b, 4 * b) for b in range(1, 11)}

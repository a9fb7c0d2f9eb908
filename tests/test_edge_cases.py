"""Rows and tables at the edge of what the jobs accept."""

import tempfile

from pyspark.sql import functions as F

from sparkmine.operators.grid import assign_cells, cell_counts, cell_neighborhoods
from sparkmine.plans import events
from sparkmine.plans.quality import item_stream_quality_table
from sparkmine.sources.catalog import bounded_broadcast
from sparkmine.sources.points import event_points
from sparkmine.streaming.bounded import PrefixSummary


def _empty_copy(spark, data_root, names):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in names:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_tables_give_empty_results(spark, data_root):
    folder = _empty_copy(spark, data_root, ["events", "embeddings"])
    assert events.events_auto_radius_outliers(spark, folder).collect() == []
    events.events_frequent_items_report(spark, folder).collect()
    assert events.embeddings_kcenter(spark, folder).collect() == []


def test_event_points_take_decimal_text_only(spark):
    texts = ["5", "\"2.5\"", "\"5d\"", "\"0x1p3\"", "\"x\"", "null"]
    rows = [(i, 1.0, f'{{"k": {t}}}') for i, t in enumerate(texts)]
    found = event_points(spark.createDataFrame(rows, "event_id long, value double, props string"))
    assert sorted((r.event_id, r.y) for r in found.collect()) == [(0, 5.0), (1, 2.5)]


def test_huge_coordinates_keep_their_cell(spark):
    points = spark.createDataFrame([(1, 1e300, 0.0, 3.0), (2, 0.0, 0.0, 3.0)], "point_id long, x double, y double, dist_threshold double")
    counts = cell_counts(assign_cells(points).withColumn("set_id", F.lit(1)), ["set_id"])
    assert sorted((r.size, r.n3, r.n7) for r in cell_neighborhoods(counts, ["set_id"]).select(F.col("size").alias("size"), "n3", "n7").collect()) == [(1, 1, 1)] * 2


def test_summary_survives_a_batch_that_cancels_every_counter(spark):
    settings = spark.createDataFrame([(1, 8, 0.6, 0.5)], "stream_id long, n_items long, phi double, epsilon double")
    summary = PrefixSummary(spark, tempfile.mkdtemp(prefix="summary-"), settings)
    batches = [[(seq, str(10 * seq)) for seq in range(5)], [(seq, "30") for seq in range(5, 8)]]
    for number, batch in enumerate(batches):
        summary.process(spark.createDataFrame([(1, *row) for row in batch], "stream_id long, seq long, payload string"), number)
    assert [(r["item"], r["est_freq"]) for r in summary.frequent().collect()] == [(30, 3)]


def test_stream_without_records_misses_nothing(spark, data_root):
    folder = _empty_copy(spark, data_root, ["item_events"])
    spark.read.parquet(f"{data_root}/sf0.001/item_streams.parquet").write.parquet(f"{folder}/item_streams.parquet")
    rows = item_stream_quality_table(spark, folder).collect()
    assert rows and {(r.n_records, r.max_seq, r.missing_positions) for r in rows} == {(0, None, 0)}


def test_wide_rows_are_not_broadcast(spark):
    vectors = spark.range(100).selectExpr("id", "array_repeat(cast(id as double), 500) as vector")
    plans = [bounded_broadcast(vectors, max_bytes=b)._jdf.queryExecution().logical().toString() for b in (1 << 10, 1 << 20)]
    assert ["broadcast" in p for p in plans] == [False, True]
    assert bounded_broadcast(vectors.limit(0)).count() == 0

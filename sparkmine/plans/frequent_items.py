"""Per-stream frequent-item reports over ``item_events`` and ``item_streams``.

Each stream is cut to its first ``n_items`` valid occurrences by position;
late deliveries count by position, repeated deliveries once. Samplers draw
with seed 42 unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import frequent as fq
from sparkmine.operators.frequent import mark_items
from sparkmine.functions.random import STICKY_TAG, uniform_draw
from sparkmine.operators.selection import top_per_group
from sparkmine.plans.output import write_table
from sparkmine.sources.items import occurrences, prefix_sizes, stream_prefix
from sparkmine.sources.tables import read_table

STREAM = ["stream_id"]
SEED = 42
SUCCESS_SEEDS = list(range(1, 21))
TOP_ROWS = 10
METHODS = ["exact", "reservoir", "sticky"]


def stream_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(prefix occurrences with settings, per-stream settings with prefix size ``t``)."""
    streams = read_table(spark, tables_dir, "item_streams")
    prefix = stream_prefix(occurrences(read_table(spark, tables_dir, "item_events")), streams)
    return prefix, prefix_sizes(prefix, streams)


def written_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """As :func:`stream_inputs`, for jobs that read the prefix several times: it is found once and written."""
    streams = read_table(spark, tables_dir, "item_streams")
    prefix = write_table(stream_prefix(occurrences(read_table(spark, tables_dir, "item_events")), streams), "item_prefix")
    return prefix, write_table(prefix_sizes(prefix, streams), "prefix_sizes")


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of each item among a stream's first n occurrences."""
    prefix, _ = stream_inputs(spark, tables_dir)
    return fq.item_counts(prefix, STREAM)


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items making up at least a phi share of their stream's prefix."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    return fq.frequent(fq.item_counts(prefix, STREAM), sizes, STREAM)


def reservoir_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded uniform sample of ceil(1/phi) occurrences of each prefix."""
    prefix, _ = stream_inputs(spark, tables_dir)
    return fq.reservoir_sample(prefix, STREAM, SEED)


def reservoir_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items estimated frequent by reservoir sampling: the distinct items of the sample."""
    prefix, _ = stream_inputs(spark, tables_dir)
    return fq.reservoir_sample(prefix, STREAM, SEED).select("stream_id", "item").distinct()


def sticky_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sticky-sampling table: admitted items, admission position and count since."""
    prefix, _ = stream_inputs(spark, tables_dir)
    return fq.sticky_table(prefix, STREAM, SEED)


def sticky_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sticky sampling reports as epsilon-approximate frequent items."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    return fq.sticky_frequent(fq.sticky_table(prefix, STREAM, SEED), sizes, STREAM)


def reservoir_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoir-estimated items marked + when truly frequent, else -."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    truth = fq.frequent(fq.item_counts(prefix, STREAM), sizes, STREAM)
    reported = fq.reservoir_sample(prefix, STREAM, SEED).select("stream_id", "item").distinct()
    return fq.mark_items(reported, truth, STREAM)


def sticky_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sticky-reported items marked + when truly frequent, else -."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    truth = fq.frequent(fq.item_counts(prefix, STREAM), sizes, STREAM)
    reported = fq.sticky_frequent(fq.sticky_table(prefix, STREAM, SEED), sizes, STREAM)
    return fq.mark_items(reported, truth, STREAM)


def method_results(prefix: DataFrame, sizes: DataFrame, keys: list[str], seed=SEED) -> dict[str, DataFrame]:
    """Per method, ``keys, item`` reported plus ``keys, structure_size`` of its data structure.

    The structures are written: reports read each several times and would build it anew each time.
    """
    counts = write_table(fq.item_counts(prefix, keys), "item_counts")
    truth = fq.frequent(counts, sizes, keys)
    sample = write_table(fq.reservoir_sample(prefix, keys, seed), "reservoir")
    table = write_table(fq.sticky_table(prefix, keys, seed), "sticky_table")
    return {
        "exact": truth.select(*keys, "item"),
        "exact_size": counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("structure_size")),
        "reservoir": sample.select(*keys, "item").distinct(),
        "reservoir_size": sizes.select(*keys, fq.reservoir_size().alias("structure_size")),
        "sticky": fq.sticky_frequent(table, sizes, keys).select(*keys, "item"),
        "sticky_size": table.groupBy(*keys).agg(F.count(F.lit(1)).alias("structure_size")),
    }


def report_rows(results: dict[str, DataFrame], sizes: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, method, structure_size, n_reported`` for every group and method (zeros when empty)."""
    parts = []
    for method in METHODS:
        reported = results[method].groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reported"))
        part = (
            sizes.select(*keys)
            .join(results[f"{method}_size"], keys, "left")
            .join(reported, keys, "left")
            .select(
                *keys,
                F.lit(method).alias("method"),
                F.coalesce("structure_size", F.lit(0)).cast("long").alias("structure_size"),
                F.coalesce("n_reported", F.lit(0)).cast("long").alias("n_reported"),
            )
        )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def frequent_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and method: the size of the method's structure and how many items it reports."""
    prefix, sizes = written_inputs(spark, tables_dir)
    return report_rows(method_results(prefix, sizes, STREAM), sizes, STREAM)


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream's ten most frequent items and their share of the prefix."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    ranked = top_per_group(fq.item_counts(prefix, STREAM), STREAM, [F.desc("freq"), F.asc("item")], TOP_ROWS)
    return ranked.join(sizes.select("stream_id", "t"), STREAM).select(
        "stream_id", F.col("rank").cast("int").alias("rank"), "item", "freq",
        (F.col("freq") / F.col("t")).alias("share"),
    )


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: prefix size and a HyperLogLog++ estimate (1% standard error) of distinct items."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    estimate = prefix.groupBy("stream_id").agg(F.approx_count_distinct("item", 0.01).alias("distinct_items"))
    return sizes.join(estimate, STREAM, "left").select(
        "stream_id", "t", F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items")
    )


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epsilon-approximate frequent items from a Misra-Gries summary; the bounds hold for every stream."""
    prefix, sizes = stream_inputs(spark, tables_dir)
    estimates = fq.misra_gries(fq.item_counts(prefix, STREAM), sizes, STREAM)
    return (
        estimates.join(sizes.select("stream_id", "phi", "epsilon", "t"), STREAM)
        .where(F.col("est_freq") >= (F.col("phi") - F.col("epsilon")) * F.col("t"))
        .select("stream_id", "item", "est_freq")
    )


def _accuracy(reported: DataFrame, truth: DataFrame, sizes: DataFrame, method: str) -> DataFrame:
    flagged = reported.select("stream_id", "item", F.lit(True).alias("r")).join(
        truth.select("stream_id", "item", F.lit(True).alias("t_")), ["stream_id", "item"], "full"
    )
    per_stream = flagged.groupBy("stream_id").agg(
        F.count("t_").alias("n_true"),
        F.count("r").alias("n_reported"),
        F.count(F.when(F.col("r") & F.col("t_"), 1)).alias("true_positives"),
        F.count(F.when(F.col("r") & F.col("t_").isNull(), 1)).alias("false_positives"),
        F.count(F.when(F.col("t_") & F.col("r").isNull(), 1)).alias("missed"),
    )
    cols = ["n_true", "n_reported", "true_positives", "false_positives", "missed"]
    return sizes.select("stream_id").join(per_stream, STREAM, "left").select(
        "stream_id", F.lit(method).alias("method"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def sampler_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and sampler: true frequent items, reported, true and false positives, misses."""
    prefix, sizes = written_inputs(spark, tables_dir)
    results = method_results(prefix, sizes, STREAM)
    truth = results["exact"]
    return _accuracy(results["reservoir"], truth, sizes, "reservoir").unionByName(
        _accuracy(results["sticky"], truth, sizes, "sticky")
    )


def sticky_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, over seeds 1 to 20: runs whose sticky report holds every true item, and mean report size."""
    prefix, sizes = written_inputs(spark, tables_dir)
    truth = fq.frequent(fq.item_counts(prefix, STREAM), sizes, STREAM)
    seeds = F.array(*[F.lit(s) for s in SUCCESS_SEEDS])
    keys = ["stream_id", "seed"]
    # Draws depend on the seed, so every prefix row is hashed once per seed, but
    # only admitted draws survive the filter before the shuffle; counting since
    # admission then joins the plain prefix with those few admissions.
    admitted = (
        prefix.withColumn("seed", F.explode(seeds))
        .where(uniform_draw(F.col("seed"), STICKY_TAG, "seq") < fq.sticky_rate())
        .groupBy(*keys, "item").agg(F.min("seq").alias("first_seq"))
    )
    table = fq.counts_since(prefix, admitted, STREAM, ["seed"])
    seeded_sizes = sizes.withColumn("seed", F.explode(seeds))
    reported = fq.sticky_frequent(table, seeded_sizes, keys)
    found = reported.join(truth.select("stream_id", "item"), ["stream_id", "item"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("found")
    )
    n_true = truth.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_true"))
    n_reported = reported.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reported"))
    runs = (
        seeded_sizes.select(*keys)
        .join(n_true, STREAM, "left")
        .join(found, keys, "left")
        .join(n_reported, keys, "left")
        .select(
            *keys,
            (F.coalesce("found", F.lit(0)) == F.coalesce("n_true", F.lit(0))).alias("all_found"),
            F.coalesce("n_reported", F.lit(0)).alias("n_reported"),
        )
    )
    return runs.groupBy("stream_id").agg(
        F.count(F.when(F.col("all_found"), 1)).cast("int").alias("runs_all_found"),
        F.avg("n_reported").alias("mean_reported"),
    )


def marked_report(prefix: DataFrame, sizes: DataFrame, keys: list[str] = STREAM) -> DataFrame:
    """``keys, method, structure_size, n_reported, item, mark`` for all three methods.

    One row per reported item; a method that reports nothing gives one row
    with null ``item`` and ``mark``.
    """
    sizes = write_table(sizes, "prefix_sizes")
    results = method_results(prefix, sizes, keys)
    truth = results["exact"]
    counts = report_rows(results, sizes, keys)
    frames = []
    for method in METHODS:
        marked = mark_items(results[method], truth, keys).withColumn("method", F.lit(method))
        frames.append(
            counts.where(F.col("method") == method).join(marked, [*keys, "method"], "left")
        )
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.select(*keys, "method", "structure_size", "n_reported", "item", "mark")

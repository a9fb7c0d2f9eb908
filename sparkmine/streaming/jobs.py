"""Item-stream jobs that read ``item_events`` as a stream.

Each job drains the delivery log through :class:`ItemEventIngest` (checkpointed,
exactly once) and then answers from the state it kept. The first-``n`` prefix
of a stream is assembled from whole blocks of positions, whose counts, item
counts, sticky admissions and reservoir candidates are already in the state,
plus the one block per stream where the prefix ends, whose landed rows are
read and ranked. Results equal the batch jobs on the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.random import RESERVOIR_TAG, STICKY_TAG, uniform_draw
from sparkmine.operators import frequent as fq
from sparkmine.operators.selection import dense_bucket, smallest_per_group, uniform_bucket
from sparkmine.plans.output import write_table
from sparkmine.session import run_folder
from sparkmine.sources.items import stream_settings
from sparkmine.sources.tables import read_table
from sparkmine.streaming.bounded import PrefixSummary
from sparkmine.streaming.ingest import ItemEventIngest
from sparkmine.streaming.sources import table_stream

STREAM = ["stream_id"]
SEED = 42


def drain_item_events(
    spark: SparkSession, tables_dir: str, name: str, cut: bool = True, max_files_per_trigger: int | None = None,
    root: str | None = None,
) -> tuple[ItemEventIngest, DataFrame]:
    """Run the ingest step over ``item_events`` until it has consumed what is there.

    ``root`` (default: a fresh run folder) holds the checkpoint and the state;
    calling again with the same ``root`` resumes where the last run stopped.
    """
    root = root or run_folder(spark, name)
    settings = stream_settings(read_table(spark, tables_dir, "item_streams")).cache()
    ingest = ItemEventIngest(spark, root, settings, cut=cut, seed=SEED)
    ingest.run(table_stream(spark, tables_dir, "item_events", max_files_per_trigger), f"{root}/checkpoint")
    return ingest, settings


class PrefixParts:
    """The first-``n`` prefix of every stream as whole blocks plus one ranked block."""

    def __init__(self, ingest: ItemEventIngest, settings: DataFrame):
        self.ingest = ingest
        self.settings = settings
        blocks = ingest.block_counts().join(settings.select("stream_id", "n_items"), "stream_id")
        earlier = Window.partitionBy("stream_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(
            F.col("before") < F.col("n_items")
        ).cache()
        self.whole = blocks.where(F.col("before") + F.col("n") <= F.col("n_items")).select("stream_id", "block", "n")
        straddle = blocks.where(F.col("before") + F.col("n") > F.col("n_items")).select(
            "stream_id", "block", (F.col("n_items") - F.col("before")).alias("k_rem")
        )
        rank = F.row_number().over(Window.partitionBy("stream_id", "block").orderBy("seq"))
        self.edge_rows = (
            ingest.occurrences().join(straddle, ["stream_id", "block"])
            .withColumn("_rank", rank)
            .where(F.col("_rank") <= F.col("k_rem"))
            .select("stream_id", "block", "seq", "item")
        )
        whole_t = self.whole.groupBy("stream_id").agg(F.sum("n").alias("whole_t"))
        edge_t = straddle.groupBy("stream_id").agg(F.sum("k_rem").alias("edge_t"))
        self.sizes = (
            settings.join(whole_t, "stream_id", "left").join(edge_t, "stream_id", "left")
            .withColumn("t", (F.coalesce("whole_t", F.lit(0)) + F.coalesce("edge_t", F.lit(0))).cast("long"))
            .drop("whole_t", "edge_t")
        )

    def rows(self) -> DataFrame:
        """All prefix occurrences: ``stream_id, block, seq, item``."""
        whole_rows = self.ingest.occurrences().join(self.whole.select("stream_id", "block"), ["stream_id", "block"])
        return whole_rows.select("stream_id", "block", "seq", "item").unionByName(self.edge_rows)

    def counts(self) -> DataFrame:
        """Exact item counts of the prefix from the per-block counts plus the edge block."""
        whole = self.ingest.item_blocks().join(self.whole.select("stream_id", "block"), ["stream_id", "block"])
        parts = whole.select("stream_id", "item", "freq").unionByName(
            self.edge_rows.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("freq"))
        )
        return parts.groupBy("stream_id", "item").agg(F.sum("freq").cast("long").alias("freq"))

    def reservoir(self) -> DataFrame:
        """The reservoir sample from per-block candidates plus the edge block."""
        whole = self.ingest.candidates().join(self.whole.select("stream_id", "block"), ["stream_id", "block"])
        pool = whole.select("stream_id", "seq", "item").unionByName(self.edge_rows.select("stream_id", "seq", "item"))
        pool = pool.join(self.settings, "stream_id").withColumns({
            "_u": uniform_draw(SEED, RESERVOIR_TAG, "seq"), "_m": fq.reservoir_size()
        })
        return smallest_per_group(pool, STREAM, uniform_bucket("_u"), ["_u", "seq"], "_m").select(
            "stream_id", "seq", "item"
        )

    def sticky(self) -> DataFrame:
        """The sticky table from per-block admissions, item counts and the edge block."""
        whole_keys = self.whole.select("stream_id", "block")
        edge = self.edge_rows.join(self.settings, "stream_id")
        edge_admitted = edge.where(uniform_draw(SEED, STICKY_TAG, "seq") < fq.sticky_rate()).groupBy(
            "stream_id", "block", "item"
        ).agg(F.min("seq").alias("first_seq"))
        admitted = self.ingest.admissions().join(whole_keys, ["stream_id", "block"]).unionByName(edge_admitted)
        first = admitted.groupBy("stream_id", "item").agg(F.min(F.struct("first_seq", "block")).alias("_f")).select(
            "stream_id", "item", F.col("_f.first_seq").alias("first_seq"), F.col("_f.block").alias("first_block")
        ).cache()
        later_whole = (
            self.ingest.item_blocks().join(whole_keys, ["stream_id", "block"]).join(first, ["stream_id", "item"])
            .where(F.col("block") > F.col("first_block"))
            .groupBy("stream_id", "item").agg(F.sum("freq").alias("c"))
        )
        in_first_block = (
            self.ingest.occurrences().join(whole_keys, ["stream_id", "block"])
            .join(first, ["stream_id", "item"])
            .where((F.col("block") == F.col("first_block")) & (F.col("seq") >= F.col("first_seq")))
            .groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("c"))
        )
        in_edge = (
            self.edge_rows.join(first, ["stream_id", "item"]).where(F.col("seq") >= F.col("first_seq"))
            .groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("c"))
        )
        est = later_whole.unionByName(in_first_block).unionByName(in_edge).groupBy("stream_id", "item").agg(
            F.sum("c").cast("long").alias("est_freq")
        )
        return first.join(est, ["stream_id", "item"]).select("stream_id", "item", "first_seq", "est_freq")


def _parts(spark: SparkSession, tables_dir: str, name: str) -> PrefixParts:
    ingest, settings = drain_item_events(spark, tables_dir, name)
    return PrefixParts(ingest, settings)


def ingest_item_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivery log as one row per valid stream position, exactly once across restarts."""
    ingest, _ = drain_item_events(spark, tables_dir, "ingest_item_events", cut=False)
    return ingest.occurrences().select("stream_id", "seq", "item", "sent_at", "received_at")


def stream_first_n(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each stream's first n occurrences by position, written as a table."""
    parts = _parts(spark, tables_dir, "stream_first_n")
    return write_table(parts.rows().select("stream_id", "seq", "item"), "stream_prefix", out)


def stream_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True frequent items of each prefix from the streamed running counts."""
    parts = _parts(spark, tables_dir, "stream_frequent_items")
    return fq.frequent(parts.counts(), parts.sizes, STREAM)


def stream_reservoir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded reservoir sample of each prefix, carried across batches."""
    return _parts(spark, tables_dir, "stream_reservoir").reservoir()


def stream_sticky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sticky-sampling table of each prefix, carried across batches."""
    return _parts(spark, tables_dir, "stream_sticky").sticky()


def stream_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and last position of every item over the whole log (no first-n cut)."""
    ingest, _ = drain_item_events(spark, tables_dir, "stream_item_counts", cut=False)
    return ingest.item_blocks().groupBy("stream_id", "item").agg(
        F.sum("freq").cast("long").alias("freq"), F.max("last_seq").alias("last_seq")
    )


def stream_approx_frequent_items(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Epsilon-approximate frequent items of each prefix from a summary whose size does not grow with the stream.

    ``root`` (default: a fresh run folder) holds checkpoint and summary; a later
    call with the same ``root`` resumes from them.
    """
    root = root or run_folder(spark, "stream_approx_frequent_items")
    settings = stream_settings(read_table(spark, tables_dir, "item_streams")).drop("delta").cache()
    summary = PrefixSummary(spark, root, settings)
    summary.run(table_stream(spark, tables_dir, "item_events", max_files_per_trigger), f"{root}/checkpoint")
    return summary.frequent()


def sticky_over_time(prefix: DataFrame, sizes: DataFrame, tenths: int = 10) -> DataFrame:
    """The sticky-sampling report after each tenth of every stream's declared length.

    ``prefix`` has ``stream_id, seq, item``; ``sizes`` the stream settings. Each
    occurrence is given the first tenth whose cut holds it, so all cuts come from one
    count per item and tenth. Returns ``stream_id, block, t, tracked, item, est_freq,
    mark``, one row with null items for a cut that reports nothing.
    """
    rows = prefix.select("stream_id", "seq", "item").join(sizes.select("stream_id", "n_items", "phi", "epsilon", "delta"), STREAM)
    rows = smallest_per_group(rows, STREAM, dense_bucket("seq"), ["seq"], "n_items", rank_col="rank")
    # The cut after b tenths holds ceil(b * n / 10) occurrences.
    rows = rows.withColumn("block", F.expr(f"int(({tenths} * (rank - 1)) div n_items + 1)"))
    admitted = F.min(F.when(uniform_draw(SEED, STICKY_TAG, "seq") < fq.sticky_rate(), F.col("seq")))
    # Rows are ranked once and written, as are the counts: both are read several times below.
    rows = write_table(rows.select("stream_id", "item", "block", "seq", "n_items", "phi", "epsilon", "delta"), "prefix_by_tenth")
    per_block = write_table(
        rows.groupBy("stream_id", "item", "block").agg(F.count(F.lit(1)).alias("n"), admitted.alias("first_seq")), "tenth_counts"
    )
    first = (
        per_block.where(F.col("first_seq").isNotNull()).groupBy("stream_id", "item")
        .agg(F.min(F.struct("first_seq", "block")).alias("f")).select("stream_id", "item", "f.*")
    )
    # In its block of admission, an item counts from its admission on.
    since = (
        rows.select("stream_id", "item", "block", "seq").join(first, ["stream_id", "item", "block"])
        .where(F.col("seq") >= F.col("first_seq"))
        .groupBy("stream_id", "item", "block").agg(F.count(F.lit(1)).alias("est"))
    )
    cuts = sizes.select("stream_id", "phi", "epsilon", F.explode(F.sequence(F.lit(1), F.lit(tenths))).alias("cut"))
    table = (
        per_block.select("stream_id", "item", "block", "n")
        .join(first.select("stream_id", "item", F.col("block").alias("first_block")), ["stream_id", "item"])
        .join(since, ["stream_id", "item", "block"], "left")
        .withColumn("est", F.when(F.col("block") < F.col("first_block"), 0).otherwise(F.coalesce("est", "n")))
    )
    in_cut = F.explode(F.sequence(F.greatest("block", "first_block"), F.lit(tenths))).alias("cut")
    table = table.select("stream_id", "item", in_cut, "n", "est").groupBy("stream_id", "cut", "item").agg(
        F.sum("n").alias("freq"), F.sum("est").cast("long").alias("est_freq")
    )
    t = per_block.groupBy("stream_id", "block").agg(F.sum("n").alias("n")).select(
        "stream_id", F.explode(F.sequence("block", F.lit(tenths))).alias("cut"), "n"
    ).groupBy("stream_id", "cut").agg(F.sum("n").alias("t"))
    table = write_table(table, "sticky_by_cut")
    tracked = table.groupBy("stream_id", "cut").agg(F.count(F.lit(1)).alias("tracked"))
    by_cut = ["stream_id", "cut"]
    cuts = cuts.join(t, by_cut, "left").join(tracked, by_cut, "left").withColumns({
        c: F.coalesce(c, F.lit(0)).cast("long") for c in ("t", "tracked")
    })
    reported = table.join(cuts.select(*by_cut, "phi", "epsilon", "t"), by_cut).where(
        F.col("est_freq") >= (F.col("phi") - F.col("epsilon")) * F.col("t")
    ).select(*by_cut, "item", "est_freq", F.when(F.col("freq") >= F.col("phi") * F.col("t"), fq.PLUS).otherwise(fq.MINUS).alias("mark"))
    return cuts.join(reported, by_cut, "left").select(
        "stream_id", F.col("cut").alias("block"), "t", "tracked", "item", "est_freq", "mark"
    )


def stream_sticky_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream, what sticky sampling reports after each tenth of its items, to see when it settles."""
    parts = _parts(spark, tables_dir, "stream_sticky_over_time")
    return sticky_over_time(parts.rows(), parts.sizes)


def stream_frequent_items_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Exact, reservoir and sticky results per stream with +/- marks and structure sizes; written."""
    parts = _parts(spark, tables_dir, "stream_frequent_items_report")
    sizes = parts.sizes
    counts = parts.counts()
    truth = fq.frequent(counts, sizes, STREAM)
    sticky = parts.sticky()
    methods = {
        "exact": (truth.select("stream_id", "item"), counts.groupBy("stream_id").agg(F.count(F.lit(1)).alias("s"))),
        "reservoir": (parts.reservoir().select("stream_id", "item").distinct(),
                      sizes.select("stream_id", fq.reservoir_size().alias("s"))),
        "sticky": (fq.sticky_frequent(sticky, sizes, STREAM).select("stream_id", "item"),
                   sticky.groupBy("stream_id").agg(F.count(F.lit(1)).alias("s"))),
    }
    frames = []
    for method, (reported, structure) in methods.items():
        marked = fq.mark_items(reported, truth, STREAM)
        n_reported = reported.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_reported"))
        frames.append(
            sizes.select("stream_id")
            .join(structure, STREAM, "left")
            .join(n_reported, STREAM, "left")
            .join(marked, STREAM, "left")
            .select(
                "stream_id", F.lit(method).alias("method"),
                F.coalesce("s", F.lit(0)).cast("long").alias("structure_size"),
                F.coalesce("n_reported", F.lit(0)).cast("long").alias("n_reported"),
                "item", "mark",
            )
        )
    report = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return write_table(report, "stream_frequent_items_report", out)

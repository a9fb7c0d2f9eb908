"""Frequent items of integer streams: exact, reservoir-sampled and sticky-sampled.

All operators work per group of ``keys`` (a stream id, or a constant for a
single stream) on occurrence rows ``keys, seq, item`` that carry the group's
settings ``phi, epsilon, delta, n_items``. ``sizes`` is one row per group with
``t``, the number of occurrences considered.

* Exact counts are a keyed count with map-side combine, so a hot item that is
  a tenth of the stream is counted in every partition before the shuffle.
* The reservoir is the ``m = ceil(1/phi)`` occurrences with the smallest seeded
  draw ``u('reservoir', seq)``, which is a uniform sample without replacement;
  it is selected with :func:`~sparkmine.operators.selection.smallest_per_group`
  so no group is ever sorted whole.
* Sticky sampling admits an item at its first occurrence whose draw
  ``u('sticky', seq)`` is below ``r / n`` with ``r = ln(1/(delta*phi))/epsilon``
  and counts it from there on. Draws after admission are never used, so the
  table is an aggregate (first admitted ``seq`` per item) plus a count of the
  item's later occurrences.
* The Misra-Gries summary with ``k = ceil(1/epsilon)`` counters is derived from
  mergeable exact partial counts: subtracting the (k+1)-th largest count from
  every count is the summary's merge rule, and it under-counts by at most
  ``epsilon * t`` for every stream, not only with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.random import RESERVOIR_TAG, STICKY_TAG, uniform_draw
from sparkmine.operators.groups import attach
from sparkmine.operators.selection import dense_bucket, smallest_per_group, uniform_bucket

PLUS = "+"
MINUS = "-"


def reservoir_size() -> Column:
    """m = ceil(1 / phi), from the row's ``phi``."""
    return F.ceil(F.lit(1.0) / F.col("phi")).cast("long")


def sticky_rate() -> Column:
    """Admission probability r / n with r = ln(1/(delta*phi)) / epsilon."""
    r = F.log(F.lit(1.0) / (F.col("delta") * F.col("phi"))) / F.col("epsilon")
    return F.try_divide(r, F.col("n_items"))


def item_counts(occ: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact frequency of each distinct item: ``keys, item, freq``."""
    return occ.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("freq"))


def frequent(counts: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Items with ``freq >= phi * t`` (a double product; the test is inclusive)."""
    return (
        attach(counts, sizes, keys, ["phi", "t"])
        .where(F.col("freq") >= F.col("phi") * F.col("t"))
        .select(*keys, "item", "freq")
    )


def reservoir_sample(occ: DataFrame, keys: Sequence[str], seed=42, tie_breaks: Sequence[str] = ("seq",)) -> DataFrame:
    """The m occurrences with the smallest ``(u('reservoir', seq), *tie_breaks)``: ``keys, seq, item``."""
    drawn = occ.withColumns({"_u": uniform_draw(seed, RESERVOIR_TAG, "seq"), "_m": reservoir_size()})
    picked = smallest_per_group(drawn, keys, uniform_bucket("_u"), ["_u", *tie_breaks], "_m")
    return picked.select(*keys, "seq", "item")


def counts_since(occ: DataFrame, first: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each item in ``first`` from its ``first_seq`` on: ``keys, carry, item, first_seq, est_freq``.

    Occurrences are counted per block of positions before they meet the admitted
    items, so an item that fills a tenth of a stream adds one row per block to the
    join. Only the block of an item's admission is looked at row by row. ``carry``
    names columns of ``first`` that tell apart several admissions of an item.
    """
    columns = [*keys, *carry, "item", "first_seq"]
    first = first.select(*columns, dense_bucket("first_seq").alias("_first"))
    blocks = occ.select(*keys, "item", "seq", dense_bucket("seq").alias("_block"))
    later = (
        blocks.groupBy(*keys, "item", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .join(first, [*keys, "item"]).where(F.col("_block") > F.col("_first")).select(*columns, "_n")
    )
    same = (
        blocks.join(first.withColumnRenamed("_first", "_block"), [*keys, "item", "_block"])
        .where(F.col("seq") >= F.col("first_seq"))
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    )
    return later.unionByName(same).groupBy(*columns).agg(F.sum("_n").cast("long").alias("est_freq"))


def sticky_table(occ: DataFrame, keys: Sequence[str], seed=42) -> DataFrame:
    """Admitted items with admission position and count since: ``keys, item, first_seq, est_freq``.

    ``seed`` may be a literal or the name of a column (one table per seed value,
    with the seed column among ``keys``).
    """
    seed_value = F.col(seed) if isinstance(seed, str) else seed
    admitted = occ.where(uniform_draw(seed_value, STICKY_TAG, "seq") < sticky_rate())
    return counts_since(occ, admitted.groupBy(*keys, "item").agg(F.min("seq").alias("first_seq")), keys)


def sticky_frequent(table: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tracked items with ``est_freq >= (phi - epsilon) * t``: ``keys, item, est_freq``."""
    return (
        attach(table, sizes, keys, ["phi", "epsilon", "t"])
        .where(F.col("est_freq") >= (F.col("phi") - F.col("epsilon")) * F.col("t"))
        .select(*keys, "item", "est_freq")
    )


def mark_items(reported: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, item, mark``: ``+`` for a reported item that is truly frequent, else ``-``."""
    true_items = truth.select(*keys, "item").withColumn("_true", F.lit(True))
    return reported.select(*keys, "item").join(true_items, [*keys, "item"], "left").select(
        *keys, "item", F.when(F.col("_true"), F.lit(PLUS)).otherwise(F.lit(MINUS)).alias("mark")
    )


def misra_gries(counts: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Misra-Gries estimates with ``k = ceil(1/epsilon)`` counters: ``keys, item, est_freq``.

    The (k+1)-th largest count is found from a histogram of count values
    (at most about sqrt(2t) distinct values per group), so no group's items are
    ever sorted in one task. Per-group tables are joined without a broadcast
    hint: their size grows with the number of groups, and adaptive execution
    broadcasts them at runtime only when they turn out small.
    """
    keys = list(keys)
    settings = sizes.select(*keys, F.ceil(F.lit(1.0) / F.col("epsilon")).cast("long").alias("_k"))
    hist = counts.groupBy(*keys, "freq").agg(F.count(F.lit(1)).alias("_n"))
    at_least = Window.partitionBy(*keys).orderBy(F.desc("freq")).rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        attach(hist.withColumn("_ge", F.sum("_n").over(at_least)), settings, keys, ["_k"])
        .where(F.col("_ge") >= F.col("_k") + 1)
        .groupBy(*keys)
        .agg(F.max("freq").alias("_delta"))
    )
    return (
        attach(counts, cut, keys, ["_delta"], how="left")
        .withColumn("est_freq", F.col("freq") - F.coalesce(F.col("_delta"), F.lit(0)))
        .where(F.col("est_freq") > 0)
        .select(*keys, "item", "est_freq")
    )

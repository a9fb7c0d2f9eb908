"""Per-group selection of the k smallest rows without sorting whole groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts every row of a
group in one task; when one group holds a third of the data that task is the
job. Here rows are first counted per (group, bucket), where the bucket is any
function of the row that never decreases along the order. A window over those
small per-bucket counts finds, for each group, the buckets that lie wholly
inside the k smallest and the one bucket that straddles the limit; only that
bucket's rows are ranked. The caller picks buckets so that a straddling bucket
stays small (a fixed width for dense positions, powers of two for uniform
draws).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    limit: str,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows of ``df`` that are among the ``limit`` smallest of their group by ``order``.

    ``limit`` names a column holding the group's k (constant within a group).
    ``bucket`` must be non-decreasing in ``order``. Returns ``df``'s columns,
    plus ``rank_col`` (1-based position in the group) when it is given; ranking
    orders rows within each kept bucket only.
    """
    keys = list(keys)
    cols = df.columns
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.first(limit).alias("_k")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_before") < F.col("_k"))
        .select(*keys, "_bucket", "_before", (F.col("_before") + F.col("_n") <= F.col("_k")).alias("_whole"))
    )
    kept = tagged.join(counts, [*keys, "_bucket"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    if rank_col is not None:
        return (
            kept.withColumn("_rank", rank)
            .where(F.col("_rank") <= F.col(limit) - F.col("_before"))
            .select(*cols, (F.col("_before") + F.col("_rank")).alias(rank_col))
        )
    whole = kept.where(F.col("_whole")).select(*cols)
    straddling = (
        kept.where(~F.col("_whole"))
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col(limit) - F.col("_before"))
        .select(*cols)
    )
    return whole.unionByName(straddling)


def dense_bucket(value: str | Column, width: int = 1 << 16) -> Column:
    """Fixed-width buckets for dense non-negative positions such as stream offsets."""
    v = F.col(value) if isinstance(value, str) else value
    return F.floor(v / F.lit(width))


def uniform_bucket(draw: str | Column) -> Column:
    """Power-of-two buckets for a uniform draw in [0, 1).

    The k smallest of t uniform draws lie near k/t, and the bucket holding the
    k-th one has about k rows, so the straddling bucket stays small for any t.
    """
    u = F.col(draw) if isinstance(draw, str) else draw
    return F.when(u > 0, F.floor(F.log2(u))).otherwise(F.lit(-2000))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``k`` is a literal, so Spark keeps only the top ``k`` of each group in every
    partition before the shuffle (a partial window group limit) and the final
    ranking sees at most ``k`` rows per group and input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

"""Shard assignment by a weighted hash tree of regions, racks and shards.

A row descends from the top: at each level every child draws an exponential number from the
row's key and the child's name, divided by the child's weight, and the smallest draw wins. A
child is thus chosen in proportion to its weight, and a draw never depends on the other
children, so after a change of weights rows move only into subtrees that gained weight or out
of those that lost some. A shard that is added in a region of its own takes rows only into itself.

Only DataFrame functions run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.plans.output import write_table


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands, and its share of the rows relative to the other shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_shards(count: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``count`` equal shards, with ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}") for i in range(count)]


def with_new_region(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The shards and one more, which takes rows from all of them and moves none between them."""
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _tree(shards: Sequence[Shard]) -> Column:
    """The shards as nested literal arrays of (name, weight, below); empty nodes are left out."""

    def nodes(members: Sequence[Shard], levels: Sequence[str]) -> Column:
        children = []
        for name in sorted({getattr(s, levels[0]) for s in members}):
            inside = [s for s in members if getattr(s, levels[0]) == name]
            below = nodes(inside, levels[1:]) if levels[1:] else F.lit(None).cast("string")
            weight = F.lit(float(sum(s.weight for s in inside)))
            children.append(F.struct(F.lit(name).alias("name"), weight.alias("weight"), below.alias("below")))
        return F.array(*children)

    kept = [s for s in shards if s.weight > 0]
    if not kept or len({s.number for s in shards}) < len(shards):
        raise ValueError("shards need distinct numbers, and one of them a weight above 0")
    return nodes(kept, ["region", "rack", "number"])


def shard_of(key: str | Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard that a row with this key belongs to; null is a key like any other."""
    key = F.col(key) if isinstance(key, str) else key

    def winner(children: Column, level: str) -> Column:
        def drawn(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["name"], key), 12)
            draw = -F.ln((bits + 0.5) / F.lit(2.0**52)) / child["weight"]
            return F.struct(draw.alias("draw"), child["name"].alias("name"), child["below"].alias("below"))

        return F.array_min(F.transform(children, drawn))

    rack = winner(winner(_tree(shards), "region")["below"], "rack")
    return winner(rack["below"], "shard")["name"].cast("int")


def place_documents(documents: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Every document's shard, its place there, and its shard once the shards have ``grown``.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: the text's UTF-8 bytes plus 1
    and its checksum (of no bytes for null), and slots from 0 without gaps in each shard. Slots
    count on from one input partition to the next, so no task sorts a whole shard. Rows that
    share a doc_id share their shard and have a slot each; an empty table gives an empty result.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id", (F.octet_length(data) + F.lit(1).cast("long")).alias("size"), F.crc32(data).alias("text_crc32"),
        shard_of("doc_id", shards).alias("shard"), shard_of("doc_id", grown).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
    )
    placed = write_table(placed, "document_shards")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    parts = parts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    numbered = placed.withColumn("place", place).join(parts, ["shard", "part"])
    slot = (F.col("before") + F.col("place") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot, "grown_shard")


def write_shards(documents: DataFrame, shards: Sequence[Shard], folder: str, key: str = "doc_id", column: str = "shard") -> None:
    """Write the rows below ``folder``, one subfolder ``<column>=<number>`` for each shard.

    A column of that name is replaced. Tasks write what they read, so a large shard is written by
    many of them.
    """
    documents.withColumn(column, shard_of(key, shards)).write.mode("errorifexists").partitionBy(column).parquet(folder)

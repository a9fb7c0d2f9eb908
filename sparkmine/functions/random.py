"""Seeded uniform draws that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions, so a sampler
built on it gives different answers on different clusters. Instead each
occurrence gets ``u(tag, seq)``: the first 13 hex digits (52 bits) of
``md5('<seed>:<tag>:<seq>')`` read as an integer and divided by 2**52. The
draw hashes the stream position, never the item, so frequent items keep their
higher chance of being drawn. Any engine with md5 reproduces the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.functions.geometry import col_

TWO_POW_52 = float(2**52)

RESERVOIR_TAG = "reservoir"
STICKY_TAG = "sticky"


def uniform_draw(seed, tag: str, seq) -> Column:
    """Uniform double in [0, 1) determined by (seed, tag, seq)."""
    seed_text = col_(seed).cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_text, F.lit(f":{tag}:"), col_(seq).cast("string"))
    top_bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return top_bits / F.lit(TWO_POW_52)

"""Attaching per-group values (settings, sizes, cut-offs) to rows.

With grouping keys this is an equi-join on the keys. Without keys the whole
input is one group: its one row of values is read once on the driver (a few
scalars) and added as literals, since a join on no keys would be a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, table: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Add ``cols`` of each row's group from ``table`` (one row per group)."""
    keys, cols = list(keys), list(cols)
    if keys:
        return df.join(table.select(*keys, *cols), keys, how)
    values = table.select(*cols)
    types = {f.name: f.dataType for f in values.schema.fields}
    row = values.first()
    if row is None and how == "inner":
        return df.where(F.lit(False)).withColumns({c: F.lit(None).cast(types[c]) for c in cols})
    return df.withColumns({c: F.lit(None if row is None else row[c]).cast(types[c]) for c in cols})

"""Names for columns that an operator adds to a caller's table for a moment."""

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores as no column of ``table`` has (names ignore case)."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name

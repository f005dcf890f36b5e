"""Names for helper columns beside the columns of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_column(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

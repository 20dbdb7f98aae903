"""Names for helper columns beside the columns of a given table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    longest = max((len(c) - len(c.rstrip("_")) for c in taken), default=0)
    return [name if name.lower() not in taken else name + "_" * (longest + 1) for name in wanted]

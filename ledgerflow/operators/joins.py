"""Joins of a large table with a per-group lookup.

A lookup computed from the data (one row per region, per category, ...) is
checkpointed to the shared folder, counted, and broadcast only when the count
is under a limit; above it the join falls back to a shuffle join. Keys match
null-safely, so a null group key finds its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir

BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint ``df`` and mark it for broadcast only if it has at most ``max_rows`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def join_lookup(fact: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left",
                null_safe: bool = True, max_rows: int = BROADCAST_ROW_LIMIT,
                checked: bool = True) -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``keys``; the lookup's key columns are dropped.

    ``checked=False`` skips the size check for a lookup whose size is bounded
    by construction (for example one row), which is then always broadcast.
    """
    renamed = lookup
    for i, key in enumerate(keys):
        renamed = renamed.withColumnRenamed(key, f"__lk{i}")
    side = sized_broadcast(renamed, max_rows) if checked else F.broadcast(renamed)
    cond = None
    for i, key in enumerate(keys):
        part = fact[key].eqNullSafe(side[f"__lk{i}"]) if null_safe else fact[key] == side[f"__lk{i}"]
        cond = part if cond is None else cond & part
    joined = fact.join(side, cond, how)
    return joined.drop(*[f"__lk{i}" for i in range(len(keys))])

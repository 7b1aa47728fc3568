"""Keyed upserts: the newest row per (APN, county) wins, replacing the whole row.

"Newest" is the greatest (timestamp, partition, offset) of the message that wrote the row, so
results do not depend on arrival order, batch boundaries or partitioning.  The reduction is a
grouped ``max_by`` rather than a ranking window: Spark combines it map-side before the shuffle,
so a key holding a large share of all messages still reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemill.schema import KEY_COLUMNS, ORDER_COLUMNS, TABLE_COLUMNS


def latest_per_key(
    df: DataFrame,
    keys: list[str] | None = None,
    order: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, all of its columns."""
    keys = keys or KEY_COLUMNS
    order = order or ORDER_COLUMNS
    columns = columns or [c for c in df.columns]
    carried = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*carried), F.struct(*order)).alias("_row")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in carried]).select(
        *columns
    )


def upsert_properties(current: DataFrame, updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge typed updates into the stored table: per key the newest row replaces the whole row.

    Applying the same updates again changes nothing, and an update older than the stored row
    is ignored.  The stored table must carry the ordering columns of the row it holds.

    ``columns`` limits the result to those table columns (plus the key and ordering columns).
    The winning row depends on the ordering columns alone, so a report that needs a few
    columns gets the same rows without carrying whole rows through the shuffle.
    """
    wanted = set(TABLE_COLUMNS if columns is None else columns) | set(KEY_COLUMNS) | set(ORDER_COLUMNS)
    kept = [c for c in TABLE_COLUMNS if c in wanted]
    both = current.select(*kept).unionByName(updates.select(*kept))
    return latest_per_key(both, columns=kept)

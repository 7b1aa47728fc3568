"""Ordered sequences per key that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends every row of a hot key to one task.  Here rows are
first cut into chunks of consecutive order (``chunk``, e.g. the hour of the timestamp, which
rises with the order), ranked and lagged inside each (key, chunk), and then stitched: a small
per-chunk summary, windowed per key over chunks only, supplies each chunk's rank offset and the
last values of the chunks before it.  No task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column,
    lag_cols: list[str] | None = None,
    last_nonnull_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``seq`` (1-based rank by ``order`` within ``keys``), ``seq_total`` (rows of the key),
    ``prev_<c>`` (the previous row's value) for ``lag_cols`` and ``prev_nn_<c>`` (the latest
    earlier non-NULL value) for ``last_nonnull_cols``.

    ``chunk`` must never decrease as ``order`` increases within a key.
    """
    lag_cols = lag_cols or []
    nn_cols = last_nonnull_cols or []
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_rn", F.row_number().over(inner))
    local = local.withColumns({f"_lag_{c}": F.lag(c).over(inner) for c in lag_cols})
    local = local.withColumns({f"_nn_{c}": F.last(c, ignorenulls=True).over(before) for c in nn_cols})

    ordering = F.struct(*order)
    # Summed up from the ranked rows, which already lie together, so both read one shuffle.
    summary_aggs = [F.max("_rn").cast("bigint").alias("_n")]
    summary_aggs += [F.max_by(F.col(c), ordering).alias(f"_last_{c}") for c in lag_cols]
    summary_aggs += [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_lastnn_{c}") for c in nn_cols
    ]
    summary = local.groupBy(*keys, "_chunk").agg(*summary_aggs)
    over_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
        *[F.lag(f"_last_{c}").over(over_chunks).alias(f"_plast_{c}") for c in lag_cols],
        *[F.last(f"_lastnn_{c}", ignorenulls=True).over(earlier).alias(f"_pnn_{c}") for c in nn_cols],
    )
    joined = local.join(summary, [*keys, "_chunk"])
    out = joined.withColumns(
        {
            "seq": (F.col("_rn") + F.col("_offset")).cast("int"),
            "seq_total": F.col("_total").cast("bigint"),
            **{
                f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_plast_{c}")).otherwise(F.col(f"_lag_{c}"))
                for c in lag_cols
            },
            **{f"prev_nn_{c}": F.coalesce(F.col(f"_nn_{c}"), F.col(f"_pnn_{c}")) for c in nn_cols},
        }
    )
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)

"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole text.

Most texts differ from all others in length or in their first characters.  They are settled without
hashing them whole; only texts that still share both with another are read to the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.groups import join_groups
from estatemill.sources.tables import stored, table_path

FILTER_BITS = 1 << 26  # 8 MB, in 4 KB pieces; more shared keys only mean that more texts are hashed


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Values of the hash ``key`` that several rows have, as bitmaps of a fixed total size."""
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    slot = _slot(F.col(key))
    return several.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BITS)) + 1


def _mark_shared(rows: DataFrame, shared: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with ``mark``: false only if no other row has the same ``key``."""
    position = F.bitmap_bit_position(_slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(shared), F.bitmap_bucket_number(_slot(F.col(key))) == F.col("piece"), "left")
    return found.withColumn(mark, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))).drop("piece", "bits")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prefix_chars: int = 256, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns named in ``carry``, for every row.

    Rows with identical texts form a group; the one with the largest id is kept.  A null text counts as
    empty.  Of repeated rows with the same id one is kept, so every group keeps exactly one row; null
    ids come last.  Other columns of ``docs`` are ignored, whatever their names.  An empty table gives
    an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    length = F.octet_length(whole)
    length_key, prefix_key = F.xxhash64(length), F.xxhash64(length, F.substring(whole, 1, prefix_chars))
    keys = stored(docs.select(length_key.alias("by_length"), prefix_key.alias("by_prefix")), "text-keys")
    same_length = _mark_shared(keys, _shared(keys, "by_length"), "by_length", "shared").filter("shared")
    same_prefix = stored(_shared(same_length, "by_prefix"), "shared-prefixes")

    rows = docs.select(F.struct(F.col(doc_id).alias("id"), *carry).alias("row"), whole.alias("whole"), prefix_key.alias("by_prefix"))
    marked = _mark_shared(rows, same_prefix, "by_prefix", "shared")
    digest = F.when(F.col("shared"), F.sha2("whole", 256))
    found = stored(marked.select("row", digest.alias("digest"), F.monotonically_increasing_id().alias("place")), "text-digests")

    last = F.max(F.struct("row.id", "place")).alias("last")
    groups = stored(found.filter("digest IS NOT NULL").groupBy("digest").agg(last, F.count(F.lit(1)).alias("group_size")), "equal-texts")
    grouped = join_groups(found.filter("digest IS NOT NULL"), groups, "digest", "group_size")
    grouped = grouped.select("row", F.col("last.id").alias("keep_id"), "group_size", (F.col("place") == F.col("last.place")).alias("kept"))
    alone = found.filter("digest IS NULL").select("row", F.col("row.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    both = grouped.unionByName(alone)
    return both.select(F.col("row.id").alias(doc_id), "keep_id", "group_size", "kept", *[F.col(f"row.{c}") for c in carry])


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text, and the digest of its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates(docs.withColumn("text_sha256", digest), carry=["text_sha256"])

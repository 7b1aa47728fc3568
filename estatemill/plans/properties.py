"""Message consumption in batch: from the listing topic to the typed property table.

Every job here reads the captured topic (and, where it merges, the stored table), keeps only
the listing topic, classifies each envelope once and works on accepted, typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.operators import messages as M
from estatemill.operators.upsert import latest_per_key, upsert_properties
from estatemill.schema import INTEGER_FIELDS, ORDER_COLUMNS, TABLE_COLUMNS, TABLE_FIELDS
from estatemill.sources.parts import update_parts
from estatemill.sources.tables import fresh_dir, read_table, spread, stored


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "listing_messages"))


def counted_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-topic envelopes, each (topic, partition, offset) once."""
    return M.distinct_envelopes(M.listing_envelopes(envelopes(spark, data_dir)))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classify_messages(counted_envelopes(spark, data_dir))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored envelope's payload as text, with topic and ordering columns."""
    return M.decode_payload(envelopes(spark, data_dir))


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parse_listings(counted_envelopes(spark, data_dir))


def split_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each counted envelope with its reject reason (NULL when accepted); rejected ones go to a quarantine.

    Messages are labelled once, and only rejected ones keep their payload.  The quarantine is a new table
    in ``target`` (a fresh folder under the work folder by default).
    """
    rejected = F.col("reject_reason").isNotNull()
    kept = [F.when(rejected, F.col(c)).alias(c) for c in ("payload", "corrupt_record")]
    labelled = M.classify_messages(M.listing_envelopes(envelopes(spark, data_dir)))
    labels = stored(labelled.select("topic", "partition", "offset", "reject_reason", *kept).dropDuplicates(["topic", "partition", "offset"]), "labelled-messages")
    M.message_rejects(labels).write.mode("errorifexists").parquet(target or fresh_dir(spark, "message-quarantine"))
    return labels.select("partition", "offset", "reject_reason")


def well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed envelopes with a non-empty, well-formed payload, in table order (text)."""
    reason = F.col("reject_reason")
    c = classified(spark, data_dir).filter(reason.isNull() | (reason == M.MISSING_KEY))
    return M.project_properties(c)


def project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(spark, data_dir)


def _cast_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Typed ``columns`` of every well-formed message.

    Repeated envelopes are dropped after the casts, so that only these columns are shuffled.
    """
    reason = F.col("reject_reason")
    parsed = M.classify_messages(M.listing_envelopes(envelopes(spark, data_dir))).filter(reason.isNull() | (reason == M.MISSING_KEY))
    typed = type_listing(M.project_properties(parsed))
    return typed.select("partition", "offset", *columns).dropDuplicates(["partition", "offset"])


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cast_columns(spark, data_dir, INTEGER_FIELDS)


def cast_agent_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cast_columns(spark, data_dir, ["buyers_agent_fee"])


def accepted_typed(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Accepted listing messages, typed, with ordering columns."""
    return M.accepted_typed_messages(envelopes(spark, data_dir), dedupe=dedupe)


def latest_per_key_of_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest accepted message per (APN, county).

    Identical envelopes cannot change a maximum, so the replayed topic is not de-duplicated
    first: that saves a full shuffle of the payloads.
    """
    return latest_per_key(accepted_typed(spark, data_dir, dedupe=False), columns=TABLE_COLUMNS)


def stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "properties_current").select(*TABLE_COLUMNS)


def table_after_load(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The stored table merged with every accepted message: the property table after the load.

    ``columns`` names the table columns a report reads; only those (with the key and ordering
    columns) are carried through the merge.
    """
    return upsert_properties(
        stored_table(spark, data_dir), accepted_typed(spark, data_dir, dedupe=False), columns=columns
    )


def load_into_parts(envelopes: DataFrame, name: str, load: int) -> list[str]:
    """Merge the accepted messages of one load into the named property table; the parts it had to write."""
    return update_parts(name, M.accepted_typed_messages(envelopes, dedupe=False), ORDER_COLUMNS, load)


def rebuild_property_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay the whole topic into a new table location and return the table read back.

    The result is written to a fresh folder (``target`` or one under the work folder), never
    over a table being read, so replaying twice gives the same table.
    """
    out = target or fresh_dir(spark, "property-table")
    latest_per_key_of_topic(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*TABLE_COLUMNS)


def upsert_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_after_load(spark, data_dir)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.message_rejects(classified(spark, data_dir))


__all__ = [
    "ORDER_COLUMNS",
    "TABLE_FIELDS",
    "accepted_typed",
    "cast_agent_fee",
    "cast_integers",
    "classified",
    "counted_envelopes",
    "decode_payload",
    "latest_per_key_of_topic",
    "message_quarantine",
    "parse_listings",
    "project_properties",
    "rebuild_property_table",
    "split_rejects",
    "stored_table",
    "table_after_load",
    "upsert_properties_job",
    "well_formed",
]

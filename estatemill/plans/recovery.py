"""Sightings that never reached the property table: lost listings and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.functions.cleaning import fill_county, fill_parcel_number
from estatemill.operators.messages import MISSING_KEY, message_rejects, project_properties, split_rejects
from estatemill.operators.upsert import latest_per_key, upsert_properties
from estatemill.plans.ingest import LISTING_KEY, ingest_crawl_pages
from estatemill.plans.properties import classified, stored_table, table_after_load
from estatemill.schema import KEY_COLUMNS, ORDER_COLUMNS, TABLE_FIELDS
from estatemill.sources.tables import fresh_dir, stored


def lost_listings_of(listings: DataFrame, table: DataFrame) -> DataFrame:
    """Newest page listing of each home that the table lacks ('missing') or has only older ('outdated').

    A stored row matches by (APN, county) or by a non-empty link.
    """
    newest = latest_per_key(listings.select(*KEY_COLUMNS, "link", "fetched_at", *LISTING_KEY), order=["fetched_at", *LISTING_KEY])
    by_key = table.select(*KEY_COLUMNS, F.col("timestamp").alias("_by_key"))
    by_link = table.filter("link != ''").groupBy("link").agg(F.max("timestamp").alias("_by_link"))
    found = newest.join(by_key, KEY_COLUMNS, "left").join(by_link, "link", "left")
    found = found.withColumn("stored_timestamp", F.greatest("_by_key", "_by_link"))
    outcome = F.when(F.col("stored_timestamp").isNull(), "missing").when(F.col("stored_timestamp") < F.col("fetched_at"), "outdated")
    found = found.withColumn("outcome", outcome).filter("outcome IS NOT NULL")
    return found.select(*KEY_COLUMNS, "link", "outcome", "fetched_at", "stored_timestamp")


def listings_lost_before_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_listings_of(ingest_crawl_pages(spark, data_dir), table_after_load(spark, data_dir, ["link"]))


def recovered_keys(messages: DataFrame) -> DataFrame:
    """Rejected messages of a classified topic, with the key that could be recovered.

    A message without parcel number or county takes what it lacks from the newest accepted message
    with its link (``source`` 'topic'), else the defaults that cleaning gives such listings
    ('default').  ``source``, ``APN`` and ``county`` are NULL where nothing could be recovered;
    every other column stays.
    """
    accepted, rejected = split_rejects(messages)
    known = accepted.filter("link != ''").groupBy("link").agg(F.max_by(F.struct(*KEY_COLUMNS), F.struct(*ORDER_COLUMNS)).alias("_known"))
    able = (F.col("reject_reason") == MISSING_KEY) & (F.coalesce("link", F.lit("")) != "")
    found = rejected.join(known, "link", "left")
    default = {"APN": fill_parcel_number(F.lit(""), F.col("link")), "county": fill_county(F.lit(""))}
    keys = {k: F.when(able, F.coalesce(F.when(F.col(k) != "", F.col(k)), F.col(f"_known.{k}"), default[k])) for k in KEY_COLUMNS}
    source = F.when(able, F.when(F.col("_known").isNotNull(), "topic").otherwise("default"))
    return found.withColumns({**keys, "source": source}).drop("_known")


def replay_rejected(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Recover rejected messages and load them: ``report``, the ``table`` with them and the ``quarantine`` left.

    The topic is parsed once.  Stored rows and accepted messages are merged as in any load, so a
    recovered sighting wins only where it is the newest.
    """
    columns = ["topic", *ORDER_COLUMNS, *TABLE_FIELDS, "payload", "corrupt_record", "reject_reason"]
    messages = stored(classified(spark, data_dir).select(*columns), "classified-messages")
    replayed = stored(recovered_keys(messages), "replayed-messages")
    accepted, _ = split_rejects(messages)
    recovered = replayed.filter("source IS NOT NULL")
    updates = type_listing(project_properties(accepted.unionByName(recovered.drop("source"))))
    return {
        "report": replayed.select("partition", "offset", "reject_reason", "source", *KEY_COLUMNS),
        "table": upsert_properties(stored_table(spark, data_dir), updates),
        "quarantine": message_rejects(replayed.filter("source IS NULL")),
    }


def replay_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table and the quarantine after a replay to a new folder; return what became of each message."""
    found, out = replay_rejected(spark, data_dir), fresh_dir(spark, "replay")
    for name in ["table", "quarantine"]:
        found[name].write.parquet(f"{out}/{name}")
    return found["report"]

"""From captured pages to a named table: listings published while pages stream in, then consumed.

The pages of one crawl arrive together, so each micro-batch holds whole crawls and publishes all of
their listings; which crawls share a batch makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.operators import messages as M
from estatemill.plans.ingest import LISTING_KEY, accepted_listings, page_outcomes, page_rejects
from estatemill.schema import ENVELOPE_SCHEMA, KEY_COLUMNS, TABLE_FIELDS
from estatemill.sources.messages import publish_listings, read_listing_stream
from estatemill.sources.pages import read_pages
from estatemill.sources.parts import create_in_parts, read_parts, update_parts
from estatemill.sources.tables import fresh_dir, read_table, table_path
from estatemill.streaming.consume import run_to_end

# Types of the message headers that say which card a listing came from.
LINEAGE_TYPES = dict(zip(LISTING_KEY, ["bigint", "string", "int"]))
NAMED_COLUMNS = [*TABLE_FIELDS, "timestamp", *LISTING_KEY]


def publish_page_stream(
    spark: SparkSession,
    pages_source: str,
    crawl_runs: DataFrame,
    field_labels: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Publish every accepted listing of the pages that are new since the last run; return the topic's folder.

    Each micro-batch publishes its listings to ``root/topic`` and sets rejected cards aside in
    ``root/page-quarantine``, both in folders of its own that a retry replaces, so none is lost or
    doubled.  A failed write fails the run, and the next run repeats the batch.
    """
    topic = f"{root}/topic"

    def write(batch: DataFrame, batch_id: int) -> None:
        outcomes = page_outcomes(batch, crawl_runs, field_labels).persist()
        try:
            page_rejects(outcomes).write.mode("overwrite").parquet(f"{root}/page-quarantine/batch_id={batch_id}")
            last = None
            if batch_id:
                sent = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic).filter(F.col("batch_id") < batch_id)
                last = sent.agg(F.max("offset")).first()[0]
            listings = accepted_listings(outcomes)
            target = f"{topic}/batch_id={batch_id}"
            publish_listings(listings, target, header_cols=LISTING_KEY, first_offset=0 if last is None else last + 1, mode="overwrite")
        finally:
            outcomes.unpersist()

    pages = read_pages(spark, pages_source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_to_end(pages.writeStream.foreachBatch(write), f"{root}/publish-checkpoint")
    return topic


def consume_into_table(spark: SparkSession, topic: str, name: str, root: str) -> DataFrame:
    """Merge the topic's messages that are new since the last run into the table ``name``.

    The newest listing of a home replaces its whole row.  At equal times a listing beats a row that
    came from no page, and among listings the last (crawl, page, card) wins.  Only the parts of the table
    that hold changed homes are rewritten, so merging a batch twice writes nothing.  Rejected messages go to ``root/message-quarantine``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lineage = F.map_from_entries("headers")
        batch = batch.withColumns({c: lineage[c].cast("string").cast(t) for c, t in LINEAGE_TYPES.items()})
        classified = M.classify_messages(M.distinct_envelopes(batch)).persist()
        try:
            M.message_rejects(classified).write.mode("overwrite").parquet(f"{root}/message-quarantine/batch_id={batch_id}")
            accepted, _ = M.split_rejects(classified)
            update_parts(name, type_listing(accepted).select(*NAMED_COLUMNS), ["timestamp", *LISTING_KEY], load=batch_id + 1)
        finally:
            classified.unpersist()

    run_to_end(read_listing_stream(spark, topic, headers=True).writeStream.foreachBatch(write), f"{root}/consume-checkpoint")
    return read_parts(spark, name)


def load_pages_into_table(
    spark: SparkSession,
    pages_source: str,
    crawl_runs: DataFrame,
    field_labels: DataFrame,
    stored: DataFrame,
    name: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The daily job: publish new pages' listings, consume them, and leave the result in table ``name``.

    If the table is absent, it starts from the rows of ``stored``.  ``root`` keeps the topic, the
    quarantines and the checkpoints; run again with the same one to go on where the last run stopped.
    """
    if not spark.catalog.tableExists(name):
        lineage = [F.lit(None).cast(t).alias(c) for c, t in LINEAGE_TYPES.items()]
        create_in_parts(name, stored.select(*TABLE_FIELDS, "timestamp", *lineage), KEY_COLUMNS)
    topic = publish_page_stream(spark, pages_source, crawl_runs, field_labels, root, max_files_per_trigger)
    return consume_into_table(spark, topic, name, root)


def stream_publish_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published while the captured pages stream in."""
    runs, labels = read_table(spark, data_dir, "crawl_runs"), read_table(spark, data_dir, "field_labels")
    topic = publish_page_stream(spark, table_path(data_dir, "crawl_pages"), runs, labels, fresh_dir(spark, "page-topic"))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic).select(*ENVELOPE_SCHEMA.names)


def crawl_to_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job on the captured pages, into a new table; its rows read by name."""
    root = fresh_dir(spark, "daily-load")
    table = load_pages_into_table(
        spark,
        table_path(data_dir, "crawl_pages"),
        read_table(spark, data_dir, "crawl_runs"),
        read_table(spark, data_dir, "field_labels"),
        read_table(spark, data_dir, "properties_current"),
        f"listings.properties_{root.rpartition('-')[2]}",
        root,
    )
    return table.select(*TABLE_FIELDS, "timestamp")

"""Streaming jobs over captured data: each runs to completion and returns its result table.

Every job reads its source as a file stream (the same code reads Kafka with ``fmt='kafka'``),
runs with ``availableNow`` from a checkpoint in the work folder and returns what it wrote, read
back, so the result over the whole stream can be compared with a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.operators import messages as M
from estatemill.schema import ENVELOPE_SCHEMA, TABLE_COLUMNS
from estatemill.sources.messages import read_listing_stream
from estatemill.sources.pages import read_pages
from estatemill.sources.tables import fresh_dir, read_table, table_path
from estatemill.streaming import pages, sessions
from estatemill.streaming.alerts import log_price_alerts, standing_alerts
from estatemill.streaming.consume import incremental_load, write_property_stream
from estatemill.streaming.store import PropertyStore

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def loaded_store(spark: SparkSession, data_dir: str) -> PropertyStore:
    """Consume the whole captured topic into a new store that starts from the stored table."""
    store = PropertyStore(spark, fresh_dir(spark, "property-store"))
    store.ensure(read_table(spark, data_dir, "properties_current"))
    incremental_load(spark, table_path(data_dir, "listing_messages"), store, fresh_dir(spark, "checkpoint"))
    return store


def consume_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table kept current by consuming the topic as a stream."""
    return loaded_store(spark, data_dir).current().select(*TABLE_COLUMNS)


def write_property_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream of accepted typed listings written into the stored table, read back."""
    store = PropertyStore(spark, fresh_dir(spark, "property-store"))
    store.ensure(read_table(spark, data_dir, "properties_current"))
    stream = read_listing_stream(spark, table_path(data_dir, "listing_messages"))
    accepted, _ = M.split_rejects(M.classify_messages(stream))
    typed = type_listing(M.project_properties(accepted)).select(*TABLE_COLUMNS)
    _run(write_property_stream(typed, store, fresh_dir(spark, "checkpoint")))
    return store.current().select(*TABLE_COLUMNS)


def _to_files(stream: DataFrame, spark: SparkSession, purpose: str, mode: str = "append") -> str:
    out = fresh_dir(spark, purpose)
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", fresh_dir(spark, "checkpoint"))
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return out


def _complete_to_files(stream: DataFrame, spark: SparkSession, purpose: str) -> str:
    """Run a streaming aggregation in complete mode; each batch overwrites the result folder."""
    out = fresh_dir(spark, purpose)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", fresh_dir(spark, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return out


def read_listing_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope of the listing topic, read as a stream from the earliest message."""
    stream = read_listing_stream(spark, table_path(data_dir, "listing_messages"))
    out = _to_files(stream, spark, "listing-envelopes")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out).select(*ENVELOPE_COLUMNS)


def stream_dedup_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes with repeats of an earlier (topic, partition, offset) dropped, as a stream.

    The streaming de-duplication keeps every seen id in the state store (no watermark), so a
    repeat is dropped however late it arrives.
    """
    stream = read_listing_stream(spark, table_path(data_dir, "listing_messages"))
    out = _to_files(M.distinct_envelopes(stream), spark, "distinct-envelopes")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out).select(*ENVELOPE_COLUMNS)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of accepted and rejected messages by reason, as a streaming aggregation."""
    stream = M.distinct_envelopes(read_listing_stream(spark, table_path(data_dir, "listing_messages")))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    counts = M.classify_messages(stream).groupBy(outcome).agg(F.count(F.lit(1)).alias("messages"))
    out = _complete_to_files(counts, spark, "reject-counts")
    return spark.read.parquet(out).select("outcome", F.col("messages").cast("bigint"))


def stream_hourly_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages and distinct homes per UTC hour of sighting, as streaming aggregations.

    Windows are keyed by their start and aggregated without a watermark, so a late message is
    counted in its own hour however late it comes.  Distinct homes come from a second stream
    that de-duplicates (hour, APN, county) first, since streams have no exact distinct count.
    """
    path = table_path(data_dir, "listing_messages")

    def accepted_with_hour():
        stream = M.distinct_envelopes(read_listing_stream(spark, path))
        ok, _ = M.split_rejects(M.classify_messages(stream))
        return ok.withColumn("window_start", F.window("timestamp", "1 hour").start)

    msgs = accepted_with_hour().groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"))
    homes = (
        accepted_with_hour()
        .select("window_start", "APN", "county")
        .dropDuplicates(["window_start", "APN", "county"])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("homes"))
    )
    m = spark.read.parquet(_complete_to_files(msgs, spark, "hourly-messages"))
    h = spark.read.parquet(_complete_to_files(homes, spark, "hourly-homes"))
    return m.join(h, "window_start").select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("messages").cast("bigint"),
        F.col("homes").cast("bigint"),
    )


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions of each property, brought up to date with every batch of messages."""
    root = fresh_dir(spark, "sessions")
    return sessions.follow_sessions(spark, table_path(data_dir, "listing_messages"), f"listings.{_table_name(root)}", root)


def off_market_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than 30 days in which a home wasn't seen, as reported and not withdrawn since."""
    root = fresh_dir(spark, "off-market")
    log = sessions.log_off_market(spark, table_path(data_dir, "listing_messages"), f"listings.{_table_name(root)}", root)
    return sessions.standing_gaps(log)


def _table_name(folder: str) -> str:
    return folder.rpartition("/")[2].replace("-", "_")


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price alerts that stand after the whole stream; each batch sends its own as it is processed."""
    return standing_alerts(log_price_alerts(spark, table_path(data_dir, "listing_messages"), fresh_dir(spark, "alerts")))


def stream_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and unusable pages per crawl, counted anew with every batch of captured pages."""
    captured = read_pages(spark, table_path(data_dir, "crawl_pages"), streaming=True)
    return spark.read.parquet(_complete_to_files(pages.page_health(captured), spark, "page-health"))


def _ingest_pages(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    runs, labels = read_table(spark, data_dir, "crawl_runs"), read_table(spark, data_dir, "field_labels")
    return pages.stream_ingest_pages(spark, table_path(data_dir, "crawl_pages"), runs, labels, root, fresh_dir(spark, "checkpoint"))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ingestion run as a stream over the captured pages; the accepted listings."""
    return _ingest_pages(spark, data_dir, fresh_dir(spark, "page-store"))


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards seen, accepted, without photos and rejected per crawl, as counted while pages stream in."""
    root = fresh_dir(spark, "page-store")
    _ingest_pages(spark, data_dir, root)
    return pages.counts_so_far(spark, root)

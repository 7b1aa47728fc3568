"""Page ingestion as a stream: pages are parsed once as they land, listings published per batch.

Every micro-batch parses its pages once and stores the parsed search cards and detail records
in its own idempotent folders.  The crawls that it touches are then joined anew from their stored
records, whose cards and detail pages may have come in any order; the listings and rejects of the
batch's search pages are written out, and so are the counts of these crawls so far, which can be
read while the stream runs.  The final listing table is computed from the stored parsed records with
the batch rules, so it equals a batch run on the same pages whatever the batch boundaries.  Page counts
of each batch are also observable on the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.operators.extract import PAGE_KEY, page_records
from estatemill.operators.pages import extract_pages
from estatemill.plans.ingest import accepted_listings, ingest_metrics_of, outcomes_from_records, page_rejects
from estatemill.schema import SECTIONS
from estatemill.sources.pages import read_pages
from estatemill.streaming.consume import run_to_end
from estatemill.streaming.store import load_id_for, path_exists

COUNTS = ["seen", "accepted", "no_photos", "rejected"]


class PageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def write(self, part: str, rows: DataFrame, load_id: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self._path(part)}/load_id={load_id}/batch_id={batch_id}")

    def read(self, part: str, like: DataFrame) -> DataFrame:
        """Everything stored under ``part``, with its ``load_id`` and ``batch_id`` columns."""
        if not path_exists(self.spark, self._path(part)):
            empty = like.withColumn("load_id", F.lit("")).withColumn("batch_id", F.lit(0))
            return self.spark.createDataFrame([], empty.schema)
        return self.spark.read.parquet(self._path(part))


def stream_ingest_pages(
    spark: SparkSession,
    pages_source: str,
    crawl_runs: DataFrame,
    field_labels: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run page ingestion over ``pages_source`` as a stream; return the accepted listings.

    :func:`counts_so_far` tells after every batch what became of the cards seen until then.
    """
    store = PageStore(spark, root)
    load_id = load_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = page_records(batch, field_labels)
        store.write("records", records, load_id, batch_id)
        stored = store.read("records", records)
        new = stored.filter((F.col("load_id") == load_id) & (F.col("batch_id") == batch_id))
        # Crawl ids rise with time, so their range keeps the files of other days from being read.
        first, last = new.agg(F.min("crawl_id"), F.max("crawl_id")).first()
        touched = stored.filter(F.col("crawl_id").between(first, last)).join(new.select("crawl_id").distinct(), "crawl_id", "left_semi")
        outcomes = outcomes_from_records(touched.drop("load_id", "batch_id"), crawl_runs).persist()
        try:
            searches = new.filter(F.col("kind") == "search").select("crawl_id", F.col("url").alias("page_url")).distinct()
            mine = outcomes.join(searches, ["crawl_id", "page_url"], "left_semi")
            store.write("listings", accepted_listings(mine), load_id, batch_id)
            store.write("rejects", page_rejects(mine), load_id, batch_id)
            crawls = touched.filter(F.col("kind") == "search").select("crawl_id").distinct()
            counts = crawls.join(ingest_metrics_of(outcomes), "crawl_id", "left").na.fill(0, COUNTS)
            store.write("counts", counts.withColumn("counted_at", F.current_timestamp()), load_id, batch_id)
        finally:
            outcomes.unpersist()

    stream = read_pages(spark, pages_source, streaming=True, max_files_per_trigger=max_files_per_trigger).observe(
        "page_counts",
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("kind") == "search").alias("search_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_pages"),
    )
    run_to_end(stream.writeStream.foreachBatch(write), checkpoint)
    return final_listings(spark, root, crawl_runs, field_labels)


def counts_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the cards seen, accepted, without photos and rejected after the latest batch that touched it.

    Reads only what finished batches stored under ``root``, so any session can follow a running load.
    Before the first batch there are no rows.
    """
    nothing = spark.createDataFrame([], f"crawl_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, counted_at timestamp")
    stored = PageStore(spark, root).read("counts", nothing)
    latest = F.max_by(F.struct(*COUNTS), F.struct("counted_at", "batch_id")).alias("latest")
    return stored.groupBy("crawl_id").agg(latest).select("crawl_id", "latest.*")


def final_listings(spark: SparkSession, root: str, crawl_runs: DataFrame, field_labels: DataFrame) -> DataFrame:
    """Accepted listings over every stored parsed page, by the batch rules."""
    records = spark.read.parquet(f"{root.rstrip('/')}/records").drop("load_id", "batch_id")
    return accepted_listings(outcomes_from_records(records, crawl_runs))


def page_health(pages: DataFrame) -> DataFrame:
    """Per crawl, how many captured pages have what later steps need; batch or stream.

    A search page needs its results, a detail page all four sections.  ``blocked`` pages have none of
    it, ``incomplete`` ones some.  A fetch captured twice counts once: on a stream, the ids of all
    fetches are kept as state, so that a repeat is known however late it comes.
    """
    wanted = extract_pages(pages.filter(F.col("kind").isin("search", "detail")))
    found = F.when(F.col("kind") == "search", F.array("has_results")).otherwise(F.array(*[f"has_{s}" for s in SECTIONS]))
    fetches = wanted.select(*PAGE_KEY, found.alias("found")).dropDuplicates(PAGE_KEY)
    some, all_ = F.exists("found", lambda f: f), F.forall("found", lambda f: f)
    return fetches.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(all_).alias("usable"),
        F.count_if(some & ~all_).alias("incomplete"),
        F.count_if(~some).alias("blocked"),
        F.count_if(some.isNull()).alias("no_html"),
    )

"""Page operators as jobs over the captured pages, and comparisons between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.operators import extract as X
from estatemill.plans.ingest import load_page_inputs, page_outcomes, page_rejects
from estatemill.plans.properties import message_quarantine
from estatemill.sources.pages import read_pages
from estatemill.sources.tables import fresh_dir, read_table, table_path


def pages(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "crawl_pages"), kind=kind)


def read_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both kinds of captured pages, as stored, with the declared schema."""
    return pages(spark, data_dir)


def select_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.select_sections(pages(spark, data_dir))


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.explode_cards(pages(spark, data_dir, "search"))


def extract_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_card_fields(pages(spark, data_dir, "search"))


def resolve_link(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = X.extract_card_fields(pages(spark, data_dir, "search"))
    linked = X.with_links(cards, read_table(spark, data_dir, "crawl_runs"))
    return linked.select("crawl_id", "page_url", "fetched_at", "card_pos", "link")


def extract_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_photos(pages(spark, data_dir, "detail"))


def compact_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.compact_photos(X.extract_photos(pages(spark, data_dir, "detail")))


def _section(section: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "field_labels")
        return X.extract_section(pages(spark, data_dir, "detail"), labels, section)

    run.__name__ = f"extract_{section}"
    return run


extract_fees = _section("key_details")
extract_listing_agent = _section("listing_agent")
extract_site_agent = _section("site_agent")
extract_public_facts = _section("public_facts")


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card with the latest capture time of its detail page in the same crawl."""
    p = pages(spark, data_dir)
    cards = X.with_links(X.extract_card_fields(p), read_table(spark, data_dir, "crawl_runs"))
    details = p.filter((F.col("kind") == "detail") & F.col("html").isNotNull()).select(
        "crawl_id", "url", "fetched_at"
    )
    attached = X.attach_details(cards, details)
    return attached.select("crawl_id", "page_url", "fetched_at", "card_pos", "link", "detail_fetched_at")


def merge_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw 20-field listings of the cards (latest search fetch) that have a detail page."""
    return X.merge_sections(page_outcomes(*load_page_inputs(spark, data_dir)))


def reject_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rejected cards of page ingestion and rejected messages of consumption, with reasons.

    The rejects are written to their own table (a fresh folder under the work folder by
    default) and returned as read back.
    """
    page_side = page_rejects(page_outcomes(*load_page_inputs(spark, data_dir)))
    rejects = page_side.unionByName(message_quarantine(spark, data_dir))
    out = target or fresh_dir(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL card links of each crawl, with the crawl's location and start."""
    cards = X.extract_card_fields(pages(spark, data_dir, "search"))
    runs = read_table(spark, data_dir, "crawl_runs")
    linked = X.with_links(cards, runs).filter(F.col("link").isNotNull())
    crawl_info = runs.select("crawl_id", "location", "started_at")
    return linked.select("crawl_id", "link").distinct().join(crawl_info, "crawl_id")


def new_listings_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl with cards: distinct links, and those unseen in earlier crawls of the location.

    A link is new in the crawl where it first appears within its location, so one grouped
    minimum per (location, link) replaces any comparison of crawl pairs.
    """
    links = crawl_links(spark, data_dir)
    first = links.groupBy("location", "link").agg(F.min(F.struct("started_at", "crawl_id")).alias("_first"))
    marked = links.join(first, ["location", "link"]).withColumn(
        "_new", F.col("_first.crawl_id") == F.col("crawl_id")
    )
    return marked.groupBy("crawl_id", "location").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("_new").alias("new_links")
    )


def delisted_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links shown by a location's previous crawl with cards that vanished from the next one."""
    links = crawl_links(spark, data_dir)
    crawls = links.select("crawl_id", "location", "started_at").distinct()
    order = Window.partitionBy("location").orderBy("started_at", "crawl_id")
    chain = crawls.withColumn("prev_crawl_id", F.lag("crawl_id").over(order)).filter(
        F.col("prev_crawl_id").isNotNull()
    )
    prev_links = chain.select("crawl_id", "prev_crawl_id").join(
        links.select(F.col("crawl_id").alias("prev_crawl_id"), "link"), "prev_crawl_id"
    )
    current = links.select("crawl_id", "link")
    return prev_links.join(current, ["crawl_id", "link"], "left_anti").select("crawl_id", "link", "prev_crawl_id")

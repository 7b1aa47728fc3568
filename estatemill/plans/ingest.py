"""Page ingestion: captured search and detail pages to cleaned wire listings.

The daily job parses each page once, joins every card to the latest capture of its detail
page in the same crawl, labels broken listings with a reason instead of failing, cleans the
rest exactly as the producer does and publishes them as keyed messages.  Rejects go to a
quarantine table; per-crawl counts are reported from the same, once-computed outcome table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions.casting import type_listing
from estatemill.functions.cleaning import cleaned_wire_columns
from estatemill.operators.extract import cards_and_details, page_records
from estatemill.operators.profile import DEFAULT_PROFILE, SiteProfile
from estatemill.operators.upsert import latest_per_key
from estatemill.schema import KEY_COLUMNS, SECTIONS, TABLE_FIELDS, WIRE_FIELDS
from estatemill.sources.pages import read_pages
from estatemill.sources.tables import read_table, table_path

BROKEN_CARD = "broken_card"
MISSING_DETAIL_PAGE = "missing_detail_page"
MISSING_SECTION = "missing_section"
PAGE_REJECT_REASONS = [BROKEN_CARD, MISSING_DETAIL_PAGE, MISSING_SECTION]

LISTING_KEY = ["crawl_id", "page_url", "card_pos"]


def page_reject_reason() -> F.Column:
    """First failing check of an attached card: broken card, no detail page, missing section."""
    broken = F.lit(False)
    for c in ["address", "price", "beds", "baths", "href"]:
        broken = broken | F.col(c).isNull()
    has_all = F.lit(True)
    for s in SECTIONS:
        has_all = has_all & F.coalesce(F.col(f"has_{s}"), F.lit(False))
    return (
        F.when(broken, F.lit(BROKEN_CARD))
        .when(F.col("detail_fetched_at").isNull(), F.lit(MISSING_DETAIL_PAGE))
        .when(~has_all, F.lit(MISSING_SECTION))
    )


def page_outcomes(
    pages: DataFrame,
    crawl_runs: DataFrame,
    field_labels: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Every card of each search url's latest fetch, attached to its detail page, with a reason.

    Columns: card lineage (``crawl_id, page_url, card_pos``), ``detail_fetched_at``, the raw
    card fields, ``href``, ``link``, detail section flags, compacted ``photos``, the 14 raw
    section fields and ``reject_reason`` (NULL when accepted).  Pages are scanned and parsed
    once for both kinds.
    """
    return outcomes_from_records(page_records(pages, field_labels, profile), crawl_runs)


def outcomes_from_records(records: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Outcomes from already parsed page records (see :func:`page_outcomes`)."""
    attached = cards_and_details(records, crawl_runs)
    return attached.withColumn("reject_reason", page_reject_reason())


def accepted_listings(outcomes: DataFrame) -> DataFrame:
    """Accepted cards as cleaned wire listings, with the detail fetch time as ``fetched_at``."""
    ok = outcomes.filter(F.col("reject_reason").isNull())
    exprs = cleaned_wire_columns()
    return ok.select(
        *LISTING_KEY,
        F.col("detail_fetched_at").alias("fetched_at"),
        *[e.alias(f) for f, e in exprs.items()],
    )


def page_rejects(outcomes: DataFrame) -> DataFrame:
    """Rejected cards in quarantine form; the payload is the card's link (NULL if none)."""
    bad = outcomes.filter(F.col("reject_reason").isNotNull())
    return bad.select(
        F.lit("page").alias("stage"),
        F.concat_ws("|", F.col("crawl_id").cast("string"), "page_url", F.col("card_pos").cast("string")).alias(
            "record_id"
        ),
        "reject_reason",
        F.col("link").alias("payload"),
    )


def load_page_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages = read_pages(spark, table_path(data_dir, "crawl_pages"))
    return pages, read_table(spark, data_dir, "crawl_runs"), read_table(spark, data_dir, "field_labels")


def ingest_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned wire listings of every accepted card in the captured pages."""
    return accepted_listings(page_outcomes(*load_page_inputs(spark, data_dir)))


def typed_page_listings(listings: DataFrame) -> DataFrame:
    """Accepted wire listings typed like the stored table (lenient integer and float casts)."""
    return type_listing(listings)


def build_property_table(listings: DataFrame) -> DataFrame:
    """Typed property table from page listings: latest listing per (APN, county).

    Listings are ordered by detail fetch time, ties broken by (crawl_id, page_url, card_pos).
    """
    typed = typed_page_listings(listings)
    cols = TABLE_FIELDS + ["fetched_at"]
    return latest_per_key(
        typed.select(*cols, *LISTING_KEY),
        keys=KEY_COLUMNS,
        order=["fetched_at"] + LISTING_KEY,
        columns=cols + LISTING_KEY,
    ).select(*cols)


def build_property_table_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job from captured pages straight to the typed table, no broker in between."""
    return build_property_table(ingest_crawl_pages(spark, data_dir))


def crawl_quality(outcomes: DataFrame, pages: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per crawl of the run table: cards seen, accepted, rejects by reason, photo-less, detail urls."""
    counts = outcomes.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in PAGE_REJECT_REASONS],
        F.count_if(F.col("reject_reason").isNull() & (F.size("photos") == 0)).alias("no_photos"),
    )
    details = (
        pages.filter(F.col("kind") == "detail")
        .groupBy("crawl_id")
        .agg(F.count_distinct("url").alias("detail_pages"))
    )
    runs = crawl_runs.select("crawl_id", "status")
    out = runs.join(counts, "crawl_id", "left").join(details, "crawl_id", "left")
    zeros = ["cards", "accepted", *PAGE_REJECT_REASONS, "no_photos", "detail_pages"]
    return out.select(
        "crawl_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zeros]
    )


def crawl_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, runs, labels = load_page_inputs(spark, data_dir)
    return crawl_quality(page_outcomes(pages, runs, labels), pages, runs)


def ingest_metrics_of(outcomes: DataFrame) -> DataFrame:
    """Per crawl with a counted search page: cards seen, accepted, photo-less and rejected."""
    return outcomes.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("seen"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNull() & (F.size("photos") == 0)).alias("no_photos"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def field_fill(listings: DataFrame) -> DataFrame:
    """Per crawl and wire field: accepted listings with a non-empty value, and all accepted."""
    filled = [
        F.count_if(F.size(f) > 0 if f == "photos" else F.col(f) != "").alias(f) for f in WIRE_FIELDS
    ]
    per_crawl = listings.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("total"), *filled)
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in WIRE_FIELDS])
    ).alias("s")
    return per_crawl.select("crawl_id", "total", stack).select(
        "crawl_id", "s.field", F.col("s.filled").cast("bigint").alias("filled"), F.col("total").cast("bigint")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_fill(ingest_crawl_pages(spark, data_dir))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl with a counted search page: cards seen, accepted, photo-less and rejected.

    A crawl whose search pages hold no cards still appears, with zeros.
    """
    pages, runs, labels = load_page_inputs(spark, data_dir)
    crawls = pages.filter(F.col("kind") == "search").select("crawl_id").distinct()
    counts = ingest_metrics_of(page_outcomes(pages, runs, labels))
    cols = ["seen", "accepted", "no_photos", "rejected"]
    return crawls.join(counts, "crawl_id", "left").select(
        "crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def run_page_ingestion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    publish_format: str = "parquet",
    publish_options: dict[str, str] | None = None,
) -> dict[str, str]:
    """The daily page-ingestion job: every output written once, from one parse of the pages.

    Writes, under ``out_dir`` (a fresh folder under the work folder by default): ``outcomes``
    (every card with its reason, the single materialised parse), ``listings`` (accepted,
    cleaned wire listings), ``quarantine`` (rejected cards with stage, record id, reason and
    link), ``topic`` (the listings published as keyed messages stamped with the detail fetch
    time; ``publish_format='kafka'`` sends them to a broker instead) and ``metrics`` (per-crawl
    counts).  Returns the folder of each output.
    """
    from estatemill.sources.messages import publish_listings
    from estatemill.sources.tables import fresh_dir

    out = (out_dir or fresh_dir(spark, "page-ingestion")).rstrip("/")
    paths = {name: f"{out}/{name}" for name in ["outcomes", "listings", "quarantine", "topic", "metrics"]}
    pages, runs, labels = load_page_inputs(spark, data_dir)
    page_outcomes(pages, runs, labels).write.mode("errorifexists").parquet(paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])
    accepted_listings(outcomes).write.mode("errorifexists").parquet(paths["listings"])
    page_rejects(outcomes).write.mode("errorifexists").parquet(paths["quarantine"])
    listings = spark.read.parquet(paths["listings"])
    publish_listings(listings, paths["topic"], fmt=publish_format, options=publish_options, time_col="fetched_at")
    crawls = pages.filter(F.col("kind") == "search").select("crawl_id").distinct()
    metrics = crawls.join(ingest_metrics_of(outcomes), "crawl_id", "left").na.fill(0)
    metrics.write.mode("errorifexists").parquet(paths["metrics"])
    return paths


def ingest_crawl_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page-ingestion job and return the accepted listings it wrote."""
    return spark.read.parquet(run_page_ingestion(spark, data_dir)["listings"])


def build_property_table_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Pages to the typed property table, written to a new folder and read back.

    Broken listings are set aside with their reason by the ingestion step; the table is built
    from the accepted listings it wrote.
    """
    from estatemill.sources.tables import fresh_dir

    paths = run_page_ingestion(spark, data_dir)
    out = target or fresh_dir(spark, "property-table-from-pages")
    build_property_table(spark.read.parquet(paths["listings"])).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)

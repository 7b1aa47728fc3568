"""Market and data-quality reports over the topic and the property table after the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.functions.casting import lenient_float, lenient_int
from estatemill.operators.upsert import latest_per_key
from estatemill.plans.properties import accepted_typed, table_after_load, well_formed
from estatemill.schema import FLOAT_FIELDS, INTEGER_FIELDS, KEY_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def county_market_summary_of(table: DataFrame) -> DataFrame:
    """Per county: homes, priced homes, median and range of price, mean price per square foot."""
    ppsf = F.when((F.col("price") > 0) & (F.col("finished_sqft") > 0), F.col("price") / F.col("finished_sqft"))
    return table.groupBy("county").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count("price").alias("priced"),
        F.median("price").cast("double").alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(ppsf).alias("price_per_sqft"),
    )


def county_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_market_summary_of(table_after_load(spark, data_dir, ["price", "finished_sqft"]))


def top_priced_of(table: DataFrame, n: int = 5, spread: int = 64) -> DataFrame:
    """Homes whose rank by price within their county is at most ``n``, ties included.

    A county may hold a large share of all homes, so ranks are first taken inside ``spread``
    hash buckets of each county; a home outside its bucket's top ``n`` cannot be in the county's
    top ``n``, so only the few survivors are ranked per county.
    """
    priced = table.filter(F.col("price").isNotNull()).select("county", "APN", "price")
    bucket = F.pmod(F.xxhash64("APN"), F.lit(spread))
    local = Window.partitionBy("county", "_b").orderBy(F.col("price").desc())
    survivors = (
        priced.withColumn("_b", bucket)
        .withColumn("_r", F.rank().over(local))
        .filter(F.col("_r") <= n)
        .drop("_b", "_r")
    )
    county = Window.partitionBy("county").orderBy(F.col("price").desc())
    return survivors.withColumn("rank", F.rank().over(county)).filter(F.col("rank") <= n)


def top_priced_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_priced_of(table_after_load(spark, data_dir, ["price"]))


def listing_agent_leaderboard_of(table: DataFrame) -> DataFrame:
    """Per non-empty listing agent name: homes, homes with a contact, mean price."""
    named = table.filter(F.col("listing_agent_name").isNotNull() & (F.col("listing_agent_name") != ""))
    return named.groupBy("listing_agent_name").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count_if(F.col("listing_agent_contact").isNotNull() & (F.col("listing_agent_contact") != "")).alias(
            "with_contact"
        ),
        F.avg("price").alias("avg_price"),
    )


def listing_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_agent_leaderboard_of(
        table_after_load(spark, data_dir, ["listing_agent_name", "listing_agent_contact", "price"])
    )


def photo_reuse_of(table: DataFrame) -> DataFrame:
    """Photo URLs found in the photos of two or more distinct property rows."""
    photos = table.select(*KEY_COLUMNS, F.explode("photos").alias("photo_url")).filter(
        F.col("photo_url").isNotNull() & (F.col("photo_url") != "")
    )
    return (
        photos.distinct()
        .groupBy("photo_url")
        .agg(F.count(F.lit(1)).alias("homes"))
        .filter(F.col("homes") >= 2)
    )


def photo_reuse_across_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return photo_reuse_of(table_after_load(spark, data_dir, ["photos"]))


def generated_key_homes_of(table: DataFrame) -> DataFrame:
    """Links held by two or more rows whose parcel number is not all ASCII digits."""
    generated = table.filter(~F.col("APN").rlike(r"^[0-9]+\z") & F.col("link").isNotNull())
    return (
        generated.groupBy("link")
        .agg(F.count(F.lit(1)).alias("keys"), F.sort_array(F.collect_list("APN")).alias("apns"))
        .filter(F.col("keys") >= 2)
    )


def generated_key_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return generated_key_homes_of(table_after_load(spark, data_dir, ["link"]))


def stale_properties_of(table: DataFrame, days: int = 30) -> DataFrame:
    """Rows not seen for more than ``days`` days before the newest row of the table."""
    t_max = table.agg(F.max(F.unix_micros("timestamp")).alias("m")).first()["m"]
    if t_max is None:
        return table.select(*KEY_COLUMNS, "timestamp", F.lit(None).cast("int").alias("days_stale")).limit(0)
    age = F.lit(t_max) - F.unix_micros("timestamp")
    return table.filter(age > days * MICROS_PER_DAY).select(
        *KEY_COLUMNS, "timestamp", F.floor(age / MICROS_PER_DAY).cast("int").alias("days_stale")
    )


def stale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_properties_of(table_after_load(spark, data_dir, []))


def monthly_county_prices_of(messages: DataFrame) -> DataFrame:
    """Per county and UTC month: homes seen and the mean of each home's latest price that month."""
    with_month = messages.withColumn("month", F.trunc(utc_date(F.col("timestamp")), "month"))
    latest = latest_per_key(
        with_month.select(*KEY_COLUMNS, "month", "price", "timestamp", "partition", "offset"),
        keys=KEY_COLUMNS + ["month"],
    )
    return latest.groupBy("county", "month").agg(
        F.count(F.lit(1)).alias("homes"), F.avg("price").alias("avg_price")
    )


def monthly_county_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_county_prices_of(accepted_typed(spark, data_dir))


def uncastable_values_of(texts: DataFrame) -> DataFrame:
    """Per column and raw text: how many envelopes carry non-empty text that fails its cast."""
    checks = [F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value"), lenient_int(c).isNull().alias("bad")) for c in INTEGER_FIELDS]
    checks += [F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value"), lenient_float(c).isNull().alias("bad")) for c in FLOAT_FIELDS]
    cells = texts.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    bad = cells.filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & F.col("bad"))
    return bad.groupBy("column", "raw_value").agg(F.count(F.lit(1)).alias("messages"))


def uncastable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncastable_values_of(well_formed(spark, data_dir))


def approx_distinct_homes_of(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per county: HyperLogLog++ estimate of distinct parcel numbers in its messages."""
    return messages.groupBy("county").agg(
        F.approx_count_distinct("APN", rsd).cast("double").alias("homes_estimate")
    )


def approx_distinct_homes_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_homes_of(accepted_typed(spark, data_dir, dedupe=False))


def approx_price_quantiles_of(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per county with a price: approximate 25th, 50th and 90th percentiles of price.

    ``percentile_approx`` keeps a bounded sketch per county and merges sketches map-side, so a
    county with a huge share of homes costs no more memory than a small one.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.9], accuracy)
    return (
        table.filter(F.col("price").isNotNull())
        .groupBy("county")
        .agg(q.alias("q"))
        .select("county", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p90"])])
    )


def approx_price_quantiles_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles_of(table_after_load(spark, data_dir, ["price"]))


def frequent_homes_of(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Properties that each take at least ``share`` of all accepted messages, with their share.

    Counts are exact: a grouped count combines map-side, so even the hottest key costs one row
    per task in the shuffle.  The total is a single scalar.
    """
    per_key = messages.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    total = messages.count()
    if total == 0:
        return per_key.select(*KEY_COLUMNS, F.lit(None).cast("double").alias("share_estimate")).limit(0)
    return per_key.filter(F.col("n") >= F.lit(share * total)).select(
        *KEY_COLUMNS, (F.col("n") / F.lit(total)).alias("share_estimate")
    )


def frequent_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_homes_of(accepted_typed(spark, data_dir))


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row chosen independently with probability ``fraction``, by a seeded hash of its key.

    The draw depends only on the row's key and the seed, never on partitioning or task
    retries, so the same seed gives the same sample.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY_COLUMNS])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return table.filter(u < fraction)


def sample_listings_for_review(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sample_rows(table_after_load(spark, data_dir), 0.01, seed)

"""Market and agent reports that look across versions and sightings of each home.

* ``agent_contact_changes``: how often a listing agent's published contact changes between
  consecutive versions of a home they list (a sign of stale or mistyped contacts).
* ``listing_lifetime_per_county``: how long homes stay on the market, per county, as days
  between a home's first and last sighting.
* ``price_per_sqft_by_style``: current price per finished square foot by county and style,
  with the homes whose area looks mistyped.
* ``agent_price_reductions``: per listing agent, how many of their homes had their price cut
  between versions, and by how much.
* ``days_to_first_price_cut``: per county, how long homes wait from their first sighting to
  their first price cut.
* ``county_price_index``: asking prices per county and month, comparing each home with itself,
  so that a changing mix of homes doesn't look like a price change.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.operators.sequence import keyed_sequence
from estatemill.plans.history import hour_chunk
from estatemill.plans.properties import accepted_typed, table_after_load
from estatemill.plans.reports import MICROS_PER_DAY, utc_date
from estatemill.schema import KEY_COLUMNS, ORDER_COLUMNS

# Day bands of a home's listing lifetime: (column, lowest day, highest day or None).
LIFETIME_BANDS = [
    ("same_day", 0, 0),
    ("within_week", 1, 7),
    ("within_month", 8, 30),
    ("within_quarter", 31, 90),
    ("longer", 91, None),
]

# A home whose price per square foot is this many times off its group's geometric mean is
# reported as a likely mistyped area.
SUSPECT_FACTOR = 10.0


def _present(c: str) -> F.Column:
    return F.nullif(F.col(c), F.lit(""))


def agent_contact_changes_of(messages: DataFrame) -> DataFrame:
    """Per listing agent: homes listed, consecutive version pairs naming them, contact changes.

    A pair is two consecutive versions of one home that both name the agent; it counts as a
    change when the contact differs (an empty contact counts as none).  Versions are ordered
    with :func:`keyed_sequence`, so a home with a huge number of versions spreads over many
    tasks; both groupings then combine map-side.
    """
    rows = messages.select(
        *KEY_COLUMNS,
        *ORDER_COLUMNS,
        _present("listing_agent_name").alias("agent"),
        _present("listing_agent_contact").alias("contact"),
    )
    seq = keyed_sequence(rows, KEY_COLUMNS, ORDER_COLUMNS, hour_chunk(), lag_cols=["agent", "contact"])
    pair = (F.col("seq") > 1) & (F.col("prev_agent") == F.col("agent"))
    changed = pair & ~F.col("contact").eqNullSafe(F.col("prev_contact"))
    per_home = (
        seq.filter(F.col("agent").isNotNull())
        .groupBy("agent", *KEY_COLUMNS)
        .agg(F.count_if(pair).alias("pairs"), F.count_if(changed).alias("changes"))
    )
    per_agent = per_home.groupBy("agent").agg(
        F.count(F.lit(1)).alias("homes"),
        F.sum("pairs").alias("version_pairs"),
        F.sum("changes").alias("contact_changes"),
    )
    rate = F.when(F.col("version_pairs") > 0, F.col("contact_changes") / F.col("version_pairs"))
    return per_agent.select(
        F.col("agent").alias("listing_agent_name"),
        "homes",
        "version_pairs",
        "contact_changes",
        rate.cast("double").alias("change_rate"),
    )


def agent_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_contact_changes_of(accepted_typed(spark, data_dir))


def agent_price_reductions_of(messages: DataFrame) -> DataFrame:
    """Per listing agent: homes listed, homes with a price cut, cuts, mean and largest cut (%).

    A cut is a version whose price is below the latest earlier price of its home; it is
    credited to the agent named on that version.  The percentage is taken from a positive
    earlier price.  Previous prices come from :func:`keyed_sequence`, so a home with a huge
    number of versions spreads over many tasks, and both groupings combine map-side.
    """
    rows = messages.select(
        *KEY_COLUMNS, *ORDER_COLUMNS, _present("listing_agent_name").alias("agent"), "price"
    )
    seq = keyed_sequence(rows, KEY_COLUMNS, ORDER_COLUMNS, hour_chunk(), last_nonnull_cols=["price"])
    prev = F.col("prev_nn_price")
    cut = prev.isNotNull() & F.col("price").isNotNull() & (F.col("price") < prev)
    pct = F.when(cut & (prev > 0), (prev - F.col("price")) / prev * 100.0)
    per_home = (
        seq.filter(F.col("agent").isNotNull())
        .withColumn("_pct", pct)
        .groupBy("agent", *KEY_COLUMNS)
        .agg(
            F.count_if(cut).alias("_cuts"),
            F.sum("_pct").alias("_pct_sum"),
            F.count("_pct").alias("_pct_n"),
            F.max("_pct").alias("_pct_max"),
        )
    )
    per_agent = per_home.groupBy("agent").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count_if(F.col("_cuts") > 0).alias("homes_with_cut"),
        F.sum("_cuts").alias("cuts"),
        (F.sum("_pct_sum") / F.sum("_pct_n")).alias("avg_cut_pct"),
        F.max("_pct_max").alias("max_cut_pct"),
    )
    return per_agent.select(
        F.col("agent").alias("listing_agent_name"),
        "homes",
        "homes_with_cut",
        (F.col("homes_with_cut") / F.col("homes")).alias("share_with_cut"),
        "cuts",
        "avg_cut_pct",
        "max_cut_pct",
    )


def agent_price_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_price_reductions_of(accepted_typed(spark, data_dir))


def days_to_first_price_cut_of(messages: DataFrame) -> DataFrame:
    """Per county: homes, homes with a price cut, their share, and mean, least and most whole
    days from a home's first accepted sighting to its first cut.

    A cut is a version priced below the latest earlier price of its home, as in
    :func:`agent_price_reductions_of`; the sequence is spread over tasks by
    :func:`keyed_sequence`, and the per-home grouping keeps only two minima, so it combines
    map-side however many versions the hottest home has.
    """
    rows = messages.select(*KEY_COLUMNS, *ORDER_COLUMNS, "price")
    seq = keyed_sequence(rows, KEY_COLUMNS, ORDER_COLUMNS, hour_chunk(), last_nonnull_cols=["price"])
    prev = F.col("prev_nn_price")
    cut = prev.isNotNull() & F.col("price").isNotNull() & (F.col("price") < prev)
    seen = F.unix_micros("timestamp")
    per_home = seq.groupBy(*KEY_COLUMNS).agg(
        F.min(seen).alias("_first"),
        F.min(F.when(cut, seen)).alias("_cut"),
    )
    days = F.floor((F.col("_cut") - F.col("_first")) / MICROS_PER_DAY).cast("int")
    waited = per_home.select("county", days.alias("days"))
    return waited.groupBy("county").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count("days").alias("homes_with_cut"),
        (F.count("days") / F.count(F.lit(1))).alias("share_with_cut"),
        F.avg("days").alias("avg_days_to_cut"),
        F.min("days").alias("min_days_to_cut"),
        F.max("days").alias("max_days_to_cut"),
    )


def days_to_first_price_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_first_price_cut_of(accepted_typed(spark, data_dir))


def listing_lifetime_of(messages: DataFrame) -> DataFrame:
    """Per county: homes, mean and longest lifetime in whole days, and homes per day band.

    A home's lifetime is the whole days between its first and last accepted sighting.  The
    first grouping keeps only a minimum and a maximum per home, so replayed or duplicated
    messages change nothing and the hottest home costs one partial row per task.
    """
    per_home = messages.groupBy(*KEY_COLUMNS).agg(
        F.min(F.unix_micros("timestamp")).alias("_first"),
        F.max(F.unix_micros("timestamp")).alias("_last"),
    )
    days = F.floor((F.col("_last") - F.col("_first")) / MICROS_PER_DAY).cast("int")
    lived = per_home.select("county", days.alias("days"))
    bands = []
    for name, low, high in LIFETIME_BANDS:
        inside = F.col("days") >= low
        if high is not None:
            inside = inside & (F.col("days") <= high)
        bands.append(F.count_if(inside).alias(name))
    return lived.groupBy("county").agg(
        F.count(F.lit(1)).alias("homes"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
        *bands,
    )


def listing_lifetime_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_lifetime_of(accepted_typed(spark, data_dir, dedupe=False))


def price_per_sqft_by_style_of(table: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Per county and style: priced homes with an area, mean, geometric mean, range of price
    per finished square foot, and ``suspect_areas``, the homes more than ``factor`` times off
    the geometric mean of their group.

    The per-group figures are one row per (county, style); they are joined back to the homes
    without a hint, so adaptive execution broadcasts them once it has measured their size and
    falls back to a shuffle join, with skew splitting for a hot county, when they are large.
    """
    homes = table.filter(
        (F.col("price") > 0) & (F.col("finished_sqft") > 0) & _present("style").isNotNull()
    ).select("county", "style", (F.col("price") / F.col("finished_sqft")).alias("ppsf"))
    homes = homes.withColumn("_ln", F.ln("ppsf"))
    groups = homes.groupBy("county", "style").agg(
        F.count(F.lit(1)).alias("homes"),
        F.avg("ppsf").alias("avg_price_per_sqft"),
        F.avg("_ln").alias("_mean_ln"),
        F.min("ppsf").alias("min_price_per_sqft"),
        F.max("ppsf").alias("max_price_per_sqft"),
    )
    off = F.abs(F.col("_ln") - F.col("_mean_ln")) > F.lit(math.log(factor))
    suspects = (
        homes.join(groups.select("county", "style", "_mean_ln"), ["county", "style"])
        .filter(off)
        .groupBy("county", "style")
        .agg(F.count(F.lit(1)).alias("suspect_areas"))
    )
    return groups.join(suspects, ["county", "style"], "left").select(
        "county",
        "style",
        "homes",
        "avg_price_per_sqft",
        F.exp("_mean_ln").alias("geo_mean_price_per_sqft"),
        "min_price_per_sqft",
        "max_price_per_sqft",
        F.coalesce(F.col("suspect_areas"), F.lit(0)).cast("bigint").alias("suspect_areas"),
    )


def price_per_sqft_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_per_sqft_by_style_of(table_after_load(spark, data_dir, ["price", "finished_sqft", "style"]))


def price_index_of(messages: DataFrame) -> DataFrame:
    """Asking prices per county and month against the month before, comparing each home with itself.

    A home's price in a month is its last one.  ``change`` is the geometric mean over the homes that
    also had a price in the county's previous month with any; ``price_index`` starts at 100 and
    follows the changes.
    """
    month = F.trunc(utc_date(F.col("timestamp")), "month").alias("month")
    last = F.max_by("price", F.struct(*ORDER_COLUMNS)).alias("price")
    prices = messages.filter("price > 0").groupBy("county", "APN", month).agg(last)
    of_home = Window.partitionBy("county", "APN").orderBy("month")
    steps = prices.select(
        "county", "month", F.lag("month").over(of_home).alias("before"),
        F.ln(F.col("price") / F.lag("price").over(of_home)).alias("step"),
    )
    # Homes whose last price is from the same earlier month are summed first; only then is it known
    # which month came before this one in the county.
    sums = steps.groupBy("county", "month", "before").agg(F.count("step").alias("n"), F.sum("step").alias("s"))
    per_month = sums.groupBy("county", "month").agg(F.max_by(F.struct("before", "n", "s"), "before").alias("p"))
    of_county = Window.partitionBy("county").orderBy("month")
    paired = F.col("p.before") == F.lag("month").over(of_county)
    log_change = F.when(paired, F.col("p.s") / F.col("p.n"))
    out = per_month.select("county", "month", F.when(paired, F.col("p.n")).otherwise(0).cast("bigint").alias("pairs"), log_change.alias("c"))
    index = 100 * F.exp(F.coalesce(F.sum("c").over(of_county), F.lit(0.0)))
    return out.select("county", "month", "pairs", F.exp("c").alias("change"), index.alias("price_index"))


def county_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index_of(accepted_typed(spark, data_dir, dedupe=False))

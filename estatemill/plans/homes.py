"""Views of the property table by home: last known values, one row per real home, comparables, estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.plans.clusters import identity_components
from estatemill.plans.properties import accepted_typed, stored_table, table_after_load
from estatemill.schema import DEFAULT_COUNTY, KEY_COLUMNS, ORDER_COLUMNS, PROPERTY_SCHEMA, TABLE_COLUMNS, TABLE_FIELDS, VERSIONED_FIELDS
from estatemill.sources.tables import stored


def _present(name: str) -> Column:
    """Whether a column holds a value: not NULL, '' or an empty list."""
    kind = PROPERTY_SCHEMA[name].dataType.typeName()
    if kind == "array":
        return F.size(name) > 0
    return F.col(name) != "" if kind == "string" else F.col(name).isNotNull()


def last_known_values_of(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Per property, each column's value in the newest version that has one.

    A stored row and its messages are the versions of a property; a message beats a stored row of
    equal order.  ``filled`` names the columns that the newest version lacks and an older one
    supplies.  A column that no version has stays as the newest version gives it.
    """
    versions = current.select(*TABLE_COLUMNS, F.lit(0).alias("_source")).unionByName(
        messages.select(*TABLE_COLUMNS, F.lit(1).alias("_source"))
    )
    order = F.struct(*ORDER_COLUMNS, "_source")
    known = [F.max_by(c, F.when(_present(c), order)).alias(f"_known_{c}") for c in VERSIONED_FIELDS]
    newest = F.max_by(F.struct(*VERSIONED_FIELDS, "timestamp"), order).alias("_newest")
    rows = versions.groupBy(*KEY_COLUMNS).agg(newest, *known).select(*KEY_COLUMNS, "_newest.*", *[f"_known_{c}" for c in VERSIONED_FIELDS])
    supplied = {c: ~F.coalesce(_present(c), F.lit(False)) & F.col(f"_known_{c}").isNotNull() for c in sorted(VERSIONED_FIELDS)}
    values = {c: F.coalesce(f"_known_{c}", c).alias(c) for c in VERSIONED_FIELDS}
    filled = F.array_compact(F.array(*[F.when(lacks, F.lit(c)) for c, lacks in supplied.items()]))
    return rows.select(*[values.get(c, F.col(c)) for c in TABLE_FIELDS], "timestamp", filled.alias("filled"))


def last_known_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_known_values_of(stored_table(spark, data_dir), accepted_typed(spark, data_dir, dedupe=False))


def consolidated(table: DataFrame) -> DataFrame:
    """One row per real home, from all rows of the property table that are the same home.

    The key comes from the row most likely to name the home rightly: a real parcel number (digits
    only) with a real county, else a real parcel number, else any; the newest of these.  All other
    columns come from the newest row.  ``merged`` counts the rows.
    """
    rows = stored(table.select(*TABLE_COLUMNS), "property-rows")
    real = F.col("APN").rlike(r"^[0-9]+\z")
    rank = F.when(real & (F.col("county") != DEFAULT_COUNTY), 0).when(real, 1).otherwise(2)
    # Ascending order of this struct is newest first, then smallest key.
    newest = [(-F.unix_micros("timestamp")).alias("t"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), *KEY_COLUMNS]
    values = [c for c in TABLE_COLUMNS if c not in KEY_COLUMNS]
    homes = rows.join(identity_components(rows), KEY_COLUMNS).groupBy("component").agg(
        F.min(F.struct(rank.alias("rank"), *newest)).alias("_key"),
        F.min_by(F.struct(*values), F.struct(*newest)).alias("_row"),
        F.count(F.lit(1)).alias("merged"),
    )
    return homes.select(*[F.col(f"_key.{c}" if c in KEY_COLUMNS else f"_row.{c}").alias(c) for c in TABLE_COLUMNS], "merged")


def consolidate_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidated(table_after_load(spark, data_dir))


def comparables_of(homes: DataFrame, n: int = 5) -> DataFrame:
    """For every home the ``n`` priced homes of its county, with as many beds, nearest in finished area.

    Homes of equal county, beds and area share one list of candidates, so no pairs of homes are
    formed: a list needs at most ``n + 1`` homes (one may be the home itself) of each of the ``n``
    nearest areas on either side.  Ties go to the smaller parcel number.
    """
    group, level = ["county", "beds"], ["county", "beds", "finished_sqft"]
    rows = homes.filter("beds IS NOT NULL AND finished_sqft >= 1").select("APN", *level, "price")
    rows = stored(rows, "sized-homes")
    by_apn = F.row_number().over(Window.partitionBy(*level).orderBy("APN"))
    priced = rows.filter("price > 0").withColumn("_n", by_apn).filter(F.col("_n") <= n + 1)
    candidates = priced.groupBy(*level).agg(F.collect_list(F.struct("APN", "price", "finished_sqft")).alias("_here"))
    levels = rows.select(*level).distinct().join(candidates, level, "left")
    # Number the areas that have priced homes; others take the number of the one before them.
    upward = Window.partitionBy(*group).orderBy("finished_sqft")
    levels = levels.withColumn("_place", F.count("_here").over(upward))
    around = Window.partitionBy(*group).orderBy("_place").rangeBetween(-n, n)
    nearby = F.transform(
        F.flatten(F.collect_list("_here").over(around)),
        lambda h: F.struct(F.abs(h["finished_sqft"] - F.col("finished_sqft")).alias("gap"), h["APN"].alias("APN"), h["price"].alias("price"), h["finished_sqft"].alias("sqft")),
    )
    levels = levels.select(*level, F.slice(F.array_sort(nearby), 1, n + 1).alias("_near"))
    others = F.slice(F.filter("_near", lambda h: h["APN"] != F.col("APN")), 1, n)
    listed = rows.join(levels, level).select("APN", "county", F.posexplode(others).alias("_i", "_c"))
    return listed.select(
        "APN", "county", (F.col("_i") + 1).alias("place"),
        F.col("_c.APN").alias("comparable_apn"), F.col("_c.price").alias("comparable_price"), F.col("_c.sqft").alias("comparable_sqft"),
    )


def comparable_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables_of(consolidate_homes(spark, data_dir))


def price_estimates_of(table: DataFrame, county_weight: float = 20.0) -> DataFrame:
    """The price expected of every home from its finished area and county.

    Log price is a line in log area, fitted by least squares over all priced homes with an area,
    plus the mean deviation of the county, drawn towards zero as if ``county_weight`` more homes had
    none.  Homes without an area get the mean log price in place of the line.  A home's own price,
    and those of rows with its link, are taken out of the sums before its line is fitted, so they
    cannot sway its estimate; sums are exact decimals, so nothing of them stays behind.  The
    estimate is NULL only where no other priced home is left.
    """
    y = F.when(F.col("price") >= 1, F.ln("price").cast("decimal(9,6)"))
    x = F.when(F.col("finished_sqft") >= 1, F.ln("finished_sqft").cast("decimal(9,6)"))
    # Rows without a link stand for themselves.
    home = F.when(F.col("link") != "", F.struct(F.col("link").alias("a"), F.lit("").alias("b"), F.lit(True).alias("linked")))
    home = F.coalesce(home, F.struct(F.col("APN").alias("a"), F.col("county").alias("b"), F.lit(False).alias("linked")))
    rows = stored(table.select(*KEY_COLUMNS, "price", home.alias("home"), x.alias("x"), y.alias("y")), "price-facts")

    sized = F.col("x").isNotNull()
    terms = {"n": F.when(sized, 1), "x": F.when(sized, F.col("x")), "y": F.when(sized, F.col("y")),
             "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y"), "m": F.lit(1), "z": F.col("y")}
    names = list(terms)

    def sums(prefix: str) -> list[Column]:
        return [F.coalesce(F.sum(e), F.lit(0)).alias(f"{prefix}{k}") for k, e in terms.items()]

    priced = rows.filter("y IS NOT NULL")
    everyone = priced.agg(*sums("all_"))
    out = rows.join(F.broadcast(everyone))  # one row of totals
    out = out.join(priced.groupBy("county").agg(*sums("county_")), "county", "left")
    out = out.join(priced.groupBy("home").agg(*sums("own_")), "home", "left")
    out = out.join(priced.groupBy("home", "county").agg(*sums("both_")), ["home", "county"], "left")

    def less(total: str, own: str) -> dict[str, Column]:
        zero = F.lit(0)
        return {k: (F.coalesce(F.col(total + k), zero) - F.coalesce(F.col(own + k), zero)).cast("double") for k in names}

    a, c = less("all_", "own_"), less("county_", "both_")
    out = out.select(*KEY_COLUMNS, "price", "x", *[v.alias(f"a_{k}") for k, v in a.items()], *[v.alias(f"c_{k}") for k, v in c.items()])
    fitted = F.expr("a_n > 0 AND x IS NOT NULL")
    # One home's worth of spread is added to the denominator, so that equal areas give a flat line.
    out = out.withColumn("slope", F.when(fitted, F.expr("(a_xy - a_x * a_y / a_n) / (a_xx - a_x * a_x / a_n + 0.1)")))
    line = F.expr("a_y / a_n + slope * (x - a_x / a_n)")
    line_error = F.expr("c_y - c_n * a_y / a_n - slope * (c_x - c_n * a_x / a_n)") / (F.col("c_n") + county_weight)
    mean_error = F.expr("c_z - c_m * a_z / a_m") / (F.col("c_m") + county_weight)
    log_price = F.when(fitted, line + line_error).when(F.col("a_m") > 0, F.expr("a_z / a_m") + mean_error)
    # Far outside the areas seen, a line could leave the range of numbers.
    estimate = F.exp(F.greatest(F.lit(0.0), F.least(F.lit(50.0), log_price)))
    return out.select(*KEY_COLUMNS, "price", F.when(log_price.isNotNull(), estimate).alias("estimate"))


def estimate_home_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_estimates_of(table_after_load(spark, data_dir, ["price", "link", "finished_sqft"]))

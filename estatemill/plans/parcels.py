"""Real parcel numbers of homes that were stored under a generated one, found by their address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemill.operators.edit_join import edit_pairs
from estatemill.schema import KEY_COLUMNS
from estatemill.sources.tables import stored


def plain_address(address: Column) -> Column:
    """An address lower-cased and trimmed, with single spaces; NULL if nothing is left."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(address), r"(?U)\s+", " "), "^ | $", "")
    return F.when(plain != "", plain)


def match_parcels(table: DataFrame, most_edits: int = 3) -> DataFrame:
    """For every row whose parcel number isn't all digits, the real one of the home with the most similar address.

    Addresses match if their numbers are the same, in the same order, and at most ``most_edits``
    characters differ; homes that differ in house number or postal code never do.  ``edits`` is the
    smallest such difference.  ``parcel`` is NULL if homes with different parcel numbers are equally near.
    Rows without an address, or with no match, get NULL for both.
    """
    numbers = F.array_join(F.regexp_extract_all("address", F.lit("[0-9]+"), 0), " ")
    rows = stored(table.select(*KEY_COLUMNS, plain_address(F.col("address")).alias("address")).withColumn("numbers", numbers), "addresses")
    is_real = F.col("APN").rlike(r"^[0-9]+\z")
    real = rows.filter(is_real & F.col("address").isNotNull()).groupBy("address", "numbers").agg(F.min("APN").alias("low"), F.max("APN").alias("high"))
    sought = rows.filter(~is_real & F.col("address").isNotNull()).select("address", "numbers").distinct()

    pairs = edit_pairs(sought, real, "numbers", "address", most_edits)
    found = pairs.join(real.select(F.col("address").alias("right_text"), "low", "high"), "right_text")
    at_distance = found.groupBy(F.col("left_text").alias("address"), "edits").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    nearest = at_distance.groupBy("address").agg(F.min(F.struct("edits", "low", "high")).alias("n"))
    nearest = nearest.select("address", F.when(F.col("n.low") == F.col("n.high"), F.col("n.low")).alias("parcel"), "n.edits")
    return rows.filter(~is_real).join(nearest, "address", "left").select(*KEY_COLUMNS, "parcel", "edits")

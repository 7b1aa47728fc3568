"""Property identity: rows of the table that are the same home under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.operators.components import connected_components
from estatemill.plans.properties import table_after_load
from estatemill.schema import KEY_COLUMNS
from estatemill.sources.tables import stored


def identity_components(rows: DataFrame) -> DataFrame:
    """Key columns of every row of ``rows`` and ``component``, the smallest key of its home.

    Rows are the same home if an equal link or a shared photo URL connects them.  Every row that
    carries a token (its link, or a photo URL) is linked to the smallest row with that token, so a
    photo on many rows costs one link per row, never all pairs.  ``rows`` is read several times:
    pass a stored table.
    """
    node = F.struct(*KEY_COLUMNS)
    link_tokens = rows.select(node.alias("node"), F.concat(F.lit("l:"), F.col("link")).alias("token")).filter("link != ''")
    photo_tokens = (
        rows.select(node.alias("node"), F.explode("photos").alias("p"))
        .filter("p != ''")
        .select("node", F.concat(F.lit("p:"), F.col("p")).alias("token"))
    )
    tokens = link_tokens.unionByName(photo_tokens)
    first = tokens.groupBy("token").agg(F.min("node").alias("first"))
    components = connected_components(tokens.join(first, "token"), "node", "first")
    named = rows.select(node.alias("node")).join(components, "node", "left")
    return named.select("node.*", F.coalesce("component", "node").alias("component"))


def identity_clusters_of(table: DataFrame) -> DataFrame:
    """Rows that are the same home: ``cluster`` is the smallest ``APN|county`` of a home's rows in
    binary order, ``size`` their number."""
    named = identity_components(stored(table.select(*KEY_COLUMNS, "link", "photos"), "identity-rows"))
    smallest = F.min(F.concat_ws("|", *KEY_COLUMNS)).alias("cluster")
    clusters = named.groupBy("component").agg(smallest, F.count(F.lit(1)).alias("size"))
    return named.join(clusters, "component").select(*KEY_COLUMNS, "cluster", "size")


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters_of(table_after_load(spark, data_dir, ["link", "photos"]))

"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links by links to smaller neighbours and keeps the components as they
are, until every node points at the smallest one of its component.  The smallest
neighbour is a map-side-combining aggregate that is joined back, so a node with very many
links is no hot group.  Every round is stored, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.plans.io import publish_new


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Direction, repeats and self-links make no difference; rows with a NULL end are ignored.
    A node that only links to itself has no row.
    """
    spark = links.sparkSession
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = publish_new(spark, "component_links", links.distinct())
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = publish_new(spark, "component_links", large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b")))
        links = publish_new(spark, "component_links", small.distinct())
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after

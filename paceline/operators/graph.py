"""Connected groups of athletes linked by shared clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.components import connected_components


def athlete_club_edges(athletes: DataFrame) -> DataFrame:
    """Distinct (athlete_id, club_id) membership edges."""
    return (athletes.select("athlete_id", F.explode("clubs.id").alias("club_id"))
            .where(F.col("club_id").isNotNull()).distinct())


def club_components(athletes: DataFrame) -> DataFrame:
    """Per athlete: the smallest athlete_id of its component, and the component size.

    All members of a club are linked to its member with the smallest id, which
    connects them with as many links as there are memberships.
    """
    edges = athlete_club_edges(athletes)
    first = edges.groupBy("club_id").agg(F.min("athlete_id").alias("first"))
    found = connected_components(edges.join(first, "club_id").select("athlete_id", "first"))
    labels = athletes.select("athlete_id").distinct().join(
        found.withColumnRenamed("node", "athlete_id"), "athlete_id", "left").withColumn(
        "component", F.coalesce("component", "athlete_id"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("athlete_id", "component", "component_size")

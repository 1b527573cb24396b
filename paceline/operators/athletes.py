"""Athlete profiles: flattening, gear and clubs, joined with current activities.

Profiles are one row per athlete with nested arrays (clubs, shoes, bikes).
Array work is done with higher-order functions inside each row; explosions
happen only where the result is keyed by the nested element (a club, a shoe).
Per-athlete activity aggregates are computed once (one row per athlete) and
joined to profiles or memberships, never the raw activities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.units import METERS_PER_MILE, miles
from paceline.operators.analytics import ALL_RUNS, ROAD_AND_TRAIL


def clean_text(c: Column) -> Column:
    """Text with leading and trailing white space removed; empty text becomes null."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def profile_flat(athletes: DataFrame) -> DataFrame:
    """One row per athlete: club and gear counts, primary shoe, cleaned place text."""
    club_ids = F.array_compact(F.array_distinct(F.transform("clubs", lambda c: c["id"])))
    active = F.filter("shoes", lambda s: ~F.coalesce(s["retired"], F.lit(False)))
    primary = F.filter("shoes", lambda s: F.coalesce(s["primary"], F.lit(False)))
    return athletes.select(
        "athlete_id",
        F.size(club_ids).cast("bigint").alias("n_clubs"),
        F.size("shoes").cast("bigint").alias("n_shoes"),
        F.size("bikes").cast("bigint").alias("n_bikes"),
        F.size(active).cast("bigint").alias("n_active_shoes"),
        F.get(primary, 0)["id"].alias("primary_shoe_id"),
        clean_text(F.col("city")).alias("city"),
        clean_text(F.col("country")).alias("country"),
        "premium")


def activity_totals(current: DataFrame) -> DataFrame:
    """Per athlete: current activity count, runs, miles and first/last start."""
    return current.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.count_if(F.col("sport_type").isin(*ROAD_AND_TRAIL)).alias("n_runs"),
        F.sum(miles("distance")).alias("total_miles"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))


def athlete_summary(athletes: DataFrame, current: DataFrame) -> DataFrame:
    """Every profiled athlete with its current activity counts and distance."""
    totals = activity_totals(current)
    return athletes.select("athlete_id", "username", "premium").join(
        totals, "athlete_id", "left").select(
        "athlete_id", "username", "premium",
        F.coalesce("n_activities", F.lit(0)).cast("bigint").alias("n_activities"),
        F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        F.coalesce("total_miles", F.lit(0.0)).alias("total_miles"),
        "first_start", "last_start")


def profile_gear(athletes: DataFrame) -> DataFrame:
    """One row per gear item listed in a profile: owner, kind, name, retired, metres."""
    def items(column: str, kind: str) -> DataFrame:
        return athletes.select("athlete_id", F.explode(column).alias("g")).select(
            F.col("g.id").alias("gear_id"), "athlete_id", F.lit(kind).alias("kind"),
            F.col("g.name").alias("name"), F.col("g.retired").alias("retired"),
            F.col("g.distance").alias("profile_distance"))
    both = items("shoes", "shoe").unionByName(items("bikes", "bike"))
    # A gear id listed more than once keeps one listing: the smallest owner, shoes first.
    pick = F.min(F.struct("athlete_id", "kind", "name", "retired", "profile_distance"))
    return (both.where(F.col("gear_id").isNotNull()).groupBy("gear_id").agg(pick.alias("p"))
            .select("gear_id", "p.*"))


def gear_mileage(athletes: DataFrame, current: DataFrame) -> DataFrame:
    """Per gear id in profiles or current activities: use, listed and profile miles."""
    used = current.where(F.col("gear_id").isNotNull()).groupBy("gear_id").agg(
        F.min("athlete_id").alias("activity_athlete_id"),
        F.count(F.lit(1)).alias("n_activities"),
        F.sum(miles("distance")).alias("listed_miles"))
    gear = profile_gear(athletes)
    return gear.join(used, "gear_id", "full_outer").select(
        "gear_id",
        F.coalesce("athlete_id", "activity_athlete_id").alias("athlete_id"),
        "kind", "name", "retired",
        F.coalesce("n_activities", F.lit(0)).cast("bigint").alias("n_activities"),
        F.coalesce("listed_miles", F.lit(0.0)).alias("listed_miles"),
        (F.col("profile_distance") / F.lit(METERS_PER_MILE)).alias("profile_miles"))


def memberships(athletes: DataFrame) -> DataFrame:
    """Distinct (club_id, athlete_id) pairs with the club name as listed."""
    return (athletes.select("athlete_id", F.explode("clubs").alias("c"))
            .select(F.col("c.id").alias("club_id"), "athlete_id", F.col("c.name").alias("name"))
            .where(F.col("club_id").isNotNull()))


def club_activity_summary(athletes: DataFrame, current: DataFrame) -> DataFrame:
    """Per club: members, their current activities and run miles.

    Activities are first reduced to one row per athlete; memberships (one row
    per club and member) are joined to that, so a big club costs one row per
    member, not one per member activity.
    """
    per_athlete = current.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_acts"),
        F.sum(F.when(F.col("sport_type").isin(*ALL_RUNS), miles("distance"))).alias("run_miles"))
    members = memberships(athletes)
    names = members.groupBy("club_id").agg(F.min("name").alias("club_name"))
    distinct_members = members.select("club_id", "athlete_id").distinct()
    sums = distinct_members.join(per_athlete, "athlete_id", "left").groupBy("club_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("n_acts"), F.lit(0)).cast("bigint").alias("member_activities"),
        F.coalesce(F.sum("run_miles"), F.lit(0.0)).alias("member_run_miles"))
    return names.join(sums, "club_id").select(
        "club_id", "club_name", F.col("members").cast("bigint"), "member_activities",
        "member_run_miles")


def worn_shoes(athletes: DataFrame, current: DataFrame, threshold: float = 400.0) -> DataFrame:
    """Shoes whose listed and profile miles together pass ``threshold``, retired ones included."""
    shoes = (athletes.select("athlete_id", F.inline("shoes")).where("id IS NOT NULL")
             .groupBy("athlete_id", F.col("id").alias("gear_id"))
             .agg(F.min("name").alias("name"), F.max("retired").alias("retired"),
                  F.coalesce(miles(F.max("distance")), F.lit(0.0)).alias("profile_miles")))
    listed = current.groupBy("athlete_id", "gear_id").agg(F.sum(miles("distance")).alias("listed_miles"))
    return (shoes.join(listed, ["athlete_id", "gear_id"], "left").select(
        "athlete_id", "gear_id", "name", "retired",
        F.coalesce("listed_miles", F.lit(0.0)).alias("listed_miles"), "profile_miles")
        .withColumn("total_miles", F.col("listed_miles") + F.col("profile_miles"))
        .where(F.col("total_miles") > threshold))

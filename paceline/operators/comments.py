"""Comments: authors, mentions, and the comments of the first listed activities.

Comments land once per extract run, so the same comment id recurs; every
count here is of distinct comment ids. Distinct counts plan as a partial
distinct on (group, id) before the shuffle, so a prolific author does not
ship every landing of every comment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.joins import join_small


def _author_part(c: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"(?U)^\s+|\s+$", "")


def top_commenters(comments: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` authors with most distinct comments, ranked; ties by name.

    An author is (firstname, lastname) of the comment's author struct, trimmed,
    with null read as empty text. Names order by code point.
    """
    authors = comments.select(_author_part("athlete.firstname").alias("firstname"),
                              _author_part("athlete.lastname").alias("lastname"), "id")
    counts = authors.groupBy("firstname", "lastname").agg(F.countDistinct("id").alias("n_comments"))
    order = [F.col("n_comments").desc(), F.col("firstname").asc(), F.col("lastname").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "firstname", "lastname", "n_comments")


def comment_mentions(comments: DataFrame) -> DataFrame:
    """Distinct (comment, mentioned athlete) pairs from the mention metadata.

    The metadata is JSON text: an array of objects carrying ``athlete_id``.
    Null, invalid or empty metadata and objects without an id give nothing.
    """
    items = F.try_variant_get(F.try_parse_json("mentions_metadata"), "$", "array<variant>")
    mentions = (comments.where(F.col("mentions_metadata").isNotNull())
                .select(F.col("id").alias("comment_id"), "activity_id",
                        F.explode(items).alias("m"))
                .select("comment_id", "activity_id",
                        F.try_variant_get("m", "$.athlete_id", "bigint").alias("mentioned_athlete_id"))
                .where(F.col("mentioned_athlete_id").isNotNull()))
    return (mentions.groupBy("comment_id", "mentioned_athlete_id")
            .agg(F.min("activity_id").alias("activity_id"))
            .select("comment_id", "activity_id", "mentioned_athlete_id"))


def comments_of_first_activities(comments: DataFrame, first_n: DataFrame) -> DataFrame:
    """Comment rows whose activity is among the first positions of its listing.

    ``first_n`` holds (athlete_id, extract_id, id) of the first positions. The
    keys are made distinct and semi-joined, so a comment row appears once per
    landed copy however many positions its activity holds.
    """
    keys = first_n.select("athlete_id", "extract_id", F.col("id").alias("activity_id")).distinct()
    kept = join_small(comments, keys, ["athlete_id", "extract_id", "activity_id"], "left_semi")
    return kept.select(
        "id", "activity_id", "extract_id",
        F.col("athlete.firstname").alias("author_firstname"),
        F.col("athlete.lastname").alias("author_lastname"),
        "text", "created_at", "reaction_count")


def comment_coverage(activities: DataFrame, comments: DataFrame, first_n: DataFrame) -> DataFrame:
    """Per listing: comments it reports, those of activities beyond ``first_n``, those landed, and the rest.

    Comments are only fetched for the first positions of a listing. Each activity counts once
    in its listing, with its greatest comment count, and each comment once.
    """
    listing = ["athlete_id", "extract_id"]
    keys = first_n.select(*listing, "id").distinct().withColumn("fetched", F.lit(True))
    counts = activities.groupBy(*listing, "id").agg(F.max("comment_count").alias("n"))
    reported = counts.join(keys, [*listing, "id"], "left").groupBy(*listing).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reported"),
        F.coalesce(F.sum(F.when(F.col("fetched").isNull(), F.col("n"))), F.lit(0)).alias("beyond_limit"))
    landed = (comments.select(*listing, F.col("activity_id").alias("id"), F.col("id").alias("comment_id"))
              .join(keys, [*listing, "id"], "left_semi").groupBy(*listing).agg(F.countDistinct("comment_id").alias("landed")))
    return reported.join(landed, listing, "left").na.fill(0, ["landed"]).select(
        *listing, "reported", "beyond_limit", "landed",
        (F.col("reported") - F.col("beyond_limit") - F.col("landed")).alias("unexplained"))

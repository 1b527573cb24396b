"""Listings: what each extract run returned per athlete, and which of it is current.

A listing is all activity rows with one (athlete_id, extract_id). The request
log tells whether the paged listing ended properly: it is complete when it has
at least one 'activities' request, every such request succeeded, and one page
came back empty. Only complete listings are trusted; an athlete's current
listing is its complete listing with the greatest extract_id, and the current
activities table holds one row per id of it.

Design notes for scale: completeness is an aggregate of the request log
(map-side partial aggregation, then a shuffle of one row per listing per task).
The latest complete extract per athlete is one row per athlete; it is joined
to the activities with a broadcast only after its row count is checked, and
otherwise with a shuffle join that adaptive execution can split when one
athlete's listing is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.joins import join_small
from paceline.operators.ordered import number_rows

LISTING_KEYS = ["athlete_id", "extract_id"]


def listing_log(fetch_log: DataFrame) -> DataFrame:
    """Per listing in the request log: pages, failure, items and completeness."""
    acts = fetch_log.where(F.col("endpoint") == "activities")
    ok = F.col("status") == 200
    failed = F.col("status") != 200
    return (acts.groupBy(*LISTING_KEYS).agg(
        F.count_if(ok).alias("pages_ok"),
        F.count_if(failed).alias("n_failed"),
        F.min_by(F.when(failed, F.col("status")),
                 F.when(failed, F.struct("page", "request_id"))).alias("failed_status"),
        F.coalesce(F.sum(F.when(ok, F.col("item_count"))), F.lit(0)).cast("bigint")
        .alias("logged_items"),
        F.max(ok & (F.col("item_count") == 0)).alias("has_empty_page"),
    ).withColumn(
        "complete",
        (F.col("pages_ok") >= 1) & (F.col("n_failed") == 0) & F.coalesce(F.col("has_empty_page"), F.lit(False)),
    ))


def complete_listings(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Every listing seen in the log or in the landed rows, reconciled.

    Columns: athlete_id, extract_id, pages_ok, failed_status, logged_items,
    landed_rows, complete. Listings without log rows are not complete.
    """
    log = listing_log(fetch_log)
    landed = activities.groupBy(*LISTING_KEYS).agg(F.count(F.lit(1)).alias("landed_rows"))
    return (log.join(landed, LISTING_KEYS, "full_outer").select(
        *LISTING_KEYS,
        F.coalesce("pages_ok", F.lit(0)).cast("bigint").alias("pages_ok"),
        F.col("failed_status").cast("int").alias("failed_status"),
        F.coalesce("logged_items", F.lit(0)).cast("bigint").alias("logged_items"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    ))


def complete_listing_keys(fetch_log: DataFrame) -> DataFrame:
    """(athlete_id, extract_id) of every complete listing."""
    return listing_log(fetch_log).where("complete").select(*LISTING_KEYS)


def latest_complete_keys(fetch_log: DataFrame) -> DataFrame:
    """One row per athlete: the extract_id of its latest complete listing."""
    return (complete_listing_keys(fetch_log).groupBy("athlete_id")
            .agg(F.max("extract_id").alias("extract_id")))


def complete_listing_rows(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Activity rows of every complete listing, repeats kept."""
    return join_small(activities, complete_listing_keys(fetch_log), LISTING_KEYS, "left_semi")


def current_listing_rows(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Rows of each athlete's current (latest complete) listing, repeats kept."""
    return join_small(activities, latest_complete_keys(fetch_log), LISTING_KEYS, "left_semi")


# Columns that decide which copy of a repeated id is kept, in order: the
# greatest copy wins, a null counting below any value. The first nine are
# never null in landed activities; the rest break the remaining ties, so the
# choice is repeatable.
COPY_ORDER = ["start_date", "moving_time", "elapsed_time", "total_elevation_gain",
              "average_speed", "max_speed", "kudos_count", "comment_count", "name",
              "distance", "sport_type", "type", "average_heartrate", "max_heartrate",
              "average_watts", "average_cadence", "elev_high", "elev_low", "gear_id",
              "timezone", "start_date_local", "trainer", "commute", "manual", "extracted_at"]


def one_row_per_id(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse repeated rows of an id to one, deterministically.

    When copies differ, the copy greatest in ``COPY_ORDER`` (latest start, then
    longer times, ...) is kept. This is one aggregation keyed by (keys, id),
    with map-side partial results, like a plain drop of duplicates.
    """
    keys = keys or ["athlete_id", "id"]
    rest = [c for c in rows.columns if c not in keys]
    order = [c for c in COPY_ORDER if c in rows.columns]
    if not order:
        return rows.dropDuplicates(keys)
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*rows.columns)


def current_activities(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per id of each athlete's current listing, in raw units.

    Repeated rows of an id collapse to one (see ``one_row_per_id``). Athletes
    without a complete listing have no rows; an empty latest complete listing
    leaves the athlete with none.
    """
    return one_row_per_id(current_listing_rows(activities, fetch_log))


def listing_order() -> list[Column]:
    """The service's listing order: newest start first, then higher id."""
    return [F.col("start_date").desc_nulls_last(), F.col("id").desc_nulls_last()]


def listing_positions(activities: DataFrame) -> DataFrame:
    """Number the rows of every listing in listing order, 1-based.

    Repeated rows take consecutive positions. Columns: athlete_id, extract_id,
    seq, id, start_date. One very long listing is numbered by several tasks.
    """
    rows = activities.select(*LISTING_KEYS, "id", "start_date")
    return number_rows(rows, LISTING_KEYS, listing_order(), "seq").select(*LISTING_KEYS, "seq", "id", "start_date")


def first_n_activities(activities: DataFrame, n: int = 100) -> DataFrame:
    """The rows at positions 1..n of every listing, complete or not.

    The rank filter plans as a window group limit: every task keeps at most
    ``n`` rows per listing before the shuffle, so a hot listing sends only its
    top rows across the network.
    """
    w = Window.partitionBy(*LISTING_KEYS).orderBy(*listing_order())
    return (activities.select(*LISTING_KEYS, "id", "start_date",
                              F.row_number().over(w).alias("seq"))
            .where(F.col("seq") <= n)
            .select(*LISTING_KEYS, F.col("seq").cast("bigint"), "id"))


def _listing_ids(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Distinct (athlete_id, extract_id, id) of complete listings."""
    return complete_listing_rows(activities, fetch_log).select(*LISTING_KEYS, "id").distinct()


def _previous_complete(fetch_log: DataFrame) -> DataFrame:
    """Each complete listing with the extract_id of the athlete's previous one.

    The window is over listings (one row per athlete and run), so its groups
    are bounded by the number of extract runs, not by activity counts.
    """
    w = Window.partitionBy("athlete_id").orderBy("extract_id")
    return (complete_listing_keys(fetch_log)
            .withColumn("prev_extract_id", F.lag("extract_id").over(w)))


def activity_changes(activities: DataFrame, fetch_log: DataFrame,
                     compare_columns: list[str] | None = None) -> DataFrame:
    """Inserts, updates and deletes between consecutive complete listings.

    For each complete listing and the athlete's previous complete listing:
    'insert' for a new id, 'delete' for a vanished id, 'update' for an id whose
    values changed in any compared column (nulls equal), with the sorted names
    of the changed columns. The first complete listing is compared with nothing.
    """
    skip = {"athlete_id", "extract_id", "extracted_at", "id"}
    cols = compare_columns or [c for c in activities.columns if c not in skip]
    pairs = _previous_complete(fetch_log)
    rows = (one_row_per_id(complete_listing_rows(activities, fetch_log),
                           ["athlete_id", "extract_id", "id"])
            .select("athlete_id", "extract_id", "id", F.struct(*cols).alias("v")))
    pairs_b = pairs.where(F.col("prev_extract_id").isNotNull())
    new = rows.join(pairs_b, LISTING_KEYS).select(
        "athlete_id", "extract_id", "prev_extract_id", "id", F.col("v").alias("new_v"))
    old = rows.join(
        pairs_b.withColumnRenamed("extract_id", "next_extract_id")
        .withColumnRenamed("prev_extract_id", "extract_id"), LISTING_KEYS
    ).select("athlete_id", F.col("next_extract_id").alias("extract_id"),
             F.col("extract_id").alias("prev_extract_id"), "id", F.col("v").alias("old_v"))
    both = new.join(old, ["athlete_id", "extract_id", "prev_extract_id", "id"], "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"new_v.{c}").eqNullSafe(F.col(f"old_v.{c}")), F.lit(c))
                  for c in sorted(cols)]),
        lambda x: x.isNotNull())
    change = (F.when(F.col("old_v").isNull(), F.lit("insert"))
              .when(F.col("new_v").isNull(), F.lit("delete"))
              .otherwise(F.lit("update")))
    out = both.select(
        "athlete_id", "extract_id", "id", change.alias("change"),
        F.when(F.col("old_v").isNotNull() & F.col("new_v").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where((F.col("change") != "update") | (F.size("changed_columns") > 0))


def deleted_activities(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Ids seen in a complete listing and absent from the athlete's current one.

    last_seen_extract_id: the greatest complete listing holding the id;
    gone_by_extract_id: the first later complete listing lacking it.
    """
    ids = _listing_ids(activities, fetch_log)
    last_seen = ids.groupBy("athlete_id", "id").agg(F.max("extract_id").alias("last_seen_extract_id"))
    latest = latest_complete_keys(fetch_log).withColumnRenamed("extract_id", "current_extract_id")
    gone = last_seen.join(latest, "athlete_id").where(
        F.col("last_seen_extract_id") < F.col("current_extract_id"))
    # The next complete listing after last_seen lacks the id by definition of last_seen.
    nxt = _previous_complete(fetch_log).where(F.col("prev_extract_id").isNotNull()).select(
        "athlete_id", F.col("prev_extract_id").alias("last_seen_extract_id"),
        F.col("extract_id").alias("gone_by_extract_id"))
    return gone.join(nxt, ["athlete_id", "last_seen_extract_id"]).select(
        "athlete_id", "id", "last_seen_extract_id", "gone_by_extract_id")


def listing_times(fetch_log: DataFrame) -> DataFrame:
    """When each listing was taken: its first 'activities' request."""
    return (fetch_log.where(F.col("endpoint") == "activities").groupBy(*LISTING_KEYS)
            .agg(F.min("requested_at").alias("listed_at")))


def late_uploads(activities: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Activities first listed after an earlier complete listing that missed them.

    An activity's first listing is the smallest extract_id of its athlete whose
    rows hold its id. It is late when the athlete has a complete listing with a
    smaller extract_id taken after the activity started. lag_days runs from
    start_date to the time of the first listing, in fractional days.

    The latest time of an earlier complete listing is computed per listing with
    a window over the athlete's listings (bounded by the number of extract
    runs), then joined to the activities on (athlete_id, first_extract_id).
    """
    first = (activities.groupBy("athlete_id", "id")
             .agg(F.min("extract_id").alias("first_extract_id"),
                  F.min_by("start_date", F.struct("extract_id", "start_date")).alias("start_date")))
    listings = complete_listings(activities, fetch_log).join(
        listing_times(fetch_log), LISTING_KEYS, "left")
    earlier = Window.partitionBy("athlete_id").orderBy("extract_id").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = listings.select(
        "athlete_id", F.col("extract_id").alias("first_extract_id"), "listed_at",
        F.max(F.when(F.col("complete"), F.col("listed_at"))).over(earlier)
        .alias("latest_earlier_complete_at"))
    return (first.join(prior, ["athlete_id", "first_extract_id"])
            .where(F.col("latest_earlier_complete_at") > F.col("start_date"))
            .select("athlete_id", "id", "first_extract_id", "start_date",
                    ((F.unix_micros("listed_at") - F.unix_micros("start_date"))
                     / F.lit(86400e6)).alias("lag_days")))

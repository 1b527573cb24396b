"""Declared schemas of the landed datasets and of the library's outputs.

Reading JSON with a declared schema avoids an inference pass over the data and
keeps column types stable when a file holds no rows or only some fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITIES_DDL = (
    "id BIGINT, athlete_id BIGINT, extract_id BIGINT, extracted_at TIMESTAMP, name STRING, "
    "type STRING, sport_type STRING, start_date TIMESTAMP, start_date_local TIMESTAMP_NTZ, "
    "timezone STRING, distance DOUBLE, moving_time BIGINT, elapsed_time BIGINT, "
    "total_elevation_gain DOUBLE, average_speed DOUBLE, max_speed DOUBLE, "
    "average_cadence DOUBLE, elev_high DOUBLE, elev_low DOUBLE, average_heartrate DOUBLE, "
    "max_heartrate DOUBLE, average_watts DOUBLE, kudos_count BIGINT, comment_count BIGINT, "
    "gear_id STRING, trainer BOOLEAN, commute BOOLEAN, manual BOOLEAN"
)

GEAR_DDL = (
    "STRUCT<id: STRING, primary: BOOLEAN, name: STRING, nickname: STRING, "
    "resource_state: BIGINT, retired: BOOLEAN, distance: DOUBLE, converted_distance: DOUBLE>"
)

CLUB_DDL = (
    "STRUCT<id: BIGINT, resource_state: BIGINT, name: STRING, sport_type: STRING, city: STRING, "
    "country: STRING, private: BOOLEAN, member_count: BIGINT, membership: STRING, "
    "admin: BOOLEAN, owner: BOOLEAN, url: STRING>"
)

ATHLETES_DDL = (
    "athlete_id BIGINT, username STRING, resource_state BIGINT, firstname STRING, "
    "lastname STRING, bio STRING, city STRING, state STRING, country STRING, sex STRING, "
    "premium BOOLEAN, summit BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "badge_type_id BIGINT, weight DOUBLE, follower_count BIGINT, friend_count BIGINT, "
    "athlete_type BIGINT, measurement_preference STRING, ftp BIGINT, "
    f"clubs ARRAY<{CLUB_DDL}>, bikes ARRAY<{GEAR_DDL}>, shoes ARRAY<{GEAR_DDL}>"
)

COMMENTS_DDL = (
    "id BIGINT, activity_id BIGINT, athlete_id BIGINT, extract_id BIGINT, post_id STRING, "
    "resource_state BIGINT, text STRING, mentions_metadata STRING, created_at TIMESTAMP, "
    "cursor STRING, athlete STRUCT<resource_state: BIGINT, firstname: STRING, lastname: STRING>, "
    "reaction_count BIGINT, has_reacted BOOLEAN"
)

TOTALS_DOCS_DDL = (
    "athlete_id BIGINT, extract_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING"
)

FETCH_LOG_DDL = (
    "request_id BIGINT, worker_id BIGINT, extract_id BIGINT, athlete_id BIGINT, "
    "endpoint STRING, page INT, activity_id BIGINT, status INT, requested_at TIMESTAMP, "
    "item_count INT, error STRING"
)

ACTIVITY_SPLITS_DDL = (
    "activity_id BIGINT, athlete_id BIGINT, splits ARRAY<STRUCT<split: BIGINT, distance: DOUBLE, "
    "moving_time: BIGINT, elapsed_time: BIGINT, elevation_difference: DOUBLE, average_heartrate: DOUBLE>>"
)

WORKER_CREDENTIALS_DDL = "worker_id BIGINT, extract_id BIGINT, credential_id BIGINT"

# One totals record of a parsed totals document.
TOTALS_RECORD_DDL = (
    "athlete_id BIGINT, extract_id BIGINT, stat_key STRING, count BIGINT, distance DOUBLE, "
    "moving_time BIGINT, elapsed_time BIGINT, elevation_gain DOUBLE, achievement_count BIGINT"
)

# Activities after conversion to imperial units, in output order.
PROCESSED_ACTIVITY_COLUMNS = [
    "id", "athlete_id", "extract_id", "type", "sport_type", "distance", "moving_time",
    "elapsed_time", "total_elevation_gain", "average_speed", "max_speed", "elev_high",
    "elev_low", "average_cadence", "steps_per_minute", "average_heartrate", "average_watts",
]

PROCESSED_ACTIVITIES_DDL = (
    "id BIGINT, athlete_id BIGINT, extract_id BIGINT, type STRING, sport_type STRING, "
    "distance DOUBLE, moving_time DOUBLE, elapsed_time DOUBLE, total_elevation_gain DOUBLE, "
    "average_speed DOUBLE, max_speed DOUBLE, elev_high DOUBLE, elev_low DOUBLE, "
    "average_cadence DOUBLE, steps_per_minute DOUBLE, average_heartrate DOUBLE, "
    "average_watts DOUBLE"
)

# The long-run report, in output order.
REPORT_DDL = (
    "avg_distance DOUBLE, avg_elapsed_time DOUBLE, avg_total_elevation_gain DOUBLE, "
    "number_of_long_runs BIGINT, avg_cadence_spm DOUBLE, avg_speed_mph DOUBLE, "
    "avg_heartrate_bpm DOUBLE, avg_watts_ftp DOUBLE"
)

TABLE_DDL = {
    "activities": ACTIVITIES_DDL,
    "athletes": ATHLETES_DDL,
    "comments": COMMENTS_DDL,
    "totals_docs": TOTALS_DOCS_DDL,
    "fetch_log": FETCH_LOG_DDL,
    "activity_splits": ACTIVITY_SPLITS_DDL,
    "worker_credentials": WORKER_CREDENTIALS_DDL,
}


def struct_type(ddl: str) -> T.StructType:
    """Parse a column-list DDL string into a StructType."""
    parsed = T._parse_datatype_string(ddl)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a column list: {ddl!r}")
    return parsed

"""Reference SQL for the named queries, in DuckDB's dialect.

Each statement reads the landed tables as views named ``activities``,
``athletes``, ``comments``, ``totals_docs`` and ``fetch_log`` and states the
query's result independently of the Spark implementation; the test suite runs
both and compares them. Shared steps (completeness, current listings, unit
conversion) are common table expressions prefixed to each statement.

Python-style rounding of a double (nearest decimal of its exact binary value,
ties to even) is ``CAST(printf('%.<n>f', x) AS DOUBLE)`` here. Half-up
rounded means are computed on integers from micro-units, so they are exact.
"""

from __future__ import annotations

from paceline.operators.listings import COPY_ORDER

# The copy of a repeated id that is kept: greatest first, nulls lowest.
COPY_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in COPY_ORDER)


def _r(expr: str, places: int) -> str:
    return f"CAST(printf('%.{places}f', {expr}) AS DOUBLE)"


def _mean(col: str, places: int) -> str:
    """Null-skipping mean rounded half up (non-negative data), null when no value."""
    unit = 10 ** (6 - places)
    s = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST((2 * {s} + {n} * {unit}) // (2 * {n} * {unit}) "
            f"AS DOUBLE) / {10 ** places}.0 END")


# Per listing in the request log, and which listings are complete.
LISTING_CTES = f"""
listing_log AS (
  SELECT athlete_id, extract_id,
    count(*) FILTER (WHERE status = 200) AS pages_ok,
    count(*) FILTER (WHERE status <> 200) AS n_failed,
    arg_min(status, (page, request_id)) FILTER (WHERE status <> 200) AS failed_status,
    coalesce(sum(item_count) FILTER (WHERE status = 200), 0) AS logged_items,
    coalesce(bool_or(status = 200 AND item_count = 0), false) AS has_empty
  FROM fetch_log WHERE endpoint = 'activities' GROUP BY athlete_id, extract_id),
complete AS (
  SELECT athlete_id, extract_id FROM listing_log
  WHERE pages_ok >= 1 AND n_failed = 0 AND has_empty),
latest AS (SELECT athlete_id, max(extract_id) AS extract_id FROM complete GROUP BY athlete_id),
cur_rows AS (SELECT a.* FROM activities a SEMI JOIN latest l USING (athlete_id, extract_id)),
cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY {COPY_ORDER_SQL}) AS rn_
    FROM cur_rows)
  WHERE rn_ = 1)
"""


def _converted(source: str) -> str:
    return f"""
  SELECT id, athlete_id, extract_id, type, sport_type,
    {_r('distance / 1609.34', 2)} AS distance,
    {_r('moving_time / 60.0', 2)} AS moving_time,
    {_r('elapsed_time / 60.0', 2)} AS elapsed_time,
    {_r('total_elevation_gain * 3.28084', 1)} AS total_elevation_gain,
    {_r('average_speed * 2.23694', 1)} AS average_speed,
    {_r('max_speed * 2.23694', 1)} AS max_speed,
    {_r('elev_high * 3.28084', 1)} AS elev_high,
    {_r('elev_low * 3.28084', 1)} AS elev_low,
    average_cadence,
    {_r('average_cadence * 2', 0)} AS steps_per_minute,
    average_heartrate, average_watts
  FROM {source} WHERE type IS DISTINCT FROM 'WeightTraining'"""


PRELUDE = ("WITH " + LISTING_CTES.strip() + ",\nconv_all AS (" + _converted("activities")
           + "),\nconv_cur AS (" + _converted("cur_rows") + "),\ncomplete_rows AS ("
           + "SELECT a.* FROM activities a SEMI JOIN complete c USING (athlete_id, extract_id))\n")

REPORT_NAMES = [
    ("avg_distance", "distance"), ("avg_elapsed_time", "elapsed_time"),
    ("avg_total_elevation_gain", "total_elevation_gain"), ("number_of_long_runs", None),
    ("avg_cadence_spm", "steps_per_minute"), ("avg_speed_mph", "average_speed"),
    ("avg_heartrate_bpm", "average_heartrate"), ("avg_watts_ftp", "average_watts"),
]

LONG_RUN = "sport_type IN ('Run', 'TrailRun') AND elapsed_time > 60 AND distance > 10"
LONG_OR_TRAIL = ("(sport_type = 'TrailRun' OR (sport_type = 'Run' AND elapsed_time > 60 "
                 "AND distance > 10))")


def _report(places: int) -> str:
    parts = []
    for name, src in REPORT_NAMES:
        parts.append(f"count(sport_type) AS {name}" if src is None else f"{_mean(src, places)} AS {name}")
    return ", ".join(parts)


def _sql(body: str, more_ctes: str = "") -> str:
    return PRELUDE.rstrip() + more_ctes + "\n" + body.strip() + "\n"


CONVERT_ACTIVITIES_SQL = _sql("SELECT * FROM conv_all")

EXCLUDE_ACTIVITY_TYPE_SQL = _sql("""
SELECT id, athlete_id, extract_id, type, sport_type FROM activities
WHERE type IS DISTINCT FROM 'WeightTraining'""")

FILTER_LONG_RUNS_SQL = _sql(f"""
SELECT id, athlete_id, extract_id, sport_type, distance, elapsed_time FROM conv_all WHERE {LONG_RUN}""")

FILTER_LONG_OR_TRAIL_RUNS_SQL = _sql(f"""
SELECT id, athlete_id, extract_id, sport_type, distance, elapsed_time FROM conv_all
WHERE {LONG_OR_TRAIL}""")

LONG_RUN_REPORT_SQL = _sql(f"SELECT {_report(2)} FROM conv_cur WHERE {LONG_RUN}")

LONG_RUN_SUMMARY_BY_ATHLETE_SQL = _sql(
    f"SELECT athlete_id, {_report(2)} FROM conv_cur WHERE {LONG_RUN} GROUP BY athlete_id")

LONG_OR_TRAIL_SUMMARY_SQL = _sql(f"SELECT {_report(0)} FROM conv_cur WHERE {LONG_OR_TRAIL}")

_AVG_COLS = ["distance", "moving_time", "elapsed_time", "total_elevation_gain", "average_speed",
             "max_speed", "steps_per_minute", "average_heartrate", "average_watts"]

ROUNDED_AVERAGES_SQL = _sql(
    "SELECT sport_type, count(*) AS n_rows, "
    + ", ".join(f"{_mean(c, 2)} AS avg_{c}" for c in _AVG_COLS)
    + " FROM conv_cur GROUP BY sport_type")

RAW_TO_PROCESSED_SQL = _sql(
    "SELECT c.* FROM conv_all c SEMI JOIN complete k USING (athlete_id, extract_id)")

INCREMENTAL_SUMMARY_SQL = _sql(f"""
SELECT e.extract_id, r.* EXCLUDE (extract_id) FROM (SELECT DISTINCT extract_id FROM complete) e
LEFT JOIN (
  SELECT c.extract_id, {_report(2)}
  FROM conv_all c SEMI JOIN complete k USING (athlete_id, extract_id)
  WHERE {LONG_RUN} GROUP BY c.extract_id) r USING (extract_id)""").replace(
    "r.* EXCLUDE (extract_id)",
    ", ".join(f"coalesce(r.{n}, 0) AS {n}" if s is None else f"r.{n}" for n, s in REPORT_NAMES))

COUNT_NON_NULL_SPORT_TYPE_SQL = _sql("""
SELECT athlete_id, count(*) AS n_rows, count(sport_type) AS n_with_sport_type
FROM activities GROUP BY athlete_id""")

COMPLETE_LISTINGS_SQL = _sql("""
SELECT coalesce(l.athlete_id, a.athlete_id) AS athlete_id,
  coalesce(l.extract_id, a.extract_id) AS extract_id,
  coalesce(l.pages_ok, 0) AS pages_ok, l.failed_status,
  coalesce(l.logged_items, 0) AS logged_items, coalesce(a.landed_rows, 0) AS landed_rows,
  coalesce(l.pages_ok >= 1 AND l.n_failed = 0 AND l.has_empty, false) AS complete
FROM listing_log l FULL OUTER JOIN (
  SELECT athlete_id, extract_id, count(*) AS landed_rows FROM activities GROUP BY 1, 2) a
USING (athlete_id, extract_id)""")

LISTING_POSITIONS_SQL = _sql("""
SELECT athlete_id, extract_id,
  row_number() OVER (PARTITION BY athlete_id, extract_id ORDER BY start_date DESC, id DESC) AS seq,
  id, start_date
FROM activities""")

FIRST_N_ACTIVITIES_SQL = _sql("""
SELECT athlete_id, extract_id, seq, id FROM (
  SELECT athlete_id, extract_id, id,
    row_number() OVER (PARTITION BY athlete_id, extract_id ORDER BY start_date DESC, id DESC) AS seq
  FROM activities) WHERE seq <= 100""")

FETCH_COMMENTS_SQL = _sql("""
SELECT c.id, c.activity_id, c.extract_id, c.athlete.firstname AS author_firstname,
  c.athlete.lastname AS author_lastname, c.text, c.created_at, c.reaction_count
FROM comments c SEMI JOIN (
  SELECT athlete_id, extract_id, id AS activity_id FROM (
    SELECT athlete_id, extract_id, id,
      row_number() OVER (PARTITION BY athlete_id, extract_id ORDER BY start_date DESC, id DESC) AS seq
    FROM activities) WHERE seq <= 100) f USING (athlete_id, extract_id, activity_id)""")

PREVIEW_ACTIVITIES_SQL = _sql(f"""
SELECT id, extract_id, name, sport_type, {_r('distance / 1609.34', 2)} AS distance FROM activities
WHERE type IS DISTINCT FROM 'WeightTraining'
ORDER BY id, extract_id, name NULLS FIRST LIMIT 20""")

_ACT_COLS = ("id, athlete_id, extract_id, extracted_at, name, type, sport_type, start_date, "
             "start_date_local, timezone, distance, moving_time, elapsed_time, total_elevation_gain, "
             "average_speed, max_speed, average_cadence, elev_high, elev_low, average_heartrate, "
             "max_heartrate, average_watts, kudos_count, comment_count, gear_id, trainer, commute, "
             "manual")

DEDUPE_LISTING_REPEATS_SQL = _sql(f"""
SELECT athlete_id, extract_id, id, sum(n) AS copies, count(*) = 1 AS identical FROM (
  SELECT {_ACT_COLS}, count(*) AS n FROM activities GROUP BY ALL)
GROUP BY athlete_id, extract_id, id HAVING sum(n) > 1""")

LAND_RAW_ZONE_SQL = _sql(f"SELECT {_ACT_COLS} FROM activities")

QUARANTINE_SUSPECT_ACTIVITIES_SQL = _sql("""
SELECT id, athlete_id, extract_id, 'speed_spike' AS reason FROM activities WHERE max_speed > 50
UNION ALL SELECT id, athlete_id, extract_id, 'moving_over_elapsed' FROM activities WHERE moving_time > elapsed_time
UNION ALL SELECT id, athlete_id, extract_id, 'over_a_day' FROM activities WHERE elapsed_time >= 86400
UNION ALL SELECT id, athlete_id, extract_id, 'missing_distance' FROM activities WHERE distance IS NULL
UNION ALL SELECT id, athlete_id, extract_id, 'missing_type' FROM activities WHERE type IS NULL
UNION ALL SELECT id, athlete_id, extract_id, 'missing_sport_type' FROM activities WHERE sport_type IS NULL""")

# Totals documents: usable ones are status 200 and a JSON object.
TOTALS_CTES = """,
docs AS (
  SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'error_status'
                 WHEN NOT json_valid(body) THEN 'unparsable'
                 WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM totals_docs),
records AS (
  SELECT d.athlete_id, d.extract_id, d.fetched_at, e.key AS stat_key,
    CAST(json_extract(e.value, '$.count') AS BIGINT) AS count,
    CAST(json_extract(e.value, '$.distance') AS DOUBLE) AS distance,
    CAST(json_extract(e.value, '$.moving_time') AS BIGINT) AS moving_time,
    CAST(json_extract(e.value, '$.elapsed_time') AS BIGINT) AS elapsed_time,
    CAST(json_extract(e.value, '$.elevation_gain') AS DOUBLE) AS elevation_gain,
    CAST(json_extract(e.value, '$.achievement_count') AS BIGINT) AS achievement_count
  FROM docs d, json_each(d.body) e
  WHERE d.reason IS NULL AND e.type = 'OBJECT')
"""


def _tsql(body: str) -> str:
    return PRELUDE.rstrip() + TOTALS_CTES + body.strip() + "\n"


PARSE_TOTALS_DOCS_SQL = _tsql("""
SELECT athlete_id, extract_id, stat_key, count, distance, moving_time, elapsed_time,
  elevation_gain, achievement_count FROM records""")


def _hms(c: str) -> str:
    days = f"CAST(floor({c} / 86400) AS BIGINT)"
    rem = f"({c} - 86400 * {days})"
    clock = f"printf('%d:%02d:%02d', {rem} // 3600, ({rem} % 3600) // 60, {rem} % 60)"
    prefix = (f"CASE WHEN {days} = 0 THEN '' WHEN abs({days}) = 1 THEN CAST({days} AS VARCHAR) || ' day, ' "
              f"ELSE CAST({days} AS VARCHAR) || ' days, ' END")
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE {prefix} || {clock} END"


CONVERT_STATS_SQL = _tsql(f"""
SELECT athlete_id, extract_id, stat_key, count, {_r('distance / 1609.34', 2)} AS distance,
  {_hms('moving_time')} AS moving_time, {_hms('elapsed_time')} AS elapsed_time,
  {_r('elevation_gain * 3.28084', 1)} AS elevation_gain, achievement_count FROM records""")

QUARANTINE_BAD_TOTALS_DOCS_SQL = _tsql(
    "SELECT athlete_id, extract_id, status, reason, body FROM docs WHERE reason IS NOT NULL")

_YTD = ", ".join(
    f"max(CASE WHEN stat_key = '{span}_{sport}_totals' THEN count END) AS {span}_{sport}_count, "
    f"max(CASE WHEN stat_key = '{span}_{sport}_totals' THEN {_r('distance / 1609.34', 2)} END) "
    f"AS {span}_{sport}_miles"
    for span in ("ytd", "all") for sport in ("run", "ride", "swim"))

ATHLETE_YTD_TOTALS_SQL = _tsql(f"""
SELECT p.athlete_id, p.extract_id, {_YTD.replace('stat_key', 'r.stat_key').replace(' count ', ' r.count ').replace('distance / ', 'r.distance / ')}
FROM (SELECT athlete_id, arg_max(extract_id, (extract_id, fetched_at)) AS extract_id,
             arg_max(fetched_at, (extract_id, fetched_at)) AS fetched_at
      FROM docs WHERE reason IS NULL GROUP BY athlete_id) p
LEFT JOIN records r ON r.athlete_id = p.athlete_id AND r.extract_id = p.extract_id
  AND r.fetched_at = p.fetched_at
GROUP BY p.athlete_id, p.extract_id""")

TOTALS_RECONCILIATION_SQL = _tsql(f"""
SELECT r.athlete_id, r.extract_id, r.count AS api_count, r.distance AS api_distance,
  coalesce(l.listed_count, 0) AS listed_count, coalesce(l.listed_distance, 0) AS listed_distance,
  r.count - coalesce(l.listed_count, 0) AS count_gap
FROM records r SEMI JOIN complete k USING (athlete_id, extract_id)
LEFT JOIN (
  SELECT athlete_id, extract_id, count(*) AS listed_count, sum(distance) AS listed_distance FROM (
    SELECT athlete_id, extract_id, id, distance FROM (
      SELECT *, row_number() OVER (PARTITION BY athlete_id, extract_id, id ORDER BY {COPY_ORDER_SQL}) AS rn_
      FROM complete_rows WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun')) WHERE rn_ = 1)
  GROUP BY ALL) l
USING (athlete_id, extract_id)
WHERE r.stat_key = 'all_run_totals'""")

EXTRACT_LOAD_STATUS_SQL = _tsql("""
SELECT e.extract_id, e.dataset, coalesce(c.rows, 0) AS rows, coalesce(c.bad_rows, 0) AS bad_rows,
  CASE WHEN coalesce(c.rows, 0) = 0 THEN 'missing' WHEN coalesce(c.bad_rows, 0) = 0 THEN 'ok'
       ELSE 'partial' END AS status
FROM (SELECT extract_id, unnest(['activities', 'stats', 'comments']) AS dataset FROM (
        SELECT extract_id FROM activities UNION SELECT extract_id FROM totals_docs
        UNION SELECT extract_id FROM comments)) e
LEFT JOIN (
  SELECT extract_id, 'activities' AS dataset, count(*) AS rows,
    count(*) FILTER (WHERE distance IS NULL OR moving_time IS NULL OR elapsed_time IS NULL
      OR total_elevation_gain IS NULL OR average_speed IS NULL OR max_speed IS NULL) AS bad_rows
  FROM activities GROUP BY 1
  UNION ALL SELECT extract_id, 'stats', count(*), count(*) FILTER (WHERE reason IS NOT NULL)
  FROM docs GROUP BY 1
  UNION ALL SELECT extract_id, 'comments', count(*), count(*) FILTER (WHERE activity_id IS NULL)
  FROM comments GROUP BY 1) c USING (extract_id, dataset)""")

REQUEST_BUDGET_AUDIT_SQL = _sql("""
SELECT worker_id, extract_id, request_id, gap_seconds FROM (
  SELECT worker_id, extract_id, request_id,
    row_number() OVER w AS n,
    (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w)) / 1e6 AS gap_seconds
  FROM fetch_log WINDOW w AS (PARTITION BY worker_id, extract_id ORDER BY requested_at, request_id))
WHERE n > 100 AND n % 100 = 1 AND gap_seconds < 900""")

EXTRACT_RUN_SUMMARY_SQL = _sql("""
SELECT coalesce(r.extract_id, l.extract_id) AS extract_id,
  coalesce(r.n_requests, 0) AS n_requests, coalesce(r.n_failed, 0) AS n_failed,
  coalesce(l.n_listings, 0) AS n_listings, coalesce(l.n_complete, 0) AS n_complete,
  coalesce(l.landed_rows, 0) AS landed_rows, r.first_request_at, r.last_request_at
FROM (SELECT extract_id, count(*) AS n_requests, count(*) FILTER (WHERE status <> 200) AS n_failed,
        min(requested_at) AS first_request_at, max(requested_at) AS last_request_at
      FROM fetch_log GROUP BY 1) r
FULL OUTER JOIN (
  SELECT extract_id, count(DISTINCT athlete_id) AS n_listings,
    count(DISTINCT athlete_id) FILTER (WHERE is_complete) AS n_complete,
    sum(landed_rows) AS landed_rows FROM (
      SELECT coalesce(g.athlete_id, a.athlete_id) AS athlete_id,
        coalesce(g.extract_id, a.extract_id) AS extract_id,
        coalesce(g.pages_ok >= 1 AND g.n_failed = 0 AND g.has_empty, false) AS is_complete,
        coalesce(a.n, 0) AS landed_rows
      FROM listing_log g FULL OUTER JOIN (
        SELECT athlete_id, extract_id, count(*) AS n FROM activities GROUP BY 1, 2) a
      USING (athlete_id, extract_id)) GROUP BY 1) l
USING (extract_id)""")

WEEKLY_DISTANCE_BY_ATHLETE_SQL = _sql("""
SELECT athlete_id, CAST(date_trunc('week', CAST(start_date_local AS DATE)) AS DATE) AS week_start,
  sport_type, count(*) AS n_activities, coalesce(sum(distance / 1609.34), 0) AS miles,
  sum(moving_time / 3600.0) AS moving_hours, sum(total_elevation_gain * 3.28084) AS elevation_feet
FROM cur GROUP BY ALL""")

MONTHLY_TOTALS_BY_SPORT_TYPE_SQL = _sql("""
SELECT CAST(date_trunc('month', CAST(start_date_local AS DATE)) AS DATE) AS month, sport_type,
  count(*) AS n_activities, count(DISTINCT athlete_id) AS n_athletes,
  sum(distance / 1609.34) AS miles, sum(moving_time / 3600.0) AS hours
FROM cur GROUP BY ALL""")

ROLLING_28_DAY_RUN_DISTANCE_SQL = _sql("""
SELECT athlete_id, id, start_date, sum(distance / 1609.34) OVER (
  PARTITION BY athlete_id ORDER BY epoch_us(start_date)
  RANGE BETWEEN 2419199999999 PRECEDING AND CURRENT ROW) AS miles_28d
FROM cur WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun')""")

_TIMED_RUNS = ("(SELECT *, (moving_time / 60.0) / (distance / 1609.34) AS pace FROM cur "
               "WHERE sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0)")

PERSONAL_BESTS_SQL = _sql(f"""
SELECT athlete_id, arg_max(id, (distance, -id)) AS longest_id,
  max(distance) / 1609.34 AS longest_miles,
  arg_min(id, (pace, id)) FILTER (WHERE distance >= 5000) AS fastest_id,
  min(pace) FILTER (WHERE distance >= 5000) AS best_pace
FROM {_TIMED_RUNS} GROUP BY athlete_id""")

RUN_STREAKS_SQL = _sql("""
SELECT athlete_id, arg_max(n, (n, e)) AS streak_days, arg_max(s, (n, e)) AS streak_start,
  arg_max(e, (n, e)) AS streak_end FROM (
  SELECT athlete_id, g, count(*) AS n, min(day) AS s, max(day) AS e FROM (
    SELECT athlete_id, day, day - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY day) AS INT) AS g
    FROM (SELECT DISTINCT athlete_id, CAST(start_date_local AS DATE) AS day FROM cur
          WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun')))
  GROUP BY athlete_id, g) GROUP BY athlete_id""")

HEART_RATE_BANDS_SQL = _sql("""
SELECT athlete_id, CASE WHEN average_heartrate IS NULL THEN 'none'
  WHEN average_heartrate < 120 THEN 'lt120' WHEN average_heartrate < 140 THEN '120_139'
  WHEN average_heartrate < 160 THEN '140_159' WHEN average_heartrate < 180 THEN '160_179'
  ELSE 'ge180' END AS band, count(*) AS n_runs, avg(moving_time / 60.0) AS avg_minutes
FROM cur WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun') GROUP BY ALL""")

PACE_HISTOGRAM_SQL = _sql(f"""
SELECT floor(pace * 2) / 2 AS bucket, count(*) AS n_runs, count(DISTINCT athlete_id) AS n_athletes
FROM {_TIMED_RUNS} GROUP BY 1""")

ELEVATION_TOP10_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY climb_feet DESC, athlete_id) AS INT) AS rank,
  athlete_id, climb_feet FROM (
  SELECT athlete_id, sum(total_elevation_gain * 3.28084) AS climb_feet FROM cur GROUP BY 1)
ORDER BY climb_feet DESC, athlete_id LIMIT 10""")

MULTISPORT_SESSIONS_SQL = _sql("""
SELECT athlete_id, make_timestamp(min(s)) AT TIME ZONE 'UTC' AS session_start,
  make_timestamp(max(e)) AT TIME ZONE 'UTC' AS session_end,
  count(*) AS n_activities, list_sort(list_distinct(list(sport_type))) AS sport_types FROM (
  SELECT *, sum(opens) OVER (PARTITION BY athlete_id ORDER BY s, id ROWS UNBOUNDED PRECEDING) AS session FROM (
    SELECT *, CASE WHEN prev_end IS NULL OR s > prev_end + 1800000000 THEN 1 ELSE 0 END AS opens FROM (
      SELECT athlete_id, id, sport_type, s, e, max(e) OVER (PARTITION BY athlete_id ORDER BY s, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM (
        SELECT athlete_id, id, sport_type, epoch_us(start_date) AS s,
          epoch_us(start_date) + elapsed_time * 1000000 AS e FROM cur))))
GROUP BY athlete_id, session HAVING count(*) >= 2""")

OVERLAPPING_ACTIVITIES_SQL = _sql("""
SELECT a.athlete_id, a.id AS id_a, b.id AS id_b,
  CAST(floor((least(a.e, b.e) - greatest(a.s, b.s)) / 1000000) AS BIGINT) AS overlap_seconds
FROM (SELECT athlete_id, id, epoch_us(start_date) AS s,
        epoch_us(start_date) + elapsed_time * 1000000 AS e FROM cur) a
JOIN (SELECT athlete_id, id, epoch_us(start_date) AS s,
        epoch_us(start_date) + elapsed_time * 1000000 AS e FROM cur) b
  ON a.athlete_id = b.athlete_id AND a.id < b.id
WHERE greatest(a.s, b.s) < least(a.e, b.e)""")

ATHLETE_PROFILE_FLAT_SQL = _sql("""
SELECT athlete_id,
  CAST(len(list_filter(list_distinct([c.id FOR c IN clubs]), lambda x: x IS NOT NULL)) AS BIGINT) AS n_clubs,
  CAST(len(shoes) AS BIGINT) AS n_shoes, CAST(len(bikes) AS BIGINT) AS n_bikes,
  CAST(len(list_filter(shoes, lambda s: NOT coalesce(s.retired, false))) AS BIGINT) AS n_active_shoes,
  list_filter(shoes, lambda s: coalesce(s.primary, false))[1].id AS primary_shoe_id,
  nullif(trim(city), '') AS city, nullif(trim(country), '') AS country, premium
FROM athletes""")

ATHLETE_SUMMARY_SQL = _sql("""
SELECT p.athlete_id, p.username, p.premium, coalesce(t.n, 0) AS n_activities,
  coalesce(t.n_runs, 0) AS n_runs, coalesce(t.miles, 0) AS total_miles, t.first_start, t.last_start
FROM athletes p LEFT JOIN (
  SELECT athlete_id, count(*) AS n, count(*) FILTER (WHERE sport_type IN ('Run', 'TrailRun')) AS n_runs,
    sum(distance / 1609.34) AS miles, min(start_date) AS first_start, max(start_date) AS last_start
  FROM cur GROUP BY 1) t USING (athlete_id)""")

GEAR_MILEAGE_SQL = _sql("""
SELECT coalesce(g.gear_id, u.gear_id) AS gear_id, coalesce(g.athlete_id, u.athlete_id) AS athlete_id,
  g.kind, g.name, g.retired, coalesce(u.n, 0) AS n_activities, coalesce(u.miles, 0) AS listed_miles,
  g.distance / 1609.34 AS profile_miles
FROM (SELECT gear_id, arg_min(athlete_id, (athlete_id, kind)) AS athlete_id,
        arg_min(kind, (athlete_id, kind)) AS kind, arg_min_null(name, (athlete_id, kind)) AS name,
        arg_min_null(retired, (athlete_id, kind)) AS retired, arg_min_null(distance, (athlete_id, kind)) AS distance
      FROM (SELECT athlete_id, 'shoe' AS kind, g.id AS gear_id, g.name AS name, g.retired AS retired,
                   g.distance AS distance FROM (SELECT athlete_id, unnest(shoes) AS g FROM athletes)
            UNION ALL
            SELECT athlete_id, 'bike', g.id, g.name, g.retired, g.distance
            FROM (SELECT athlete_id, unnest(bikes) AS g FROM athletes))
      WHERE gear_id IS NOT NULL GROUP BY gear_id) g
FULL OUTER JOIN (SELECT gear_id, min(athlete_id) AS athlete_id, count(*) AS n,
                   sum(distance / 1609.34) AS miles FROM cur WHERE gear_id IS NOT NULL GROUP BY 1) u
USING (gear_id)""")

CLUB_ACTIVITY_SUMMARY_SQL = _sql("""
SELECT m.club_id, n.club_name, count(*) AS members, coalesce(sum(p.n), 0) AS member_activities,
  coalesce(sum(p.run_miles), 0) AS member_run_miles
FROM (SELECT DISTINCT c.id AS club_id, athlete_id FROM (SELECT athlete_id, unnest(clubs) AS c FROM athletes)
      WHERE c.id IS NOT NULL) m
JOIN (SELECT c.id AS club_id, min(c.name) AS club_name FROM (SELECT unnest(clubs) AS c FROM athletes)
      WHERE c.id IS NOT NULL GROUP BY 1) n USING (club_id)
LEFT JOIN (SELECT athlete_id, count(*) AS n,
             sum(CASE WHEN sport_type IN ('Run', 'TrailRun', 'VirtualRun') THEN distance / 1609.34 END) AS run_miles
           FROM cur GROUP BY 1) p USING (athlete_id)
GROUP BY m.club_id, n.club_name""")

TOP_COMMENTERS_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, firstname, lastname) AS INT) AS rank,
  firstname, lastname, n_comments FROM (
  SELECT trim(coalesce(athlete.firstname, '')) AS firstname,
    trim(coalesce(athlete.lastname, '')) AS lastname, count(DISTINCT id) AS n_comments
  FROM comments GROUP BY 1, 2)
ORDER BY n_comments DESC, firstname, lastname LIMIT 100""")

COMMENT_MENTIONS_SQL = _sql("""
SELECT comment_id, min(activity_id) AS activity_id, mentioned_athlete_id FROM (
  SELECT c.id AS comment_id, c.activity_id,
    CAST(json_extract(e.value, '$.athlete_id') AS BIGINT) AS mentioned_athlete_id
  FROM comments c, json_each(c.mentions_metadata) e
  WHERE c.mentions_metadata IS NOT NULL AND json_valid(c.mentions_metadata)
    AND json_type(c.mentions_metadata) = 'ARRAY' AND e.type = 'OBJECT')
WHERE mentioned_athlete_id IS NOT NULL GROUP BY comment_id, mentioned_athlete_id""")

DELETED_ACTIVITIES_SQL = _sql("""
SELECT s.athlete_id, s.id, s.last_seen AS last_seen_extract_id,
  (SELECT min(c.extract_id) FROM complete c WHERE c.athlete_id = s.athlete_id
     AND c.extract_id > s.last_seen) AS gone_by_extract_id
FROM (SELECT athlete_id, id, max(extract_id) AS last_seen FROM complete_rows GROUP BY 1, 2) s
JOIN latest l ON l.athlete_id = s.athlete_id AND s.last_seen < l.extract_id""")

LATE_UPLOADS_SQL = _sql("""
SELECT f.athlete_id, f.id, f.first_extract_id, f.start_date,
  (epoch_us(t.listed_at) - epoch_us(f.start_date)) / 86400e6 AS lag_days
FROM (SELECT athlete_id, id, min(extract_id) AS first_extract_id,
        arg_min(start_date, (extract_id, start_date)) AS start_date FROM activities GROUP BY 1, 2) f
LEFT JOIN (SELECT athlete_id, extract_id, min(requested_at) AS listed_at FROM fetch_log
           WHERE endpoint = 'activities' GROUP BY 1, 2) t
  ON t.athlete_id = f.athlete_id AND t.extract_id = f.first_extract_id
WHERE EXISTS (SELECT 1 FROM complete c JOIN (
    SELECT athlete_id, extract_id, min(requested_at) AS listed_at FROM fetch_log
    WHERE endpoint = 'activities' GROUP BY 1, 2) ct USING (athlete_id, extract_id)
  WHERE c.athlete_id = f.athlete_id AND c.extract_id < f.first_extract_id
    AND ct.listed_at > f.start_date)""")

_CHANGE_COLS = sorted(['name', 'type', 'sport_type', 'start_date', 'start_date_local', 'timezone', 'distance', 'moving_time', 'elapsed_time', 'total_elevation_gain', 'average_speed', 'max_speed', 'average_cadence', 'elev_high', 'elev_low', 'average_heartrate', 'max_heartrate', 'average_watts', 'kudos_count', 'comment_count', 'gear_id', 'trainer', 'commute', 'manual'])
_COPY_ORDER = COPY_ORDER_SQL

ACTIVITY_CHANGES_SQL = _sql(f"""
, pairs AS (
  SELECT athlete_id, extract_id,
    lag(extract_id) OVER (PARTITION BY athlete_id ORDER BY extract_id) AS prev FROM complete),
one AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, extract_id, id ORDER BY {_COPY_ORDER}) AS rn_
    FROM complete_rows) WHERE rn_ = 1),
new_rows AS (SELECT o.*, p.prev FROM one o JOIN pairs p USING (athlete_id, extract_id)
             WHERE p.prev IS NOT NULL),
old_rows AS (SELECT o.*, p.extract_id AS next FROM one o JOIN pairs p
             ON o.athlete_id = p.athlete_id AND o.extract_id = p.prev),
joined AS (
  SELECT coalesce(n.athlete_id, o.athlete_id) AS athlete_id,
    coalesce(n.extract_id, o.next) AS extract_id, coalesce(n.id, o.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN o.id IS NULL OR n.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      {", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _CHANGE_COLS)}
    ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM new_rows n FULL OUTER JOIN old_rows o
    ON n.athlete_id = o.athlete_id AND n.extract_id = o.next AND n.id = o.id)
SELECT * FROM joined WHERE change <> 'update' OR len(changed_columns) > 0""".replace(
    "WITH listing_log", "WITH listing_log", 1))

# Where the first extract holds copies of an id that differ, the smallest counts.
STREAM_DAILY_RUN_DISTANCE_SQL = _sql("""
SELECT athlete_id, CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_runs,
  sum(distance / 1609.34) AS miles FROM (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_id, start_date NULLS FIRST,
      athlete_id NULLS FIRST, sport_type NULLS FIRST, name NULLS FIRST, distance NULLS FIRST) AS rn_
    FROM activities)
  WHERE rn_ = 1)
WHERE sport_type IN ('Run', 'TrailRun', 'VirtualRun') GROUP BY 1, 2""")

STREAM_COMMENT_COUNTS_SQL = _sql("""
SELECT activity_id, count(DISTINCT id) AS n_comments, min(created_at) AS first_comment_at,
  max(created_at) AS last_comment_at FROM comments GROUP BY 1""")

STREAM_FETCH_ERRORS_SQL = _sql("""
SELECT extract_id, endpoint, count(*) AS n_requests, count(*) FILTER (WHERE status <> 200) AS n_failed,
  (count(*) FILTER (WHERE status <> 200)) / count(*) AS failure_rate FROM fetch_log GROUP BY 1, 2""")

# --- changes between listings, splits, credentials ---------------------------------------

_TRACKED = ("name", "type", "sport_type", "distance", "moving_time", "elapsed_time", "gear_id")

HISTORY_CTES = f""",
runs AS (
  SELECT *, lag(extract_id) OVER w AS prev_id, lead(extract_id) OVER w AS next_id
  FROM complete WINDOW w AS (PARTITION BY athlete_id ORDER BY extract_id)),
seen AS (
  SELECT athlete_id, extract_id, id, {", ".join(f"min({c}) AS {c}" for c in _TRACKED)}
  FROM activities SEMI JOIN complete USING (athlete_id, extract_id) GROUP BY ALL)
"""

LISTING_DRIFT_SQL = _sql(" UNION ALL ".join(f"""
SELECT r.extract_id, '{f}' AS field, count(*) AS n_compared,
  count(*) FILTER (WHERE a.{f} IS DISTINCT FROM b.{f}) AS n_changed,
  count(*) FILTER (WHERE a.{f} IS NULL AND b.{f} IS NOT NULL) AS n_to_null
FROM runs r JOIN seen a USING (athlete_id, extract_id)
JOIN seen b ON b.athlete_id = r.athlete_id AND b.extract_id = r.prev_id AND b.id = a.id
GROUP BY r.extract_id""" for f in ("sport_type", "distance")), HISTORY_CTES)

ACTIVITY_HISTORY_SQL = _sql(f"""
SELECT athlete_id, id, min(extract_id) AS valid_from, arg_max(coalesce(next_id, -1), extract_id) AS valid_to,
  {", ".join(f"any_value({c}) AS {c}" for c in _TRACKED)}
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY athlete_id, id ORDER BY extract_id) AS version FROM (
    SELECT a.*, r.next_id,
      CASE WHEN b.id IS NOT NULL AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _TRACKED)}
      THEN 0 ELSE 1 END AS starts
    FROM seen a JOIN runs r USING (athlete_id, extract_id)
    LEFT JOIN seen b ON b.athlete_id = a.athlete_id AND b.extract_id = r.prev_id AND b.id = a.id))
GROUP BY athlete_id, id, version""", HISTORY_CTES).replace(
    "arg_max(coalesce(next_id, -1), extract_id)", "nullif(arg_max(coalesce(next_id, -1), extract_id), -1)")

ATHLETE_DATA_QUALITY_SQL = _sql(f"""
SELECT athlete_id, coalesce(n, 0) AS landed_rows, coalesce(bad, 0) AS suspect_rows, bad / n AS suspect_share,
  n_listings, incomplete_listings, incomplete_listings / n_listings AS incomplete_share
FROM (SELECT athlete_id, count(*) AS n_listings, count(*) FILTER (WHERE NOT complete) AS incomplete_listings
      FROM ({COMPLETE_LISTINGS_SQL}) GROUP BY 1)
LEFT JOIN (SELECT athlete_id, count(*) AS n, count(*) FILTER (WHERE max_speed > 50 OR moving_time > elapsed_time
             OR elapsed_time >= 86400 OR distance IS NULL OR type IS NULL OR sport_type IS NULL) AS bad
           FROM activities GROUP BY 1) USING (athlete_id)""")

SNAPSHOT_LOAD_CHECK_SQL = _tsql(f"""
SELECT athlete_id, extract_id, s AS stats_status, a AS activities_status, s = 'ok' AND a = 'ok' AS ready,
  list_filter([CASE WHEN a <> 'ok' THEN 'activities' END, CASE WHEN s <> 'ok' THEN 'stats' END],
              lambda x: x IS NOT NULL) AS failed
FROM (SELECT athlete_id, extract_id, coalesce(d.s, 'missing') AS s,
        CASE WHEN l.complete THEN 'ok' WHEN l.complete IS NULL THEN 'missing' ELSE 'incomplete' END AS a
      FROM (SELECT athlete_id, extract_id, CASE WHEN bool_or(reason IS NULL) THEN 'ok'
              WHEN bool_or(status = 200) THEN 'unparsable' ELSE 'error' END AS s FROM docs GROUP BY 1, 2) d
      FULL JOIN ({COMPLETE_LISTINGS_SQL}) l USING (athlete_id, extract_id))""")

CREDENTIAL_BUDGET_AUDIT_SQL = """
SELECT credential_id, extract_id, count(DISTINCT worker_id) AS n_workers, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 429) AS n_rejected, max(n) AS peak_requests, max(n) > 100 AS over_budget
FROM (SELECT *, count(*) OVER (PARTITION BY credential_id, extract_id ORDER BY epoch_us(requested_at)
        RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW) AS n
      FROM fetch_log LEFT JOIN (SELECT DISTINCT * FROM worker_credentials) USING (worker_id, extract_id))
GROUP BY credential_id, extract_id"""

WEEKLY_LOAD_RATIO_SQL = _sql("""
SELECT athlete_id, week_start, acute / 60.0 AS acute_load, month / 240.0 AS chronic_load,
  CASE WHEN month > 0 AND week > 3 THEN 4 * acute / month END AS ratio,
  month > 0 AND week > 3 AND 8 * acute > 3 * month AS spike
FROM (SELECT athlete_id, week_start, coalesce(s, 0) AS acute, row_number() OVER w AS week,
        sum(coalesce(s, 0)) OVER (w ROWS 3 PRECEDING) AS month
      FROM (SELECT athlete_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 7 DAYS)) AS DATE) AS week_start
            FROM (SELECT athlete_id, CAST(date_trunc('week', start_date_local) AS DATE) AS d FROM cur) GROUP BY 1)
      LEFT JOIN (SELECT athlete_id, CAST(date_trunc('week', start_date_local) AS DATE) AS week_start,
                   sum(moving_time) AS s FROM cur GROUP BY 1, 2) USING (athlete_id, week_start)
      WINDOW w AS (PARTITION BY athlete_id ORDER BY week_start))""")

GEAR_RETIREMENT_ALERTS_SQL = _sql("""
SELECT *, listed_miles + profile_miles AS total_miles FROM (
  SELECT athlete_id, gear_id, name, retired, coalesce(m, 0) / 1609.34 AS listed_miles,
    coalesce(distance, 0) / 1609.34 AS profile_miles
  FROM (SELECT athlete_id, s.id AS gear_id, min(s.name) AS name, bool_or(s.retired) AS retired,
          max(s.distance) AS distance
        FROM (SELECT athlete_id, unnest(shoes) AS s FROM athletes) WHERE s.id IS NOT NULL GROUP BY 1, 2)
  LEFT JOIN (SELECT athlete_id, gear_id, sum(distance) AS m FROM cur GROUP BY 1, 2) USING (athlete_id, gear_id))
WHERE listed_miles + profile_miles > 400""")

SPLITS_CTES = """,
split_rows AS (
  SELECT c.id, c.athlete_id, s.split, s.distance, s.moving_time, s.average_heartrate, i
  FROM (SELECT activity_id, unnest(splits) AS s, generate_subscripts(splits, 1) AS i FROM activity_splits) p
  JOIN cur c ON c.id = p.activity_id
  WHERE c.sport_type IN ('Run', 'TrailRun') AND s.split IS NOT NULL AND s.distance > 0 AND s.moving_time > 0)
"""

PACE_BY_KILOMETRE_SQL = _sql("""
SELECT athlete_id, split, count(DISTINCT id) AS n_runs,
  (sum(moving_time) / 60) / (sum(distance) / 1609.34) AS pace, avg(average_heartrate) AS avg_heartrate
FROM split_rows GROUP BY athlete_id, split""", SPLITS_CTES)

NEGATIVE_SPLITS_SQL = _sql("""
SELECT id, athlete_id, first_pace, second_pace, second_pace < first_pace * (1 - 1e-9) AS negative FROM (
  SELECT id, athlete_id, sum(moving_time * part) / 60 / (any_value(half) / 1609.34) AS first_pace,
    sum(moving_time * (1 - part)) / 60 / (any_value(half) / 1609.34) AS second_pace
  FROM (SELECT *, greatest(0, least(1, (half - (upto - distance)) / distance)) AS part FROM (
    SELECT *, sum(distance) OVER (PARTITION BY athlete_id, id) / 2 AS half,
      sum(distance) OVER (PARTITION BY athlete_id, id ORDER BY split, i) AS upto FROM split_rows))
  GROUP BY id, athlete_id HAVING count(*) >= 2)""", SPLITS_CTES)

PACE_FADE_BY_DISTANCE_SQL = _sql("""
SELECT CAST(floor(CAST(printf('%.2f', total / 1609.34) AS DOUBLE) / 5) * 5 AS BIGINT) AS length_from, count(*) AS n_runs,
  avg(f / 60 / (total / 4 / 1609.34)) AS first_pace, avg(l / 60 / (total / 4 / 1609.34)) AS last_pace, avg(l / f - 1) AS fade
FROM (SELECT any_value(total) AS total,
        sum(moving_time * greatest(0, least(upto, total / 4) - (upto - distance)) / distance) AS f,
        sum(moving_time * greatest(0, upto - greatest(upto - distance, total * 0.75)) / distance) AS l
      FROM (SELECT *, sum(distance) OVER (PARTITION BY athlete_id, id) AS total,
              sum(distance) OVER (PARTITION BY athlete_id, id ORDER BY split, i) AS upto FROM split_rows)
      GROUP BY athlete_id, id HAVING count(*) >= 2)
GROUP BY 1""", SPLITS_CTES)

BEST_EFFORTS_SQL = _sql("""
, placed AS (
  SELECT *, b - distance AS a, t - moving_time AS s, max(b) OVER (PARTITION BY athlete_id, id) AS total
  FROM (SELECT *, sum(distance) OVER w AS b, sum(moving_time) OVER w AS t FROM split_rows
        WINDOW w AS (PARTITION BY athlete_id, id ORDER BY split, i))),
stretches AS (
  SELECT athlete_id, id, meters, total, unnest([a, b - meters]) AS x
  FROM placed, (SELECT unnest([5000.0, 10000.0, 21097.5, 42195.0]) AS meters) WHERE total >= meters - 0.001),
timed AS (
  SELECT c.athlete_id, c.id, c.meters,
    min(q.s + (least(x + meters, c.total) - q.a) / q.distance * q.moving_time - (p.s + (x - p.a) / p.distance * p.moving_time)) AS seconds
  FROM (SELECT athlete_id, id, meters, total, greatest(x, 0) AS x FROM stretches
        WHERE x >= -0.001 AND x + meters <= total + 0.001) c
  JOIN placed p ON p.athlete_id = c.athlete_id AND p.id = c.id AND x >= p.a AND x <= p.b
  JOIN placed q ON q.athlete_id = c.athlete_id AND q.id = c.id AND least(x + meters, c.total) >= q.a AND least(x + meters, c.total) <= q.b
  GROUP BY ALL)
SELECT athlete_id, meters, min(seconds) AS seconds, arg_min(id, (round(seconds, 6), id)) AS id
FROM timed GROUP BY athlete_id, meters""", SPLITS_CTES)

COMMENT_COVERAGE_SQL = _sql("""
, fetched AS (
  SELECT DISTINCT athlete_id, extract_id, id FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, extract_id ORDER BY start_date DESC, id DESC) AS seq FROM activities)
  WHERE seq <= 100)
SELECT athlete_id, extract_id, reported, beyond_limit, coalesce(landed, 0) AS landed,
  reported - beyond_limit - coalesce(landed, 0) AS unexplained
FROM (SELECT athlete_id, extract_id, coalesce(sum(n), 0) AS reported, coalesce(sum(n) FILTER (WHERE f.id IS NULL), 0) AS beyond_limit
      FROM (SELECT athlete_id, extract_id, id, max(comment_count) AS n FROM activities GROUP BY 1, 2, 3)
      LEFT JOIN fetched f USING (athlete_id, extract_id, id) GROUP BY 1, 2)
LEFT JOIN (SELECT c.athlete_id, c.extract_id, count(DISTINCT c.id) AS landed
           FROM comments c JOIN fetched f ON f.athlete_id = c.athlete_id AND f.extract_id = c.extract_id AND f.id = c.activity_id
           GROUP BY 1, 2) USING (athlete_id, extract_id)""")

CREDENTIAL_THROTTLING_SQL = """
SELECT credential_id, date_trunc('hour', requested_at) AS hour, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 429) / count(*) AS rejected_share,
  max(greatest(0, coalesce(900 - (epoch_us(requested_at) - epoch_us(earlier)) / 1e6, 0))) FILTER (WHERE status = 429) AS pause_seconds
FROM (SELECT *, lag(requested_at, 100) OVER (PARTITION BY credential_id ORDER BY requested_at, request_id) AS earlier
      FROM fetch_log LEFT JOIN (SELECT DISTINCT * FROM worker_credentials) USING (worker_id, extract_id))
GROUP BY 1, 2"""

REFRESH_PROCESSED_ZONE_SQL = f"""
SELECT c.* FROM ({CONVERT_ACTIVITIES_SQL}) c
SEMI JOIN (SELECT athlete_id, max(extract_id) AS extract_id FROM ({SNAPSHOT_LOAD_CHECK_SQL}) WHERE ready GROUP BY 1) r
  USING (athlete_id, extract_id)"""


REFERENCE_SQL = {
    "pace_fade_by_distance": PACE_FADE_BY_DISTANCE_SQL,
    "best_efforts": BEST_EFFORTS_SQL,
    "comment_coverage": COMMENT_COVERAGE_SQL,
    "refresh_processed_zone": REFRESH_PROCESSED_ZONE_SQL,
    "convert_activities": CONVERT_ACTIVITIES_SQL,
    "stream_raw_to_processed": CONVERT_ACTIVITIES_SQL,
    "exclude_activity_type": EXCLUDE_ACTIVITY_TYPE_SQL,
    "filter_long_runs": FILTER_LONG_RUNS_SQL,
    "filter_long_or_trail_runs": FILTER_LONG_OR_TRAIL_RUNS_SQL,
    "long_run_report": LONG_RUN_REPORT_SQL,
    "processed_to_report": LONG_RUN_REPORT_SQL,
    "export_report_parquet": LONG_RUN_REPORT_SQL,
    "long_run_summary_by_athlete": LONG_RUN_SUMMARY_BY_ATHLETE_SQL,
    "long_or_trail_summary": LONG_OR_TRAIL_SUMMARY_SQL,
    "rounded_averages": ROUNDED_AVERAGES_SQL,
    "raw_to_processed": RAW_TO_PROCESSED_SQL,
    "incremental_summary": INCREMENTAL_SUMMARY_SQL,
    "count_non_null_sport_type": COUNT_NON_NULL_SPORT_TYPE_SQL,
    "complete_listings": COMPLETE_LISTINGS_SQL,
    "listing_positions": LISTING_POSITIONS_SQL,
    "first_n_activities": FIRST_N_ACTIVITIES_SQL,
    "fetch_comments": FETCH_COMMENTS_SQL,
    "preview_activities": PREVIEW_ACTIVITIES_SQL,
    "dedupe_listing_repeats": DEDUPE_LISTING_REPEATS_SQL,
    "land_raw_zone": LAND_RAW_ZONE_SQL,
    "quarantine_suspect_activities": QUARANTINE_SUSPECT_ACTIVITIES_SQL,
    "weekly_distance_by_athlete": WEEKLY_DISTANCE_BY_ATHLETE_SQL,
    "monthly_totals_by_sport_type": MONTHLY_TOTALS_BY_SPORT_TYPE_SQL,
    "rolling_28_day_run_distance": ROLLING_28_DAY_RUN_DISTANCE_SQL,
    "personal_bests": PERSONAL_BESTS_SQL,
    "run_streaks": RUN_STREAKS_SQL,
    "heart_rate_bands": HEART_RATE_BANDS_SQL,
    "pace_histogram": PACE_HISTOGRAM_SQL,
    "elevation_top10": ELEVATION_TOP10_SQL,
    "multisport_sessions": MULTISPORT_SESSIONS_SQL,
    "overlapping_activities": OVERLAPPING_ACTIVITIES_SQL,
    "athlete_profile_flat": ATHLETE_PROFILE_FLAT_SQL,
    "athlete_summary": ATHLETE_SUMMARY_SQL,
    "gear_mileage": GEAR_MILEAGE_SQL,
    "club_activity_summary": CLUB_ACTIVITY_SUMMARY_SQL,
    "top_commenters": TOP_COMMENTERS_SQL,
    "comment_mentions": COMMENT_MENTIONS_SQL,
    "deleted_activities": DELETED_ACTIVITIES_SQL,
    "late_uploads": LATE_UPLOADS_SQL,
    "stream_comment_counts": STREAM_COMMENT_COUNTS_SQL,
    "activity_changes": ACTIVITY_CHANGES_SQL,
    "stream_daily_run_distance": STREAM_DAILY_RUN_DISTANCE_SQL,
    "stream_fetch_errors": STREAM_FETCH_ERRORS_SQL,
    "listing_drift": LISTING_DRIFT_SQL,
    "activity_history": ACTIVITY_HISTORY_SQL,
    "weekly_load_ratio": WEEKLY_LOAD_RATIO_SQL,
    "gear_retirement_alerts": GEAR_RETIREMENT_ALERTS_SQL,
    "pace_by_kilometre": PACE_BY_KILOMETRE_SQL,
    "negative_splits": NEGATIVE_SPLITS_SQL,
}

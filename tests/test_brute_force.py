"""Queries without reference SQL, checked against brute-force versions or tolerances."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from paceline.plans import queries
from paceline.plans.reference_sql import LISTING_CTES

from .conftest import duck

CURRENT = "WITH " + LISTING_CTES.strip() + "\n"


def test_training_load_recurrence(spark, sf01):
    got = {(r.athlete_id, r.day): r for r in queries.training_load_ewma(spark, sf01).collect()}
    con = duck(sf01)
    daily = con.sql(CURRENT + """
        SELECT athlete_id, CAST(start_date_local AS DATE) AS day, sum(moving_time / 60.0) AS load
        FROM cur GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    per = defaultdict(dict)
    for a, d, load in daily:
        per[a][d] = load
    expected = 0
    for a, loads in per.items():
        day, last = min(loads), max(loads)
        fit = fat = 0.0
        while day <= last:
            load = loads.get(day, 0.0)
            fit = fit + (load - fit) / 42
            fat = fat + (load - fat) / 7
            r = got[(a, day)]
            assert math.isclose(r.load, load, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.fitness, fit, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.fatigue, fat, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.form, fit - fat, rel_tol=1e-9, abs_tol=1e-9)
            expected += 1
            day += dt.timedelta(days=1)
    assert expected == len(got)


def test_club_components_union_find(spark, sf01):
    got = {r.athlete_id: (r.component, r.component_size)
           for r in queries.club_components(spark, sf01).collect()}
    rows = duck(sf01).sql("SELECT athlete_id, [c.id FOR c IN clubs] FROM athletes").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, clubs in rows:
        find(("a", a))
        for c in clubs or []:
            if c is not None:
                parent[find(("a", a))] = find(("c", c))
    groups = defaultdict(list)
    for a, _ in rows:
        groups[find(("a", a))].append(a)
    want = {}
    for members in groups.values():
        for a in members:
            want[a] = (min(members), len(members))
    assert got == want


def test_approx_pace_quantiles_within_tolerance(spark, sf01):
    got = {r.athlete_id: r for r in queries.approx_pace_quantiles(spark, sf01).collect()}
    paces = defaultdict(list)
    for a, p in duck(sf01).sql(CURRENT + """
            SELECT athlete_id, (moving_time / 60.0) / (distance / 1609.34) FROM cur
            WHERE sport_type IN ('Run', 'TrailRun') AND distance > 0 AND moving_time > 0""").fetchall():
        paces[a].append(p)
    assert set(got) == set(paces)
    for a, values in paces.items():
        values.sort()
        n = len(values)
        assert got[a].n_runs == n
        for q, v in ((0.5, got[a].p50), (0.9, got[a].p90)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
            assert positions, (a, v)
            assert min(abs(p - exact) for p in positions) <= max(1, 0.01 * n)


def test_approx_weekly_active_athletes_within_5_percent(spark, sf01):
    got = {r.week_start: r.active_athletes
           for r in queries.approx_weekly_active_athletes(spark, sf01).collect()}
    want = dict(duck(sf01).sql(CURRENT + """
        SELECT CAST(date_trunc('week', CAST(start_date_local AS DATE)) AS DATE),
          count(DISTINCT athlete_id) FROM cur GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    for week, n in want.items():
        assert abs(got[week] - n) <= 0.05 * n


def test_first_appearances(spark, sf01):
    got = {r.id: (r.athlete_id, r.first_extract_id)
           for r in queries.stream_dedupe_activities(spark, sf01).collect()}
    want = {i: (a, e) for i, a, e in duck(sf01).sql(
        "SELECT id, arg_min(athlete_id, extract_id), min(extract_id) FROM activities GROUP BY id").fetchall()}
    assert got == want


def test_merge_current_matches_current_listings(spark, sf01):
    got = sorted((r.athlete_id, r.id, r.extract_id)
                 for r in queries.merge_current_activities(spark, sf01).collect())
    want = sorted(duck(sf01).sql(CURRENT + "SELECT athlete_id, id, extract_id FROM cur").fetchall())
    assert got == want

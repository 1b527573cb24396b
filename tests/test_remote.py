"""Fetch operators against a fake in-memory service (no network, virtual time)."""

from __future__ import annotations

import json

from paceline.sources import remote


class VirtualClock:
    """A clock that advances instead of sleeping (made up for the tests)."""

    def __init__(self, start: float, step: float = 0.0):
        self.t = start
        self.step = step

    def now(self) -> float:
        self.t += self.step
        return self.t

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            self.t += seconds

    def not_before(self, instant: float) -> None:
        self.t = max(self.t, instant)


class FakeService:
    """A made-up service for the test: listings of given sizes, optional failing pages."""

    def __init__(self, sizes: dict[int, int], fail: dict[int, tuple[int, int]] | None = None):
        self.sizes = sizes
        self.fail = fail or {}

    def __call__(self, endpoint, athlete_id, page=None, per_page=None, activity_id=None):
        if endpoint == "activities":
            bad = self.fail.get(athlete_id)
            if bad and page == bad[0]:
                return bad[1], json.dumps({"message": "error"})
            n = self.sizes.get(athlete_id, 0)
            lo = (page - 1) * per_page
            items = [{"id": athlete_id * 1000 + i} for i in range(lo, min(n, lo + per_page))]
            return 200, json.dumps(items)
        if endpoint == "comments":
            return 200, json.dumps([{"id": activity_id * 10, "text": "made-up comment"}])
        return 200, json.dumps({"id": athlete_id})


def _clock(worker):
    return VirtualClock(start=1000.0, step=0.0)


def test_paging_stops_on_empty_page_and_keeps_pages_before_an_error(spark):
    service = FakeService({1: 0, 2: 30, 3: 61, 4: 45}, fail={4: (2, 500)})
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "athlete_id bigint")
    rows = remote.fetch_activity_pages(ids, lambda: service, clock_factory=_clock, partitions=2).collect()
    pages = {}
    for r in rows:
        pages.setdefault(r.athlete_id, []).append((r.page, r.status, r.item_count))
    assert [p for p, _, _ in sorted(pages[1])] == [1]
    assert [p for p, _, _ in sorted(pages[2])] == [1, 2]
    assert [p for p, _, _ in sorted(pages[3])] == [1, 2, 3, 4]
    assert sorted(pages[4]) == [(1, 200, 30), (2, 500, None)]
    items = remote.parse_listing(
        spark.createDataFrame(rows, remote.RESPONSE_DDL), "id BIGINT").where("athlete_id = 3").orderBy("seq").collect()
    assert [r.seq for r in items] == list(range(1, 62))
    assert [r.id for r in items] == [3000 + i for i in range(61)]


def test_budget_pause_between_blocks(spark):
    service = FakeService({})
    ids = spark.createDataFrame([(i,) for i in range(250)], "athlete_id bigint")
    rows = sorted(remote.fetch_documents(ids, "stats", lambda: service, clock_factory=_clock,
                                         partitions=1).collect(), key=lambda r: r.request_seq)
    times = [r.requested_at.timestamp() for r in rows]
    assert len(rows) == 250
    assert times[100] - times[99] >= 900
    assert times[200] - times[199] >= 900
    assert times[99] - times[0] < 900


def test_workers_share_one_budget(spark):
    service = FakeService({i: 40 for i in range(300)})
    ids = spark.createDataFrame([(i,) for i in range(300)], "athlete_id bigint")
    clock = lambda worker: VirtualClock(start=1000.0 + 7 * worker, step=1.5)
    rows = remote.fetch_activity_pages(ids, lambda: service, clock_factory=clock, partitions=8).collect()
    times = sorted(r.requested_at.timestamp() for r in rows)
    assert len(times) == 900 and len({r.worker_id for r in rows}) == 8
    assert all(later - first >= 900 for first, later in zip(times, times[100:]))  # never 101 within 900 seconds


def test_one_comment_request_per_target(spark):
    service = FakeService({})
    targets = spark.createDataFrame([(1, a) for a in range(101)], "athlete_id bigint, activity_id bigint")
    rows = remote.fetch_comment_pages(targets, lambda: service, clock_factory=_clock, partitions=3).collect()
    assert len(rows) == 101
    assert all(r.status == 200 and r.item_count == 1 for r in rows)


def test_http_transport_builds_requests(monkeypatch):
    seen = {}

    class Response:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b"[]"

    def fake_urlopen(req, timeout):
        seen["url"] = req.full_url
        seen["auth"] = req.get_header("Authorization")
        return Response()

    monkeypatch.setattr(remote.urllib.request, "urlopen", fake_urlopen)
    # The token is made up for the test.
    transport = remote.HttpTransport("https://service.example/api/v3/", lambda athlete: f"token-{athlete}")
    assert transport("activities", 7, page=2, per_page=30) == (200, "[]")
    assert seen["url"] == "https://service.example/api/v3/athlete/activities?page=2&per_page=30"
    assert seen["auth"] == "Bearer token-7"
    transport("comments", 7, activity_id=99)
    assert seen["url"].endswith("/activities/99/comments")
    transport("stats", 7)
    assert seen["url"].endswith("/athletes/7/stats")


def test_budget_counts_across_stages(spark):
    service = FakeService({})
    ids = spark.createDataFrame([(i,) for i in range(70)], "athlete_id bigint")
    first = remote.fetch_documents(ids, "athlete", lambda: service, clock_factory=_clock, partitions=1)
    rows1 = first.collect()
    state = remote.worker_state(spark.createDataFrame(rows1, remote.RESPONSE_DDL))
    rows2 = remote.fetch_documents(ids, "stats", lambda: service, clock_factory=_clock, partitions=1,
                                   state=state).collect()
    by_seq = {r.request_seq: r.requested_at.timestamp() for r in rows1 + rows2}
    assert sorted(by_seq) == list(range(1, 141))
    assert by_seq[101] - by_seq[100] >= 900
    assert by_seq[100] - by_seq[1] < 900

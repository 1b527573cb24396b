"""Fetching from the remote activity service, distributed over athletes.

The service is reached through a *transport*: a picklable callable
``transport(endpoint, athlete_id, page=None, per_page=None, activity_id=None)``
returning ``(status, body_text)``. ``HttpTransport`` calls the real service;
tests pass a transport that replays recorded responses. Credentials stay
inside the transport, never in columns or logs.

Requests run on executors inside ``mapInPandas``: athletes (or activities)
are spread over a fixed number of partitions, each partition is one worker
with its own request budget, and within a partition requests are sent in
order. Paging is sequential per athlete (page n + 1 only after page n), but
athletes are fetched in parallel. Every response is returned as a row with
its status, so the caller stores responses before parsing them and a retried
stage does not re-parse partial data.

Budget: all workers of a fetch share one, as they use one credential. Each gets an equal
part of ``requests``, after which it pauses ``pause_seconds``; after every listing page it
waits ``page_pause_seconds``. Workers need no contact for that, but a retried task sends its
requests again. Time is read from an injectable clock so the pacing can be checked
without waiting.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESPONSE_DDL = (
    "request_seq BIGINT, worker_id BIGINT, athlete_id BIGINT, endpoint STRING, page INT, "
    "activity_id BIGINT, status INT, requested_at TIMESTAMP, item_count INT, body STRING"
)

PER_PAGE = 30

# Executors run the request loops defined here; shipping this module's code by
# value means they need pandas and pyspark, but not this package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


@dataclass(frozen=True)
class Budget:
    """Request pacing of a credential: a pause after each block of requests, a wait after each page."""

    def share(self, workers: int) -> Budget:
        """The part of one of ``workers`` that send requests at the same time."""
        return replace(self, requests=self.requests // workers)

    requests: int = 100
    pause_seconds: float = 900.0
    page_pause_seconds: float = 2.0


class SystemClock:
    """Wall-clock time and real sleeping."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            time.sleep(seconds)

    def not_before(self, instant: float) -> None:
        """Real time has passed the requests of earlier stages already."""


class Pacer:
    """Applies a budget to one worker's requests (``sent`` carries over earlier stages)."""

    def __init__(self, budget: Budget, clock, sent: int = 0):
        self.budget = budget
        self.clock = clock
        self.sent = sent

    def request(self) -> float:
        """Wait as the budget requires; return the time the request is sent."""
        if self.sent and self.sent % self.budget.requests == 0:
            self.clock.sleep(self.budget.pause_seconds)
        self.sent += 1
        return self.clock.now()

    def after_page(self) -> None:
        self.clock.sleep(self.budget.page_pause_seconds)


class HttpTransport:
    """The activity service over HTTPS, with a bearer token per athlete."""

    def __init__(self, base_url: str, token_for: Callable[[int], str], timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token_for = token_for
        self.timeout = timeout

    def _url(self, endpoint: str, athlete_id: int, page, per_page, activity_id) -> str:
        if endpoint == "athlete":
            return f"{self.base_url}/athlete"
        if endpoint == "stats":
            return f"{self.base_url}/athletes/{athlete_id}/stats"
        if endpoint == "activities":
            query = urllib.parse.urlencode({"page": page, "per_page": per_page})
            return f"{self.base_url}/athlete/activities?{query}"
        if endpoint == "comments":
            return f"{self.base_url}/activities/{activity_id}/comments"
        raise ValueError(f"unknown endpoint {endpoint!r}")

    def __call__(self, endpoint: str, athlete_id: int, page=None, per_page=None,
                 activity_id=None) -> tuple[int, str]:
        url = self._url(endpoint, athlete_id, page, per_page, activity_id)
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {self.token_for(athlete_id)}"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _item_count(status: int, body: str) -> int | None:
    if status != 200:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return len(doc) if isinstance(doc, list) else None


def _worker_id() -> int:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    return ctx.partitionId() if ctx is not None else 0


def worker_state(responses: DataFrame) -> dict[int, tuple[int, float]]:
    """Per worker: requests sent so far and the time of its last request.

    One row per worker (bounded by the partition count), so it is collected
    and handed to the next fetch stage: the budget counts requests across
    endpoints, not per stage.
    """
    rows = responses.groupBy("worker_id").agg(
        F.max("request_seq").alias("sent"), F.max("requested_at").alias("last_at")).collect()
    return {int(r.worker_id): (int(r.sent), r.last_at.timestamp()) for r in rows}


def _run_requests(rows: DataFrame, plan, transport_factory, budget: Budget, clock_factory,
                  partitions: int, state: dict[int, tuple[int, float]] | None = None) -> DataFrame:
    """Spread ``rows`` over ``partitions`` workers, at most one per request of the budget; ``plan`` sends each row's requests."""
    carried = dict(state or {})
    workers = max(1, min(partitions, budget.requests))
    share = budget.share(workers)

    def per_partition(batches):
        worker = _worker_id()
        transport = transport_factory()
        sent, last_at = carried.get(worker, (0, None))
        clock = clock_factory(worker)
        if last_at is not None:
            clock.not_before(last_at)
        pacer = Pacer(share, clock, sent)
        out: list[dict] = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                plan(rec, transport, pacer, out, worker)
            if out:
                yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in RESPONSE_DDL.split(", ")])
                out = []

    return rows.repartition(workers).mapInPandas(per_partition, RESPONSE_DDL)


def _record(out, worker, pacer, pacer_time, athlete_id, endpoint, status, body, page=None,
            activity_id=None):
    out.append({
        "request_seq": pacer.sent, "worker_id": worker, "athlete_id": athlete_id,
        "endpoint": endpoint, "page": page, "activity_id": activity_id, "status": status,
        "requested_at": pd.Timestamp(pacer_time, unit="s"),
        "item_count": _item_count(status, body) if endpoint in ("activities", "comments") else None,
        "body": body})


def fetch_documents(athletes: DataFrame, endpoint: str, transport_factory, budget: Budget = Budget(),
                    clock_factory=lambda worker: SystemClock(), partitions: int = 8,
                    state: dict[int, tuple[int, float]] | None = None) -> DataFrame:
    """One request per athlete to a single-document endpoint ('athlete' or 'stats').

    The status is kept next to the body; an error body is stored, not parsed.
    """
    def plan(rec, transport, pacer, out, worker):
        at = pacer.request()
        status, body = transport(endpoint, int(rec["athlete_id"]))
        _record(out, worker, pacer, at, int(rec["athlete_id"]), endpoint, status, body)

    return _run_requests(athletes.select("athlete_id"), plan, transport_factory, budget,
                         clock_factory, partitions, state)


def fetch_activity_pages(athletes: DataFrame, transport_factory, budget: Budget = Budget(),
                         clock_factory=lambda worker: SystemClock(), partitions: int = 8,
                         per_page: int = PER_PAGE,
                         state: dict[int, tuple[int, float]] | None = None) -> DataFrame:
    """Page through each athlete's listing: pages 1, 2, ... until an empty page or an error.

    A failed page is recorded and ends that athlete's paging, keeping the
    pages already fetched; a short page does not end paging, an empty one does.
    """
    def plan(rec, transport, pacer, out, worker):
        athlete = int(rec["athlete_id"])
        page = 1
        while True:
            at = pacer.request()
            status, body = transport("activities", athlete, page=page, per_page=per_page)
            _record(out, worker, pacer, at, athlete, "activities", status, body, page=page)
            count = out[-1]["item_count"]
            pacer.after_page()
            if status != 200 or not count:
                break
            page += 1

    return _run_requests(athletes.select("athlete_id"), plan, transport_factory, budget,
                         clock_factory, partitions, state)


def fetch_comment_pages(targets: DataFrame, transport_factory, budget: Budget = Budget(),
                        clock_factory=lambda worker: SystemClock(), partitions: int = 8,
                        state: dict[int, tuple[int, float]] | None = None) -> DataFrame:
    """One comments request per (athlete_id, activity_id) target; comments are not paged."""
    def plan(rec, transport, pacer, out, worker):
        at = pacer.request()
        status, body = transport("comments", int(rec["athlete_id"]), activity_id=int(rec["activity_id"]))
        _record(out, worker, pacer, at, int(rec["athlete_id"]), "comments", status, body,
                activity_id=int(rec["activity_id"]))

    return _run_requests(targets.select("athlete_id", "activity_id"), plan, transport_factory, budget,
                         clock_factory, partitions, state)


def parse_listing(pages: DataFrame, activity_ddl: str) -> DataFrame:
    """Activity rows from stored listing pages, numbered in listing order (``seq``).

    Only successful pages are parsed. ``seq`` continues across pages: a page's
    offset is the number of items on the athlete's earlier pages, computed on
    one row per page, then each item's position within its page is added.
    """
    ok = pages.where((F.col("endpoint") == "activities") & (F.col("status") == 200))
    offsets = ok.select("athlete_id", "page", "item_count").withColumn(
        "offset", F.coalesce(F.sum("item_count").over(
            Window.partitionBy("athlete_id").orderBy("page")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    items = ok.select("athlete_id", "page", F.posexplode(
        F.from_json("body", _array_of(activity_ddl))).alias("pos", "item"))
    return (items.join(offsets.select("athlete_id", "page", "offset"), ["athlete_id", "page"])
            .select("athlete_id", (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("seq"),
                    "item.*"))


def _array_of(ddl: str) -> str:
    fields = []
    for part in _split_top_level(ddl):
        name, dtype = part.strip().split(" ", 1)
        fields.append(f"{name}: {dtype}")
    return "array<struct<" + ", ".join(fields) + ">>"


def _split_top_level(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return parts


def request_log(responses: DataFrame, extract_id: int, id_base: int = 0) -> DataFrame:
    """The request log rows (``fetch_log`` shape) of stored responses."""
    return responses.select(
        (F.lit(id_base) + F.col("worker_id") * F.lit(1_000_000_000) + F.col("request_seq"))
        .cast("bigint").alias("request_id"),
        "worker_id", F.lit(extract_id).cast("bigint").alias("extract_id"), "athlete_id", "endpoint",
        "page", "activity_id", "status", "requested_at", "item_count",
        F.when(F.col("status") != 200, F.col("body")).alias("error"))

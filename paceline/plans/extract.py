"""The extract job: fetch every athlete's data from the service and land a snapshot.

For one extract run and a DataFrame of athlete ids it fetches profiles,
totals documents and all activity listing pages, stores the raw responses,
fetches comments for the first ``first_n`` listed activities of each athlete,
stores those responses too, and then lands five datasets as snapshot folders
of a raw zone (``sources.zones``) with manifests: ``activities``,
``comments``, ``totals_docs``, ``athletes`` and ``fetch_log`` (the request
log). These have the shapes the rest of the library reads.

Responses are written before anything is parsed, so parsing, positions and
landing never repeat a remote call; only the fetch stages talk to the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.schemas import ACTIVITIES_DDL, ATHLETES_DDL, COMMENTS_DDL, struct_type
from paceline.sources import remote, zones

ITEM_EXCLUDED = ("athlete_id", "extract_id", "extracted_at")
COMMENT_EXCLUDED = ("athlete_id", "extract_id", "activity_id")


def _ddl_without(ddl: str, names: tuple[str, ...]) -> str:
    return ", ".join(p.strip() for p in remote._split_top_level(ddl) if p.strip().split(" ")[0] not in names)


def extract_snapshot(athletes: DataFrame, transport_factory, zone: str, extract_id: int,
                     budget: remote.Budget = remote.Budget(),
                     clock_factory=lambda worker: remote.SystemClock(),
                     partitions: int = 8, first_n: int = 100) -> DataFrame:
    """Run one extract; return the manifest rows (dataset, extract_id, rows) of what landed."""
    spark = athletes.sparkSession
    base = zone.rstrip("/")
    responses = f"{base}/responses/extract_id={extract_id}"
    ids = athletes.select("athlete_id").where(F.col("athlete_id").isNotNull()).distinct()
    kwargs = dict(budget=budget, clock_factory=clock_factory, partitions=partitions)

    # Each stage's responses are stored before the next starts; every worker's
    # request count and last request time carry into the next stage, so the
    # budget counts requests across endpoints.
    remote.fetch_documents(ids, "athlete", transport_factory, **kwargs).write.mode(
        "overwrite").parquet(f"{responses}/athlete")
    state = remote.worker_state(spark.read.parquet(f"{responses}/athlete"))
    remote.fetch_documents(ids, "stats", transport_factory, state=state, **kwargs).write.mode(
        "overwrite").parquet(f"{responses}/stats")
    state = {**state, **remote.worker_state(spark.read.parquet(f"{responses}/stats"))}
    remote.fetch_activity_pages(ids, transport_factory, state=state, **kwargs).write.mode(
        "overwrite").parquet(f"{responses}/activities")
    state = {**state, **remote.worker_state(spark.read.parquet(f"{responses}/activities"))}

    pages = spark.read.parquet(f"{responses}/activities")
    listed_at = pages.groupBy("athlete_id").agg(F.min("requested_at").alias("extracted_at"))
    items = remote.parse_listing(pages, _ddl_without(ACTIVITIES_DDL, ITEM_EXCLUDED))
    # Comments are fetched for the first positions of each listing, repeats included.
    targets = (items.where(F.col("seq") <= first_n)
               .select("athlete_id", F.col("id").alias("activity_id")).distinct())
    remote.fetch_comment_pages(targets, transport_factory, state=state, **kwargs).write.mode(
        "overwrite").parquet(f"{responses}/comments")

    activity_cols = struct_type(ACTIVITIES_DDL).fieldNames()
    activities = (items.join(listed_at, "athlete_id")
                  .withColumn("extract_id", F.lit(extract_id).cast("bigint"))
                  .select(*activity_cols))
    comment_rows = spark.read.parquet(f"{responses}/comments").where(F.col("status") == 200)
    comment_ddl = _ddl_without(COMMENTS_DDL, COMMENT_EXCLUDED)
    comments = (comment_rows.select("athlete_id", "activity_id", F.inline(
        F.from_json("body", remote._array_of(comment_ddl))))
                .withColumn("extract_id", F.lit(extract_id).cast("bigint"))
                .select(*struct_type(COMMENTS_DDL).fieldNames()))
    stats = spark.read.parquet(f"{responses}/stats")
    totals_docs = stats.select("athlete_id", F.lit(extract_id).cast("bigint").alias("extract_id"),
                               F.col("requested_at").alias("fetched_at"), "status", "body")
    profiles = spark.read.parquet(f"{responses}/athlete").where(F.col("status") == 200)
    athlete_cols = struct_type(ATHLETES_DDL).fieldNames()
    profile_rows = (profiles.select(F.col("athlete_id").alias("_requested"),
                                    F.from_json("body", struct_type(ATHLETES_DDL)).alias("p"))
                    .select("_requested", "p.*").drop("athlete_id")
                    .withColumnRenamed("_requested", "athlete_id")
                    .withColumn("extract_id", F.lit(extract_id).cast("bigint"))
                    .select(*athlete_cols, "extract_id"))
    all_responses = None
    for stage, name in enumerate(("athlete", "stats", "activities", "comments")):
        log = remote.request_log(spark.read.parquet(f"{responses}/{name}"), extract_id,
                                 id_base=stage * 10 ** 15)
        all_responses = log if all_responses is None else all_responses.unionByName(log)

    manifests = []
    for name, df in (("activities", activities), ("comments", comments),
                     ("totals_docs", totals_docs), ("athletes", profile_rows),
                     ("fetch_log", all_responses)):
        m = zones.write_snapshots(df, f"{base}/{name}", key="extract_id", keep_nulls=True)
        manifests.append(m.where(F.col("extract_id") == extract_id)
                         .select(F.lit(name).alias("dataset"), "extract_id", "rows"))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


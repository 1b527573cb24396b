"""JSON storage zones: raw, processed and reports.

Each dataset of a zone is JSON Lines under ``<zone>/<dataset>/``, one folder
per landing and extract run (``load=<name>/extract_id=<n>``), so reads prune to the
runs they need, and the files split across tasks (a single JSON document per
dataset would not).

Landed files are compressed: lines that repeat every field name shrink to a fraction.
They are never changed once landed. A manifest row per extract is written after
the data, under ``<dataset>/_manifests/``. It names the landing that holds the
extract's rows, and readers follow the newest one: of an extract that lands again they
see the old rows until all new ones are there.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.joins import join_small
from paceline.schemas import struct_type
from paceline.sources.json_arrays import array_elements

# Text formats that keep microseconds, so timestamps survive a round trip.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

MANIFESTS = "_manifests"

# One task reads a compressed file, so its rows are limited. Field names compress well at the fastest level already.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": "1000000"}

# Partition folders that a task writes side by side. Rows of further ones are sorted first.
OPEN_FOLDERS = "64"

LOG = logging.getLogger(__name__)


def _schema(schema: str | T.StructType) -> T.StructType:
    return struct_type(schema) if isinstance(schema, str) else schema


@contextmanager
def _folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open per partition folder, so that they need not sort their rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_json(df: DataFrame, path: str, partition_by: str | None = "extract_id",
               keep_nulls: bool = True, replace: str = "partitions", compress: bool = False) -> None:
    """Write ``df`` as JSON Lines under ``path``.

    ``replace='partitions'`` overwrites only the extract folders present in
    ``df`` (dynamic partition overwrite); ``replace='all'`` replaces the
    folder's contents. ``keep_nulls`` writes null fields explicitly, ``compress``
    writes gzip files (``.json.gz``).

    Rows are written where they are, neither shuffled nor sorted: each task adds a file
    to every partition folder that it has rows of.
    """
    writer = df.write.mode("overwrite").options(**JSON_OPTIONS)
    writer = writer.option("ignoreNullFields", str(not keep_nulls).lower())
    if compress:
        writer = writer.options(**COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    with _folders_side_by_side(df.sparkSession):
        writer.json(path)


def read_json(spark: SparkSession, path: str, schema: str | T.StructType,
              multiline: bool = False, corrupt_column: str | None = None) -> DataFrame:
    """Read JSON under ``path`` with a declared schema (no inference pass).

    ``multiline`` reads indented documents and top-level arrays; each file is
    then one task. With ``corrupt_column`` unparsable records are kept there.
    """
    s = _schema(schema)
    reader = spark.read.options(**JSON_OPTIONS).option("mode", "PERMISSIVE")
    if corrupt_column:
        s = T.StructType(list(s.fields) + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.schema(s).json(path)


def read_json_array(spark: SparkSession, path: str, schema: str | T.StructType,
                    corrupt_column: str | None = None) -> DataFrame:
    """Rows of JSON documents that each hold one top-level array (compact or indented).

    A long array is read by several tasks, and a malformed element changes no other
    row. With ``corrupt_column`` such an element's text is kept there.
    """
    s = _schema(schema)
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": corrupt_column or "_corrupt_record"}
    if corrupt_column:
        s = T.StructType([*s.fields, T.StructField(corrupt_column, T.StringType())])
    return array_elements(spark, path).select("file", F.from_json("element", s, options).alias("row")).select(
        *([F.col("file").alias("_file")] if corrupt_column else []), "row.*")


def read_json_object(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """One row per JSON document holding a single object, nested values as structs.

    Without a schema the fields are inferred (one pass over the documents).
    """
    reader = spark.read.options(**JSON_OPTIONS).option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.json(path)


def has_multiline_documents(spark: SparkSession, path: str) -> bool:
    """Whether JSON documents at ``path`` run over several lines, rather than one record per line."""
    line = F.trim("value")
    inner = ~line.rlike(r"^[\[{]") | (line.startswith("[") & ~line.endswith("]"))
    return not spark.read.text(path).where((line != "") & inner).isEmpty()


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become null."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def write_snapshots(df: DataFrame, path: str, key: str = "extract_id",
                    keep_nulls: bool = True) -> DataFrame:
    """Land ``df`` as one snapshot per ``key`` value, replacing earlier ones of these keys.

    Returns the manifest rows of the dataset. Rows are counted in the committed
    files, so the manifests certify what is on storage. They are one file, which shows
    all snapshots of a landing at once. Replaced files stay until the storage's
    own retention removes them. One landing at a time may replace a snapshot.
    """
    spark = df.sparkSession
    load = f"run-{uuid.uuid4().hex}"
    write_json(df, f"{path}/load={load}", partition_by=key, keep_nulls=keep_nulls, compress=True)
    manifest = read_json(spark, f"{path}/load={load}", f"{key} BIGINT").groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.current_timestamp().alias("landed_at"), F.lit(load).alias("load"))
    manifest.coalesce(1).write.mode("append").options(**JSON_OPTIONS).json(f"{path}/{MANIFESTS}")
    return read_manifests(spark, path, key)


def read_manifests(spark: SparkSession, path: str, key: str = "extract_id") -> DataFrame:
    """The newest manifest row of each snapshot: key, rows, landed_at, load."""
    landed = read_json(spark, f"{path}/{MANIFESTS}", f"{key} BIGINT, rows BIGINT, landed_at TIMESTAMP, load STRING")
    newest = landed.groupBy(key).agg(F.max(F.struct("landed_at", "load", "rows")).alias("newest"))
    return newest.select(key, "newest.rows", "newest.landed_at", "newest.load")


def read_snapshots(spark: SparkSession, path: str, schema: str | T.StructType,
                   key: str = "extract_id") -> DataFrame:
    """Rows of every committed snapshot under ``path``, with a declared schema.

    Snapshots without a manifest (still being written, or failed) are skipped, and
    so are replaced ones. The semi join on the partition columns lets Spark prune folders.
    """
    shown = read_manifests(spark, path, key).select(key, "load")
    declared = _schema(schema)
    loads = [r["load"] for r in shown.select("load").distinct().collect()]  # at most one per extract run
    if not loads:
        return spark.createDataFrame([], declared)
    rows = spark.read.options(**JSON_OPTIONS).option("basePath", path).schema(
        T.StructType([*declared.fields, T.StructField("load", T.StringType())])).json([f"{path}/load={load}" for load in loads])
    # Manifests that arrive later don't count here: their landings are not among the files read.
    return join_small(rows, shown, [key, "load"], "left_semi").drop("load")


def try_read(load, name: str) -> tuple[DataFrame | None, str | None]:
    """Run a loader; return (frame, None) or (None, error text naming ``name``).

    A missing path or an unreadable file is reported, not raised, so that one
    bad dataset does not stop the others from loading. Counting the rows opens
    every file; Parquet answers it from the footers.
    """
    try:
        df = load()
        df.count()
        return df, None
    except (PySparkException, Py4JJavaError) as exc:
        return None, f"{name}: {str(exc).strip()}"


def scan_zone(spark: SparkSession, folder: str, names: str | list[str],
              schemas: dict[str, str | T.StructType] | None = None,
              multiline: bool = True) -> dict[str, DataFrame | None]:
    """Load the listed JSON datasets of a zone folder, each by its name.

    ``names`` may be a list or one text of names separated by ``", "``; a
    trailing ``.json`` is dropped from the key. A dataset that is missing or is
    not valid JSON throughout maps to None, with a warning that names it, and the
    others still load.
    """
    if isinstance(names, str):
        names = names.split(", ")
    out: dict[str, DataFrame | None] = {}
    for raw in names:
        key = raw[:-5] if raw.endswith(".json") else raw
        path = f"{folder.rstrip('/')}/{raw}"
        schema = (schemas or {}).get(key)

        def load(path=path, schema=schema):
            reader = spark.read.option("multiLine", str(multiline).lower()).option("mode", "FAILFAST")
            if schema is None:
                return reader.json(path)  # finding the fields parses every record
            df = reader.schema(_schema(schema)).json(path)
            df.write.format("noop").mode("overwrite").save()
            return df

        out[key], error = try_read(load, key)
        if error:
            LOG.warning("dataset failed to load: %s", error)
    return out

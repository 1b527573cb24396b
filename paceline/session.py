"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (zones, reports, stream checkpoints, lineage cuts) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage and is always set. Only a local
session without it gets a fresh folder of its own, so tests and laptops work
without configuration.
"""

from __future__ import annotations

import hashlib
import uuid
import tempfile

from pyspark.sql import SparkSession

# Settings every session of the library wants: UTC so that dates of UTC
# instants are stable, AQE for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast conversion of joins whose side proves small).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Parquet files are several times smaller than their rows in memory; decisions to
    # broadcast go by the size in memory.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Checkpoints (model inputs, ordered scans, iterative steps) are removed by
    # Spark once nothing references them, so long sessions do not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# JVM options for driver and executors: let the JIT compile large generated
# methods. Whole-stage code generation for wide projections (such as the
# unit conversions) can exceed HotSpot's 8000-byte limit for compilation and
# would otherwise run interpreted.
JVM_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str | None = None, app_name: str = "paceline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's base settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.extraJavaOptions", JVM_OPTIONS)
    builder = builder.config("spark.executor.extraJavaOptions", JVM_OPTIONS)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local session without one gets a fresh folder, which is
    also registered as its checkpoint directory; a cluster session without one
    is a configuration error, since a machine-local folder would not be seen by
    other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        # The cluster's folder, named in the session but not yet applied.
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="paceline-work-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one input, under the work root.

    The same job over the same input paths maps to the same folder, so a rerun
    overwrites its previous output and a restarted stream finds its checkpoint.
    """
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/paceline/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (its own checkpoint and output)."""
    return f"{work_root(spark)}/paceline/runs/{job}/{uuid.uuid4().hex}"

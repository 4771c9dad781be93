"""Session settings and the shared working folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "relaymark", **conf) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private folder of its own (one per application), so
    tests and laptops work; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        root = _LOCAL_ROOTS.setdefault(
            sc.applicationId, tempfile.mkdtemp(prefix="relaymark-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/relaymark/{job}-{uuid.uuid4().hex[:12]}"

"""Spark session settings and the shared working folder of a job.

The jobs keep intermediate and published data (silver, gold versions, stream
checkpoints) in a folder every executor can reach.  On a cluster that folder is
the one named by ``spark.checkpoint.dir``; it is read from the session, never
invented.  Only a local session without that setting gets a private temporary
folder, which is what tests and laptop runs need.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), ANSI arithmetic, UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "lakestar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the warehouse jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from the session (the context's checkpoint directory or the
    ``spark.checkpoint.dir`` setting).  A local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since a
    machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="lakestar-ckpt-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession, *parts: str) -> str:
    """A job folder below the shared checkpoint folder, named by ``parts``.

    Names are hashed so that any input path can serve as a part of the name; the
    same parts always give the same folder, which lets an incremental job find
    the state its earlier runs left.
    """
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/lakestar/{digest}"

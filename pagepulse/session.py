"""Spark session settings the jobs rely on, and where they keep state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for calendar days and labels, adaptive
# execution for runtime re-planning (coalescing, skew splits, broadcast
# conversion of small join sides), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bumped whenever a streaming job's state or output layout changes.
STATE_VERSION = 5


def build_session(app_name: str = "pagepulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and landed tables.

    It is the cluster's ``spark.checkpoint.dir``, or where that is unset a
    folder in the warehouse. Jobs never keep state in a machine-local
    temporary folder, because executors may be lost and state must survive them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_state").rstrip("/")


def prepare_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder if the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(state_root(spark))


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs and settings that change its result.

    The same job over the same inputs resumes from the same checkpoint, which
    is what makes a restart lose and repeat nothing. The state layout version
    is part of the name: a release that changes a job's state starts afresh
    instead of resuming from a checkpoint it cannot read.
    """
    digest = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/pagepulse/v{STATE_VERSION}/{job}/{digest}"

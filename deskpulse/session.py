"""Spark session settings the jobs expect, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every deskpulse job relies on: UTC wall clock, adaptive execution
# (runtime coalescing, skew-join splitting and broadcast conversion), and
# Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "deskpulse", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output (``spark.checkpoint.dir``).

    Raises when the session names none: a machine-local fallback would lose
    data when an executor or the driver host goes away.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/deskpulse/{job}/run-{uuid.uuid4().hex}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_packages(spark: SparkSession, *packages) -> None:
    """Make Python packages importable in executor processes (``SparkContext.addPyFile``).

    Steps that run Python on executors (the workbook decoder) need this
    package there.  Clusters usually install it; this ships a zip of the given
    imported packages once per application when they run from source.
    """
    import os
    import tempfile
    import zipfile

    import deskpulse

    sc = spark.sparkContext
    for package in packages or (deskpulse,):
        root = os.path.dirname(os.path.abspath(package.__file__))
        key = (sc.applicationId, root)
        if key in _SHIPPED:
            continue
        archive = os.path.join(tempfile.mkdtemp(prefix="deskpulse-code-"),
                               f"{os.path.basename(root)}.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            parent = os.path.dirname(root)
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(key)

"""Session-level helpers: the shared work folder and shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
#: Spark's setting for removing an action's shuffle files as soon as it ends (from 4.1 on).
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only when the session leaves it unset (a local session,
    as in tests) is a fresh folder made and registered as the context's checkpoint
    folder, where later calls find it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="dustline-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """True for a single-machine session (``local`` master), where driver and executors share a disk."""
    return spark.sparkContext.master.startswith("local")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and remove the shuffle files that this took.

    Spark keeps shuffle files until the driver happens to collect garbage, so a job
    of many steps would hold those of all steps on disk at once. After a checkpoint
    nothing reads them again. The session's own setting is put back.
    """
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting counts when a DataFrame is made, hence a new one.
        return rows.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)


def ship_package(spark: SparkSession) -> None:
    """Make ``dustline`` importable in Python workers of a local session (pandas UDFs, mapInPandas).

    Zips the package once per session and adds it with ``addPyFile``. On a cluster
    the package is shipped with ``--py-files`` (or installed on the workers), so
    nothing is done there.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED or not is_local(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="dustline-pkg-")
    archive = os.path.join(out_dir, "dustline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)

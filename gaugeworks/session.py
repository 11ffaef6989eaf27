"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "gaugeworks",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The session time zone is UTC because every stored time is a UTC wall clock.
    AQE stays on so that joins against small dimensions become broadcast joins
    from runtime sizes and skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for work tables and stream checkpoints, which every executor
    must reach: the session's ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    A cluster session without it is an error, as its executors share no disk.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
        path = spark.sparkContext.getCheckpointDir()
    return re.sub("^file:/+", "/", path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "gaugeworks", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder.

    An existing setting is kept; :func:`shared_dir` says what happens without one.
    """
    ship_package(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs).

    Deployments normally install the package on every node; this also covers
    sessions that only have it on the driver's path, by adding a zip of it with
    ``addPyFile``, once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    if "://" in base:
        base = tempfile.gettempdir()
    out_dir = os.path.join(base, "gaugeworks", "pyfiles", app)
    os.makedirs(out_dir, exist_ok=True)
    archive = shutil.make_archive(os.path.join(out_dir, "gaugeworks"), "zip",
                                  os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def durable(df):
    """``df`` written once to the shared folder and read back: its lineage is cut,
    and executors lost later read the written rows again."""
    ensure_checkpoint_dir(df.sparkSession)
    path = work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

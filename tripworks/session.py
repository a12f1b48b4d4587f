"""Session helpers: UTC time zone and the shared working folder.

Hours, weekdays and the text form of pickup times are wall-clock values in
UTC, so every job pins ``spark.sql.session.timeZone`` to UTC.

Layers, reports and checkpoints live under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local session (tests, a laptop)
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders made for local sessions that had no shared folder, by context.
_LOCAL_FOLDERS: dict[int, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not be visible to the executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        except Exception:
            value = None
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FOLDERS:
        folder = tempfile.mkdtemp(prefix="tripworks-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FOLDERS[key] = folder
    return _LOCAL_FOLDERS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    root = shared_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def work_root(spark: SparkSession, source_dir: str, name: str = "work") -> str:
    """Folder for the outputs of jobs run over the tables in ``source_dir``.

    Distinct source folders get distinct output folders, so runs over
    different inputs never replace each other's layers.
    """
    source = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tripworks/{name}-{tag}"


def local_session(app: str = "tripworks", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (tests, laptops)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark

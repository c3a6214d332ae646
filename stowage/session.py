"""Session-level helpers: where a job may write scratch data and run folders."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_NAME_RE = re.compile(r"[A-Za-z0-9_]+")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. When the setting is absent and
    Spark runs in local mode, a private folder is made and registered as the checkpoint
    directory; on a cluster an absent setting is an error, since a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stowage-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    check_name(label, "run label")
    return f"{scratch_root(spark)}/stowage/{label}-{uuid.uuid4().hex[:12]}"


def check_name(value: str, what: str = "name") -> str:
    """Refuse identifiers that are not plain ``[A-Za-z0-9_]+`` (they are spliced into SQL)."""
    if not isinstance(value, str) or not _NAME_RE.fullmatch(value):
        raise ValueError(f"{what} must match [A-Za-z0-9_]+, got {value!r}")
    return value


def write_and_reread(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the scratch root and read it back.

    Used where a job reads the same derived table several times (model training makes
    many passes): the derivation runs once, later reads start from files shared by the
    cluster, and the lost work after an executor failure is a re-read, not a recompute.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

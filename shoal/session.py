"""Session-level settings: where shared files go.

Stored tables, stream checkpoints and lineage checkpoints all live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session. Only a local session without that setting gets a fresh folder of its
own; a cluster session without it is an error, because a machine-local folder
would not survive the loss of the machine holding it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh folder, which is then also set as the session's
    checkpoint folder so ``DataFrame.checkpoint()`` works.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="shoal-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def run_dir(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/shoal/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(table: DataFrame, label: str) -> DataFrame:
    """The same rows read back from the shared folder, for a table that a job uses several times."""
    path = run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reading the setting from the session."""
    shared_dir(spark)

"""Session helpers: where lineage is cut and where the warehouse lives.

A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``; every job here reads it
from the session. Only when it is unset (a local run or a test) is a private folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORKSPACE_CONF = "spark.starledger.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="starledger-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace(spark: SparkSession) -> str:
    """Root folder for warehouse tables, staging areas and stream progress.

    ``spark.starledger.workspace`` wins; otherwise a folder beside the checkpoints, which a
    cluster keeps on shared storage.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starledger"


def stored(df: DataFrame, *partition_by: str, path: str | None = None) -> DataFrame:
    """``df`` written once as Parquet and read back, from ``path`` or a folder in the workspace.

    Unlike a checkpoint, later reads take only the columns, partitions and row groups they need.
    """
    path = path or f"{workspace(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate feeds several outputs that must agree (accepted and rejected
    rows), so that a lost executor recomputes from the checkpoint rather than from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

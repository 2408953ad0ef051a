"""Session helpers: where jobs keep their intermediate tables and checkpoints.

Jobs never pick a machine-local folder.  They use the shared folder the cluster
names in ``spark.checkpoint.dir``, and a uniquely named sub-folder per run under
it.  When none is set they use a folder under ``spark.sql.warehouse.dir``, which
every executor can reach as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered for ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/pitlane-runs/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session settings and the shared working folder.

Jobs that write (loads, stores, streams) put their files under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; they matter at scale, not for correctness.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Joins whose shuffled side turns out so small in every partition are hashed instead of sorted.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: writing jobs need a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/ratebook/{purpose}-{uuid.uuid4().hex}"

"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session may leave it unset; then one
is chosen under the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so runs never share or overwrite state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet.

    Scan splits and shuffle partitions aim at about 256 MB each, so a task
    fits in an executor core's memory share; AQE coalesces small shuffle
    partitions, splits skewed ones in joins, and turns sort-merge joins into
    broadcast joins only when a side's measured size is under the threshold.
    """
    target = 256 * 1024 * 1024
    partitions = max(executor_cores * executors * 2, input_bytes // target)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

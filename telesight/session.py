"""Session-level helpers: the shared checkpoint folder and scratch locations under it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the scratch tables of iterative and stateful jobs go
    there, because every executor can reach it and it survives executor loss.
    A local session that names none uses a folder inside its warehouse; on a cluster a
    missing folder is an error, because executors cannot read each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_telesight_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/telesight/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and return the table read back.

    The plan of the result starts at that table, so iterative jobs keep short
    plans, a lost executor recomputes nothing before it, and the stored columns
    keep their statistics for the next stage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def recommended_conf(executors: int, cores_per_executor: int = 4) -> dict[str, str]:
    """Session settings for large runs (hundreds of executors, tens of terabytes).

    Adaptive execution coalesces small shuffle partitions, splits skewed ones
    and turns joins into broadcasts only after measuring the smaller side, so
    the shuffle partition count can be set high (about three waves of tasks)
    and left to shrink at run time.  Scan splits of 256 MB keep a task's input
    well inside executor memory.  RocksDB keeps streaming state off the JVM
    heap.  Apply with ``SparkSession.builder.config(map=...)``.
    """
    slots = max(1, executors * cores_per_executor)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(3 * slots),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }

"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; cluster deployments put them in
# spark-defaults.conf, tests pass them to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # input splits and post-shuffle partitions of about 128 MB each
    "spark.sql.files.maxPartitionBytes": "134217728",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job scratch output go there, never to a machine-local
    folder, so a lost executor does not lose them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        # a single-machine session: its own disk is the shared storage
        folder = tempfile.mkdtemp(prefix="hypemeter-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Where jobs write when the caller gives no folder: ``spark.hypemeter.output.dir``,
    else a new folder for each call inside the shared checkpoint folder."""
    folder = spark.conf.get("spark.hypemeter.output.dir", None)
    if folder:
        return folder
    return checkpoint_dir(spark).rstrip("/") + f"/hypemeter-output-{uuid.uuid4().hex}"


def shuffle_partitions_for(
    input_bytes: int,
    target_bytes: int = 128 << 20,
    cores: int = 1,
    max_partitions: int = 100_000,
) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Term counting shuffles far less than it reads (partial aggregation), so
    one partition per ``target_bytes`` of raw input is an upper bound that
    adaptive execution then coalesces; never fewer than the cores, and at
    most ``max_partitions`` (map output statuses grow with the count).
    """
    return min(max_partitions, max(cores, -(-input_bytes // target_bytes)))

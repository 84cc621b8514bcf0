"""Session settings the sales jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC calendar arithmetic and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by spark.checkpoint.dir, if any.

    Jobs that need scratch space (lineage cuts, staged outputs, stream
    checkpoints) put it here so that every executor sees the same files.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_shared_folder(spark: SparkSession) -> str:
    """The shared folder, registered as the checkpoint folder of the context.

    On a cluster it must be configured (spark.checkpoint.dir). A local-mode
    session, whose executors share the driver's disk, gets a private scratch
    folder when none is configured.
    """
    folder = shared_folder(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
        folder = tempfile.mkdtemp(prefix="tallyspark-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def checkpointed(df):
    """`df` written to the shared checkpoint folder, with its lineage cut.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the files. Later reads
    come from the checkpoint files, which survive the loss of any executor.
    """
    from pyspark import StorageLevel

    require_shared_folder(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

"""Alerts for sale ids that arrive a second time, each given once.

The streaming state holds one small row for each sale id. A refresh touches only the
ids of its new rows, and only those whose rows have just grown from at most one to two or more
become alerts. Nothing is looked up among earlier alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import path_exists
from .live import REFRESH, snapshot_path, start_with_state_partitions

ALERT = "sale_id string"


def newly_repeated(stream: DataFrame) -> DataFrame:
    """Ids whose second row is in the current batch, as a streaming aggregation for output mode `update`.

    Every row is marked with the time of its batch, which a replayed batch keeps. An id's second row is new exactly if all its
    rows but one carry the latest time: then the times add up to the first one and (rows - 1)
    times the latest. One more row in an earlier batch makes the sum smaller.
    """
    # Decimals, because the sum of many times would not fit a long.
    at = F.unix_millis(F.current_timestamp()).cast("decimal(18,0)")
    times = (stream.where("sale_id is not null").select("sale_id", at.alias("at")).groupBy("sale_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"), F.max("at").alias("latest"), F.sum("at").alias("sum")))
    return times.where((F.col("rows") > 1) & (F.col("sum") == F.col("first") + (F.col("rows") - 1) * F.col("latest"))).select("sale_id")


def live_duplicate_alerts(stream: DataFrame, alert_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Append each batch's new alerts to `alert_dir`. A replayed batch rewrites its own folder, so no alert is lost or repeated."""
    def append(alerts: DataFrame, batch_id: int) -> None:
        alerts.write.mode("overwrite").parquet(snapshot_path(alert_dir, batch_id))

    spark = stream.sparkSession
    partitions = state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (newly_repeated(stream).writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"processingTime": REFRESH})))
    return start_with_state_partitions(spark, partitions, writer.start)


def read_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """All alerts so far."""
    if not path_exists(spark, alert_dir):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(alert_dir).select("sale_id")

"""Live dashboard figures over sales files as they arrive.

Each figure is the batch query's aggregation run as a Structured Streaming
query over a folder of sales files:

* no watermark, so late rows always count (the state holds one row per
  region or month, which stays small);
* the checkpoint folder records offsets and state, so a restart resumes
  without losing or double-counting a file;
* every trigger (60 seconds by default) publishes the complete table with
  foreachBatch into `<publish_dir>/batch_id=<n>`; a replayed batch rewrites
  the same folder, so publishing is idempotent.

`read_published` returns the newest complete table, found from the folder
names alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.columns import approx_distinct, is_completed, sum_or_zero, utc_clock, utc_month, utc_year
from ..operators.endpoints import with_region_share
from ..sources.sinks import child_folders, path_exists, remove_folder
from ..sources.tables import sales_columns

REFRESH = "60 seconds"


def sales_file_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows from the files arriving under `source`, declared schema, NaN money as null.

    `source` is a folder or a path pattern; a pattern may match files and
    folders of part files alike. A micro-batch takes all new files unless told.
    """
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return sales_columns(reader.parquet(source))


def region_figures(stream: DataFrame) -> DataFrame:
    return (stream.where(is_completed())
            .groupBy("region")
            .agg(sum_or_zero("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.avg("total_amount").alias("avg_order_value")))


def month_figures(stream: DataFrame) -> DataFrame:
    return (stream.where(is_completed())
            .groupBy(utc_year("date").alias("year"), utc_month("date").alias("month"),
                     F.date_format(utc_clock("date"), "yyyy-MM").alias("period"))
            .agg(sum_or_zero("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("order_count")))


def region_revenue(stream: DataFrame) -> DataFrame:
    return (stream.where(is_completed())
            .groupBy("region")
            .agg(sum_or_zero("total_amount").alias("total_sales")))


def monthly_view_figures(stream: DataFrame) -> DataFrame:
    """The saved monthly view, with a mergeable sketch for distinct customers."""
    return (stream
            .groupBy(utc_year("date").alias("year"), utc_month("date").alias("month"), "region")
            .agg(sum_or_zero("total_amount").alias("total_sales"),
                 sum_or_zero("quantity", 0).cast("bigint").alias("total_quantity"),
                 F.avg("total_amount").alias("avg_sale_amount"),
                 approx_distinct("customer_id").alias("approx_customers")))


# State partitions of the figure tables: they hold one row per region or
# month (a few hundred at most), so a few partitions serve any input size.
FIGURE_STATE_PARTITIONS = 8


def start_with_state_partitions(spark: SparkSession, partitions: int, start):
    """Start a streaming query whose state has `partitions` partitions.

    A stream takes its shuffle partition count from the session when it
    first starts and keeps it in its checkpoint; the setting is applied only
    while the query starts, so other work in the session is unaffected.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def snapshot_ids(spark: SparkSession, publish_dir: str) -> list[int]:
    """Batch ids of the published tables, from the folder names only."""
    ids = []
    for name in child_folders(spark, publish_dir):
        if name.startswith("batch_id="):
            try:
                ids.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(ids)


def snapshot_path(publish_dir: str, batch_id: int) -> str:
    return f"{publish_dir.rstrip('/')}/batch_id={batch_id}"


class SnapshotWriter:
    """Writes each batch's table to its own folder; keeps all, or the last `keep`.

    Only folders written by this writer (this run of the query) are ever
    removed; tables published by earlier runs stay until pruned outside.
    """

    def __init__(self, publish_dir: str, keep: int | None = None):
        self.publish_dir = publish_dir
        self.keep = keep
        self.written: list[int] = []

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.coalesce(1).write.mode("overwrite").parquet(snapshot_path(self.publish_dir, batch_id))
        if batch_id not in self.written:
            self.written.append(batch_id)
        while self.keep and len(self.written) > self.keep:
            old = self.written.pop(0)
            remove_folder(table.sparkSession, snapshot_path(self.publish_dir, old))


def snapshot_publisher(publish_dir: str, finish=None, keep: int | None = None):
    """foreachBatch callback writing each complete table to its own batch folder."""
    writer = SnapshotWriter(publish_dir, keep)

    def publish(table: DataFrame, batch_id: int) -> None:
        writer.write(finish(table) if finish else table, batch_id)
    return publish


def start_complete_table(figures: DataFrame, publish_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, finish=None,
                         query_name: str | None = None,
                         state_partitions: int = FIGURE_STATE_PARTITIONS,
                         keep: int | None = None) -> StreamingQuery:
    """Run an aggregation in complete mode, publishing the whole table every trigger.

    All published tables stay unless the caller asks to keep the last few only."""
    writer = (figures.writeStream.outputMode("complete")
              .foreachBatch(snapshot_publisher(publish_dir, finish, keep))
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"processingTime": REFRESH})))
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_state_partitions(figures.sparkSession, state_partitions, writer.start)


def read_published(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The newest finished table (the folder with the greatest batch id that holds _SUCCESS)."""
    ids = [i for i in snapshot_ids(spark, publish_dir)
           if path_exists(spark, snapshot_path(publish_dir, i) + "/_SUCCESS")]
    if not ids:
        raise FileNotFoundError(f"nothing published under {publish_dir}")
    return spark.read.parquet(snapshot_path(publish_dir, ids[-1]))


def live_sales_by_region(stream: DataFrame, publish_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    return start_complete_table(region_figures(stream), publish_dir, checkpoint_dir, trigger)


def live_monthly_trends(stream: DataFrame, publish_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    return start_complete_table(month_figures(stream), publish_dir, checkpoint_dir, trigger)


def live_region_share(stream: DataFrame, publish_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    # The share needs the sum over all regions: it is taken over each
    # published complete table (one row per region), not over the stream.
    return start_complete_table(region_revenue(stream), publish_dir, checkpoint_dir, trigger,
                                finish=with_region_share)


def live_monthly_sales_summary(stream: DataFrame, publish_dir: str, checkpoint_dir: str,
                               trigger: dict | None = None) -> StreamingQuery:
    return start_complete_table(monthly_view_figures(stream), publish_dir, checkpoint_dir, trigger)

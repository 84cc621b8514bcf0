"""Continuous load of incoming extended-JSON sale lines.

Lines are checked exactly as in the batch load (stateless, on the JVM), and
each micro-batch becomes one load of the store that batch loads and reports
use too. A batch replayed after a restart finds its load finished, or adds it
again in whole, so every line lands exactly once in the sales table or in quarantine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..sources import sale_documents, store
from .live import REFRESH


def sale_line_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Incoming lines from the files arriving under `source`, a folder or a path pattern."""
    reader = spark.readStream.schema(schemas.SALES_JSON)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def load_writer(store_folder: str, checkpoint_dir: str):
    """A writer that makes each micro-batch one load of the store, named after the stream and the batch."""
    stream: list[str] = []

    def write(checked: DataFrame, batch_id: int) -> None:
        spark = checked.sparkSession
        replayed = not stream  # only the first batch after a start can have been written before
        if replayed:
            stream.append(spark.read.json(f"{checkpoint_dir}/metadata").first()["id"])
        load = f"{stream[0]}-{batch_id}"
        if replayed and any(r["load"] == load for r in store.records(spark, store_folder)):
            return
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.add_load(spark, store_folder, {"sales_data": (
                sale_documents.accepted_documents(checked), sale_documents.rejected_documents(checked))}, load)
        finally:
            checked.unpersist()
    return write


def stream_sale_documents(lines: DataFrame, store_folder: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    return (sale_documents.check_documents(lines).writeStream
            .foreachBatch(load_writer(store_folder, checkpoint_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": REFRESH}))
            .start())

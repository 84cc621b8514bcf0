"""Live data-quality counts over arriving sales files.

Rows are counted per sale_id in the streaming state; every trigger sums those
counts and adds the number of non-null ids that have more than one row. All that a
restart needs is in the checkpoint. Each refresh costs one pass over the state, which
grows with the number of sale ids and is spread over `state_partitions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_completed
from ..operators.quality import any_negative, any_null
from .live import start_complete_table

COUNT_COLUMNS = ("total", "completed", "null_records", "negative_records", "duplicate_records")


def counts_by_sale(stream: DataFrame) -> DataFrame:
    return stream.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if(any_null()).alias("null_records"),
        F.count_if(any_negative()).alias("negative_records"))


def quality_counts(by_sale: DataFrame) -> DataFrame:
    """One row of counts from the counts of every sale_id."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS[:-1]]
    repeated = F.col("sale_id").isNotNull() & (F.col("total") > 1)
    return by_sale.agg(*sums, F.count_if(repeated).alias("duplicate_records"))


def live_data_quality(stream: DataFrame, publish_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start the live quality counts. The number of state partitions is fixed by the
    first start; it is that of the session's shuffles unless told."""
    partitions = state_partitions or int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return start_complete_table(counts_by_sale(stream), publish_dir, checkpoint_dir, trigger,
                                finish=quality_counts, state_partitions=partitions)

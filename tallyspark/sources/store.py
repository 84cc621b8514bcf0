"""The store: three tables that every load appends to and every report reads.

    <store>/sales_data/load=<name>/year_month=<month>/   rows of one load
    <store>/product_data/load=<name>/, customer_data/load=<name>/
    <store>/quarantine/<table>/load=<name>/               what a load refused, with reasons
    <store>/loads/<name>/                                 the load's record, written last

Rows count once their load has a record. All tables of a load therefore appear together, and what a
load left behind when it was stopped is never read. A load that is repeated under its
own name finds its record and adds nothing. Existing exports are adopted where they
lie. Loads of sales may run side by side; products and customers have unique keys, so their loads run one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..functions.columns import nan_to_null, utc_year_month
from . import sinks, tables

TABLES = {"product_data": schemas.PRODUCTS, "customer_data": schemas.CUSTOMERS, "sales_data": schemas.SALES}
RECORD = ("load string, name string, table_name string, adopted string, "
          "rows_before bigint, received bigint, accepted bigint, rejected bigint")


def is_store(spark: SparkSession, folder: str) -> bool:
    return sinks.path_exists(spark, f"{folder}/loads")


def records(spark: SparkSession, store: str) -> list[Row]:
    """A row for each table of each finished load. Of two runs of one load, the first by name counts."""
    if not is_store(spark, store):
        return []
    rows = spark.read.schema(RECORD).json(f"{store}/loads/*").collect()
    counted: dict[str, str] = {}
    for r in rows:
        counted[r["load"]] = min(r["name"], counted.get(r["load"], r["name"]))
    return [r for r in rows if r["name"] == counted[r["load"]]]


def write_record(spark: SparkSession, store: str, rows: list[tuple]) -> None:
    """Make a load count: one small file, which appears whole or not at all."""
    spark.createDataFrame(rows, RECORD).coalesce(1).write.json(f"{store}/loads/{rows[0][1]}")


def open_store(spark: SparkSession, store: str, exports: str) -> None:
    """Start a store whose tables hold the exports in the folder `exports`; an existing store stays as it is."""
    if not is_store(spark, store):
        write_record(spark, store, [("exports", "exports", name, tables.table_path(exports, name), 0, 0, 0, 0) for name in TABLES])


def _finished(spark: SparkSession, root: str, names: list[str], schema: StructType) -> DataFrame:
    """Rows of the named loads below `root`; other loads' folders are skipped unread."""
    whole = StructType([*schema.fields, StructField("load", StringType())])
    return spark.read.schema(whole).parquet(root).where(F.col("load").isin(names)).select(*schema.names)


def read_stored(spark: SparkSession, folder: str, name: str, extra: StructType | None = None) -> DataFrame:
    """Table `name` of a store, or of a plain folder of exports, with its declared columns and NaN as null.

    `extra` names further columns that loads have kept, such as the line_id of a sale; other rows have null there.
    """
    schema = StructType([*TABLES[name].fields, *(extra or [])])
    if is_store(spark, folder):
        found = [r for r in records(spark, folder) if r["table_name"] == name]
        adopted, loaded = [r["adopted"] for r in found if r["adopted"]], [r["name"] for r in found if r["accepted"]]
    else:
        adopted, loaded = [tables.table_path(folder, name)], []
    rows = spark.read.schema(schema).parquet(*adopted) if adopted else spark.createDataFrame([], schema)
    if loaded:
        finished = _finished(spark, f"{folder}/{name}", loaded, schema)
        rows = rows.unionByName(finished) if adopted else finished
    return rows.select(*(nan_to_null(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in schema.fields))


def read_refused(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    """Everything that finished loads refused for table `name`, in the columns of `schema`."""
    loaded = [r["name"] for r in records(spark, store) if r["table_name"] == name and r["rejected"]]
    if not loaded:
        return spark.createDataFrame([], schema)
    return _finished(spark, f"{store}/quarantine/{name}", loaded, schema)


def add_load(spark: SparkSession, store: str, parts: dict[str, tuple[DataFrame, DataFrame]], load: str | None = None,
             before: dict[str, int] | None = None) -> None:
    """Append one load to the store: the accepted and the refused rows (with reasons) of each table in `parts`.

    `load` is its name in the records; callers that may repeat a load look for it there first.
    `before` has the tables' row counts, where they are to be kept in the record.
    """
    load = load or uuid.uuid4().hex
    name, rows = f"{load}-{uuid.uuid4().hex[:8]}", []
    for table, (accepted, refused) in parts.items():
        target, quarantine = f"{store}/{table}/load={name}", f"{store}/quarantine/{table}/load={name}"
        if table == "sales_data":
            # Adaptive execution gathers a month's rows into few files and splits a month too large for one task.
            accepted.withColumn("year_month", utc_year_month("date")).hint("rebalance", "year_month").write.partitionBy(
                "year_month").parquet(target)
        else:
            accepted.write.parquet(target)
        refused.write.parquet(quarantine)
        kept, lost = (spark.read.schema(s).parquet(p).count() for s, p in ((TABLES[table], target), (refused.schema, quarantine)))
        rows.append((load, name, table, None, (before or {}).get(table), kept + lost, kept, lost))
    write_record(spark, store, rows)

"""Writers for report folders, JSON-lines exports and quarantine folders.

Writers never overwrite: a target that already exists is an error unless the
caller asks to append. Paths are whatever the caller passes (HDFS, object
store or local); existence checks go through the Hadoop FileSystem the
session is configured with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (empty if it does not exist)."""
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hadoop_path) if st.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    hadoop_path, fs = _fs(spark, path)
    fs.delete(hadoop_path, True)


def new_folder(base: str, label: str) -> str:
    """A fresh, not yet existing folder name under `base` for one run of a job."""
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated lines, no header, null as an empty field; values holding
    a comma or quote are quoted so that every line keeps its field count."""
    (df.write.mode(mode)
     .option("header", False)
     .option("sep", ",")
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", ISO_INSTANT)
     .option("timeZone", "UTC")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema) -> DataFrame:
    """What write_delimited() wrote, values with line breaks included."""
    return (spark.read.schema(schema)
            .option("sep", ",")
            .option("multiLine", True)
            .option("timestampFormat", ISO_INSTANT)
            .option("timeZone", "UTC")
            .csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON record per line with every field present (nulls written as null)
    and instants as ISO-8601 text in UTC."""
    (df.write.mode(mode)
     .option("ignoreNullFields", False)
     .option("timestampFormat", ISO_INSTANT)
     .option("timeZone", "UTC")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", ISO_INSTANT)
            .option("timeZone", "UTC")
            .json(path))


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add files under `path`; existing files are never touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)

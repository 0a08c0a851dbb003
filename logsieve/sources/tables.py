"""Explicit schemas and readers for the stored log tables.

Tables are read with a declared schema, never inferred, so a drifting file
fails loudly instead of silently changing types.  Readers are lazy: column
pruning and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOG_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("sitename", T.StringType()),
    T.StructField("server_ip", T.StringType()),
    T.StructField("period_start", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

REQUEST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

FINDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

IP_VERDICTS = T.StructType([
    T.StructField("verdict_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("decided_at", T.TimestampNTZType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "access_lines": ACCESS_LINES,
    "log_deliveries": LOG_DELIVERIES,
    "request_lines": REQUEST_LINES,
    "finding_lines": FINDING_LINES,
    "ip_verdicts": IP_VERDICTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the log tables from a folder of `<name>.parquet` tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def log_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_deliveries")


def request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_lines")


def finding_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "finding_lines")


def ip_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_verdicts")

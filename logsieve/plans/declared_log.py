"""Normalize raw logs by the `#Fields:` headers that they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.declared import read_declared
from logsieve.operators.normalize import REQUEST_COLUMNS
from logsieve.session import join, run_folder


def requests_by_header(lines: DataFrame, output: str | None = None) -> DataFrame:
    """The requests of `lines` (line_id, delivery_id, line_no, value), read by the header in force at each line.

    Writes under `output` (default: a new run folder) `lines`, in which those that
    don't fit their header stand apart in `outcome=rejected`, with the reason.
    """
    path = join(output or run_folder(lines.sparkSession, "requests_by_header"), "lines")
    read = read_declared(lines).withColumn("outcome", F.expr("if(reason is null, 'request', 'rejected')"))
    read.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(read.schema).parquet(path).where("outcome = 'request'").select("line_id", *REQUEST_COLUMNS)

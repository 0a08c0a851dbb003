"""Logs whose columns change: every line is read by the last `#Fields:` header before it in its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.text import split_ws, token
from logsieve.operators.normalize import BLANK, DIRECTIVE, LEADING_SPACE

HEADER = "#Fields:"
#: Request columns by the header's names for them.
NAMES = {"ip": "c-ip", "log_date": "date", "log_time": "time", "url": "cs-uri-stem", "param": "cs-uri-query", "status": "sc-status"}
NO_HEADER, OTHER_COLUMNS = "no_header", "other_columns"


def header_changes(lines: DataFrame) -> DataFrame:
    """Per delivery: its headers in order, as (line_no, line_id, lower-case names), where the names change."""
    headers = lines.where(F.col("value").startswith(HEADER)).select(
        "delivery_id", "line_no", "line_id", split_ws(F.lower("value")).alias("names")).where(F.col("names")[0] == HEADER.lower())
    order = Window.partitionBy("delivery_id").orderBy("line_no", "line_id")
    changed = headers.withColumn("before", F.lag("names").over(order)).where("before is null or before != names")
    header = F.struct("line_no", "line_id", F.expr("slice(names, 2, size(names))").alias("names"))
    return changed.groupBy("delivery_id").agg(F.array_sort(F.collect_list(header)).alias("headers"))


def read_declared(lines: DataFrame) -> DataFrame:
    """Every line with the request columns that its header names, and a reason if it can't be read by it.

    lines have delivery_id, line_no, line_id and value; a file's lines are in order
    of line_no, then line_id.  Of columns with the same name the first counts, and
    columns that the header doesn't name are null.
    """
    earlier = F.filter("headers", lambda h: F.struct(h["line_no"], h["line_id"]) < F.struct("line_no", "line_id"))
    placed = lines.join(header_changes(lines), "delivery_id", "left").select(
        "line_id", "delivery_id", "value", split_ws(F.col("value")).alias("tokens"), F.get(earlier, F.size(earlier) - 1)["names"].alias("names"))
    tokens, first = F.col("tokens"), token(F.col("tokens"), 0)
    reason = (F.when(F.col("value").isNull() | ((F.size(tokens) == 1) & (first == "")), BLANK)
              .when(first.startswith("#"), DIRECTIVE).when(first == "", LEADING_SPACE)
              .when(F.col("names").isNull(), NO_HEADER).when(F.size(tokens) != F.size("names"), OTHER_COLUMNS))

    def named(name: str) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        return F.when(reason.isNull() & (at > 0), F.get(tokens, at - 1))

    fields = {column: named(name) for column, name in NAMES.items()}
    fields |= {column: F.lower(fields[column]) for column in ("url", "param")}
    return placed.select("line_id", "delivery_id", F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason"),
                         *[field.alias(column) for column, field in fields.items()])

"""Raw access lines to the normalized request table.

A raw line is a W3C extended log record.  Token 0 is the date, 1 the time,
5 the URL path, 6 the query string, 9 the client address and 11 the HTTP
status.  Lines that cannot be read that way are set aside with a reason
instead of failing the job or producing shifted junk rows.

Input lines carry an orderable `line_id` giving delivery order; it breaks ties
between requests of the same second.

Parsing is one character trim and one regex split per line.  Whether a line
is accepted is decided from its tokens alone: a line that is blank has a
single empty token, one that starts with white space has an empty first
token, and a directive's first token starts with '#'.

Accepted and rejected lines are selected with a generator (`inline` of a
zero-or-one-element array) rather than a filter.  A filter would be pushed
below the projection that splits the line, and Catalyst would then inline
the split into the filter once per reference, splitting every line four
times; a generator keeps the split in one projection, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.text import split_ws, token

REQUEST_COLUMNS = ["ip", "log_date", "log_time", "url", "param", "status"]
MIN_TOKENS = 12
# Tokens 0-11 are read; one more token takes the rest of the line, which is
# enough to tell 12 or more tokens from fewer.
SPLIT_LIMIT = MIN_TOKENS + 1

BLANK = "blank"
DIRECTIVE = "directive"
LEADING_SPACE = "leading_space"
SHORT = "short"


def _first(tokens: Column) -> Column:
    return token(tokens, 0)


def reject_reason(value: Column, tokens: Column) -> Column:
    """The first reason that makes a raw line unreadable, or null when it is fine.

    `tokens` must be `split_ws(value)`.
    """
    first = _first(tokens)
    return (
        F.when(value.isNull() | ((F.size(tokens) == 1) & (first == F.lit(""))), F.lit(BLANK))
        .when(value.startswith("#"), F.lit(DIRECTIVE))
        .when(first == F.lit(""), F.lit(LEADING_SPACE))
        .when(F.size(tokens) < MIN_TOKENS, F.lit(SHORT))
    )


def accepted(tokens: Column) -> Column:
    """True for a line that parses as a request (the complement of `reject_reason`)."""
    first = _first(tokens)
    return (
        (F.size(tokens) >= MIN_TOKENS)
        & (first != F.lit(""))
        & ~first.startswith("#")
    )


def _fields(tokens: Column) -> list[Column]:
    return [
        token(tokens, 9).alias("ip"),
        token(tokens, 0).alias("log_date"),
        token(tokens, 1).alias("log_time"),
        F.lower(token(tokens, 5)).alias("url"),
        F.lower(token(tokens, 6)).alias("param"),
        token(tokens, 11).alias("status"),
    ]


def _one_if(condition: Column, *fields: Column) -> Column:
    """A generator yielding one row of `fields` when `condition` holds, else none."""
    return F.inline(F.when(condition, F.array(F.struct(*fields))))


def normalize_requests(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines as requests: line_id, ip, log_date, log_time, url, param, status.

    URL and query string are lower-cased (Unicode), nothing is percent-decoded
    or validated, and repeated lines stay repeated.  Columns named in `keep`
    pass through.
    """
    keep = keep or []
    t = F.col("_tokens")
    return (
        lines.select("line_id", *keep, split_ws(F.col("value"), SPLIT_LIMIT).alias("_tokens"))
        .select("line_id", *keep, _one_if(accepted(t), *_fields(t)))
    )


def classify_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line with its reject reason (null when accepted) and parsed columns."""
    keep = keep or []
    t = F.col("_tokens")
    staged = lines.select("line_id", *keep, "value", split_ws(F.col("value"), SPLIT_LIMIT).alias("_tokens"))
    return staged.select(
        "line_id", *keep, "value",
        reject_reason(F.col("value"), t).alias("reason"),
        *_fields(t),
    )


def rejected_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that `normalize_requests` drops: line_id, value, reason."""
    keep = keep or []
    t = F.col("_tokens")
    rejected = ~F.coalesce(accepted(t), F.lit(False))
    return (
        lines.select("line_id", *keep, "value", split_ws(F.col("value"), SPLIT_LIMIT).alias("_tokens"))
        .select("line_id", *keep,
                _one_if(rejected, F.col("value").alias("value"),
                        reject_reason(F.col("value"), t).alias("reason")))
    )


def client_timeline(requests: DataFrame) -> DataFrame:
    """Requests in client and time order: ip, log_date, log_time (bytewise), then line_id.

    A global sort: Spark range-partitions on the key, so output partitions
    follow each other in order.
    """
    return requests.orderBy("ip", "log_date", "log_time", "line_id")

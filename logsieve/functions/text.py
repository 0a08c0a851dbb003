"""Tokenizing, signature and formatting expressions on log text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the log format understands it: space, tab, LF, VT, FF, CR.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
_WS_RUN = WHITESPACE_CLASS + "+"
_LEADING_WS = "^" + WHITESPACE_CLASS

# The SQL-injection signature: a `name=value` pair, one or more separators
# (semicolon, encoded space, quote, double quote, white space) and a SQL keyword.
# The separators never start with a word character and no keyword starts with
# a separator, so possessive quantifiers, which give up no characters once
# matched, change no result; they stop Java's backtracking regex engine from
# recursing once per separator, which overflows the stack on a query string of
# thousands of semicolons.
INJECTION_PATTERN = (
    r"\w=\w++(?:[;'\"\s]|%20)++"
    r"(?:select|env|exec|and|or|drop|use|sleep|create|backup|delete|alter|declare|insert|%61%6E%64%)"
)
# A second, plain substring rule for the extended stored procedure.
INJECTION_SUBSTRING = "xp_cmdshell"


def strip_trailing_ws(col: Column) -> Column:
    """The text with trailing ASCII white space removed (a character trim, no regex)."""
    return F.rtrim(col, F.lit(WHITESPACE_CHARS))


def split_ws(col: Column, max_tokens: int = -1) -> Column:
    """Trailing white space removed, then split on runs of white space.

    A leading white-space run yields an empty first token, as in Java's split;
    callers reject such lines before reading fields.  With `max_tokens` > 0
    the split stops after max_tokens - 1 separators and the last token holds
    the rest of the line, so fields past those needed are never cut apart.
    """
    return F.split(strip_trailing_ws(col), _WS_RUN, max_tokens)


def starts_with_ws(col: Column) -> Column:
    return col.rlike(_LEADING_WS)


def is_blank(col: Column) -> Column:
    """Null, empty or all white space."""
    return col.isNull() | (strip_trailing_ws(col) == F.lit(""))


def token(tokens: Column, i: int) -> Column:
    """0-based token, null when absent (never raises under ANSI mode)."""
    return F.get(tokens, F.lit(i))


def injection_flag(param: Column) -> Column:
    """True when the query string carries the SQL-injection signature.

    Case-sensitive and unanchored; `\\w` is ASCII only.  A null param is not
    flagged.
    """
    return F.coalesce(
        param.rlike(INJECTION_PATTERN) | param.contains(INJECTION_SUBSTRING),
        F.lit(False),
    )


def percent_decoded(text: Column) -> Column:
    """The text with '+' as space and each '%' with two hex digits as that byte, read as UTF-8.

    A '%' without two hex digits stays; bytes that aren't UTF-8 become U+FFFD.
    """
    return F.url_decode(F.regexp_replace(text, "%(?![0-9a-fA-F]{2})", "%25"))


def date_time(log_date: Column, log_time: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a request's date and time tokens."""
    return F.concat_ws(" ", log_date, log_time)


def display_weight(score: Column) -> Column:
    """Chart weight of a score.

    Under 10: times 10.  10 to 1000: unchanged.  Above 1000: integer-divided by
    10 until at most 1000, which is the leading four digits when they read
    1000 and the leading three digits otherwise.
    """
    digits = score.cast("string")
    lead4 = F.substring(digits, 1, 4)
    lead3 = F.substring(digits, 1, 3).cast("bigint")
    return (
        F.when(score < 10, score * 10)
        .when(score <= 1000, score)
        .when(lead4 == F.lit("1000"), F.lit(1000).cast("bigint"))
        .otherwise(lead3)
    )


def ipv4_network(ip: Column) -> Column:
    """'a.b.c.0/24' for an address of four dot-separated decimal parts, else the text itself."""
    pattern = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.[0-9]+$"
    return F.when(
        ip.rlike(pattern),
        F.concat(F.regexp_extract(ip, pattern, 1), F.lit("."),
                 F.regexp_extract(ip, pattern, 2), F.lit("."),
                 F.regexp_extract(ip, pattern, 3), F.lit(".0/24")),
    ).otherwise(ip)


def decimal_count(tok: Column) -> Column:
    """A decimal integer from 0 to 2^63-1 as bigint, else null."""
    return F.when(tok.rlike("^[0-9]+$"), tok.try_cast("bigint"))

"""The raw log read in plain Python, to check jobs against answers that don't use Spark."""

from __future__ import annotations

import re
from datetime import datetime
from typing import NamedTuple

import duckdb

SIGNATURE = re.compile(r"(\w+=\w+)(;|%20|'|\"|\s)+(select|env|exec|and|or|drop|use|sleep|create|backup|delete|alter"
                       r"|declare|insert|%61%6E%64%)", re.ASCII)


class Request(NamedTuple):
    ip: str
    log_date: str
    log_time: str
    line_id: int
    url: str
    param: str
    status: str
    delivery_id: int

    @property
    def flagged(self) -> bool:
        # Long runs of separators are slow to search with this pattern, so those texts are cut at the run.
        return bool(SIGNATURE.search(re.sub(r"(;|'|\"){50,}", ";", self.param))) or "xp_cmdshell" in self.param

    @property
    def at(self) -> datetime | None:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text := f"{self.log_date} {self.log_time}", re.ASCII):
            return None
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None


def parsed(rows) -> list[Request]:
    """The requests of (line_id, delivery_id, value) rows, in order of client, date, time and line_id."""
    out = []
    for line_id, delivery_id, value in rows:
        t = re.split(r"[ \t\n\x0b\f\r]+", (value or "").rstrip(" \t\n\x0b\f\r"))
        if len(t) >= 12 and t[0] and not t[0].startswith("#"):
            out.append(Request(t[9], t[0], t[1], line_id, t[5].lower(), t[6].lower(), t[11], delivery_id))
    return sorted(out, key=lambda r: (r.ip.encode(), r.log_date.encode(), r.log_time.encode(), r.line_id))


def requests_in(tables_dir: str) -> list[Request]:
    return parsed(duckdb.sql(f"select line_id, delivery_id, value from '{tables_dir}/access_lines.parquet'").fetchall())


def first_copies(tables_dir: str) -> dict[int, str]:
    """sitename by the lowest delivery_id of each log file."""
    return dict(duckdb.sql(f"""select delivery_id, sitename from '{tables_dir}/log_deliveries.parquet'
        where delivery_id in (select min(delivery_id) from '{tables_dir}/log_deliveries.parquet' group by log_file)""").fetchall())

"""Small hand-built access logs for unit tests (made up for the tests)."""

from __future__ import annotations

TEMPLATE = "{date} {time} W3SVC1 192.0.2.10 GET {url} {param} 80 - {ip} UA {status} 0 0"

# (ip, time, url, param, statuses, copies): each status is repeated `copies` times, in order.
SMALL_LOG = [
    ("10.0.0.1", "10:00:00", "/Item.ASP", "ID=1'OR'1'='1", ["500"], 2),
    ("10.0.0.1", "10:00:01", "/item.asp", "id=1;drop", ["200"], 1),
    ("10.0.0.1", "10:00:02", "/item.asp", "id=2", ["500"], 1),
    ("10.0.0.2", "10:00:00", "/login.asp", "-", ["200"], 1),
    ("10.0.0.2", "10:00:01", "/login.asp", "c=XP_CMDSHELL", ["500"], 1),
    ("10.0.0.3", "10:00:05", "/index.asp", "-", ["200"], 101),
    ("10.0.0.4", "10:00:05", "/index.asp", "-", ["200"], 100),
    ("10.0.0.5", "10:00:07", "/cart.asp", "-", ["500", "404", "500", "200"], 1),
    ("10.0.0.6", "10:00:08", "/cart.asp", "-", ["200", "500"], 1),
]


def small_log_lines(date: str = "2024-01-01") -> list[tuple[int, str]]:
    rows = []
    for ip, time, url, param, statuses, copies in SMALL_LOG:
        for status in statuses:
            for _ in range(copies):
                rows.append(TEMPLATE.format(date=date, time=time, url=url, param=param, ip=ip,
                                            status=status))
    return [(i + 1, v) for i, v in enumerate(rows)]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, value string")

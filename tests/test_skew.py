"""A log where one client sends a third of all lines, against a plain-Python brute force.

The lines are made up for the test: random clients, seconds, URLs, statuses
and query strings (some carrying injection payloads), plus floods from the
hot client.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

from logsieve.operators import detect, normalize, score
from tests.fixtures import TEMPLATE, lines_df

SIGNATURE = re.compile(
    r"(\w+=\w+)(;|%20|'|\"|\s)+"
    r"(select|env|exec|and|or|drop|use|sleep|create|backup|delete|alter|declare|insert|%61%6E%64%)",
    re.ASCII,
)
PARAMS = ["-", "id=7", "q=red%20orange", "ID=1;DROP", "id=1+or+1=1", "c=XP_CMDSHELL", "a=1;;;x", "k=v%20and"]
STATUSES = ["200", "200", "200", "500", "404", "302"]


def make_lines(n: int = 6000, seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        ip = "10.9.9.9" if hot else f"10.0.{rnd.randint(0, 3)}.{rnd.randint(1, 40)}"
        # The hot client floods a few seconds; others spread out.
        sec = rnd.randint(0, 4) if hot and rnd.random() < 0.7 else rnd.randint(0, 600)
        time = f"10:{sec // 60:02d}:{sec % 60:02d}"
        url = f"/P{rnd.randint(1, 6)}.asp"
        rows.append((i + 1, TEMPLATE.format(date="2024-05-01", time=time, url=url,
                                            param=rnd.choice(PARAMS), ip=ip,
                                            status=rnd.choice(STATUSES))))
    rnd.shuffle(rows)
    return rows


def brute_force(rows, threshold=100):
    reqs = []
    for line_id, value in rows:
        t = value.split()
        reqs.append((line_id, t[9], t[0], t[1], t[5].lower(), t[6].lower(), t[11]))
    injection, per_second, pairs = defaultdict(int), defaultdict(int), defaultdict(list)
    url_injection = defaultdict(int)
    for line_id, ip, d, tm, url, param, status in reqs:
        if SIGNATURE.search(param) or "xp_cmdshell" in param:
            injection[ip] += 1
            url_injection[url] += 1
        per_second[(ip, d, tm)] += 1
        pairs[(ip, url)].append(((d, tm, line_id), status))
    burst = defaultdict(int)
    for (ip, _, _), c in per_second.items():
        if c > threshold:
            burst[ip] += 1
    recovery, url_recovery = defaultdict(int), defaultdict(int)
    for (ip, url), events in pairs.items():
        seen_error, recovered = False, False
        for _, status in sorted(events):
            if status == "500":
                seen_error = True
            elif status == "200" and seen_error:
                recovered = True
        if recovered:
            errors = sum(1 for _, s in events if s == "500")
            recovery[ip] += errors
            url_recovery[url] += errors
    ips = {ip for ip in set(injection) | set(burst) | set(recovery)
           if injection[ip] + burst[ip] + recovery[ip] > 0}
    ip_rows = sorted((ip, injection[ip], burst[ip], recovery[ip], injection[ip] + burst[ip] + recovery[ip])
                     for ip in ips)
    urls = {u for u in set(url_injection) | set(url_recovery) if url_injection[u] + url_recovery[u] > 0}
    url_rows = sorted((u, url_injection[u], url_recovery[u], url_injection[u] + url_recovery[u]) for u in urls)
    return ip_rows, url_rows


def test_hot_client_scores_match_brute_force(spark):
    rows = make_lines()
    want_ips, want_urls = brute_force(rows)
    lines = lines_df(spark, rows).repartition(6)
    stats = detect.request_stats(normalize.normalize_requests(lines))
    got_ips = sorted(map(tuple, score.ip_scores(stats).select(
        "ip", "injection", "burst", "recovery", "score").collect()))
    got_urls = sorted(map(tuple, score.url_scores(stats).select(
        "url", "injection", "recovery", "score").collect()))
    assert got_ips == want_ips
    assert got_urls == want_urls
    hot = [r for r in got_ips if r[0] == "10.9.9.9"][0]
    assert hot[2] >= 1  # the floods register as bursts

"""Reference SQL (DuckDB dialect) for the jobs, used by the tests.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what one job returns.  The SQL is written
independently of the DataFrame code: it parses with DuckDB's regular
expressions, decides error recovery with a running window instead of the
min/max state the jobs keep, and so on.  Sums are cast to BIGINT because
DuckDB's integer sum is HUGEINT.
"""

# ASCII white space (space, tab, LF, VT, FF, CR) as an RE2 class.
_WS = r"[ \t\n\x0B\f\r]"
# The SQL-injection signature as stated, with its greedy separator group; RE2
# does not backtrack, so the greedy form is safe there.
_SIGNATURE = (
    r"(\w+=\w+)(;|%20|'|" + '"' + r"|\s)+"
    r"(select|env|exec|and|or|drop|use|sleep|create|backup|delete|alter|declare|insert|%61%6E%64%)"
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WS = _q(_WS)
TRAILING_WS = _q(_WS + r"+\z")
LEADING_WS = _q("^" + _WS)
WS_RUN = _q(_WS + "+")
SIGNATURE = _q(_SIGNATURE)

FLAGGED = f"(regexp_matches(param, {SIGNATURE}) OR contains(param, 'xp_cmdshell'))"

CLASSIFIED_LINES = f"""
classified AS (
  SELECT line_id, delivery_id, value, t,
         CASE WHEN value IS NULL OR trimmed = '' THEN 'blank'
              WHEN starts_with(value, '#') THEN 'directive'
              WHEN regexp_matches(value, {LEADING_WS}) THEN 'leading_space'
              WHEN len(t) < 12 THEN 'short' END AS reason
  FROM (
    SELECT line_id, delivery_id, value, trimmed, regexp_split_to_array(trimmed, {WS_RUN}) AS t
    FROM (SELECT line_id, delivery_id, value,
                 regexp_replace(value, {TRAILING_WS}, '') AS trimmed
          FROM access_lines)
  )
)"""

REQUESTS = f"""WITH {CLASSIFIED_LINES},
requests AS (
  SELECT line_id, delivery_id, t[10] AS ip, t[1] AS log_date, t[2] AS log_time,
         lower(t[6]) AS url, lower(t[7]) AS param, t[12] AS status
  FROM classified WHERE reason IS NULL
),
flagged AS (SELECT * FROM requests WHERE {FLAGGED}),
rates AS (
  SELECT ip, log_date, log_time, count(*)::BIGINT AS requests
  FROM requests GROUP BY ip, log_date, log_time
),
ordered AS (
  SELECT ip, url, status,
         max(CASE WHEN status = '500' THEN 1 ELSE 0 END) OVER (
           PARTITION BY ip, url ORDER BY log_date, log_time, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS error_before
  FROM requests
),
recoveries AS (
  SELECT ip, url, sum(CASE WHEN status = '500' THEN 1 ELSE 0 END)::BIGINT AS errors
  FROM ordered GROUP BY ip, url
  HAVING max(CASE WHEN status = '200' AND error_before = 1 THEN 1 ELSE 0 END) = 1
),
ip_signals AS (
  SELECT ip, count(*)::BIGINT AS injection, 0::BIGINT AS burst, 0::BIGINT AS recovery
    FROM flagged GROUP BY ip
  UNION ALL
  SELECT ip, 0, count(*)::BIGINT, 0 FROM rates WHERE requests > 100 GROUP BY ip
  UNION ALL
  SELECT ip, 0, 0, sum(errors)::BIGINT FROM recoveries GROUP BY ip
),
ip_scores AS (
  SELECT ip, sum(injection)::BIGINT AS injection, sum(burst)::BIGINT AS burst,
         sum(recovery)::BIGINT AS recovery,
         (sum(injection) + sum(burst) + sum(recovery))::BIGINT AS score
  FROM ip_signals GROUP BY ip
),
url_signals AS (
  SELECT url, count(*)::BIGINT AS injection, 0::BIGINT AS recovery FROM flagged GROUP BY url
  UNION ALL
  SELECT url, 0, sum(errors)::BIGINT FROM recoveries GROUP BY url
),
url_scores AS (
  SELECT url, sum(injection)::BIGINT AS injection, sum(recovery)::BIGINT AS recovery,
         (sum(injection) + sum(recovery))::BIGINT AS score
  FROM url_signals GROUP BY url
)
"""

NORMALIZED_REQUESTS_SQL = REQUESTS + """
SELECT line_id, ip, log_date, log_time, url, param, status FROM requests
ORDER BY ip, log_date, log_time, line_id"""

REJECTED_LINES_SQL = f"WITH {CLASSIFIED_LINES}\n" + """
SELECT line_id, value, reason FROM classified WHERE reason IS NOT NULL"""

INJECTION_REQUESTS_SQL = REQUESTS + """
SELECT line_id, ip, log_date, log_time, url, param, status FROM flagged"""

INJECTION_COUNTS_SQL = REQUESTS + """
SELECT ip, log_date, log_time, url, count(*)::BIGINT AS hits
FROM flagged GROUP BY ip, log_date, log_time, url"""

REQUEST_RATES_SQL = REQUESTS + "SELECT * FROM rates"

ERROR_THEN_SUCCESS_SQL = REQUESTS + "SELECT * FROM recoveries"

BURST_SECONDS_SQL = REQUESTS + "SELECT * FROM rates WHERE requests > 100"

BURSTS_BY_IP_SQL = REQUESTS + """
SELECT ip, count(*)::BIGINT AS burst FROM rates WHERE requests > 100 GROUP BY ip"""

INJECTIONS_BY_IP_SQL = REQUESTS + """
SELECT ip, count(*)::BIGINT AS injection FROM flagged GROUP BY ip"""

INJECTIONS_BY_URL_SQL = REQUESTS + """
SELECT url, count(*)::BIGINT AS injection FROM flagged GROUP BY url"""

RECOVERIES_BY_IP_SQL = REQUESTS + """
SELECT ip, sum(errors)::BIGINT AS recovery FROM recoveries GROUP BY ip"""

RECOVERIES_BY_URL_SQL = REQUESTS + """
SELECT url, sum(errors)::BIGINT AS recovery FROM recoveries GROUP BY url"""

IP_SCORES_SQL = REQUESTS + "SELECT * FROM ip_scores"

URL_SCORES_SQL = REQUESTS + "SELECT * FROM url_scores"

TOP_IPS_SQL = REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, ip) AS INTEGER) AS rank,
       ip, injection, burst, recovery, score
FROM ip_scores ORDER BY score DESC, ip LIMIT 10"""

TOP_URLS_SQL = REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS INTEGER) AS rank,
       url, injection, recovery, score
FROM url_scores ORDER BY score DESC, url LIMIT 10"""

TOP_IPS_ONE_PER_SCORE_SQL = REQUESTS + """
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY score ORDER BY ip) AS k FROM ip_scores
)
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS rank,
       ip, injection, burst, recovery, score
FROM firsts WHERE k = 1 ORDER BY score DESC LIMIT 10"""

TOP_URLS_ONE_PER_SCORE_SQL = REQUESTS + """
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY score ORDER BY url) AS k FROM url_scores
)
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS rank,
       url, injection, recovery, score
FROM firsts WHERE k = 1 ORDER BY score DESC LIMIT 10"""

IP_BREAKDOWN_SQL = REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, ip) AS INTEGER) AS rank,
       ip, injection AS sql, burst AS timebase, recovery AS state
FROM ip_scores ORDER BY score DESC, ip LIMIT 10"""

_DIGITS = "length(CAST(score AS VARCHAR))"
WEIGHT = f"""CASE WHEN score < 10 THEN score * 10
            WHEN score <= 1000 THEN score
            WHEN score // CAST(power(10, {_DIGITS} - 4) AS BIGINT) <= 1000
              THEN score // CAST(power(10, {_DIGITS} - 4) AS BIGINT)
            ELSE score // CAST(power(10, {_DIGITS} - 3) AS BIGINT) END"""

URL_WEIGHTS_SQL = REQUESTS + f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS INTEGER) AS rank,
       url, score, url || '(' || score || ')' AS label,
       CAST({WEIGHT} AS BIGINT) AS weight
FROM url_scores ORDER BY score DESC, url LIMIT 10"""

DAILY_IP_SCORES_SQL = REQUESTS + """
, day_ordered AS (
  SELECT log_date, ip, url, status,
         max(CASE WHEN status = '500' THEN 1 ELSE 0 END) OVER (
           PARTITION BY log_date, ip, url ORDER BY log_time, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS error_before
  FROM requests
),
day_recoveries AS (
  SELECT log_date, ip, url, sum(CASE WHEN status = '500' THEN 1 ELSE 0 END) AS errors
  FROM day_ordered GROUP BY log_date, ip, url
  HAVING max(CASE WHEN status = '200' AND error_before = 1 THEN 1 ELSE 0 END) = 1
),
day_signals AS (
  SELECT log_date, ip, count(*) AS injection, 0 AS burst, 0 AS recovery FROM flagged GROUP BY ALL
  UNION ALL
  SELECT log_date, ip, 0, count(*), 0 FROM rates WHERE requests > 100 GROUP BY ALL
  UNION ALL
  SELECT log_date, ip, 0, 0, sum(errors) FROM day_recoveries GROUP BY ALL
),
daily AS (
  SELECT log_date, ip, sum(injection)::BIGINT AS injection, sum(burst)::BIGINT AS burst,
         sum(recovery)::BIGINT AS recovery,
         (sum(injection) + sum(burst) + sum(recovery))::BIGINT AS score
  FROM day_signals GROUP BY log_date, ip
)
"""

DAILY_IP_SCORES_RESULT_SQL = DAILY_IP_SCORES_SQL + "SELECT * FROM daily"

DAILY_SCORE_CHANGES_SQL = DAILY_IP_SCORES_SQL + """
SELECT log_date, ip, score,
       lag(log_date) OVER w AS prev_date, lag(score) OVER w AS prev_score,
       score - lag(score) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY ip ORDER BY log_date)"""

SUBNET_SCORES_SQL = REQUESTS + r"""
SELECT CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
            THEN regexp_extract(ip, '^([0-9]+\.[0-9]+\.[0-9]+)\.', 1) || '.0/24' ELSE ip END AS network,
       count(*)::BIGINT AS clients, sum(injection)::BIGINT AS injection, sum(burst)::BIGINT AS burst,
       sum(recovery)::BIGINT AS recovery, sum(score)::BIGINT AS score
FROM ip_scores GROUP BY 1"""

RECOVERY_PAIR_TIMES_SQL = REQUESTS + """
, fe AS (
  SELECT ip, url, min({'d': log_date, 't': log_time, 'l': line_id}) AS fe
  FROM requests WHERE status = '500' GROUP BY ip, url
), fr AS (
  SELECT p.ip, p.url, min({'d': p.log_date, 't': p.log_time, 'l': p.line_id}) AS fr
  FROM requests p JOIN fe USING (ip, url)
  WHERE p.status = '200' AND {'d': p.log_date, 't': p.log_time, 'l': p.line_id} > fe.fe
  GROUP BY p.ip, p.url
), last_any AS (
  SELECT ip, url, max(log_date || ' ' || log_time) AS last_status_time FROM requests GROUP BY ip, url
)
SELECT r.ip, r.url, r.errors, fe.fe.d || ' ' || fe.fe.t AS first_error,
       fr.fr.d || ' ' || fr.fr.t AS first_recovery, l.last_status_time
FROM recoveries r JOIN fe USING (ip, url) JOIN fr USING (ip, url) JOIN last_any l USING (ip, url)"""

HOURLY_REQUEST_VOLUME_SQL = REQUESTS + """
SELECT log_date || ' ' || substr(log_time, 1, 2) AS hour, count(*)::BIGINT AS requests,
       count(DISTINCT ip)::BIGINT AS clients,
       count(*) FILTER (WHERE starts_with(status, '5'))::BIGINT AS errors
FROM requests GROUP BY 1"""

URL_STATUS_COUNTS_SQL = REQUESTS + """
SELECT url, status, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients
FROM requests GROUP BY url, status"""

CLIENT_PROFILES_SQL = REQUESTS + """
SELECT p.ip, p.requests, p.urls, p.seconds, p.first_seen, p.last_seen, p.errors,
       coalesce(s.injection, 0)::BIGINT AS injection, coalesce(s.burst, 0)::BIGINT AS burst,
       coalesce(s.recovery, 0)::BIGINT AS recovery
FROM (
  SELECT ip, count(*)::BIGINT AS requests, count(DISTINCT url)::BIGINT AS urls,
         count(DISTINCT (log_date, log_time))::BIGINT AS seconds,
         min(log_date || ' ' || log_time) AS first_seen, max(log_date || ' ' || log_time) AS last_seen,
         count(*) FILTER (WHERE status = '500')::BIGINT AS errors
  FROM requests GROUP BY ip
) p LEFT JOIN ip_scores s USING (ip)"""

URL_ATTACK_RATES_SQL = REQUESTS + f"""
SELECT url, count(*)::BIGINT AS requests, count(*) FILTER (WHERE {FLAGGED})::BIGINT AS flagged,
       (count(*) FILTER (WHERE {FLAGGED}))::DOUBLE / count(*)::DOUBLE AS share
FROM requests GROUP BY url"""

SCANNER_CLIENTS_SQL = REQUESTS + """
SELECT ip, count(DISTINCT url) FILTER (WHERE status = '404')::BIGINT AS missing_urls,
       count(*) FILTER (WHERE status = '404')::BIGINT AS misses, count(*)::BIGINT AS requests,
       coalesce(any_value(score), 0)::BIGINT AS score
FROM requests LEFT JOIN (SELECT ip, score FROM ip_scores) USING (ip)
GROUP BY ip HAVING count(DISTINCT url) FILTER (WHERE status = '404') >= 10"""

INJECTION_PAYLOADS_SQL = REQUESTS + """
SELECT param, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients,
       min(log_date || ' ' || log_time) AS first_seen, max(log_date || ' ' || log_time) AS last_seen
FROM flagged GROUP BY param"""

BUSIEST_CLIENT_SECONDS_SQL = REQUESTS + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip, log_date, log_time) AS INTEGER) AS rank,
       ip, log_date, log_time, requests
FROM rates ORDER BY requests DESC, ip, log_date, log_time LIMIT 100"""

BURST_THRESHOLD_SWEEP_SQL = REQUESTS + """
SELECT ip, t.threshold::INTEGER AS threshold, count(*)::BIGINT AS burst
FROM rates, (VALUES (50), (100), (150), (200)) t(threshold)
WHERE requests > t.threshold GROUP BY ip, t.threshold"""

COORDINATED_BURSTS_SQL = REQUESTS + """
SELECT log_date, log_time, count(*)::BIGINT AS clients, sum(requests)::BIGINT AS requests,
       arg_min(ip, (-requests, ip)) AS top_ip
FROM rates WHERE requests > 100 GROUP BY log_date, log_time HAVING count(*) >= 2"""

ATTACKER_URL_TARGETS_SQL = REQUESTS + f"""
, top AS (SELECT ip FROM ip_scores ORDER BY score DESC, ip LIMIT 10),
pairs AS (
  SELECT ip, url, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE {FLAGGED})::BIGINT AS injection
  FROM requests WHERE ip IN (SELECT ip FROM top) GROUP BY ip, url
)
SELECT p.ip, p.url, p.requests, p.injection, coalesce(r.errors, 0)::BIGINT AS recovery
FROM pairs p LEFT JOIN recoveries r USING (ip, url)
WHERE p.injection > 0 OR r.errors > 0"""

SITE_THREAT_SUMMARY_SQL = REQUESTS + f"""
, sited AS (SELECT r.*, d.sitename FROM requests r JOIN log_deliveries d USING (delivery_id)),
site_rates AS (SELECT sitename, ip, log_date, log_time, count(*) AS n FROM sited GROUP BY ALL)
SELECT s.sitename, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients,
       count(*) FILTER (WHERE {FLAGGED})::BIGINT AS flagged,
       (SELECT count(*) FROM site_rates b WHERE b.sitename = s.sitename AND b.n > 100)::BIGINT AS burst_seconds,
       count(*) FILTER (WHERE status = '500')::BIGINT AS errors
FROM sited s GROUP BY s.sitename"""

LATE_LINES_SQL = REQUESTS + r"""
, timed AS (
  SELECT r.line_id, r.delivery_id, r.ip, r.log_date, r.log_time, d.period_start,
         CASE WHEN regexp_matches(r.log_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               AND regexp_matches(r.log_time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(r.log_date || ' ' || r.log_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM requests r JOIN log_deliveries d USING (delivery_id)
)
SELECT line_id, delivery_id, ip, log_date, log_time,
       date_diff('second', period_start, ts)::BIGINT AS offset_seconds
FROM timed
WHERE ts IS NOT NULL AND (ts < period_start OR ts >= period_start + INTERVAL 1 HOUR)"""

REDELIVERED_FILES_SQL = """
WITH files AS (
  SELECT log_file, count(*)::BIGINT AS deliveries, min(delivery_id) AS first_delivery_id,
         arg_min(delivered_at, delivery_id) AS first_delivered_at, max(delivered_at) AS last_delivered_at
  FROM log_deliveries GROUP BY log_file HAVING count(*) >= 2
)
SELECT f.*, (SELECT count(*) FROM access_lines a JOIN log_deliveries d USING (delivery_id)
             WHERE d.log_file = f.log_file AND d.delivery_id <> f.first_delivery_id)::BIGINT AS extra_lines
FROM files f"""

DELIVERY_LAG_BY_SITE_SQL = """
WITH lags AS (
  SELECT sitename, date_diff('second', period_start + INTERVAL 1 HOUR, delivered_at) AS lag
  FROM log_deliveries
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sitename ORDER BY lag) AS k,
         count(*) OVER (PARTITION BY sitename) AS n FROM lags
)
SELECT sitename, count(*)::BIGINT AS deliveries, max(lag)::BIGINT AS max_lag_seconds,
       max(CASE WHEN k = (n + 1) // 2 THEN lag END)::BIGINT AS median_lag_seconds,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS over_hour
FROM ranked GROUP BY sitename"""

REJECTED_LINE_SUMMARY_SQL = f"WITH {CLASSIFIED_LINES}\n" + """
SELECT d.log_file, c.reason, count(*)::BIGINT AS lines, count(DISTINCT c.delivery_id)::BIGINT AS deliveries
FROM classified c JOIN log_deliveries d USING (delivery_id)
WHERE c.reason IS NOT NULL GROUP BY d.log_file, c.reason"""

CURRENT_VERDICTS = """
current AS (
  SELECT ip, lower(trim(arg_max_null(verdict, (decided_at, verdict_id)))) AS verdict,
         max(decided_at) AS decided_at, arg_max_null(analyst, (decided_at, verdict_id)) AS analyst,
         arg_max_null(verdict_id, (decided_at, verdict_id)) AS verdict_id, count(*)::BIGINT AS reviews
  FROM ip_verdicts GROUP BY ip
)"""

CURRENT_IP_VERDICTS_SQL = f"WITH {CURRENT_VERDICTS} SELECT * FROM current"

VERDICT_HISTORY_SQL = """
SELECT verdict_id, ip, lower(trim(verdict)) AS verdict, decided_at AS valid_from,
       lead(decided_at) OVER w AS valid_to,
       coalesce(lower(trim(verdict)) <> lag(lower(trim(verdict))) OVER w, false) AS changed
FROM ip_verdicts WINDOW w AS (PARTITION BY ip ORDER BY decided_at, verdict_id)"""

LABELED_IP_SCORES_SQL = REQUESTS + f", {CURRENT_VERDICTS}" + """
SELECT c.ip, c.verdict, coalesce(s.injection, 0)::BIGINT AS injection,
       coalesce(s.burst, 0)::BIGINT AS burst, coalesce(s.recovery, 0)::BIGINT AS recovery,
       coalesce(s.score, 0)::BIGINT AS score
FROM current c LEFT JOIN ip_scores s USING (ip)"""

TRIAGE_QUEUE_SQL = REQUESTS + f", {CURRENT_VERDICTS}" + """
SELECT row_number() OVER (ORDER BY s.score DESC, s.ip)::BIGINT AS rank, s.ip, s.score, c.verdict
FROM ip_scores s LEFT JOIN current c USING (ip)
WHERE c.verdict IS NULL OR c.verdict <> 'benign'"""

FEED = f"""WITH records AS (
  SELECT line_id, any_value(feed_file) AS feed_file, any_value(value) AS value
  FROM request_lines GROUP BY line_id
), split AS (
  SELECT line_id, feed_file, value,
         regexp_split_to_array(regexp_replace(value, {TRAILING_WS}, ''), {WS_RUN}) AS t
  FROM records
), classified AS (
  SELECT *, CASE WHEN value IS NULL OR regexp_replace(value, {TRAILING_WS}, '') = '' THEN 'blank'
                 WHEN len(t) <> 6 THEN 'fields' END AS reason
  FROM split
), requests AS (
  SELECT line_id, feed_file, t[1] AS ip, t[2] AS log_date, t[3] AS log_time, t[4] AS url,
         t[5] AS param, t[6] AS status
  FROM classified WHERE reason IS NULL
),
flagged AS (SELECT * FROM requests WHERE {FLAGGED}),
rates AS (SELECT ip, log_date, log_time, count(*)::BIGINT AS requests FROM requests GROUP BY ALL),
ordered AS (
  SELECT ip, url, status,
         max(CASE WHEN status = '500' THEN 1 ELSE 0 END) OVER (
           PARTITION BY ip, url ORDER BY log_date, log_time, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS error_before
  FROM requests
),
recoveries AS (
  SELECT ip, url, sum(CASE WHEN status = '500' THEN 1 ELSE 0 END)::BIGINT AS errors
  FROM ordered GROUP BY ip, url
  HAVING max(CASE WHEN status = '200' AND error_before = 1 THEN 1 ELSE 0 END) = 1
),
ip_scores AS (
  SELECT ip, sum(i)::BIGINT AS injection, sum(b)::BIGINT AS burst, sum(r)::BIGINT AS recovery,
         (sum(i) + sum(b) + sum(r))::BIGINT AS score
  FROM (SELECT ip, 1 AS i, 0 AS b, 0 AS r FROM flagged
        UNION ALL SELECT ip, 0, 1, 0 FROM rates WHERE requests > 100
        UNION ALL SELECT ip, 0, 0, errors FROM recoveries)
  GROUP BY ip
)
"""

LOAD_REQUEST_FEED_SQL = FEED + """
SELECT line_id, feed_file, ip, log_date, log_time, url, param, status FROM requests"""

VALIDATE_REQUEST_FEED_SQL = FEED + "SELECT line_id, value, reason FROM classified WHERE reason IS NOT NULL"

DETECT_INJECTIONS_SQL = FEED + """
SELECT ip, log_date, log_time, url, count(*)::BIGINT AS hits FROM flagged GROUP BY ALL"""

COUNT_REQUEST_RATES_SQL = FEED + "SELECT * FROM rates"

DETECT_ERROR_RECOVERY_SQL = FEED + "SELECT * FROM recoveries"

FEED_THREAT_REPORT_SQL = FEED + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, ip) AS INTEGER) AS rank, ip, injection, burst,
       recovery, score
FROM ip_scores ORDER BY score DESC, ip LIMIT 10"""

COMBINED_IP_SCORES_SQL = REQUESTS + f"""
, feed_records AS (
  SELECT line_id, any_value(value) AS value FROM request_lines GROUP BY line_id
), feed_split AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(value, {TRAILING_WS}, ''), {WS_RUN}) AS t
  FROM feed_records WHERE value IS NOT NULL AND regexp_replace(value, {TRAILING_WS}, '') <> ''
), everything AS (
  SELECT 0 AS source, line_id, ip, log_date, log_time, url, param, status FROM requests
  UNION ALL
  SELECT 1, line_id, t[1], t[2], t[3], t[4], t[5], t[6] FROM feed_split WHERE len(t) = 6
), all_rates AS (
  SELECT ip, log_date, log_time, count(*) AS n FROM everything GROUP BY ALL
), all_ordered AS (
  SELECT ip, url, status,
         max(CASE WHEN status = '500' THEN 1 ELSE 0 END) OVER (
           PARTITION BY ip, url ORDER BY log_date, log_time, source, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS error_before
  FROM everything
), all_recoveries AS (
  SELECT ip, url, sum(CASE WHEN status = '500' THEN 1 ELSE 0 END) AS errors
  FROM all_ordered GROUP BY ip, url
  HAVING max(CASE WHEN status = '200' AND error_before = 1 THEN 1 ELSE 0 END) = 1
)
SELECT ip, sum(i)::BIGINT AS injection, sum(b)::BIGINT AS burst, sum(r)::BIGINT AS recovery,
       (sum(i) + sum(b) + sum(r))::BIGINT AS score
FROM (SELECT ip, 1 AS i, 0 AS b, 0 AS r FROM everything WHERE {FLAGGED}
      UNION ALL SELECT ip, 0, 1, 0 FROM all_rates WHERE n > 100
      UNION ALL SELECT ip, 0, 0, errors FROM all_recoveries)
GROUP BY ip"""

FINDINGS = f"""WITH fsplit AS (
  SELECT line_id, kind, run_name, value,
         regexp_split_to_array(regexp_replace(value, {TRAILING_WS}, ''), {WS_RUN}) AS t
  FROM finding_lines
), fclassified AS (
  SELECT *, CASE WHEN len(t) IS DISTINCT FROM
                      (CASE kind WHEN 'detector' THEN 5 WHEN 'counter' THEN 4 WHEN 'state' THEN 3 END)
                 THEN 'fields'
                 WHEN NOT regexp_matches(t[-1], '^[0-9]+$') OR try_cast(t[-1] AS BIGINT) IS NULL
                 THEN 'count' END AS reason
  FROM fsplit
), parsed AS (
  SELECT line_id, kind, run_name, t[1] AS ip,
         CASE WHEN kind IN ('detector', 'counter') THEN t[2] END AS log_date,
         CASE WHEN kind IN ('detector', 'counter') THEN t[3] END AS log_time,
         CASE kind WHEN 'detector' THEN t[4] WHEN 'state' THEN t[2] END AS url,
         CAST(t[-1] AS BIGINT) AS count
  FROM fclassified WHERE reason IS NULL
), archive_ip AS (
  SELECT ip, coalesce(sum(count) FILTER (WHERE kind = 'detector'), 0)::BIGINT AS injection,
         count(*) FILTER (WHERE kind = 'counter')::BIGINT AS burst,
         coalesce(sum(count) FILTER (WHERE kind = 'state'), 0)::BIGINT AS recovery
  FROM parsed WHERE kind IN ('detector', 'state') OR (kind = 'counter' AND count > 100)
  GROUP BY ip
), archive_url AS (
  SELECT url, coalesce(sum(count) FILTER (WHERE kind = 'detector'), 0)::BIGINT AS injection,
         0::BIGINT AS burst,
         coalesce(sum(count) FILTER (WHERE kind = 'state'), 0)::BIGINT AS recovery
  FROM parsed WHERE kind IN ('detector', 'state') GROUP BY url
)
"""

PARSE_FINDING_LINES_SQL = FINDINGS + "SELECT * FROM parsed"

VALIDATE_FINDING_LINES_SQL = FINDINGS + "SELECT line_id, kind, value, reason FROM fclassified WHERE reason IS NOT NULL"

BUILD_THREAT_REPORT_SQL = FINDINGS + f"""
, ip_best AS (
  SELECT *, injection + burst + recovery AS score,
         row_number() OVER (PARTITION BY injection + burst + recovery ORDER BY ip) AS k FROM archive_ip
), url_best AS (
  SELECT *, injection + recovery AS score,
         row_number() OVER (PARTITION BY injection + recovery ORDER BY url) AS k FROM archive_url
)
SELECT * FROM (
  SELECT 'ip' AS list, CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS rank, ip AS key,
         injection, burst, recovery, score::BIGINT AS score, NULL::BIGINT AS weight,
         ip || '(' || score || ')' AS label
  FROM ip_best WHERE k = 1 ORDER BY score DESC LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'url', CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), url, injection, burst, recovery,
         score::BIGINT, CAST({WEIGHT} AS BIGINT), url || '(' || score || ')'
  FROM url_best WHERE k = 1 ORDER BY score DESC LIMIT 10)"""

MERGE_FINDINGS_ARCHIVE_SQL = FINDINGS + ", " + REQUESTS[len("WITH "):] + """
, fresh AS (
  SELECT 'detector' AS kind, ip, log_date, log_time, url, count(*) AS count FROM flagged GROUP BY ALL
  UNION ALL SELECT 'counter', ip, log_date, log_time, NULL, requests FROM rates
  UNION ALL SELECT 'state', ip, NULL, NULL, url, errors FROM recoveries
)
SELECT kind, ip, log_date, log_time, url, sum(count)::BIGINT AS count
FROM (SELECT kind, ip, log_date, log_time, url, count FROM parsed UNION ALL SELECT * FROM fresh)
GROUP BY ALL"""

UPSERT_IP_SCORES_SQL = FINDINGS + ", " + REQUESTS[len("WITH "):] + """
SELECT ip, coalesce(a.injection + a.burst + a.recovery, 0)::BIGINT AS archive_score,
       coalesce(s.score, 0)::BIGINT AS fresh_score,
       (coalesce(a.injection + a.burst + a.recovery, 0) + coalesce(s.score, 0))::BIGINT AS total
FROM archive_ip a FULL OUTER JOIN ip_scores s USING (ip)
WHERE coalesce(a.injection + a.burst + a.recovery, 0) <> 0 OR coalesce(s.score, 0) <> 0"""

NEW_SUSPECTS_SQL = FINDINGS + ", " + REQUESTS[len("WITH "):] + """
SELECT * FROM ip_scores WHERE ip NOT IN (SELECT ip FROM parsed WHERE ip IS NOT NULL)"""

THREAT_SCAN_SQL = TOP_IPS_SQL

EXPORT_REQUESTS_TEXT_SQL = REQUESTS + """
SELECT ip || ' ' || log_date || ' ' || log_time || chr(9) || url || ' ' || param || ' ' || status AS value
FROM requests"""

EXPORT_FINDINGS_TEXT_SQL = REQUESTS + """
SELECT 'detector' AS kind, ip || ' ' || log_date || ' ' || log_time || ' ' || url || chr(9) || count(*) AS value
FROM flagged GROUP BY ip, log_date, log_time, url
UNION ALL
SELECT 'counter', ip || ' ' || log_date || ' ' || log_time || chr(9) || requests FROM rates
UNION ALL
SELECT 'state', ip || ' ' || url || chr(9) || errors FROM recoveries"""

INGEST_LOG_DELIVERIES_SQL = REQUESTS + """
, firsts AS (SELECT log_file, min(delivery_id) AS delivery_id FROM log_deliveries GROUP BY log_file)
SELECT r.line_id, r.delivery_id, d.log_file, d.sitename, a.line_no, r.ip, r.log_date, r.log_time,
       r.url, r.param, r.status
FROM requests r JOIN firsts f USING (delivery_id) JOIN log_deliveries d USING (delivery_id)
JOIN access_lines a USING (line_id)"""

BACKFILL_FINDINGS_BY_DATE_SQL = DAILY_IP_SCORES_SQL + """
SELECT 'detector' AS kind, log_date, count(*)::BIGINT AS rows
FROM (SELECT DISTINCT ip, log_date, log_time, url FROM flagged) GROUP BY log_date
UNION ALL SELECT 'counter', log_date, count(*)::BIGINT FROM rates GROUP BY log_date
UNION ALL SELECT 'state', log_date, count(*)::BIGINT FROM day_recoveries GROUP BY log_date"""

# A stream's final result, after all input, equals its batch counterpart.
STREAM_NORMALIZE_LINES_SQL = NORMALIZED_REQUESTS_SQL
STREAM_INJECTION_ALERTS_SQL = INJECTION_REQUESTS_SQL
STREAM_REQUEST_FEED_SQL = LOAD_REQUEST_FEED_SQL
STREAM_REQUEST_RATES_SQL = REQUEST_RATES_SQL
STREAM_BURST_ALERTS_SQL = BURST_SECONDS_SQL
STREAM_ERROR_RECOVERY_SQL = ERROR_THEN_SUCCESS_SQL
STREAM_IP_SCORES_SQL = IP_SCORES_SQL
STREAM_URL_SCORES_SQL = URL_SCORES_SQL
STREAM_TOP_IPS_SQL = TOP_IPS_SQL

ATTACKER_CAMPAIGNS_SQL = "WITH RECURSIVE " + REQUESTS[len("WITH "):] + """
, edges AS (SELECT DISTINCT ip, param FROM flagged),
links AS (
  SELECT DISTINCT a.ip AS src, b.ip AS dst FROM edges a JOIN edges b USING (param)
),
reach AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
comp AS (SELECT src AS ip, min(dst) AS campaign FROM reach GROUP BY src)
SELECT c.ip, c.campaign, count(*) OVER (PARTITION BY c.campaign)::BIGINT AS members,
       (SELECT count(*) FROM edges e WHERE e.ip = c.ip)::BIGINT AS payloads
FROM comp c"""

TIMED_REQUESTS = REQUESTS + f"""
, timed AS (
  SELECT *, {FLAGGED} AS hit, try_strptime(log_date || ' ' || log_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM requests
  WHERE regexp_full_match(log_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(log_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)"""

ATTACKER_SESSIONS_SQL = TIMED_REQUESTS + """
, marked AS (
  SELECT *, count(*) OVER (PARTITION BY ip, ts) AS at_once,
         CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY ip ORDER BY ts), ts) <= 1800 THEN 0 ELSE 1 END AS fresh
  FROM timed WHERE ts IS NOT NULL
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY ts) AS session FROM marked)
SELECT ip, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS first_seen, strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS last_seen,
       date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS requests, count(DISTINCT url) AS urls,
       max(at_once) AS peak
FROM numbered GROUP BY ip, session"""

UNBLOCKED_ATTACKERS_SQL = TIMED_REQUESTS + """
, decisions AS (
  SELECT ip, decided_at, arg_max(lower(trim(verdict)), verdict_id) AS verdict
  FROM ip_verdicts WHERE decided_at IS NOT NULL GROUP BY ip, decided_at
)
SELECT t.ip, count(*) AS requests, count(*) FILTER (hit) AS injections,
       min(log_date || ' ' || log_time) AS first_seen, max(log_date || ' ' || log_time) AS last_seen
FROM timed t ASOF JOIN decisions d ON t.ip = d.ip AND t.ts >= d.decided_at
WHERE d.verdict = 'malicious' GROUP BY t.ip"""

EVALUATE_DETECTORS_SQL = REQUESTS + """
, judged AS (
  SELECT ip, arg_max(lower(trim(verdict)), (decided_at, verdict_id)) AS verdict FROM ip_verdicts GROUP BY ip
),
fired AS (
  SELECT ip, 'injection' AS signal FROM ip_scores WHERE injection > 0
  UNION ALL SELECT ip, 'burst' FROM ip_scores WHERE burst > 0
  UNION ALL SELECT ip, 'recovery' FROM ip_scores WHERE recovery > 0
  UNION ALL SELECT ip, 'any' FROM ip_scores
  UNION ALL SELECT ip, 'scanner' FROM requests WHERE status = '404' GROUP BY ip HAVING count(DISTINCT url) >= 10
),
counted AS (
  SELECT s.signal, count(*) FILTER (verdict = 'malicious' AND f.ip IS NOT NULL) AS hits,
         count(*) FILTER (verdict = 'malicious' AND f.ip IS NULL) AS misses,
         count(*) FILTER (verdict = 'benign' AND f.ip IS NOT NULL) AS false_alarms
  FROM judged j CROSS JOIN (VALUES ('injection'), ('burst'), ('recovery'), ('any'), ('scanner')) s(signal)
  LEFT JOIN fired f ON f.ip = j.ip AND f.signal = s.signal GROUP BY s.signal
)
SELECT *, hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall FROM counted"""

DETECT_REQUEST_FOLDER_SQL = REQUESTS + """
SELECT 'detector' AS kind, ip, log_date, log_time, url, count(*) AS count FROM flagged GROUP BY ALL
UNION ALL SELECT 'counter', ip, log_date, log_time, NULL, requests FROM rates
UNION ALL SELECT 'state', ip, NULL, NULL, url, errors FROM recoveries"""

APPROX_RATE_QUANTILES_EXACT_SQL = REQUESTS + """
, ranked AS (SELECT requests, row_number() OVER (ORDER BY requests) AS k, count(*) OVER () AS n FROM rates)
SELECT p.p, (SELECT requests FROM ranked WHERE k = CAST(ceil(p.p * n) AS BIGINT)) AS requests
FROM (VALUES (0.5), (0.9), (0.99), (0.999)) p(p)"""

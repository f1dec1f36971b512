"""Plain SQL statements of what the detection queries return.

They are written for DuckDB over the tables registered as views under their
own names, and compute every feature the direct way (each record copied into
each of its windows, gaps from ``lag``), so they serve as an independent
check of the roll-up plan in ``botsieve.operators.features``.
"""

# Typed search records: 19-field lines, event time parsed, critical flag.
_RECORDS = r"""
WITH split_lines AS (
  SELECT line_id, arrived_at, value, string_split(value, '#CS#') AS f FROM search_records
), recs AS (
  SELECT line_id, arrived_at, value, f[3] AS request, f[4] AS remote_addr, f[5] AS agent, f[6] AS t_text,
         f[13] AS dep, f[14] AS arr, f[15] AS session, f[16] AS user_id, f[18] AS booking
  FROM split_lines WHERE len(f) = 19
), timed AS (
  SELECT *, CAST(epoch(try_strptime(replace(regexp_replace(t_text, '\.[0-9]+', ''), 'Z', '+00:00'),
                                    '%Y-%m-%dT%H:%M:%S%z')) AS BIGINT) AS sec
  FROM recs
  WHERE regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
), crit AS (
  SELECT t.*,
         EXISTS (SELECT 1 FROM critical_pages c
                 WHERE c.critical_page_match_expression IS NOT NULL
                   AND regexp_full_match(t.request, c.critical_page_match_expression)) AS critical,
         CASE WHEN length(remote_addr) - length(replace(remote_addr, '.', '')) >= 2
              THEN split_part(remote_addr, '.', 1) || '.' || split_part(remote_addr, '.', 2)
              ELSE remote_addr END AS block
  FROM timed t WHERE sec IS NOT NULL
), win AS (
  SELECT c.*, unnest(generate_series((sec // 3) * 3 + 3, ((sec + 9) // 3) * 3, 3)) AS we FROM crit c
)"""

_FEATURES = _RECORDS + r""", addr AS (
  SELECT we, remote_addr, count(*) AS ip,
         count(*) FILTER (WHERE critical) AS critical_pages,
         count(DISTINCT agent) AS user_agent,
         count(DISTINCT [dep, arr]) AS flight_query,
         count(DISTINCT session) FILTER (WHERE critical) AS critical_cookies
  FROM win GROUP BY we, remote_addr
), blocks AS (
  SELECT we, block, count(*) AS ip_block FROM win GROUP BY we, block
), gaps AS (
  SELECT we, remote_addr, min(d) AS min_gap FROM (
    SELECT we, remote_addr, sec - lag(sec) OVER (PARTITION BY we, remote_addr ORDER BY sec) AS d
    FROM win WHERE critical) GROUP BY we, remote_addr
), short AS (
  SELECT we, remote_addr, request, count(*) FILTER (WHERE d < 10) AS short_gaps FROM (
    SELECT we, remote_addr, request,
           sec - lag(sec) OVER (PARTITION BY we, remote_addr, request ORDER BY sec) AS d
    FROM win WHERE critical) GROUP BY we, remote_addr, request
), features AS (
  SELECT r.line_id, r.we, r.remote_addr, r.request,
         b.ip_block, a.ip, a.critical_pages, a.user_agent,
         g.min_gap AS critical_pages_acc_time,
         CASE WHEN r.critical THEN coalesce(s.short_gaps, 0) ELSE 0 END AS critical_pages_less_than_default,
         a.flight_query, a.critical_cookies
  FROM (SELECT line_id, remote_addr, request, block, critical, (sec // 3) * 3 + 3 AS we FROM crit) r
  JOIN addr a USING (we, remote_addr)
  JOIN blocks b USING (we, block)
  LEFT JOIN gaps g USING (we, remote_addr)
  LEFT JOIN short s USING (we, remote_addr, request)
)"""

WINDOW_FEATURES_SQL = _FEATURES + r"""
SELECT line_id, make_timestamp(we * 1000000) AS window_end, remote_addr, request,
       ip_block, ip, critical_pages, user_agent, critical_pages_acc_time,
       critical_pages_less_than_default, flight_query, critical_cookies
FROM features"""

IP_COUNTS_SQL = _RECORDS + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, count(*) AS requests
FROM win GROUP BY we, remote_addr"""

CRITICAL_MIN_GAP_SQL = _RECORDS + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, min(d) AS min_gap_seconds FROM (
  SELECT we, remote_addr,
         CASE WHEN critical THEN sec - lag(sec) OVER (PARTITION BY we, remote_addr, critical ORDER BY sec) END AS d
  FROM win) GROUP BY we, remote_addr"""

# Scoring of every record against the crawler flows, then one offender per address and window.
_SCORED = _FEATURES + r""", flows AS (
  SELECT p.id AS flow_id, s.crawler_blacklist_thresholds AS flow_limit
  FROM process_info p JOIN strategies s ON p.id = s.id WHERE p.status = 0
), flow_rules AS (
  SELECT f.flow_id, f.flow_limit, r.id AS rule_id, n.rule_real_name AS feature, r.status,
         CASE WHEN n.rule_real_name = 'accessPageIntervalLessThanDefault' THEN r.arg1 ELSE r.arg0 END AS threshold,
         coalesce(r.score, 0) AS weight
  FROM flows f JOIN scoring_rules r ON r.process_id = f.flow_id AND r.crawler_type = 0
  JOIN rule_names n ON n.rule_name = r.rule_name
), hits AS (
  SELECT x.line_id, x.we, x.remote_addr, x.request, fr.flow_id, fr.flow_limit, fr.rule_id, fr.status,
         CASE fr.feature
           WHEN 'ipBlock' THEN x.ip_block WHEN 'ip' THEN x.ip
           WHEN 'criticalPages' THEN x.critical_pages WHEN 'userAgent' THEN x.user_agent
           WHEN 'criticalPagesAccTime' THEN x.critical_pages_acc_time
           WHEN 'criticalPagesLessThanDefault' THEN x.critical_pages_less_than_default
           WHEN 'accessPageIntervalLessThanDefault' THEN x.critical_pages_less_than_default
           WHEN 'flightQuery' THEN x.flight_query WHEN 'criticalCookies' THEN x.critical_cookies
           ELSE 0 END AS value,
         fr.threshold, fr.weight
  FROM features x CROSS JOIN flow_rules fr
), earned AS (
  SELECT *, coalesce(value > threshold, false) AS hit,
         CASE WHEN coalesce(value > threshold, false) THEN weight ELSE 0 END AS earned
  FROM hits
), flow_score AS (
  SELECT line_id, we, remote_addr, request, flow_id, flow_limit,
         count(*) AS n, sum(earned) AS s, sum(earned) FILTER (WHERE status = 0) AS e,
         coalesce(max(earned) FILTER (WHERE status = 0), 0) AS m,
         list(CAST(rule_id AS VARCHAR) ORDER BY rule_id) FILTER (WHERE hit) AS hit_rules
  FROM earned GROUP BY line_id, we, remote_addr, request, flow_id, flow_limit
), verdicts AS (
  SELECT *, CASE WHEN s = 0 THEN 0.0
                 ELSE s / (10.0 * n) * (least(60.0, 10.0 * m) + 40.0 * coalesce(e, 0) / s) END AS score
  FROM flow_score
), over_limit AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, flow_id) AS flow_rank,
         max(score) OVER (PARTITION BY line_id) AS offending_score
  FROM verdicts WHERE score > flow_limit
), best AS (
  SELECT * FROM over_limit WHERE flow_rank = 1
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY we, remote_addr ORDER BY offending_score DESC, request DESC) AS pick
  FROM best
)"""

DETECT_CRAWLERS_BATCH_SQL = _SCORED + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, request, flow_id,
       round(score, 4) AS flow_score, flow_limit, coalesce(hit_rules, []) AS hit_rules
FROM chosen WHERE pick = 1"""

OFFENDING_RECORDS_SQL = _SCORED + r"""
SELECT line_id, make_timestamp(we * 1000000) AS window_end, remote_addr, request, offending_score
FROM best"""

_ADDR = _FEATURES + r""", per_addr AS (
  SELECT we, remote_addr, count(*) AS requests, count(*) FILTER (WHERE critical) AS critical_requests,
         count(DISTINCT agent) AS user_agents, count(DISTINCT [dep, arr]) AS routes,
         count(DISTINCT session) FILTER (WHERE critical) AS sessions
  FROM win GROUP BY we, remote_addr
)"""

CRITICAL_PAGE_COUNTS_SQL = _ADDR + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, critical_requests FROM per_addr"""

DISTINCT_USER_AGENTS_SQL = _ADDR + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, user_agents FROM per_addr"""

DISTINCT_ROUTES_SQL = _ADDR + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, routes FROM per_addr"""

CRITICAL_SESSIONS_SQL = _ADDR + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, sessions FROM per_addr"""

IP_BLOCK_COUNTS_SQL = _RECORDS + r"""
SELECT make_timestamp(we * 1000000) AS window_end, block, count(*) AS requests FROM win GROUP BY we, block"""

CRITICAL_SHORT_GAPS_SQL = _RECORDS + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, request,
       count(*) FILTER (WHERE d < 10) AS short_gaps
FROM (SELECT we, remote_addr, request,
             sec - lag(sec) OVER (PARTITION BY we, remote_addr, request ORDER BY sec) AS d
      FROM win WHERE critical)
GROUP BY we, remote_addr, request"""

OFFENDER_PER_ADDRESS_SQL = _SCORED + r"""
SELECT make_timestamp(we * 1000000) AS window_end, remote_addr, request, offending_score
FROM chosen WHERE pick = 1"""

FLOWS_WITH_LIMITS_SQL = r"""
SELECT p.id AS flow_id, p.process_name, s.crawler_blacklist_thresholds AS flow_limit, p.id AS strategy_code
FROM process_info p JOIN strategies s ON p.id = s.id WHERE p.status = 0"""

REJECT_PROCESSED_LINES_SQL = r"""
SELECT line_id, CAST(len(string_split(value, '#CS#')) AS INTEGER) AS field_count, value
FROM search_records WHERE len(string_split(value, '#CS#')) <> 19"""

RULE_HITS_SQL = _SCORED + r"""
SELECT line_id, flow_id, CAST(rule_id AS VARCHAR) AS rule_id, CAST(value AS DOUBLE) AS value, hit,
       CAST(earned AS INTEGER) AS earned
FROM earned"""

FLOW_SCORES_SQL = _SCORED + r"""
SELECT line_id, flow_id, score AS flow_score FROM verdicts"""

FLOW_VERDICTS_SQL = _SCORED + r"""
SELECT line_id, flow_id, score AS flow_score, flow_limit, score > flow_limit AS is_up_limited,
       flow_id AS strategy_code, coalesce(hit_rules, []) AS hit_rules, make_timestamp(we * 1000000) AS hit_time
FROM verdicts"""

OFFENDER_DAILY_REPORT_SQL = _SCORED + r"""
SELECT CAST(make_timestamp(we * 1000000) AS DATE) AS day, remote_addr, flow_id, count(DISTINCT we) AS windows
FROM verdicts WHERE score > flow_limit GROUP BY ALL"""

RULE_HIT_RATES_SQL = _SCORED + r""", per_group AS (
  SELECT DISTINCT we, remote_addr, request, flow_id, rule_id, hit FROM earned
)
SELECT make_timestamp(we // 3600 * 3600000000) AS hour, flow_id, CAST(rule_id AS VARCHAR) AS rule_id,
       count(*) AS groups, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM per_group GROUP BY ALL"""

BLACKLIST_IMPACT_HOURLY_SQL = _SCORED + r""", flagged AS (
  SELECT DISTINCT remote_addr, we FROM verdicts WHERE score > flow_limit
), replayed AS (
  SELECT t.sec, t.remote_addr, EXISTS (
           SELECT 1 FROM flagged g
           WHERE g.remote_addr = t.remote_addr AND g.we <= t.sec AND t.sec < g.we + 3600) AS blocked
  FROM crit t
)
SELECT make_timestamp(sec // 3600 * 3600000000) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE blocked) AS blocked, count(DISTINCT remote_addr) FILTER (WHERE blocked) AS blocked_addresses
FROM replayed GROUP BY ALL"""

BLACKLIST_CYCLE_SQL = _SCORED + r""", latest AS (
  SELECT remote_addr, flow_id, max(we) AS we, arg_max(score, (we, score)) AS score
  FROM verdicts WHERE score > flow_limit AND make_timestamp(we * 1000000) <= TIMESTAMP '2026-03-16 05:30:00'
  GROUP BY remote_addr, flow_id
), entries AS (
  SELECT *, make_timestamp((we + 3600) * 1000000) AS expires_at FROM latest
)
SELECT 'bl:' || remote_addr || ':' || flow_id AS key,
       remote_addr || '|' || flow_id || '|' || CAST(round(score, 4) AS VARCHAR) || '|' || flow_id AS value, expires_at,
       CAST(epoch(expires_at - TIMESTAMP '2026-03-16 05:30:00') AS BIGINT) AS ttl_seconds
FROM entries WHERE expires_at > TIMESTAMP '2026-03-16 05:30:00'"""

ROUTE_LOOK_TO_BOOK_SQL = _SCORED + r""", booking_fields AS (
  SELECT string_split(value, '#CS#') AS f FROM booking_records
), booking_payloads AS (
  SELECT CASE WHEN json_valid(f[18]) THEN f[18] END AS payload FROM booking_fields WHERE len(f) = 19
), rides AS (
  SELECT upper(trim(dep)) AS origin, upper(trim(arr)) AS destination, 1 AS search, 0 AS booking,
         CASE WHEN line_id IN (SELECT line_id FROM best) THEN 1 ELSE 0 END AS flagged
  FROM recs
  UNION ALL
  SELECT upper(trim(payload ->> '$.depCity[0]')), upper(trim(payload ->> '$.arrCity[0]')), 0, 1, 0
  FROM booking_payloads
)
SELECT origin, destination, CAST(sum(search) AS BIGINT) AS searches, CAST(sum(flagged) AS BIGINT) AS flagged_searches,
       CAST(sum(booking) AS BIGINT) AS bookings,
       CASE WHEN sum(booking) > 0 THEN (sum(search) - sum(flagged)) / sum(booking) END AS look_to_book
FROM rides WHERE origin NOT IN ('', 'NULL') AND destination NOT IN ('', 'NULL') GROUP BY ALL"""


def _over_bookings(sql: str) -> str:
    """The same statement over booking records and the seat-hoarding flows."""
    return (sql.replace("FROM search_records", "FROM booking_records").replace("p.status = 0", "p.status = 1")
            .replace("r.crawler_type = 0", "r.crawler_type = 1")
            .replace("crawler_blacklist_thresholds", "occ_blacklist_thresholds"))


SEAT_HOARDING_DETECTION_SQL = _over_bookings(DETECT_CRAWLERS_BATCH_SQL)

BOOKING_RECORDS_SCORING_SQL = _over_bookings(_SCORED) + r"""
SELECT line_id, flow_id, make_timestamp(we * 1000000) AS window_end, remote_addr, score AS flow_score, flow_limit,
       coalesce(score > flow_limit, false) AS is_up_limited, coalesce(hit_rules, []) AS hit_rules
FROM verdicts"""

FLOW_LIMIT_TUNING_SQL = _SCORED.replace("JOIN strategies", "LEFT JOIN strategies") + r""", peaks AS (
  SELECT remote_addr, flow_id, round(max(score), 4) AS peak FROM verdicts GROUP BY ALL
), senders AS (
  SELECT remote_addr, count(*) AS requests, bool_or(user_id NOT IN ('', 'NULL')) AS signed_in FROM crit GROUP BY ALL
), grid AS (
  SELECT flow_id, unnest(range(101)) AS score_limit FROM (SELECT DISTINCT flow_id FROM flow_rules)
)
SELECT g.flow_id, CAST(g.score_limit AS INTEGER) AS score_limit, count(s.remote_addr) AS addresses,
       count(*) FILTER (WHERE s.signed_in) AS signed_in, CAST(coalesce(sum(s.requests), 0) AS BIGINT) AS requests
FROM grid g LEFT JOIN peaks p ON p.flow_id = g.flow_id AND p.peak > g.score_limit
LEFT JOIN senders s ON s.remote_addr = p.remote_addr GROUP BY ALL"""

# Each booking's seats are added up over all bookings that hold at the moment one of them begins.
HELD_SEATS_BY_FLIGHT_SQL = _over_bookings(_SCORED) + r""", payloads AS (
  SELECT sec, remote_addr, CASE WHEN json_valid(booking) THEN CAST(booking AS JSON) END AS payload FROM crit
), booked AS (
  SELECT sec, remote_addr, json_array_length(payload, '$.psgName') AS seats, CAST(payload -> '$.depCity' AS VARCHAR[]) AS dep,
         CAST(payload -> '$.arrCity' AS VARCHAR[]) AS arr, CAST(payload -> '$.flightDate' AS VARCHAR[]) AS days
  FROM payloads WHERE payload IS NOT NULL
), legs AS (
  SELECT sec, remote_addr, seats, upper(trim(unnest(dep))) AS origin, upper(trim(unnest(arr))) AS destination, unnest(days) AS flight_date
  FROM booked WHERE seats > 0
), named AS (
  SELECT *, remote_addr IN (SELECT remote_addr FROM best) AS hoards FROM legs
  WHERE origin NOT IN ('', 'NULL') AND destination NOT IN ('', 'NULL') AND flight_date NOT IN ('', 'NULL')
), moments AS (
  SELECT DISTINCT origin, destination, flight_date, sec AS moment FROM named
), held AS (
  SELECT m.*, sum(seats) AS seats, coalesce(sum(seats) FILTER (WHERE hoards), 0) AS hoarded
  FROM moments m JOIN named n ON n.origin = m.origin AND n.destination = m.destination AND n.flight_date = m.flight_date
                             AND n.sec <= m.moment AND m.moment < n.sec + 1800
  GROUP BY ALL
)
SELECT origin, destination, flight_date, CAST(max(seats) AS BIGINT) AS peak_seats, CAST(max(hoarded) AS BIGINT) AS peak_hoarded
FROM held GROUP BY ALL"""

_HITS = r"""
  SELECT we, remote_addr, flow_id, max(score) AS score FROM verdicts WHERE score > flow_limit GROUP BY ALL"""

LATE_VERDICT_CORRECTIONS_SQL = f"""WITH arrivals AS ({_RECORDS}
  SELECT *, max(sec) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM timed WHERE sec IS NOT NULL
), on_time AS (
  SELECT line_id, arrived_at, value FROM arrivals WHERE latest IS NULL OR latest - sec <= 30
), hits AS ({_SCORED}{_HITS}
), streamed AS ({_SCORED.replace("FROM search_records", "FROM on_time")}{_HITS}
)
SELECT make_timestamp(we * 1000000) AS hit_time, remote_addr, flow_id,
       CASE WHEN s.score IS NULL THEN 'missed' ELSE 'wrong' END AS change, round(coalesce(h.score, s.score), 4) AS flow_score
FROM hits h FULL JOIN streamed s USING (we, remote_addr, flow_id) WHERE h.score IS NULL OR s.score IS NULL"""

SCORED_ARCHIVE_SQL = _SCORED + r""", said AS (
  SELECT line_id, list({'flow_id': flow_id, 'flow_score': round(score, 4), 'flow_limit': flow_limit,
                        'is_up_limited': coalesce(score > flow_limit, false), 'hit_rules': coalesce(hit_rules, [])} ORDER BY flow_id) AS verdicts
  FROM verdicts GROUP BY line_id
), placed AS (
  SELECT *, make_timestamp(we * 1000000) AS window_end FROM features
)
SELECT p.line_id, window_end, remote_addr, request, ip_block, ip, critical_pages, user_agent, critical_pages_acc_time,
       critical_pages_less_than_default, flight_query, critical_cookies, coalesce(s.verdicts, []) AS verdicts,
       CAST(year(window_end) AS INTEGER) AS year, CAST(month(window_end) AS INTEGER) AS month,
       CAST(day(window_end) AS INTEGER) AS day, CAST(hour(window_end) AS INTEGER) AS hour
FROM placed p LEFT JOIN said s USING (line_id)"""

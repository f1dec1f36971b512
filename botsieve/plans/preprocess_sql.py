"""Plain SQL statements of what the raw-line queries return.

Written for DuckDB over the tables registered as views under their own
names; they compute each result directly from the raw text and serve as an
independent check of the Spark plans in ``botsieve.plans.preprocess``.
"""

_SPLIT = """
WITH s AS (SELECT line_id, value, string_split(value, '#CS#') AS f FROM access_lines),
ok AS (
  SELECT *, len(f) = 12 AND regexp_full_match(f[12], '[+-]?[0-9]+')
            AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL AS accepted
  FROM s
), parsed AS (
  SELECT line_id, f[1] AS time_local, f[2] AS request, f[3] AS request_method, f[4] AS content_type,
         f[5] AS request_body, f[6] AS http_referer, f[7] AS remote_addr, f[8] AS http_user_agent,
         f[9] AS time_iso8601, f[10] AS server_addr, f[11] AS http_cookie,
         CAST(f[12] AS INTEGER) AS connection_active
  FROM ok WHERE accepted
)"""

PARSE_ACCESS_LINES_SQL = _SPLIT + "\nSELECT * FROM parsed"

REJECT_MALFORMED_LINES_SQL = _SPLIT + """
SELECT line_id, CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'connection_count' END AS reason,
       CAST(len(f) AS INTEGER) AS field_count, value
FROM ok WHERE NOT accepted"""

STATIC_REQUEST_FILTER_SQL = _SPLIT + """
SELECT line_id, request FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM filter_rules r
                  WHERE r.value IS NOT NULL AND regexp_full_match(p.request, r.value))"""


def _group(flight: int, op: int) -> str:
    return (f"EXISTS (SELECT 1 FROM classify_rules c WHERE c.flight_type = {flight} "
            f"AND c.operation_type = {op} AND c.expression IS NOT NULL "
            f"AND regexp_full_match(p.request, c.expression))")


CLASSIFY_REQUESTS_SQL = _SPLIT + f"""
SELECT line_id,
  CASE WHEN {_group(1, 1)} THEN 'International' WHEN {_group(0, 1)} THEN 'National'
       WHEN {_group(1, 0)} THEN 'International' WHEN {_group(0, 0)} THEN 'National'
       ELSE 'Other' END AS flight_type,
  CASE WHEN {_group(1, 1)} OR {_group(0, 1)} THEN 'Book'
       WHEN {_group(1, 0)} OR {_group(0, 0)} THEN 'Query' ELSE 'Other' END AS behavior_type
FROM parsed p"""

TRAVEL_TYPE_FROM_REFERRER_SQL = _SPLIT + """
, dates AS (
  SELECT line_id,
    CASE WHEN strpos(http_referer, '?') > 0 THEN
      len(list_filter(
        list_transform(
          list_filter(string_split(substr(http_referer, strpos(http_referer, '?') + 1), '&'),
                      lambda p: strpos(p, '=') > 0),
          lambda p: substr(p, strpos(p, '=') + 1)),
        lambda v: regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))
    ELSE 0 END AS n
  FROM parsed
)
SELECT line_id, CASE n WHEN 1 THEN 'OneWay' WHEN 2 THEN 'RoundTrip' ELSE 'Unknown' END AS travel_type
FROM dates"""

KNOWN_BAD_ADDRESS_FLAG_SQL = _SPLIT + """
SELECT line_id, remote_addr,
       EXISTS (SELECT 1 FROM address_blacklist b WHERE b.ip_name = p.remote_addr) AS high_frq_ip
FROM parsed p"""

MD5_PSEUDONYM_SQL = _SPLIT + "\nSELECT line_id, upper(md5(http_user_agent)) AS agent_md5 FROM parsed"

_BATCHES = _SPLIT + """
, batched AS (
  SELECT p.*, make_timestamp((epoch_us(a.arrived_at) // 3000000) * 3000000 + 3000000) AS batch_end,
         try_strptime(replace(regexp_replace(time_iso8601, '\\.[0-9]+', ''), 'Z', '+00:00'),
                      '%Y-%m-%dT%H:%M:%S%z') AS parsed_time,
         regexp_full_match(time_iso8601,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})') AS iso
  FROM parsed p JOIN access_lines a USING (line_id)
)"""

REQUESTS_PER_SERVER_SQL = _BATCHES + """
SELECT batch_end, server_addr, count(*) AS requests FROM batched GROUP BY batch_end, server_addr"""

MONITORING_EXPIRY_SQL = _SPLIT + """
, batches AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000 + 3000000) AS batch_end,
         count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted
  FROM ok JOIN access_lines USING (line_id) GROUP BY ALL
), entries AS (
  SELECT 'throughput' AS kind, batch_end, lines FROM batches
  UNION ALL SELECT 'snapshot', batch_end, accepted FROM batches WHERE accepted > 0
  UNION ALL SELECT 'latest', max(batch_end), arg_max(lines, batch_end) FROM batches
)
SELECT kind, batch_end, batch_end + INTERVAL 1 DAY AS expires_at, lines FROM entries
WHERE batch_end + INTERVAL 1 DAY > TIMESTAMP '2026-03-17 03:00:00'"""

RULE_PATTERN_COVERAGE_SQL = _SPLIT + """
, rules AS (
  SELECT 'filter_rules' AS rule_table, id, value AS pattern FROM filter_rules
  UNION ALL SELECT 'classify_rules', id, expression FROM classify_rules
  UNION ALL SELECT 'analyze_rules', id, request_match_expression FROM analyze_rules
  UNION ALL SELECT 'critical_pages', id, critical_page_match_expression FROM critical_pages
), hits AS (
  SELECT line_id, rule_table, id, count(*) OVER (PARTITION BY line_id, rule_table) AS n
  FROM parsed JOIN rules ON regexp_full_match(request, pattern)
)
SELECT r.rule_table, r.id AS rule_id, r.pattern IS NOT NULL AS valid, count(h.line_id) AS matched,
       count(h.line_id) FILTER (WHERE n = 1) AS only_match
FROM rules r LEFT JOIN hits h USING (rule_table, id) GROUP BY ALL"""

LAST_ACTIVE_CONNECTIONS_SQL = _BATCHES + """
SELECT batch_end, server_addr,
       arg_max(connection_active, (CASE WHEN iso THEN parsed_time END IS NOT NULL,
                                   CASE WHEN iso THEN parsed_time END, connection_active)) AS active_connections
FROM batched GROUP BY batch_end, server_addr"""

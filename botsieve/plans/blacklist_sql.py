"""Plain SQL statements of what the blacklist queries return (DuckDB, tables as views)."""

_TYPED = """
WITH typed AS (
  SELECT key, value, regexp_replace(key_exp_time, '^\\s+|\\s+$', '', 'g') AS t, year, month, day, hour
  FROM blacklist_backup
), valid AS (
  SELECT key, value, CAST(t AS BIGINT) AS expires_ms, year, month, day, hour FROM typed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
), latest AS (
  SELECT key, arg_max(value, (expires_ms, value)) AS value, max(expires_ms) AS expires_ms
  FROM valid GROUP BY key
)"""

LATEST_BLACKLIST_ENTRY_SQL = _TYPED + "\nSELECT key, value, expires_ms FROM latest"

BLACKLIST_EXPIRY_FILTER_SQL = _TYPED + """
SELECT key, value, expires_ms, (expires_ms - epoch_ms(TIMESTAMPTZ '2026-03-16 05:30:00+00')) // 1000 AS ttl_seconds
FROM latest WHERE expires_ms - epoch_ms(TIMESTAMPTZ '2026-03-16 05:30:00+00') >= 1000"""

BLACKLIST_BACKUP_SCAN_SQL = """
SELECT key_exp_time, key, value, year, month, day, hour FROM blacklist_backup
WHERE (year, month, day, hour) IN ((2026, 3, 16, 5), (2026, 3, 16, 4))"""

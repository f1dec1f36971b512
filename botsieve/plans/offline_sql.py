"""Plain SQL statement of the offline report (DuckDB, tables as views)."""

BLACKLISTED_ADDRESS_REQUESTS_SQL = """
WITH req AS (
  SELECT string_split(value, '#CS#') AS f FROM search_records
), r AS (SELECT f[4] AS remoteAddr FROM req WHERE len(f) = 19),
bl AS (
  SELECT string_split(value, '|') AS f FROM blacklist_backup
), b AS (SELECT f[1] AS remoteAddr, f[2] AS FlowID FROM bl WHERE len(f) = 4)
SELECT r.remoteAddr, count(*) AS requests,
       (SELECT list_sort(list(DISTINCT FlowID)) FROM b WHERE b.remoteAddr = r.remoteAddr) AS flows
FROM r WHERE r.remoteAddr IN (SELECT remoteAddr FROM b)
GROUP BY r.remoteAddr"""

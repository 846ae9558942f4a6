"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.extracts`."""

from tideline.queries.dataset_sql import LANDED_RECORDS, LISTED_TENANTS, RUN_AT

TENANT_LIST = f"WITH {LISTED_TENANTS} SELECT * FROM listed"

TENANT_CHANGES = f"""
WITH {LISTED_TENANTS},
checked AS (
    SELECT run_at,
           bool_and(coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)) AS readable
    FROM installation_lists GROUP BY ALL
),
presence AS (
    SELECT run_at, readable, tenant, mentions IS NOT NULL AS present
    FROM (FROM checked, (SELECT DISTINCT tenant FROM listed))
    LEFT JOIN listed USING (run_at, tenant)
)
SELECT run_at, lag(run_at) OVER runs AS previous_run_at, tenant,
       if(present, 'joined', 'left') AS change,
       readable AND lag(readable) OVER runs AS confirmed
FROM presence
WINDOW runs AS (PARTITION BY tenant ORDER BY run_at)
QUALIFY present <> lag(present) OVER runs
"""

PAGE_REQUESTS = f"""
WITH {LISTED_TENANTS},
scans AS (
    SELECT DISTINCT table_name AS entity, tenant,
           if(load_mode = 'history', 'latest', 'all') AS extract_mode,
           (SELECT count(*) FROM api_invoices
            WHERE installationid = tenant AND apiremoveddate IS NULL) AS live_rows
    FROM listed, table_manifest
    WHERE run_at = {RUN_AT} AND source_kind = 'api' AND load_mode IN ('history', 'insert_only')
),
pages AS (
    SELECT entity, tenant, extract_mode,
           unnest(generate_series(0, if(extract_mode = 'all', live_rows, 0), 50000)) AS page_skip
    FROM scans
)
SELECT *,
       '/v2/' || entity || '?$filter=APIRemovedDate eq null'
       || if(extract_mode = 'all', '',
             ' and (APILastChangeDate ge datetime''2025-03-13T00:00:00.000000'''
             || ' or APICreateDate ge datetime''2025-03-13T00:00:00.000000'')')
       || '&$orderby=APICreateDate&$skip=' || page_skip || '&$top=50000' AS request_path
FROM pages
"""

FETCH_WITH_RETRY = """
WITH tries AS (
    SELECT scan_id, page_skip,
           row_number() OVER (
               PARTITION BY scan_id, page_skip ORDER BY attempt, response_id
           )::INTEGER AS attempts,
           response_id, http_status, coalesce(http_status = 200, false) AS accepted
    FROM api_pages
)
SELECT *, (pow(2, attempts - accepted::INTEGER) - 1)::INTEGER AS backoff_seconds
FROM tries
WHERE attempts <= 7
QUALIFY row_number() OVER (
    PARTITION BY scan_id, page_skip ORDER BY accepted DESC, if(accepted, attempts, -attempts)
) = 1
"""

FAILED_PAGES = f"""
WITH {LANDED_RECORDS},
due AS (
    SELECT * REPLACE (page_skip + page_top AS page_skip) FROM responses WHERE len(items) = page_top
)
(
    SELECT scan_id, page_skip, run_at, entity, tenant,
           if(bool_or(http_status = 200) OVER page, 'unreadable', 'refused') AS reason,
           count(*) OVER page AS responses, http_status AS last_status
    FROM responses
    WINDOW page AS (PARTITION BY scan_id, page_skip)
    QUALIFY count(items) OVER page = 0 AND response_id = max(response_id) OVER page
)
UNION ALL
SELECT scan_id, page_skip, run_at, entity, tenant, 'not_requested', 0, NULL
FROM due ANTI JOIN api_pages USING (scan_id, page_skip)
QUALIFY response_id = max(response_id) OVER (PARTITION BY scan_id, page_skip)
"""

_SCANNED_RECORDS = f"""
WITH RECURSIVE {LANDED_RECORDS},
answers AS (
    SELECT scan_id, page_skip, page_top, extract_mode, response_id, len(items) AS length
    FROM responses
    WHERE items IS NOT NULL
    QUALIFY response_id = min(response_id) OVER (PARTITION BY extract_mode, scan_id, page_skip)
),
visited AS (
    SELECT * FROM answers WHERE page_skip = 0
    UNION ALL
    SELECT answers.*
    FROM visited JOIN answers
      ON answers.scan_id = visited.scan_id AND answers.extract_mode = visited.extract_mode
     AND answers.page_skip = visited.page_skip + visited.page_top
    WHERE visited.length = visited.page_top AND visited.length > 0
),
scanned AS (
    SELECT *, page_skip + array_index AS record_no
    FROM records SEMI JOIN visited USING (response_id)
)
"""

REST_FULL_SCAN = f"""
{_SCANNED_RECORDS}
SELECT scan_id, record_no, tenant, id, apicreatedate, apilastchangedate,
       TRY_CAST(item ->> '$.Total' AS DECIMAL(12, 2)) AS total
FROM scanned
WHERE extract_mode = 'all'
"""

REST_INCREMENTAL_SCAN = f"""
{_SCANNED_RECORDS}
SELECT scan_id, record_no, run_at, entity, tenant, id, apicreatedate, apilastchangedate
FROM scanned
WHERE extract_mode = 'latest' AND apiremoveddate IS NULL AND is_recent
"""

EXTRACT_FILTER = """
SELECT extract_mode, installationid, id, apicreatedate, apilastchangedate, status, total
FROM api_invoices, (VALUES ('all'), ('latest')) modes(extract_mode)
WHERE apiremoveddate IS NULL
  AND (extract_mode = 'all' OR greatest(apicreatedate, apilastchangedate) >= TIMESTAMP '2025-03-13')
"""

TENANT_FILTER = f"""
WITH {LISTED_TENANTS}
SELECT seq, poll_at, installationid, id, apilastchangedate, amount
FROM transaction_polls
WHERE installationid IN (SELECT tenant FROM listed WHERE run_at = {RUN_AT})
"""

ORDERED_PAGES = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY installationid
        ORDER BY apicreatedate NULLS FIRST, id NULLS FIRST, apilastchangedate NULLS FIRST
    ) - 1 AS record_no
    FROM api_invoices
    WHERE apiremoveddate IS NULL
)
SELECT installationid, record_no, record_no // 50000 AS page_no,
       count(*) OVER (PARTITION BY installationid, record_no // 50000) AS page_rows,
       id, apicreatedate, apilastchangedate
FROM numbered
"""

OFFSET_LIMIT = """
SELECT seq, row_number() OVER (ORDER BY apicreatedate NULLS FIRST, seq) - 1 AS record_no,
       installationid, id, apicreatedate
FROM transaction_polls
ORDER BY record_no
LIMIT 50000 OFFSET 1000
"""

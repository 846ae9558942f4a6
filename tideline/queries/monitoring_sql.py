"""Reference SQL for :mod:`tideline.queries.monitoring`, with exact values for its estimates."""

from tideline.queries.dataset_sql import HAS_KEY, LANDED_RECORDS, LISTED_TENANTS, RUN_AT

_RECORD_COUNT = "len([item FOR item IN items IF json_type(item) = 'OBJECT'])"

LOAD_REPORT = f"""
WITH {LISTED_TENANTS}, {LANDED_RECORDS},
pages AS (
    SELECT run_at, entity, tenant, count(*) AS tries,
           first({_RECORD_COUNT} ORDER BY response_id) FILTER (items IS NOT NULL) AS page_records
    FROM responses
    WHERE extract_mode = 'latest'
    GROUP BY run_at, entity, tenant, scan_id, page_skip
),
expected AS (
    SELECT DISTINCT run_at, table_name AS entity, tenant
    FROM listed, table_manifest
    WHERE source_kind = 'api' AND load_mode = 'history' AND run_at IN (SELECT run_at FROM pages)
)
SELECT run_at, entity, tenant, coalesce(sum(tries), 0)::BIGINT AS responses,
       count(page_records) AS good_pages, count(tries) - good_pages AS failed_pages,
       coalesce(sum(page_records), 0)::BIGINT AS record_count,
       CASE WHEN count(tries) = 0 THEN 'not_scanned' WHEN good_pages = 0 THEN 'failed'
            WHEN failed_pages > 0 THEN 'incomplete' WHEN record_count = 0 THEN 'no_data'
            ELSE 'loaded' END AS outcome
FROM expected LEFT JOIN pages USING (run_at, entity, tenant)
GROUP BY run_at, entity, tenant
"""

BATCH_SIZES = f"""
WITH {LANDED_RECORDS}
SELECT entity, tenant, count(*) AS responses, sum({_RECORD_COUNT})::BIGINT AS record_count,
       sum(strlen(body))::BIGINT AS total_bytes, max(strlen(body)) AS largest_bytes,
       if(record_count > 0, greatest(1, 16000000 * record_count // total_bytes), NULL)
           AS rows_per_batch
FROM responses
WHERE items IS NOT NULL
GROUP BY entity, tenant
"""

FETCH_TIME_MODEL = """
WITH points AS (
    SELECT entity, strlen(body) / 1000 AS x, elapsed_ms AS y
    FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL AND elapsed_ms IS NOT NULL
),
lines AS (
    SELECT entity, if(min(x) = max(x), 0, regr_slope(y, x)) AS ms_per_kb,
           avg(y) - ms_per_kb * avg(x) AS base_ms
    FROM points GROUP BY entity
)
SELECT entity, count(*) AS responses, base_ms, ms_per_kb,
       sqrt(avg(pow(y - base_ms - ms_per_kb * x, 2))) AS rmse_ms
FROM points JOIN lines USING (entity)
GROUP BY ALL
"""

POLL_OVERLAP = f"""
WITH marked AS (
    SELECT poll_at, {HAS_KEY} AS keyed,
           row_number() OVER (PARTITION BY installationid, id ORDER BY poll_at) = 1 AS new_record,
           row_number() OVER (
               PARTITION BY installationid, id, apilastchangedate ORDER BY poll_at
           ) = 1 AS new_version
    FROM transaction_polls
)
SELECT poll_at, count(*) AS rows_extracted, count(*) FILTER (NOT keyed) AS keyless_rows,
       count(*) FILTER (keyed AND new_record) AS new_records,
       count(*) FILTER (keyed AND new_version) AS new_versions,
       count(*) FILTER (keyed AND NOT new_version) AS reread_rows,
       reread_rows / rows_extracted AS reread_share
FROM marked
GROUP BY poll_at
"""

TENANT_FRESHNESS = """
WITH gaps AS (
    SELECT installationid, poll_at, max(apilastchangedate) AS changed_at,
           epoch(coalesce(
               lead(poll_at) OVER (PARTITION BY installationid ORDER BY poll_at),
               max(poll_at) OVER ()
           ) - poll_at) / 3600 AS gap_hours
    FROM transaction_polls
    GROUP BY installationid, poll_at
)
SELECT installationid, count(*) AS poll_count, max(poll_at) AS last_poll_at,
       max(changed_at) AS newest_change_at, max(gap_hours) AS longest_gap_hours,
       count(*) FILTER (gap_hours > 48) AS long_gaps
FROM gaps
WHERE installationid IS NOT NULL
GROUP BY installationid
"""

LOOKBACK_CUTOFF = """
SELECT poll_at, strftime(cutoff, '%Y-%m-%d %H:%M:%S') AS sql_cutoff,
       strftime(cutoff, '%Y-%m-%dT%H:%M:%S.%f') AS odata_cutoff, count(*) AS row_count,
       count(*) FILTER (apicreatedate >= cutoff AND coalesce(apilastchangedate < cutoff, true))
           AS only_created,
       count(*) FILTER (coalesce(greatest(apicreatedate, apilastchangedate) < cutoff, true))
           AS too_old
FROM (SELECT *, poll_at - INTERVAL 2 DAY AS cutoff FROM transaction_polls)
GROUP BY ALL
"""

TENANT_CLOCK_LEADS = """
SELECT installationid, count(apilastchangedate) AS dated_rows,
       count(*) FILTER (apilastchangedate > poll_at) AS future_rows,
       max(epoch(apilastchangedate - poll_at)) / 3600 AS lead_hours
FROM transaction_polls
WHERE installationid IS NOT NULL
GROUP BY installationid
HAVING future_rows > 0
"""

OUT_OF_ORDER_VERSIONS = f"""
WITH arrivals AS (
    SELECT installationid, id, apilastchangedate, min(seq) AS seq
    FROM transaction_polls
    WHERE {HAS_KEY}
    GROUP BY ALL
)
SELECT *, max(apilastchangedate) OVER (PARTITION BY installationid, id ORDER BY seq) AS overtaken_by
FROM arrivals
QUALIFY overtaken_by > apilastchangedate
"""

EXACT_HEAVY_TENANTS = """
SELECT installationid, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM transaction_polls
WHERE installationid IS NOT NULL
GROUP BY installationid
QUALIFY estimated_rows >= 0.015 * total_rows
"""

EXACT_KEY_COUNTS = f"""
WITH keyed AS (SELECT *, poll_at::DATE AS day FROM transaction_polls WHERE {HAS_KEY})
SELECT poll_date, count(*) FILTER (day = poll_date) AS row_count,
       count(DISTINCT (installationid, id)) FILTER (day = poll_date) AS records_day,
       count(DISTINCT (installationid, id)) AS records_so_far,
       count(DISTINCT (installationid, id, apilastchangedate)) AS versions_so_far
FROM (SELECT DISTINCT day AS poll_date FROM keyed) JOIN keyed ON day <= poll_date
GROUP BY poll_date
"""

SORTED_LAGS = f"""
SELECT installationid, list(lag ORDER BY lag) AS lags
FROM (
    SELECT installationid, floor(epoch(min(poll_at) - apilastchangedate))::BIGINT AS lag
    FROM transaction_polls
    WHERE {HAS_KEY} AND apilastchangedate IS NOT NULL
    GROUP BY installationid, id, apilastchangedate
)
GROUP BY installationid
"""

EXACT_KNOWN_VERSIONS = f"""
SELECT installationid, id, apilastchangedate, min(poll_at) < {RUN_AT} AS known
FROM transaction_polls
WHERE {HAS_KEY} AND apilastchangedate IS NOT NULL
GROUP BY installationid, id, apilastchangedate
HAVING max(poll_at) >= {RUN_AT}
"""

MEAN_VOLUME_FORECAST = """
WITH training AS (SELECT * FROM transaction_polls WHERE poll_at < TIMESTAMP '2025-03-08'),
means AS (
    SELECT installationid, count(*) / (SELECT count(DISTINCT poll_at) FROM training) AS mean_rows
    FROM training WHERE installationid IS NOT NULL GROUP BY installationid
),
later AS (SELECT DISTINCT poll_at FROM transaction_polls WHERE poll_at >= TIMESTAMP '2025-03-08')
SELECT installationid, poll_at, count(seq) AS actual_rows, mean_rows AS predicted_rows
FROM (FROM means, later) LEFT JOIN transaction_polls USING (installationid, poll_at)
GROUP BY installationid, poll_at, mean_rows
"""

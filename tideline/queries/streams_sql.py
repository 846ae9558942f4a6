"""DuckDB batch queries that reproduce the final tables of :mod:`tideline.queries.streams`."""

from tideline.queries.dataset_sql import HAS_KEY, LANDED_RECORDS, MIN_TIMESTAMP

STREAM_HISTORY = f"""
SELECT installationid, id, apilastchangedate, apicreatedate, invoiceid, patientid,
       item.code AS item_code, item.category AS item_category, quantity, amount, note,
       poll_at AS loaded_at
FROM transaction_polls
WHERE {HAS_KEY}
QUALIFY seq = min(seq) OVER (PARTITION BY installationid, id, apilastchangedate)
"""

STREAM_INSERT_ONLY = f"""
SELECT installationid, id, seq, apilastchangedate, amount,
       poll_at >= TIMESTAMP '2025-03-01' AS streamed
FROM transaction_polls
WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY installationid, id ORDER BY streamed, seq) = 1
"""

STREAM_CURRENT = """
SELECT * EXCLUDE (seq, poll_at)
FROM pet_polls
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, chip_code IS NULL, seq
) = 1
"""

STREAM_PAGES = f"""
WITH {LANDED_RECORDS}
SELECT installationid, id, apilastchangedate, apicreatedate, item ->> '$.InvoiceId' AS invoiceid,
       item ->> '$.PatientId' AS patientid, item ->> '$.Item.Code' AS item_code,
       item ->> '$.Item.Category' AS item_category,
       TRY_CAST(item ->> '$.Quantity' AS DOUBLE) AS quantity,
       TRY_CAST(item ->> '$.Amount' AS DECIMAL(12, 2)) AS amount, item ->> '$.Note' AS note,
       response_id
FROM records
WHERE entity = 'Transactions' AND {HAS_KEY} AND apiremoveddate IS NULL
QUALIFY row_number() OVER (
    PARTITION BY installationid, id, apilastchangedate ORDER BY response_id, array_index
) = 1
"""

STREAM_DEDUP = f"""
SELECT DISTINCT installationid, id, apilastchangedate
FROM transaction_polls
WHERE {HAS_KEY} AND apilastchangedate BETWEEN poll_at - INTERVAL 2 DAY AND poll_at
"""

STREAM_CHANGE_FEED = f"""
WITH events AS (
    SELECT *, max(coalesce(updated_at, {MIN_TIMESTAMP})) OVER (
        PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held
    FROM pet_polls
    QUALIFY held IS NULL OR updated_at > held
)
SELECT seq, id, if(held IS NULL, 'insert', 'update') AS change_kind, updated_at, plan_code,
       lag(updated_at) OVER arrival AS previous_updated_at,
       lag(plan_code) OVER arrival AS previous_plan_code
FROM events
WINDOW arrival AS (PARTITION BY id ORDER BY seq)
"""

STREAM_FETCH_HEALTH = """
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, entity, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(elapsed_ms) AS slowest_ms
FROM api_pages
GROUP BY ALL
"""

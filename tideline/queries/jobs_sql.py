"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.jobs`."""

from tideline.queries.dataset_sql import (
    CLAIM_TIEBREAKERS,
    HAS_KEY,
    IS_RECENT,
    LANDED_RECORDS,
    LISTED_TENANTS,
    MIN_TIMESTAMP,
    RUN_AT,
)

SYNC_CURRENT = f"""
SELECT * EXCLUDE (extracted)
FROM (
    SELECT *, false AS extracted FROM wh_claims
    UNION ALL BY NAME
    SELECT *, true AS extracted FROM db_claims WHERE {IS_RECENT}
)
QUALIFY id IS NULL OR NOT bool_or(extracted) OVER () OR row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted DESC, {CLAIM_TIEBREAKERS}
) = 1
"""

SYNC_CURRENT_TWICE = f"""
SELECT * EXCLUDE (precedence)
FROM (
    SELECT *, 1 AS precedence FROM wh_claims
    UNION ALL BY NAME
    SELECT *, {RUN_AT} AS loaded_at, 2 AS precedence FROM db_claims WHERE {IS_RECENT}
    UNION ALL BY NAME
    SELECT *, {RUN_AT} + INTERVAL 12 HOUR AS loaded_at, 0 AS precedence FROM db_claims_next
    WHERE greatest(inserted_at, updated_at) >= loaded_at - INTERVAL 2 DAY
)
QUALIFY id IS NULL OR count(loaded_at) OVER () = 0 OR row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, precedence DESC, {CLAIM_TIEBREAKERS}
) = 1
"""

LAND_API_PAGES = f"""
WITH RECURSIVE {LISTED_TENANTS}, {LANDED_RECORDS},
numbered AS (
    SELECT * EXCLUDE (items), len(items) AS sent, row_number() OVER (
        PARTITION BY scan_id, page_skip ORDER BY attempt, response_id
    )::INTEGER AS try_no
    FROM responses SEMI JOIN listed USING (run_at, tenant)
    WHERE EXISTS (
        FROM table_manifest WHERE source_kind = 'api' AND table_name = entity
        AND (load_mode, extract_mode) IN (('history', 'latest'), ('insert_only', 'all'))
    )
),
tried AS (
    FROM numbered WHERE try_no <= 7
    QUALIFY try_no <= min(if(http_status = 200, try_no, 7)) OVER (PARTITION BY scan_id, page_skip)
),
reached AS (
    SELECT DISTINCT scan_id, 0::BIGINT AS page_skip FROM tried
    UNION
    SELECT scan_id, page_skip + page_top FROM reached JOIN tried USING (scan_id, page_skip)
    WHERE sent = page_top AND sent > 0
)
SELECT response_id, scan_id, run_at, extract_mode, entity, tenant, page_skip, page_top, try_no,
       http_status, body
FROM tried SEMI JOIN reached USING (scan_id, page_skip)
"""

SYNC_INSERT_ONLY = """
SELECT * FROM wh_promo_claims
UNION ALL
SELECT * FROM db_promo_claims ANTI JOIN wh_promo_claims USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY promotion_id DESC NULLS LAST, claim_id DESC NULLS LAST, amount DESC NULLS LAST
) = 1
"""

SYNC_TABLES = f"""
WITH sides AS (
    SELECT 'Claims' AS table_name, id, true AS from_source, {IS_RECENT} AS recent FROM db_claims
    UNION ALL SELECT 'Claims', id, false, NULL FROM wh_claims
    UNION ALL SELECT 'Promo_Claims', id, true, NULL FROM db_promo_claims
    UNION ALL SELECT 'Promo_Claims', id, false, NULL FROM wh_promo_claims
    UNION ALL SELECT 'Pets', id, poll_at = {RUN_AT}, {IS_RECENT} FROM pet_polls
              WHERE poll_at <= {RUN_AT}
),
ids AS (
    SELECT spec_id, table_name, load_mode, id,
           count(*) FILTER (from_source AND (recent OR load_mode = 'insert_only')) AS extracted,
           count(*) FILTER (NOT from_source) AS held
    FROM table_manifest LEFT JOIN sides USING (table_name)
    WHERE source_kind = 'db'
    GROUP BY ALL
)
SELECT spec_id, table_name, load_mode,
       upper(table_name) || '_TEMP_PROD' AS staging_table,
       upper(table_name) || '_PROD' AS target_table,
       sum(extracted)::BIGINT AS rows_extracted,
       count(*) FILTER (extracted > 0 AND held = 0) AS new_ids,
       sum(held)::BIGINT AS rows_before,
       new_ids + CASE WHEN load_mode = 'current' AND rows_extracted > 0
                      THEN sum(if(id IS NULL, held, least(held, 1)))::BIGINT
                      ELSE rows_before END AS rows_after,
       if(rows_extracted = 0, 'no_data', 'loaded') AS outcome
FROM ids
GROUP BY spec_id, table_name, load_mode
"""

_ACCEPTED_RECORDS = f"""
{LISTED_TENANTS}, {LANDED_RECORDS},
kept AS (
    SELECT * FROM records SEMI JOIN listed USING (run_at, tenant)
    WHERE {HAS_KEY} AND apiremoveddate IS NULL
      AND (extract_mode = 'all' OR extract_mode = 'latest' AND is_recent)
)
"""

INVOICE_COLUMNS = """
    installationid, id, apicreatedate, apilastchangedate, apiremoveddate,
    item ->> '$.ClientId', item ->> '$.Status', TRY_CAST(item ->> '$.Total' AS DECIMAL(12, 2)),
    item ->> '$.Payment.Kind', TRY_CAST(item ->> '$.Payment.Paid' AS DECIMAL(12, 2)),
    item ->> '$.Payment.Payer.City', TRY_CAST(item -> '$.Tags' AS VARCHAR[]),
    item ->> '$.Note', NULL
"""

_SAME_RECORD_KEY = "held.installationid = kept.installationid AND held.id = kept.id"
_SAME_VERSION = "held.apilastchangedate IS NOT DISTINCT FROM kept.apilastchangedate"

SYNC_HISTORY = f"""
WITH {_ACCEPTED_RECORDS}
SELECT * FROM wh_invoices
UNION ALL
SELECT {INVOICE_COLUMNS}
FROM kept ANTI JOIN wh_invoices held ON {_SAME_RECORD_KEY} AND {_SAME_VERSION}
WHERE entity = 'Invoices' AND extract_mode = 'latest' AND run_at = {RUN_AT}
QUALIFY row_number() OVER (
    PARTITION BY installationid, id, apilastchangedate ORDER BY response_id, array_index
) = 1
"""

BACKFILL = f"""
WITH {_ACCEPTED_RECORDS}
SELECT * FROM wh_invoices
UNION ALL
SELECT {INVOICE_COLUMNS}
FROM kept ANTI JOIN wh_invoices held ON {_SAME_RECORD_KEY}
WHERE entity = 'Invoices' AND extract_mode = 'all'
QUALIFY row_number() OVER (PARTITION BY installationid, id ORDER BY response_id, array_index) = 1
"""

SYNC_HISTORY_ENTITIES = f"""
WITH {_ACCEPTED_RECORDS}
SELECT entity, installationid, id, apilastchangedate, apicreatedate, item ->> '$.Name' AS name,
       run_at AS loaded_at
FROM kept
WHERE extract_mode = 'latest' AND entity IN (
    SELECT table_name FROM table_manifest WHERE source_kind = 'api' AND load_mode = 'history'
)
QUALIFY row_number() OVER (
    PARTITION BY entity, installationid, id, apilastchangedate
    ORDER BY run_at, response_id, array_index
) = 1
"""

# A backfill inserts only unseen record keys; a poll inserts only a version's first occurrence.
CAUGHT_UP_RECORDS = f"""
WITH {_ACCEPTED_RECORDS},
offered AS (
    SELECT * FROM kept
    WHERE entity = 'Invoices' AND (
        extract_mode = 'latest' OR NOT EXISTS (FROM wh_invoices held WHERE {_SAME_RECORD_KEY})
    )
    QUALIFY extract_mode = 'latest' OR row_number() OVER (
        PARTITION BY installationid, id ORDER BY run_at, extract_mode, response_id, array_index
    ) = 1
)
SELECT kept.*
FROM offered kept ANTI JOIN wh_invoices held ON {_SAME_RECORD_KEY} AND {_SAME_VERSION}
QUALIFY row_number() OVER (
    PARTITION BY installationid, id, apilastchangedate
    ORDER BY run_at, extract_mode, response_id, array_index
) = 1
"""

BACKFILL_THEN_SYNC = f"""
SELECT installationid, id, apilastchangedate, run_at, extract_mode, item ->> '$.Status' AS status,
       TRY_CAST(item ->> '$.Total' AS DECIMAL(12, 2)) AS total
FROM ({CAUGHT_UP_RECORDS})
"""

REPLAY_CURRENT_POLLS = f"""
WITH offers AS (
    SELECT id, poll_at, count(*) AS copies, max(coalesce(updated_at, {MIN_TIMESTAMP})) AS offer
    FROM pet_polls GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT max(offer) FROM offers o WHERE o.id = n.id AND o.poll_at < n.poll_at) AS held
    FROM offers n
)
SELECT poll_at, sum(copies)::BIGINT AS rows_extracted,
       count(*) FILTER (held IS NULL) AS ids_inserted,
       count(*) FILTER (offer > held) AS ids_updated,
       count(*) FILTER (offer = held) AS ids_unchanged,
       count(*) FILTER (offer < held) AS ids_stale,
       (SELECT count(DISTINCT id) FROM offers o WHERE o.poll_at <= compared.poll_at) AS target_rows
FROM compared
GROUP BY poll_at
"""

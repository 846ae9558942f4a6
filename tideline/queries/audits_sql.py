"""DuckDB reference queries for :mod:`tideline.queries.audits`."""

from tideline.queries.dataset_sql import (
    CLAIM_TIEBREAKERS,
    HAS_KEY,
    LANDED_RECORDS,
    MIN_TIMESTAMP,
    RUN_AT,
)

_SHARED_COLUMNS = "user_id pet_id clinic_id status amount service_date note paid_at inserted_at updated_at"
_DIFFERING_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in _SHARED_COLUMNS.split()
)
_CLAIM_PAIRS = f"""
newest AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies
    FROM wh_claims
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {CLAIM_TIEBREAKERS}
    ) = 1
),
pairs AS (
    SELECT coalesce(s.id, t.id) AS id, s.id IS NOT NULL AS in_source, coalesce(copies, 0) AS copies,
           s.updated_at AS source_updated_at, t.updated_at AS target_updated_at, s.status, s.amount,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
    FROM db_claims s FULL JOIN newest t ON s.id = t.id
)
"""

RECONCILE_CURRENT = f"""
WITH {_CLAIM_PAIRS}
SELECT id,
       CASE WHEN copies = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN source_updated_at > coalesce(target_updated_at, {MIN_TIMESTAMP}) THEN 'stale'
            WHEN target_updated_at > coalesce(source_updated_at, {MIN_TIMESTAMP}) THEN 'ahead'
            WHEN differing <> '' THEN 'differs' END AS finding,
       source_updated_at, target_updated_at,
       if(in_source AND copies > 0, differing, NULL) AS changed_columns
FROM pairs
WHERE finding IS NOT NULL
"""

REPAIR_CURRENT = f"""
WITH {_CLAIM_PAIRS}
SELECT id,
       CASE WHEN copies = 0 THEN 'insert' WHEN in_source THEN 'update' ELSE 'delete' END AS repair,
       copies AS rows_replaced, status, amount, source_updated_at AS updated_at
FROM pairs
WHERE copies <> 1 OR NOT in_source OR differing <> ''
"""

# Checksums are omitted because their format is specific to this library.
KEY_RANGE_AGREEMENT = """
WITH balances AS (
    SELECT id, count(*) FILTER (in_source) AS sourced, count(*) FILTER (NOT in_source) AS held
    FROM (
        SELECT id, updated_at, status, amount, true AS in_source FROM db_claims
        UNION ALL
        SELECT id, updated_at, status, amount, false FROM wh_claims WHERE id IS NOT NULL
    )
    GROUP BY id, updated_at, status, amount
)
SELECT id - (id % 100 + 100) % 100 AS range_start, sum(sourced)::BIGINT AS source_rows,
       sum(held)::BIGINT AS target_rows, bool_and(sourced = held) AS in_sync
FROM balances
GROUP BY ALL
"""

RECONCILE_TENANTS = f"""
WITH live AS (
    SELECT installationid, id, max(coalesce(apilastchangedate, {MIN_TIMESTAMP})) AS theirs
    FROM api_invoices WHERE {HAS_KEY} GROUP BY ALL HAVING count(apiremoveddate) = 0
),
held AS (
    SELECT installationid, id, max(coalesce(apilastchangedate, {MIN_TIMESTAMP})) AS ours
    FROM wh_invoices WHERE {HAS_KEY} GROUP BY ALL
)
SELECT installationid, count(theirs) AS live_records, count(ours) AS held_records,
       count(*) FILTER (ours IS NULL) AS missing_records,
       count(*) FILTER (theirs > ours) AS behind_records,
       count(*) FILTER (theirs IS NULL) AS surplus_records,
       count(*) FILTER (theirs <= ours) / nullif(count(theirs), 0) AS coverage
FROM live FULL JOIN held USING (installationid, id)
GROUP BY installationid
"""

LOOKBACK_COVERAGE = f"""
WITH claims AS (
    SELECT greatest(inserted_at, updated_at) AS touched_at, NOT EXISTS (
        FROM wh_claims t
        WHERE t.id = s.id AND coalesce(t.updated_at, {MIN_TIMESTAMP}) >= coalesce(s.updated_at, {MIN_TIMESTAMP})
    ) AS pending
    FROM db_claims s
),
windows AS (
    SELECT days, pending, coalesce(touched_at >= {RUN_AT} - to_days(days::INTEGER), false) AS inside
    FROM generate_series(1, 30) lookbacks(days) LEFT JOIN claims ON true
)
SELECT days::INTEGER AS lookback_days, count(*) FILTER (inside) AS rows_extracted,
       count(*) FILTER (pending AND inside) AS pending_caught,
       count(*) FILTER (pending AND NOT inside) AS pending_missed
FROM windows
GROUP BY days
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           max(length({name}::VARCHAR)) FILTER (typeof({name}) = 'VARCHAR')::INTEGER AS max_length
    FROM {table}
    """
    for side, table, names in [
        ("source", "db_claims", f"id {_SHARED_COLUMNS} tier flagged line_codes"),
        ("target", "wh_claims", f"id {_SHARED_COLUMNS} legacy_ref"),
    ]
    for name in names.split()
)

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'wh_invoices' AS target_table, installationid, id, apilastchangedate, count(*) AS copies,
           count(DISTINCT whole) AS variants,
           installationid IS NULL OR id IS NULL OR apilastchangedate IS NULL AS null_key
    FROM wh_invoices whole GROUP BY installationid, id, apilastchangedate
    UNION ALL
    SELECT 'wh_claims', NULL, id::VARCHAR, NULL, count(*), count(DISTINCT whole), id IS NULL
    FROM wh_claims whole GROUP BY id
    UNION ALL
    SELECT 'wh_promo_claims', NULL, id::VARCHAR, NULL, count(*), count(DISTINCT whole), id IS NULL
    FROM wh_promo_claims whole GROUP BY id
)
WHERE copies > 1 OR null_key
"""

AMBIGUOUS_KEYS = f"""
SELECT lower(trim(polls.installationid)) AS installationid, lower(trim(polls.id)) AS id,
       count(DISTINCT (polls.installationid, polls.id)) AS spellings, count(*) AS row_count
FROM transaction_polls polls
WHERE {HAS_KEY}
GROUP BY 1, 2
HAVING spellings > 1
"""

SILENT_CHANGES = f"""
WITH contents AS (
    SELECT *, to_json((invoiceid, patientid, item, quantity, amount, note))::VARCHAR AS content
    FROM transaction_polls
    WHERE {HAS_KEY}
),
compared AS (
    SELECT *, content <> first(content) OVER (
        PARTITION BY installationid, id, apilastchangedate ORDER BY seq
    ) AS differs
    FROM contents
)
SELECT installationid, id, apilastchangedate, count(*) AS sightings,
       count(DISTINCT content) AS variants, first(amount ORDER BY seq) AS kept_amount,
       last(amount ORDER BY seq) AS latest_amount,
       first(poll_at ORDER BY seq) FILTER (differs) AS noticed_at
FROM compared
GROUP BY ALL
HAVING variants > 1
"""

PAGING_REPEATS = f"""
WITH {LANDED_RECORDS}
SELECT scan_id, id, count(*) AS copies, count(DISTINCT page_skip) AS pages,
       min(page_skip + array_index) AS first_record_no,
       max(page_skip + array_index) AS last_record_no
FROM records
WHERE id IS NOT NULL AND response_id IN (
    SELECT min(response_id) FROM responses WHERE items IS NOT NULL GROUP BY scan_id, page_skip
)
GROUP BY ALL
HAVING copies > 1
"""

ORPHAN_REFERENCES = """
SELECT 'promo_claim' AS link_name, NULL::VARCHAR AS installationid, claim_id::VARCHAR AS parent_id,
       count(*) AS child_rows,
       if(claim_id IN (SELECT id FROM db_claims), 'not_loaded', 'unknown') AS finding
FROM wh_promo_claims child
WHERE claim_id IS NOT NULL AND NOT EXISTS (FROM wh_claims parent WHERE parent.id = child.claim_id)
GROUP BY claim_id
UNION ALL
SELECT 'transaction_invoice', installationid, invoiceid, count(*), (
    SELECT CASE WHEN count(*) = 0 THEN 'unknown'
                WHEN count(apiremoveddate) > 0 THEN 'removed' ELSE 'not_loaded' END
    FROM api_invoices parent
    WHERE parent.installationid = child.installationid AND parent.id = child.invoiceid
)
FROM transaction_polls child
WHERE installationid IS NOT NULL AND invoiceid IS NOT NULL AND NOT EXISTS (
    FROM wh_invoices parent
    WHERE parent.installationid = child.installationid AND parent.id = child.invoiceid
)
GROUP BY installationid, invoiceid
"""

"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.history`."""

from tideline.queries.dataset_sql import HAS_KEY

_VERSIONS = f"""
chosen AS (
    SELECT *, count(*) OVER (PARTITION BY installationid, id, apilastchangedate) AS copies
    FROM wh_invoices
    WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY installationid, id, apilastchangedate
        ORDER BY total DESC NULLS LAST, status DESC NULLS LAST, payment_paid DESC NULLS LAST,
                 note DESC NULLS LAST
    ) = 1
),
versions AS (
    SELECT *, row_number() OVER by_age AS version_no,
           lead(apilastchangedate) OVER by_age AS valid_to
    FROM chosen
    WINDOW by_age AS (PARTITION BY installationid, id ORDER BY apilastchangedate NULLS FIRST)
)
"""

HISTORY_CURRENT = f"""
WITH {_VERSIONS}
SELECT installationid, id, apilastchangedate, status, total, version_no AS version_count,
       min(apilastchangedate) OVER (PARTITION BY installationid, id) AS first_changed_at
FROM versions
QUALIFY valid_to IS NULL
"""

HISTORY_INTERVALS = f"""
WITH {_VERSIONS}
SELECT installationid, id, version_no, apilastchangedate AS valid_from, valid_to,
       valid_to IS NULL AS is_current, status, total
FROM versions
"""

HISTORY_SNAPSHOTS = f"""
WITH {_VERSIONS}
SELECT snapshot_at, installationid, id, apilastchangedate, status, total
FROM versions,
     unnest(['2025-01-01', '2025-02-01', '2025-03-01']::TIMESTAMP[]) times(snapshot_at)
WHERE apilastchangedate <= snapshot_at AND coalesce(snapshot_at < valid_to, true)
"""

HISTORY_CHANGES = f"""
WITH {_VERSIONS},
cells AS (
    SELECT installationid, id, version_no, apilastchangedate AS changed_at,
           unnest(['total', 'status', 'payment_paid', 'note']) AS column_name,
           unnest([total::VARCHAR, status, payment_paid::VARCHAR, note]) AS content
    FROM versions
)
SELECT installationid, id, changed_at, column_name,
       lag(content) OVER (
           PARTITION BY installationid, id, column_name ORDER BY version_no
       ) AS old_value,
       content AS new_value
FROM cells
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
"""

HISTORY_COMPACT = f"""
WITH {_VERSIONS} SELECT installationid, id, apilastchangedate, status, total, copies FROM versions
"""

HISTORY_AS_OF_JOIN = f"""
WITH {_VERSIONS},
transactions AS (
    SELECT installationid, id, apilastchangedate, invoiceid, amount
    FROM transaction_polls
    WHERE {HAS_KEY} AND apilastchangedate IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY installationid, id, apilastchangedate)
)
SELECT t.*, v.apilastchangedate AS invoice_changed_at, v.status AS invoice_status,
       v.total AS invoice_total
FROM transactions t LEFT JOIN versions v
  ON v.installationid = t.installationid AND v.id = t.invoiceid
 AND v.apilastchangedate <= t.apilastchangedate
 AND t.apilastchangedate < coalesce(v.valid_to, TIMESTAMP 'infinity')
"""

APPLY_SOURCE_REMOVALS = f"""
WITH held AS (
    SELECT installationid, id, count(*) AS held_rows, max(apilastchangedate) AS last_changed_at
    FROM wh_invoices WHERE {HAS_KEY} GROUP BY ALL
),
exported AS (
    SELECT installationid, id, min(apiremoveddate) AS removed_at, true AS found
    FROM api_invoices GROUP BY ALL
)
SELECT installationid, id, if(found, 'removed', 'vanished') AS reason, removed_at, held_rows,
       last_changed_at
FROM held LEFT JOIN exported USING (installationid, id)
WHERE found IS NULL OR removed_at IS NOT NULL
"""

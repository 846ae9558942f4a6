"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.merges`."""

from tideline.queries.dataset_sql import CLAIM_TIEBREAKERS, RUN_AT

MERGE_BY_ID = """
SELECT *, false AS inserted FROM wh_promo_claims
UNION ALL
SELECT *, true FROM db_promo_claims ANTI JOIN wh_promo_claims USING (id)
"""

MERGE_BY_TENANT_ID = """
SELECT installationid, id, apilastchangedate, status, total, false AS inserted FROM wh_invoices
UNION ALL
SELECT installationid, id, apilastchangedate, status, total, true
FROM api_invoices ANTI JOIN wh_invoices USING (installationid, id)
WHERE apiremoveddate IS NULL
"""

MERGE_BY_VERSION = """
SELECT id, updated_at, status, amount, false AS inserted FROM wh_claims
UNION ALL
SELECT id, updated_at, status, amount, true
FROM db_claims ANTI JOIN wh_claims USING (id, updated_at)
"""

MERGE_BY_TENANT_VERSION = f"""
SELECT seq, installationid, id, apilastchangedate, invoiceid, amount
FROM (SELECT * FROM transaction_polls WHERE poll_at >= {RUN_AT})
ANTI JOIN (SELECT * FROM transaction_polls WHERE poll_at < {RUN_AT})
USING (installationid, id, apilastchangedate)
"""

DELETE_SUPERSEDED = """
SELECT id, updated_at, status, amount
FROM wh_claims claim
WHERE id IS NULL OR updated_at IS NULL OR 1 = (
    SELECT count(*) FROM wh_claims rival
    WHERE rival.id = claim.id AND coalesce(rival.updated_at >= claim.updated_at, true)
)
"""

KEEP_LATEST = f"""
SELECT * FROM wh_claims
QUALIFY id IS NULL
     OR row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {CLAIM_TIEBREAKERS}) = 1
"""

RANK_VERSIONS = """
SELECT seq, id, updated_at, poll_at,
       row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, seq) AS version_rank
FROM pet_polls
"""

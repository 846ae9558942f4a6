"""Shared DuckDB SQL fragments. Each export is available as a view of the same name."""

RUN_AT = "TIMESTAMP '2025-03-15'"
IS_RECENT = (
    "(inserted_at >= TIMESTAMP '2025-03-13' OR updated_at >= TIMESTAMP '2025-03-13')"
)
HAS_KEY = "installationid IS NOT NULL AND id IS NOT NULL"
MIN_TIMESTAMP = "TIMESTAMP '-infinity'"

# Sort order that breaks ties between claims with the same id and version.
CLAIM_TIEBREAKERS = """
    user_id DESC NULLS LAST, pet_id DESC NULLS LAST, clinic_id DESC NULLS LAST,
    status DESC NULLS LAST, amount DESC NULLS LAST, service_date DESC NULLS LAST,
    note DESC NULLS LAST, paid_at DESC NULLS LAST, inserted_at DESC NULLS LAST,
    legacy_ref DESC NULLS LAST
"""

LISTED_TENANTS = """
listed AS (
    SELECT run_at, item ->> '$.InstallationId' AS tenant, count(*) AS mentions
    FROM (
        SELECT run_at, unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS item
        FROM installation_lists
    )
    WHERE (item ->> '$.InstallationId') IS NOT NULL
    GROUP BY ALL
)
"""

# `responses.items` is null for failed or malformed responses; `records` has a row per JSON object.
LANDED_RECORDS = """
responses AS (
    SELECT * EXCLUDE (document),
           CASE WHEN http_status = 200 AND json_type(document, '$.value') = 'ARRAY'
                THEN json_extract(document, '$.value[*]') END AS items
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM api_pages)
),
elements AS (
    SELECT * EXCLUDE (body, items), unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS array_index
    FROM responses
),
records AS (
    SELECT *,
           item ->> '$.InstallationId' AS installationid,
           item ->> '$.Id' AS id,
           TRY_CAST(item ->> '$.APICreateDate' AS TIMESTAMP) AS apicreatedate,
           TRY_CAST(item ->> '$.APILastChangeDate' AS TIMESTAMP) AS apilastchangedate,
           TRY_CAST(item ->> '$.APIRemovedDate' AS TIMESTAMP) AS apiremoveddate,
           greatest(apicreatedate, apilastchangedate) >= run_at - INTERVAL 2 DAY AS is_recent
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
"""

# Requires WITH RECURSIVE. `fields` has one row per flattened field of a record.
LANDED_FIELDS = f"""
{LANDED_RECORDS},
nodes AS (
    SELECT response_id, array_index, run_at, entity, tenant, NULL::VARCHAR AS path, item AS value
    FROM records
    UNION ALL
    SELECT response_id, array_index, run_at, entity, tenant, concat_ws('.', path, name),
           json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM nodes WHERE json_type(value) = 'OBJECT')
),
fields AS (
    SELECT *, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
                                    ELSE 'number' END AS kind
    FROM nodes
    WHERE json_type(value) <> 'OBJECT'
)
"""

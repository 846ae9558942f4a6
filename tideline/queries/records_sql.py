"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.records`."""

from tideline.queries.dataset_sql import LANDED_FIELDS, LANDED_RECORDS

NORMALIZE_RECORDS = """
SELECT installationid AS "INSTALLATIONID", id AS "ID", apicreatedate AS "APICREATEDATE",
       apilastchangedate AS "APILASTCHANGEDATE", apiremoveddate AS "APIREMOVEDDATE",
       clientid AS "CLIENTID", status AS "STATUS", total AS "TOTAL",
       payment.kind AS "PAYMENT_KIND", payment.paid AS "PAYMENT_PAID",
       payment.payer.city AS "PAYMENT_PAYER_CITY", tags AS "TAGS", note AS "NOTE",
       NULL::VARCHAR AS "LEGACY_REF"
FROM api_invoices
"""

UNWRAP_ENVELOPE = f"""
WITH {LANDED_RECORDS}
SELECT response_id, array_index, entity, tenant, installationid, id, apicreatedate,
       apilastchangedate, apiremoveddate
FROM records
"""

FLATTEN_RECORDS = f"""
WITH RECURSIVE {LANDED_FIELDS}
SELECT response_id, array_index, path AS field_path, kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
       CASE WHEN kind = 'array' THEN json_array_length(value)::INTEGER END AS array_length
FROM fields
"""

UNION_BATCHES = f"""
WITH {LANDED_RECORDS}
SELECT response_id, array_index, installationid, id, item ->> '$.Name' AS name,
       item ->> '$.Email' AS email, item ->> '$.Address.City' AS address_city,
       coalesce(item ->> '$.Address.PostCode', item ->> '$.Address.Postcode') AS address_postcode,
       TRY_CAST(item ->> '$.Balance' AS DECIMAL(12, 2)) AS balance,
       TRY_CAST(item ->> '$.Consent.Mail' AS BOOLEAN) AS consent_mail
FROM records
WHERE entity = 'Clients'
"""

VALIDATE_RECORDS = rf"""
WITH {LANDED_RECORDS},
checked AS (
    SELECT response_id, array_index, entity, tenant, CASE
        WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN (item ->> '$.InstallationId') IS NULL THEN 'no_tenant'
        WHEN (item ->> '$.Id') IS NULL THEN 'no_id'
        WHEN (item ->> '$.InstallationId') <> tenant THEN 'wrong_tenant'
        WHEN list_bool_or([
            NOT regexp_full_match(sent, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            OR TRY_CAST(sent AS TIMESTAMP) IS NULL
            FOR sent IN (item ->> ['$.APICreateDate', '$.APILastChangeDate', '$.APIRemovedDate'])
            IF sent IS NOT NULL
        ]) THEN 'bad_date'
        WHEN list_bool_or([
            json_type(sent) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND NOT regexp_full_match(sent ->> '$', '-?\d+(\.\d+)?')
            FOR sent IN json_extract(item, ['$.Total', '$.Amount', '$.Price', '$.Balance'])
        ]) THEN 'bad_number'
    END AS reason
    FROM elements
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

TIMESTAMPS_TO_STRINGS = """
SELECT id, service_date, note,
       strftime(paid_at, '%Y-%m-%d %H:%M:%S.%f') AS paid_at,
       strftime(inserted_at, '%Y-%m-%d %H:%M:%S.%f') AS inserted_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at
FROM db_claims
"""

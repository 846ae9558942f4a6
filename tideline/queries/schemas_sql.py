"""DuckDB SQL equivalents of the queries in :mod:`tideline.queries.schemas`."""

from tideline.queries.dataset_sql import CLAIM_TIEBREAKERS, IS_RECENT, LANDED_FIELDS

_CATALOGS = """
source AS (
    SELECT *, CASE
        WHEN data_type = 'ARRAY' THEN 'ARRAY'
        WHEN 'int' IN (udt_name[1:3], udt_name[2:4]) THEN 'INTEGER'
        WHEN (suffix(udt_name, 'text') OR udt_name = 'varchar' OR contains(udt_name, 'status'))
             AND character_maximum_length IS NOT NULL
            THEN format('VARCHAR ({})', character_maximum_length)
        WHEN udt_name = 'bool' THEN 'BOOLEAN'
        WHEN udt_name = 'timestamp' THEN 'TIMESTAMP'
        WHEN prefix(udt_name, 'float') THEN 'FLOAT'
        ELSE 'VARCHAR (10000)'
    END AS warehouse_type
    FROM column_catalog
    WHERE table_catalog = 'source'
),
live AS (SELECT * FROM source WHERE table_schema = 'public'),
held AS (SELECT * FROM column_catalog WHERE table_catalog = 'warehouse'),
missing AS (
    SELECT upper(live.table_name) || ending AS destination, live.table_name AS source_table,
           live.column_name, live.ordinal_position, ending
    FROM live, (VALUES ('_PROD'), ('_TEMP_PROD')) endings(ending), held
    WHERE held.table_name = upper(live.table_name) || ending
    GROUP BY ALL
    HAVING NOT bool_or(held.column_name = upper(live.column_name))
)
"""

CATALOG_SCAN = """
SELECT table_schema, table_name, column_name, upper(column_name) AS target_column,
       ordinal_position, data_type, character_maximum_length
FROM column_catalog
WHERE table_catalog = 'source'
  AND table_name IN (SELECT lower(table_name) FROM table_manifest WHERE source_kind = 'db')
"""

MAP_COLUMN_TYPES = f"""
WITH {_CATALOGS} SELECT table_schema, table_name, column_name, warehouse_type FROM source
"""

DETECT_NEW_COLUMNS = f"WITH {_CATALOGS} SELECT * EXCLUDE (ending) FROM missing"

RESOLVE_NEW_COLUMNS = f"""
WITH {_CATALOGS}
SELECT source_table, missing.column_name, destination, warehouse_type,
       'ALTER TABLE ' || destination || ' ADD ' || upper(missing.column_name) || ' '
       || warehouse_type AS ddl
FROM missing LEFT JOIN source
  ON source.table_name = lower(source_table) AND source.column_name = lower(missing.column_name)
WHERE ending = '_PROD'
QUALIFY row_number() OVER (
    PARTITION BY source_table, missing.column_name ORDER BY table_schema <> 'public', table_schema
) = 1
"""

CATALOG_TYPE_DRIFT = f"""
WITH {_CATALOGS}
SELECT live.table_name AS source_table, live.column_name, warehouse_type AS expected_type,
       held.data_type AS held_type, held.character_maximum_length AS held_length,
       CASE WHEN held_type <> split_part(expected_type, ' ', 1) THEN 'type'
            WHEN held_length < TRY_CAST(regexp_extract(expected_type, '[0-9]+') AS INTEGER)
                THEN 'too_short' END AS finding
FROM live JOIN held
  ON held.table_name = upper(live.table_name) || '_PROD'
 AND held.column_name = upper(live.column_name)
WHERE finding IS NOT NULL
"""

OBSERVED_COLUMNS = f"""
WITH RECURSIVE {LANDED_FIELDS}
SELECT entity, upper(path) AS column_name,
       count(DISTINCT (response_id, array_index)) AS record_count,
       count(DISTINCT (response_id, array_index)) FILTER (kind <> 'null') AS filled_count,
       count(DISTINCT tenant) AS tenant_count, min(run_at) AS first_run_at
FROM fields
WHERE upper(path) <> 'ODATA.ETAG'
GROUP BY ALL
"""

PAYLOAD_TYPE_DRIFT = f"""
WITH RECURSIVE {LANDED_FIELDS}
SELECT entity, upper(path) AS column_name, kind, count(*) AS value_count,
       count(DISTINCT tenant) AS tenant_count
FROM fields
WHERE kind <> 'null'
GROUP BY entity, upper(path), kind
QUALIFY count(*) OVER (PARTITION BY entity, upper(path)) > 1
"""

ADD_COLUMNS = f"SELECT * FROM wh_claims UNION ALL BY NAME SELECT * FROM db_claims WHERE {IS_RECENT}"

MERGE_WITH_NEW_COLUMNS = f"""
SELECT id, updated_at, status, amount, legacy_ref, tier, flagged, line_codes, origin
FROM (
    SELECT *, 'old' AS origin FROM wh_claims
    UNION ALL BY NAME
    SELECT *, 'staged' AS origin FROM db_claims
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, origin = 'old', {CLAIM_TIEBREAKERS}
) = 1
"""

OVERSIZE_VALUES = """
WITH texts AS (
    UNPIVOT (SELECT id, status, note, tier FROM db_claims)
    ON status, note, tier INTO NAME column_name VALUE content
),
limits AS (
    SELECT column_name AS held_name, min(character_maximum_length) AS held_length
    FROM column_catalog
    WHERE table_catalog = 'warehouse' AND table_name = 'CLAIMS_PROD'
    GROUP BY ALL
)
SELECT id, column_name, length(content)::INTEGER AS value_length,
       coalesce(held_length, 10000) AS max_length
FROM texts LEFT JOIN limits ON held_name = upper(column_name)
WHERE value_length > max_length
"""

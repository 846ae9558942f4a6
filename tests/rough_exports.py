"""Build a copy of the exports with synthetic hot keys and nulls for testing."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT_VERSION = datetime(2025, 3, 14, 1)
HOT_RECORD = {"installationid": "hot", "id": "1"}

# About a third of each table's rows get these values, and half of those also get HOT_VERSION.
HOT_VALUES = {
    "db_claims": {},
    "wh_claims": {"id": 1},
    "db_promo_claims": {"id": -7},
    "wh_promo_claims": {"claim_id": -7},
    "pet_polls": {"id": 1},
    "transaction_polls": {**HOT_RECORD, "invoiceid": "1"},
    "api_invoices": HOT_RECORD,
    "wh_invoices": HOT_RECORD,
    "api_pages": {"scan_id": 1},
    "installation_lists": {},
    "table_manifest": {},
    "column_catalog": {},
    "db_claims_next": {},
}
NULL_INJECTED_COLUMNS = {
    "updated_at",
    "apilastchangedate",
    "status",
    "amount",
    "total",
    "item",
    "http_status",
}


def write_dirty_exports(source: Path, target: Path) -> Path:
    rng = random.Random(1)
    for name, hot_values in HOT_VALUES.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            draw = rng.random()
            if draw < 1 / 3:
                row.update(hot_values)
            for column in row:
                if draw < 1 / 6 and column in ("updated_at", "apilastchangedate"):
                    row[column] = HOT_VERSION
                elif column in NULL_INJECTED_COLUMNS and rng.random() < 0.03:
                    row[column] = None
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return target

"""Replication configuration: load modes, table specs and the manifest that lists them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

LOOKBACK_DAYS = 2
PAGE_ROWS = 50_000
BATCH_BYTES = 16_000_000
LOADED_AT = "_LOADED_AT"
MANIFEST_SCHEMA = (
    "spec_id bigint, source_kind string, table_name string, load_mode string"
)

# Fields common to all API records.
COMMON_API_FIELDS = (
    "InstallationId string, Id string, APICreateDate timestamp_ntz, "
    "APILastChangeDate timestamp_ntz, APIRemovedDate timestamp_ntz"
)


class LoadMode(StrEnum):
    """Which record versions a target table retains for each key."""

    CURRENT = "current"
    HISTORY = "history"
    INSERT_ONLY = "insert_only"


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a replicated table. Columns are referenced by their warehouse names.

    ``evolve`` enables schema evolution; without it, an unknown column is an error.
    ``schema`` declares the fields of an API record, as DDL using the API's field names.
    """

    name: str
    mode: LoadMode
    keys: tuple[str, ...]
    version: str
    created: str
    removed: str | None = None
    evolve: bool = True
    schema: str | None = None
    spec_id: int | None = None

    @property
    def is_incremental(self) -> bool:
        """Whether a run reads only recent rows. Insert-only tables are read in full."""
        return self.mode is not LoadMode.INSERT_ONLY

    @property
    def match_keys(self) -> tuple[str, ...]:
        """The join keys used to check whether a row already exists in the target."""
        return (*self.keys, self.version) if self.is_incremental else self.keys

    @property
    def unique_keys(self) -> tuple[str, ...]:
        """The columns that should uniquely identify a target row."""
        return self.match_keys if self.mode is LoadMode.HISTORY else self.keys

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The source columns required by this load mode."""
        return (*self.match_keys, self.created) if self.is_incremental else self.keys

    def target_table(self, environment: str) -> str:
        return f"{self.name}_{environment}".upper()

    def staging_table(self, environment: str) -> str:
        return f"{self.name}_TEMP_{environment}".upper()


def database_table(
    name: str, mode: str = LoadMode.CURRENT, spec_id: int | None = None
) -> TableSpec:
    """Build the spec for a source database table, keyed by ``ID``, versioned by ``UPDATED_AT``."""
    return TableSpec(
        name, LoadMode(mode), ("ID",), "UPDATED_AT", "INSERTED_AT", spec_id=spec_id
    )


def api_entity(
    name: str,
    mode: str = LoadMode.HISTORY,
    fields: str | None = None,
    evolve: bool = False,
    spec_id: int | None = None,
) -> TableSpec:
    """Build the spec for an API entity. ``fields`` declares its entity-specific fields as DDL."""
    return TableSpec(
        name,
        LoadMode(mode),
        keys=("INSTALLATIONID", "ID"),
        version="APILASTCHANGEDATE",
        created="APICREATEDATE",
        removed="APIREMOVEDDATE",
        evolve=evolve,
        schema=f"{COMMON_API_FIELDS}, {fields}" if fields else COMMON_API_FIELDS,
        spec_id=spec_id,
    )


def database_specs(manifest: DataFrame) -> list[TableSpec]:
    """Return the specs for the database tables in the manifest."""
    return [
        database_table(entry.table_name, entry.load_mode, entry.spec_id)
        for entry in _collect_manifest_entries(manifest, "db")
    ]


def entity_specs(
    manifest: DataFrame, mode: LoadMode, fields: Mapping[str, str] | None = None
) -> list[TableSpec]:
    """Return one spec per manifest API entity loaded in ``mode``, with schema evolution enabled."""
    spec_ids = {
        entry.table_name: entry.spec_id
        for entry in _collect_manifest_entries(manifest, "api")
        if entry.load_mode == mode
    }
    return [
        api_entity(name, mode, (fields or {}).get(name), evolve=True, spec_id=spec_id)
        for name, spec_id in spec_ids.items()
    ]


def get_lookback_cutoff(run_at: datetime, days: int = LOOKBACK_DAYS) -> datetime:
    """Return the start of the lookback window, fixed per run so it cannot drift between pages."""
    return run_at - timedelta(days=days)


def format_run_id(run_at: datetime) -> str:
    """Format the run ID used in side tables and directory names."""
    return f"{run_at:%Y%m%dT%H%M%S}"


def _collect_manifest_entries(manifest: DataFrame, source_kind: str) -> list:
    """Collect the entries for ``source_kind``, sorted by spec ID.

    The manifest has one row per table, so it is small enough to collect to the driver.
    """
    entries = manifest.filter(col("source_kind") == source_kind).collect()
    return sorted(entries, key=lambda entry: entry.spec_id)

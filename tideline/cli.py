"""Command-line interface for the scheduled jobs: ``python -m tideline --config FILE COMMAND``."""

from __future__ import annotations

import argparse
import logging
import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tideline.errors import LoadFailedError
from tideline.monitoring.fetches import load_report
from tideline.operators.catalog import length_limits
from tideline.operators.filters import ExtractMode
from tideline.operators.normalize import uppercase_columns
from tideline.plans import api_sync, database_sync, maintenance
from tideline.plans.database_warehouse import sync_into_database
from tideline.plans.landing import ApiConfig, land_pages, land_tenant_list
from tideline.plans.targets import DatabaseTargets, ParquetTargets, Targets
from tideline.session import build_session, create_small_df
from tideline.sinks.jdbc import Upload
from tideline.sinks.warehouse import Warehouse
from tideline.sources.client import HttpTransport, RetryPolicy
from tideline.sources.jdbc import CATALOG_QUERY, LENGTHS_QUERY, Database
from tideline.sources.requests import plan_requests
from tideline.sources.tenants import tenant_list
from tideline.spec import (
    LOOKBACK_DAYS,
    MANIFEST_SCHEMA,
    PAGE_ROWS,
    LoadMode,
    TableSpec,
    database_specs,
    entity_specs,
    format_run_id,
)

log = logging.getLogger(__name__)

# Map JDBC options to the environment variables that supply them.
DATABASE_CREDENTIAL_ENV_VARS = {
    "user": "TIDELINE_DB_USER",
    "password": "TIDELINE_DB_PASSWORD",
}
TARGET_CREDENTIAL_ENV_VARS = {
    "user": "TIDELINE_TARGET_USER",
    "password": "TIDELINE_TARGET_PASSWORD",
}


@dataclass(frozen=True)
class Deployment:
    """The sources, tables and warehouse that a settings file describes; see ``example.toml``."""

    spark: SparkSession
    settings: dict

    @property
    def environment(self) -> str:
        return self.settings["environment"]

    @property
    def lookback_days(self) -> int:
        return self.settings.get("lookback_days", LOOKBACK_DAYS)

    @property
    def fields(self) -> dict[str, str]:
        return self.settings["api"].get("fields", {})

    @cached_property
    def warehouse(self) -> Warehouse:
        section = self.settings["warehouse"]
        return Warehouse(self.spark, section["database"], section["location"])

    @cached_property
    def database_targets(self) -> DatabaseTargets | None:
        """The relational warehouse targets, if configured. Side tables stay in Parquet."""
        if section := self.settings.get("target_database"):
            upload = Upload(**section.get("upload", {}))
            return DatabaseTargets(
                self._connect(section, TARGET_CREDENTIAL_ENV_VARS),
                self.warehouse,
                upload,
            )
        return None

    def api_targets(self, own_staging: bool = False) -> Targets:
        file_bytes = self.settings["warehouse"].get("file_bytes")
        return self.database_targets or ParquetTargets(
            self.warehouse, file_bytes, own_staging
        )

    @cached_property
    def manifest(self) -> DataFrame:
        entries = [
            {
                "source_kind": source_kind,
                "table_name": name,
                "load_mode": LoadMode(mode).value,
            }
            for source_kind, section in [("db", "database"), ("api", "api")]
            for mode, names in self.settings.get(section, {}).get("tables", {}).items()
            for name in names
        ]
        rows = [
            {"spec_id": spec_id, **entry}
            for spec_id, entry in enumerate(entries, start=1)
        ]
        return create_small_df(self.spark, rows, MANIFEST_SCHEMA)

    @cached_property
    def database(self) -> Database:
        return self._connect(self.settings["database"], DATABASE_CREDENTIAL_ENV_VARS)

    def sync_database(self, run_at: datetime) -> None:
        """Replicate all database tables."""
        if self.database_targets:
            self._sync_into_database(run_at)
            return
        database_sync.sync_tables(
            self.database,
            self.warehouse,
            self.manifest,
            self.environment,
            run_at,
            self.lookback_days,
        )

    def sync_api(self, run_at: datetime) -> None:
        """Poll the API for recent changes and append them to the history tables."""
        landing = self._land(LoadMode.HISTORY, run_at)
        entities = [spec.name for spec in entity_specs(self.manifest, LoadMode.HISTORY)]
        responses_df = landing.responses(entities, ExtractMode.LATEST, run_at)
        report_df = load_report(responses_df, landing.tenant_lists, entities)
        self.warehouse.record(
            f"LOAD_REPORT_{self.environment}", report_df, format_run_id(run_at)
        )
        api_sync.sync_entities(
            landing,
            self.warehouse,
            self.manifest,
            self.environment,
            run_at,
            self.lookback_days,
            self.fields,
            self.api_targets(),
        )

    def backfill(self, run_at: datetime) -> None:
        """Read the insert-only entities in full and add the records that their targets lack."""
        landing = self._land(LoadMode.INSERT_ONLY, run_at)
        targets = self.api_targets(own_staging=True)
        for spec in entity_specs(self.manifest, LoadMode.INSERT_ONLY, self.fields):
            api_sync.backfill(
                landing, self.warehouse, spec, self.environment, run_at, targets
            )

    def repair(self, table: str) -> None:
        """Make a current-mode table agree with a full read of its source, deletes included."""
        spec = _find_table_spec(table, database_specs(self.manifest), LoadMode.CURRENT)
        source_df = uppercase_columns(self.database.extract(spec, cutoff=None))
        target_table = spec.target_table(self.environment)
        with self.warehouse.staged(
            spec.staging_table(self.environment), source_df
        ) as staged_df:
            self.warehouse.widen(target_table, staged_df.schema)
            repairs_df = maintenance.repair_current(
                self.warehouse, target_table, staged_df, spec
            )
        log.info("repaired %d keys of %s", repairs_df.count(), target_table)

    def compact(self, table: str) -> None:
        """Rewrite an API entity's history with each version once, in files of even size."""
        spec = _find_table_spec(
            table, entity_specs(self.manifest, LoadMode.HISTORY), LoadMode.HISTORY
        )
        maintenance.compact_history(
            self.warehouse, spec.target_table(self.environment), spec
        )

    def _connect(self, section: dict, credential_env_vars: dict[str, str]) -> Database:
        options = dict(section.get("options", {}))
        for option, env_var in credential_env_vars.items():
            if env_var in os.environ:
                options[option] = os.environ[env_var]
        return Database(
            self.spark, section["url"], options, section.get("connections", 8)
        )

    def _sync_into_database(self, run_at: datetime) -> None:
        """Load tables sequentially, continuing past failures and raising them at the end."""
        targets, failures = self.database_targets, {}
        source_query = self.settings["database"].get("catalog_query", CATALOG_QUERY)
        target_query = self.settings["target_database"].get(
            "catalog_query", LENGTHS_QUERY
        )
        source_catalog = self.database.catalog(source_query)
        target_catalog = targets.database.catalog(target_query)
        for spec in database_specs(self.manifest):
            max_lengths = length_limits(
                target_catalog, spec.target_table(self.environment)
            )
            run_args = (spec, self.environment, run_at, self.lookback_days)
            try:
                sync_into_database(
                    self.database, targets, *run_args, source_catalog, max_lengths
                )
            except Exception as error:
                log.exception("loading %s failed", spec.name)
                failures[spec.name] = error
        if failures:
            raise LoadFailedError(failures)

    def _land(self, mode: LoadMode, run_at: datetime) -> api_sync.Landing:
        section = self.settings["api"]
        retry_policy = RetryPolicy(**section.get("retry", {}))
        api = ApiConfig(
            HttpTransport(section["url"]), retry_policy, section.get("connections", 8)
        )
        tenant_lists = land_tenant_list(api, self.warehouse, self.environment, run_at)
        planned_requests = plan_requests(
            tenant_list(tenant_lists),
            entity_specs(self.manifest, mode),
            page_rows=section.get("page_rows", PAGE_ROWS),
        )
        pages = land_pages(
            api,
            self.warehouse,
            planned_requests,
            self.environment,
            run_at,
            self.lookback_days,
        )
        return api_sync.Landing(pages, tenant_lists)


RUN_COMMANDS = {
    "sync-database": Deployment.sync_database,
    "sync-api": Deployment.sync_api,
    "backfill": Deployment.backfill,
}
TABLE_COMMANDS = {"repair": Deployment.repair, "compact": Deployment.compact}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    settings = tomllib.loads(args.config.read_text(encoding="utf-8"))
    # Use the Hive metastore so that warehouse tables persist after the process exits.
    spark = SparkSession.getActiveSession() or build_session(
        f"tideline {args.command}", settings={"spark.sql.catalogImplementation": "hive"}
    )
    deployment = Deployment(spark, settings)
    if args.command in RUN_COMMANDS:
        RUN_COMMANDS[args.command](deployment, args.run_at)
    else:
        TABLE_COMMANDS[args.command](deployment, args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tideline", description="Replicate tables into a warehouse."
    )
    parser.add_argument(
        "--config", type=Path, required=True, help="the settings, as TOML"
    )
    parser.add_argument(
        "--run-at",
        type=_parse_naive_datetime,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="the time of the run, by default now in UTC; give that of a stopped run to resume it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in RUN_COMMANDS.items():
        subparsers.add_parser(name, help=job.__doc__)
    for name, job in TABLE_COMMANDS.items():
        subparsers.add_parser(name, help=job.__doc__).add_argument("table")
    return parser


def _find_table_spec(
    table: str, specs: Sequence[TableSpec], mode: LoadMode
) -> TableSpec:
    for spec in specs:
        if spec.name.upper() == table.upper() and spec.mode is mode:
            return spec
    raise ValueError(f"the settings list no table {table} in mode {mode}")


def _parse_naive_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

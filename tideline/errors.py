"""Exceptions raised when a load fails."""

from __future__ import annotations

from pyspark.sql import DataFrame


class SchemaMismatchError(ValueError):
    """Raised when incoming columns cannot be written without data loss or a type change."""


class LoadFailedError(RuntimeError):
    """Raised when some tables in a run fail to load. The remaining tables are still loaded."""

    def __init__(self, failures: dict[str, Exception], report: DataFrame | None = None):
        super().__init__(
            "; ".join(f"{table}: {error}" for table, error in failures.items())
        )
        self.failures = failures
        self.report = report

"""Views of a version history: current state, intervals, snapshots, changes, as-of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tideline.functions.columns import all_not_null, as_struct, column, columns
from tideline.functions.times import timestamp_ntz_lit
from tideline.operators import running
from tideline.operators.latest import max_row_per_key


@dataclass(frozen=True)
class History:
    """A table of record versions that may contain duplicates.

    Rows with a null in ``keys`` are ignored, and a null ``version`` sorts as the oldest. Only the
    ``values`` columns are read; duplicate versions resolve to the maximum row by those columns.
    """

    rows: DataFrame
    keys: Sequence[str]
    version: str
    values: Sequence[str]

    def versions(self) -> DataFrame:
        """Deduplicate to one row per key and version."""
        return max_row_per_key(self._keyed(), [*self.keys, self.version])

    def current(self) -> DataFrame:
        """Return each record's latest version, with ``version_count`` and ``first_changed_at``."""
        return (
            self.versions()
            .groupBy(*columns(self.keys))
            .agg(
                F.max(self._state()).alias("_newest"),
                count("*").alias("version_count"),
                F.min(column(self.version)).alias("first_changed_at"),
            )
            .select(
                *columns(self.keys), "_newest.*", "version_count", "first_changed_at"
            )
        )

    def intervals(self) -> DataFrame:
        """Return each version with its SCD Type 2 validity interval; ``valid_to`` is exclusive."""
        intervals_df = self._along_versions(
            version_no=running.row_number(), _next=running.lead(column(self.version))
        )
        return intervals_df.select(
            *columns(self.keys),
            "version_no",
            column(self.version).alias("valid_from"),
            col("_next")[self.version].alias("valid_to"),
            col("_next").isNull().alias("is_current"),
            *columns(self.values),
        )

    def snapshots(self, snapshot_times: Sequence[datetime]) -> DataFrame:
        """Return a point-in-time snapshot for each of ``snapshot_times``, in a single scan."""
        snapshot_times = sorted(set(snapshot_times))
        states = [
            struct(
                timestamp_ntz_lit(time).alias("snapshot_at"),
                F.max(
                    when(column(self.version) <= timestamp_ntz_lit(time), self._state())
                ).alias("_state"),
            )
            for time in snapshot_times
        ]
        return (
            self._keyed()
            .filter(column(self.version) <= timestamp_ntz_lit(snapshot_times[-1]))
            .groupBy(*columns(self.keys))
            .agg(array(*states).alias("_states"))
            .select(*columns(self.keys), inline("_states"))
            .filter(col("_state").isNotNull())
            .select("snapshot_at", *columns(self.keys), "_state.*")
        )

    def changes(self) -> DataFrame:
        """Return one row per changed column per version, with old and new values as strings."""
        previous = col("_before")
        column_diffs = [
            when(
                ~column(name).eqNullSafe(previous[name]),
                struct(
                    lit(name.lower()).alias("column_name"),
                    previous[name].cast("string").alias("old_value"),
                    column(name).cast("string").alias("new_value"),
                ),
            )
            for name in self.values
        ]
        return (
            self._along_versions(_before=running.lag(*columns(self.values)))
            .filter(previous.isNotNull())
            .select(
                *columns(self.keys),
                column(self.version).alias("changed_at"),
                inline(array_compact(array(*column_diffs))),
            )
        )

    def as_of(
        self,
        events_df: DataFrame,
        on: Sequence[str],
        at: str,
        names: Mapping[str, str],
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Left as-of join each event to the version valid at time ``at``, using join keys ``on``.

        ``names`` maps the history columns to select to their output aliases. Events and versions
        are unioned into one timeline per record, so cost scales with their sum, not their product.
        If ``events_df`` was deduplicated, pass the original rows as ``sample_from``.
        """

        def build_timeline(
            versions_df: DataFrame, event_rows_df: DataFrame
        ) -> DataFrame:
            timestamped_df = versions_df.filter(column(self.version).isNotNull())
            return _timeline(
                timestamped_df, self.keys, self.version, _state=self._state()
            ).unionByName(
                _timeline(
                    event_rows_df, on, at, _event=struct(*columns(events_df.columns))
                ),
                allowMissingColumns=True,
            )

        # Version rows have a null _event, so they sort before events with the same timestamp.
        tiebreaker = when(col("_event").isNotNull(), xxhash64("_event"))
        joined_df = running.with_window_columns(
            build_timeline(self.versions(), events_df),
            [col("_record")[f"_{i}"] for i in range(len(on))],
            ["_time", tiebreaker],
            {"_valid": running.max_before(col("_state"))},
            sample_from=(
                None
                if sample_from is None
                else build_timeline(self._keyed(), sample_from)
            ),
        )
        history_columns = [
            col("_valid")[name].alias(alias) for name, alias in names.items()
        ]
        return joined_df.filter(col("_event").isNotNull()).select(
            "_event.*", *history_columns
        )

    def _keyed(self) -> DataFrame:
        required_columns = columns([*self.keys, self.version, *self.values])
        return self.rows.filter(all_not_null(self.keys)).select(*required_columns)

    def _state(self) -> Column:
        """Build a struct that sorts by version, then by values to break ties between duplicates."""
        return struct(*columns([self.version, *self.values]))

    def _along_versions(self, **functions: running.SlicedWindowFunction) -> DataFrame:
        return running.with_window_columns(
            self.versions(),
            self.keys,
            [self.version],
            functions,
            sample_from=self._keyed(),
        )


def _timeline(
    df: DataFrame, keys: Sequence[str], time_column: str, **payload: Column
) -> DataFrame:
    return df.select(
        as_struct(keys).alias("_record"),
        column(time_column).alias("_time"),
        *[value.alias(name) for name, value in payload.items()],
    )

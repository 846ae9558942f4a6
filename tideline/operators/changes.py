"""Derive change data capture (CDC) events from polled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tideline.functions.columns import column, columns, is_newer
from tideline.operators import running
from tideline.operators.latest import earliest_arrival_order
from tideline.spec import TableSpec


def change_events(
    df: DataFrame,
    spec: TableSpec,
    values: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Emit an ``insert`` for a key's first row by ``seq`` and an ``update`` for each newer version.

    Duplicates and stale versions emit no event. The previous event is the first arrival of the
    highest version so far, so one running maximum both detects changes and gives previous values.
    """
    state = struct(
        column(spec.version),
        earliest_arrival_order("seq").alias("_arrival"),
        *columns(values),
    )
    previous = col("_before")
    tracked_columns = [spec.version, *values]
    return (
        running.with_window_columns(
            df, spec.keys, ["seq"], {"_before": running.max_before(state)}
        )
        .filter(
            previous.isNull() | is_newer(column(spec.version), previous[spec.version])
        )
        .select(
            "seq",
            *columns(spec.keys),
            when(previous.isNull(), "insert").otherwise("update").alias("change_kind"),
            *columns(tracked_columns),
            *[
                previous[name].alias(f"previous_{name.lower()}")
                for name in tracked_columns
            ],
            *columns(passthrough_columns),
        )
    )

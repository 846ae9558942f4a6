"""Deduplicated feeds for downstream consumers, built from overlapping, out-of-order polls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.columns import all_not_null, column, columns
from tideline.functions.times import as_instant, days_before
from tideline.operators.changes import change_events
from tideline.operators.joins import semi_join
from tideline.operators.latest import max_row_per_key
from tideline.plans.loads import upsert_latest
from tideline.session import checkpoint_df
from tideline.sinks.warehouse import LOAD_ID
from tideline.spec import LOOKBACK_DAYS, TableSpec
from tideline.streaming.runner import StreamTarget


def stream_dedup(
    polls: DataFrame,
    target: StreamTarget,
    spec: TableSpec,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[StreamingQuery]:
    """Write deduplicated record versions to ``<target table>_VERSIONS`` using bounded state.

    A row is on time if its version falls within its poll's lookback window, and state is kept only
    for versions that can still arrive on time. Other rows go to ``<target table>_SET_ASIDE`` before
    the watermark is applied, so a tenant whose clock runs ahead cannot advance it.

    Uses an aggregation because ``dropDuplicates`` would shuffle every duplicate of a version to
    one task. A version is new if its first and last batch timestamps are equal.
    """
    version = column(spec.version)
    poll_at = col("poll_at")
    in_lookback = version.between(days_before(poll_at, lookback_days), poll_at)
    is_on_time = all_not_null(spec.match_keys) & in_lookback
    new_versions = (
        polls.filter(is_on_time)
        .withColumns(
            {"_event_time": as_instant(version), "_batch": current_timestamp()}
        )
        # A row exactly at the watermark counts as late, hence the extra second.
        .withWatermark("_event_time", f"{lookback_days} days 1 second")
        .groupBy(*columns(spec.match_keys), "_event_time")
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .select(*columns(spec.match_keys))
    )

    def make_batch_writer(suffix: str) -> Callable[[DataFrame, str], None]:
        table = f"{spec.target_table(target.environment)}_{suffix}"
        return lambda batch_df, load_id: target.warehouse.record(
            table, batch_df, load_id
        )

    return [
        target.start(new_versions, make_batch_writer("VERSIONS"), output_mode="update"),
        target.start(
            polls.filter(~is_on_time), make_batch_writer("SET_ASIDE"), "set_aside"
        ),
    ]


def stream_change_feed(
    polls: DataFrame, target: StreamTarget, spec: TableSpec, values: Sequence[str]
) -> list[StreamingQuery]:
    """Append insert and update events, with the previous ``values``, to ``<target table>_FEED``.

    The latest event per key is kept in ``<target table>_FEED_STATE``, so earlier events are never
    read. State is updated atomically after a batch's events are written. Retries are therefore
    idempotent: a batch is skipped if its load ID is already in the state table, and otherwise
    overwrites its earlier output with the same events.
    """
    warehouse = target.warehouse
    table = f"{spec.target_table(target.environment)}_FEED"
    state_table = f"{table}_STATE"
    poll_columns = [*spec.keys, "seq", spec.version, *values]

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        df = batch_df.withColumn(LOAD_ID, lit(load_id))
        if warehouse.exists(state_table):
            state_df = semi_join(
                warehouse.read_versions(state_table),
                batch_df.select(*columns(spec.keys)),
            )
            last_events = checkpoint_df(max_row_per_key(state_df, spec.keys, ["seq"]))
            if not last_events.filter(col(LOAD_ID) == load_id).isEmpty():
                return
            df = df.unionByName(last_events)
        events = change_events(df, spec, values, [LOAD_ID]).filter(
            col(LOAD_ID) == load_id
        )
        warehouse.record(table, events, load_id)
        written_events = warehouse.read(table, [load_id]).select(
            *columns(poll_columns), LOAD_ID
        )
        upsert_latest(warehouse, state_table, written_events, spec.keys, ["seq"])

    return [
        target.start(
            polls.filter(all_not_null(spec.keys)).select(*columns(poll_columns)),
            load_batch,
        )
    ]

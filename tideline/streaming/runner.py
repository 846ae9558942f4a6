"""Start streaming jobs and replay landed tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.columns import column
from tideline.operators.skew import SAMPLES_PER_SLICE, compute_even_boundaries
from tideline.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's target warehouse and shared checkpoint directory.

    Without an ``interval``, the job processes all available data and stops, for scheduled runs.
    """

    warehouse: Warehouse
    environment: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        load_batch: Callable[[DataFrame, str], None],
        name: str = "load",
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``load_batch(batch_df, load_id)`` for each micro-batch. Retries keep the same ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            load_batch(batch_df, f"{query_id[:8]}_{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )


def replay(
    df: DataFrame,
    schema: str,
    arrival_column: str,
    landing_dir: str,
    job: Callable[[DataFrame], Sequence[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through a job in ``arrival_column`` order, for example to rebuild its target.

    ``arrival_column`` must be non-null and ``landing_dir`` must be a new shared directory. After
    each batch is written there, the job resumes from its checkpoint and runs until it has caught
    up, as in a scheduled run.
    """
    for batch_df in split_ordered_batches(df, arrival_column, num_batches):
        batch_df.write.mode("append").parquet(landing_dir)
        await_all(job(df.sparkSession.readStream.schema(schema).parquet(landing_dir)))


def split_ordered_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` consecutive ranges of roughly equal size."""
    boundaries = compute_even_boundaries(
        df, column(arrival_column), num_batches, num_batches * SAMPLES_PER_SLICE
    )
    return [
        df.filter(boundaries.in_slices(column(arrival_column), i, i))
        for i in range(boundaries.count + 1)
    ]


def get_load_id_prefix(load_id: str) -> str:
    """Return the prefix shared by all load IDs from the same checkpoint."""
    return load_id.partition("_")[0]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()

"""Replay landed polls and responses through the streaming jobs in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.functions.columns import all_not_null
from tideline.functions.times import timestamp_ntz_lit
from tideline.operators.latest import min_row_per_key
from tideline.operators.normalize import normalize, with_warehouse_names
from tideline.queries.dataset import (
    ENVIRONMENT,
    PETS,
    PETS_TABLE,
    TRANSACTIONS,
    TRANSACTIONS_TABLE,
    read_export,
    read_warehouse_table,
    create_warehouse_with_table,
)
from tideline.sinks.warehouse import LOAD_ID, Warehouse
from tideline.sources.responses import RESPONSE_SCHEMA
from tideline.spec import LoadMode
from tideline.streaming import feeds, health, loads
from tideline.streaming.runner import StreamTarget, replay

PET_POLLS = (
    "seq bigint, poll_at timestamp_ntz, id bigint, user_id bigint, clinic_id bigint, "
    "pet_name string, species string, birth_date date, weight_kg double, plan_code string, "
    "inserted_at timestamp_ntz, updated_at timestamp_ntz, chip_code string"
)
TRANSACTION_POLLS = (
    "seq bigint, poll_at timestamp_ntz, installationid string, id string, "
    "apicreatedate timestamp_ntz, apilastchangedate timestamp_ntz, odata_etag string, "
    "invoiceid string, patientid string, item struct<code string, category string>, "
    "quantity double, amount decimal(12,2), note string"
)
TRANSACTION_COLUMNS = (
    "installationid",
    "id",
    "apilastchangedate",
    "apicreatedate",
    "invoiceid",
    "patientid",
    "item_code",
    "item_category",
    "quantity",
    "amount",
    "note",
)
STREAMED_FROM = datetime(2025, 3, 1)


def stream_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream transactions into a history table, keeping the first arrival of each version."""
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    job = partial(loads.stream_inserts, spec=TRANSACTIONS)
    history_df = _replay_and_read_table(
        polls_df, TRANSACTION_POLLS, "seq", job, TRANSACTIONS_TABLE
    )
    return history_df.select(*TRANSACTION_COLUMNS, col("poll_at").alias("loaded_at"))


def stream_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction's first-seen row, preloading February and streaming the rest."""
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    spec = replace(TRANSACTIONS, mode=LoadMode.INSERT_ONLY)
    is_streamed = col("poll_at") >= timestamp_ntz_lit(STREAMED_FROM)
    initial_df = min_row_per_key(
        polls_df.filter(~is_streamed & all_not_null(spec.keys)), spec.keys, ["seq"]
    )
    warehouse = create_warehouse_with_table(
        TRANSACTIONS_TABLE, with_warehouse_names(normalize(initial_df))
    )
    job = partial(loads.stream_inserts, spec=spec)
    target_df = _replay_and_read_table(
        polls_df.filter(is_streamed),
        TRANSACTION_POLLS,
        "seq",
        job,
        TRANSACTIONS_TABLE,
        warehouse,
    )
    return target_df.select(
        "installationid",
        "id",
        "seq",
        "apilastchangedate",
        "amount",
        is_streamed.alias("streamed"),
    )


def stream_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest row per pet, backfilling the ``chip_code`` column added mid-stream."""
    job = partial(loads.stream_current, spec=PETS, late_columns=["chip_code"])
    pets_df = _replay_and_read_table(
        read_export(spark, sf_dir, "pet_polls"), PET_POLLS, "seq", job, PETS_TABLE
    )
    return pets_df.drop("seq", "poll_at")


def stream_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the transaction history from a stream of raw API responses."""
    pages_df = read_export(spark, sf_dir, "api_pages")
    job = partial(loads.stream_pages, spec=TRANSACTIONS)
    history_df = _replay_and_read_table(
        pages_df, RESPONSE_SCHEMA, "response_id", job, TRANSACTIONS_TABLE
    )
    return history_df.select(
        *TRANSACTION_COLUMNS, col("_response_id").alias("response_id")
    )


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated transaction versions that were polled on time."""
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    job = partial(feeds.stream_dedup, spec=TRANSACTIONS)
    versions_df = _replay_and_read_table(
        polls_df, TRANSACTION_POLLS, "poll_at", job, f"{TRANSACTIONS_TABLE}_VERSIONS"
    )
    return versions_df.select("installationid", "id", "apilastchangedate")


def stream_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pet insert and update events with the previous and new plan codes."""
    job = partial(feeds.stream_change_feed, spec=PETS, values=["plan_code"])
    polls_df = read_export(spark, sf_dir, "pet_polls")
    return _replay_and_read_table(
        polls_df, PET_POLLS, "seq", job, f"{PETS_TABLE}_FEED"
    ).drop(LOAD_ID)


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate responses, failures, retries and bytes per entity in ten-minute windows."""
    pages_df = read_export(spark, sf_dir, "api_pages")
    table = f"FETCH_HEALTH_{ENVIRONMENT}"
    totals_df = _replay_and_read_table(
        pages_df, RESPONSE_SCHEMA, "response_id", health.stream_fetch_health, table
    )
    return totals_df.drop(health.LOAD_ID, health.REVISION)


def _replay_and_read_table(
    df: DataFrame,
    schema: str,
    arrival_column: str,
    job: Callable,
    table: str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay ``df`` through ``job`` and return the job's output table."""
    warehouse = warehouse or Warehouse.scratch(df.sparkSession)
    target = StreamTarget(
        warehouse, ENVIRONMENT, checkpoint=f"{warehouse.location}/checkpoint"
    )
    replay(
        df,
        schema,
        arrival_column,
        f"{warehouse.location}/inbox",
        partial(job, target=target),
    )
    return read_warehouse_table(warehouse, table)

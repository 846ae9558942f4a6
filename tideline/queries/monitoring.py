"""Load monitoring queries: reports, approximate statistics and models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.functions.columns import all_not_null
from tideline.functions.times import timestamp_ntz_lit
from tideline.monitoring import anomalies, fetches, polls, sketches, volume
from tideline.operators import bloom
from tideline.operators.filters import ExtractMode
from tideline.operators.normalize import lowercase_columns
from tideline.queries.dataset import (
    ENVIRONMENT,
    RUN_AT,
    TRANSACTIONS,
    TRANSACTIONS_TABLE,
    read_export,
    read_landing,
    write_and_read_back,
)
from tideline.session import checkpoint_df
from tideline.sinks.warehouse import Warehouse
from tideline.spec import LoadMode, entity_specs

FORECAST_FROM = datetime(2025, 3, 8)


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a report of each poll's results per entity and listed tenant."""
    landing = read_landing(spark, sf_dir)
    specs = entity_specs(read_export(spark, sf_dir, "table_manifest"), LoadMode.HISTORY)
    report_df = fetches.load_report(
        landing.pages.filter(col("extract_mode") == ExtractMode.LATEST.value),
        landing.tenant_lists,
        [spec.name for spec in specs],
    )
    return write_and_read_back(f"LOAD_REPORT_{ENVIRONMENT}", report_df)


def batch_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute payload bytes and records per 16 MB batch for each entity and tenant."""
    return fetches.batch_sizes(read_export(spark, sf_dir, "api_pages"))


def fetch_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, store and return a per-entity regression of response time on payload size."""
    model_df = fetches.fetch_time_model(read_export(spark, sf_dir, "api_pages"))
    return write_and_read_back(f"FETCH_TIME_MODEL_{ENVIRONMENT}", model_df)


def poll_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new and re-read rows in each transaction poll."""
    return polls.poll_overlap(_read_transaction_polls(spark, sf_dir), TRANSACTIONS)


def tenant_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report transaction freshness per tenant, including gaps longer than the lookback window."""
    return lowercase_columns(
        polls.tenant_freshness(_read_transaction_polls(spark, sf_dir), TRANSACTIONS)
    )


def lookback_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction poll's lookback cutoff and the number of rows older than it."""
    return polls.lookback_cutoffs(_read_transaction_polls(spark, sf_dir), TRANSACTIONS)


def tenant_clock_leads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clock skew of each tenant whose clock runs ahead."""
    return lowercase_columns(
        polls.clock_leads(_read_transaction_polls(spark, sf_dir), TRANSACTIONS)
    )


def overtaken_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction versions that first arrived after a newer version of the same record."""
    return lowercase_columns(
        polls.out_of_order_versions(
            _read_transaction_polls(spark, sf_dir), TRANSACTIONS
        )
    )


def approx_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct transactions and versions from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    table = f"{TRANSACTIONS_TABLE}_KEY_SKETCHES"
    sketches.store_key_sketches(
        warehouse, table, _read_transaction_polls(spark, sf_dir), TRANSACTIONS
    )
    return sketches.key_counts(warehouse.read(table))


def approx_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each tenant's median and tail lag between a change and its first poll."""
    return lowercase_columns(
        sketches.lag_quantiles(_read_transaction_polls(spark, sf_dir), TRANSACTIONS)
    )


def approx_heavy_tenants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy-hitter tenants in the polled transactions."""
    return sketches.heavy_hitter_tenants(
        _read_transaction_polls(spark, sf_dir), "installationid"
    )


def approx_known_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the latest poll's versions against a stored Bloom filter of all earlier polls."""
    version_keys = ["installationid", "id", "apilastchangedate"]
    polls_df = _read_transaction_polls(spark, sf_dir).filter(all_not_null(version_keys))
    is_latest_poll = col("poll_at") >= timestamp_ntz_lit(RUN_AT)
    bloom_df = write_and_read_back(
        f"{TRANSACTIONS_TABLE}_BLOOM",
        bloom.build_bloom_filter(polls_df.filter(~is_latest_poll), version_keys),
    )
    return bloom.probe_bloom_filter(
        polls_df.filter(is_latest_poll), bloom_df, version_keys
    )


def poll_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast per-tenant row counts for the last week's polls, training on the earlier weeks."""
    volumes_df = checkpoint_df(
        volume.poll_volumes(_read_transaction_polls(spark, sf_dir), "installationid")
    )
    is_training = col("poll_at") < timestamp_ntz_lit(FORECAST_FROM)
    model_df = write_and_read_back(
        f"{TRANSACTIONS_TABLE}_VOLUME_MODEL",
        volume.fit_volume_model(volumes_df.filter(is_training)),
    )
    forecast_df = volume.forecast_volumes(model_df, volumes_df.filter(~is_training))
    return forecast_df.withColumnRenamed("tenant", "installationid")


def load_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return loads whose volume, nulls, lag or amounts are outliers for their tenant."""
    return _detect_load_anomalies(_read_transaction_polls(spark, sf_dir))


def pilot_load_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return anomalous loads from the less reliable pilot connector that should be re-extracted."""
    return _detect_load_anomalies(read_export(spark, sf_dir, "pilot_polls"))


def _detect_load_anomalies(polls_df: DataFrame) -> DataFrame:
    monitored_columns = ["id", "apilastchangedate", "invoiceid", "amount"]
    scored_df = anomalies.score_loads(
        polls_df, TRANSACTIONS, "amount", monitored_columns
    )
    return scored_df.filter(col("findings") != "").withColumnRenamed(
        "tenant", "installationid"
    )


def _read_transaction_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_export(spark, sf_dir, "transaction_polls")

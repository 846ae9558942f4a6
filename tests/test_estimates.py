"""Test sketches against exact values, and models against held-out or synthetic data."""

import math
import random
from datetime import timedelta

import pytest

from tests.comparison import connect_duckdb
from tests.support import march_datetime, make_df, sort_rows, responses, collect_sorted
from tideline.monitoring import sketches, volume
from tideline.monitoring.anomalies import score_loads
from tideline.monitoring.fetches import fetch_time_model
from tideline.operators import bloom
from tideline.queries import monitoring, monitoring_sql, records
from tideline.spec import api_entity

BILLS = api_entity("Bills")
POLL_SCHEMA = "poll_at timestamp_ntz, installationid string, id string, apilastchangedate timestamp_ntz"


def run_reference_query(data_dir, query):
    return sort_rows(connect_duckdb(data_dir).sql(query).fetchall())


def test_key_counts_are_within_five_percent(spark, rough_exports):
    estimates = collect_sorted(monitoring.approx_key_counts(spark, rough_exports))
    for estimate, exact in zip(
        estimates,
        run_reference_query(rough_exports, monitoring_sql.EXACT_KEY_COUNTS),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_daily_key_sketches_update_incrementally(warehouse):
    day1_df = make_df(
        POLL_SCHEMA,
        [(march_datetime(1), "t", "1", None), (march_datetime(1), "t", None, None)],
    )
    day2_df = make_df(
        POLL_SCHEMA,
        [
            (march_datetime(2), "t", "1", march_datetime(2)),
            (march_datetime(2), "t", "2", None),
        ],
    )
    for polls_df in (day1_df, day2_df, day2_df):
        sketches.store_key_sketches(warehouse, "SKETCHES", polls_df, BILLS)
    counts = collect_sorted(sketches.key_counts(warehouse.read("SKETCHES")))
    assert [row[1:] for row in counts] == [(1, 1, 1, 1), (2, 2, 2, 3)]


def test_lag_quantile_rank_error_is_within_one_percent(spark, rough_exports):
    lags_by_tenant = dict(
        run_reference_query(rough_exports, monitoring_sql.SORTED_LAGS)
    )
    estimates = collect_sorted(monitoring.approx_lag_quantiles(spark, rough_exports))
    assert [row[:2] for row in estimates] == [
        (tenant, len(lags)) for tenant, lags in lags_by_tenant.items()
    ]
    for tenant, count, *quantiles in estimates:
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert lag in lags_by_tenant[tenant][max(min_rank - 1, 0) : max_rank + 1]


def test_approx_known_versions_has_no_false_negatives(spark, rough_exports):
    approx_rows = collect_sorted(monitoring.approx_known_versions(spark, rough_exports))
    exact_rows = run_reference_query(rough_exports, monitoring_sql.EXACT_KNOWN_VERSIONS)
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    outcomes = [
        (exact[3], approx[3])
        for exact, approx in zip(exact_rows, approx_rows, strict=True)
    ]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    filter_df = bloom.build_bloom_filter(spark.range(200_000), ["id"])
    assert filter_df.count() < 200_000 / 12
    matches_df = bloom.probe_bloom_filter(
        spark.range(100_000, 300_000), filter_df, ["id"]
    ).filter("maybe_known")
    assert matches_df.filter("id < 200000").count() == 100_000
    assert matches_df.filter("id >= 200000").count() < 500
    assert collect_sorted(
        bloom.probe_bloom_filter(spark.range(1), filter_df.limit(0), ["id"])
    ) == [(0, False)]


@pytest.mark.parametrize("folder", ["exports", "rough_exports"])
def test_forecast_beats_tenant_mean_baseline_on_held_out_week(spark, request, folder):
    folder = request.getfixturevalue(folder)
    forecast = collect_sorted(monitoring.poll_volume_forecast(spark, folder))
    baseline = run_reference_query(folder, monitoring_sql.MEAN_VOLUME_FORECAST)
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]

    def sum_absolute_errors(rows):
        return sum(abs(actual - predicted) for *_, actual, predicted in rows)

    assert sum_absolute_errors(forecast) < 0.9 * sum_absolute_errors(baseline)


@pytest.mark.parametrize(
    "seen", [[], [(None, march_datetime(1), 3)], [("t", march_datetime(1), 4)]]
)
def test_forecast_handles_empty_or_minimal_history(seen):
    schema = "tenant string, poll_at timestamp_ntz, rows bigint"
    model = volume.fit_volume_model(make_df(schema, seen))
    forecast_df = volume.forecast_volumes(
        model, make_df(schema, [("other", march_datetime(9, 7), 1)])
    )
    assert collect_sorted(forecast_df) == [
        (tenant, march_datetime(9, 7), 0, row_count)
        for tenant, _, row_count in seen
        if tenant
    ]


def test_fetch_time_model_handles_perfect_fit_and_constant_sizes():
    points = [
        ("line", 1_000, 13),
        ("line", 3_000, 19),
        ("flat", 10, 4),
        ("flat", 10, 8),
    ]
    responses_df = responses(
        *[
            {"entity": entity, "body": "x" * size, "elapsed_ms": elapsed_ms}
            for entity, size, elapsed_ms in points
        ]
    )
    assert collect_sorted(fetch_time_model(responses_df)) == [
        ("flat", 2, 6, 0, 2),
        ("line", 2, 10, 3, 0),
    ]


def test_flags_only_injected_anomalies():
    rng = random.Random(5)
    poll_times = [march_datetime(1) + timedelta(hours=12 * i) for i in range(56)]
    # Synthetic anomalies, keyed by tenant and poll time.
    injected_anomalies = {
        ("a", poll_times[10]): "low_volume",
        ("b", poll_times[20]): "high_volume",
        ("c", poll_times[30]): "high_nulls",
        ("d", poll_times[40]): "high_lag",
        ("e", poll_times[50]): "high_amounts",
    }
    rows = []
    for tenant in "abcdefgh":
        for poll_at in poll_times:
            anomaly = injected_anomalies.get((tenant, poll_at))
            baseline_count = (25 if poll_at.weekday() == 6 else 60) + rng.randint(-6, 6)
            for _ in range(
                baseline_count * {"low_volume": 0, "high_volume": 4}.get(anomaly, 1)
            ):
                lag = timedelta(
                    hours=rng.uniform(0, 48) + 100 * (anomaly == "high_lag")
                )
                key = (
                    None
                    if rng.random() < (0.7 if anomaly == "high_nulls" else 0.05)
                    else "1"
                )
                amount = rng.uniform(5, 90) * (100 if anomaly == "high_amounts" else 1)
                rows.append((poll_at, tenant, key, poll_at - lag, amount))

    scored_df = score_loads(
        make_df(f"{POLL_SCHEMA}, amount double", rows), BILLS, "amount", ["id"]
    )
    flagged = collect_sorted(
        scored_df.filter("findings <> ''"), "tenant", "poll_at", "findings"
    )
    assert flagged == [
        (*load_key, anomaly) for load_key, anomaly in injected_anomalies.items()
    ]


def test_flags_long_gap_for_small_tenant_but_not_short_gap_or_single_late_row():
    poll_times = [march_datetime(1) + timedelta(hours=12 * i) for i in range(56)]
    # Synthetic loads as (tenant, poll time, row count).
    loads = [("gone", poll_at, 4) for poll_at in poll_times[:36]]
    loads += [
        ("quiet", poll_at, 4) for poll_at in poll_times if poll_at != poll_times[20]
    ]
    loads += [("busy", poll_at, 20) for poll_at in poll_times]
    rows = [
        (poll_at, tenant, "1", poll_at - timedelta(hours=2 * i), 5.0)
        for tenant, poll_at, count in loads
        for i in range(count)
    ]
    rows.append((poll_times[9], "busy", "1", poll_times[9] - timedelta(days=400), 5.0))
    scored_df = score_loads(
        make_df(f"{POLL_SCHEMA}, amount double", rows), BILLS, "amount", ["id"]
    )
    flagged = collect_sorted(
        scored_df.filter("findings <> ''"), "tenant", "poll_at", "findings"
    )
    assert flagged == [("gone", poll_at, "low_volume") for poll_at in poll_times[36:]]


def test_scores_small_loads_and_null_tenants_and_reports_unclipped_lag():
    poll_times = [march_datetime(1) + timedelta(hours=12 * i) for i in range(20)]

    def make_row(poll_index, row_index):
        """Build a row, injecting synthetic anomalies into polls 5, 10 and 15."""
        lag = timedelta(hours=5 * row_index + 9_000 * (poll_index == 10))
        key, amount = (
            (None, 1e6 * (9 + row_index)) if poll_index == 5 else ("1", 9.0 + row_index)
        )
        return (
            poll_times[poll_index],
            None if poll_index == 15 else "small",
            key,
            poll_times[poll_index] - lag,
            amount,
        )

    rows = [
        make_row(poll_index, row_index)
        for poll_index in range(20)
        for row_index in range(9)
    ]
    scored_df = score_loads(
        make_df(f"{POLL_SCHEMA}, amount double", rows), BILLS, "amount", ["id"]
    )
    flagged_df = scored_df.filter("findings <> ''")
    assert collect_sorted(
        flagged_df, "tenant", "poll_at", "findings", "mean_lag_hours"
    ) == [
        (None, poll_times[15], "high_volume", 20),
        ("small", poll_times[5], "high_nulls,high_amounts", 20),
        ("small", poll_times[10], "high_lag", 9_020),
        ("small", poll_times[15], "low_volume", None),
    ]


def test_anomaly_rate_on_exports_is_low(spark, exports):
    ((load_count,),) = run_reference_query(
        exports,
        "SELECT count(DISTINCT (installationid, poll_at)) FROM transaction_polls",
    )
    assert 0 < monitoring.load_anomalies(spark, exports).count() < 0.05 * load_count


def test_writes_each_daily_partition_to_one_file(spark, exports):
    expected = run_reference_query(
        exports,
        "SELECT poll_at::DATE, count(*), sum(amount), 1 FROM transaction_polls GROUP BY 1",
    )
    assert [
        row[:4] for row in collect_sorted(records.sized_write(spark, exports))
    ] == expected

"""Tests for extract filters, flattening, column naming, timestamps and schema alignment."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import RUN_AT, march_datetime, make_df, collect_sorted
from tideline.errors import SchemaMismatchError
from tideline.functions.times import as_instant, timestamp_ntz_lit, seconds_between
from tideline.operators import normalize
from tideline.operators.filters import extract_filter
from tideline.spec import api_entity, get_lookback_cutoff

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def test_lookback_includes_cutoff_and_future_dates_and_falls_back_to_create_date():
    cutoff = get_lookback_cutoff(RUN_AT)
    df = make_df(
        "APICREATEDATE timestamp_ntz, APILASTCHANGEDATE timestamp_ntz, "
        "APIREMOVEDDATE timestamp_ntz, wanted boolean",
        [
            (march_datetime(1), cutoff, None, True),
            (march_datetime(1), cutoff - timedelta(microseconds=1), None, False),
            (march_datetime(14), None, None, True),
            (march_datetime(1), None, None, False),
            (None, None, None, False),
            (march_datetime(1), march_datetime(20), None, True),
            (march_datetime(14), march_datetime(14), march_datetime(30), False),
        ],
    )
    filtered_df = df.filter(
        extract_filter(api_entity("Bills"), timestamp_ntz_lit(cutoff))
    )
    assert collect_sorted(filtered_df) == collect_sorted(df.filter("wanted"))


def test_flattens_structs_to_dotted_uppercase_columns_and_preserves_arrays():
    df = make_df(
        "`odata.etag` string, Id int, Owner struct<Home struct<City string>>, Tags array<string>",
        [("tag", 1, {"Home": {"City": "Oslo"}}, ["a", None]), ("tag", 2, None, [])],
    )
    flat_df = normalize.normalize(df)
    assert flat_df.columns == ["ID", "OWNER.HOME.CITY", "TAGS"]
    assert collect_sorted(flat_df) == [(1, "Oslo", ["a", None]), (2, None, [])]
    assert normalize.normalize(flat_df).columns == flat_df.columns


@pytest.mark.parametrize("names", [("id", "ID"), ("a.b", "a_b")])
def test_column_name_collision_raises(names):
    with pytest.raises(SchemaMismatchError, match="collide"):
        normalize.with_warehouse_names(
            normalize.normalize(make_df("x int, y int", []).toDF(*names))
        )


def test_alignment_fills_missing_columns_and_rejects_extra_columns_and_type_conflicts():
    target_schema = StructType.fromDDL("LEGACY string, ID int")
    assert collect_sorted(
        normalize.align_to_target(make_df("id int", [(1,)]), target_schema)
    ) == [(None, 1)]
    with pytest.raises(SchemaMismatchError, match="lacks the columns extra"):
        normalize.align_to_target(make_df("id int, extra int", []), target_schema)
    with pytest.raises(SchemaMismatchError, match="type conflict"):
        normalize.align_to_target(make_df("id string", []), target_schema)


def test_unions_batches_by_name_and_keeps_duplicates():
    batches = [
        make_df("a int, b int", [(1, 2), (1, 2)]),
        make_df("C int, A int", [(3, 4)]),
    ]
    assert collect_sorted(normalize.union_batches(batches)) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_timestamps_are_formatted_with_microseconds_regardless_of_time_zone():
    timestamps = [None, DST_GAP_TIME, datetime(2025, 3, 14, 8, 27, 38, 500)]
    df = make_df("wall timestamp_ntz, note string", [(ts, "NaT") for ts in timestamps])
    expected_strings = [ts and ts.isoformat(" ", "microseconds") for ts in timestamps]
    converted_df = normalize.timestamps_to_strings(
        df.withColumn("instant", as_instant(col("wall")))
    )
    assert collect_sorted(converted_df) == [
        (text, "NaT", text) for text in expected_strings
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    duration = seconds_between(
        timestamp_ntz_lit(march_datetime(9)), timestamp_ntz_lit(march_datetime(9, 12))
    )
    assert spark.range(1).select(duration).first()[0] == 12 * 3600

"""Integrity checks for duplicate keys, unversioned changes, unstable pagination and orphan rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    lower,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    transform,
    trim,
    when,
)

from tideline.functions.columns import all_not_null, any_of, column, columns
from tideline.functions.json_values import extract_value
from tideline.functions.rows import fingerprint
from tideline.operators.filters import is_live
from tideline.operators.joins import semi_join
from tideline.session import checkpoint_df
from tideline.sources.responses import PAGE_KEYS, parse_response_array
from tideline.spec import TableSpec


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count in ``copies``.

    ``variants`` counts the distinct rows per key, using fingerprints to avoid shuffling payloads.
    """
    return (
        df.groupBy(*columns(keys))
        .agg(
            count("*").alias("copies"),
            count_distinct(*fingerprint(df.schema)).alias("variants"),
        )
        .withColumn("null_key", ~all_not_null(keys))
        .filter((col("copies") > 1) | col("null_key"))
    )


def find_unversioned_changes(
    polls_df: DataFrame, spec: TableSpec, content_cols: Sequence[str]
) -> DataFrame:
    """Return versions whose content changed between polls, which a version-based merge misses.

    ``kept`` and ``latest`` hold the first and last observed ``content_cols``, and ``noticed_at``
    is the time of the first poll that differed from ``kept``. Affected versions are identified by
    fingerprint first, so only their content is shuffled.
    """
    version_keys = columns(spec.match_keys)
    valid_df = polls_df.filter(all_not_null(spec.keys))
    hash_cols = fingerprint(polls_df.select(*columns(content_cols)).schema)
    changed_df = (
        valid_df.groupBy(*version_keys)
        .agg(
            any_of(F.min(hash_col) != F.max(hash_col) for hash_col in hash_cols).alias(
                "_changed"
            )
        )
        .filter("_changed")
        .drop("_changed")
    )
    variants_df = checkpoint_df(
        semi_join(valid_df, checkpoint_df(changed_df), null_safe=[spec.version])
        .groupBy(
            struct(*version_keys).alias("version"),
            struct(*columns(content_cols)).alias("content"),
        )
        .agg(
            count("*").alias("sightings"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("poll_at", "seq").alias("noticed_at"),
        )
    )
    totals_df = variants_df.groupBy("version").agg(
        F.sum("sightings").alias("sightings"),
        count("*").alias("variants"),
        min_by("content", "first_seq").alias("kept"),
        max_by("content", "last_seq").alias("latest"),
    )
    # Spark keeps only the first two variants per version, both before and after this shuffle.
    row_num = row_number().over(Window.partitionBy("version").orderBy("first_seq"))
    first_change_df = variants_df.withColumn("place", row_num).filter(col("place") == 2)
    return totals_df.join(
        first_change_df.select("version", "noticed_at"), "version"
    ).select("version.*", "sightings", "variants", "kept", "latest", "noticed_at")


def find_pagination_duplicates(responses_df: DataFrame) -> DataFrame:
    """Return records received more than once in a scan, which suggests that others were skipped.

    Only the first valid response per page is used, so a page landed twice adds no duplicates.
    """
    ids = transform(
        parse_response_array(), lambda element: extract_value(element, ["Id"], "string")
    )
    pages_df = (
        responses_df.select(*PAGE_KEYS, "response_id", ids.alias("ids"))
        .groupBy(*PAGE_KEYS)
        .agg(
            min_by("ids", when(col("ids").isNotNull(), col("response_id"))).alias("ids")
        )
    )
    record_no = col("page_skip") + col("array_index")
    return (
        pages_df.select(*PAGE_KEYS, posexplode("ids").alias("array_index", "id"))
        .filter(col("id").isNotNull())
        .groupBy("scan_id", "id")
        .agg(
            count("*").alias("copies"),
            count_distinct("page_skip").alias("pages"),
            F.min(record_no).alias("first_record_no"),
            F.max(record_no).alias("last_record_no"),
        )
        .filter(col("copies") > 1)
    )


def find_missing_parents(
    child_df: DataFrame,
    key_mapping: Mapping[str, str],
    parent_df: DataFrame,
    parent_source_df: DataFrame,
    spec: TableSpec,
) -> DataFrame:
    """Return foreign keys in ``child_df`` with no parent in the warehouse, with ``child_rows``.

    ``spec`` describes the parent table, and ``key_mapping`` maps its key columns to the child's
    foreign key columns. ``finding`` distinguishes a load gap (``not_loaded``) from a parent that
    is also ``removed`` or ``unknown`` in the source.
    """
    keys = list(key_mapping)
    referenced_keys_df = (
        child_df.filter(all_not_null(key_mapping.values()))
        .groupBy(
            *[column(child).alias(parent) for parent, child in key_mapping.items()]
        )
        .agg(count("*").alias("child_rows"))
    )
    source_status_df = parent_source_df.groupBy(*columns(keys)).agg(
        bool_and(is_live(spec)).alias("live")
    )
    live = col("live")
    finding = when(live, "not_loaded").when(~live, "removed").otherwise("unknown")
    return (
        referenced_keys_df.join(
            parent_df.select(*columns(keys)).distinct(), keys, "left_anti"
        )
        .join(source_status_df, keys, "left")
        .select(*columns(keys), "child_rows", finding.alias("finding"))
    )


def find_ambiguous_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find string keys that differ only by case or padding, which a merge treats as distinct.

    Return one row per normalized key, with its number of distinct ``spellings`` and its row count.
    """
    normalized_keys = [lower(trim(column(name))).alias(name) for name in keys]
    return (
        df.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .count()
        .groupBy(*normalized_keys)
        .agg(count("*").alias("spellings"), F.sum("count").alias("row_count"))
        .filter(col("spellings") > 1)
    )

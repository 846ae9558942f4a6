"""Parse landed HTTP responses.

Every response is stored raw before it is parsed, as one row of ``RESPONSE_SCHEMA``. A *scan* is
one pass over one entity for one tenant, and a *page* is one offset of a scan. A response is *valid*
if it has status 200 and a well-formed body whose ``value`` field is an array; the objects in that
array are its *records*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from tideline.functions.columns import cached_expression
from tideline.functions.json_values import is_object, parse_array

RESPONSE_SCHEMA = (
    "response_id bigint, scan_id bigint, run_at timestamp_ntz, extract_mode string, entity string, "
    "tenant string, page_skip bigint, page_top int, attempt int, requested_at timestamp_ntz, "
    "elapsed_ms int, http_status int, body string"
)
PAGE_KEYS = ["scan_id", "page_skip"]
RECORDS_MEMBER = "value"


@cached_expression
def parse_response_array() -> Column:
    """Parse the response's ``value`` array, or return null if the response is invalid."""
    return parse_array(when(col("http_status") == 200, col("body")), RECORDS_MEMBER)


def element_count() -> Column:
    """Return the length of the response's array, or null if the response is invalid."""
    return array_size(parse_response_array())


def record_count() -> Column:
    """Return the number of records in the response, or null if the response is invalid."""
    return array_size(F.filter(parse_response_array(), is_object))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its ``element_count``."""
    return responses.withColumn("element_count", element_count()).drop("body")


def explode_elements(responses: DataFrame) -> DataFrame:
    """Explode each valid response's array into rows of ``array_index`` and variant ``record``."""
    element = posexplode(parse_response_array()).alias("array_index", "record")
    return responses.select("*", element).drop("body")


def records(responses: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_elements` whose ``record`` is a JSON object."""
    return explode_elements(responses).filter(is_object(col("record")))


def unwrap(responses: DataFrame) -> DataFrame:
    """Parse response bodies once for a job that needs both summaries and records.

    Cache the result and pass it to :func:`unwrapped_summaries` and
    :func:`unwrapped_records`.
    """
    return (
        responses.withColumn("body", parse_response_array())
        .withColumn("element_count", array_size("body"))
        .select("*", posexplode_outer("body").alias("array_index", "record"))
        .drop("body")
    )


def unwrapped_summaries(parsed_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`summarize_responses` without reparsing the bodies."""
    return parsed_df.filter(coalesce("array_index", lit(0)) == 0).drop(
        "array_index", "record"
    )


def unwrapped_records(parsed_df: DataFrame) -> DataFrame:
    """Return the same records as :func:`records` without reparsing the bodies."""
    return parsed_df.filter(is_object(col("record")))

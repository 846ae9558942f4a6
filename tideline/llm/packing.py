"""Build training batches from length buckets, with boundaries chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, size

from tideline.functions.columns import column
from tideline.llm.spread import with_global_row_number, with_row_ids
from tideline.llm.texts import passthrough_columns, map_texts
from tideline.llm.tokens import Tokenizer

SLICE_BYTES = 16 << 20
RESULT_COLUMNS = (
    "token_start",
    "n_tokens",
    "bucket",
    "padded_length",
    "batch_id",
    "slot",
)


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    with_ids: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per sequence with ``keep``, its token offset, its bucket and its batch.

    Each document's tokens, followed by an end-of-text token, are split into sequences of at most
    ``max_length``, so long texts are never truncated. A sequence starts at ``token_start`` and its
    ``n_tokens`` are padded to its bucket's ``padded_length``. A batch holds as many padded
    sequences from one bucket as fit in ``token_budget``; only a bucket's last batch may hold fewer.
    ``batch_id`` and ``slot`` are zero-based and contiguous. ``with_ids`` adds the ``token_ids``
    column; without it only narrow rows are shuffled.

    A null or empty text produces a single one-token sequence. Sequences of equal length are ordered
    by ``keep``, nulls first. Duplicate rows are packed separately, and empty input returns no rows.
    A result column replaces a ``keep`` column of the same name.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "a sequence must fit in the token budget, and there must be a bucket"
        )
    token_cols = ["token_ids"] if with_ids else []
    keep_cols = passthrough_columns(keep, [*RESULT_COLUMNS, *token_cols])
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    source = docs.select(*map(column, [*keep_cols, text])).toDF(*aliases, "text")
    sequences = with_row_ids(
        _split_into_sequences(source, aliases, tokenizer, max_length, with_ids)
    )

    histogram = sorted(sequences.groupBy("n_tokens").count().collect()) or [
        (max_length, 0)
    ]
    lengths, counts = np.array(histogram).T
    bounds = find_optimal_bucket_bounds(lengths, counts, buckets)
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, bounds)], prepend=0
    )
    batch_sizes = token_budget // bounds
    n_batches = -(-bucket_sizes // batch_sizes)

    def get_for_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<long>")[col("bucket")]

    bucket = size(F.filter(lit(bounds.tolist()), lambda bound: bound < col("n_tokens")))
    rank = col("position") - get_for_bucket(np.cumsum(bucket_sizes) - bucket_sizes)
    batch_id = get_for_bucket(np.cumsum(n_batches) - n_batches) + floor(
        rank / get_for_bucket(batch_sizes)
    )
    batch_cols = [get_for_bucket(bounds), batch_id, rank % get_for_bucket(batch_sizes)]
    return (
        with_global_row_number(
            sequences, "position", "n_tokens", *aliases, "token_start", "_row"
        )
        .withColumn("bucket", bucket)
        .select(*aliases, "token_start", "n_tokens", "bucket", *batch_cols, *token_cols)
        .toDF(*keep_cols, *RESULT_COLUMNS, *token_cols)
    )


def find_optimal_bucket_bounds(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return at most ``buckets`` upper bounds that minimize padding for an ascending histogram.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the ``j`` shortest
    lengths in ``k`` buckets. Ties resolve to the solution with the smaller bounds.
    """
    buckets = min(buckets, len(lengths))
    cum_counts = np.append(0, np.cumsum(counts))
    cost = np.full((buckets + 1, len(cum_counts)), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end] + (cum_counts[end] - cum_counts[:end]) * length
        )
        best_split[1:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs[np.arange(buckets), best_split[1:, end]]

    ends = [len(lengths)]
    for bucket in range(buckets, 1, -1):
        ends.append(best_split[bucket, ends[-1]])
    return lengths[np.array(ends[::-1]) - 1]


def _split_into_sequences(
    source: DataFrame,
    keep: list[str],
    tokenizer: Tokenizer,
    max_length: int,
    with_ids: bool,
) -> DataFrame:
    if with_ids:
        schema = "token_ids array<int>"
        encoded = map_texts(
            source, lambda texts: [tokenizer.encode(texts)], schema, "text", keep
        )
        df = encoded.withColumn("total", size("token_ids").cast("long"))
    else:
        schema = "total long"
        df = map_texts(
            source, lambda t: [tokenizer.count(t)], schema, "text", keep, SLICE_BYTES
        )
    start = col("token_start")
    total = col("total")
    starts = sequence(lit(0), total - 1, lit(max_length))
    df = df.withColumn("token_start", explode(starts))
    if with_ids:
        df = df.withColumn(
            "token_ids", F.slice("token_ids", start.cast("int") + 1, max_length)
        )
    return df.withColumn("n_tokens", least(total - start, lit(max_length))).drop(
        "total"
    )

"""Group near-duplicate documents using SimHash fingerprints and Golay-code blocking keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tideline.functions.columns import column
from tideline.llm import golay
from tideline.llm.components import relabel, find_connected_components, merge_components
from tideline.llm.spread import LookupTable, task_count, with_row_ids
from tideline.llm.texts import map_texts
from tideline.llm.words import mix64
from tideline.session import checkpoint_df

SEED = 42
HASH_BATCH_SIZE = 1 << 15
TYPICAL_KEY_COUNT = 30
SAMPLES_PER_BLOCK = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 32_768,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and near-duplicate ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; no such pair is missed. ``component_id`` is the smallest id in the connected
    component, and ids may have any orderable type. ``block_rows`` bounds memory per task and does
    not affect the result.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are not
    truncated, and duplicate rows are preserved. Rows with null ids are matched normally, but
    ``component_id`` is null only if all ids in the component are. Empty input gives empty output.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(content, shingle_words) for content in encoded]]

    source_df = docs.select(column(id_column).alias("id"), column(text).alias("text"))
    fingerprints_df = with_row_ids(
        map_texts(source_df, fingerprint_batch, "fingerprint long", "text", ["id"])
    )
    n_partitions = task_count(
        docs.sparkSession, TYPICAL_KEY_COUNT * fingerprints_df.count()
    )
    distinct_df = checkpoint_df(
        fingerprints_df.select("fingerprint").distinct().repartition(n_partitions)
    )
    roots = find_connected_components(
        build_spanning_edges(distinct_df, max_distance, block_rows)
    )

    labelled_df = relabel(
        fingerprints_df.withColumn("root", col("fingerprint")), "root", roots, "_row"
    )
    components_df = labelled_df.groupBy("root").agg(
        F.min("id").alias("first"), count("*").alias("members")
    )
    component_ids = LookupTable.of(
        components_df.filter(col("members") > 1).drop("members")
    )
    return component_ids.attach_to(labelled_df, "_row").select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("first", "id").alias("component_id"),
    )


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    words = content.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Build ``(high, low)`` spanning edges over distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each
    tile emits fewer edges than it has members.
    """
    return (
        assign_tiles(fingerprints_df, max_distance, block_rows)
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(
            partial(_build_tile_edges, max_distance=max_distance), "high long, low long"
        )
    )


def assign_tiles(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return ``(key, tile, fingerprint)`` rows where every near-duplicate pair shares a key and tile.

    Skewed keys are split into blocks of about ``block_rows`` rows, with one tile per pair of blocks.
    Sampling determines only the number of blocks; every fingerprint is assigned to its tiles.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = golay.generate_blocking_keys(
                batch["fingerprint"].to_numpy(), max_distance
            )
            yield pa.record_batch(list(keys), ["key", "fingerprint"])

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        return df.mapInArrow(generate_keys, "key int, fingerprint long")

    sample_modulus = max(block_rows // SAMPLES_PER_BLOCK, 1)
    sample_df = with_blocking_keys(
        fingerprints_df.filter(pmod(F.hash("fingerprint"), lit(sample_modulus)) == 0)
    )
    block_counts_df = sample_df.groupBy("key").agg(
        ceil(count("*") * sample_modulus / block_rows).alias("blocks")
    )
    skewed_keys = LookupTable.of(block_counts_df.filter(col("blocks") > 1))
    n_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    tile = least(block_id, "other") * n_blocks + greatest(block_id, "other")
    return (
        skewed_keys.attach_to(with_blocking_keys(fingerprints_df), "fingerprint")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select("key", tile.alias("tile"), "fingerprint")
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for sorted tiles, buffering each batch's last tile as it may be incomplete."""
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        tile_starts = np.flatnonzero(np.diff(rows[:2], prepend=-1).any(axis=0))
        pending = rows[:, tile_starts[-1] :]
        yield _build_spanning_forest(
            rows[2, : tile_starts[-1]], np.diff(tile_starts), max_distance
        )
    yield _build_spanning_forest(pending[2], np.array([pending.shape[1]]), max_distance)


def _build_spanning_forest(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint in consecutive tiles of ``tile_sizes`` to the smallest in its component.

    The bits are split into ``max_distance + 1`` interleaved bands, so near-duplicates match exactly
    in at least one. Sorting a tile by each band in turn avoids most comparisons and misses no pair.
    """
    has_candidates = np.repeat(tile_sizes > 1, tile_sizes)
    tile_hashes = np.repeat(
        mix64(np.arange(len(tile_sizes), dtype=np.uint64)), tile_sizes
    )[has_candidates]
    nodes, members = np.unique(fingerprints[has_candidates], return_inverse=True)
    roots = np.arange(len(nodes))
    bits = nodes.astype(np.uint64)
    for band in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(band, 64, max_distance + 1))
        )
        buckets = tile_hashes ^ (bits[members] & band_mask)
        counts = np.unique(buckets, return_counts=True)[1]
        for left, right in _find_near_pairs(
            bits, members[np.argsort(buckets)], counts, max_distance
        ):
            roots = merge_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch([nodes[non_roots], nodes[roots[non_roots]]], ["high", "low"])


def _find_near_pairs(
    bits: np.ndarray, members: np.ndarray, counts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs in consecutive buckets of ``counts`` members, one offset at a time."""
    bucket_sizes = np.repeat(counts, counts)
    for offset in range(1, counts.max(initial=0)):
        if offset.bit_count() == 1:
            members = members[bucket_sizes > offset]
            bucket_sizes = bucket_sizes[bucket_sizes > offset]
            values = bits[members]
        matches = np.flatnonzero(
            np.bitwise_count(values[offset:] ^ values[:-offset]) <= max_distance
        )
        yield members[matches], members[matches + offset]

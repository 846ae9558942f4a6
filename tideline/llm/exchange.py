"""Exchange clustering: assign each word to the class that maximizes the bigram likelihood.

Words are bucketed into blocks by key, and several blocks share a home partition (``home``), which
stores their bigrams and reassigns their words one block at a time. Between sweeps, partitions
exchange only the class assignments they need.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tideline.llm.texts import release_memory
from tideline.session import checkpoint_df, get_shared_dir

MIN_GAIN = 1e-3
MOVE_BATCH_SIZE = 512
MAX_UNCOMPRESSED_BIGRAMS = 100_000
BIGRAM_MERGE_THRESHOLD = 2_000_000
BLOCKS_PER_PARTITION = 8
SUM_BATCH_SIZE = 256
NEIGHBOR_BITS = np.iinfo(np.uint32).bits
BIGRAM_CHUNK_SCHEMA = "home int, piece binary"


@dataclass(frozen=True)
class PartitionLayout:
    """Key and partitioning scheme for words. A word's block is its key modulo ``blocks``.

    Non-negative keys are frequency ranks, with 0 reserved for the text boundary. Words with a
    negative key and fewer than ``min_count`` occurrences are pooled by key modulo ``pools``, and
    each pool is reassigned as a unit. Blocks are distributed over at least ``cores`` partitions
    (capped at ``blocks``); the partition count does not affect class assignments.
    """

    classes: int
    blocks: int
    pools: int
    min_count: int
    cores: int

    @property
    def homes(self) -> int:
        return min(
            self.blocks, max(self.cores, math.ceil(self.blocks / BLOCKS_PER_PARTITION))
        )

    def home_of(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.blocks * self.homes // self.blocks

    def pooled(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (keys < 0) & (counts < self.min_count)

    def by_block(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique ``keys`` sorted by block and then value, with inverse indices."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        order = np.argsort(_downcast(unique_keys % self.blocks), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return unique_keys[order], inverse_order[inverse]


class Bigrams(NamedTuple):
    """Bigram adjacency lists: each word's key and degree, and each bigram's neighbor and count.

    ``others`` stores twice the neighbor's rank, plus 1 if the neighbor precedes the word. Unranked
    neighbors use rank -1 and store their 64-bit key in ``hashes``, keeping most bigrams compact.
    """

    keys: np.ndarray
    degrees: np.ndarray
    others: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        neighbor_keys: np.ndarray,
        edges: np.ndarray,
        counts: np.ndarray,
    ) -> Bigrams:
        """Build from sorted ``edges``, bit-packed as (key index, neighbor index, direction)."""
        degrees = np.diff(
            np.searchsorted(edges, np.arange(len(keys) + 1) << NEIGHBOR_BITS)
        )
        directed_indices = edges.astype(np.uint32)
        neighbors = _expand_directions(np.maximum(neighbor_keys, -1))[directed_indices]
        return cls(
            keys,
            degrees,
            neighbors,
            _downcast(counts),
            neighbor_keys[directed_indices[neighbors < 0] >> 1],
        )

    def split(self, group_ids: np.ndarray) -> Iterator[tuple[int, Bigrams]]:
        """Yield a copy of each group's bigrams. The per-word ``group_ids`` must be ascending."""
        offsets = np.append(0, np.cumsum(self.degrees))
        hashed_indices = np.flatnonzero(self.others < 0)
        for group_id, word_slice in _iter_group_slices(group_ids):
            bounds = offsets[[word_slice.start, word_slice.stop]]
            edge_slice = slice(*bounds)
            hash_slice = slice(*np.searchsorted(hashed_indices, bounds))
            fields = zip(
                self,
                (word_slice, word_slice, edge_slice, edge_slice, hash_slice),
                strict=True,
            )
            yield group_id, Bigrams(
                *(values[field_slice].copy() for values, field_slice in fields)
            )


@dataclass(frozen=True)
class Clustering:
    """Class assignments for the pools and class transition counts for the corpus."""

    pool_classes: np.ndarray
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The class-dependent term of the corpus log-likelihood, per token."""
        class_counts = self.transitions.sum(axis=1)
        return (
            _x_log_x(self.transitions).sum() - 2 * _x_log_x(class_counts).sum()
        ) / max(class_counts.sum(), 1)


def build_bigram_chunks(
    keys: np.ndarray, token_ids: np.ndarray, layout: PartitionLayout
) -> pa.RecordBatch:
    """Count bigrams in the circular sequence ``keys[token_ids]`` for both words' partitions."""
    keys, inverse = layout.by_block(keys)
    second = inverse[token_ids]
    first = np.roll(second, 1)
    edges = np.append(
        (first << NEIGHBOR_BITS) + 2 * second, (second << NEIGHBOR_BITS) + 2 * first + 1
    )
    chunks = dict(
        Bigrams.of(keys, keys, *_count_unique(edges)).split(layout.home_of(keys))
    )
    packed_chunks = pa.array([_pack(*chunk) for chunk in chunks.values()])
    return pa.record_batch(
        [pa.array(list(chunks), pa.int32()), packed_chunks], ["home", "piece"]
    )


def run_exchange_clustering(
    chunks_df: DataFrame, layout: PartitionLayout, max_sweeps: int
) -> tuple[Clustering, DataFrame]:
    """Cluster the words in the output of :func:`build_bigram_chunks`.

    Class 0 is reserved for the text boundary. The top-ranked words start in singleton classes and
    all others in the last class. Only per-class and per-pool aggregates reach the driver. Iteration
    stops early when the likelihood no longer improves. Returns the best clustering and a DataFrame
    with the ``key`` and ``class`` of each unpooled word.
    """
    get_shared_dir(chunks_df.sparkSession)
    shuffled = chunks_df.rdd.partitionBy(layout.homes)
    graph = _checkpoint(
        shuffled.mapPartitions(partial(_build_graph, layout), True), shuffled
    )
    requests = _shuffle_and_checkpoint(
        layout, graph.flatMap(partial(_emit_class_requests, layout))
    )
    routes = _checkpoint(
        _map_copartitioned(
            layout, _build_routing_table, graph, requests, in_place=True
        ),
        requests,
    )

    messages = _shuffle_and_checkpoint(
        layout, _map_copartitioned(layout, _send_initial_classes, routes)
    )
    pool_classes = np.full(layout.pools, layout.classes - 1)
    history = []
    zero_value = _pack(
        np.zeros((layout.classes + layout.pools) * 2 * layout.classes, np.int64)
    )
    for remaining in range(max_sweeps, -1, -1):
        partial_sums = _map_copartitioned(layout, _sums, graph, messages)
        total = partial_sums.treeAggregate(
            zero_value, _add_packed, _add_packed, 1 + (layout.homes > SUM_BATCH_SIZE)
        )
        total = _unpack(total)[0].reshape(-1, 2 * layout.classes).astype(float)
        table, pool_contexts = np.split(total, [layout.classes])
        history.append((Clustering(pool_classes, table[:, : layout.classes]), messages))
        converged = (
            len(history) > 1
            and history[-1][0].likelihood < history[-2][0].likelihood + MIN_GAIN
        )
        if converged or not remaining:
            break
        pool_classes, table = sweep(pool_contexts, pool_classes, table)
        reassign = partial(_reassign_classes, table=table, pool_classes=pool_classes)
        messages = _shuffle_and_checkpoint(
            layout, _map_copartitioned(layout, reassign, graph, routes, messages)
        )

    best, messages = max(history, key=lambda entry: entry[0].likelihood)
    assignments = _map_copartitioned(layout, _pack_assignments, graph, messages)
    packed_df = chunks_df.sparkSession.createDataFrame(assignments, "placed binary")
    return best, checkpoint_df(
        packed_df.mapInArrow(_unpack_assignments, "key long, class long")
    )


def sweep(
    contexts: np.ndarray, assignments: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign each row to the class with the largest likelihood gain.

    ``table`` holds corpus-wide context counts by class; an updated copy is returned with the new
    assignments. The most frequent rows are processed individually. Rarer rows have little effect
    on the counts and are processed in batches.
    """
    assignments = assignments.copy()
    table = table.copy("F")
    counts = contexts.sum(axis=1) / 2
    order = np.argsort(-counts, kind="stable")
    order = order[(counts[order] > 0) & (assignments[order] > 0)]
    offset = 0
    while offset < len(order):
        batch = order[offset : offset + min(1 + offset // 32, MOVE_BATCH_SIZE)]
        batch_contexts = contexts[batch]
        old_classes = assignments[batch]
        class_counts = table.sum(axis=1, keepdims=True) / 2
        gains = _gains(batch_contexts, old_classes, table) - 2 * _gains(
            counts[batch, None], old_classes, class_counts
        )
        assignments[batch] = new_classes = 1 + gains[:, 1:].argmax(axis=1)
        changed = new_classes != old_classes
        class_ids = np.arange(len(table))[:, None]
        deltas = (class_ids == new_classes[changed]).astype(float) - (
            class_ids == old_classes[changed]
        )
        table += (batch_contexts[changed].T @ deltas.T).T
        offset += len(batch)
    return assignments, table


def _gains(rows: np.ndarray, old_classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute each row's gain in sum(x log x) per class, after removal from its old class."""
    flat_indices = np.flatnonzero(rows > 0)
    width = rows.shape[1]
    (row_indices, col_indices), counts = np.divmod(flat_indices, width), rows.take(
        flat_indices
    )
    unique_pairs, inverse = np.unique(
        counts.astype(np.int64) * width + col_indices, return_inverse=True
    )
    pair_counts, pair_cols = np.divmod(unique_pairs, width)
    deltas = _x_log_x(table.T[pair_cols] + pair_counts[:, None].astype(float))
    deltas -= _x_log_x(table.T)[pair_cols]
    indicator = np.zeros((len(rows), len(unique_pairs)))
    indicator[row_indices, inverse] = 1
    gains = indicator @ deltas
    old_totals = table[old_classes[row_indices], col_indices]
    gains[np.arange(len(rows)), old_classes] = np.bincount(
        row_indices, _x_log_x(old_totals) - _x_log_x(old_totals - counts)
    )
    return gains


def _checkpoint(rdd: RDD, source: RDD) -> RDD:
    """Checkpoint ``rdd`` and clean up the shuffle dependencies of its ``source``."""
    rdd.checkpoint()
    rdd.context.runJob(rdd, lambda rows: [sum(1 for _ in rows)], [0])
    source.cleanShuffleDependencies(blocking=True)
    return rdd


def _shuffle_and_checkpoint(layout: PartitionLayout, messages: RDD) -> RDD:
    """Partition and checkpoint ``messages`` so that later reads need no second Python worker."""
    shuffled = messages.partitionBy(layout.homes)
    return _checkpoint(shuffled.mapPartitions(iter, True), shuffled)


def _map_copartitioned(
    layout: PartitionLayout, func: Callable, *rdds: RDD, in_place: bool = False
) -> RDD:
    """Group co-partitioned ``(home, (name, payload))`` rows by home and apply ``func`` to each."""

    def process_partition(rows: Iterable[tuple]) -> Iterator:
        state_by_home = defaultdict(dict)
        for home, (name, payload) in rows:
            state_by_home[home][name] = payload
        while state_by_home:
            yield from func(layout, *state_by_home.popitem())
        release_memory()

    return (
        reduce(RDD.union, rdds)
        .partitionBy(layout.homes)
        .mapPartitions(process_partition, in_place)
    )


class _BigramBuffer:
    """Buffer a block's bigram chunks, compressing and merging them at size thresholds."""

    def __init__(self) -> None:
        self._packed, self._loose = [], []
        self._unpacked = 0
        self._room = BIGRAM_MERGE_THRESHOLD

    def add(self, chunk: Bigrams) -> None:
        self._loose.append(chunk)
        self._unpacked += len(chunk.others)
        self._room -= len(chunk.others)
        if self._room < 0:
            merged = self.take()
            self._packed, self._room = [_pack(*merged)], max(
                BIGRAM_MERGE_THRESHOLD, len(merged.others) // 2
            )
        elif self._unpacked > MAX_UNCOMPRESSED_BIGRAMS:
            self._packed.append(
                _pack(*map(np.concatenate, zip(*self._loose, strict=True)))
            )
            self._loose, self._unpacked = [], 0

    def take(self) -> Bigrams:
        """Drain the buffer and return the aggregated bigram counts, sorted by key."""
        columns = zip(*map(_unpack, self._packed), *self._loose, strict=True)
        keys, degrees, neighbors, counts, hashes = map(np.concatenate, columns)
        self._packed, self._loose, self._unpacked = [], [], 0
        del columns
        keys, key_indices = np.unique(keys.astype(np.int64), return_inverse=True)
        hashes, hash_indices = np.unique(hashes, return_inverse=True)
        ranks = np.arange(int(neighbors.max(initial=0)) // 2 + 1)
        edges = np.repeat(key_indices << NEIGHBOR_BITS, degrees)
        edges += neighbors
        edges[neighbors < 0] += 2 * (1 + len(ranks) + hash_indices)

        # Most counts are 1, so sort the edges without counts and add the excess afterwards.
        repeated_edges = edges[counts > 1]
        extra_counts = counts[counts > 1].astype(np.int64) - 1
        del neighbors, counts, hash_indices
        edges, totals = _count_unique(edges)
        np.add.at(totals, np.searchsorted(edges, repeated_edges), extra_counts)
        return Bigrams.of(keys, np.append(ranks, hashes), edges, totals)


def _build_graph(layout: PartitionLayout, rows: Iterable[tuple]) -> Iterator[tuple]:
    buffers_by_home = defaultdict(lambda: defaultdict(_BigramBuffer))
    for home, packed_chunk in rows:
        chunk = Bigrams(*_unpack(packed_chunk))
        for block, block_chunk in chunk.split(
            chunk.keys.astype(np.int64) % layout.blocks
        ):
            buffers_by_home[home][block].add(block_chunk)
    for home, buffers in buffers_by_home.items():
        yield from _build_partition_graph(
            layout, home, (buffers[block].take() for block in sorted(buffers))
        )
    release_memory()


def _build_partition_graph(
    layout: PartitionLayout, home: int, blocks: Iterable[Bigrams]
) -> Iterator[tuple]:
    """Yield a partition's words, the keys whose classes it needs, and bigrams indexed by those."""
    keys = []
    packed_blocks = []
    required_keys = np.zeros(0, np.int64)
    for block in blocks:
        ranks = np.flatnonzero(np.bincount((block.others >> 1) + 1)[1:])
        required_keys = _count_unique(
            np.concatenate([required_keys, block.keys, ranks, block.hashes])
        )[0]
        keys.append(block.keys)
        packed_blocks.append(_pack(*block[1:]))
        del block
    release_memory()
    ordered_keys, positions = layout.by_block(required_keys)
    index_by_rank = np.zeros(required_keys.max(initial=0) + 2, np.int64)
    index_by_rank[required_keys[required_keys >= 0]] = positions[required_keys >= 0]

    index_by_neighbor = _expand_directions(index_by_rank)
    word_counts = []
    bigrams = []
    for degrees, neighbors, counts, hashes in map(_unpack, packed_blocks):
        directed_indices = index_by_neighbor[neighbors]
        directed_indices[neighbors < 0] += (
            2 * positions[np.searchsorted(required_keys, hashes)]
        )
        word_counts.append(
            np.add.reduceat(counts, np.cumsum(degrees) - degrees, dtype=np.int64) // 2
        )
        bigrams.append(_pack(degrees, directed_indices, counts))
    yield home, ("words", _pack(np.concatenate(keys), np.concatenate(word_counts)))
    yield home, ("needs", _pack(ordered_keys))
    yield home, ("bigrams", bigrams)


def _count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``values`` in place and return the unique values with their counts."""
    values.sort()
    is_boundary = np.concatenate([[True], values[1:] != values[:-1], [True]])
    counts = np.diff(np.flatnonzero(is_boundary))
    return values[is_boundary[:-1]], counts


def _expand_directions(indices: np.ndarray) -> np.ndarray:
    """Expand each index ``i`` into ``2 * i`` and ``2 * i + 1``, one per bigram direction."""
    directed_indices = np.repeat(2 * indices.astype(np.int32), 2)
    directed_indices[1::2] += 1
    return directed_indices


def _iter_group_slices(group_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value in the ascending ``group_ids`` with the slice it occupies."""
    bounds = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    for start, stop in pairwise(bounds.tolist()):
        yield int(group_ids[start]), slice(start, stop)


def _emit_class_requests(layout: PartitionLayout, row: tuple) -> Iterator[tuple]:
    home, (name, payload) = row
    if name == "needs":
        required_keys = _unpack(payload)[0].astype(np.int64)
        for receiver, key_slice in _iter_group_slices(layout.home_of(required_keys)):
            yield receiver, (home, _pack(required_keys[key_slice]))


def _get_sender_ids(state: dict) -> list[int]:
    return sorted(name for name in state if isinstance(name, int))


def _build_routing_table(
    layout: PartitionLayout, home: int, state: dict
) -> Iterator[tuple]:
    """Yield delta-encoded word indices for each requesting partition, then the initial classes."""
    keys, routes = _words(state["words"])[0], {}
    sorted_keys, order = np.unique(keys, return_index=True)
    for sender in _get_sender_ids(state):
        positions = order[np.searchsorted(sorted_keys, _unpack(state[sender])[0])]
        routes[sender] = _pack(np.diff(positions, prepend=0))
    yield home, ("routes", routes)
    last_class = layout.classes - 1
    yield home, (
        "start",
        _pack(np.where(keys < 0, last_class, np.minimum(keys, last_class))),
    )


def _send_classes(home: int, state: dict, assignments: np.ndarray) -> Iterator[tuple]:
    for receiver, deltas in state["routes"].items():
        yield receiver, (home, _pack(assignments[np.cumsum(_unpack(deltas)[0])]))


def _send_initial_classes(
    layout: PartitionLayout, home: int, state: dict
) -> Iterator[tuple]:
    return _send_classes(home, state, _unpack(state["start"])[0])


def _words(packed: bytes) -> list[np.ndarray]:
    return [values.astype(np.int64) for values in _unpack(packed)]


def _members(layout: PartitionLayout, home: int, state: dict) -> tuple[np.ndarray, ...]:
    """Return a partition's keys, pooled mask and classes (read from its message to itself)."""
    keys, counts = _words(state["words"])
    return keys, layout.pooled(keys, counts), _unpack(state[home])[0].astype(np.int64)


def _iter_blocks(layout: PartitionLayout, home: int, state: dict) -> Iterator[tuple]:
    """Yield each block's slice of :func:`_members` and a partial of :func:`_count_contexts`."""
    keys, is_pooled, assignments = _members(layout, home, state)
    neighbor_classes = np.concatenate(
        [_unpack(state[sender])[0] for sender in _get_sender_ids(state)]
    )
    columns = np.repeat(
        neighbor_classes.astype(np.min_scalar_type(2 * layout.classes)), 2
    )
    columns[1::2] += layout.classes
    for (_, key_slice), bigrams in zip(
        _iter_group_slices(keys % layout.blocks), state["bigrams"], strict=True
    ):
        yield keys[key_slice], is_pooled[key_slice], assignments[key_slice], partial(
            _count_contexts, layout, bigrams, columns
        )


def _count_contexts(
    layout: PartitionLayout,
    bigrams: bytes,
    columns: np.ndarray,
    rows: np.ndarray,
    height: int,
) -> np.ndarray:
    """Count each word's successor classes, then predecessor classes, aggregated by ``rows``."""
    (degrees, neighbors, counts), width = _unpack(bigrams), 2 * layout.classes
    flat_indices = np.repeat(rows * width, degrees)
    flat_indices += columns.take(neighbors)
    return np.bincount(flat_indices, counts, height * width).reshape(height, width)


def _sums(layout: PartitionLayout, home: int, state: dict) -> Iterator[bytes]:
    """Aggregate a partition's context counts: all words by class, then pooled words by pool."""
    total = np.zeros((layout.classes + layout.pools, 2 * layout.classes))
    pool_classes = np.zeros(layout.pools, np.int64)
    for keys, is_pooled, assignments, count_contexts in _iter_blocks(
        layout, home, state
    ):
        pool_ids = keys % layout.pools
        total += count_contexts(
            np.where(is_pooled, layout.classes + pool_ids, assignments), len(total)
        )
        pool_classes[pool_ids[is_pooled]] = assignments[is_pooled]
    np.add.at(total, pool_classes, total[layout.classes :].copy())
    yield _pack(total.ravel().astype(np.int64))


def _reassign_classes(
    layout: PartitionLayout,
    home: int,
    state: dict,
    table: np.ndarray,
    pool_classes: np.ndarray,
) -> Iterator[tuple]:
    new_assignments = []
    for keys, is_pooled, assignments, count_contexts in _iter_blocks(
        layout, home, state
    ):
        rows = np.where(is_pooled, 0, np.cumsum(~is_pooled))
        assignments[~is_pooled] = sweep(
            count_contexts(rows, rows.max() + 1)[1:], assignments[~is_pooled], table
        )[0]
        assignments[is_pooled] = pool_classes[keys[is_pooled] % layout.pools]
        new_assignments.append(assignments)
    return _send_classes(home, state, _downcast(np.concatenate(new_assignments)))


def _pack_assignments(
    layout: PartitionLayout, home: int, state: dict
) -> Iterator[tuple[bytes]]:
    keys, is_pooled, assignments = _members(layout, home, state)
    yield (_pack(keys[~is_pooled], assignments[~is_pooled]),)


def _unpack_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["placed"].to_pylist():
            yield pa.record_batch(_words(packed), ["key", "class"])


def _add_packed(acc: bytes, other: bytes) -> bytes:
    return _pack(np.add(_unpack(acc)[0], _unpack(other)[0], dtype=np.int64))


def _downcast(values: np.ndarray) -> np.ndarray:
    lower_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(lower_bound))


def _pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays in their smallest signed dtype, compressing each byte plane."""
    packed = []
    for values in map(_downcast, arrays):
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        planes = [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]
        packed.append((len(values), planes))
    return pickle.dumps(packed)


def _unpack(packed: bytes) -> list[np.ndarray]:
    arrays = []
    for size, planes in pickle.loads(packed):
        planes = [
            np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
            for plane in planes
        ]
        arrays.append(np.stack(planes, axis=1).ravel().view(f"i{len(planes)}"))
    return arrays


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(logs, out=logs), out=logs)

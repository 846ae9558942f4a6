"""Detect exact and near-duplicate matches of benchmark items in documents.

For each item length, every sliding window of that many words is fingerprinted with a SimHash of its
bigrams; a text shorter than the item is treated as one window. A Hamming index returns candidate
items within a radius, which are verified by exact weighted shingle similarity. Words are runs of
letters and digits, and matching ignores case and punctuation.

Each window size requires a pass over the words, so long items of similar length share a size. These
items are indexed by their first and last windows, and verified at full length.

A passage with inserted or deleted words does not align with its window, so spans between matching
shingles in and around a candidate window are also verified.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    map_from_entries,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tideline.functions.columns import column
from tideline.llm.hamming import HammingIndex, span_simhashes, window_simhashes
from tideline.llm.spread import with_row_ids
from tideline.llm.texts import passthrough_columns, map_texts, sanitize_text
from tideline.llm.words import Alphabet, Words, mix64
from tideline.session import checkpoint_df, create_small_df

SLICE_BYTES = 256 << 10
ITEM_OVERHEAD_BYTES = 200
SIZE_DIGITS = 6
LEAK_FIELDS = ("item_id", "start", "end", "similarity")

# (window size, window start positions, matching positions in the index for that size)
Candidates = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds. ``block_bytes`` limits the item text held by each task.

    All windows within Hamming distance ``radius`` (out of 64 bits) are verified, as are most
    within ``radius + slack``.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    slack: int = 3
    block_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document and leaked ``benchmark`` item (``item_id``, ``text``).

    Each row contains the ``keep`` columns, ``item_id``, and the ``start``, ``end`` (code points,
    end exclusive) and ``similarity`` of the best match. Ties go to the earliest passage. The
    benchmark is split into size-limited blocks of similar-length items and sent to the tasks. Each
    block scans the documents once without shuffling them.

    Null texts, and texts or items with no words, never match. Items shorter than a shingle must
    match in full. Texts of any length are searched completely, including those shorter than the
    item. Duplicate documents and null ids are each reported, items are deduplicated, and either
    input may be empty. Output columns replace ``keep`` columns with the same name.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"_leaks array<struct<item_id {id_type}, start long, end long, similarity double>>"
    keep_cols = passthrough_columns(keep, [*LEAK_FIELDS, "_leaks"])

    def find_block_leaks(items: list[Row]) -> DataFrame:
        finder = LeakFinder(items, settings)
        leaks_df = map_texts(docs, finder.find, schema, text, keep_cols, SLICE_BYTES)
        return checkpoint_df(leaks_df.select(*map(column, keep_cols), inline("_leaks")))

    return reduce(
        DataFrame.union, map(find_block_leaks, iter_item_blocks(benchmark, settings))
    )


def get_window_size(num_words: int) -> int:
    """Round an item length down to its leading bits: exact up to 64 words, then within 1/32."""
    shift = max(num_words.bit_length() - SIZE_DIGITS, 0)
    return num_words >> shift << shift


def iter_item_blocks(
    benchmark: DataFrame, settings: LeakSettings
) -> Iterator[list[Row]]:
    """Yield distinct items in one or more blocks of about ``block_bytes``, ordered by window size.

    Adjacent blocks share at most one size, so each window size is fingerprinted roughly once
    regardless of the number of blocks. There are 32 sizes for each doubling of the item length.
    """
    items_df = _add_shingle_frequencies(benchmark, settings.shingle_words)
    item_bytes = octet_length("text") + ITEM_OVERHEAD_BYTES
    totals = dict(sorted(items_df.groupBy("size").agg(F.sum(item_bytes)).collect()))
    byte_ranges = [
        {"size": size, "before": end - total, "bytes": total}
        for (size, total), end in zip(
            totals.items(), accumulate(totals.values()), strict=True
        )
    ]
    ranges_df = create_small_df(
        benchmark.sparkSession, byte_ranges, "size long, before long, bytes long"
    )
    byte_offset = col("before") + pmod(xxhash64("_row"), col("bytes"))
    offsets_df = items_df.join(broadcast(ranges_df), "size").withColumn(
        "place", byte_offset
    )
    offsets_df = checkpoint_df(
        offsets_df.select("item_id", "text", "shared", "size", "place")
    )
    for start in range(0, sum(totals.values()) or 1, settings.block_bytes):
        block_df = offsets_df.filter(
            col("place").between(start, start + settings.block_bytes - 1)
        )
        if (rows := block_df.collect()) or not totals:
            yield rows


class LeakFinder:
    """Match texts against one block of benchmark items, using a Hamming index per window size.

    Each indexed fingerprint has an anchor: (item index, offset within the item, item length).
    """

    def __init__(self, items: Sequence[Row], settings: LeakSettings) -> None:
        self._settings = settings
        self._alphabet = Alphabet("LMN")
        self._items = []
        fingerprints = defaultdict(list)
        anchors = defaultdict(list)
        words = Words([item.text for item in items], self._alphabet)
        hashes = words.hashes()
        for text_idx, item in enumerate(items):
            if tokens := words.strings(words.of_text(text_idx)):
                item_hashes = hashes[words.of_text(text_idx)]
                size, simhashes = next(
                    _iter_window_simhashes(
                        item_hashes, [get_window_size(len(item_hashes))]
                    )
                )
                for offset in {0, len(item_hashes) - size}:
                    fingerprints[size].append(simhashes[offset])
                    anchors[size].append((len(self._items), offset, len(item_hashes)))
                self._items.append((item.item_id, " ".join(tokens), item.shared or {}))
        self._anchors = {size: np.array(values) for size, values in anchors.items()}
        self._indexes = {
            size: HammingIndex(np.array(values), settings.radius, settings.slack)
            for size, values in fingerprints.items()
        }

    def find(self, texts: pa.Array) -> list[list[list[tuple]]]:
        words = Words(texts.to_pylist(), self._alphabet)
        best_matches = defaultdict(dict)
        matched_windows = defaultdict(list)

        def update_best_match(
            text_idx: int, item_idx: int, similarity: float, start: int, end: int
        ) -> None:
            best_similarity, best_start, _ = best_matches[text_idx].get(
                item_idx, (0, 0, 0)
            )
            meets_threshold = similarity >= self._settings.min_similarity
            if meets_threshold and (similarity, -start) > (
                best_similarity,
                -best_start,
            ):
                best_matches[text_idx][item_idx] = similarity, start, end

        for text_idx, start, end, item_idx in self._passages(words):
            if best_matches[text_idx].get(item_idx, (0,))[0] < 1:
                if similarity := self._similarity(
                    words.strings(slice(start, end)), item_idx
                ):
                    update_best_match(text_idx, item_idx, similarity, start, end)
                    matched_windows[text_idx, item_idx].append((start, end))
        for (text_idx, item_idx), windows in matched_windows.items():
            if best_matches[text_idx].get(item_idx, (0,))[0] < 1:
                for start, end in self._fitted(words, text_idx, item_idx, windows):
                    similarity = self._similarity(
                        words.strings(slice(start, end)), item_idx
                    )
                    update_best_match(text_idx, item_idx, similarity, start, end)
        return [[self._leaks(words, i, best_matches.get(i)) for i in range(len(texts))]]

    def _passages(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start, end, item index) per candidate, extended to the item length."""
        hashes = words.hashes()
        candidates = chain(
            self._near_windows(words, hashes), self._near_short_texts(words, hashes)
        )
        for size, window_starts, anchor_indices in candidates:
            item_indices, offsets, lengths = self._anchors[size][anchor_indices].T
            text_indices = words.text_of(window_starts)
            text_starts = words.firsts[text_indices]
            text_ends = words.firsts[text_indices + 1]
            starts = np.maximum(
                np.minimum(window_starts - offsets, text_ends - lengths), text_starts
            )
            passages = np.c_[
                text_indices,
                starts,
                np.minimum(starts + lengths, text_ends),
                item_indices,
            ]
            yield from sorted(set(map(tuple, passages.tolist())))

    def _fitted(
        self, words: Words, text_idx: int, item_idx: int, windows: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Pad windows by the maximum match length, merge overlaps and yield each best span."""
        _, item_text, shingle_freqs = self._items[item_idx]
        item_words = item_text.split(" ")
        bounds = words.of_text(text_idx)
        regions = []
        min_similarity = self._settings.min_similarity
        shingle_size = self._settings.shingle_words
        margin = (
            math.ceil(len(item_words) / min_similarity)
            if min_similarity > 0
            else bounds.stop
        )
        for start, end in sorted(windows):
            start = max(start - margin, bounds.start)
            end = min(end + margin, bounds.stop)
            if regions and start <= regions[-1][1]:
                start = regions.pop()[0]
            regions.append((start, end))
        for start, end in regions:
            region_words = words.strings(slice(start, end))
            span_start, span_end = find_closest_span(
                item_words, region_words, shingle_freqs, shingle_size, margin
            )
            yield start + span_start, start + span_end

    def _near_windows(self, words: Words, hashes: np.ndarray) -> Iterator[Candidates]:
        for size, simhashes in _iter_window_simhashes(hashes, self._indexes):
            starts, anchor_indices = self._indexes[size].search(simhashes)
            if len(starts):
                in_bounds = starts + size <= words.firsts[words.text_of(starts) + 1]
                yield size, starts[in_bounds], anchor_indices[in_bounds]

    def _near_short_texts(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[Candidates]:
        word_counts = np.diff(words.firsts)
        short_indices = np.flatnonzero(
            (word_counts > 1) & (word_counts < max(self._indexes, default=0))
        )
        short_indices = short_indices[np.argsort(word_counts[short_indices])]
        starts = words.firsts[short_indices]
        word_counts = word_counts[short_indices]
        simhashes = span_simhashes(_hash_bigrams(hashes), starts, word_counts - 1)
        for size, index in self._indexes.items():
            query_indices, anchor_indices = index.search(
                simhashes[: np.searchsorted(word_counts, size)]
            )
            if len(query_indices):
                yield size, starts[query_indices], anchor_indices

    def _similarity(self, window_words: list[str], item_idx: int) -> float:
        _, item_text, shingle_freqs = self._items[item_idx]
        return weighted_similarity(
            item_text.split(" "),
            window_words,
            shingle_freqs,
            self._settings.shingle_words,
        )

    def _leaks(self, words: Words, text_idx: int, matches: dict | None) -> list[tuple]:
        if not matches:
            return []
        (starts, ends), text_start = words.offsets(text_idx), words.firsts[text_idx]
        return [
            (
                self._items[item_idx][0],
                starts[start - text_start],
                ends[end - text_start - 1],
                similarity,
            )
            for item_idx, (similarity, start, end) in matches.items()
        ]


def _iter_window_simhashes(
    word_hashes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield SimHashes per window size in words. Bigrams prevent stop words from dominating."""
    if 1 in sizes:
        yield 1, word_hashes
    bigram_counts = [size - 1 for size in sizes if size > 1]
    for size, simhashes in window_simhashes(_hash_bigrams(word_hashes), bigram_counts):
        yield size + 1, simhashes


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return mix64(mix64(word_hashes[:-1]) + word_hashes[1:])


def count_shingles(words: list[str], shingle_size: int) -> Counter:
    shifted = [words[offset:] for offset in range(min(shingle_size, len(words)))]
    return Counter(map(" ".join, zip(*shifted, strict=False)))


def weighted_similarity(
    item_words: list[str],
    window_words: list[str],
    shingle_freqs: dict[str, int],
    shingle_size: int,
) -> float:
    """Return the weighted Jaccard similarity of two word lists' shingle multisets.

    Shingles that occur in many items according to ``shingle_freqs``, such as common instructions,
    are down-weighted. Shingles found only in the window get the item's mean shingle weight.
    """
    item_shingles = count_shingles(item_words, shingle_size)
    window_shingles = count_shingles(window_words, shingle_size)
    if item_shingles.keys().isdisjoint(window_shingles):
        return 0.0

    def sum_weights(counts: Counter) -> float:
        return math.fsum(
            n / (1 + math.log(shingle_freqs.get(shingle, 1)))
            for shingle, n in counts.items()
        )

    unmatched_ratio = (window_shingles - item_shingles).total() / item_shingles.total()
    return sum_weights(item_shingles & window_shingles) / (
        sum_weights(item_shingles) * (1 + unmatched_ratio)
    )


def find_closest_span(
    item_words: list[str],
    text_words: list[str],
    shingle_freqs: dict[str, int],
    shingle_size: int,
    longest: int,
) -> tuple[int, int]:
    """Return the span of ``text_words`` with the highest :func:`weighted_similarity`.

    Candidate spans start at the beginning of a run of matching shingles, end at any matching
    shingle, and contain at most ``longest`` shingles.
    """
    shingle_size = min(shingle_size, len(item_words))
    item_shingles = count_shingles(item_words, shingle_size)
    text_shingles = [
        " ".join(text_words[i : i + shingle_size])
        for i in range(len(text_words) - shingle_size + 1)
    ]
    hits = [i for i, shingle in enumerate(text_shingles) if shingle in item_shingles]
    total = item_shingles.total()
    best_score = 0.0
    best_span = (0, 0)
    for hit_idx, first in enumerate(hits):
        if hit_idx and hits[hit_idx - 1] == first - 1:
            continue
        remaining = dict(item_shingles)
        num_matched = 0
        weight = 0.0
        for last in hits[hit_idx : bisect_left(hits, first + longest)]:
            if remaining[text_shingles[last]]:
                remaining[text_shingles[last]] -= 1
                num_matched += 1
                weight += 1 / (1 + math.log(shingle_freqs.get(text_shingles[last], 1)))
                if (
                    score := weight / (total + last + 1 - first - num_matched)
                ) > best_score:
                    best_score = score
                    best_span = (first, last + shingle_size)
    return best_span


def _add_shingle_frequencies(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Deduplicate the items and add their window ``size`` and shingle frequencies.

    The ``shared`` column maps each shingle that also occurs in other items to its item count.
    """
    alphabet = Alphabet("LMN")

    def extract_sizes_and_shingles(texts: pa.Array) -> list[list]:
        words = Words(texts.to_pylist(), alphabet)
        tokenized = [words.strings(words.of_text(i)) for i in range(len(texts))]
        sizes = [get_window_size(len(tokens)) for tokens in tokenized]
        return [
            sizes,
            [list(count_shingles(tokens, shingle_size)) for tokens in tokenized],
        ]

    items_df = benchmark.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    items_df = with_row_ids(
        map_texts(
            items_df,
            extract_sizes_and_shingles,
            "size long, shingles array<string>",
            "text",
            items_df.columns,
        )
    )
    shingles_df = items_df.select("_row", explode("shingles").alias("shingle"))
    common_df = shingles_df.groupBy("shingle").count().filter(col("count") > 1)
    freq_map = map_from_entries(collect_list(struct("shingle", "count")))
    freqs_df = (
        shingles_df.join(common_df, "shingle")
        .groupBy("_row")
        .agg(freq_map.alias("shared"))
    )
    return items_df.drop("shingles").join(freqs_df, "_row", "left")

"""Language identification from word frequencies, with backoff to shorter character n-grams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    collect_list,
    collect_set,
    element_at,
    every,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    map_from_entries,
    max_by,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tideline.functions.columns import column, let, shared_columns
from tideline.llm.spread import LookupTable, limit_partitions, with_row_ids
from tideline.llm.texts import (
    passthrough_columns,
    map_texts,
    release_memory,
    slice_batches,
    sanitize_text,
)
from tideline.llm.words import Alphabet, SpanHasher, Words, code_points, expand
from tideline.operators.joins import salt_hot_keys
from tideline.operators.skew import slice_count
from tideline.session import checkpoint_df

UNDETERMINED = "und"
WORD_FEATURE_SIZE = 0
MAX_BROADCAST_WORD_LENGTH = 64
SLICE_BYTES = 2 << 20
TEXTS_PER_TASK = 25_000
ROWS_PER_BUCKET = 300_000
MAX_BUFFER_BYTES = 32 << 20
LIST_BATCH_BYTES = 4 << 20
SEPARATOR = "\n"
FEATURE_LIST_SCHEMA = "bucket int, lang string, size int, count long, features string"
RESULT_COLUMNS = ("lang_pred", "score")


@dataclass(frozen=True)
class LanguageModel:
    """The ``frequent`` features broadcast to every task, plus lookup tables if any are left out.

    ``rare_words`` and ``grams`` hold the ``gain`` for each ``feature`` and ``lang`` index.
    ``frequent_grams`` is the n-gram subset of ``frequent``, used for out-of-vocabulary (OOV) words.
    ``rare_count`` is the number of entries not included in ``frequent``.
    """

    frequent: FeatureFrequencies
    rare_words: DataFrame | None = None
    grams: DataFrame | None = None
    frequent_grams: FeatureFrequencies | None = None
    rare_count: int = 0


def fit_language_model(
    labelled_df: DataFrame,
    max_ngram_size: int = 4,
    max_entries: int = 1_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of texts with a non-null ``lang``.

    No features are pruned. Up to ``max_entries`` counts for the most frequent features are
    broadcast and the rest are looked up with a join, so the limit does not affect scores.
    """
    texts = labelled_df.select(column(lang).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    texts = texts.where(F.col("lang").isNotNull())
    buckets = slice_count(labelled_df)
    # Each task emits its distinct words once, so coalesce small partitions to shrink the shuffle.
    cores = labelled_df.sparkSession.sparkContext.defaultParallelism
    texts = texts.coalesce(max(cores, math.ceil(texts.count() / TEXTS_PER_TASK)))
    words = _aggregate_feature_counts(texts, partial(_count_words, buckets=buckets))
    vocab = limit_partitions(words.select("lang", "count", "feature"), words.count())
    ngrams = _aggregate_feature_counts(
        vocab, partial(_count_ngrams, buckets=buckets, longest=max_ngram_size)
    )

    # A single pass over the vocabulary provides its totals, its size and the broadcast cutoff.
    is_short = length("feature") <= MAX_BROADCAST_WORD_LENGTH
    table_key = xxhash64("lang", "size")
    levels = checkpoint_df(
        words.union(ngrams)
        .groupBy("lang", "size", "level", is_short.alias("short"))
        .agg(F.count("*"), F.sum("count"), F.min("count"))
        .toDF("lang", "size", "level", "short", "entries", "total", "least")
    )
    totals = LookupTable.of(
        levels.groupBy(table_key.alias("table")).agg(F.sum("total").alias("total"))
    )

    def to_log_frequencies(counts: DataFrame) -> DataFrame:
        log_frequency = log10(F.col("count") / F.col("total")).alias("log_frequency")
        with_totals = totals.attach_to(counts.withColumn("table", table_key), "feature")
        return with_totals.select("lang", "size", "feature", log_frequency)

    n_entries, all_short, min_log_frequency, languages = _summarize_levels(levels)
    languages = sorted(languages)
    penalty = (min_log_frequency or 0) - 1
    make_frequencies = partial(
        FeatureFrequencies, languages=languages, penalty=penalty, longest=max_ngram_size
    )
    if not n_entries or (n_entries <= max_entries and all_short):
        return LanguageModel(
            make_frequencies(to_log_frequencies(words.union(ngrams)).toArrow())
        )

    is_frequent = is_short & (
        F.col("level") >= _find_cutoff_level(levels.where("short"), max_entries)
    )
    broadcast_entries = to_log_frequencies(
        words.union(ngrams).where(is_frequent)
    ).toArrow()
    lang_id = (array_position(lit(languages), F.col("lang")) - 1).cast("int")
    gain_cols = [
        "feature",
        lang_id.alias("lang"),
        (F.col("log_frequency") - penalty).alias("gain"),
    ]
    return LanguageModel(
        make_frequencies(broadcast_entries),
        to_log_frequencies(words.where(~is_frequent)).select(gain_cols),
        to_log_frequencies(ngrams).select(gain_cols),
        make_frequencies(
            broadcast_entries.filter(pc.field("size") != WORD_FEATURE_SIZE)
        ),
        n_entries - len(broadcast_entries),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with ``keep``, ``lang_pred`` and a ``score`` from 0 to 1.

    Prediction uses the full text and no other columns. ``score`` is the predicted language's mean
    word frequency, normalized across languages. Null texts, texts without letters and all texts
    scored by an empty model get ``und`` and 0. Ties, such as for an unknown script, resolve to the
    first language alphabetically. Rows are scored independently, so duplicate rows and null ids are
    preserved, and empty input returns no rows. A result column replaces a ``keep`` column of the
    same name.
    """
    if model.rare_words is None:
        schema = "lang_pred string, score double"
        return map_texts(docs, model.frequent.predict, schema, text, keep, SLICE_BYTES)

    keep_cols = passthrough_columns(keep, RESULT_COLUMNS)
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    source = docs.select(*map(column, [*keep_cols, text])).toDF(*aliases, "text")
    schema = "has_letter boolean, n_words long, sums array<double>, rest array<string>"
    partial_scores = map_texts(
        source, model.frequent.sum_known, schema, "text", aliases, SLICE_BYTES
    )
    partial_scores = with_row_ids(partial_scores)
    rare_gains_df = _join_rare_word_gains(
        partial_scores.select("_row", explode("rest").alias("feature")), model
    )

    rare_gains = F.col("more")
    n_words = greatest("n_words", lit(1))
    means = transform(
        "sums", lambda gain, lang: (gain + coalesce(rare_gains[lang], lit(0))) / n_words
    )
    max_mean = array_max("means")
    best_position = array_position("means", max_mean).cast("int")
    best_lang = element_at(lit(model.frequent.languages), best_position)
    ratios = let(
        max_mean,
        lambda maximum: transform("means", lambda mean: F.pow(10.0, mean - maximum)),
    )
    normalizer = aggregate(ratios, lit(0.0), lambda total, ratio: total + ratio)
    scored = (
        partial_scores.drop("rest")
        .join(rare_gains_df, "_row", "left")
        .withColumn("means", means)
    )
    return scored.select(
        *aliases,
        when(F.col("has_letter"), best_lang).otherwise(UNDETERMINED),
        when(F.col("has_letter"), 1 / normalizer).otherwise(0.0),
    ).toDF(*keep_cols, *RESULT_COLUMNS)


def _aggregate_feature_counts(df: DataFrame, count_fn: Callable) -> DataFrame:
    """Sum the per-task counts from ``count_fn``, with each feature's log max count as ``level``.

    Most features are rare and the per-row overhead would exceed their size, so they are shuffled in
    lists. All counts for a feature land in the same bucket, which avoids a second shuffle.
    """
    feature_lists = df.mapInArrow(
        lambda batches: _group_feature_counts(count_fn(batches)), FEATURE_LIST_SCHEMA
    )
    max_count = F.max("count").over(Window.partitionBy("bucket", "size", "feature"))
    return checkpoint_df(
        feature_lists.repartition("bucket")
        .withColumn("feature", explode(split("features", SEPARATOR)))
        .groupBy("bucket", "lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
        .select(
            "lang",
            "size",
            "count",
            "feature",
            floor(log2(max_count) * 4).alias("level"),
        )
    )


def _summarize_levels(levels: DataFrame) -> Row:
    """Return the entry count, whether all are short, the min log frequency and the languages."""
    stats = levels.groupBy("lang", "size").agg(
        F.sum("entries").alias("entries"),
        every("short").alias("short"),
        log10(F.min("least") / F.sum("total")).alias("rarest"),
    )
    summary_cols = [
        F.sum("entries"),
        every("short"),
        F.min("rarest"),
        collect_set("lang"),
    ]
    return stats.agg(*summary_cols).first()


def _find_cutoff_level(levels: DataFrame, limit: int) -> int:
    """Return the lowest ``level`` with at most ``limit`` entries at or above it."""
    for level, count in sorted(
        levels.groupBy("level").sum("entries").collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return level + 1
    return 0


def _join_rare_word_gains(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """For each ``_row``, sum the per-language gains of the words that were not broadcast."""
    buckets = _choose_bucket_count(
        occurrences.sparkSession, occurrences.count() + model.rare_count
    )
    occurrences, words = salt_hot_keys(occurrences, model.rare_words, ["feature"])
    join_keys = shared_columns(occurrences, words)
    occurrences = _repartition_by_bucket(occurrences, join_keys, buckets)
    words = _repartition_by_bucket(words, join_keys, buckets)
    oov_word = (
        when(F.col("lang").isNull(), F.col("feature")).otherwise("").alias("feature")
    )
    joined = occurrences.join(words.hint("merge"), [*join_keys, "bucket"], "left")
    aggregated = checkpoint_df(
        _repartition_by_bucket(
            joined.select("lang", "gain", "_row", oov_word), ["_row"], buckets
        )
        .groupBy("bucket", "_row", "lang", F.col("feature").alias("unseen"))
        .agg(F.sum(coalesce("gain", lit(1.0))).alias("amount"))
        .drop("bucket")
    )
    lang_ids = range(len(model.frequent.languages))
    lang_one_hot = array(*[(F.col("lang") == lang).cast("double") for lang in lang_ids])
    matched = aggregated.where(F.col("lang").isNotNull()).select(
        "_row", "amount", lang_one_hot
    )

    # Only OOV words with an n-gram that was not broadcast need the second join.
    unmatched = aggregated.where(F.col("lang").isNull())
    unmatched = unmatched.select(
        "_row", xxhash64("unseen").alias("word"), "amount", "unseen"
    )
    schema = "_row long, amount double, means array<double>"
    resolved = unmatched.mapInArrow(model.frequent_grams.settled_words, schema)
    schema = "_row long, word long, amount double, size int, feature string"
    gains_by_lang = map_from_entries(collect_list(struct("lang", "gain")))
    ngram_lookup = LookupTable.of(
        model.grams.groupBy("feature").agg(gains_by_lang.alias("gains"))
    )
    means = array(*[avg(coalesce(F.col("gains")[lang], lit(0))) for lang in lang_ids])
    backoff_gains = (
        ngram_lookup.attach_to(
            unmatched.mapInArrow(model.frequent_grams.possible_grams, schema), "word"
        )
        .where(F.col("gains").isNotNull())
        .groupBy("_row", "word", "amount", "size")
        .agg(means.alias("means"))
        .groupBy("_row", "word", "amount")
        .agg(max_by("means", "size"))
        .drop("word")
    )
    total_gains = array(
        *[F.sum(F.col("amount") * F.col("means")[lang]) for lang in lang_ids]
    )
    return (
        resolved.union(backoff_gains)
        .union(matched)
        .groupBy("_row")
        .agg(total_gains.alias("more"))
    )


def _choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough buckets for ``n_rows`` and the cores, capped at the shuffle partition count."""
    needed = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_BUCKET)
    )
    return min(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition ``df`` (``feature`` plus numeric columns) by a ``bucket`` hashed from ``keys``.

    Rows are shuffled in lists, like the feature counts. A later join or aggregation whose keys
    include ``bucket`` needs no further shuffle.
    """
    numeric_cols = dict(df.drop("feature").dtypes)
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in numeric_cols.items()
    )
    return (
        df.select(
            pmod(F.hash(*keys), lit(buckets)).alias("bucket"), *numeric_cols, "feature"
        )
        .mapInArrow(_group_by_bucket, f"bucket int, {array_fields}, feature string")
        .repartitionById(buckets, "bucket")
        .withColumn("feature", split("feature", SEPARATOR))
        .select("bucket", inline(arrays_zip(*df.columns)))
    )


class FeatureFrequencies:
    """Log frequencies of words (size 0) and n-grams, built from the entries produced by fitting.

    A feature seen only in other languages is treated as ten times rarer than the rarest known
    feature. Scores are stored sparsely as gains over that penalty, so absent entries use no memory.
    """

    def __init__(
        self, entries: pa.Table, languages: list[str], penalty: float, longest: int
    ) -> None:
        lang_ids = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        sizes = entries["size"].to_numpy()
        log_freqs = entries["log_frequency"].to_numpy()
        hashes = [np.zeros(0, np.uint64)]
        for chunk in slice_batches(
            entries.select(["feature"]).to_batches(), SLICE_BYTES
        ):
            joined, starts, ends = _concat_with_offsets(chunk["feature"].to_pylist())
            hashes.append(SpanHasher(code_points(joined))(starts, ends))
        keys = np.concatenate(hashes) + sizes.astype(np.uint64)
        order = np.lexsort([lang_ids, keys])
        unique_keys, offsets = np.unique(keys[order], return_index=True)
        self.languages = languages
        self._longest = longest
        self._known = pd.Index(unique_keys)
        self._firsts = np.append(offsets, len(keys)).astype(np.int32)
        self._langs = lang_ids[order].astype(np.min_scalar_type(len(languages)))
        self._gains, gain_codes = np.unique(
            log_freqs[order] - penalty, return_inverse=True
        )
        self._gain_kinds = gain_codes.astype(np.min_scalar_type(len(self._gains)))
        self._letters = Alphabet("LM")

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        words = Words(texts.to_pylist(), self._letters)
        hasher = SpanHasher(np.where(words.in_word, words.codes, ord(" ")))
        codes, unique_idx = _factorize(hasher(words.starts, words.ends))
        gains = self._word_gains(
            hasher, words.starts[unique_idx], words.ends[unique_idx]
        )

        word_counts = np.diff(words.firsts)
        text_idx = np.repeat(np.arange(len(texts)), word_counts)
        sums = np.array(
            [np.bincount(text_idx, col.take(codes), len(texts)) for col in gains.T]
        )
        means = sums / np.maximum(word_counts, 1)
        scores = 1 / (10 ** (means - means.max(axis=0))).sum(axis=0)
        has_letter = _has_letter(texts)
        best_langs = np.array(self.languages, object)[means.argmax(axis=0)]
        return [
            np.where(has_letter, best_langs, UNDETERMINED),
            np.where(has_letter, scores, 0),
        ]

    def sum_known(self, texts: pa.Array) -> list:
        """Return each text's has-letter flag, word count, known-word gains and unknown words."""
        words = Words(texts.to_pylist(), self._letters)
        hashes = words.hashes()
        codes, unique_idx = _factorize(hashes)
        gains, hit_counts = self._means(
            hashes[unique_idx], np.arange(len(unique_idx)), len(unique_idx)
        )
        word_counts = np.diff(words.firsts)
        text_idx = np.repeat(np.arange(len(texts)), word_counts)
        sums = np.array(
            [np.bincount(text_idx, col.take(codes), len(texts)) for col in gains.T]
        )

        unknown_idx = np.flatnonzero((hit_counts == 0)[codes])
        unknown_words = pa.array(words.strings(unknown_idx), pa.string())
        unknown_by_text = pa.ListArray.from_arrays(
            np.searchsorted(unknown_idx, words.firsts), unknown_words
        )
        return [_has_letter(texts), word_counts, sums.T.tolist(), unknown_by_text]

    def settled_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the mean gains of each OOV word whose longest n-grams are all in this table."""
        for chunk in slice_batches(batches, SLICE_BYTES // len(self.languages)):
            joined, starts, ends = _concat_with_offsets(chunk["unseen"].to_pylist())
            hasher = SpanHasher(code_points(joined))
            keys, word_idx, is_resolved = self._longest_grams(hasher, starts, ends)
            means = self._means(keys, word_idx, len(chunk))[0][is_resolved]
            offsets = np.arange(0, means.size + 1, len(self.languages))
            rows = chunk.select(["_row", "amount"]).filter(is_resolved)
            yield rows.append_column(
                "means", pa.ListArray.from_arrays(offsets, means.ravel())
            )

    def possible_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row per n-gram of each unresolved word, backing off until a size has a match."""
        for chunk in slice_batches(batches, SLICE_BYTES):
            joined, starts, ends = _concat_with_offsets(chunk["unseen"].to_pylist())
            hasher = SpanHasher(code_points(joined))
            pending = np.flatnonzero(~self._longest_grams(hasher, starts, ends)[2])
            for size in range(self._longest, 0, -1):
                word_idx, begin, end = _extract_feature_spans(
                    starts[pending], ends[pending], size
                )
                ngrams = [joined[start : start + size] for start in begin.tolist()]
                rows = chunk.drop_columns(["unseen"]).take(pending[word_idx])
                rows = rows.append_column(
                    "size", pa.array(np.full(len(rows), size, np.int32))
                )
                yield rows.append_column("feature", pa.array(ngrams, pa.string()))
                is_known = (
                    self._known.get_indexer(hasher(begin, end) + np.uint64(size)) >= 0
                )
                pending = np.delete(pending, word_idx[is_known])

    def _longest_grams(
        self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the keys and word indices of the longest n-grams, and a mask of resolved words.

        A word is resolved if it has at least one such n-gram and all of them are known.
        """
        word_idx, begin, end = _extract_feature_spans(starts, ends, self._longest)
        keys = hasher(begin, end) + np.uint64(self._longest)
        is_resolved = np.bincount(word_idx, minlength=len(starts)) > 0
        is_resolved[word_idx[self._known.get_indexer(keys) < 0]] = False
        return keys, word_idx, is_resolved

    def _word_gains(
        self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return per-language word gains, backing off to the mean of the longest known n-grams."""
        gains = np.zeros((len(starts), len(self.languages)))
        pending = np.arange(len(starts))
        for size in (WORD_FEATURE_SIZE, *range(self._longest, 0, -1)):
            word_idx, begin, end = _extract_feature_spans(
                starts[pending], ends[pending], size
            )
            keys = hasher(begin, end) + np.uint64(size)
            gains[pending], hit_counts = self._means(keys, word_idx, len(pending))
            pending = pending[hit_counts == 0]
        return gains

    def _means(
        self, keys: np.ndarray, word_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, ...]:
        """Return each word's mean gains over its known ``keys``, and the number of known keys."""
        n_langs = len(self.languages)
        key_idx = self._known.get_indexer(keys)
        word_idx = word_idx[key_idx >= 0]
        key_idx = key_idx[key_idx >= 0]
        offsets = self._firsts[key_idx]
        feature_idx, entry_idx = expand(offsets, self._firsts[key_idx + 1] - offsets)
        flat_idx = word_idx[feature_idx] * n_langs + self._langs[entry_idx]
        sums = np.bincount(
            flat_idx, self._gains[self._gain_kinds[entry_idx]], n_words * n_langs
        )
        hit_counts = np.bincount(word_idx, minlength=n_words)
        return (
            sums.reshape(-1, n_langs) / np.maximum(hit_counts, 1)[:, None],
            hit_counts,
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_feature_spans(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each feature's word index, start and end. Sizes 2 and up include word boundaries."""
    if size == WORD_FEATURE_SIZE:
        return np.arange(len(starts)), starts, ends
    pad = int(size > 1)
    word_idx, begin = expand(
        starts - pad, np.maximum(ends - starts + 2 * pad - size + 1, 0)
    )
    return word_idx, begin, begin + size


def _concat_with_offsets(strings: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Join the strings with a space around each; return the text and the start and end offsets."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(lengths + 1)
    return " ".join(["", *strings, ""]), ends - lengths, ends


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per key, and the index of one occurrence of each distinct key."""
    codes, uniques = pd.factorize(keys)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _count_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    letters = Alphabet("LM")
    for lang, chunk in _split_by_language(batches):
        words = Words(chunk["text"].to_pylist(), letters)
        hashes = words.hashes()
        codes, unique_idx = _factorize(hashes)
        counts = np.bincount(codes)
        yield _make_count_batch(
            hashes[unique_idx] % buckets,
            lang,
            WORD_FEATURE_SIZE,
            counts,
            words.strings(unique_idx),
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int, longest: int
) -> Iterator[pa.RecordBatch]:
    for lang, chunk in _split_by_language(batches):
        joined, starts, ends = _concat_with_offsets(chunk["feature"].to_pylist())
        hasher = SpanHasher(code_points(joined))
        for size in range(1, longest + 1):
            word_idx, begin, end = _extract_feature_spans(starts, ends, size)
            hashes = hasher(begin, end)
            codes, unique_idx = _factorize(hashes)
            ngrams = [
                joined[start : start + size] for start in begin[unique_idx].tolist()
            ]
            counts = np.bincount(codes, chunk["count"].to_numpy()[word_idx])
            yield _make_count_batch(
                hashes[unique_idx] % buckets, lang, size, counts, ngrams
            )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], SLICE_BYTES
            ):
                yield lang, chunk


def _make_count_batch(
    buckets: np.ndarray, lang: str, size: int, counts: np.ndarray, features: list[str]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "lang": pa.repeat(lang, len(counts)),
            "size": np.full(len(counts), size, np.int32),
            "count": counts.astype(np.int64),
            "feature": pa.array(features, pa.string()),
        }
    )


def _group_feature_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a task's counts and collect features into lists by bucket, language, size and count."""
    group_keys = ["bucket", "lang", "size", "count"]
    for sums in _iter_partial_sums(counts):
        # Sorting puts features with common prefixes together, which improves shuffle compression.
        groups = sums.sort_by("feature").group_by(group_keys, use_threads=False)
        lists = groups.aggregate([("feature", "list")])
        features = pc.binary_join(lists["feature_list"], SEPARATOR)
        yield from lists.select(group_keys).append_column(
            "features", features
        ).to_batches()
    release_memory()


def _iter_partial_sums(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sum the counts incrementally, flushing whenever the sums exceed ``MAX_BUFFER_BYTES``."""
    buffer, unmerged_bytes = [], 0
    for batch in counts:
        buffer.append(pa.table(batch))
        unmerged_bytes += batch.nbytes
        if unmerged_bytes > MAX_BUFFER_BYTES // 2:
            buffer = [_merge_counts(buffer)]
            unmerged_bytes = 0
            if buffer[0].nbytes > MAX_BUFFER_BYTES:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    keys = ["bucket", "lang", "size", "feature"]
    sums = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).select(counts[0].column_names)


def _group_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect columns into lists per ``bucket``, sorted by the numeric columns to compress well."""
    for table in _coalesce_batches(batches, LIST_BATCH_BYTES):
        _, *numeric_cols, _ = table.column_names
        table = table.sort_by([(name, "ascending") for name in numeric_cols])
        groups = table.group_by("bucket", use_threads=False)
        lists = groups.aggregate(
            [(name, "list") for name in [*numeric_cols, "feature"]]
        )
        features = pc.binary_join(lists["feature_list"], SEPARATOR)
        lists = lists.drop_columns("feature_list").append_column("feature", features)
        yield from lists.rename_columns(table.column_names).to_batches()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at most ``target_bytes`` plus one batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

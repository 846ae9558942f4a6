"""A class-based bigram model: P(word | previous word) = P(class | previous class) P(word | class).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. By default,
every word seen at least twice is clustered individually, regardless of vocabulary size. Singletons
are pooled by suffix and clustered per pool, which also assigns a class to unseen words. Word counts
are exact: frequent words use an in-memory lookup in each task, and the rest use a join.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    log10,
    log2,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tideline.functions.columns import column, shared_columns
from tideline.llm.exchange import (
    BIGRAM_CHUNK_SCHEMA,
    Clustering,
    PartitionLayout,
    build_bigram_chunks,
    run_exchange_clustering,
)
from tideline.llm.spread import with_row_ids
from tideline.llm.texts import (
    passthrough_columns,
    map_texts,
    release_memory,
    slice_batches,
    sanitize_text,
)
from tideline.operators.joins import salt_hot_keys
from tideline.session import checkpoint_df

END_TOKEN = ""
SMOOTHING = 0.1
SUFFIX_LENGTH = 3
MAX_KEY_BYTES = 64
SLICE_BYTES = 8 << 20
PAIR_SLICE_BYTES = 4 << 20
PATH_SLICE_BYTES = 1 << 20
SPARK_HASH_SEED = 42
BLOCK_TOKENS = 1_000_000
WORD_COUNT_SCHEMA = "word string, pool int, n long"
RESULT_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score", "perplexity")


class Tokens:
    """Dictionary-encoded tokens: token ``i`` is ``words[kinds[i]]``; ``firsts`` holds text offsets."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
        token_lists = pc.ascii_split_whitespace(
            pc.binary_join_element_wise(trimmed, END_TOKEN, separator)
        )
        encoded = token_lists.flatten().dictionary_encode()
        self.words = _hash_long_words(encoded.dictionary)
        self.kinds = encoded.indices.to_numpy()
        self.firsts = token_lists.offsets.to_numpy()

    def pools(self, num_pools: int) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(
            self.words, -SUFFIX_LENGTH
        ).dictionary_encode()
        pool_ids = [
            zlib.crc32(suffix.encode()) % num_pools
            for suffix in suffixes.dictionary.to_pylist()
        ]
        return np.array(pool_ids, np.int32)[suffixes.indices.to_numpy()]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts[:-1])


@dataclass(frozen=True)
class Lexicon:
    """The end token, followed by the frequent words in descending count order."""

    words: pa.Array
    counts: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's rank in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``class_words`` counts distinct words per class; ``rare_words`` is distributed.

    Words that inherit their pool's class have -1 in ``lexicon_classes``, or a null ``class``.
    """

    lexicon: Lexicon
    lexicon_classes: np.ndarray
    rare_words: DataFrame
    clustering: Clustering
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.clustering.transitions.sum())

    def step_scores(self) -> np.ndarray:
        """Return log10(P(next | previous) / emission total of next) for each pair of classes.

        Transitions are smoothed towards the class frequencies. Emissions use additive smoothing,
        adding ``SMOOTHING`` to each word in a class and to one unknown word.
        """
        transitions = self.clustering.transitions
        class_counts = transitions.sum(axis=1)
        prior = (class_counts + 1) / (class_counts + 1).mean()
        probabilities = (transitions + prior) / (class_counts + len(class_counts))[
            :, None
        ]
        return np.log10(
            probabilities / (class_counts + SMOOTHING * (self.class_words + 1))
        )


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    *,
    min_count: int = 2,
    pools: int = 1024,
    sweeps: int = 6,
    lexicon_words: int = 250_000,
    text: str = "text",
) -> ClassModel:
    """Fit a model on all tokens in ``docs``, including duplicate rows. Null texts count as empty.

    Words seen at least ``min_count`` times are clustered individually. A value of 1 includes every
    word, which overfits the training data. At most ``lexicon_words`` words are sent to the tasks.
    This limit affects the order in which words are reassigned, but does not exclude any.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = _map_slices(
        texts, partial(_count_words, pools), WORD_COUNT_SCHEMA, SLICE_BYTES
    )
    vocabulary = checkpoint_df(
        partial_counts.groupBy("word", "pool").agg(F.sum("n").alias("count"))
    )

    # Bucket words by log frequency so the lexicon cutoff needs no sorting or tie-breaking.
    is_word = col("word") != END_TOKEN
    bucket = floor(log2("count") * 4)
    histogram = (
        vocabulary.filter(is_word)
        .groupBy(bucket)
        .agg(count("*"), F.sum("count"))
        .toArrow()
    )
    buckets, bucket_sizes, token_counts = (
        values.to_numpy() for values in histogram.columns
    )
    cumulative_sizes = np.cumsum(np.bincount(buckets, bucket_sizes)[::-1])[::-1]
    is_rare = is_word & (bucket < int((cumulative_sizes > lexicon_words).sum()))
    lexicon = _build_lexicon(
        vocabulary.filter(~is_rare).select("word", "count").toArrow()
    )

    num_blocks = max(math.ceil(token_counts.sum() / BLOCK_TOKENS), 1)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    layout = PartitionLayout(classes, num_blocks, pools, min_count, parallelism)
    chunks = _map_slices(
        texts,
        partial(_count_bigrams, lexicon, layout),
        BIGRAM_CHUNK_SCHEMA,
        PAIR_SLICE_BYTES,
    )
    clustering, assignments = run_exchange_clustering(chunks, layout, sweeps)

    lexicon_assignments = assignments.filter(col("key") >= 0).toArrow()
    lexicon_classes = np.append(0, np.full(len(lexicon.words) - 1, -1))
    lexicon_classes[lexicon_assignments["key"].to_numpy()] = lexicon_assignments[
        "class"
    ].to_numpy()

    is_pooled = is_word & (col("count") < min_count)
    words_per_class = np.zeros(classes)
    for class_id, num_words in assignments.groupBy("class").count().collect():
        words_per_class[class_id] += num_words
    for pool_id, num_words in (
        vocabulary.filter(is_pooled).groupBy("pool").count().collect()
    ):
        words_per_class[clustering.pool_classes[pool_id]] += num_words

    digest = -1 - shiftrightunsigned(xxhash64("word"), 2)
    key = digest - pmod(digest, lit(pools)) + col("pool")
    unpooled = (
        vocabulary.filter(is_rare & ~is_pooled)
        .withColumn("key", key)
        .join(assignments.hint("merge"), "key")
    )
    rare_words = unpooled.unionByName(
        vocabulary.filter(is_rare & is_pooled), allowMissingColumns=True
    )
    rare_words = rare_words.select("word", "count", "class")
    return ClassModel(lexicon, lexicon_classes, rare_words, clustering, words_per_class)


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, token counts, scores and ``perplexity`` for each document.

    ``score`` is the log10 probability of the text, including its end token. ``unigram_score`` is
    the equivalent without classes or context, and ``n_known`` counts the tokens seen in training.

    A null or empty text contains only the end token. A model fitted on no rows treats all tokens as
    unknown and still yields finite scores. Duplicate rows and null IDs are scored independently.
    Empty input returns no rows. Result columns replace ``keep`` columns of the same name.
    """
    keep_cols = passthrough_columns(keep, RESULT_COLUMNS)
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    source = docs.select(*map(column, [*keep_cols, text])).toDF(*aliases, "text")
    transition_scores = model.step_scores()
    pool_classes = model.clustering.pool_classes
    score_fn = partial(
        _score_with_lexicon,
        model.lexicon,
        model.lexicon_classes,
        pool_classes,
        len(transition_scores),
    )
    schema = "n_tokens long, known long, words double, path binary, rare array<string>"
    partial_scores = with_row_ids(
        map_texts(source, score_fn, schema, "text", aliases, SLICE_BYTES)
    )

    # Words that were rare or unseen in training can still be frequent here and skew the join.
    rare_tokens = partial_scores.select(
        "_row", posexplode("rare").alias("place", "word")
    )
    rare_tokens, word_counts = salt_hot_keys(rare_tokens, model.rare_words, ["word"])
    score_correction = log10(col("count") / SMOOTHING + 1)
    assignments = collect_list(
        col("place").cast("long") * len(transition_scores) + col("class")
    )
    rare_scores = (
        rare_tokens.join(
            word_counts.hint("merge"), shared_columns(rare_tokens, word_counts)
        )
        .groupBy("_row")
        .agg(
            count("*").alias("seen"),
            F.sum(score_correction).alias("gain"),
            assignments.alias("placed"),
        )
    )
    word_score = col("words") + coalesce("gain", lit(0.0))
    unigram_total = model.tokens + SMOOTHING * (float(model.class_words.sum()) + 1)
    joined = partial_scores.drop("rare").join(rare_scores, "_row", "left")
    joined = joined.select(
        *aliases, "n_tokens", "known", "words", "seen", "gain", "placed", "path"
    )
    output_schema = joined.drop("placed", "path").withColumn("steps", lit(0.0)).schema
    scored = joined.mapInArrow(
        partial(_add_transition_scores, steps=transition_scores), output_schema
    )
    return scored.select(
        *aliases,
        "n_tokens",
        col("known") + coalesce("seen", lit(0)),
        word_score - col("n_tokens") * log10(lit(unigram_total)),
        word_score + col("steps"),
        F.pow(10.0, -(word_score + col("steps")) / col("n_tokens")),
    ).toDF(*keep_cols, *RESULT_COLUMNS)


def _score_with_lexicon(
    lexicon: Lexicon,
    word_classes: np.ndarray,
    pool_classes: np.ndarray,
    classes: int,
    texts: pa.Array,
) -> list:
    """Score texts, treating out-of-lexicon words as unseen and returning them for a later join.

    Each text's path is its sequence of class IDs, offset by ``classes`` for out-of-lexicon tokens.
    """
    tokens = Tokens(texts)
    ranks = lexicon.ranks(tokens.words)
    counts = np.append(lexicon.counts, 0)
    word_classes = np.append(word_classes, -1)[ranks]
    class_ids = np.where(
        word_classes < 0, pool_classes[tokens.pools(len(pool_classes))], word_classes
    )
    class_ids = (class_ids + classes * (ranks < 0)).astype(_path_dtype(classes))[
        tokens.kinds
    ]
    ranks = ranks[tokens.kinds]
    rare_indices = np.flatnonzero(ranks < 0)
    rare_offsets = np.searchsorted(rare_indices, tokens.firsts)
    return [
        np.diff(tokens.firsts),
        tokens.sums((counts > 0).astype(np.int32)[ranks]),
        tokens.sums(np.log10(counts + SMOOTHING)[ranks]),
        [path.tobytes() for path in np.split(class_ids, tokens.firsts[1:-1])],
        pa.ListArray.from_arrays(
            rare_offsets, tokens.words.take(tokens.kinds[rare_indices])
        ),
    ]


def _add_transition_scores(
    batches: Iterator[pa.RecordBatch], steps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Update each path with the joined rare-word classes and sum its transition scores (``steps``)."""
    num_classes = len(steps)
    for batch in slice_batches(batches, PATH_SLICE_BYTES):
        encoded_ids = np.frombuffer(
            b"".join(batch["path"].to_pylist()), _path_dtype(num_classes)
        )
        lengths = batch["n_tokens"].to_numpy()
        offsets = np.cumsum(lengths) - lengths
        rare_indices = np.flatnonzero(encoded_ids >= num_classes)
        positions, rare_classes = np.divmod(
            batch["placed"].flatten().to_numpy(), num_classes
        )
        match_counts = batch["placed"].value_lengths().fill_null(0).to_numpy()
        path = encoded_ids % num_classes
        path[
            rare_indices[
                np.repeat(np.searchsorted(rare_indices, offsets), match_counts)
                + positions
            ]
        ] = rare_classes
        scores = np.add.reduceat(steps[np.roll(path, 1), path], offsets)
        yield batch.drop_columns(["placed", "path"]).append_column(
            "steps", pa.array(scores)
        )


def _path_dtype(classes: int) -> np.dtype:
    return np.min_scalar_type(2 * classes - 1)


def _build_lexicon(word_counts: pa.Table) -> Lexicon:
    is_end = pc.field("word") == END_TOKEN
    sorted_words = word_counts.filter(~is_end).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = np.append(
        word_counts.filter(is_end)["count"].to_numpy().sum(),
        sorted_words["count"].to_numpy(),
    )
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *sorted_words["word"].cast(pa.string()).chunks]
    )
    return Lexicon(words, counts)


def _map_slices(
    texts: DataFrame, count_fn: Callable, schema: str, slice_bytes: int
) -> DataFrame:
    """Tokenize each batch slice and apply ``count_fn``, releasing worker memory when done."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            count_fn(Tokens(batch["text"]))
            for batch in slice_batches(batches, slice_bytes)
        )
        release_memory()

    return texts.mapInArrow(process_partition, schema)


def _count_words(pools: int, tokens: Tokens) -> pa.RecordBatch:
    arrays = [tokens.words, tokens.pools(pools), np.bincount(tokens.kinds)]
    return pa.record_batch(arrays, ["word", "pool", "n"])


def _count_bigrams(
    lexicon: Lexicon, layout: PartitionLayout, tokens: Tokens
) -> pa.RecordBatch:
    """Count bigrams. Each text's end token also serves as the start token of the next text."""
    return build_bigram_chunks(_keys(tokens, lexicon, layout), tokens.kinds, layout)


def _keys(tokens: Tokens, lexicon: Lexicon, layout: PartitionLayout) -> np.ndarray:
    """Key unpooled lexicon words by rank, and other words by a negative hash encoding their pool."""
    keys = lexicon.ranks(tokens.words).astype(np.int64)
    needs_hash = (keys < 0) | ((keys > 0) & (lexicon.counts[keys] < layout.min_count))
    words = (
        tokens.words.filter(needs_hash).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(word, SPARK_HASH_SEED) for word in words], np.uint64
    )
    digests = -1 - (hashes >> 2).astype(np.int64)
    keys[needs_hash] = (
        digests - digests % layout.pools + tokens.pools(layout.pools)[needs_hash]
    )
    return keys


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with their SHA-256, space-prefixed to avoid collisions with real words."""
    is_too_long = pc.greater(pc.binary_length(words), MAX_KEY_BYTES)
    long_words = words.filter(is_too_long).to_pylist()
    digests = [" " + hashlib.sha256(word.encode()).hexdigest() for word in long_words]
    return (
        pc.replace_with_mask(words, is_too_long, pa.array(digests))
        if digests
        else words
    )

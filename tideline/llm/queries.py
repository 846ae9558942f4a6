"""Queries that run each operator with production settings on a folder's ``documents`` table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tideline.functions.columns import any_of
from tideline.llm import (
    class_lm,
    credentials,
    decontamination,
    language,
    licenses,
    packing,
    personal_data,
    personal_patterns,
    quality,
    sharding,
    simhash,
)
from tideline.llm.spread import LookupTable, with_row_ids
from tideline.llm.texts import read_table
from tideline.llm.tokens import Tokenizer


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's high-confidence secret counts and digest, and linked credential parts."""
    findings = col("findings")
    strong = F.filter(findings, lambda finding: ~finding["weak"])
    linked = F.filter(findings, lambda finding: size(finding["linked_roles"]) > 0)
    return credentials.find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *_span_summary(
            findings, strong, [pattern.kind for pattern in credentials.STRONG_PATTERNS]
        ),
        size(linked).cast("long").alias("n_linked"),
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_table(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document, length bucket, batch and slot of each sequence of up to 2,048 tokens."""
    return packing.pack_batches(read_table(spark, folder), Tokenizer())


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, folder), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the unigram and class models, holding a tenth out of training."""
    docs = read_table(spark, folder).select("doc_id", "text", _is_held_out(10, 0))
    model = class_lm.fit_class_model(docs.filter(~col("held_out")))
    return class_lm.score_texts(docs, model, keep=("doc_id", "held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def evaluate_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and ``kept``."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_rules = (quality.TOO_SHORT, quality.REPETITIVE)
    base_failed = any_of(rule.rejects(*map(col, rule.measures)) for rule in base_rules)
    evaluated_df = quality.apply_quality_rules(
        read_table(spark, folder), report=measures
    )
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and best-matching span."""
    key = struct("doc_id", xxhash64("text").alias("content"))
    docs = read_table(spark, folder).select("doc_id", "text", key.alias("key"))
    leaks_df = decontamination.find_leaks(
        docs, read_table(spark, folder, "benchmark"), keep=["key"]
    )
    best_match = F.min(
        struct((-col("similarity")).alias("rank"), *decontamination.LEAK_FIELDS)
    )
    n_items = count_distinct(struct("item_id"))
    summary_df = leaks_df.groupBy("key").agg(
        n_items.alias("items"), best_match.alias("closest")
    )
    keys_df = with_row_ids(docs.drop("text"))
    joined_df = LookupTable.of(summary_df).attach_to(keys_df, "_row")
    return joined_df.select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        *[col("closest")[name].alias(name) for name in decontamination.LEAK_FIELDS],
    )


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, their highest coverage and their spans."""
    spans = transform(
        "matches", lambda m: concat_ws(":", m["license"], m["start"], m["end"])
    )
    return licenses.find_licenses(read_table(spark, folder)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def best_fit_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating duplicate texts."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder).select("doc_id", "text", checksum)
    return sharding.assign_shards(
        docs, shards=16, keep=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def detect_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, plus the tagger's spans."""
    docs = read_table(spark, folder)
    spans = col("spans")
    tagger = personal_data.fit_tagger(personal_data.label_by_patterns(docs))
    pattern_spans = F.filter(spans, lambda span: span["by_pattern"])
    return personal_data.find_pii(docs, tagger).select(
        "doc_id",
        *_span_summary(spans, pattern_spans, personal_patterns.KINDS),
        (size(spans) - size(pattern_spans)).cast("long").alias("n_tagged"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def _span_summary(
    spans: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, and all ``spans`` as a string."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]

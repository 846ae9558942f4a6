"""Pipeline stages that turn raw documents into training batches.

Each stage takes a session, the previous stage's output and the folder of input tables. All but the
last return ``DOCUMENT_COLUMNS`` and drop every other column. Nulls in non-text columns are
preserved, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, struct, xxhash64

from tideline.llm import decontamination, packing, personal_data, quality, simhash
from tideline.llm.texts import read_table
from tideline.llm.tokens import Tokenizer
from tideline.operators.joins import anti_join, semi_join
from tideline.session import checkpoint_df

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Does not deduplicate."""
    evaluated_df = quality.apply_quality_rules(docs, keep=DOCUMENT_COLUMNS)
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Ties are broken by row hash, and exact duplicates are kept once. Null and empty texts form one
    group.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(*DOCUMENT_COLUMNS).alias("content"),
    )
    keyed_df = docs.select(*DOCUMENT_COLUMNS, row_key.alias("identity"))
    groups_df = simhash.find_near_duplicates(
        keyed_df, shingle_words=4, max_distance=4, id_column="identity"
    )
    is_canonical = (col("identity") == col("component_id")).alias("first")
    counts_df = groups_df.groupBy("identity", is_canonical).count()
    duplicates_df = checkpoint_df(counts_df.filter(~col("first") | (col("count") > 1)))

    deduped_df = anti_join(keyed_df, duplicates_df.select("identity"))
    repeated_canonical_df = duplicates_df.filter("first").select("identity")
    if not repeated_canonical_df.isEmpty():
        deduped_df = deduped_df.union(
            semi_join(keyed_df, repeated_canonical_df).dropDuplicates(["identity"])
        )
    return deduped_df.select(*DOCUMENT_COLUMNS)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows whose text contains an item from the folder's ``benchmark`` table.

    The join key is the SHA-256 of the text, so null or duplicate ids cannot cause a clean row to be
    dropped. Null and empty texts are kept.
    """
    hashed_df = docs.select(*DOCUMENT_COLUMNS, sha2("text", 256).alias("digest"))
    benchmark_df = read_table(spark, folder, "benchmark")
    leaks_df = decontamination.find_leaks(hashed_df, benchmark_df, keep=["digest"])
    return anti_join(hashed_df, leaks_df.select("digest")).select(*DOCUMENT_COLUMNS)


def mask_pii(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for the masked rows. No rows are dropped."""
    tagger = personal_data.fit_tagger(personal_data.label_by_patterns(docs))
    pii_df = personal_data.find_pii(docs, tagger, keep=DOCUMENT_COLUMNS)
    text = coalesce("masked", "text")
    n_chars = coalesce(length("masked"), "n_chars")
    return pii_df.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack each row's ``token_ids`` into batches. A null or empty text yields one token."""
    return packing.pack_batches(docs, Tokenizer(), with_ids=True)

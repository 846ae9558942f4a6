"""Build training batches from raw documents: filter, deduplicate, decontaminate, mask and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.llm import stages
from tideline.llm.texts import read_table
from tideline.session import get_shared_dir, unique_suffix

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated_documents),
    ("pii_masking", stages.mask_pii),
    ("packing", stages.pack_into_batches),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back,
    so losing an executor never causes an earlier stage to be recomputed.
    """
    checkpoint_dir = f"{get_shared_dir(spark)}/corpus-{unique_suffix()}"
    docs_df = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs_df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs_df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs_df

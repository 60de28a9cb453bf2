"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Python workers are reused across stages while JVM heap usage grows, so the
stages that use them configure a small Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.codec import resolve_tokenizer_path, get_single_token_words
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.encoding import encode_documents
from tallyhouse.llm.frames import stored
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.quality import clean_documents
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.session import configure_arrow_batch_size
from tallyhouse.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-host boilerplate lines, and drop texts that are null, short, repetitive or lose too much content."""
    configure_arrow_batch_size(spark)
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest document ID in each group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every text. No rows are dropped, and null texts remain null."""
    configure_arrow_batch_size(spark)
    return mask_secrets(docs, get_single_token_words(spark, resolve_tokenizer_path()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the `decoded` text for each row. Null texts have no tokens."""
    configure_arrow_batch_size(spark)
    return encode_documents(docs, resolve_tokenizer_path(), decoded=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)

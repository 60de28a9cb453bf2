"""Report queries that run the corpus operators on a data directory containing `documents` and `benchmark`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.codec import resolve_tokenizer_path, get_single_token_words
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.encoding import encode_documents
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.language_id import identify_languages, train_language_tagger
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.quality import assess_documents
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.suffix_tree import score_documents, train_suffix_tree
from tallyhouse.llm.token_counts import length_histogram, length_profile
from tallyhouse.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines, and whether it passes the filters."""
    return assess_documents(read_table(spark, data_dir, "documents"))


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the token length histogram, with percentiles and the amount retained at each context limit."""
    return length_profile(
        length_histogram(
            read_table(spark, data_dir, "documents"),
            tokenizer or resolve_tokenizer_path(),
        )
    )


def secret_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report the secret spans in each document, using the tokenizer's words as the attack dictionary."""
    words = get_single_token_words(spark, tokenizer or resolve_tokenizer_path())
    return _span_report(
        find_secrets(read_table(spark, data_dir, "documents"), words),
        list(SECRET_PATTERNS),
    )


def tokenization_checksums(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer or resolve_tokenizer_path(), packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its record size and checksum.

    A record is an eight-byte header followed by the text. Shards are balanced by row count, and adding a shard
    reshuffles all rows, so `grown_shard` is always null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards, seed).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a tagger trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_tagger(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("segments").alias("n_segments")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    return _span_report(
        find_personal_data(read_table(spark, data_dir, "documents")),
        ["email", "ip", "card", "phone"],
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a `held_out` flag for documents whose id hashes to `fold`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a checksum for the spans of `base_kinds`, and all spans formatted as `kind:start:end`."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    checksum = sha2(format_spans(filter_spans(base_kinds)), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, checksum, format_spans(col("spans")).alias("spans")
    )

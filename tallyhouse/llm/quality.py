"""Quality filters: remove boilerplate lines repeated across a host's documents, and reject low-content documents.

A single pass over the texts computes document metrics and line hashes. Counting and filtering use only those
hashes, with partial aggregation before the shuffle, so neither a large host nor a common line is a hot key.

The host is the `source` column; documents with a null source share one host. Lines are split on line feeds and
normalized for comparison: lowercased, reduced to letters and digits, and with every number replaced by 0. A line
with no letters or digits is never removed. Identical texts count as one document and are left to deduplication.

A null text has no words and is rejected. Every row is evaluated independently, even if its id is null or
duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    sort_array,
    split,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    row_key,
    stored,
    text_or_empty,
    pack_row_struct,
    unpack_row_with_text,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is removed if it appears in more than `line_documents` documents of a host. Short lines recur by chance
    in a large host, so a line with fewer than `long_line_chars` normalized characters must also appear in more
    than `line_share` of them. A document fails the base checks if it has fewer than `min_words` words or more than
    `max_repeat_percent` of its words are in repeated n-grams. It is also rejected if fewer than `min_words` or
    `min_left_percent` of its words remain after line removal.
    """

    line_documents: int = 5
    line_share: float = 0.001
    min_words: int = 20
    max_repeat_percent: int = 30
    min_left_percent: int = 30
    long_line_chars: int = 40


def assess_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the quality metrics and filter results, with one row per document.

    The columns are `doc_id`, the `QUALITY_METRICS`, `base_failed`, `kept`, `n_left_words` and `removed_lines`.
    The metrics count words, word characters, `SYMBOL_PATTERN` matches, non-blank lines that duplicate an earlier
    line, and words in repeated n-grams of length `REPEAT_WINDOW`. `base_failed` flags documents that fail before
    any lines are removed. Line numbers are zero-based.
    """
    return _evaluate_rules(docs, thresholds).select("key.doc_id", "*").drop("key")


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Drop rejected documents and strip boilerplate lines from the rest, preserving all columns."""
    results = _evaluate_rules(docs, thresholds).select("key", "kept", "removed_lines")
    changes = stored(
        results.where("NOT kept OR size(removed_lines) > 0").distinct(),
        "changed-documents",
    )
    rows = docs.select(row_key("source"), pack_row_struct()).join(
        broadcast_if_small(changes), "key", "left"
    )
    kept = rows.where("kept IS NOT FALSE").withColumn(
        "lines", when(col("kept"), split("row.text", "\n"))
    )
    remaining = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    return unpack_row_with_text(
        kept, when(col("kept"), array_join(remaining, "\n")).otherwise(col("row.text"))
    )


def _evaluate_rules(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    metrics = stored(_compute_document_metrics(docs), "measured-documents")
    lines = metrics.select("key", "host", "text_hash", inline("lines"))
    removals = (
        lookup_join(
            lines.drop("text_hash", "chars"),
            _find_frequent_lines(metrics, lines, thresholds),
            ["host", "line"],
        )
        .distinct()
        .groupBy("key")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )
    failed = f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    too_short = f"n_left_words < {thresholds.min_words} OR 100 * n_left_words < {thresholds.min_left_percent} * n_words"
    joined = lookup_join(
        metrics.select("key", *QUALITY_METRICS),
        stored(removals, "removed-lines"),
        ["key"],
        "left",
    )
    return joined.withColumns(
        {
            "base_failed": expr(failed),
            "n_left_words": expr("n_words - coalesce(removed_words, 0)"),
        }
    ).selectExpr(
        "key",
        *QUALITY_METRICS,
        "base_failed",
        f"NOT (base_failed OR {too_short}) AS kept",
        "n_left_words",
        "coalesce(removed_lines, array()) AS removed_lines",
    )


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the `host` and `line` hash of each line that exceeds the frequency thresholds for its length."""
    hosts = metrics.groupBy("host").agg(
        count_distinct("text_hash").alias("host_documents")
    )
    hosts = stored(
        hosts.where(col("host_documents") > thresholds.line_documents), "hosts"
    )
    counts = lines.groupBy("host", "line", "chars").agg(
        count_distinct("text_hash").alias("documents")
    )
    common_lines = stored(
        counts.where(col("documents") > thresholds.line_documents), "common-lines"
    )
    above_share = col("documents") > thresholds.line_share * col("host_documents")
    is_long = col("chars") >= thresholds.long_line_chars
    return (
        lookup_join(common_lines, hosts, ["host"])
        .where(is_long | above_share)
        .select("host", "line")
    )


def _compute_document_metrics(docs: DataFrame) -> DataFrame:
    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            passthrough = {name: batch[name] for name in ("key", "host", "text_hash")}
            yield pa.record_batch(passthrough | _compute_text_metrics(batch["text"]))

    hashes = xxhash64("source").alias("host"), xxhash64("text").alias("text_hash")
    texts = docs.select(row_key("source"), *hashes, text_or_empty())
    lines_field = (
        "lines array<struct<number: long, line: long, words: long, chars: long>>"
    )
    added_fields = [*(f"{name} long" for name in QUALITY_METRICS), lines_field]
    return texts.mapInArrow(
        compute_metrics, ", ".join([texts.drop("text").schema.toDDL(), *added_fields])
    )


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = pc.list_value_length(line_lists).to_numpy()
    words = arrays.split_words(lines)
    word_counts = arrays.segmented_sum(words.counts, line_counts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return arrays.segmented_sum(word_values.to_numpy()[words.codes], word_counts)

    line_keys = (
        arrays.get_run_indices(line_counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "n_words": word_counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": arrays.segmented_sum(
            pd.Index(line_keys).duplicated() & (words.counts > 0), line_counts
        ),
        "n_repeat_words": _count_repeated_words(words.codes, word_counts),
        "lines": _hash_lines(words, line_counts),
    }


def _count_repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    word_hashes = arrays.mix64(1 + codes * len(counts) + arrays.get_run_indices(counts))
    starts = arrays.concat_ranges(
        arrays.offsets(counts)[:-1], np.maximum(counts - REPEAT_WINDOW + 1, 0)
    )
    repeated = starts[
        pd.Index(arrays.window_hashes(word_hashes, REPEAT_WINDOW)[starts]).duplicated(
            keep=False
        )
    ]
    covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated + offset] = True
    return arrays.segmented_sum(covered, counts)


def _hash_lines(words: arrays.EncodedWords, line_counts: np.ndarray) -> pa.Array:
    """Normalize and hash the lines of each text, skipping those with no letters or digits.

    Each entry holds the line `number`, hash (`line`), word count (`words`) and normalized length (`chars`).
    """
    alnum = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    joined = pc.binary_join(
        arrays.to_list_array(alnum.take(words.codes), words.counts),
        pa.scalar("", alnum.type),
    )
    normalized = pc.replace_substring_regex(joined, "[0-9]+", "0")
    chars = pc.utf8_length(normalized).to_numpy().astype(np.int64)
    fields = (
        arrays.concat_ranges(0, line_counts),
        arrays.hash_strings(normalized).view(np.int64),
        words.counts,
        chars,
    )
    non_empty = chars > 0
    entries = pa.StructArray.from_arrays(
        fields, ["number", "line", "words", "chars"]
    ).filter(non_empty)
    return arrays.to_list_array(entries, arrays.segmented_sum(non_empty, line_counts))

"""Exact token statistics for a corpus, computed from a histogram of tokenized document lengths.

Documents are pre-aggregated by length within each partition, so only the histogram is shuffled. It has at most
sqrt(2 * total tokens) rows, and all context limit statistics can be derived from its suffix sums.

Null or empty text has length 0. Every row is counted regardless of its id. An empty table yields an empty histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tallyhouse.llm import arrays
from tallyhouse.llm.codec import broadcast_codec
from tallyhouse.llm.frames import stored, text_or_empty
from tallyhouse.operators.running import with_running_totals

CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 16384, 32768, 65536, 131072)


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count `documents` by `length` in tokens, using the tokenizer file at `tokenizer_path`."""
    codec_broadcast = broadcast_codec(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        codec = codec_broadcast.value
        return pa.array(
            [
                len(ids) // codec.dtype.itemsize
                for ids in codec.encode(texts.to_pylist())
            ],
            pa.int64(),
        )

    lengths_df = docs.select(
        arrays.make_text_udf(count_tokens, "long")(text_or_empty()).alias("length")
    )
    return lengths_df.groupBy("length").agg(count("*").alias("documents"))


def length_profile(
    histogram: DataFrame, limits: Sequence[int] = CONTEXT_LIMITS
) -> DataFrame:
    """Return truncation statistics, treating each observed `length` and each of `limits` as a context limit.

    `histogram` may be a union of histograms from several corpora. Columns besides `length` and `documents`:

    - `longer_documents`: the number of documents truncated at this limit.
    - `truncated_tokens` and `lost_tokens`: the tokens retained and dropped by truncation, respectively. Up to the
      next row, raising the limit by one token retains another `longer_documents` tokens.
    - `percentiles`: the integer percentiles (nearest-rank method) that fall on this length.
    - `total_documents` and `total_tokens`.
    """
    limits_df = histogram.sparkSession.range(1).select(
        explode(lit(list(limits)).cast("array<long>")), lit(0)
    )
    combined_df = histogram.select("length", "documents").union(limits_df)
    counts_df = stored(
        combined_df.groupBy("length").agg(F.sum("documents").alias("documents")),
        "lengths",
    )
    total_documents, total_tokens = counts_df.selectExpr(
        "coalesce(sum(documents), 0)", "coalesce(sum(documents * length), 0)"
    ).first()
    suffix_sums_df = with_running_totals(
        counts_df,
        ["-length"],
        {"documents_from": "documents", "tokens_from": "documents * length"},
    )
    # Number of documents that precede the one at percentile p, in descending order of length.
    percentile_offset = f"(100 - p) * {total_documents}L DIV 100"
    return suffix_sums_df.selectExpr(
        "length",
        "documents",
        "documents_from - documents AS longer_documents",
        f"{total_tokens} - tokens_from + documents_from * length AS truncated_tokens",
        "tokens_from - documents_from * length AS lost_tokens",
        f"filter(sequence(1, 100), p -> documents_from - {percentile_offset} BETWEEN 1 AND documents) AS percentiles",
        f"{total_documents}L AS total_documents",
        f"{total_tokens}L AS total_tokens",
    ).orderBy("length")

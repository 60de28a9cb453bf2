"""Byte-pair encoding of a corpus, deduplicating shared passages so that each is encoded only once.

1. Split each text into chunks with a rolling hash, and count the chunk digests across the corpus.
2. Fetch and encode one occurrence of each repeated chunk.
3. For each document, reuse the token IDs of its repeated chunks, encode the rest and fix up the chunk boundaries.

The token IDs are identical to those from encoding each full text separately. A null text is treated as empty and
has no tokens. Every row is encoded, even if its ID is null or duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from tallyhouse.llm import arrays, chunks
from tallyhouse.llm.codec import broadcast_codec
from tallyhouse.llm.frames import row_key, stored, text_or_empty
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import broadcast_if_small, lookup_join, salted_join
from tallyhouse.operators.sizes import fits_broadcast

CHUNK_BYTES = 512
# Skew threshold: duplicate rows whose combined size exceeds this are spread across tasks.
CROWD_BYTES = 64 * 2**20


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    packed: bool = False,
    decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Encode documents with the `tokenizer` file, returning `doc_id`, `n_tokens` and `token_ids` for each.

    Token IDs are an array or, if `packed` is set, the little-endian 32-bit integers that training data loaders read.
    If `decoded` is set, a `decoded` column holds the text decoded from the IDs. `chunk_bytes` is the mean chunk size.
    """
    codec_broadcast = broadcast_codec(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_broadcast.value
        for batch in arrays.slice_batches(batches):
            reused_chunks = [
                [tuple(chunk.values()) for chunk in doc_chunks or ()]
                for doc_chunks in batch["reused"].to_pylist()
            ]
            encoded = chunks.encode_with_reused_chunks(
                codec, batch["text"].to_pylist(), reused_chunks
            )
            token_counts = np.array(list(map(len, encoded))) // codec.dtype.itemsize
            flat_ids = np.frombuffer(b"".join(encoded), codec.dtype).astype("<i4")
            ids = arrays.to_list_array(flat_ids, token_counts)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "token_ids": ids,
            }
            if packed:
                columns["token_ids"] = [
                    part.tobytes()
                    for part in np.split(flat_ids, np.cumsum(token_counts)[:-1])
                ]
            if decoded:
                columns["decoded"] = codec.decode(ids)
            yield pa.record_batch(columns)

    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    encoder_input = _with_reused_chunks(texts, codec_broadcast, chunk_bytes).selectExpr(
        "bigint(key.doc_id) AS doc_id", "text", "reused"
    )
    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return encoder_input.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decoded else schema
    )


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """Decode token ID arrays to text, including special tokens. Nulls are preserved and unknown IDs are skipped."""
    codec_broadcast = broadcast_codec(spark, tokenizer)

    def texts(id_lists: pa.Array) -> pa.Array:
        return codec_broadcast.value.decode(id_lists)

    return arrow_udf(texts, "string")(ids)


def _with_reused_chunks(
    texts: DataFrame, codec_broadcast: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Add a `reused` column with the `start`, `end` and `ids` of each text's repeated chunks, or null if it has none."""
    occurrences = stored(_find_chunk_occurrences(texts, chunk_bytes), "chunks")
    chunk_counts = aggregate(
        occurrences, ["digest"], count="count(*)", first="min(struct(key, start, end))"
    )
    repeated = stored(
        chunk_counts.filter("count > 1").select("digest", "first.*"), "repeated-chunks"
    )
    encoded_occurrences = salted_join(
        occurrences,
        _encode_repeated_chunks(texts, repeated, codec_broadcast),
        ["digest"],
    )
    reused_by_doc = encoded_occurrences.groupBy("key").agg(
        expr("sort_array(collect_set(struct(start, end, ids))) AS reused")
    )

    docs_with_repeats = lookup_join(occurrences, repeated.select("digest"), ["digest"])
    docs_with_repeats = stored(
        aggregate(
            docs_with_repeats, ["key"], crowded=f"sum(end - start) > {CROWD_BYTES}"
        ),
        "sharing-documents",
    )
    keys = docs_with_repeats.select("key")
    if not (fits_broadcast(keys) and docs_with_repeats.filter("crowded").isEmpty()):
        return salted_join(texts, reused_by_doc, ["key"], "left")
    # Broadcast the keys to avoid shuffling documents that have no repeated chunks.
    matched_texts, unmatched_texts = (
        texts.join(broadcast(keys), "key", how) for how in ("semi", "anti")
    )
    return matched_texts.join(reused_by_doc, "key").unionByName(
        unmatched_texts, allowMissingColumns=True
    )


def _find_chunk_occurrences(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            occurrences = [
                (row_index, start, start + len(chunk), xxhash.xxh3_128_digest(chunk))
                for row_index, start, chunk in chunks.iter_reusable_chunks(
                    batch["text"].to_pylist(), chunk_bytes
                )
            ]
            if occurrences:
                row_indices, starts, ends, digests = map(pa.array, zip(*occurrences))
                keys = batch["key"].take(row_indices)
                yield pa.record_batch(
                    {"key": keys, "start": starts, "end": ends, "digest": digests}
                )

    return texts.mapInArrow(
        split_into_chunks,
        f"{texts.select('key').schema.toDDL()}, start long, end long, digest binary",
    )


def _encode_repeated_chunks(
    texts: DataFrame, repeated: DataFrame, codec_broadcast: Broadcast
) -> DataFrame:
    """Return the `digest` and `ids` of each repeated chunk, encoded in the task that reads its first occurrence."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            ids = codec_broadcast.value.encode(
                [content.decode() for content in batch["text"].to_pylist()]
            )
            yield pa.record_batch({"digest": batch["digest"], "ids": ids})

    source_docs = texts.join(broadcast_if_small(repeated), "key")
    chunk_texts = source_docs.selectExpr(
        "digest", "substring(text, start + 1, end - start) AS text"
    )
    return chunk_texts.mapInArrow(encode_chunks, "digest binary, ids binary").distinct()

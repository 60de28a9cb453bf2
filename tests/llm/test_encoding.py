"""Test byte-pair encoding against full-text encoding by the tokenizers library. All texts are synthetic."""

import hashlib
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id
from tokenizers import Tokenizer, normalizers

from tallyhouse.llm import chunks, encoding, queries
from tallyhouse.llm.codec import DEFAULT_TOKENIZER, Codec, resolve_tokenizer_path
from tallyhouse.llm.encoding import decode, encode_documents
from tallyhouse.sources.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents_from_texts,
    random_text,
)

TOKENIZERS = [DEFAULT_TOKENIZER, "byte_bpe_50k.json"]
# Fragments that are normalized, pre-tokenized or merged differently at a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x85", "\x00"),
    *("the", "ing", "e", "l", "s", "'", "'ll", "!", "..", "12"),
    *("Σ", "İ", "\u0301", "\u1100", "\u1161", "漢", "\U0001f600"),
    *("<|endoftext|>", "<|start", "oftext|>"),
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


@cache
def pair(name: str) -> tuple[Codec, Tokenizer]:
    tokenizer_json = Path(
        resolve_tokenizer_path(name).removeprefix("file://")
    ).read_text("utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_encode(name: str, text: str | None) -> list[int]:
    return pair(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=edge_case_texts | st.text(max_size=40),
    cuts=st.sets(st.integers(1, 80), max_size=8),
)
def test_merged_parts_match_full_text_encoding_for_any_split(name, text, cuts):
    codec, tokenizer = pair(name)
    parts = [
        text[start:end]
        for start, end in pairwise([0, *sorted(cuts), None])
        if text[start:end]
    ]
    encoded = list(zip(parts, codec.encode(parts)))
    merged = chunks.merge_encoded_parts(codec, [encoded, [], encoded[::-1]])
    ids, empty_ids, reversed_ids = (
        np.frombuffer(buffer, codec.dtype).tolist() for buffer in merged
    )
    assert (ids, empty_ids, reversed_ids) == (
        reference_encode(name, text),
        [],
        reference_encode(name, "".join(parts[::-1])),
    )
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        tokenizer.decode(ids, False)
    ]


def test_passage_yields_shared_chunks_at_different_offsets():
    passage = random_text(1, 2000).replace("a", "ä")
    texts = [
        f"{random_text(2, 77)} {passage}".encode(),
        f"é{passage} {random_text(3, 50)}".encode(),
    ]
    reusable_chunks = list(chunks.iter_reusable_chunks(texts, 128))
    assert all(
        texts[text_index][start:].startswith(chunk)
        for text_index, start, chunk in reusable_chunks
    )
    shared_chunks = [
        chunk
        for chunk, count in Counter(chunk for _, _, chunk in reusable_chunks).items()
        if count == 2
    ]
    assert sum(map(len, shared_chunks)) > 0.85 * len(passage.encode())


def test_reused_chunk_interior_is_not_reencoded():
    codec, _ = pair(DEFAULT_TOKENIZER)
    text = "one two three four five six seven eight nine ten eleven twelve"
    sentinel_ids, expected = codec.encode(
        [text[5:-8].replace("six", "zebra"), text.replace("six", "zebra")]
    )
    assert chunks.encode_with_reused_chunks(
        codec, [text.encode()], [[(5, len(text) - 8, sentinel_ids)]]
    ) == [expected]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_matches_reference_for_all_whitespace_characters(name):
    codec, _ = pair(name)
    texts = [
        f"a{space * 3}  b{space} {space}\n"
        for space in filter(str.isspace, map(chr, range(0x3001)))
    ]
    assert [
        np.frombuffer(ids, codec.dtype).tolist() for ids in codec.encode(texts)
    ] == [reference_encode(name, text) for text in texts]


def test_rejects_tokenizer_that_crosses_word_boundaries():
    tokenizer = Tokenizer.from_str(pair(DEFAULT_TOKENIZER)[1].to_str())
    tokenizer.normalizer = normalizers.Replace(" ", "")
    with pytest.raises(ValueError, match="independently"):
        Codec(tokenizer.to_str()).check()


def test_checksums_match_reference_tokenizer(spark, corpus_dir, corpus):
    def expected_checksums(text: str) -> tuple:
        ids = reference_encode(DEFAULT_TOKENIZER, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            pair(DEFAULT_TOKENIZER)[1].decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    assert sorted(queries.tokenization_checksums(spark, corpus_dir).collect()) == [
        (d["doc_id"], *expected_checksums(d["text"])) for d in corpus
    ]


def test_byte_level_bpe_round_trips_documents_with_shared_passage(
    spark, as_on_a_cluster
):
    name = "byte_bpe_50k.json"
    passage = random_text(1, 150)
    texts = [
        f"{random_text(i, i % 7)}\n {passage}{EDGE_CASE_FRAGMENTS[i % len(EDGE_CASE_FRAGMENTS)]}"
        for i in range(90)
    ]
    encoded = encode_documents(
        documents_from_texts(spark, [*texts, "alone"]),
        resolve_tokenizer_path(name),
        chunk_bytes=64,
    )
    rows = collect_by_doc_id(
        encoded.withColumn(
            "text", decode(spark, col("token_ids"), resolve_tokenizer_path(name))
        )
    )
    assert [(rows[doc_id].token_ids, rows[doc_id].text) for doc_id in range(91)] == [
        (reference_encode(name, text), text) for text in [*texts, "alone"]
    ]


def test_skewed_duplicate_rows_are_encoded_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(encoding, "CROWD_BYTES", 10_000)
    text = random_text(1, 100)
    docs = spark.range(0, 240, 1, 12).select(
        lit(7).cast("long").alias("doc_id"), lit(text).alias("text")
    )
    encoded = encode_documents(
        materialize(docs), resolve_tokenizer_path(), chunk_bytes=64
    )
    rows = encoded.withColumn("task", spark_partition_id()).collect()
    assert [row.token_ids for row in rows] == [
        reference_encode(DEFAULT_TOKENIZER, text)
    ] * 240
    assert max(Counter(row.task for row in rows).values()) <= 160


def test_decode_skips_null_and_unknown_ids():
    codec, _ = pair(DEFAULT_TOKENIZER)
    ids = pa.array(
        [None, [], [None, -1, 10**6, *reference_encode(DEFAULT_TOKENIZER, "a b")]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(ids).to_pylist() == [None, "", "a</w> b</w>"]


def test_encodes_all_edge_case_rows(odd_docs):
    actual = Counter(
        (row.doc_id, *row.token_ids)
        for row in encode_documents(odd_docs, resolve_tokenizer_path()).collect()
    )
    assert actual == Counter(
        (row["doc_id"], *reference_encode(DEFAULT_TOKENIZER, row["text"]))
        for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert encode_documents(no_docs, resolve_tokenizer_path()).collect() == []

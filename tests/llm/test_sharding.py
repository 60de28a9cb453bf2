"""Tests that shards have exact sizes and are uniformly shuffled. All texts are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.hypergeometric import (
    sample_hypergeometric,
    sample_contingency_table,
)
from tallyhouse.llm.sharding import hash_rows, shuffle_into_shards, write_shards
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    count_id_text_pairs,
)


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_contingency_table_frequencies_match_uniform_permutations():
    rng = np.random.default_rng(1)
    row_totals = np.array([2, 0, 1, 3])
    column_totals = np.array([3, 1, 2])
    trials = 6000

    def sample_matrix() -> tuple:
        return tuple(
            tuple(np.bincount(*cells, 3).astype(int))
            for cells in sample_contingency_table(row_totals, column_totals, rng)
        )

    def factorial_product(counts) -> int:
        return math.prod(map(math.factorial, np.ravel(counts)))

    observed = Counter(sample_matrix() for _ in range(trials))
    expected = {
        cells: trials
        * factorial_product(row_totals)
        * factorial_product(column_totals)
        / factorial_product(cells)
        / math.factorial(6)
        for cells in observed
    }
    assert sum(expected.values()) == pytest.approx(trials)
    assert all(
        abs(observed[cells] - mean) < 4 * math.sqrt(mean)
        for cells, mean in expected.items()
    )


def test_samples_from_trillion_rows_have_exact_size_and_expected_stddev():
    rng, half = np.random.default_rng(2), 5 * 10**11
    samples = np.array(
        [sample_hypergeometric(np.array([half, half]), half, rng) for _ in range(2000)]
    )
    assert (samples.sum(axis=1) == half).all() and samples[:, 0].std() == pytest.approx(
        math.sqrt(half / 8), rel=0.06
    )


def test_manifest_assigns_unique_slot_to_each_document(spark, corpus_dir, corpus):
    rows = sorted(queries.shard_manifest(spark, corpus_dir).collect())
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(corpus), 24
    )
    encoded_docs = [(row["doc_id"], row["text"].encode()) for row in corpus]
    assert [(*row[:4], row.grown_shard) for row in rows] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]


def test_multi_block_shuffle_is_uniform_and_depends_only_on_seed(
    spark, as_on_a_cluster
):
    docs = spark.range(9001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )

    def get_positions(df, seed: int) -> list[tuple]:
        return [
            (row.shard, row.slot)
            for row in sorted(
                shuffle_into_shards(df, 3, seed, block_bytes=40_000).collect()
            )
        ]

    positions = get_positions(docs, 1)
    assert sorted(positions) == expected_shard_positions(9001, 3)
    assert positions == get_positions(docs.repartition(5), 1) != get_positions(docs, 2)
    bucket_counts = Counter(
        (doc_id // 3001, shard, slot // 1001)
        for doc_id, (shard, slot) in enumerate(positions)
    )
    assert len(bucket_counts) == 27 and all(
        abs(count - 333) < 75 for count in bucket_counts.values()
    )


def test_hot_key_rows_are_distributed_and_shuffled_deterministically(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'copy', string(id)) AS text",
        "string(id % 2) AS source",
    )
    _, sizes_df = hash_rows(docs, crowd_bytes=5000)
    assert len({row.hash for row in sizes_df.collect()}) == 3000

    first_run, second_run = (
        shuffle_into_shards(df, 3, block_bytes=40_000).collect()
        for df in (docs, docs.repartition(5))
    )
    assert Counter(first_run) == Counter(second_run)
    assert Counter(row[:3] for row in first_run) == Counter(map(tuple, docs.collect()))
    assert sorted(
        (row.shard, row.slot) for row in first_run
    ) == expected_shard_positions(3000, 3)


def test_writes_edge_case_rows_intact_with_more_shards_than_rows(
    spark, odd_docs, tmp_path
):
    write_shards(
        odd_docs.withColumn("slot", odd_docs.text), str(tmp_path / "shards"), 20
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = written_df.collect()
    assert count_id_text_pairs(rows) == count_id_text_pairs(EDGE_CASE_ROWS)
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(EDGE_CASE_ROWS), 20
    )
    assert_columns_preserved(written_df.drop("shard", "slot"), odd_docs, rows)


def test_empty_input_returns_no_rows_and_zero_shards_raises(no_docs):
    assert shuffle_into_shards(no_docs, 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(no_docs, 0)

"""End-to-end tests for the corpus pipeline. All texts and the embedded credential are synthetic."""

from collections import Counter

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.codec import resolve_tokenizer_path
from tallyhouse.schemas import STRING, INTEGER, make_schema
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    replace_words,
    documents_from_texts,
    random_text,
    split_words,
)
from tests.made_up import write_parquet


def write_data_dir(data_dir, docs: list[dict], items: list[str]) -> str:
    write_parquet(data_dir / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    benchmark = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(items)
    ]
    write_parquet(
        data_dir / "benchmark.parquet",
        benchmark,
        make_schema(item_id=INTEGER, text=STRING),
    )
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = random_text(99, 30)
    docs = [
        *(
            make_document(doc_id, f"Accept all cookies\n{random_text(doc_id, 60)}")
            for doc_id in range(100, 106)
        ),
        make_document(110, f"{random_text(110, 12)}\n" * 5),
        make_document(111, random_text(100, 60)),
        make_document(112, replace_words(random_text(101, 60), 30)),
        make_document(113, f"{random_text(113, 60)} {benchmark_item}"),
        make_document(114, f"{random_text(114, 60)} pwd: Tr0ub4dor&3"),
    ]
    expected_docs = {
        (doc_id, random_text(doc_id, 60)) for doc_id in range(100, 106)
    } | {(114, f"{random_text(114, 60)} pwd: [SECRET]")}
    expected_docs |= {
        (row["doc_id"], row["text"])
        for row in EDGE_CASE_ROWS
        if len(split_words(row["text"])) >= 20
    }

    rows = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, [*docs, *EDGE_CASE_ROWS], [benchmark_item])
    ).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path().removeprefix("file://"))
    expected = Counter(
        (doc_id, *tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected_docs
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == expected
    assert all(row.decoded == tokenizer.decode(row.token_ids, False) for row in rows)


def test_stage_limits_arrow_batch_size_unless_already_configured(spark, configure):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = documents_from_texts(spark, ["some words"])
    configure(config_key, "7m")
    corpus_pipeline.remove_secrets(spark, docs, "")
    assert spark.conf.get(config_key) == "7m"
    spark.conf.unset(config_key)
    corpus_pipeline.remove_secrets(spark, docs, "")
    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    assert (
        max(
            row.size for row in texts.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2 * 2**20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [])).collect() == []

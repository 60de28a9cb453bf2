"""Boundary tests for the document quality rules. All texts are synthetic."""

from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    QUALITY_METRICS,
    QualityThresholds,
    assess_documents,
    clean_documents,
)
from tallyhouse.plain_sql import load_statements
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_document,
    create_documents_df,
    count_id_text_pairs,
    documents_from_texts,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql

FOOTER = random_text(0, 70)


@pytest.fixture(scope="module")
def sites(spark):
    """Documents sharing a footer: six from one host, five from another, and many duplicates from a third."""
    rows = [
        make_document(
            n, f"{random_text(n, word_count)}\n\n{FOOTER} {n}\n---", source="six"
        )
        for n, word_count in enumerate([30, 29, 80, 80, 80], 1)
    ]
    rows += [
        make_document(
            6, f"* {FOOTER.upper()},  2024\r\n{random_text(6, 80)}", source="six"
        )
    ]
    rows += [
        make_document(n, f"{random_text(n, 30)}\n{FOOTER} 1", source="five")
        for n in range(11, 16)
    ]
    rows += [
        make_document(n, f"{random_text(20, 30)}\n{FOOTER} 1", source="copies")
        for n in range(21, 41)
    ]
    rows += [
        make_document(
            n, f"Menu\n{random_text(n, 19 if n == 51 else 20)}\nmenu", source=None
        )
        for n in range(51, 57)
    ]
    return create_documents_df(spark, rows)


def test_quality_metrics_match_reference_sql(spark, corpus_dir):
    metrics_df = queries.document_quality_report(spark, corpus_dir).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert (
        assert_matches_sql(
            metrics_df, load_statements()["document_measures"], corpus_dir
        )
        > 0
    )


def test_quality_metrics_at_threshold_boundaries(spark):
    repeated_phrase = random_text(1, 15)
    texts = [
        "é\U0001f600 <b>#1</b>\nx\n \n \nx\nx\r\nX",
        random_text(2, 19),
        random_text(2, 20),
        f"{repeated_phrase} {random_text(3, 70)}\n{repeated_phrase}",
        f"{repeated_phrase} {random_text(3, 69)}\n{repeated_phrase}",
        "a " * 8 + "b",
        "a " * 9 + "b",
    ]
    rows = collect_by_doc_id(assess_documents(documents_from_texts(spark, texts)))
    assert [rows[0][name] for name in QUALITY_METRICS] == [6, 15, 5, 1, 0]
    assert [rows[n].n_repeat_words for n in range(3, 7)] == [30, 30, 0, 9]
    assert [rows[n].kept for n in range(1, 5)] == [False, True, True, False]


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(
    sites, as_on_a_cluster
):
    before = collect_by_doc_id(sites)
    after = collect_by_doc_id(clean_documents(sites))
    assert before.keys() - after.keys() == {2, 51}
    assert (after[1].text, after[6].text, after[52].text) == (
        f"{random_text(1, 30)}\n\n---",
        random_text(6, 80),
        random_text(52, 20),
    )
    assert all(row.n_chars == len(row.text) for row in after.values())
    assert all(
        after[n] == row for n, row in before.items() if row.source in ("five", "copies")
    )


def test_duplicate_rows_are_cleaned_without_changing_row_count(sites):
    cleaned_df = clean_documents(sites.union(sites)).filter("doc_id = 52")
    assert count_id_text_pairs(cleaned_df.collect()) == {(52, random_text(52, 20)): 2}


def test_removes_long_boilerplate_line_regardless_of_host_size(spark, sites):
    large_host_df = sites.union(
        create_documents_df(
            spark,
            [
                make_document(n, random_text(n, 3), source="six")
                for n in range(100, 7100)
            ],
        )
    )
    rows = collect_by_doc_id(assess_documents(large_host_df))
    assert (rows[2].removed_lines, rows[2].kept) == ([2], False)
    assert (rows[11].removed_lines, rows[11].kept) == ([], True)


def test_removes_short_line_only_above_host_share_threshold(spark, sites):
    extra_host_rows = [
        make_document(n, random_text(n, 19) + "\nMenu" * (n < 106), source="twelve")
        for n in range(100, 112)
    ]
    rows = collect_by_doc_id(
        assess_documents(
            sites.union(create_documents_df(spark, extra_host_rows)),
            QualityThresholds(line_share=0.5),
        )
    )
    assert (rows[100].removed_lines, rows[100].kept) == ([], True)
    assert (
        rows[51].removed_lines,
        rows[51].n_left_words,
        rows[51].base_failed,
        rows[51].kept,
    ) == ([0, 2], 19, False, False)


def test_edge_case_rows_are_assessed_independently(odd_docs):
    assessed = Counter(
        (row.doc_id, row.n_words) for row in assess_documents(odd_docs).collect()
    )
    assert assessed == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in EDGE_CASE_ROWS
    )
    result = clean_documents(odd_docs)
    rows = result.collect()
    assert count_id_text_pairs(rows) == count_id_text_pairs(
        row for row in EDGE_CASE_ROWS if len(split_words(row["text"])) >= 20
    )
    assert_columns_preserved(result, odd_docs, rows)


def test_empty_input_returns_no_rows(no_docs):
    assert assess_documents(no_docs).collect() == []

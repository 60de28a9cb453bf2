"""Tests for secret detection and guessing cost estimation. All passwords, keys and tokens are fake."""

import hashlib
import math
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.guessing import COST_PER_CHARACTER, COST_PER_SEGMENT, GuessEstimator
from tallyhouse.llm.secret_scan import SecretScanner, find_secrets, mask_secrets
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_document,
    count_id_text_pairs,
    documents_from_texts,
)
from tests.made_up import write_parquet

WORDS = ["the", "wrong", "horse", "correct", "summer", "battery", "happiness"]
GUESSER = GuessEstimator(WORDS)

MASKING_CASES = {
    "pwd: Tr0ub4dor&3 and more": "pwd: [SECRET] and more",
    "The password is xK9#mQ2v.": "The password is [SECRET].",
    '{"passphrase": "blue ox 7 quilts"}': '{"passphrase": "[SECRET]"}',
    "run --password q8Zr!x2k now": "run --password [SECRET] now",
    "db://admin:u7Gw-p0Qz@host/name": "db://admin:[SECRET]@host/name",
    "Authorization: Bearer zzQ1.x9Lm.Kp4T": "Authorization: Bearer [SECRET]",
    "\U0001f600 TOKEN = '0123456789abcdef0123' é": "\U0001f600 TOKEN = '[SECRET]' é",
    "password=abcdefghijkl!Zq7 x": "password=[SECRET] x",
    "id AKIAMADEUPMADEUP12, AKIAMADEUPMADEUP1": "id [SECRET], AKIAMADEUPMADEUP1",
    "token=token=abcdef api_key:12345678901": "token=[SECRET] api_key:12345678901",
}
NON_SECRET_TEXTS = [
    "pwd: changeme",
    "the password is wrong",
    "The secret: happiness.",
    "password: P@ssw0rd",
    "pwd=xxxxxxxxxxxxxxxx",
    "password = ${DB_PASSWORD}",
    "pwd = read_hidden(prompt)",
    "ſecret=abcabcabcabc 0123456789abcde",
]


def reference_pattern_spans(text: str) -> list[str]:
    assignments = re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    spans = [("assign", match) for match in assignments if len(match[2]) >= 12]
    spans += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(spans, key=lambda span: span[1].start())
    ]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summer2024", "word date"),
        ("c0rrectH0rse", "word word"),
        ("asdfghjkl", "walk"),
        ("1qaz@WSX", "walk walk"),
        ("k9Qk9Qk9Q", "repeat"),
        ("24.12.1987", "date"),
        ("k9Q#horse7x!m", "brute_force word brute_force"),
        ("", ""),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.segment(value)] == patterns.split()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*WORDS, "1999", "3.4.", "qwer", "aaa", "Z", "7", "#", "P@ss"]),
        min_size=1,
        max_size=5,
    ).map("".join)
)
def test_segmentation_minimizes_cost(value):
    patterns = list(GUESSER.patterns(value))

    @cache
    def min_cost_from(start: int) -> float:
        candidates = [
            (end, (end - start) * COST_PER_CHARACTER)
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (pattern.end, pattern.cost)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (cost + COST_PER_SEGMENT + min_cost_from(end) for end, cost in candidates),
            default=-COST_PER_SEGMENT,
        )

    assert math.isclose(GUESSER.cost(value), min_cost_from(0))
    assert (
        "".join(
            value[segment.start : segment.end] for segment in GUESSER.segment(value)
        )
        == value
    )


def test_masks_high_entropy_values_and_preserves_placeholders(spark):
    rows = collect_by_doc_id(
        mask_secrets(
            documents_from_texts(spark, [*MASKING_CASES, *NON_SECRET_TEXTS]), WORDS
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(rows))] == [
        *MASKING_CASES.values(),
        *NON_SECRET_TEXTS,
    ]
    assert all(
        row.n_chars == len(row.text) and not SecretScanner(WORDS).find(row.text)
        for row in rows.values()
    )


def test_guessing_cost_covers_entire_long_value():
    value = "".join(hashlib.sha256(bytes(i)).hexdigest() for i in range(1500))
    assignment_span, hex_span = SecretScanner().find(f"secret={value}")
    assert (
        assignment_span.end == hex_span.end == 7 + len(value)
        and assignment_span.cost > len(value) / 2
    )


def test_report_spans_match_reference_regexes(spark, tmp_path, corpus):
    texts = [*(row["text"] for row in corpus), *MASKING_CASES, *NON_SECRET_TEXTS, None]
    write_parquet(
        tmp_path / "documents.parquet",
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    rows = collect_by_doc_id(queries.secret_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans, row = reference_pattern_spans(text or ""), rows[doc_id]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == spans
    assert rows[len(corpus)].spans == "credential:5:16"


def test_edge_case_rows_pass_through_unchanged(odd_docs):
    assert [row.spans for row in find_secrets(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    result = mask_secrets(odd_docs)
    rows = result.collect()
    assert count_id_text_pairs(rows) == count_id_text_pairs(EDGE_CASE_ROWS)
    assert_columns_preserved(result, odd_docs, rows)


def test_empty_input_returns_no_rows(no_docs):
    assert find_secrets(no_docs).collect() == []

"""Test PII detection against reference regexes and known checksums. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import find_personal_data, mask_personal_data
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
from tests.support import get_physical_plan

MASKING_CASES = {
    "\U0001f600 write to ada.q+x@mail.example.org.": "\U0001f600 write to [EMAIL].",
    "from 192.0.2.255, not 192.0.2.256": "from [IP], not 192.0.2.256",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "call +1 (202) 555-0142 or +1 555": "call [PHONE] or +1 555",
    "DE89 3704 0044 0532 0130 00 EUR, not DE88370400440532013000": "[IBAN] EUR, not DE88370400440532013000",
    "GB82WEST12345698765432": "[IBAN]",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "part 078-05-1120": "part 078-05-1120",
    "SSN: 666-05-1120": "SSN: 666-05-1120",
    "dummy SSN 078-05-1120": "dummy SSN 078-05-1120",
    "routing 123456780, routing 123456781": "routing [ROUTING_NUMBER], routing 123456781",
    "(202) 555-0142 (mobile)": "[LOCAL_PHONE] (mobile)",
    "hotel 202-555-0142": "hotel 202-555-0142",
    "root@10.0.0.1 x": "[EMAIL] x",
}


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[str]:
    spans = [
        (kind, match)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(spans, key=lambda span: span[1].start())
    ]


def test_report_spans_match_reference_detectors(spark, tmp_path, corpus):
    rng = random.Random(1)
    fragments = [
        *"..@@-_+ (é\n\U0001f600",
        "a",
        "a@b.c",
        "0",
        "0000",
        "18",
        "255",
        "256",
        "1.2",
        "+49 ",
    ]
    texts = [
        *(row["text"] for row in corpus),
        *MASKING_CASES,
        None,
        "é 1.2.3.4, 1.2.3.400; " * 700,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    write_parquet(
        tmp_path / "documents.parquet",
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    report = queries.personal_data_report(spark, str(tmp_path))
    rows = collect_by_doc_id(report)
    for doc_id, text in enumerate(texts):
        expected_spans, row = reference_spans(text or ""), rows[doc_id]
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_DETECTORS
        ] == expected_spans
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
    assert not re.search("Python|Exchange", get_physical_plan(report))


def test_masking_uses_checksums_and_context(spark):
    rows = collect_by_doc_id(
        mask_personal_data(documents_from_texts(spark, list(MASKING_CASES)))
    )
    assert [rows[doc_id].text for doc_id in range(len(rows))] == list(
        MASKING_CASES.values()
    )


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "at 10.0.0.1",
        "Server 10.0.0.1",
        "version 10.0.0.1",
        f"server {'x' * 40} 10.0.0.1",
    ]
    rows = collect_by_doc_id(find_personal_data(documents_from_texts(spark, texts)))
    assert [rows[doc_id].spans[0].score for doc_id in range(4)] == [0.7, 1.0, 0.5, 0.7]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+" + "1 (" * 100_000,
        "a@" + "b." * 150_000,
    ]
    rows = collect_by_doc_id(find_personal_data(documents_from_texts(spark, texts)))
    assert [[span.end for span in rows[doc_id].spans] for doc_id in range(5)] == [
        [],
        [],
        [],
        [],
        [300_001],
    ]


def test_masking_leaves_edge_case_rows_unchanged(odd_docs):
    result = mask_personal_data(odd_docs)
    rows = result.collect()
    assert count_id_text_pairs(rows) == count_id_text_pairs(EDGE_CASE_ROWS)
    assert_columns_preserved(result, odd_docs, rows)


def test_empty_input_returns_no_rows(no_docs):
    assert find_personal_data(no_docs).collect() == []

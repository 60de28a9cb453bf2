"""Detect and mask personal data (PII) using only built-in Spark functions, without a shuffle.

For each PII type, a regular expression finds leftmost non-overlapping candidates, which are validated by checksum
or range checks. Nearby context words then adjust each span's score. Types that arbitrary numbers could match have
a base score so low that they are reported only with supporting context; the others are reported in any context.

Offsets are in code points and ends are exclusive. Spans of different types may overlap. A null text has no
spans and stays null. Rows are processed independently, so null and duplicate ids have no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm import checksums
from tallyhouse.llm.frames import let, pack_row_struct, unpack_row_with_text

MIN_SCORE = 0.5
SUPPORT, DOUBT = 0.35, 0.2
CHARS_BEFORE, CHARS_AFTER = 40, 20
# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|build|release|tracking|isbn|sku|sample|dummy"
)

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_SCAN_BLOCK_SIZE = 128


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    `hint` is a cheap prefilter regex that must match every text that `pattern` matches. `score` is the base score
    of a validated span before context adjustments, and `context` lists the words that increase it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    hint: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.9,
        "e-?mail|mail|mailto|contact|courriel|correo",
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        checksums.has_byte_parts,
        0.7,
        "ip|ipv4|address|host|client|server|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: checksums.has_digit_count_between(value, 12, 19)
        & checksums.passes_luhn(value),
        0.7,
        "card|credit|debit|visa|mastercard|amex|cvv|expires|karte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: checksums.has_digit_count_between(value, 9, 15),
        0.7,
        "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{checksums.build_iban_pattern()})(?![A-Za-z0-9])",
        checksums.passes_mod_97,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!-?[0-9])",
        checksums.is_issuable_ssn,
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9-])[0-9]{9}(?!-?[0-9])",
        checksums.passes_routing_check,
        0.3,
        "routing|aba|rtn|wire",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!-?[0-9])",
        lambda value: lit(True),
        0.3,
        "phone|telephone|tel|mobile|cell|call|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per document with `doc_id` and the `spans` found by `detect_pii_spans`."""
    return docs.select(
        "doc_id", detect_pii_spans(col("text"), recognizers, min_score).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a type label such as `[EMAIL]`, preserving all other columns."""
    rows = docs.select(
        pack_row_struct(),
        detect_pii_spans(col("text"), recognizers, min_score).alias("spans"),
    )
    text, spans = col("row.text"), col("spans")
    masked = let(split(text, ""), lambda chars: _mask_spans(chars, spans))
    return unpack_row_with_text(rows, when(size(spans) > 0, masked).otherwise(text))


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (`start`, `end`, `kind`, `score`) structs, sorted by start and then by recognizer order."""
    spans_by_hint: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_hint.setdefault(recognizer.hint, []).append(
            _detect_recognizer_spans(text, recognizer, rank)
        )
    all_spans = concat(
        *(
            _spans_or_empty(text.rlike(hint), concat(*spans))
            for hint, spans in spans_by_hint.items()
        )
    )
    accepted_spans = sort_array(
        F.filter(all_spans, lambda span: span.score >= min_score)
    )
    return transform(accepted_spans, lambda span: span.dropFields("rank"))


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_SCHEMA))


def _detect_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the scored spans for one recognizer, with a null for each match that fails validation.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            before = right(gaps[index], lit(CHARS_BEFORE))
            after = left(gaps[index + 1], lit(CHARS_AFTER))
            span = struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_span(concat_ws("\n", before, after), recognizer).alias("score"),
            )
            return when(recognizer.confirm(matches[index]), span)

        offset_deltas = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(
            let(
                offset_deltas,
                lambda deltas: _prefix_scan(deltas, lambda acc, x: acc + x),
            ),
            build_span,
        )

    def build_validated_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return _spans_or_empty(exists(matches, recognizer.confirm), spans)

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_validated_spans
    )


def _score_span(context_text: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context_text.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast(
            "int"
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative values, in blocks to avoid one array pass per element."""

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            transform(blocks, lambda block: aggregate(block, lit(0), combine)), lit(0)
        )
        seeds = F.slice(block_prefixes, 1, size(blocks))
        return zip_with(
            blocks,
            seeds,
            lambda block, seed: F.slice(scan(block, seed), 2, _SCAN_BLOCK_SIZE),
        )

    starts = sequence(lit(1), size(values), lit(_SCAN_BLOCK_SIZE))
    return flatten(
        let(
            transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)),
            scan_blocks,
        )
    )


def _mask_spans(chars: Column, spans: Column) -> Column:
    """Rebuild the text from `chars`, replacing spans with labels. Overlapping spans use the first span's label."""

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(
            transform(sequence(start, end), lambda pos: when(pos < end, chars[pos])), ""
        )

    def build_masked_text(max_ends: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[index],
                concat(slice_text(max_ends[index], span.start), label),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_fragment), ""), suffix)

    max_ends = let(
        spans.end, lambda ends: _prefix_scan(ends, lambda acc, end: greatest(acc, end))
    )
    return let(array_prepend(max_ends, 0), build_masked_text)

"""Detect and mask secrets: keys in known formats, and credentials that are too strong to be placeholders.

Three kinds are detected by regex alone, each with leftmost, non-overlapping matches: a long value assigned to a
secret keyword (`assign`), an access key (`access`) and a long hexadecimal string (`hex`). Any other value in a
credential context is reported as a `credential` if its guessing cost is high enough. For example, `pwd: changeme`
and "the password is wrong" are ignored, while `pwd: Tr0ub4dor&3` is masked.

Offsets are in code points and end offsets are exclusive. A null text has no spans and stays null. Rows are
processed independently with no shuffle, so null and duplicate ids have no effect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    broadcast_with_code,
    text_or_empty,
    pack_row_struct,
    unpack_row_with_text,
)
from tallyhouse.llm.guessing import GuessEstimator, total_cost

MIN_COST = 6.0
MASK = "[SECRET]"

# Maps each kind to its regex and minimum value length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": ("(?P<value>[0-9a-f]{16,})", 16),
}

_SECRET_KEYWORDS = "password|passwd|passphrase|passcode|passwort|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
_VALUE_PATTERN = r"""(?P<value>[^\s"'`,;]*[^\s"'`,;.)])"""
# Credential contexts: quoted and unquoted assignments, prose, command-line flags, URLs and headers.
_CONTEXT_PATTERNS = (
    rf"""(?:{_SECRET_KEYWORDS})["']? *+(?:=>|:=|[:=]) *+(["'])(?P<value>[^"'\n]++)\1""",
    rf"""(?:{_SECRET_KEYWORDS})["']? *+(?>=>|:=|[:=]) *+{_VALUE_PATTERN}""",
    rf"""(?:password|passphrase|passcode) (?:is|was):? ["']?{_VALUE_PATTERN}""",
    rf"""--(?:{_SECRET_KEYWORDS}) ["']?{_VALUE_PATTERN}""",
    r"://[^\s/:@]++:(?P<value>[^\s/@]++)@",
    rf"authorization: *+(?:bearer|basic) {_VALUE_PATTERN}",
)
# Variables, templates, masks and function calls are placeholders rather than literal secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"[<\[{]|\$[{(]|\$[A-Z_][A-Z_0-9]*$|%[(\w]+[)%]|[A-Za-z_][A-Za-z_.]*[(\[]\w*\]?$"
)
# Matches every text that has a span, so most texts can be skipped without scanning them in Python.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_KEYWORDS}|authorization)|AKIA|[0-9a-f]{{16}}|://[^\s/:@]+:"
)

_SPANS_SQL_TYPE = "array<struct<kind: string, start: int, end: int, value_start: int, cost: double, patterns: string>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "value_start": pa.int32(),
    "cost": pa.float64(),
    "patterns": pa.string(),
}


class Secret(NamedTuple):
    """A detected span, with its value's start offset, guessing cost (log10 guesses) and component patterns."""

    kind: str
    start: int
    end: int
    value_start: int
    cost: float
    patterns: str


class SecretScanner:
    """Scans a single text for secrets. `words` is the attack dictionary, ordered by descending frequency."""

    def __init__(self, words: Sequence[str] = (), min_cost: float = MIN_COST):
        self._guesser = GuessEstimator(words)
        self._min_cost = min_cost
        self._shapes = [
            (kind, re.compile(pattern), min_len)
            for kind, (pattern, min_len) in SECRET_PATTERNS.items()
        ]
        self._places = [
            re.compile(pattern, re.IGNORECASE | re.ASCII)
            for pattern in _CONTEXT_PATTERNS
        ]

    def find(self, text: str) -> list[Secret]:
        """Return the secrets sorted by start offset. Ties follow `SECRET_PATTERNS` order, with credentials last."""
        pattern_secrets = [
            self._priced(kind, match.start(), match)
            for kind, pattern, min_len in self._shapes
            for match in pattern.finditer(text)
            if len(match["value"]) >= min_len
        ]
        return sorted(
            [*pattern_secrets, *self._credentials(text, pattern_secrets)],
            key=lambda secret: secret.start,
        )

    def mask(self, text: str) -> str:
        """Replace each secret value with `MASK`. Overlapping values are merged into a single mask."""
        parts, position = [], 0
        for secret in sorted(self.find(text), key=lambda secret: secret.value_start):
            if secret.value_start >= position:
                parts += [text[position : secret.value_start], MASK]
            position = max(position, secret.end)
        return "".join([*parts, text[position:]])

    def _credentials(
        self, text: str, pattern_secrets: list[Secret]
    ) -> Iterator[Secret]:
        seen = {(secret.value_start, secret.end) for secret in pattern_secrets}
        for match in (
            match for pattern in self._places for match in pattern.finditer(text)
        ):
            if match.span("value") not in seen and not _PLACEHOLDER_PATTERN.match(
                match["value"]
            ):
                seen.add(match.span("value"))
                secret = self._priced("credential", match.start("value"), match)
                if secret.cost >= self._min_cost:
                    yield secret

    def _priced(self, kind: str, start: int, match: re.Match) -> Secret:
        segments = self._guesser.segment(match["value"])
        patterns = "+".join(segment.pattern for segment in segments)
        return Secret(
            kind,
            start,
            match.end("value"),
            match.start("value"),
            total_cost(segments),
            patterns,
        )


def find_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_COST
) -> DataFrame:
    """Return one row per document with `doc_id` and `spans`, an array of structs with the fields of `Secret`."""
    spans = _scan(
        docs,
        SecretScanner(words, min_cost),
        SecretScanner.find,
        pa.list_(pa.struct(_SPAN_FIELDS)),
        _SPANS_SQL_TYPE,
    )
    return docs.select(
        "doc_id", coalesce(spans, array().cast(_SPANS_SQL_TYPE)).alias("spans")
    )


def mask_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_COST
) -> DataFrame:
    """Replace each secret value in `text` with `MASK`, preserving all other columns."""
    masked = _scan(
        docs, SecretScanner(words, min_cost), SecretScanner.mask, pa.string(), "string"
    )
    return unpack_row_with_text(
        docs.select(pack_row_struct(), masked.alias("masked")),
        coalesce("masked", "row.text"),
    )


def _scan(
    docs: DataFrame,
    scanner: SecretScanner,
    scan_fn: Callable,
    arrow_type: pa.DataType,
    sql_type: str,
) -> Column:
    """Apply `scan_fn(scanner, text)` to texts that match the prefilter, and return null for the rest."""
    scanner_bc = broadcast_with_code(docs.sparkSession, scanner)

    def scan(texts: pa.Array) -> pa.Array:
        matched = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        results = pa.array(
            [
                scan_fn(scanner_bc.value, text)
                for text in texts.filter(matched).to_pylist()
            ],
            arrow_type,
        )
        return results.take(pa.array(np.cumsum(matched) - 1, mask=~matched))

    return arrays.make_text_udf(scan, sql_type)(text_or_empty())

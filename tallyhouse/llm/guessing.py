"""Estimate the number of guesses needed to crack a password from its minimum-cost segmentation into patterns.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are log10 guesses.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# Common passwords and placeholders, ranked in this order ahead of all other dictionary words.
COMMON_WORDS = """
    password 123456 qwerty admin secret test pass root changeme example default welcome login letmein iloveyou
    monkey dragon master guest user none null true false todo your my here token key api string value sample dummy
    redacted hidden placeholder required optional football baseball princess sunshine shadow superman trustno1
""".split()

# Unshifted and shifted keyboard rows. Each row is offset half a key to the right of the row above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Leetspeak characters mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

COST_PER_CHARACTER = 1.0
COST_PER_SEGMENT = 0.5

_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
_DATE = re.compile(
    rf"(?:{_YEAR}|[0-9]{{2}})([-./_]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-./_]?){_MONTH}\2|{_MONTH}([-./_]?){_DAY}\3)(?:{_YEAR}|[0-9]{{2}})"
)
_DATE_START = re.compile("(?=([0-9][-./_0-9]{3,9}))")
_YEARS = 200
_DATE_LAYOUTS = 3
_DATE_SEPARATORS = 4
# Matches consecutive repeats of the shortest possible unit, up to 32 characters long.
_REPEAT = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for rows in (KEY_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_NORMALIZATION_TABLE = str.maketrans(
    LEET_SUBSTITUTIONS
    | {chr(code): chr(code).lower() for code in range(ord("A"), ord("Z") + 1)}
)


class Segment(NamedTuple):
    """A span of a value that matches one pattern: word, date, repeat, walk or brute_force."""

    start: int
    end: int
    pattern: str
    cost: float


class GuessEstimator:
    """Estimates guess counts using a frequency-ranked dictionary of `COMMON_WORDS` followed by `words`."""

    def __init__(self, words: Iterable[str] = ()):
        self._words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate([*COMMON_WORDS, *words], start=1):
            self._words.setdefault(word.translate(_NORMALIZATION_TABLE), (rank, word))
        self._beginnings = {
            word[:end] for word in self._words for end in range(1, len(word) + 1)
        }

    def cost(self, value: str) -> float:
        """Return the total cost of the minimum-cost segmentation."""
        return total_cost(self.segment(value))

    def segment(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation by dynamic programming, in time linear in the length and match count."""
        matches_by_end = defaultdict(list)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        min_costs = [0.0]
        backpointers = [None]
        brute_start = 0
        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so its best start can be tracked incrementally.
            if (
                min_costs[end - 1]
                < min_costs[brute_start] + (end - 1 - brute_start) * COST_PER_CHARACTER
            ):
                brute_start = end - 1
            brute_force = Segment(
                brute_start,
                end,
                "brute_force",
                (end - brute_start) * COST_PER_CHARACTER,
            )
            best = min(
                [brute_force, *matches_by_end.get(end, ())],
                key=lambda seg: min_costs[seg.start] + seg.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + COST_PER_SEGMENT)
            backpointers.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield every dictionary word, date, repeat and keyboard walk in `value`. Matches may overlap."""
        yield from self._known_words(value)
        yield from _match_dates(value)
        yield from _match_keyboard_walks(value)
        for repeat in _REPEAT.finditer(value):
            yield Segment(
                *repeat.span(),
                "repeat",
                self.cost(repeat[1]) + math.log10(len(repeat[0]) / len(repeat[1])),
            )

    def _known_words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self._beginnings:
                if entry := self._words.get(normalized[start:end]):
                    rank, word = entry
                    yield Segment(
                        start,
                        end,
                        "word",
                        math.log10(
                            rank * _count_spelling_variants(value[start:end], word)
                        ),
                    )
                end += 1


def total_cost(segments: list[Segment]) -> float:
    """Sum the segment costs, adding a penalty per transition for guessing which pattern comes next."""
    return sum(segment.cost for segment in segments) + COST_PER_SEGMENT * max(
        len(segments) - 1, 0
    )


def _count_spelling_variants(token: str, word: str) -> int:
    """Estimate how many case and leetspeak variants of `word` must be tried to reach `token`."""
    num_upper = sum(map(str.isupper, token))
    has_common_casing = token.isupper() or num_upper == 1 and token[0].isupper()
    num_substitutions = sum(
        token_char != word_char
        for token_char, word_char in zip(token.lower(), word.lower())
    )
    return (
        2 if has_common_casing else math.comb(len(token), num_upper)
    ) * 2**num_substitutions


def _match_dates(value: str) -> Iterator[Segment]:
    for match in _DATE_START.finditer(value):
        for length in range(4, len(match[1]) + 1):
            date = match[1][:length]
            if re.fullmatch(_YEAR, date):
                yield Segment(
                    match.start(), match.start() + length, "date", math.log10(_YEARS)
                )
            elif _DATE.fullmatch(date):
                guesses = (
                    366
                    * _YEARS
                    * _DATE_LAYOUTS
                    * (1 if date.isdigit() else _DATE_SEPARATORS)
                )
                yield Segment(
                    match.start(), match.start() + length, "date", math.log10(guesses)
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of three or more adjacent keys. Each change of direction multiplies the guess count."""
    start, steps = 0, []
    for end, (pos, next_pos) in enumerate(
        pairwise([*map(_KEY_POSITIONS.get, value), None]), start=1
    ):
        step = (
            (next_pos[0] - pos[0], next_pos[1] - pos[1]) if pos and next_pos else None
        )
        if step in _ADJACENT_KEY_OFFSETS:
            steps.append(step)
            continue
        if len(steps) >= 2:
            turns = sum(
                prev_step != next_step for prev_step, next_step in pairwise(steps)
            )
            shifted = any(
                key in row for key in value[start:end] for row in SHIFTED_ROWS
            )
            base_cost = math.log10(
                len(_KEY_POSITIONS)
                / 2
                * len(_ADJACENT_KEY_OFFSETS)
                * len(steps)
                * (1 + shifted)
            )
            yield Segment(
                start,
                end,
                "walk",
                base_cost + turns * math.log10(len(_ADJACENT_KEY_OFFSETS)),
            )
        start, steps = end, []

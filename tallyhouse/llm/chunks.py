"""Content-defined chunking of text, with boundary re-encoding to merge independently tokenized chunks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays
from tallyhouse.llm.codec import WORD_END, Codec

# Rolling hash window size in bytes. Shorter chunks are not worth deduplicating.
WINDOW = 32

_NEXT_WORD_END = re.compile(WORD_END)
_LAST_WORD_END = re.compile(f".*{WORD_END}", re.DOTALL)


def find_chunk_boundaries(content: bytes, avg_chunk_bytes: int) -> np.ndarray:
    """Return the UTF-8-aligned byte offsets where the Gear hash of the last `WINDOW` bytes is within a threshold.

    Boundaries depend only on those bytes, so a passage is chunked the same way wherever it appears.
    """
    data = np.frombuffer(content, np.uint8)
    rolling_hashes = arrays.mix64(np.arange(1, 257)).astype(np.uint32)[data]
    span = 1
    while span < WINDOW:
        rolling_hashes[span:] += rolling_hashes[:-span] << np.uint32(span)
        span *= 2
    boundaries = (
        np.flatnonzero(rolling_hashes[:-1] <= (2**32 - 1) // avg_chunk_bytes) + 1
    )
    return boundaries[data[boundaries] & 0b11000000 != 0b10000000]


def iter_reusable_chunks(
    texts: list[bytes], avg_chunk_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (text index, byte offset, content) for each chunk worth deduplicating before encoding.

    Chunks within a single word are skipped because merging would re-encode them entirely.
    """
    boundaries = find_chunk_boundaries(b"".join(texts), avg_chunk_bytes)
    for text_index, (text_start, text_end) in enumerate(
        pairwise(arrays.offsets(list(map(len, texts))))
    ):
        text_boundaries = (
            boundaries[slice(*boundaries.searchsorted([text_start + WINDOW, text_end]))]
            - text_start
        )
        for start, end in pairwise(
            [0, *text_boundaries.tolist(), len(texts[text_index])]
        ):
            chunk = texts[text_index][start:end]
            if len(chunk) >= WINDOW and _NEXT_WORD_END.search(chunk.decode()):
                yield text_index, start, chunk


def encode_with_reused_chunks(
    codec: Codec, texts: list[bytes], reused_chunks: list[list[tuple[int, int, bytes]]]
) -> list[bytes]:
    """Encode UTF-8 texts, reusing each text's pre-encoded chunks, given as ordered (start, end, ids) tuples."""
    documents = []
    for content, chunks in zip(texts, reused_chunks, strict=True):
        parts, position = [], 0
        for start, end, ids in chunks:
            parts += [
                (content[position:start].decode(), None),
                (content[start:end].decode(), ids),
            ]
            position = end
        documents.append(
            [part for part in [*parts, (content[position:].decode(), None)] if part[0]]
        )
    new_ids = iter(
        codec.encode(
            [part for parts in documents for part, ids in parts if ids is None]
        )
    )
    return merge_encoded_parts(
        codec,
        [
            [(part, next(new_ids) if ids is None else ids) for part, ids in parts]
            for parts in documents
        ],
    )


def merge_encoded_parts(
    codec: Codec, documents: list[list[tuple[str, bytes]]]
) -> list[bytes]:
    """Merge independently encoded (text, ids) parts into the token ids of each full document."""
    boundaries = []
    for parts in documents:
        text, ends = "".join(part for part, _ in parts), accumulate(
            len(part) for part, _ in parts
        )
        boundaries += [
            _ChunkBoundary(text, position, end) for position, end in pairwise(ends)
        ]
    patches = iter(_reencode_boundaries(codec, boundaries))
    merged = []
    for parts in documents:
        ids = bytearray(parts[0][1] if parts else b"")
        for (_, next_ids), (left_ids, right_ids, window_ids) in zip(parts[1:], patches):
            if not (ids.endswith(left_ids) and next_ids.startswith(right_ids)):
                raise ValueError(
                    "The ids of a chunk are not those that this tokenizer gives it"
                )
            ids[len(ids) - len(left_ids) :] = window_ids + next_ids[len(right_ids) :]
        merged.append(bytes(ids))
    return merged


class _ChunkBoundary(NamedTuple):
    """A boundary between two parts of `text`, where the second part spans `position` to `end`."""

    text: str
    position: int
    end: int

    def window(self, margin: int) -> tuple[str, str]:
        """Return the `margin` characters on each side of the boundary, extended to whole words."""
        before = _LAST_WORD_END.match(self.text, 0, max(self.position - margin + 1, 0))
        after = _NEXT_WORD_END.search(self.text, self.position + margin - 1, self.end)
        window_start = before.end() if before else 0
        window_end = after.end() if after else self.end
        return (
            self.text[window_start : self.position],
            self.text[self.position : window_end],
        )


def _reencode_boundaries(
    codec: Codec, boundaries: list[_ChunkBoundary]
) -> list[tuple[bytes, bytes, bytes]]:
    """Return the token ids to the left and right of each boundary, and the ids that replace both.

    A window around each boundary is re-encoded and widened until its outermost tokens match those of the two sides.
    """
    id_size, margin = codec.dtype.itemsize, 0
    patches, pending = {}, dict(enumerate(boundaries))
    while pending:
        windows = {
            index: boundary.window(margin) for index, boundary in pending.items()
        }
        encoded = iter(
            codec.encode(
                [
                    text
                    for left, right in windows.values()
                    for text in (left, right, left + right)
                ]
            )
        )
        for (index, (left, right)), left_ids, right_ids, window_ids in zip(
            windows.items(), encoded, encoded, encoded
        ):
            _, position, end = boundaries[index]
            left_matches = (
                len(left) == position or window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = (
                len(right) == end - position
                or window_ids[-id_size:] == right_ids[-id_size:]
            )
            if window_ids == left_ids + right_ids or left_matches and right_matches:
                patches[index] = left_ids, right_ids, window_ids
                del pending[index]
        margin = 2 * margin + 8
    return [patches[index] for index in range(len(boundaries))]

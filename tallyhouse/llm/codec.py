"""A byte-pair encoding (BPE) tokenizer loaded from a `tokenizers` file, with a word-level encoding cache."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import broadcast_with_code
from tallyhouse.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A word ends at a non-whitespace character followed by ASCII whitespace, and includes its leading whitespace.
WORD_END = r"\S(?=[ \t-\r])"

_PROBE_TEXT = "It's  a\ttest of the words:\n\n 12 345.6 cafés  (here) ! "
# The cache is fixed-size and direct-mapped: each word hashes to one slot and evicts the previous entry.
_SLOTS, _IDS_PER_SLOT = 2**21, 8
_WORDS_PER_CALL = 1000


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the local `TOKENIZER_DIR`."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_codec(spark: SparkSession, path: str) -> Broadcast:
    """Load, validate and broadcast the `Codec` for a tokenizer file. The broadcast size scales with the vocabulary."""
    codec = Codec(files.read_text(spark, path))
    codec.check()
    return broadcast_with_code(spark, codec)


def get_single_token_words(spark: SparkSession, path: str) -> list[str]:
    """Return the single-token words of a tokenizer with an end-of-word suffix, most frequent first."""
    model = json.loads(files.read_text(spark, path))["model"]
    suffix = model.get("end_of_word_suffix") or ""
    ranked_tokens = sorted(model["vocab"], key=model["vocab"].get)
    words = (
        token.removesuffix(suffix) for token in ranked_tokens if token.endswith(suffix)
    )
    return [word for word in words if word.isascii() and word.isalpha()]


class Codec:
    """A caching wrapper that matches the tokenizer's output without added special tokens, truncation or padding.

    Token ids are packed as bytes of `dtype`. The tokenizer must encode each word independently of its neighbours,
    as tokenizers with whitespace pre-tokenization do.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._memory = np.zeros(
            _SLOTS,
            [("check", "u8"), ("length", "u1"), ("ids", self.dtype, _IDS_PER_SLOT)],
        )

    def __reduce__(self):
        return type(self), (self._definition,)

    def check(self) -> None:
        """Raise ValueError if a probe text shows that tokenization depends on neighbouring words."""
        per_word_ids = b"".join(
            self.encode([word])[0] for word in _split([_PROBE_TEXT])[0].to_pylist()
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if np.frombuffer(per_word_ids, self.dtype).tolist() != expected_ids:
            raise ValueError(
                "This tokenizer does not encode words independently of their neighbours"
            )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        words, counts = _split(texts)
        dict_encoded = words.dictionary_encode()
        ids, starts, lengths = self._recall(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        packed_ids = ids[arrays.concat_ranges(starts[codes], lengths[codes])].tobytes()
        byte_offsets = self.dtype.itemsize * arrays.offsets(
            arrays.segmented_sum(lengths[codes], counts)
        )
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, keeping special tokens. Null lists stay null, and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        valid_prefix_counts = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = valid_prefix_counts[
            np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()))
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null(), mask=ids.is_null()
        )
        if (decoder := self._tokenizer.decoder) is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [
                None if row is None else decoder.decode(row)
                for row in token_lists.to_pylist()
            ],
            pa.string(),
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up distinct words in the cache, tokenizing misses. Return flat ids and each word's offset and length."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            )
        )
        slots, fingerprints = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slots = slots % np.uint64(_SLOTS)
        entries = self._memory[slots]
        starts = np.arange(len(words)) * _IDS_PER_SLOT
        lengths = entries["length"].astype(np.int64)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        new_ids, lengths[misses] = self._tokenize(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        starts[misses] = (
            len(words) * _IDS_PER_SLOT + arrays.offsets(lengths[misses])[:-1]
        )
        ids = np.concatenate(
            [entries["ids"].ravel(), new_ids, np.zeros(_IDS_PER_SLOT, self.dtype)]
        )

        cacheable = misses[lengths[misses] <= _IDS_PER_SLOT]
        fields = (
            fingerprints[cacheable],
            lengths[cacheable],
            ids[starts[cacheable, None] + np.arange(_IDS_PER_SLOT)],
        )
        self._memory[slots[cacheable]] = np.rec.fromarrays(fields, self._memory.dtype)
        return ids, starts, lengths

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Return flat token ids and per-word token counts. Words are batched where joining keeps their boundaries."""
        batch_starts = [
            index
            for index, word in enumerate(words)
            if index % _WORDS_PER_CALL == 0
            or word[0] not in " \t\n\v\f\r"
            or words[index - 1][-1].isspace()
        ]
        ids, lengths = [], []
        for start, end in pairwise([*batch_starts, len(words)]):
            encoding = self._tokenizer.encode(
                "".join(words[start:end]), add_special_tokens=False
            )
            word_ends = np.cumsum(list(map(len, words[start:end])))
            cumulative_counts = np.searchsorted(
                [token_end for _, token_end in encoding.offsets], word_ends, "right"
            )
            ids += encoding.ids
            lengths += np.diff(cumulative_counts, prepend=0).tolist()
        return np.array(ids, self.dtype), lengths


def _split(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends, returning the flattened segments and the segment count of each text."""
    encoded = [text.encode() for text in texts]
    content = b"".join(encoded)
    text_offsets = arrays.offsets(np.array(list(map(len, encoded)), np.int64))
    data = np.frombuffer(content, np.uint8)
    space_offsets = np.flatnonzero((data == 32) | (data >= 9) & (data <= 13))
    prev1, prev2, prev3 = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace starts with one of these bytes or byte pairs. Missing a word boundary is harmless.
    maybe_unicode_space = (prev2 == 0xC2) | np.isin(
        prev3, (0xE1, 0xE2, 0xE3)
    ) & np.isin(prev2, (0x80, 0x81, 0x9A))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        space_offsets[(prev1 > 32) & ~maybe_unicode_space]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return segments, np.diff(boundaries.searchsorted(text_offsets))

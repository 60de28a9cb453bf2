"""A linear-chain conditional random field that labels each word of a text with its language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.crf import forward_backward, label_probabilities

_HASHED_FEATURES = 2**17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_SEQUENCES_PER_STEP, _WORDS_PER_SEQUENCE = 128, 48


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a `WordTagger`.

    Training uses up to `sample_documents` labelled documents, split evenly across languages, and one passage of up
    to `passage_chars` from each. A language's lexicon holds the words found in at least `lexicon_passages` of its
    passages. Labels are document-level only, so code-switched sequences are synthesized from spans averaging
    `stretch_words` words. Adagrad runs for `steps` iterations to maximize their conditional likelihood.
    """

    sample_documents: int = 4000
    passage_chars: int = 1500
    lexicon_passages: int = 3
    stretch_words: int = 20
    steps: int = 150
    learning_rate: float = 0.1
    seed: int = 0


def extract_alphabetic_words(texts: pa.Array) -> tuple[arrays.EncodedWords, np.ndarray]:
    """Return words containing a letter, lowercased and stripped of non-letters, and their original word positions."""
    words = arrays.split_words(texts)
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    )
    has_letter = (pc.binary_length(normalized_vocab).to_numpy() > 0)[words.codes]
    encoded_vocab = normalized_vocab.dictionary_encode()
    codes = encoded_vocab.indices.to_numpy()[words.codes[has_letter]]
    return (
        arrays.EncodedWords(
            codes,
            encoded_vocab.dictionary,
            arrays.segmented_sum(has_letter, words.counts),
        ),
        arrays.concat_ranges(0, words.counts)[has_letter],
    )


class WordTagger:
    """CRF tagger with per-language weights for hashed n-grams and affixes, lexicon membership and transitions."""

    def __init__(self, languages: list[str], lexicons: list[pa.Array]):
        self.languages = languages
        self.lexicons = lexicons
        self.weights = np.zeros((len(languages), _HASHED_FEATURES + len(languages)))
        self.transitions = np.zeros((len(languages), len(languages)))

    @classmethod
    def fit(
        cls,
        passages: pa.Array,
        labels: list[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> WordTagger:
        """Train a tagger on passages and their language labels. Each passage must contain at least one letter."""
        if not labels:
            return cls([], [])
        languages, language_ids = np.unique(labels, return_inverse=True)
        words, _ = extract_alphabetic_words(passages)
        passage_ids = arrays.get_run_indices(words.counts)
        word_streams, lexicons = [], []
        for language_id in range(len(languages)):
            in_language = language_ids[passage_ids] == language_id
            passage_word_codes = np.unique(
                passage_ids[in_language] * len(words.vocabulary)
                + words.codes[in_language]
            ) % len(words.vocabulary)
            frequent_codes = np.flatnonzero(
                np.bincount(passage_word_codes) >= config.lexicon_passages
            )
            lexicons.append(words.vocabulary.take(frequent_codes))
            word_streams.append(words.codes[in_language])
        tagger = cls(languages.tolist(), lexicons)
        tagger._learn(word_streams, words.vocabulary, config)
        return tagger

    def probabilities(self, words: arrays.EncodedWords) -> np.ndarray:
        """Return each word's marginal probability for each language, conditioned on the full text."""
        scores = self._scores(*self._features(words.vocabulary), len(words.vocabulary))
        return label_probabilities(scores[words.codes], words.counts, self.transitions)

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and feature ids, with one entry per feature occurrence."""
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        char_hashes = arrays.mix64(code_points)
        starts = arrays.offsets(lengths)[:-1]
        word_ids, feature_ids = [], []
        for ngram_size in range(1, _LONGEST_AFFIX + 1):
            ngrams = (
                arrays.window_hashes(char_hashes, ngram_size)
                % np.uint64(_HASHED_FEATURES)
            ).astype(np.int32)
            counts = np.maximum(lengths - ngram_size + 1, 0)
            eligible_word_ids = np.flatnonzero(counts)
            # Prefixes and suffixes get their own features, separate from the plain n-gram feature.
            word_ids += [eligible_word_ids, eligible_word_ids]
            feature_ids += [
                ngrams[starts[eligible_word_ids]] ^ 1,
                ngrams[(starts + counts - 1)[eligible_word_ids]] ^ 2,
            ]
            if ngram_size <= _LONGEST_GRAM:
                word_ids.append(arrays.get_run_indices(counts))
                feature_ids.append(ngrams[arrays.concat_ranges(starts, counts)])
        for language_id, lexicon in enumerate(self.lexicons):
            word_ids.append(
                np.flatnonzero(
                    pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
                )
            )
            feature_ids.append(
                np.full(len(word_ids[-1]), _HASHED_FEATURES + language_id, np.int32)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(word_ids, weights[feature_ids], num_words)
                for weights in self.weights
            ],
            axis=1,
        )

    def _learn(
        self,
        word_streams: list[np.ndarray],
        vocabulary: pa.Array,
        config: TrainingConfig,
    ) -> None:
        rng = np.random.default_rng(config.seed)
        one_hot = np.eye(len(word_streams))
        sequence_lengths = np.full(_SEQUENCES_PER_STEP, _WORDS_PER_SEQUENCE)
        weight_accumulator = np.ones_like(self.weights)
        transition_accumulator = np.ones_like(self.transitions)
        for _ in range(config.steps):
            codes, labels = _sample_mixed_language_words(
                word_streams, sequence_lengths.sum(), config.stretch_words, rng
            )
            unique_codes, codes = np.unique(codes, return_inverse=True)
            word_ids, feature_ids = self._features(vocabulary.take(unique_codes))
            scores = self._scores(word_ids, feature_ids, len(unique_codes))
            posterior = forward_backward(
                scores[codes], sequence_lengths, self.transitions
            )

            errors = (
                np.bincount(codes, error)
                for error in (one_hot[labels] - posterior.labels).T
            )
            gradient = np.stack(
                [
                    np.bincount(feature_ids, error[word_ids], self.weights.shape[1])
                    for error in errors
                ]
            )
            weight_accumulator += gradient**2
            self.weights += (
                config.learning_rate * gradient / np.sqrt(weight_accumulator)
            )

            sequences = one_hot[labels].reshape(
                _SEQUENCES_PER_STEP, _WORDS_PER_SEQUENCE, -1
            )
            gradient = (
                np.einsum("swi,swj->ij", sequences[:, :-1], sequences[:, 1:])
                - posterior.transitions
            )
            transition_accumulator += gradient**2
            # Each word has dozens of features but only one transition, so transitions need a higher learning rate.
            self.transitions += (
                10 * config.learning_rate * gradient / np.sqrt(transition_accumulator)
            )


def _sample_mixed_language_words(
    word_streams: list[np.ndarray],
    num_words: int,
    mean_span_length: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample words and language labels in spans, each from a random offset in a random language's word stream."""
    span_lengths = np.diff(
        np.flatnonzero(rng.random(num_words) < 1 / mean_span_length),
        prepend=0,
        append=num_words,
    )
    language_ids = rng.integers(len(word_streams), size=len(span_lengths))
    spans = [
        word_streams[language_id].take(
            rng.integers(len(word_streams[language_id])) + np.arange(length),
            mode="wrap",
        )
        for language_id, length in zip(language_ids, span_lengths)
    ]
    return np.concatenate(spans), np.repeat(language_ids, span_lengths)

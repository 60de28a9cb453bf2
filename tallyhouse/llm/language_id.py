"""Word-level language identification, so that mixed-language documents can be detected.

A `WordTagger` is fitted on a bounded sample and broadcast; its size depends on the number of languages and the
sample limits. It then labels every word of every document map-side, without a shuffle.

A text that is null or has no letters is `UNDETERMINED` with score 0, as is every text if there was no training
data. Every row is labelled, even if its id is null or duplicated. Ties are broken by language name, ascending.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import broadcast_with_code, text_or_empty
from tallyhouse.llm.word_tagger import (
    TrainingConfig,
    WordTagger,
    extract_alphabetic_words,
)

UNDETERMINED = "und"

_SEGMENT_SCHEMA = "struct<lang: string, first_word: long, words: long>"
_RESULT_SCHEMA = (
    f"struct<lang_pred: string, score: double, segments: array<{_SEGMENT_SCHEMA}>>"
)


def train_language_tagger(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> WordTagger:
    """Fit a tagger on `text` and `lang`. Rows with no language or no letters are ignored; duplicates count once."""
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select(
        "lang", "text", xxhash64("text", lit(config.seed)).alias("lot")
    )
    num_languages = labelled_docs.select("lang").dropna().distinct().count()
    docs_per_language = max(config.sample_documents // max(num_languages, 1), 1)
    # Stratified sample: keep the minimum hash per language and hash bucket, which allows map-side partial aggregation.
    sample_keys = hashed_docs.groupBy("lang", pmod("lot", lit(docs_per_language))).agg(
        F.min("lot").alias("lot")
    )

    start = (
        pmod("lot", greatest(length("text") - config.passage_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    passage = substring("text", start, config.passage_chars)
    fallback_passage = substring(
        "text", regexp_instr("text", lit(r"\p{L}")), config.passage_chars
    )
    passages = hashed_docs.join(broadcast(sample_keys), ["lang", "lot"], "semi").select(
        "lang",
        when(passage.rlike(r"\p{L}"), passage)
        .otherwise(fallback_passage)
        .alias("passage"),
    )
    sample = (
        passages.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("passage", "ascending")])
    )
    return WordTagger.fit(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist(), config
    )


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Return one row per document with `doc_id`, `lang_pred`, `score` and `segments`.

    `lang_pred` is the language with the highest expected fraction of words, and `score` is that fraction.
    A segment is a run of words with the same most probable language, `lang`. `first_word` is its starting index
    among the whitespace-delimited tokens, and `words` counts its tokens that contain letters.
    """
    broadcast_tagger = broadcast_with_code(docs.sparkSession, tagger)
    predict_udf = arrays.make_text_udf(
        lambda texts: _predict_languages(broadcast_tagger.value, texts), _RESULT_SCHEMA
    )
    return docs.select("doc_id", predict_udf(text_or_empty()).alias("labelled")).select(
        "doc_id", "labelled.*"
    )


def _predict_languages(tagger: WordTagger, texts: pa.Array) -> pa.Array:
    words, word_positions = extract_alphabetic_words(
        texts if tagger.languages else pa.repeat("", len(texts))
    )
    languages = pa.array([*tagger.languages, UNDETERMINED])
    text_indices = arrays.get_run_indices(words.counts)
    probs = tagger.probabilities(words) if len(text_indices) else np.zeros((0, 1))
    expected_counts = np.stack(
        [np.bincount(text_indices, lang_probs, len(texts)) for lang_probs in probs.T],
        axis=1,
    )
    text_labels = np.where(
        words.counts > 0, expected_counts.argmax(axis=1), len(tagger.languages)
    )
    score = np.minimum(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0)

    word_labels = probs.argmax(axis=1)
    starts = np.flatnonzero(
        (np.diff(word_labels, prepend=-1) != 0)
        | (np.diff(text_indices, prepend=-1) != 0)
    )
    fields = (
        languages.take(word_labels[starts]),
        word_positions[starts],
        np.diff(starts, append=len(word_labels)),
    )
    segments = pa.StructArray.from_arrays(fields, ["lang", "first_word", "words"])
    segments_by_text = arrays.to_list_array(
        segments, np.bincount(text_indices[starts], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [languages.take(text_labels), score, segments_by_text],
        ["lang_pred", "score", "segments"],
    )

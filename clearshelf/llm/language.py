"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is scored by its
character n-grams, at the longest length with a known n-gram. A text's score is the sum of its word scores.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    when,
)

from clearshelf.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    concat_ranges,
    token_spans,
    unpack_bytes,
)
from clearshelf.llm.documents import (
    bounded_sample,
    sliced_udf,
    text_or_empty,
    with_fields,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_NOT_SPACE = bytes(byte != _SPACE for byte in range(256))
_BLANK_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

# Smoothing: a feature unseen in a language is scored as if it had this count in the language with the most data.
_UNSEEN_COUNT = 0.1


class Features(NamedTuple):
    """Sorted hashes of words or same-length n-grams, each with a language and log10 ratio to the unseen frequency."""

    hashes: np.ndarray
    languages: np.ndarray
    leads: np.ndarray


class LanguageModel(NamedTuple):
    """Languages in descending order of word count, and their features: words, then 1-grams, 2-grams and so on."""

    languages: list[str]
    features: list[Features]


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 5,
    sample_rows: int = 20_000,
    sample_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with a null language or no letters are excluded.

    Training uses one random sample across all languages, limited to ``sample_rows`` distinct texts or
    ``sample_bytes``, whichever is smaller, so duplicate rows count once. Every language is represented, and all
    sampled words and n-grams are kept. The sample size thus bounds the model, which is sent to every executor.
    """
    examples = docs.select(
        col("lang").cast("string").alias("lang"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    examples = examples.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = bounded_sample(examples, col("lang"), sample_rows, sample_bytes)
    tokens = sample.select(
        "lang",
        explode(split(sliced_udf(_normalize_letters, "string")("text"), " ")).alias(
            "word"
        ),
    )
    word_counts = tokens.where("word != ''").groupBy("lang", "word").count()

    # Pad with spaces so that n-grams capture word boundaries. Length 0 denotes the whole word.
    padded = when(col("length") > 1, expr("' ' || word || ' '")).otherwise(col("word"))
    ngrams = regexp_extract_all(padded, format_string("(?=(.{%d}))", "length"))
    features = [
        word_counts.selectExpr("lang", "0 AS length", "word AS feature", "count")
    ] + [
        word_counts.withColumn("length", lit(length)).select(
            "lang", "length", explode(ngrams).alias("feature"), "count"
        )
        for length in range(1, max_ngram_length + 1)
    ]
    feature_counts = (
        reduce(DataFrame.union, features)
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )
    return _build_language_model(feature_counts.toArrow(), max_ngram_length)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` for the full ``text``, and a ``score`` from 0 to 1 that grows with its margin over the others.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties, such as for an unknown script, resolve to the model's first language. Rows are classified independently,
    regardless of length or duplicates, and empty input produces empty output. Existing ``lang_pred`` and ``score``
    columns are overwritten, and all others are preserved.
    """
    identify_udf = sliced_udf(
        partial(_identify_batch, model), "lang_pred string, score double"
    )
    return with_fields(
        docs, identify_udf(make_valid_utf8(text_or_empty())), "lang_pred", "score"
    )


def _build_language_model(
    feature_counts: pa.Table, max_ngram_length: int
) -> LanguageModel:
    word_totals = (
        feature_counts.filter(pc.field("length") == 0)
        .group_by("lang")
        .aggregate([("count", "sum")])
    )
    languages = word_totals.sort_by(
        [("count_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    features = []
    for length in range(max_ngram_length + 1):
        rows = feature_counts.filter(pc.field("length") == length)
        (data, offsets), counts = (
            unpack_bytes(rows["feature"]),
            rows["count"].to_numpy(),
        )
        language_ids = pc.index_in(rows["lang"], languages).to_numpy()
        totals = np.bincount(language_ids, counts)
        log_ratios = np.log10(
            counts / totals[language_ids] * totals.max(initial=1) / _UNSEEN_COUNT
        ).astype(np.float32)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.lexsort([language_ids, hashes])
        features.append(Features(hashes[order], language_ids[order], log_ratios[order]))
    return LanguageModel(languages.to_pylist(), features)


def _normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters and combining marks with spaces."""
    data, offsets = unpack_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]+", " ")
    )
    return pack_bytes(
        np.frombuffer(data.tobytes().translate(_BLANK_ASCII_NON_LETTERS), np.uint8),
        offsets,
    ).cast(pa.string())


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    if model.languages:
        data, offsets = unpack_bytes(_normalize_letters(texts))
        starts, ends, word_offsets = token_spans(data, offsets, _NOT_SPACE)
        hashes, first_indices, word_indices = np.unique(
            hash_spans(data, starts, ends), return_index=True, return_inverse=True
        )
        text_indices = parent_indices(word_offsets)
        word_scores = _score_words(
            model, hashes, data, starts[first_indices], ends[first_indices]
        )
        totals = np.array(
            [
                np.bincount(text_indices, scores[word_indices], len(texts))
                for scores in word_scores
            ]
        )
        # Words are not independent, so evidence is scaled to grow only with the square root of the word count.
        odds = 10 ** (
            (totals - totals.max(axis=0))
            / np.sqrt(np.maximum(np.diff(word_offsets), 1))
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions[has_letters], confidence[has_letters] = (
            totals.argmax(axis=0)[has_letters],
            1 / odds.sum(axis=0)[has_letters],
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(predictions), pa.array(confidence)], ["lang_pred", "score"]
    )


def _score_words(
    model: LanguageModel,
    hashes: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a score matrix with one row per language and one column per distinct word."""
    scores = np.zeros((len(model.languages), len(hashes)))
    unscored = np.flatnonzero(
        ~_add_feature_scores(scores, model.features[0], hashes, np.arange(len(hashes)))
    )
    for length in range(len(model.features) - 1, 0, -1):
        ngram_hashes, word_indices = _hash_char_ngrams(
            data, starts[unscored], ends[unscored], length
        )
        unscored = unscored[
            ~_add_feature_scores(
                scores, model.features[length], ngram_hashes, unscored[word_indices]
            )[unscored]
        ]
    return scores


def _add_feature_scores(
    scores: np.ndarray, features: Features, hashes: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Add the mean log ratio of each word's known features to ``scores``. Return a mask of words that had any."""
    match_starts = np.searchsorted(features.hashes, hashes)
    match_counts = np.searchsorted(features.hashes, hashes, "right") - match_starts
    known_counts = np.bincount(word_indices, match_counts > 0, scores.shape[1])
    feature_rows = concat_ranges(match_starts, match_counts)
    matched_words = np.repeat(word_indices, match_counts)
    np.add.at(
        scores,
        (features.languages[feature_rows], matched_words),
        features.leads[feature_rows] / known_counts[matched_words],
    )
    return known_counts > 0


def _hash_char_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the character n-grams of space-padded words, and the word index of each n-gram."""
    offsets = lengths_to_offsets(ends - starts + 2)
    padded = data.take(concat_ranges(starts - 1, ends - starts + 2), mode="clip")
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = _SPACE
    char_offsets = np.flatnonzero(np.append(padded & 0xC0 != 0x80, True))
    word_offsets = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    ngram_starts = concat_ranges(word_offsets[:-1], ngram_counts)
    return hash_spans(
        padded, char_offsets[ngram_starts], char_offsets[ngram_starts + length]
    ), parent_indices(lengths_to_offsets(ngram_counts))

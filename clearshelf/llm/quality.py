"""Score text quality with random-indexing word vectors (Sahlgren, 2005) and a small neural network.

Every word has a fixed sparse random *index vector*. Its word vector is the sum of its neighbors' index vectors,
so words that occur in similar contexts get similar vectors. Words are hashed into a fixed number of slots
(feature hashing), which bounds the model size and avoids out-of-vocabulary words. Runs of punctuation and line
breaks count as words, and case is preserved, because they often signal low-quality text.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from clearshelf.llm.arrays import (
    hash_spans,
    mix64,
    parent_indices,
    run_offsets,
    slice_by_size,
    token_spans,
    unpack_bytes,
)
from clearshelf.llm.documents import (
    SLICE_BYTES,
    bounded_sample,
    value_lengths,
    sliced_udf,
    text_or_empty,
)
from clearshelf.llm.exchange import flatten_column, pack_messages, apply_per_group
from clearshelf.llm.network import Network, fit_network
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.sources.storage import checkpoint

# Set below 0.5 because dropping a good document is worse than keeping a low-quality one.
MIN_SCORE = 0.3

_SLOTS, _DIMENSIONS, _NONZEROS = 1 << 16, 64, 4
_NEIGHBOURS = 2
_SLOTS_PER_SHARD = 1 << 10
_SAMPLE_TASKS = 8

# Pooled features: the mean vector, its norm, adjacent-word similarity, distinct-word ratio, and log word count.
_POOLED_DIMENSIONS = _DIMENSIONS + 4
_POOL_BATCH_SIZE = 4_096

# Runs of alphanumerics, line breaks and other symbols each form separate tokens. Spaces and tabs are delimiters.
_BYTE_CLASSES = bytes(
    (
        1
        if byte > 127 or chr(byte).isalnum()
        else 2 if byte in b"\r\n" else 0 if byte in b" \t" else 3
    )
    for byte in range(256)
)


class QualityModel(NamedTuple):
    """One word vector per hash slot (16 MB in total) and the classifier that scores the pooled features."""

    vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hidden_units: int = 32,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a quality model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The word vectors and the network are both fitted on a random sample of distinct texts, capped by ``sample_rows``
    and ``sample_bytes``. Spark aggregates the vectors, and only the sample's pooled features are collected to the
    driver, not its texts. Null ids and labels are skipped, duplicate rows count once, and null text is treated as
    empty. If there are no labeled documents, every score is 0.5.
    """
    sample = bounded_sample(
        _sample_labelled_texts(docs, labels, sample_rows),
        lit(0),
        sample_rows,
        sample_bytes,
    )
    sample = checkpoint(sample.repartition(_SAMPLE_TASKS)).coalesce(_SAMPLE_TASKS)

    schema = "shard int, sums array<int>"
    sums = apply_per_group(
        sample.mapInArrow(_sum_contexts, schema), "shard", _merge_context_sums, schema
    ).toArrow()
    vectors = _word_vectors(
        flatten_column(sums.sort_by("shard"), "sums")
        .to_numpy()
        .reshape(_SLOTS, _DIMENSIONS)
    )

    pool_udf = sliced_udf(
        lambda texts: pa.array(list(_pool(vectors, texts))), "array<double>"
    )
    pooled = sample.select(
        pool_udf("text").alias("pooled"), "quality", xxhash64("text").alias("draw")
    ).toArrow()
    pooled = pooled.sort_by([("draw", "ascending"), ("quality", "ascending")])
    features = (
        flatten_column(pooled, "pooled").to_numpy().reshape(-1, _POOLED_DIMENSIONS)
    )
    return QualityModel(
        vectors, fit_network(features, pooled["quality"].to_numpy(), hidden_units)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is high quality) and ``predicted`` (1 if ``score >= min_score``).

    Null text is treated as empty. Each row, including duplicates, is scored independently on its full text, and
    empty input returns an empty DataFrame. Existing columns with these names are replaced; all others are preserved.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.where(_score(model) >= min_score)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample about ``sample_rows`` texts with their ``quality``. Sampling by id avoids shuffling text for the join."""
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).where("quality IN (0, 1)")
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    sampled_labels = valid_labels.where(
        pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1))) < sample_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return checkpoint(
        texts.join(
            broadcast_if_small(checkpoint(sampled_labels.hint("rebalance"))), "doc_id"
        ).drop("doc_id")
    )


def _score(model: QualityModel) -> Column:
    score_udf = sliced_udf(
        lambda texts: pa.array(
            model.network.probabilities(_pool(model.vectors, texts))
        ),
        "double",
    )
    return score_udf(text_or_empty())


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(texts)
    starts, ends, word_offsets = token_spans(data, offsets, _BYTE_CLASSES)
    return (hash_spans(data, starts, ends) % _SLOTS).astype(np.intp), word_offsets


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the nonzero entries in each slot's index vector."""
    hashes = mix64(np.arange(1, _SLOTS * _NONZEROS + 1, dtype=np.uint64)).reshape(
        _SLOTS, _NONZEROS
    )
    return (hashes % _DIMENSIONS).astype(np.intp), np.where(hashes >> 63, -1, 1).astype(
        np.int32
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each word's neighbors, rotated by their relative position."""
    sums, (dimensions, signs) = (
        np.zeros(_SLOTS * _DIMENSIONS, np.int32),
        _index_vectors(),
    )
    for batch in batches:
        for chunk in slice_by_size(value_lengths(batch["text"]), SLICE_BYTES):
            slots, offsets = _word_slots(batch["text"][chunk])
            text_indices = parent_indices(offsets)
            for distance in range(1, _NEIGHBOURS + 1):
                in_same_text = text_indices[:-distance] == text_indices[distance:]
                left = slots[:-distance][in_same_text]
                right = slots[distance:][in_same_text]
                for words, neighbors, shift in (
                    (left, right, distance),
                    (right, left, -distance),
                ):
                    flat_indices = (
                        words[:, None] * _DIMENSIONS
                        + (dimensions[neighbors] + shift) % _DIMENSIONS
                    )
                    np.add.at(sums, flat_indices.ravel(), signs[neighbors].ravel())
    shards = np.arange(len(sums), dtype=np.int32) // (_SLOTS_PER_SHARD * _DIMENSIONS)
    yield from pack_messages(shards, sums=sums).to_batches()


def _merge_context_sums(received: pa.Table) -> pa.Table:
    sums = (
        flatten_column(received, "sums")
        .to_numpy()
        .reshape(len(received), -1)
        .sum(axis=0, dtype=np.int32)
    )
    return pa.table({"shard": received["shard"][:1], "sums": [sums]})


def _word_vectors(context_sums: np.ndarray) -> np.ndarray:
    """Normalize context sums to unit vectors, mixing in each word's index vector to separate words with similar contexts."""
    vectors = context_sums.astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    dimensions, signs = _index_vectors()
    np.add.at(vectors, (np.arange(_SLOTS)[:, None], dimensions), signs / _NONZEROS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors


def _pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean-pool each text's word vectors and append the similarity and word count features that averaging loses."""
    slots, offsets = _word_slots(texts)
    pooled = np.zeros((len(texts), _POOLED_DIMENSIONS))
    for row, (start, stop) in zip(pooled, pairwise(offsets)):
        if num_words := stop - start:
            vector_sum = np.zeros(_DIMENSIONS)
            similarity_sum = 0.0
            for batch_start in range(start, stop, _POOL_BATCH_SIZE):
                word_vectors = vectors.take(
                    slots[batch_start : min(batch_start + _POOL_BATCH_SIZE + 1, stop)],
                    axis=0,
                )
                vector_sum += word_vectors[:_POOL_BATCH_SIZE].sum(axis=0)
                # The high exponent suppresses adjacent words that are only moderately similar.
                similarity_sum += np.sum(
                    np.abs(np.einsum("ij,ij->i", word_vectors[:-1], word_vectors[1:]))
                    ** 16
                )
            distinct_ratio = (
                len(run_offsets(np.sort(slots[start:stop]))) - 1
            ) / num_words
            mean = row[:_DIMENSIONS] = vector_sum / num_words
            row[_DIMENSIONS:] = (
                np.linalg.norm(mean),
                similarity_sum / num_words,
                distinct_ratio,
                np.log1p(num_words),
            )
    return pooled

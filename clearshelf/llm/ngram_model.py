"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Each text is tokenized into words, with A-Z lowercased, plus one end token. Start tokens are prepended only as
context. Spark counts one order at a time, highest first, and writes sorted hash arrays to a shared folder.
Scoring memory-maps those arrays on the workers and needs no shuffle.

Lower orders use continuation counts (distinct higher-order n-grams) instead of occurrence counts. These are also
computed from the texts: each occurrence of an n-gram seen ``c`` times contributes ``1 / c``. As a result, only
hashes are shuffled, without skew, and no task has to collect every continuation of a frequent word.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from clearshelf.llm.arrays import (
    extend_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
    word_hashes,
)
from clearshelf.llm.documents import (
    value_lengths,
    text_or_empty,
    limit_arrow_batch_size,
    with_fields,
)
from clearshelf.llm.exchange import (
    compress_column,
    flatten_column,
    estimate_num_partitions,
    decompress_column,
    pack_messages,
    apply_per_group,
    shuffle_cleanup,
    assign_shards,
)
from clearshelf.llm.hash_arrays import HashArrays
from clearshelf.sources.storage import Location, create_folder

# Sentinel hashes for the start and end tokens.
_START, _END = mix64(np.array([1, 2], np.uint64)).tolist()

_SLICE_BYTES = 2 << 20
_MANIFEST = "model.json"

# Row layout for an n-gram: its occurrence count, its adjusted count (distinct preceding tokens), the sum of the
# adjusted counts of its extensions, and the number of extensions with an adjusted count of 1, 2 and 3+.
# The highest order stores only occurrence counts, which are also its adjusted counts.
_OCCURRENCES = 0
_ADJUSTED = 1
_EXTENDED = 2
_BY_COUNT = slice(3, 6)
_WIDTH = 6

# Fallback for an order with too few n-grams to estimate discounts.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORE_FIELDS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}

_LookupFn = Callable[[np.ndarray], np.ndarray]


class Level(NamedTuple):
    """One n-gram order: its table, number of n-grams, and the sum and count-of-counts of its adjusted counts."""

    table: HashArrays
    ngrams: int
    total: int
    with_count: list[int]

    def discounts(self) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2 and 3+."""
        if all(histogram := self.with_count):
            scale = histogram[0] / (histogram[0] + 2 * histogram[1])
            estimates = [
                count - (count + 1) * scale * histogram[count] / histogram[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_DEFAULT_DISCOUNTS])

    def as_context(self) -> np.ndarray:
        """Build the table row for the empty context. Only meaningful for the unigram level."""
        once, twice = self.with_count[:2]
        return np.array(
            [[0, 0, self.total, once, twice, self.ngrams - once - twice]], float
        )


class NgramModel(NamedTuple):
    """A trained model: one level per order, starting with unigrams, and the number of training tokens."""

    levels: list[Level]
    tokens: int


class _Tokens(NamedTuple):
    """A batch of concatenated texts, stored as the hashes of the 1-grams, 2-grams, ... ending at each position."""

    ngrams: list[np.ndarray]
    predicted: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Tokens":
        """Tokenize texts. ``predicted`` holds the word and end-token positions, and ``offsets`` splits them by text."""
        words, word_offsets = word_hashes(texts)
        lengths = np.diff(word_offsets)
        text_starts = lengths_to_offsets(lengths + order)[:-1] + order - 1
        tokens = np.full(len(words) + order * len(texts), _START, np.uint64)
        tokens[concat_ranges(text_starts, lengths)] = words
        tokens[text_starts + lengths] = _END
        ngrams = [tokens]
        while len(ngrams) < order:
            ngrams.append(extend_hashes(np.roll(ngrams[-1], 1), tokens))
        return cls(
            ngrams,
            concat_ranges(text_starts, lengths + 1),
            lengths_to_offsets(lengths + 1),
        )


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 8 << 20,
    waves: int = 2,
) -> NgramModel:
    """Count all n-grams in the ``text`` column and write the model to a new folder (a work folder by default).

    Null text is treated as empty and yields one end token. Duplicate rows count each time, and other columns are
    ignored. A model trained on empty input contains only the unknown word, which therefore has probability 1.

    One shard is created per ``shard_bytes`` of text. The shards of an order are counted in ``waves`` passes, each
    of which rescans the texts; more waves need less disk space for shuffles. Neither setting affects the model.
    """
    if min(order, waves) < 1:
        raise ValueError("order and waves must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    root = create_folder(spark, folder)
    limit_arrow_batch_size(spark)
    num_shards = estimate_num_partitions(texts, octet_length("text") + 1, shard_bytes)
    levels, longer = [], None
    for length in range(order, 0, -1):
        # Executors identify a distributed folder by name only, so names must be unique across models.
        name = f"{length}-grams-{uuid.uuid4().hex}"
        width = _WIDTH if longer else 1
        table = HashArrays(create_folder(spark, f"{root}/{name}"), num_shards, width)
        num_waves = waves if length > 1 else 1
        stats = np.sum(
            [
                _count_ngrams(
                    texts, length, table, longer, range(wave, num_shards, num_waves)
                )
                for wave in range(num_waves)
            ],
            0,
        )
        num_tokens, num_ngrams, total, *histogram = stats.tolist()
        levels.insert(
            0, Level(table._replace(folder=name), num_ngrams, total, histogram)
        )
        table.share(spark)
        longer = table
    Location(spark, f"{root}/{_MANIFEST}").create(json.dumps([levels, num_tokens]))
    return load_ngram_model(spark, root)


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model from a folder written by ``train_ngram_model``."""
    root = Location(spark, folder).qualified()
    levels, num_tokens = json.loads(Location(spark, f"{root}/{_MANIFEST}").read_text())
    return NgramModel(
        [
            Level(HashArrays(f"{root}/{name}", *shape), *stats)
            for (name, *shape), *stats in levels
        ],
        num_tokens,
    )


def score_texts(
    docs: DataFrame, model: NgramModel, smoothing: float = 0.1
) -> DataFrame:
    """Add language model scores for each row's full ``text``, replacing existing columns with the same names.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is
    the log10 probability of the text, and ``perplexity`` is its per-token perplexity. As a baseline, ``base_score``
    is the log10 probability under a unigram model with additive ``smoothing``. Null text is treated as empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    for level in model.levels:
        level.table.share(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _SCORE_FIELDS.items()))
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookups = [level.table.open() for level in model.levels]
        for texts in batches:
            for chunk in slice_by_size(value_lengths(texts), _SLICE_BYTES):
                yield _score_batch(model, lookups, smoothing, texts[chunk])

    return with_fields(docs, score_udf(text_or_empty()), *_SCORE_FIELDS)


def _count_ngrams(
    texts: DataFrame,
    length: int,
    table: HashArrays,
    longer: HashArrays | None,
    wave: range,
) -> list[int]:
    """Count and write the shards in ``wave`` for one order.

    Returns their token count, n-gram count, sum of adjusted counts, and count-of-counts for 1 through 4.
    """
    spark = texts.sparkSession
    with shuffle_cleanup(spark):
        partial_counts = texts.mapInArrow(
            partial(_count_slices, length, table, longer, wave),
            "shard int, keys array<bigint>, counts binary",
        )
        # Write a file for every shard, so that a missing file is an error and is never mistaken for an empty shard.
        all_shards = spark.range(wave.start, wave.stop, wave.step, 1).selectExpr(
            "int(id) AS shard"
        )
        shard_counts = partial_counts.unionByName(all_shards, allowMissingColumns=True)
        shard_stats = apply_per_group(
            shard_counts,
            "shard",
            partial(_write_shard, table),
            "figure bigint, amount bigint",
        )
        return [
            amount
            for _, amount in sorted(
                shard_stats.groupBy("figure").sum("amount").collect()
            )
        ]


def _count_slices(
    length: int,
    table: HashArrays,
    longer: HashArrays | None,
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lookup_longer = longer and longer.open()
    for batch in batches:
        for chunk in slice_by_size(value_lengths(batch["text"]), _SLICE_BYTES):
            tokens = _Tokens.of(batch["text"][chunk], length + bool(longer))
            ngrams = tokens.ngrams[length - 1]
            in_wave = assign_shards(ngrams, table.shards) % wave.step == wave.start
            if lookup_longer:
                keys, counts = _count_lower_order(tokens, in_wave, lookup_longer)
            else:
                keys, counts = np.unique(
                    ngrams[tokens.predicted[in_wave[tokens.predicted]]],
                    return_counts=True,
                )
            shards = assign_shards(keys, table.shards)
            compressed = compress_column(
                np.asarray(counts, np.float32).ravel(),
                run_offsets(shards) * table.width,
            )
            yield from pack_messages(shards, keys=keys.view(np.int64)).append_column(
                "counts", compressed
            ).to_batches()


def _count_lower_order(
    tokens: _Tokens, in_wave: np.ndarray, lookup_longer: _LookupFn
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate each higher-order n-gram occurrence into the counts of its suffix and prefix n-grams."""
    *_, ngrams, longer_ngrams = tokens.ngrams
    longer_positions = tokens.predicted[
        in_wave[tokens.predicted] | in_wave[tokens.predicted - 1]
    ]
    longer_rows = lookup_longer(longer_ngrams[longer_positions])
    if not longer_rows[:, _OCCURRENCES].all():
        raise RuntimeError(
            "the texts changed while they were counted; checkpoint them first"
        )
    weights, adjusted = np.zeros((2, len(ngrams) + 1))
    weights[longer_positions], adjusted[longer_positions] = 1 / longer_rows[
        :, _OCCURRENCES
    ], _adjusted_counts(longer_rows)
    positions = np.flatnonzero(in_wave & (weights[:-1] + weights[1:] > 0))
    keys, inverse = np.unique(ngrams[positions], return_inverse=True)
    suffix_weights = weights[positions]
    prefix_weights = weights[positions + 1]
    count = adjusted[positions + 1]
    contributions = [
        suffix_weights > 0,
        suffix_weights,
        *(
            prefix_weights * factor
            for factor in (count, count == 1, count == 2, count > 2)
        ),
    ]
    return keys, np.stack(
        [np.bincount(inverse, column) for column in contributions],
        axis=1,
        dtype=np.float32,
    )


def _write_shard(table: HashArrays, received: pa.Table) -> pa.Table:
    keys, inverse = np.unique(
        flatten_column(received, "keys").to_numpy().view(np.uint64), return_inverse=True
    )
    partial_counts = (
        decompress_column(received, "counts").view(np.float32).reshape(-1, table.width)
    )
    rows = np.column_stack(
        [np.rint(np.bincount(inverse, column)) for column in partial_counts.T]
    )
    table.write_shard(received["shard"][0].as_py(), keys, rows)
    adjusted = _adjusted_counts(rows)
    stats = [
        rows[:, _OCCURRENCES],
        adjusted > 0,
        adjusted,
        *(adjusted == count for count in (1, 2, 3, 4)),
    ]
    return pa.table(
        {"figure": range(len(stats)), "amount": [int(values.sum()) for values in stats]}
    )


def _score_batch(
    model: NgramModel, lookups: list[_LookupFn], smoothing: float, texts: pa.Array
) -> pa.Array:
    tokens = _Tokens.of(texts, len(model.levels))
    # Reserve one extra entry for all out-of-vocabulary words.
    vocab_size = model.levels[0].ngrams + 1
    rows = lookups[0](tokens.ngrams[0])
    unigram_counts = rows[tokens.predicted, _OCCURRENCES]
    probs = _interpolate(
        model.levels[0],
        _adjusted_counts(rows),
        model.levels[0].as_context(),
        1 / vocab_size,
    )
    for level, lookup, ngrams in zip(model.levels[1:], lookups[1:], tokens.ngrams[1:]):
        contexts, rows = rows[:-1], lookup(ngrams)
        probs[1:] = _interpolate(level, _adjusted_counts(rows)[1:], contexts, probs[1:])

    sum_per_text = partial(np.add.reduceat, indices=tokens.offsets[:-1])
    lengths = np.diff(tokens.offsets)
    score = sum_per_text(np.log10(probs[tokens.predicted]))
    base_score = sum_per_text(
        np.log10((unigram_counts + smoothing) / (model.tokens + smoothing * vocab_size))
    )
    columns = [
        lengths,
        sum_per_text(unigram_counts > 0, dtype=np.int64),
        base_score,
        score,
        10 ** (-score / lengths),
    ]
    return pa.StructArray.from_arrays(columns, list(_SCORE_FIELDS))


def _interpolate(
    level: Level,
    counts: np.ndarray,
    contexts: np.ndarray,
    backoff_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probabilities. Unseen contexts back off entirely."""
    discounts = level.discounts()
    totals = contexts[:, _EXTENDED]
    discounted = counts - discounts[np.minimum(counts, 3).astype(np.intp)]
    backoff_mass = contexts[:, _BY_COUNT] @ discounts[1:]
    return np.where(
        totals > 0,
        (discounted + backoff_mass * backoff_probs) / np.maximum(totals, 1),
        backoff_probs,
    )


def _adjusted_counts(rows: np.ndarray) -> np.ndarray:
    return rows[:, _ADJUSTED if rows.shape[1] == _WIDTH else _OCCURRENCES]

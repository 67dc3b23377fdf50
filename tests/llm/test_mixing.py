import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from clearshelf.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
    tokenize_words,
)


def build_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["B", "a", "", None, "￿", "😀"] * 25 + ["tiny", "é", "é"]
    rows = [
        (i, generate_text(rng, rng.randrange(60)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(1_000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, "no id", "B"),
        (2_000, None, "wordless"),
        (2_001, "w" * 2_000_000, "hot"),
    ]


def compute_capped_targets(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at three times its size and redistributing the excess."""
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = budget - sum(
            3 * sizes[source] for source in capped
        ), sum(weights[source] for source in uncapped)
        targets = {
            source: weights[source]
            and remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        if not (
            over_cap := {
                source for source in uncapped if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


@pytest.mark.parametrize(
    "weights, share", [((5, 2, 1), 1), ({"hot": 1, None: 4, "tiny": 9}, 0.5), ((1,), 5)]
)
def test_sources_meet_their_targets(spark, weights, share):
    sizes = Counter()
    for _, text, source in build_corpus():
        sizes[source] += len(tokenize_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        dict(zip(sources, weights * len(sources)))
        if isinstance(weights, tuple)
        else defaultdict(int, weights)
    )
    targets = compute_capped_targets(sizes, source_weights, share * sizes.total())
    plan = plan_mix(
        add_conflicting_columns(
            create_documents_df(spark, build_corpus(), "source string")
        ),
        weights,
        share,
    ).collect()
    assert {(row.doc_id, row.size) for row in plan} == {
        (doc_id, len(tokenize_words(text))) for doc_id, text, _ in build_corpus()
    }
    for source in sources:
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        target_error = abs(
            sum(row.taken * row.repeats for row in rows) - targets[source]
        )
        assert target_error <= max(row.size * row.repeats for row in rows) / 2 + 1e-6
        epochs = int(targets[source] / sizes[source] + 1e-9) if sizes[source] else 0
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}


def test_higher_quality_increases_sampling_probability(spark):
    rates = [1.0, 4.0, 0.0, None]
    docs_df = create_documents_df(
        spark,
        [(i, "one", "s", rates[i % 4]) for i in range(8_000)],
        "source string, rate double",
    )
    plan_df = plan_mix(docs_df, [1], share=0.05, quality=col("rate"))
    sample_counts = Counter(
        rates[doc_id % 4]
        for doc_id, in collect_sorted_rows(plan_df.where("copies = 1"), "doc_id")
    )
    assert sample_counts.keys() == {1.0, 4.0}
    assert sample_counts.total() == 400
    assert 2.8 < sample_counts[4.0] / sample_counts[1.0] < 5


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, build_corpus(), "source string")
    )
    mixed_df = apply_mix(docs_df, plan_mix(docs_df.repartition(7), (5, 2, 1)))
    expected_counts = Counter(
        {
            row.doc_id: row.copies * row.repeats
            for row in plan_mix(docs_df, (5, 2, 1)).collect()
        }
    )
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(
            doc_id
            for doc_id, in collect_sorted_rows(
                mixed_df.where("copies = 'mine'"), "doc_id"
            )
        )
        == expected_counts
    )


def test_handles_empty_input_and_rejects_empty_weights(spark):
    empty_df = create_documents_df(spark, [], "source string")
    assert apply_mix(empty_df, plan_mix(empty_df, (5, 2, 1))).collect() == []
    with pytest.raises(ValueError):
        plan_mix(empty_df, [])

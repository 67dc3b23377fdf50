import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clearshelf.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    lowercase_ascii,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def build_corpus():
    rng = random.Random(1)
    long_text = generate_text(rng, 2_000, "cc") * 100
    texts = [
        *EDGE_CASE_TEXTS,
        "Ünï",
        "üNï",
        "ÜNï",
        "İ",
        "K",
        "k",
        long_text,
        long_text,
        long_text + ".",
    ] + ["Hot copy"] * 150
    texts += [generate_text(rng, rng.randrange(1, 4)) for _ in range(300)]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    return [
        *rows,
        rows[-1],
        (None, "hot COPY"),
        (None, "no id at all"),
        (1_000, "one id"),
        (1_000, "two texts"),
    ]


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for member_id in ids
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"key_bits": 5, "bucket_keys": 3}],
    ids=["long keys", "colliding keys"],
)
def test_duplicate_groups_match_brute_force(spark, options):
    result_df = exact_duplicates(
        add_conflicting_columns(create_documents_df(spark, build_corpus())), **options
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == sort_rows(
        brute_force_exact_dedup(build_corpus())
    )


def test_splits_only_overflowing_buckets_and_writes_each_to_one_file(spark, tmp_path):
    result_df = exact_duplicates(
        create_documents_df(spark, build_corpus()),
        str(tmp_path / "index"),
        bucket_keys=8,
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == sort_rows(
        brute_force_exact_dedup(build_corpus())
    )
    slots = pq.read_table(tmp_path / "index/table=directory").to_pylist()
    assert sorted(row["slot"] for row in slots) == list(
        range(2 ** max(row["local_depth"] for row in slots))
    )
    assert len({row["local_depth"] for row in slots}) > 1
    slots_per_bucket = Counter(row["bucket"] for row in slots)
    assert all(
        slots_per_bucket[row["bucket"]] * 2 ** row["local_depth"] == len(slots)
        for row in slots
    )
    files = (tmp_path / "index/table=buckets").glob("*.parquet")
    bucket_sizes_per_file = [
        Counter(pq.ParquetFile(file).read()["bucket"].to_pylist()) for file in files
    ]
    assert max(sum(bucket_sizes_per_file, Counter()).values()) <= 8
    assert sum(map(len, bucket_sizes_per_file)) == len(
        sum(bucket_sizes_per_file, Counter())
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "Same"),
        (7, "sAME"),
        (7, "sAME"),
        (2, None),
        (3, ""),
        (None, "alone"),
        (None, "same"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (3, "", "mine"),
        (7, "sAME", "mine"),
        (None, "alone", "mine"),
    ]
    assert (
        get_physical_plan(deduplicated_df).partition("ExistingRDD")[0].count("Exchange")
        == 1
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []

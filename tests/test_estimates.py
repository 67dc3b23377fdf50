"""Tests that compare approximate job results against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from clearshelf import Tables
from clearshelf.jobs import JOBS
from tests.awkward import TIMESTAMPS, article, make_permissions_xml
from tests.brute_force.basics import group_by, parse_xml
from tests.brute_force.laws import citing_law_key
from tests.brute_force.licensing import articles, extract_license_links
from tests.support import assert_same_rows, write_tables


def test_theme_reach_is_within_tolerance_for_every_theme_and_month(spark, data):
    laws_by_theme_period = defaultdict(set)
    for row in data.citations:
        if row.theme_id is not None:
            for period in (
                "all",
                f"{row.recorded_at:%Y-%m}" if row.recorded_at else "undated",
            ):
                laws_by_theme_period[row.theme_id, period].add(citing_law_key(row))
    actual = {
        row[:2]: row.approx_laws
        for row in JOBS["approx_theme_reach"](spark, data.folder).collect()
    }
    assert actual == pytest.approx(
        {key: len(law_keys) for key, law_keys in laws_by_theme_period.items()},
        rel=0.05,
        abs=2,
    )


def test_overlap_is_computed_for_every_repository_pair(spark, data):
    articles_by_repo = group_by(
        [row for row in articles(data) if row.doi], lambda row: row.repo_label
    )
    dois_by_repo = {
        repo_label: {row.doi for row in rows}
        for repo_label, rows in articles_by_repo.items()
    }
    expected = [
        (
            a,
            b,
            len(dois_by_repo[a] | dois_by_repo[b]),
            len(dois_by_repo[a] & dois_by_repo[b]),
        )
        for a, b in combinations(sorted(dois_by_repo), 2)
    ]
    assert_same_rows(JOBS["approx_repository_overlap"](spark, data.folder), expected)


def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    texts = [
        article(f'<article-id pub-id-type="doi">{i % 30_000}</article-id>')
        for i in range(40_000)
    ]
    data = write_tables(
        tmp_path,
        docs=[(i, "ab"[i // 20_000], 1, str(i), text) for i, text in enumerate(texts)],
        citations=[
            {
                "citation_id": i,
                "doc_code": str(i % 50_000),
                "theme_id": 1,
                "recorded_at": TIMESTAMPS[i % 3],
            }
            for i in range(90_000)
        ],
    )
    overlap = JOBS["approx_repository_overlap"](spark, data.folder).first()
    assert overlap[2:] == pytest.approx((30_000, 10_000), abs=1_500)
    reach = {
        row.period: row.approx_laws
        for row in JOBS["approx_theme_reach"](spark, data.folder).collect()
    }
    assert reach == pytest.approx(
        {"all": 50_000, "undated": 30_000, "2024-01": 30_000, "2024-02": 30_000},
        rel=0.05,
    )


def test_quantiles_are_observed_sizes_within_rank_tolerance(spark, data):
    files_by_repo = group_by(data.xml_files, lambda file: file.repo_label)
    rows = JOBS["file_size_quantiles"](spark, data.folder).collect()
    assert sorted(row.repo_label for row in rows) == sorted(files_by_repo)
    for repo_label, count, min_size, max_size, *estimates in rows:
        sizes = sorted(
            len((file.file_text or "").encode()) for file in files_by_repo[repo_label]
        )
        assert (count, min_size, max_size) == (len(sizes), sizes[0], sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_small_repositories_are_fully_sampled(spark, data):
    xml_docs_by_repo = group_by(
        [doc for doc in data.docs if doc.xcontent is not None],
        lambda doc: doc.repo_label,
    )
    expected = [
        (
            repo_label,
            len(docs),
            len(docs),
            fmean(
                bool(
                    parse_xml(doc.xcontent)
                    and extract_license_links(parse_xml(doc.xcontent))
                )
                for doc in docs
            ),
        )
        for repo_label, docs in xml_docs_by_repo.items()
    ]
    assert_same_rows(JOBS["linked_share_estimate"](spark, data.folder), expected)


def test_sample_is_unbiased_and_does_not_depend_on_row_order(spark, tmp_path):
    docs = [
        (
            i,
            "r",
            1,
            str(i),
            article(make_permissions_xml("by/4.0" if i < 900 else None)),
        )
        for i in range(3_000)
    ]
    for name, rows in {"forward": docs, "backward": docs[::-1]}.items():
        data = write_tables(tmp_path / name, docs=rows)
        [row] = JOBS["linked_share_estimate"](
            spark, data.folder, f"{data.folder}/out"
        ).collect()
        assert tuple(row) == ("r", 3_000, 400, pytest.approx(0.3, abs=0.07))
    assert_same_rows(
        *(
            Tables(spark, f"{tmp_path}/{name}/out").written("sample")
            for name in ("forward", "backward")
        )
    )

"""Tests for non-default job options, using inputs small enough to verify by hand."""

import pytest

from clearshelf.jobs import JOBS
from tests import awkward
from tests.awkward import article, make_permissions_xml
from tests.support import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def shelf(tmp_path_factory):
    """Write three articles with license links (family degrees [4, -1], [2, 6] and [4]) and one from 1980 without."""
    license_links = ["by/4.0", "by-nc/4.0", "by-sa/4.0"]
    docs = [
        (
            doc_id,
            "shelf",
            1,
            str(doc_id),
            article(make_permissions_xml(link, "<b>x</b>y")),
        )
        for doc_id, link in enumerate(license_links)
    ]
    docs.append(
        (9, "dépôt one", 1, "old", article("<pub-date><year>1980</year></pub-date>"))
    )
    return write_tables(
        tmp_path_factory.mktemp("shelf"), **awkward.make_registries(), docs=docs
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (3, 2, 2, 4)),
        ({"threshold": 2}, (3, 3, 2, 4)),
        ({"position": 2, "threshold": 6}, (2, 1, -1, 6)),
    ],
)
def test_openness_profile_uses_degree_position_and_threshold(
    spark, shelf, options, expected
):
    profile_df = JOBS["openness_profile"](spark, shelf.folder, **options).where(
        "repo_label = 'shelf'"
    )
    assert_same_rows(
        profile_df.select("scored", "open_documents", "min_degree", "max_degree"),
        [expected],
    )


def test_degree_position_is_one_based(spark, shelf):
    with pytest.raises(ValueError, match="from 1"):
        JOBS["openness_profile"](spark, shelf.folder, position=0)


@pytest.mark.parametrize(
    ("audit_year", "status"), [(2030, "protected"), (2031, "expired")]
)
def test_copyright_term_includes_final_year(spark, shelf, audit_year, status):
    expiry_df = JOBS["berne_term_expiry"](spark, shelf.folder, audit_year)
    assert_same_rows(expiry_df, [(9, "dépôt one", "old", 1980, 2030, status)])


def test_xpath_jobs_accept_custom_paths_namespaces_and_modes(spark, shelf):
    modes_df = JOBS["xpath_modes"](
        spark,
        shelf.folder,
        "//@z:href",
        {"z": awkward.XLINK_NS},
        {"link": "json coalesce"},
    )
    assert_same_rows(modes_df.where("doc_id IN (0, 9)"), [(0, '"by/4.0"'), (9, '""')])
    fragments_df = JOBS["xpath_fragment"](spark, shelf.folder, "//license/b")
    assert_same_rows(
        fragments_df, [(doc_id, 1, "<b>x</b>", "x", 1, 0) for doc_id in range(3)]
    )


def test_rule_change_impact_is_empty_for_same_rule_group(spark, shelf):
    assert JOBS["rule_change_impact"](
        spark, shelf.folder, old_group=1, new_group=1
    ).isEmpty()


def test_metadata_refresh_clears_cache_drift(spark, odd, tmp_path):
    JOBS["metadata_refresh"](spark, odd.folder, str(tmp_path))
    drift_df = JOBS["metadata_cache_drift"](spark, [str(tmp_path), odd.folder])
    assert_same_rows(
        drift_df.selectExpr("sum(current) > 0", "sum(stale + missing + obsolete)"),
        [(True, 0)],
    )

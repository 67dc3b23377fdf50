"""Tests for the physical plan properties that jobs need to scale to a large corpus."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clearshelf import Tables
from clearshelf.jobs import JOBS
from clearshelf.operators import joins
from clearshelf.operators.merging import (
    drop_superseded,
    deduplicate_documents,
    find_duplicate_keys,
)
from clearshelf.plans.inputs import load_cache_rules, load_validated_files
from tests.support import assert_same_rows, get_physical_plan

MAP_ONLY_JOBS = [
    "extract_metadata",
    "missing_license_audit",
    "rule_change_impact",
    "xpath_modes",
    "prose_license_recovery",
]
REGISTRY_JOIN_JOBS = [
    "effective_license",
    "license_normalize",
    "openness_trend",
    "journal_license_switches",
]


@pytest.mark.parametrize("name", MAP_ONLY_JOBS)
def test_extraction_does_not_shuffle(spark, odd, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, odd.folder))


@pytest.mark.parametrize("name", MAP_ONLY_JOBS + REGISTRY_JOIN_JOBS)
def test_each_document_is_parsed_once(spark, odd, name):
    plan = get_physical_plan(JOBS[name](spark, odd.folder))
    assert plan.count("read_xml(") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    [*REGISTRY_JOIN_JOBS, "rule_dispatch", "resolve_repository_and_dtd", "fill_blanks"],
)
def test_registry_lookups_use_broadcast_hash_joins(spark, odd, name):
    plan = get_physical_plan(JOBS[name](spark, odd.folder))
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {"BroadcastHashJoin"}


@pytest.mark.parametrize("name", ["effective_license", "license_coherence"])
def test_journal_lookup_does_not_shuffle_articles(spark, odd, name, monkeypatch):
    broadcast_result_df = JOBS[name](spark, odd.folder)
    assert "Exchange hashpartitioning(doc_id" not in get_physical_plan(
        broadcast_result_df
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(JOBS[name](spark, odd.folder), broadcast_result_df)


def test_cached_audits_filter_before_parsing_xml(spark, odd):
    assert "Python" not in get_physical_plan(
        JOBS["doc_listing"](spark, odd.folder, cached=True)
    )
    for name in ("research_abstracts", "missing_license_audit"):
        downstream_plan, upstream_plan = get_physical_plan(
            JOBS[name](spark, odd.folder, cached=True)
        ).split("ArrowEvalPython")
        assert "Filter" not in downstream_plan and re.search(
            "Filter.*from_json", upstream_plan
        )


def test_deduplication_sorts_and_shuffles_only_bodies_with_duplicate_public_ids(
    spark, odd
):
    files_df = Tables(spark, odd.folder)["xml_files"].selectExpr(
        "*", "file_name AS repos_pid", "string(NULL) AS reason"
    )
    deduplicated_df = deduplicate_documents(files_df, col("repos_pid"), "file_id")
    assert_same_rows(deduplicated_df, drop_superseded(files_df, "repos_pid", "file_id"))
    # Extract the second branch of the union, down to the FileScan that reads the document bodies.
    passthrough_plan = re.search(
        r"(?s)\n   \+- Project.*?FileScan", get_physical_plan(deduplicated_df)
    )[0]
    assert not re.search("Sort|Exchange", passthrough_plan)
    name_counts = Counter(file.file_name for file in odd.xml_files)
    unique_df, _ = joins.split_by_bloom_filter(
        files_df, col("file_name"), find_duplicate_keys(files_df.select("file_name"))
    )
    assert_same_rows(
        unique_df.select("file_name"),
        [(name,) for name, count in name_counts.items() if count == 1],
    )


def test_corpus_scan_of_table_does_not_shuffle_file_text(spark, odd):
    plan = get_physical_plan(JOBS["xml_corpus_scan"](spark, odd.folder))
    assert "Arrow" not in plan and "file_text" not in plan.partition("Exchange")[0]


def test_file_validation_does_not_shuffle_file_text(spark, odd):
    tables = Tables(spark, odd.folder)
    plan = get_physical_plan(
        load_validated_files(tables, load_cache_rules(tables)).where("file_id > 5")
    )
    assert plan.count("read_xml(") == 1 and "Exchange hashpartitioning" not in plan
    assert "GreaterThan(file_id,5)" in plan


@pytest.mark.parametrize(
    "name",
    ["rule_dispatch", "foreign_key_check", "unique_key_check", "sample_per_source"],
)
def test_unused_xml_columns_are_pruned(spark, odd, name):
    assert not re.search(
        "xcontent|file_text", get_physical_plan(JOBS[name](spark, odd.folder))
    )


def test_sample_per_source_applies_group_limit_before_shuffle(spark, odd):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(JOBS["sample_per_source"](spark, odd.folder)),
    )


def test_registry_above_size_threshold_is_not_broadcast(spark, odd, monkeypatch):
    journals_df = Tables(spark, odd.folder)["journals"]
    assert joins.broadcast_if_small(journals_df) is not journals_df
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert joins.broadcast_if_small(journals_df) is journals_df


def test_lookup_join_against_own_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "least(id, 100) AS key", "id"
    )
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)

"""Integrity reports over the catalogue and its feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, lit

from clearshelf.functions.keys import file_public_id, law_key
from clearshelf.functions.text import is_blank
from clearshelf.operators import constraints, laws
from clearshelf.operators.citations import normalize_citations, deduplicate_citations
from clearshelf.operators.constraints import integer, max_length, not_null
from clearshelf.operators.deliveries import (
    MAX_PUBLIC_ID_LENGTH,
    find_conflicting_public_ids,
    with_law_keys,
)
from clearshelf.operators.registries import LICENSE_MAX_LENGTHS, REPOSITORY_MAX_LENGTHS
from clearshelf.operators.rules import MAX_KEY_LENGTH
from clearshelf.plans.inputs import load_validated_files, union_with_label
from clearshelf.sources.tables import Folders, Tables


def array_fk_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that each law's cited theme ids are unique and exist in ``themes``."""
    tables = Tables(spark, data_dir)
    citations = deduplicate_citations(tables.spread("citations"), "law_key", "theme_id")
    return constraints.check_id_lists(
        citations, "law_key", "theme_id", tables["themes"]
    )


def foreign_key_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find orphaned foreign keys across the catalogue and its feeds."""
    tables = Tables(spark, data_dir)
    repo_labels = tables["repositories"].select("repo_label")
    law_keys = tables["law_docs"].select(law_key())
    child_overrides = {
        "citations": normalize_citations(tables["citations"]),
        "license_feed": tables["license_feed"].where(~is_blank("fam_name")),
    }
    parent_keys_by_fk = {
        ("docs", "repo_label"): repo_labels,
        ("xml_files", "repo_label"): repo_labels,
        ("docs", "dtd_id"): tables["dtds"].select("dtd_id"),
        ("license_feed", "fam_name"): tables["license_families"].select("fam_name"),
        ("citations", "theme_id"): tables["themes"].select("theme_id"),
        ("citations", "law_key"): law_keys,
        ("themes", "law_key"): law_keys,
    }
    reports = {
        f"{table}.{column}": constraints.find_orphan_keys(
            child_overrides.get(table, tables[table]).select(column), parent_keys
        )
        for (table, column), parent_keys in parent_keys_by_fk.items()
    }
    return union_with_label("reference", reports)


def unique_key_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find duplicate keys in incoming feeds before a load deduplicates them by keeping the last row."""
    tables = Tables(spark, data_dir)
    unique_constraints = {
        "file_pid": ("xml_files", "file_id", [file_public_id()]),
        "law_id": ("law_docs", "line_id", ["doc_type", "doc_year", "doc_code"]),
        "license_name": ("license_feed", "line_id", ["lic_name"]),
        "license_label": ("license_feed", "line_id", ["id_label", "id_version"]),
        "rule_key": ("xpath_rules", "line_id", ["jkey_group", "jkey", "dtds"]),
    }
    reports = {
        name: constraints.find_duplicate_keys(tables[table], id_col, key_cols)
        for name, (table, id_col, key_cols) in unique_constraints.items()
    }
    key_parts = [
        coalesce(get("key", i), lit("")).alias(f"key{i + 1}") for i in range(3)
    ]
    return union_with_label("constraint_name", reports).select(
        "constraint_name", *key_parts, "row_count", "first_id", "last_id"
    )


def column_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count not-null, length and integer constraint violations per column in the incoming feeds."""
    tables = Tables(spark, data_dir)
    law_checks = [
        *not_null("country", "doc_type", "doc_year", "doc_code"),
        *integer("doc_year"),
        *max_length(repos_pid=MAX_PUBLIC_ID_LENGTH),
    ]
    rule_checks = [
        *not_null("jkey", "transducer", "xpath_str"),
        *integer("jkey_group", "transducer"),
        *max_length(jkey=MAX_KEY_LENGTH),
    ]
    license_checks = [
        *not_null("id_label", "lic_name"),
        *max_length(**LICENSE_MAX_LENGTHS),
    ]
    file_checks = max_length(repo_label=REPOSITORY_MAX_LENGTHS["repo_label"])
    reports = {
        "law_docs": constraints.count_violations(
            with_law_keys(tables["law_docs"]), "line_id", law_checks
        ),
        "xml_files": constraints.count_violations(
            tables["xml_files"], "file_id", file_checks
        ),
        "license_feed": constraints.count_violations(
            tables["license_feed"], "line_id", license_checks
        ),
        "xpath_rules": constraints.count_violations(
            tables["xpath_rules"], "line_id", rule_checks
        ),
    }
    return union_with_label("table_name", reports)


def fill_blanks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fill null or empty values in law records with their defaults."""
    tables = Tables(spark, data_dir)
    return laws.fill_missing_cells(tables["law_docs"], tables["repositories"])


def public_id_collisions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find public ids shared across repositories, where a merge would silently reassign the document."""
    tables = Tables(spark, data_dir)
    return find_conflicting_public_ids(
        load_validated_files(tables, rules=[]), tables["docs"]
    )


def law_id_collisions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find public id collisions where a load would overwrite one country's law with another's."""
    return laws.find_shared_public_ids(Tables(spark, data_dir)["law_docs"])


def law_url_consistency(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check each law record against the URN in its URL."""
    return laws.compare_with_url(Tables(spark, data_dir)["law_docs"])

"""Jobs that extract metadata from stored XML using the rule table or an ad hoc XPath expression."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clearshelf.functions.modes import MODES
from clearshelf.functions.xpath import Selection
from clearshelf.operators import extraction
from clearshelf.operators.articles import (
    LICENSE_PATH,
    LINK_PATH,
    TITLE_PATH,
    namespaces,
)
from clearshelf.operators.extraction import (
    CACHE_KEYS,
    id_range_filter,
    with_cached_values,
)
from clearshelf.operators.rules import (
    CACHE_GROUP,
    DRAFT_GROUP,
    collect_rules,
    match_rules_to_documents,
)
from clearshelf.plans.inputs import load_all_rules, load_cache_rules, load_valid_rules
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

ISSN_PATH = "//journal-meta/issn/text()"

# All modes by code, plus a mode by name, an unknown name (falls back to mode 0) and an unknown code (returns null).
EVERY_MODE = {
    **{f"mode_{code}": code for code in MODES},
    "by_name": " All JSON ",
    "unknown_name": "last",
    "unknown_code": len(MODES),
}

NamespaceBindings = Mapping[str, str] | None


def extract_metadata(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Apply the rules from all groups to each stored document with a matching DTD."""
    tables = Tables(spark, data_dir)
    return extraction.extract_metadata_values(
        tables.spread("docs"), load_all_rules(tables)
    )


def rule_dispatch(spark: SparkSession, data_dir: Folders, group: int = 2) -> DataFrame:
    """Join each stored document to the rules in ``group`` that apply to its document type."""
    tables = Tables(spark, data_dir)
    return match_rules_to_documents(tables["docs"], load_valid_rules(tables), group)


def rule_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report how often each rule matches no nodes or multiple nodes, per repository."""
    tables = Tables(spark, data_dir)
    return extraction.count_matches(tables.spread("docs"), load_all_rules(tables))


def rule_change_impact(
    spark: SparkSession,
    data_dir: Folders,
    old_group: int = CACHE_GROUP,
    new_group: int = DRAFT_GROUP,
) -> DataFrame:
    """Preview which metadata values would change if the draft rules replaced the active rules."""
    tables = Tables(spark, data_dir)
    rules = collect_rules(
        load_valid_rules(tables).where(col("jkey_group").isin(old_group, new_group))
    )
    return extraction.compare_rule_groups(
        tables.spread("docs"), rules, old_group, new_group
    )


def metadata_cache_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count current, stale, missing and obsolete cached values to show whether a refresh is needed."""
    tables = Tables(spark, data_dir)
    return extraction.detect_cache_drift(
        tables.spread("docs"), load_cache_rules(tables)
    )


def metadata_refresh(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Recompute the metadata cache of every stored document after a rule change. Writes ``docs``."""
    docs = with_cached_values(
        _refresh_and_publish(Tables(spark, data_dir), output_dir, id_range_filter())
    )
    return docs.selectExpr(
        "doc_id", "repos_pid", "kx IS NOT NULL AS has_kx", *CACHE_KEYS, "info_modified"
    )


def metadata_refresh_ids(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Recompute the cache for one document, an inclusive id range, or all documents if ``first_id`` is omitted.

    Writes ``docs``, leaving all other documents unchanged.
    """
    should_refresh = id_range_filter(first_id, last_id)
    docs = _refresh_and_publish(
        Tables(spark, data_dir), output_dir, should_refresh
    ).withColumns(
        {
            "refreshed": should_refresh,
            "kept_kx": when(~should_refresh, col("kx")),
            "kx": when(should_refresh, col("kx")),
        }
    )
    report_keys = ["doi", "license_url"]
    return with_cached_values(docs, report_keys).select(
        "doc_id", "refreshed", "kept_kx", *report_keys, "info_modified"
    )


def metadata_refresh_range(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Recompute the cache for the lower half of the id range, as a staged rollout of new rules. Writes ``docs``."""
    min_id, max_id = (
        Tables(spark, data_dir)["docs"].selectExpr("min(doc_id)", "max(doc_id)").first()
    )
    return metadata_refresh_ids(
        spark,
        data_dir,
        output_dir,
        min_id,
        None if min_id is None else (min_id + max_id) // 2,
    )


def xpath_first(
    spark: SparkSession,
    data_dir: Folders,
    path: str = ISSN_PATH,
    bindings: NamespaceBindings = None,
) -> DataFrame:
    """Return the first XPath match per document. With no match, ``value`` is null and ``value_or_empty`` is empty."""
    return xpath_modes(
        spark,
        data_dir,
        path,
        bindings,
        {"value": "first", "value_or_empty": "first coalesce"},
    )


def xpath_all(
    spark: SparkSession,
    data_dir: Folders,
    path: str = f"{TITLE_PATH}//text()",
    bindings: NamespaceBindings = None,
) -> DataFrame:
    """Concatenate all XPath matches in each document, flattening inline markup."""
    return xpath_modes(spark, data_dir, path, bindings, {"value": "all"})


def xpath_modes(
    spark: SparkSession,
    data_dir: Folders,
    path: str = ISSN_PATH,
    bindings: NamespaceBindings = None,
    modes: Mapping[str, int | str] = EVERY_MODE,
) -> DataFrame:
    """Evaluate an XPath expression on each document and return one column per output mode."""
    selection = Selection(path, bindings or namespaces(spark))
    return extraction.extract_in_modes(
        Tables(spark, data_dir).spread("docs"), selection, modes
    )


def xpath_namespaced(
    spark: SparkSession,
    data_dir: Folders,
    link_path: str = LINK_PATH,
    any_link_path: str = f"{LICENSE_PATH}/@*[local-name()='href']",
    title_path: str = "/law:act/law:meta/law:title",
    bindings: NamespaceBindings = None,
) -> DataFrame:
    """Extract namespaced licence links and law titles, and count hrefs with a wrong or missing namespace."""
    resolved_bindings = bindings or namespaces(spark)
    docs = extraction.select_well_formed(
        Tables(spark, data_dir).spread("docs"),
        links=Selection(link_path, resolved_bindings),
        hrefs=Selection(any_link_path, resolved_bindings, "count"),
        titles=Selection(title_path, resolved_bindings),
    )
    return docs.selectExpr(
        "doc_id",
        "links",
        "hrefs - size(links) AS foreign_hrefs",
        "get(titles, 0) AS law_title",
    )


def xpath_fragment(
    spark: SparkSession,
    data_dir: Folders,
    path: str = LICENSE_PATH,
    bindings: NamespaceBindings = None,
) -> DataFrame:
    """Extract every element that matches an XPath expression as a standalone XML fragment."""
    return extraction.extract_fragments(
        Tables(spark, data_dir).spread("docs"), path, bindings or namespaces(spark)
    )


def xml_path_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile the element and attribute paths used in each repository, as a basis for writing rules."""
    return extraction.profile_paths(Tables(spark, data_dir).spread("docs"))


def _refresh_and_publish(
    tables: Tables, output_dir: str | None, should_refresh: Column
) -> DataFrame:
    with publish(tables, output_dir) as output:
        return output.write(
            "docs",
            extraction.refresh_metadata(
                tables.spread("docs"), load_cache_rules(tables), should_refresh
            ),
        )

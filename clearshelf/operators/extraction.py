"""Extract metadata from stored XML with one parse per document, and report on the extraction rules."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    json_tuple,
    lit,
    map_from_entries,
    map_zip_with,
    struct,
    to_json,
    transform,
    when,
)

from clearshelf.functions.json_text import parse_object
from clearshelf.functions.modes import formatted_value, plain_value
from clearshelf.functions.xpath import Selection, select_xml
from clearshelf.operators.rules import Rule
from clearshelf.sources.storage import checkpoint

# Metadata cache keys exposed as columns in reports.
CACHE_KEYS = ["journal_acronym", "doi", "article_type", "article_title", "license_url"]

_ENTRIES_SCHEMA = "array<struct<jkey_group: int, jkey: string, value: string>>"
_RULE_STATS_SCHEMA = (
    "array<struct<rule_id: bigint, jkey: string, covered: boolean, matches: int>>"
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], **extra_selections: Selection
) -> DataFrame:
    """Add ``entries``, an array of the (group, key, value) structs that the rules extract from ``xcontent``.

    Among the rules covering a document's DTD, the latest rule per group and key takes precedence, even if
    it yields no value. ``entries`` is null if the XML is malformed or no rule covers the DTD.
    ``extra_selections`` are passed to ``select_xml`` and evaluated in the same parse.
    """
    latest_rule_ids = set(
        {
            (rule.group, rule.key, dtd): rule.rule_id
            for rule in rules
            for dtd in rule.dtd_ids
        }.values()
    )
    effective_rules = [rule for rule in rules if rule.rule_id in latest_rule_ids]
    selections, columns = _distinct_selections(effective_rules)
    values: dict[tuple[int, str], Column] = defaultdict(lambda: when(lit(False), None))
    for rule in reversed(effective_rules):
        value = (
            plain_value(columns[rule.rule_id], rule.mode) if rule.selection else None
        )
        values[rule.group, rule.key] = values[rule.group, rule.key].when(
            rule.covers(), value
        )
    entries = array(
        *[struct(lit(group), lit(key), value) for (group, key), value in values.items()]
    )
    non_null_entries = F.filter(
        entries.cast(_ENTRIES_SCHEMA), lambda entry: entry["value"].isNotNull()
    )
    is_covered = isnull("xml_problem") & col("dtd_id").isin(
        {dtd for rule in rules for dtd in rule.dtd_ids}
    )
    parsed = select_xml(docs, "xcontent", selections | extra_selections)
    return parsed.withColumn("entries", when(is_covered, non_null_entries)).drop(
        *selections
    )


def with_metadata(
    docs: DataFrame, rules: Sequence[Rule], **extra_selections: Selection
) -> DataFrame:
    """Add ``metadata``, a map of the values extracted by one rule group. It is null where ``entries`` would be."""
    metadata = expr("map_from_arrays(entries.jkey, entries.value)")
    return (
        apply_rules(docs, rules, **extra_selections)
        .withColumn("metadata", metadata)
        .drop("entries")
    )


def with_stored_metadata(docs: DataFrame) -> DataFrame:
    """Add ``metadata`` from the possibly stale ``kx`` cache. It is null if ``kx`` is not a JSON object."""
    return docs.withColumn("metadata", parse_object("kx", "map<string, string>"))


def with_cached_values(
    docs: DataFrame, keys: Sequence[str] = tuple(CACHE_KEYS)
) -> DataFrame:
    """Add one column per key, read from the ``kx`` cache without parsing the XML."""
    return docs.select("*", json_tuple("kx", *keys).alias(*keys))


def id_range_filter(first_id: int | None = None, last_id: int | None = None) -> Column:
    """Build a filter for an inclusive ``doc_id`` range.

    It matches all documents if ``first_id`` is omitted, and only ``first_id`` if ``last_id`` is omitted.
    """
    if first_id is None:
        return lit(True)
    return col("doc_id").between(first_id, first_id if last_id is None else last_id)


def refresh_metadata(
    docs: DataFrame, rules: Sequence[Rule], condition: Column
) -> DataFrame:
    """Recompute ``kx`` for documents matching ``condition``. The rest are not parsed, and no other column changes."""
    masked = docs.withColumns(
        {"stored_xml": col("xcontent"), "xcontent": when(condition, col("xcontent"))}
    )
    cache = when(condition, to_json("metadata")).otherwise(col("kx"))
    refreshed = with_metadata(masked, rules).withColumns(
        {"kx": cache, "xcontent": col("stored_xml")}
    )
    return refreshed.select(*docs.columns)


def filter_covered_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep documents that have XML and a DTD covered by a rule. Both predicates are pushed down to the scan."""
    dtd_ids = {dtd for rule in rules for dtd in rule.dtd_ids}
    return docs.where(isnotnull("xcontent") & col("dtd_id").isin(dtd_ids))


def extract_metadata_values(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per document, rule group and key with a non-null value."""
    extracted = apply_rules(filter_covered_documents(docs, rules), rules)
    # With a plain inline, Spark would evaluate the entries a second time just to check that they are non-empty.
    return extracted.selectExpr("doc_id", "inline_outer(entries)").where(
        "value IS NOT NULL"
    )


def compare_rule_groups(
    docs: DataFrame, rules: Sequence[Rule], old_group: int, new_group: int
) -> DataFrame:
    """Return the values that would be added, removed or changed if ``new_group`` replaced ``old_group``."""

    def get_group_values(group: int) -> Column:
        entries = F.filter("entries", lambda entry: entry["jkey_group"] == group)
        return map_from_entries(
            transform(entries, lambda entry: entry.dropFields("jkey_group"))
        )

    value_pairs = map_zip_with(
        get_group_values(old_group), get_group_values(new_group), _pair_values
    )
    return (
        apply_rules(filter_covered_documents(docs, rules), rules)
        .select("doc_id", "repo_label", explode(value_pairs).alias("jkey", "pair"))
        .selectExpr(
            "doc_id",
            "jkey",
            "repo_label",
            "pair[0] AS old_value",
            "pair[1] AS new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "*",
            "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change",
        )
    )


def detect_cache_drift(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compare the stored ``kx`` cache with freshly extracted metadata, per repository and key.

    A cache that is not a JSON object is treated as empty.
    """
    stored = coalesce(parse_object("kx", "map<string, string>"), create_map())
    fresh = coalesce("metadata", create_map())
    return (
        with_metadata(docs, rules)
        .select(
            "repo_label",
            explode(map_zip_with(stored, fresh, _pair_values)).alias("jkey", "pair"),
        )
        .groupBy("repo_label", "jkey")
        .agg(
            expr("count_if(pair[0] = pair[1]) AS current"),
            expr("count_if(pair[0] != pair[1]) AS stale"),
            expr("count_if(pair[0] IS NULL AND pair[1] IS NOT NULL) AS missing"),
            expr("count_if(pair[1] IS NULL) AS obsolete"),
        )
    )


def count_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the covered documents in which the XPath matches zero, one or many nodes, per rule and repository."""
    selections, columns = _distinct_selections(rules)
    count_selections = {
        name: replace(selection, output="count")
        for name, selection in selections.items()
    }
    rule_stats = [
        struct(
            expr(f"bigint({rule.rule_id}) AS rule_id"),
            lit(rule.key).alias("jkey"),
            rule.covers().alias("covered"),
            expr(f"{columns.get(rule.rule_id, 0)} AS matches"),
        )
        for rule in rules
    ]
    return (
        select_xml(filter_covered_documents(docs, rules), "xcontent", count_selections)
        .where("xml_problem IS NULL")
        .select("repo_label", inline(array(*rule_stats).cast(_RULE_STATS_SCHEMA)))
        .where("covered")
        .groupBy("rule_id", "repo_label", "jkey")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(matches = 0) AS no_match"),
            expr("count_if(matches = 1) AS one_match"),
            expr("count_if(matches > 1) AS many_matches"),
        )
        .selectExpr("*", "(documents - no_match) / documents AS hit_share")
    )


def select_well_formed(docs: DataFrame, **selections: Selection) -> DataFrame:
    """Return the documents whose ``xcontent`` is well-formed, with one column per selection."""
    return select_xml(docs.where("xcontent IS NOT NULL"), "xcontent", selections).where(
        "xml_problem IS NULL"
    )


def extract_in_modes(
    docs: DataFrame, selection: Selection, modes: Mapping[str, int | str]
) -> DataFrame:
    """Format each document's matches for one XPath in every given mode. Modes are specified by code or name."""
    values = [
        formatted_value("matches", mode).alias(name) for name, mode in modes.items()
    ]
    return select_xml(docs, "xcontent", {"matches": selection}).select(
        "doc_id", *values
    )


def extract_fragments(
    docs: DataFrame, path: str, namespaces: Mapping[str, str]
) -> DataFrame:
    """Extract every element matching the XPath as a standalone XML fragment, with its text and size."""
    return (
        select_well_formed(docs, matches=Selection(path, namespaces, "fragments"))
        .selectExpr("doc_id", "posexplode(matches) AS (index, match)")
        .selectExpr(
            "doc_id",
            "index + 1 AS position",
            "match.xml AS fragment",
            "match.text AS fragment_text",
            "match.elements",
            "match.attributes",
        )
    )


def profile_paths(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each element and attribute path per repository."""
    paths = checkpoint(
        select_well_formed(docs, outline=Selection("/*", output="outline"))
        .selectExpr("repo_label", "inline(outline)")
        .groupBy("repo_label", "path")
        .agg(
            expr("count(*) AS documents"),
            expr("sum(occurrences) AS occurrences"),
            expr("max(occurrences) AS max_per_document"),
        )
    )
    # Every document has exactly one root path, so summing over root paths gives the document count.
    roots = paths.where("locate('/', path, 2) = 0")
    totals = roots.groupBy("repo_label").agg(expr("sum(documents) AS total"))
    return paths.join(totals, "repo_label").selectExpr(
        *paths.columns, "documents / total AS document_share"
    )


def _pair_values(_key: Column, old: Column, new: Column) -> Column:
    return array(old, new)


def _distinct_selections(
    rules: Sequence[Rule],
) -> tuple[dict[str, Selection], dict[int, str]]:
    """Deduplicate the rules' valid XPaths. Return selections by column name and column names by rule ID."""
    selections: dict[str, Selection] = {}
    columns: dict[int, str] = {}
    for rule in rules:
        if rule.selection:
            matching_names = (
                name
                for name, selection in selections.items()
                if selection == rule.selection
            )
            columns[rule.rule_id] = next(matching_names, f"_matches{len(selections)}")
            selections[columns[rule.rule_id]] = rule.selection
    return selections, columns

"""Validation and upserts for the licence family, licence and repository registries."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    length,
    lit,
    map_values,
    posexplode,
    struct,
    transform,
    when,
)

from clearshelf.functions.json_text import parse_object
from clearshelf.functions.licenses import resolve_default_license
from clearshelf.functions.text import to_integer
from clearshelf.operators.graphs import find_roots
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.merging import (
    drop_superseded,
    assign_upsert_ids,
    exclude_keys,
)
from clearshelf.sources.schemas import HEADER_ALIASES, SCHEMAS

# Maximum length of each registry column, in characters.
LICENSE_MAX_LENGTHS = {"id_label": 32, "id_version": 32, "lic_name": 64}
REPOSITORY_MAX_LENGTHS = {"repo_label": 32, "repo_ref_id": 16, "repo_url": 255}

LICENSE_COLUMNS = [
    "lic_name",
    "line_id",
    "id_label",
    "id_version",
    "fam_name",
    "name_of_equiv",
    "lic_url",
    "lic_info",
]


def validate_families(families: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and ``degrees`` (the integer values of ``fam_info`` in source order).

    The status is ``no_info`` for null or an empty object and ``invalid`` for anything else that is not an
    object of integers. ``invalid`` is the only rejection ``reason``. Only ``ok`` families have degrees.
    """
    degrees = transform(
        map_values(parse_object("fam_info", "map<string, string>")), to_integer
    )
    status = """CASE WHEN fam_info IS NULL OR array_size(degrees) = 0 THEN 'no_info'
                     WHEN forall(degrees, degree -> degree IS NOT NULL) THEN 'ok'
                     ELSE 'invalid' END"""
    validated = families.withColumn("degrees", degrees).withColumn(
        "status", expr(status)
    )
    return validated.withColumns(
        {
            "degrees": expr("CASE status WHEN 'ok' THEN degrees END"),
            "reason": expr("CASE status WHEN 'invalid' THEN status END"),
        }
    )


def upsert_families(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert families by name. A null ``fam_info`` preserves the existing info and its degrees."""
    joined = updates.select("fam_name", "fam_info").join(
        existing.toDF("fam_name", "stored_info"), "fam_name", "full"
    )
    return validate_families(
        joined.selectExpr("fam_name", "coalesce(fam_info, stored_info) AS fam_info")
    ).drop("reason")


def with_family_status(feed: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``family_status``: ``none`` for a blank name, ``resolved`` for an accepted family, or ``unknown``."""
    accepted = (
        validate_families(families)
        .where("reason IS NULL")
        .selectExpr("fam_name", "true AS accepted")
    )
    status = """CASE WHEN coalesce(trim(fam_name), '') = '' THEN 'none'
                     WHEN accepted THEN 'resolved' ELSE 'unknown' END"""
    resolved = feed.join(broadcast_if_small(accepted), "fam_name", "left")
    return resolved.withColumn("family_status", expr(status)).drop("accepted")


def validate_licenses(feed: DataFrame, families: DataFrame) -> DataFrame:
    """Return the latest valid row per licence name, plus the rejected rows with their ``reason``."""
    reason = (
        when(expr("id_label IS NULL OR lic_name IS NULL"), "missing_value")
        .when(_exceeds_max_length(LICENSE_MAX_LENGTHS), "too_long")
        .when(expr("family_status = 'unknown'"), "unknown_family")
    )
    validated = with_family_status(
        feed.fillna({"id_version": ""}), families
    ).withColumns(
        {
            "reason": reason,
            "fam_name": expr("CASE WHEN family_status != 'none' THEN fam_name END"),
        }
    )
    return drop_superseded(
        validated.select(*LICENSE_COLUMNS, "reason"), "lic_name", "line_id"
    )


def upsert_licenses(
    updates: DataFrame, run_time: datetime, existing: DataFrame | None = None
) -> DataFrame:
    """Upsert licences by name, preserving the ``lic_id`` of existing licences.

    ``lic_modified`` is the time of the last run that wrote the licence, even if no value changed.
    """
    incoming = updates.select(*LICENSE_COLUMNS, lit(run_time).alias("lic_modified"))
    if existing is None:
        return with_equivalents(incoming.selectExpr("line_id AS lic_id", "*"))
    with_ids = assign_upsert_ids(incoming, existing, "lic_name", "lic_id", "line_id")
    merged = with_ids.unionByName(
        exclude_keys(existing, incoming.select("lic_name")), allowMissingColumns=True
    )
    return with_equivalents(merged.select("lic_id", *incoming.columns))


def with_equivalents(licenses: DataFrame) -> DataFrame:
    """Add ``equiv_name`` and ``equiv_status`` by resolving ``name_of_equiv`` with a single-hop self-join.

    The reference can be a licence name or a ``label-version``. Name matches take precedence, and ties
    are broken by the smallest name.
    """
    aliases = (
        licenses.selectExpr(
            "lic_name",
            "posexplode(array(lic_name, id_label || '-' || id_version)) AS (form, name_of_equiv)",
        )
        .where("trim(name_of_equiv) != ''")
        .groupBy("name_of_equiv")
        .agg(expr("min_by(lic_name, (form, lic_name)) AS equiv_name"))
    )
    status = """CASE WHEN coalesce(trim(name_of_equiv), '') = '' THEN 'none'
                     WHEN equiv_name IS NULL THEN 'unknown' ELSE 'resolved' END AS equiv_status"""
    resolved = licenses.join(broadcast_if_small(aliases), "name_of_equiv", "left")
    return resolved.selectExpr(*licenses.columns, "equiv_name", status)


def find_license_issues(licenses: DataFrame) -> DataFrame:
    """Find licences that need manual review for an unknown equivalent or a duplicate label and version."""
    key_counts = licenses.groupBy("id_label", "id_version").agg(
        expr("count(*) AS uses")
    )
    findings = """stack(2,
        'unknown_equivalent', CASE equiv_status WHEN 'unknown' THEN name_of_equiv END,
        'shared_label_version', CASE WHEN uses > 1 THEN id_label || '-' || id_version END
    ) AS (finding, value)"""
    with_counts = licenses.join(
        broadcast_if_small(key_counts), ["id_label", "id_version"]
    )
    return with_counts.selectExpr("lic_name", findings).where("value IS NOT NULL")


def resolve_license_roots(licenses: DataFrame) -> DataFrame:
    """Resolve each licence's chain of equivalents to its root, flagging chains that lead to a cycle."""
    roots = find_roots(licenses.selectExpr("lic_name AS node", "equiv_name AS target"))
    families = licenses.selectExpr("lic_name AS root_name", "fam_name AS root_family")
    return (
        licenses.join(roots.toDF("lic_name", "root_name", "hops"), "lic_name", "left")
        .join(families, "root_name", "left")
        .selectExpr(
            "lic_name",
            "CASE WHEN hops IS NULL THEN 'cycle' WHEN hops = 0 THEN 'root' ELSE 'alias' END AS status",
            "root_name",
            "root_family",
            "int(hops) AS hops",
            "coalesce(fam_name != root_family, false) AS family_differs",
        )
    )


def latest_licenses_by_key(feed: DataFrame) -> DataFrame:
    """Return ``license_key``, ``fam_name`` and ``lic_name`` from the latest feed row per label and version.

    Labels and versions containing '/' are excluded because no licence string can resolve to them.
    """
    valid_rows = feed.where(
        "NOT contains(concat_ws('', id_label, id_version), '/') AND id_label != ''"
    )
    return valid_rows.groupBy(
        expr("concat_ws('/', id_label, nullif(id_version, '')) AS license_key")
    ).agg(
        expr("max_by(fam_name, line_id) AS fam_name"),
        expr("max_by(lic_name, line_id) AS lic_name"),
    )


def license_degrees(
    feed: DataFrame, families: DataFrame, position: int = 1
) -> DataFrame:
    """Map each ``license_key`` with a known family to that family's ``degree`` at the 1-based ``position``."""
    if position < 1:
        raise ValueError("degree positions count from 1")
    degrees = validate_families(families).select(
        "fam_name", get("degrees", position - 1).alias("degree")
    )
    return (
        latest_licenses_by_key(feed)
        .join(broadcast_if_small(degrees), "fam_name")
        .select("license_key", "fam_name", "degree")
    )


def validate_repositories(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to repository records: ``too_long``, or ``duplicate`` of an earlier record.

    A record is accepted if it is the first occurrence of its label, its name and its URL. First
    occurrences are found by aggregation, so heavily skewed values add no extra cost.
    """
    position_cols = ["file_id", "record_no"]
    flagged = records.withColumn(
        "too_long", _exceeds_max_length(REPOSITORY_MAX_LENGTHS)
    )
    first_occurrence_counts = (
        flagged.where("NOT too_long")
        .select(
            *position_cols,
            posexplode(array("repo_label", "repo_name", "repo_url")).alias(
                "field", "value"
            )
        )
        .groupBy("field", "value")
        .agg(F.min(struct(*position_cols)).alias("first"))
        .select("first.*")
        .groupBy(*position_cols)
        .agg(expr("count(*) AS claims"))
    )
    reason = "CASE WHEN too_long THEN 'too_long' WHEN coalesce(claims, 0) < 3 THEN 'duplicate' END AS reason"
    return flagged.join(first_occurrence_counts, position_cols, "left").selectExpr(
        *records.columns, reason
    )


def with_registry_columns(records: DataFrame) -> DataFrame:
    """Prepare repository records for audits: fill missing schema columns from ``info``, renamed to ``repo_info``."""

    def get_info_field(name: str) -> Column:
        headers = [
            header
            for header, canonical in HEADER_ALIASES["repositories"].items()
            if canonical == name
        ]
        return coalesce(*[col("_cells")[header] for header in (*headers, name)])

    columns = {
        name: get_info_field(name)
        for name in SCHEMAS["repositories"].names
        if name not in records.columns
    }
    columns["dft_license"] = resolve_default_license(
        get_info_field("dft_license"), get_info_field("url_dft_license")
    )
    enriched = records.withColumn(
        "_cells", from_json("info", "map<string, string>")
    ).withColumns(columns)
    return enriched.drop("_cells").withColumnRenamed("info", "repo_info")


def _exceeds_max_length(max_lengths: dict[str, int]) -> Column:
    return reduce(
        or_, [length(name) > max_length for name, max_length in max_lengths.items()]
    )

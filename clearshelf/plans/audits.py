"""Routine audit queries over the corpus.

Audits apply the current extraction rules because the stored cache may be stale. If it is known to be fresh,
set ``cached`` to read from it instead and parse only the documents whose elements are returned.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.functions.xpath import Selection, select_xml
from clearshelf.operators.articles import suspected_letters
from clearshelf.operators.extraction import (
    filter_covered_documents,
    with_cached_values,
    with_metadata,
    with_stored_metadata,
)
from clearshelf.operators.merging import drop_superseded
from clearshelf.plans.inputs import load_cache_rules, load_validated_files
from clearshelf.plans.loading import upsert_files
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

_IDENTITY = ["doc_id", "repo_label", "repos_pid"]
_ABSTRACT = Selection("//front//abstract[1]", output="fragments")
_LICENSE = Selection("//front//permissions[1]/license[1]", output="fragments")


def doc_listing(
    spark: SparkSession, data_dir: Folders, cached: bool = False
) -> DataFrame:
    """List the id, public id, type and title of every stored document that has XML."""
    tables = Tables(spark, data_dir)
    keys = ["article_type", "article_title"]
    if cached:
        docs = with_stored_metadata(tables["docs"].where("xcontent IS NOT NULL"))
    else:
        docs = with_metadata(
            tables.spread("docs").where("xcontent IS NOT NULL"),
            load_cache_rules(tables, keys),
        )
    return docs.select("doc_id", "repos_pid", *[f"metadata.{key}" for key in keys])


def research_abstracts(
    spark: SparkSession, data_dir: Folders, cached: bool = False
) -> DataFrame:
    """Return the first abstract of every research article as both XML and plain text."""
    docs = _extract_first_element(
        Tables(spark, data_dir), "article_type", "research-article", _ABSTRACT, cached
    )
    return docs.selectExpr(
        *_IDENTITY,
        "first.xml AS abstract_xml",
        "first.text AS abstract_text",
        "first.elements",
    )


def missing_license_audit(
    spark: SparkSession, data_dir: Folders, cached: bool = False
) -> DataFrame:
    """Find stored articles without a machine-readable licence, including their licence element for review."""
    docs = _extract_first_element(
        Tables(spark, data_dir), "license_url", "", _LICENSE, cached
    )
    return docs.selectExpr(
        *_IDENTITY, "xcontent", "first.xml AS license_xml", "first.text AS license_text"
    )


def stored_cache_audit(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    merge: bool = True,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert incoming files into the catalogue, then run the listing, abstract and licence audits from its cache.

    Writes the ``doc_upsert`` tables unless ``merge`` is false, in which case ``docs`` is audited as is. Then writes
    ``listing`` with all findings, plus separate ``abstracts`` and ``review_list`` (licence elements) tables.
    """
    tables = Tables(spark, data_dir)
    keys = ["article_type", "article_title", "license_url"]
    with publish(tables, output_dir) as output:
        if merge:
            upsert_files(tables, output, run_time)
        docs = with_stored_metadata(
            (output if merge else tables).spread("docs").where("xcontent IS NOT NULL")
        )
        flagged = docs.select("*", *[f"metadata.{key}" for key in keys]).selectExpr(
            *_IDENTITY,
            *keys,
            "article_type <=> 'research-article' AS is_research",
            "license_url <=> '' AS needs_review",
            "if(is_research OR needs_review, xcontent, NULL) AS xml",
        )
        extracted = select_xml(
            flagged, "xml", {"abstract": _ABSTRACT, "license": _LICENSE}
        ).selectExpr(
            *_IDENTITY,
            *keys,
            "needs_review",
            "if(is_research, get(abstract, 0), NULL) AS abstract",
            "if(needs_review, get(license, 0), NULL) AS license",
        )
        listing = output.write("listing", extracted)
        output.write_all(
            abstracts=listing.where("article_type = 'research-article'").select(
                *_IDENTITY, "abstract.*"
            ),
            review_list=listing.where("needs_review").select(*_IDENTITY, "license.*"),
        )
    audit_cols = [
        "abstract.text AS abstract_text",
        "needs_review",
        "license.text AS license_text",
    ]
    return listing.selectExpr("repos_pid", "repo_label", *keys, *audit_cols)


def harvest_license_audit(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Compute each repository's share of articles without a machine-readable licence from raw input files.

    Writes ``harvested`` (metadata only: XML content is never shuffled or stored), ``review_list`` and ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    keys = ["article_type", "article_title", "license_url"]
    files = load_validated_files(tables, load_cache_rules(tables, keys)).drop(
        "xcontent", "info", "info_modified"
    )
    with publish(tables, output_dir) as output:
        harvested, _ = output.write_screened(
            "harvested", drop_superseded(files, "repos_pid", "file_id")
        )
        docs = with_cached_values(harvested, keys)
        missing_license = docs.where("license_url = ''").select(
            "repos_pid", "repo_label", "article_type", "article_title"
        )
        output.write("review_list", missing_license)
    counts = docs.groupBy("repo_label").agg(
        expr("count(*) AS documents"),
        expr("count(license_url) AS audited"),
        expr("count_if(license_url = '') AS missing"),
        expr(
            "count_if(license_url = '' AND article_type = 'research-article') AS missing_research"
        ),
    )
    return counts.selectExpr("*", "try_divide(missing, audited) AS missing_share")


def article_type_suspects(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flag articles labelled as research that look like letters."""
    return suspected_letters(Tables(spark, data_dir).spread("docs"))


def _extract_first_element(
    tables: Tables, key: str, value: str, elements: Selection, cached: bool
) -> DataFrame:
    """Filter to documents where ``metadata[key] == value`` and add the first match of ``elements`` as ``first``."""
    has_value = col("metadata")[key] == value
    if cached:
        filtered = with_stored_metadata(
            tables.spread("docs").where("xcontent IS NOT NULL")
        ).where(has_value)
        docs = select_xml(filtered, "xcontent", {"found": elements})
    else:
        rules = load_cache_rules(tables, [key])
        docs = with_metadata(
            filter_covered_documents(tables.spread("docs"), rules),
            rules,
            found=elements,
        ).where(has_value)
    return docs.withColumn("first", get("found", 0))

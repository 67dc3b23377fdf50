"""Catalogue-wide jobs: full reload from raw inputs and SQL view registration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, expr, lit

from clearshelf.functions.keys import file_public_id
from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.operators import registries
from clearshelf.operators.deliveries import screen_files, screen_laws
from clearshelf.operators.merging import generate_ids_above, deduplicate_documents
from clearshelf.operators.rules import CACHE_GROUP, Rule, validate_rules, collect_rules
from clearshelf.plans.inputs import union_with_label
from clearshelf.session import run_concurrently
from clearshelf.sources.schemas import SCHEMAS
from clearshelf.sources.standard_dtds import standard_dtds
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

# Registry feeds mapped to their target tables, followed by all reload inputs in load order.
_REGISTRY_TABLES = {
    "license_families": "license_families",
    "license_feed": "licenses",
    "xpath_rules": "rules",
    "repositories": "repositories",
}
RELOAD_STEPS = [*_REGISTRY_TABLES, "law_docs", "xml_files"]

REGISTRY_USE = """
    WITH used AS (
        SELECT repo_label, dtd_id,
               count(*) AS documents, count(xcontent) AS with_xml, max(info_modified) AS last_modified
        FROM docs
        GROUP BY GROUPING SETS (repo_label, dtd_id)
    )
    SELECT 'repository' AS registry, repo_label AS label, repo_name AS detail, repo_url AS url,
           coalesce(documents, 0) AS documents, coalesce(with_xml, 0) AS with_xml, last_modified
    FROM repositories LEFT JOIN used USING (repo_label)
    UNION ALL
    SELECT 'dtd', dtd_label, dtd_doctype_string, url_definition,
           coalesce(documents, 0), coalesce(with_xml, 0), last_modified
    FROM dtds LEFT JOIN used USING (dtd_id)
"""


def register_views(tables: Tables, *names: str) -> None:
    """Register each table as a temporary view of the same name for use in ``spark.sql``."""
    for name in names:
        (
            tables[name] if name in SCHEMAS else tables.written(name)
        ).createOrReplaceTempView(name)


def catalog_scan(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Register ``repositories``, ``dtds`` and ``docs`` as views, and return usage statistics per registry entry."""
    register_views(Tables(spark, data_dir), "repositories", "dtds", "docs")
    return spark.sql(REGISTRY_USE)


def catalog_reload(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the full catalogue as a new version and return reconciliation counts for every input.

    Writes ``license_families``, ``licenses``, ``rules``, ``repositories``, ``dtds`` and ``docs``, with
    rejected documents in ``quarantine`` and rejected registry rows in ``registry_quarantine``.
    ``license_feed`` is also retained, since documents may still reference a superseded licence.
    Only DTDs are carried over from the previous version, and only if the inputs have none.
    """
    tables = Tables(spark, data_dir)
    dtds = _resolve_dtds(tables, output_dir)
    validated = {
        "license_families": registries.validate_families(tables["license_families"]),
        "license_feed": registries.validate_licenses(
            tables.with_info("license_feed"), tables["license_families"]
        ),
        "xpath_rules": validate_rules(tables["xpath_rules"], dtds),
    }
    families, licenses, rules = (
        df.where("reason IS NULL").drop("reason") for df in validated.values()
    )
    rejected_by_source = {
        source: df.where("reason IS NOT NULL").selectExpr(
            "reason", "to_json(struct(* EXCEPT (reason))) AS record"
        )
        for source, df in validated.items()
    }
    documents = _build_document_feed(
        tables,
        dtds,
        [rule for rule in collect_rules(rules) if rule.group == CACHE_GROUP],
        run_time,
    )
    small_tables = {
        "license_families": families,
        "licenses": registries.upsert_licenses(licenses, run_time),
        "license_feed": tables.with_info("license_feed"),
        "rules": rules,
        "repositories": tables.with_info("repositories"),
        "dtds": dtds,
        "registry_quarantine": union_with_label("source", rejected_by_source),
    }
    with publish(tables, output_dir) as output:
        (docs, quarantine), written = run_concurrently(
            spark,
            lambda: output.write_screened("docs", documents),
            lambda: output.write_all(**small_tables),
        )
    stored = union_with_label(
        "source",
        {source: written[name].select() for source, name in _REGISTRY_TABLES.items()},
    )
    rejected = (
        written["registry_quarantine"]
        .select("source")
        .union(quarantine.select("source"))
    )
    return _summarize_load_counts(tables, rejected, stored.union(docs.select("source")))


def _resolve_dtds(tables: Tables, output_dir: str | None) -> DataFrame:
    if "dtds" not in tables and output_dir:
        tables = Tables(tables.spark, output_dir)
    return tables["dtds"] if "dtds" in tables else standard_dtds(tables.spark)


def _build_document_feed(
    tables: Tables, dtds: DataFrame, rules: list[Rule], run_time: datetime
) -> DataFrame:
    """Combine law records and XML files, in that order, keeping the last valid row per public id."""
    law_docs = tables["law_docs"]
    repositories = tables["repositories"]
    laws = screen_laws(law_docs, repositories, run_time).withColumns(
        {
            "source": lit("law_docs"),
            "doc_id": generate_ids_above(lit(0), law_docs, "line_id"),
        }
    )
    last_law_id = law_docs.selectExpr("max(line_id) - min(line_id) + 1").scalar()
    source_cols = {
        "source": lit("xml_files"),
        "doc_id": generate_ids_above(last_law_id, tables["xml_files"], "file_id"),
    }

    def validate_files(files: DataFrame) -> DataFrame:
        return screen_files(files, repositories, dtds, rules, run_time).withColumns(
            source_cols
        )

    return deduplicate_documents(
        tables.spread("xml_files"), file_public_id(), "doc_id", validate_files, laws
    )


def _summarize_load_counts(
    tables: Tables, rejected: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count read, rejected, replaced and stored rows per reload step, using each row's ``source``."""
    input_rows = union_with_label(
        "source", {name: tables[name].select() for name in RELOAD_STEPS}
    )
    if (malformed := tables.ragged_records()) is not None:
        input_rows, rejected = (
            df.union(malformed.select("source")) for df in (input_rows, rejected)
        )
    steps = tables.spark.range(1).select(explode(lit(RELOAD_STEPS)).alias("source"))
    return (
        union_with_label(
            "outcome",
            {"step": steps, "read": input_rows, "rejected": rejected, "stored": stored},
        )
        .groupBy(
            array_position(lit(RELOAD_STEPS), col("source")).cast("int").alias("step"),
            "source",
        )
        .agg(
            expr("count_if(outcome = 'read') AS rows_read"),
            expr("count_if(outcome = 'rejected') AS rows_rejected"),
            expr(
                "count_if(outcome = 'read') - count_if(outcome IN ('rejected', 'stored')) AS rows_replaced"
            ),
            expr("count_if(outcome = 'stored') AS rows_stored"),
        )
        .sort("step")
    )

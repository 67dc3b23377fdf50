"""Jobs that inspect and validate delivered files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr, lit

from clearshelf.functions.keys import law_repository
from clearshelf.operators import deliveries, packages
from clearshelf.operators.ordering import (
    first_per_key,
    with_group_row_number,
    top_per_group,
)
from clearshelf.plans.inputs import (
    load_package_records,
    load_validated_files,
    union_with_label,
)
from clearshelf.sources.folders import XML_PATH_PARTS, read_xml_tree, write_xml_tree
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish


def doctype_split(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Split each file into its DOCTYPE declaration and the body to be stored."""
    files = deliveries.split_doctype(Tables(spark, data_dir)["xml_files"])
    return files.select("file_id", "doctype", "declarations", "body")


def xml_validate(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Validate XML files, rejecting empty and malformed ones. Writes ``xml_files`` and ``quarantine``."""
    tables = Tables(spark, data_dir)
    files = tables.spread("xml_files")
    validated = deliveries.validate_files(files).select(
        *files.columns, "root_name", "problem", "reason"
    )
    with publish(tables, output_dir) as output:
        accepted, rejected = output.write_screened("xml_files", validated)
    return (
        accepted.selectExpr("*", "'ok' AS status")
        .union(rejected)
        .select("file_id", "status", "root_name", "problem")
    )


def resolve_repository(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Look up the repository of every delivered file and law record by its exact label."""
    tables = Tables(spark, data_dir)
    labels_by_source = {
        "xml_files": tables["xml_files"].selectExpr(
            "file_id AS record_id", "repo_label"
        ),
        "law_docs": deliveries.with_law_keys(tables["law_docs"]).selectExpr(
            "line_id AS record_id", "repo_label"
        ),
    }
    return deliveries.with_repository(
        union_with_label("source", labels_by_source), tables["repositories"]
    ).selectExpr(
        "source",
        "record_id",
        "repo_label",
        "repo_name",
        "if(repo_known, 'ok', 'unknown_repo') AS status",
    )


def resolve_dtd(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Look up the DTD for each delivered doctype and flag those missing from the registry."""
    tables = Tables(spark, data_dir)
    files_by_doctype = deliveries.split_doctype(tables["xml_files"]).groupBy("doctype")
    doctype_counts = files_by_doctype.agg(
        expr("count(*) AS files"), expr("min(file_id) AS first_file_id")
    )
    return deliveries.with_dtd(doctype_counts, tables["dtds"]).selectExpr(
        "* EXCEPT (dtd_known)", "if(dtd_known, 'ok', 'unknown_dtd') AS status"
    )


def resolve_repository_and_dtd(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Look up each delivered file's repository and document type, whether or not it is well-formed."""
    tables = Tables(spark, data_dir)
    files = deliveries.with_repository(
        deliveries.split_doctype(tables["xml_files"]), tables["repositories"]
    )
    status = coalesce(deliveries.lookup_failure_reason(), lit("ok")).alias("status")
    return deliveries.with_dtd(files, tables["dtds"]).select(
        "file_id", "repo_name", "dtd_id", "matched_by", status
    )


def xml_corpus_scan(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    unpack: bool = False,
) -> DataFrame:
    """List the public id, size and checksum of each file in a ``domain/repository/file`` directory tree.

    Table input yields the same rows as the equivalent directory tree, and only checksums are shuffled.
    With ``unpack``, the tree is materialized as ``xml_files`` in the output directory and read back.
    """
    tables = Tables(spark, data_dir)
    files = deliveries.listable_files(tables["xml_files"])
    if tables.is_tree("xml_files"):
        inventory = deliveries.with_checksums(files)
    elif unpack:
        with publish(tables, output_dir) as output:
            xml_dir = f"{output.folder}/xml_files"
            write_xml_tree(files, xml_dir)
        inventory = deliveries.with_checksums(
            read_xml_tree(spark, xml_dir, numbered=False)
        )
    else:
        inventory = first_per_key(
            deliveries.with_checksums(files), XML_PATH_PARTS, desc("file_id")
        )
    return inventory.select(*XML_PATH_PARTS, "repos_pid", "size_bytes", "sha256")


def load_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the scanned, blank and valid records in each CSV resource and XML directory."""
    tables = Tables(spark, data_dir)
    csv_counts = packages.count_records(load_package_records(tables))
    xml_counts = (
        load_validated_files(tables, rules=[])
        .groupBy(*deliveries.FOLDER)
        .agg(
            expr("count(*)"),
            expr("count_if(reason = 'empty')"),
            expr("count_if(reason IS NULL)"),
        )
    )
    columns = ["source", "item", "scanned", "blank", "used"]
    return union_with_label(
        "kind",
        {
            "csv": csv_counts.drop("file_id").toDF(*columns),
            "xml": xml_counts.toDF(*columns),
        },
    )


def sample_per_source(
    spark: SparkSession, data_dir: Folders, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` records per repository for a trial load, or all records if ``limit`` is 0."""
    tables = Tables(spark, data_dir)
    files = tables["xml_files"].select(
        "repo_label", "file_id", "file_name", "file_name"
    )
    laws = tables["law_docs"].select(law_repository(), "line_id", "doc_code", lit(""))
    columns = ["source", "record_id", "item", "name"]
    records = union_with_label(
        "kind", {"xml": files.toDF(*columns), "law": laws.toDF(*columns)}
    )
    group_cols = ["kind", "source"]
    order_cols = ["name", "record_id"]
    sample = (
        top_per_group(records, group_cols, order_cols, limit)
        if limit
        else with_group_row_number(records, group_cols, order_cols)
    )
    return sample.select(*group_cols, "position", "record_id", "item")

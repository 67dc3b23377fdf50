"""Jobs that export subsets of the catalogue for external consumers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clearshelf.functions.licenses import OPEN_DEGREE
from clearshelf.operators.articles import read_articles, with_article_fields
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.licensing import with_degree
from clearshelf.plans.inputs import load_license_degrees
from clearshelf.sources.data_packages import read_resource, write_package
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

log = logging.getLogger(__name__)


def open_corpus_export(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    threshold: int = OPEN_DEGREE,
) -> DataFrame:
    """Export articles that link to an open licence; a journal's default licence is not reliable enough.

    Writes ``articles``, partitioned by repository, and a ``manifest`` of sizes and checksums computed
    from the written data. Each export becomes the current version, and lists articles from the previous
    export that are no longer included in ``withdrawn``. Previous versions are never deleted, so share
    only the current version's directory, which is logged, rather than all of ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    articles = read_articles(tables.spread("docs"), "link_key").withColumnRenamed(
        "link_key", "license_key"
    )
    metadata_cols = ["doc_id", "repo_label", "repos_pid", "license_key", "degree"]
    open_articles = (
        with_degree(articles, load_license_degrees(tables))
        .where(col("degree") >= threshold)
        .select(*metadata_cols, "xcontent")
    )
    with publish(tables, output_dir) as output:
        exported = output.write_in_folders(
            "articles", open_articles, "repo_label", "repository"
        )
        checksum_exprs = [
            "bigint(octet_length(xcontent)) AS size_bytes",
            "sha2(xcontent, 256) AS sha256",
        ]
        manifest = output.write(
            "manifest", exported.selectExpr(*metadata_cols, *checksum_exprs)
        )
        if output_dir and "manifest" in (previous_export := Tables(spark, output_dir)):
            withdrawn = previous_export.written("manifest").join(
                manifest, ["repos_pid", "sha256"], "left_anti"
            )
            if withdrawn_count := output.write("withdrawn", withdrawn).count():
                log.warning(
                    "%d withdrawn articles are still in %s; remove that folder",
                    withdrawn_count,
                    previous_export.folder,
                )
    return manifest


def package_export(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue index as a CSV data package and read it back using its descriptor."""
    tables = Tables(spark, data_dir)
    dtd_labels = broadcast_if_small(tables["dtds"].select("dtd_id", "dtd_label"))
    docs = with_article_fields(tables.spread("docs"), "title").join(
        dtd_labels, "dtd_id", "left"
    )
    key_cols = ["repo_label", "repos_pid"]
    value_cols = ["dtd_label", "title", "info"]
    with publish(tables, output_dir) as output:
        write_package(
            docs.select(*key_cols, *value_cols), output.folder, "documents", key_cols
        )
    return read_resource(spark, output.folder, "documents").select(
        "repos_pid", "repo_label", *value_cols
    )

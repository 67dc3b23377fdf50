"""Streaming jobs for delivered XML files.

Each ``maintain_`` function connects a stream to its sink table; call ``start`` on that table to run it live.
Each ``stream_`` job backfills the same table from the stored deliveries and returns it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from clearshelf.functions.times import DEFAULT_RUN_TIME, utc_day
from clearshelf.operators.articles import read_delivered_articles
from clearshelf.operators.deliveries import validate_files
from clearshelf.operators.extraction import with_cached_values
from clearshelf.operators.licensing import with_degree
from clearshelf.operators.merging import drop_superseded
from clearshelf.plans import inputs
from clearshelf.sources.tables import Folders, Tables
from clearshelf.streaming.landing import Backfill
from clearshelf.streaming.sinks import MergedTable, StreamTable, UpdatedTable


def maintain_documents(
    files: DataFrame,
    registries: Tables,
    output_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> MergedTable:
    """Upsert documents, keeping the valid file with the highest ID per public ID, regardless of arrival order."""
    validated_files = inputs.load_validated_files(
        registries, inputs.load_cache_rules(registries), run_time, files
    )
    return MergedTable(
        validated_files,
        output_dir,
        lambda df: drop_superseded(df, "repos_pid", "file_id"),
    )


def maintain_license_alerts(files: DataFrame, output_dir: str) -> StreamTable:
    """Emit one alert per distinct text of an article with no licence link. State stores checksums, not texts."""
    articles_without_link = read_delivered_articles(files, "link", "title").where(
        "link IS NULL"
    )
    alerts = articles_without_link.selectExpr(
        "repo_label", "file_name", "sha2(file_text, 256) AS text_sha256", "title"
    )
    return StreamTable(
        alerts.dropDuplicates(["repo_label", "file_name", "text_sha256"]), output_dir
    )


def maintain_daily_counts(files: DataFrame, output_dir: str) -> MergedTable:
    """Maintain file, error and byte counts per repository and UTC day.

    The counts are additive, so no streaming state is needed. Each file without a timestamp is quarantined.
    """
    metrics = {
        "files": lit(1),
        "empty_files": expr("int(reason <=> 'empty')"),
        "malformed_files": expr("int(reason <=> 'malformed')"),
        "total_bytes": expr("coalesce(octet_length(file_text), 0)"),
    }
    group_keys = {
        "day": utc_day("modified_at"),
        "undated_file": expr(
            "CASE WHEN modified_at IS NULL THEN (file_id, domain_dir, file_name) END"
        ),
        "reason": expr("CASE WHEN modified_at IS NULL THEN 'no_time' END"),
    }
    file_metrics = (
        validate_files(files)
        .withColumns(metrics | group_keys)
        .select("repo_label", *group_keys, *metrics)
    )
    sums = [F.sum(name).alias(name) for name in metrics]
    return MergedTable(
        file_metrics,
        output_dir,
        lambda df: df.groupBy("repo_label", *group_keys).agg(*sums),
    )


def maintain_license_changes(
    files: DataFrame, degrees: DataFrame, output_dir: str
) -> UpdatedTable:
    """Track the first and latest licence of each redelivered article. ``direction`` is null if they are equal."""
    first_and_latest = (
        read_delivered_articles(files, "link_key")
        .groupBy("repos_pid")
        .agg(
            expr("min(file_id) AS first_file_id"),
            expr("max(file_id) AS latest_file_id"),
            expr("min_by(link_key, file_id) AS first_key"),
            expr("max_by(link_key, file_id) AS latest_key"),
        )
        .where("first_file_id < latest_file_id")
    )
    scored = with_degree(
        with_degree(first_and_latest, degrees, "first_key", "before"),
        degrees,
        "latest_key",
        "after",
    )
    direction_expr = """CASE WHEN first_key <=> latest_key THEN NULL
                        WHEN first_key IS NULL THEN 'added' WHEN latest_key IS NULL THEN 'removed'
                        WHEN after > before THEN 'more_open' WHEN after < before THEN 'less_open'
                        WHEN after = before THEN 'same_degree' ELSE 'not_comparable' END AS direction"""
    return UpdatedTable(
        scored.selectExpr(*first_and_latest.columns, direction_expr),
        output_dir,
        ["repos_pid"],
    )


def stream_doc_upsert(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming XML files and their metadata into the document table."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    docs = backfill.run(
        maintain_documents(
            backfill.stream("xml_files"), backfill.tables, backfill.output_dir
        )
    )
    metadata_cols = ["article_type", "license_url"]
    return with_cached_values(docs, metadata_cols).selectExpr(
        "repos_pid",
        "file_id",
        "repo_label",
        "dtd_id",
        *metadata_cols,
        "versions AS deliveries"
    )


def stream_missing_license_alerts(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each new article text that arrives without a machine-readable licence."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    return backfill.run(
        maintain_license_alerts(backfill.stream("xml_files"), backfill.output_dir)
    )


def stream_load_counts(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Monitor each repository's daily volume of delivered, empty and malformed files."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    counts = backfill.run(
        maintain_daily_counts(backfill.stream("xml_files"), backfill.output_dir)
    )
    return counts.drop("undated_file", "reason")


def stream_license_changes(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Flag redelivered articles whose declared licence has changed since their first delivery."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    sink = maintain_license_changes(
        backfill.stream("xml_files"),
        inputs.load_license_degrees(backfill.tables),
        backfill.output_dir,
    )
    return backfill.run(sink).where("direction IS NOT NULL")

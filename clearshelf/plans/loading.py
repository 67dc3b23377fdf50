"""Jobs that load XML files and law records into the document table.

Invalid rows never fail a load: they are written to ``quarantine`` with a rejection reason. Each job builds
its report from the tables it has written.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, json_tuple

from clearshelf.functions.keys import file_public_id, law_public_id
from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.operators import deliveries
from clearshelf.operators.extraction import CACHE_KEYS, with_cached_values
from clearshelf.operators.joins import is_broadcastable
from clearshelf.operators.merging import (
    drop_superseded,
    deduplicate_documents,
    assign_upsert_ids,
    exclude_keys,
)
from clearshelf.plans.inputs import load_cache_rules, load_validated_files
from clearshelf.session import run_concurrently
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

_BODY_CHARS = "bigint(length(xcontent)) AS body_chars"


def xml_corpus_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the latest valid XML file per public id, with its metadata, into a new ``docs`` table."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        docs, _ = output.write_screened(
            "docs", _latest_files(tables, run_time).selectExpr("file_id AS doc_id", "*")
        )
    return with_cached_values(docs).selectExpr(
        "repos_pid", "file_id", "repo_label", "dtd_id", _BODY_CHARS, *CACHE_KEYS
    )


def law_docs_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the latest valid law record per public id into a new ``docs`` table."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        docs, _ = output.write_screened(
            "docs", _latest_laws(tables, run_time).selectExpr("line_id AS doc_id", "*")
        )
    info_columns = json_tuple("info", *deliveries.LAW_INFO_KEYS).alias(
        *deliveries.LAW_INFO_KEYS
    )
    return docs.select("repos_pid", "line_id", "repo_label", info_columns, "versions")


def law_doc_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the repository label and public id derived for each law record."""
    return deliveries.with_law_keys(Tables(spark, data_dir)["law_docs"]).select(
        "line_id", "repo_label", "repos_pid"
    )


def doc_upsert(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert incoming XML files into ``docs`` by public id, preserving existing document ids.

    Writes the merged ``docs``, the ``changes`` log and ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        merged = upsert_files(tables, output, run_time)
    license_url = "CASE WHEN action != 'kept' THEN get_json_object(kx, '$.license_url') END AS license_url"
    columns = ["repos_pid", "doc_id", "old_doc_id", "action", "repo_label", "dtd_id"]
    return merged.selectExpr(
        *columns, _BODY_CHARS, "info", license_url, "info_modified"
    )


def law_docs_upsert(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert law records into ``docs``, flagging documents that change repository or lose their XML content.

    Writes the same tables as ``doc_upsert``.
    """
    tables = Tables(spark, data_dir)
    source_keys = tables["law_docs"].select(
        law_public_id().alias("repos_pid"), "line_id"
    )
    load_validated = partial(_latest_laws, tables, run_time)
    with publish(tables, output_dir) as output:
        merged = _upsert_documents(
            tables, output, source_keys, load_validated, lost_xml=isnotnull("xcontent")
        )
    return merged.select(
        "repos_pid",
        "old_doc_id",
        "line_id",
        "action",
        "repo_label",
        "dtd_id",
        "info_modified",
        "moved",
        "lost_xml",
    )


def strict_corpus_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load each folder in file name order, stopping at its first invalid file. Writes ``docs`` and ``stops``."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        first_rejections = output.write(
            "stops",
            deliveries.first_rejected_files(load_validated_files(tables, rules=[])),
        )
        files_to_load = deliveries.files_before_first_rejection(
            tables.spread("xml_files"), first_rejections
        )
        docs = _latest_files(tables, run_time, files_to_load).drop("problem", "reason")
        output.write("docs", docs.selectExpr("file_id AS doc_id", "*"))
    loaded_counts = (
        deliveries.files_before_first_rejection(tables["xml_files"], first_rejections)
        .groupBy(*deliveries.FOLDER)
        .count()
    )
    return first_rejections.join(loaded_counts, deliveries.FOLDER, "left").selectExpr(
        *deliveries.FOLDER,
        "files",
        "coalesce(count, 0) AS files_loaded",
        "stop_file_id",
        "stop_file_name",
        "reason"
    )


def upsert_files(tables: Tables, output: Tables, run_time: datetime) -> DataFrame:
    """Upsert incoming XML files into ``docs`` and return every document with its merge action."""
    source_keys = tables["xml_files"].select(
        file_public_id().alias("repos_pid"), "file_id"
    )
    return _upsert_documents(
        tables, output, source_keys, partial(_latest_files, tables, run_time)
    )


def _latest_files(
    tables: Tables, run_time: datetime, files: DataFrame | None = None
) -> DataFrame:
    validate = partial(load_validated_files, tables, load_cache_rules(tables), run_time)
    return deduplicate_documents(
        tables.spread("xml_files") if files is None else files,
        file_public_id(),
        "file_id",
        validate,
    )


def _latest_laws(tables: Tables, run_time: datetime) -> DataFrame:
    validated = deliveries.screen_laws(
        tables["law_docs"], tables["repositories"], run_time
    )
    return drop_superseded(validated, "repos_pid", "line_id")


def _upsert_documents(
    tables: Tables,
    output: Tables,
    source_keys: DataFrame,
    load_validated: Callable[[], DataFrame],
    **flags: Column
) -> DataFrame:
    """Upsert the rows from ``load_validated`` into ``docs`` and return every document with its merge action.

    ``source_keys`` holds the public id and load order of every source row. Document ids are assigned from these
    columns alone, so each document body is written only once. ``flags`` are predicates on an existing document,
    recorded in ``changes`` when it is overwritten.
    """
    existing_docs, (key_column, order_column) = tables["docs"], source_keys.columns
    distinct_keys = source_keys.groupBy(key_column).agg(
        F.min(order_column).alias("first_claim")
    )
    assign_ids = partial(
        assign_upsert_ids,
        distinct_keys,
        existing_docs,
        key_column,
        "doc_id",
        "first_claim",
        old_label=col("repo_label"),
        **flags
    )
    assignments, validated = run_concurrently(tables.spark, assign_ids, load_validated)
    id_lookup = assignments.select(key_column, "doc_id")
    id_lookup = (
        broadcast(id_lookup)
        if is_broadcastable(id_lookup)
        else id_lookup.hint("shuffle_hash")
    )
    with_ids = validated.join(id_lookup, key_column, "left").withColumn(
        "doc_id", expr("if(reason IS NULL, doc_id, NULL)")
    )
    incoming_docs, _ = output.write_screened("docs", with_ids)
    change_records = incoming_docs.join(assignments, key_column).selectExpr(
        key_column, order_column, "action", "old_label != repo_label AS moved", *flags
    )
    changes = output.write("changes", change_records)
    docs = output.extend(
        "docs", exclude_keys(existing_docs, changes.select(key_column)), with_ids.schema
    ).select(*existing_docs.columns)
    merged = (
        docs.join(changes, key_column, "left").fillna({"action": "kept"}).fillna(False)
    )
    return merged.withColumn(
        "old_doc_id", expr("CASE WHEN action != 'inserted' THEN doc_id END")
    )

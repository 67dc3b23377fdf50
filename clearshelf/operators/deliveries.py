"""Validate delivered XML files and law records and convert them to document rows with rejection reasons."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    forall,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from clearshelf.functions.keys import file_public_id, law_public_id, law_repository
from clearshelf.functions.text import null_to_empty
from clearshelf.functions.xpath import select_xml
from clearshelf.operators.extraction import with_metadata
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.rules import Rule

FOLDER = ["domain_dir", "repo_label"]
LAW_INFO_KEYS = ["license", "licensemode", "url_html", "url_pdf"]
MAX_PUBLIC_ID_LENGTH = 255

_DOCTYPE = r"<!DOCTYPE\s([^>]++)>"
_WHITE_SPACE = " \t\n\v\f\r"


def split_doctype(files: DataFrame) -> DataFrame:
    """Add ``doctype``, ``declarations`` and ``body``, which is ``file_text`` with every DOCTYPE removed.

    ``doctype`` is the content of the first declaration with whitespace collapsed, or an empty string.
    Whitespace before a declaration is also removed. An internal subset is truncated at its first '>',
    which leaves a malformed body, so no entity is ever defined or expanded.
    """
    # Exclude unclosed declarations from the regex search, as each would cause a scan to the end of the text.
    prepared = files.selectExpr(
        "*",
        "substring_index(file_text, '>', -1) AS _end",
        "if(contains(_end, '<!DOCTYPE'), _end, '') AS _unclosed",
        "if(_unclosed = '', file_text, left(file_text, length(file_text) - length(_unclosed))) AS _text",
    )
    last_index = size("_pieces") - 1
    trimmed = transform(
        "_pieces",
        lambda part, i: when(i < last_index, rtrim(part, lit(_WHITE_SPACE))).otherwise(
            part
        ),
    )
    return prepared.withColumn("_pieces", split("_text", _DOCTYPE)).select(
        *files.columns,
        null_to_empty(
            regexp_replace(regexp_extract("_text", _DOCTYPE, 1), r"\s+", " ")
        ).alias("doctype"),
        greatest(last_index, lit(0)).alias("declarations"),
        concat(array_join(trimmed, ""), "_unclosed").alias("body"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``reason`` (``empty``, ``malformed`` or null), the error message ``problem``, and ``root_name``."""
    parsed = select_xml(split_doctype(_with_text_problem(files)), "body", {})
    root_name = expr(
        "CASE WHEN text_problem IS NULL THEN substring_index(xml_root, '}', -1) END"
    )
    return _with_rejection_reason(parsed).withColumn("root_name", root_name)


def with_repository(df: DataFrame, repositories: DataFrame) -> DataFrame:
    """Add ``repo_name`` and ``repo_known`` by looking up the repository with an exact match on ``repo_label``."""
    repo_lookup = repositories.selectExpr(
        "repo_label", "repo_name", "true AS repo_known"
    )
    return df.join(broadcast_if_small(repo_lookup), "repo_label", "left").fillna(
        {"repo_known": False}
    )


def with_dtd(files: DataFrame, dtds: DataFrame) -> DataFrame:
    """Add ``dtd_id``, ``matched_by`` and ``dtd_known`` for the DTD that ``doctype`` refers to.

    ``doctype`` can match a DTD's label or its full doctype string; ties go to the lowest id. A blank doctype
    means no DTD and is not an error. Unpivoting both names into aliases keeps this an equi-join.
    """
    aliases = (
        dtds.selectExpr(
            "dtd_id",
            "stack(2, 'label', dtd_label, 'doctype', dtd_doctype_string) AS (matched_by, doctype)",
        )
        .where("trim(doctype) != ''")
        .groupBy("doctype")
        .agg(
            expr("min(dtd_id) AS dtd_id"),
            expr("min_by(matched_by, (dtd_id, matched_by != 'label')) AS matched_by"),
        )
    )
    resolved = files.join(broadcast_if_small(aliases), "doctype", "left")
    return resolved.withColumn(
        "dtd_known", expr("dtd_id IS NOT NULL OR trim(doctype) = ''")
    )


def lookup_failure_reason() -> Column:
    """Return ``unknown_repo``, ``unknown_dtd`` or null. Apply after ``with_repository`` and ``with_dtd``."""
    return expr(
        "CASE WHEN NOT repo_known THEN 'unknown_repo' WHEN NOT dtd_known THEN 'unknown_dtd' END"
    )


def screen_files(
    files: DataFrame,
    repositories: DataFrame,
    dtds: DataFrame,
    rules: Sequence[Rule],
    run_time: datetime,
) -> DataFrame:
    """Convert each delivered file to a document row with its first rejection ``reason``, if any.

    The reasons are ``empty``, ``malformed``, ``unknown_repo`` and ``unknown_dtd``. Validation and
    metadata extraction share a single parse. Also supports streaming DataFrames.
    """
    resolved = with_dtd(
        with_repository(split_doctype(_with_text_problem(files)), repositories), dtds
    )
    parsed = _with_rejection_reason(
        with_metadata(resolved.withColumnRenamed("body", "xcontent"), rules)
    )
    return parsed.select(
        "repo_label",
        "dtd_id",
        file_public_id().alias("repos_pid"),
        "xcontent",
        expr("cast(NULL AS string) AS info"),
        expr("to_json(metadata) AS kx"),
        lit(run_time).alias("info_modified"),
        "file_id",
        "domain_dir",
        "file_name",
        "doctype",
        "problem",
        coalesce("reason", lookup_failure_reason()).alias("reason"),
    )


def with_law_keys(law_docs: DataFrame) -> DataFrame:
    """Add the ``repo_label`` and ``repos_pid`` that a law record is catalogued under."""
    return law_docs.withColumns(
        {"repo_label": law_repository(), "repos_pid": law_public_id()}
    )


def screen_laws(
    law_docs: DataFrame, repositories: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert law records to document rows without XML, marking rejects as ``unknown_repo`` or ``too_long``."""
    reason = when(~col("repo_known"), "unknown_repo").when(
        length("repos_pid") > MAX_PUBLIC_ID_LENGTH, "too_long"
    )
    resolved = with_repository(with_law_keys(law_docs), repositories).fillna(
        "", LAW_INFO_KEYS
    )
    return resolved.select(
        "repo_label",
        expr("cast(NULL AS bigint) AS dtd_id"),
        "repos_pid",
        expr("cast(NULL AS string) AS xcontent"),
        to_json(struct(*LAW_INFO_KEYS)).alias("info"),
        expr("cast(NULL AS string) AS kx"),
        lit(run_time).alias("info_modified"),
        "line_id",
        reason.alias("reason"),
    )


def first_rejected_files(screened: DataFrame) -> DataFrame:
    """Return each folder's file count and its first rejected file, ordered by file name."""
    first_rejected = expr(
        "min((file_name, file_id, reason)) FILTER (WHERE reason IS NOT NULL) AS stop"
    )
    return (
        screened.groupBy(*FOLDER)
        .agg(expr("count(*) AS files"), first_rejected)
        .selectExpr(
            *FOLDER,
            "files",
            "stop.file_id AS stop_file_id",
            "stop.file_name AS stop_file_name",
            "stop.reason",
        )
    )


def files_before_first_rejection(
    files: DataFrame, first_rejections: DataFrame
) -> DataFrame:
    """Return the files that precede their folder's first rejected file, without sorting any folder."""
    joined = files.join(
        broadcast_if_small(first_rejections.where("stop_file_id IS NOT NULL")),
        FOLDER,
        "left",
    )
    before = """stop_file_id IS NULL OR file_name < stop_file_name
                OR (file_name = stop_file_name AND file_id < stop_file_id)"""
    return joined.where(before).select(*files.columns)


def find_conflicting_public_ids(screened: DataFrame, docs: DataFrame) -> DataFrame:
    """Return public ids that appear in multiple repositories across accepted files and stored documents.

    ``texts`` counts the distinct bodies delivered under the id; 1 indicates a mirror or a move without changes.
    """
    accepted = screened.where("reason IS NULL")
    delivered = accepted.selectExpr(
        "repos_pid", "repo_label", "file_id", "unhex(md5(xcontent)) AS checksum"
    )
    return (
        delivered.unionByName(
            docs.select("repos_pid", "repo_label"), allowMissingColumns=True
        )
        .groupBy("repos_pid")
        .agg(
            expr("sort_array(collect_set(repo_label)) AS repositories"),
            expr("min(repo_label) FILTER (WHERE file_id IS NULL) AS stored_in"),
            expr("max_by(repo_label, file_id) AS last_delivered_by"),
            expr("count(file_id) AS deliveries"),
            expr("count(DISTINCT checksum) AS texts"),
        )
        .where("size(repositories) > 1")
    )


def listable_files(files: DataFrame) -> DataFrame:
    """Return files whose three path components are each 3 to 255 bytes long, with no '/' or control characters."""
    path_parts = array(*FOLDER, "file_name")
    return files.where(
        forall(
            path_parts,
            lambda part: octet_length(part).between(3, 255) & ~part.rlike(r"[/\p{Cc}]"),
        )
    )


def with_checksums(files: DataFrame) -> DataFrame:
    """Add each file's ``repos_pid``, ``size_bytes`` and ``sha256``. Null text is treated as an empty file."""
    return files.select(
        "*",
        file_public_id().alias("repos_pid"),
        expr("bigint(octet_length(coalesce(file_text, ''))) AS size_bytes"),
        expr("sha2(coalesce(file_text, ''), 256) AS sha256"),
    )


def _with_text_problem(files: DataFrame) -> DataFrame:
    problem = """CASE WHEN coalesce(file_text, '') = '' THEN 'no text'
                      WHEN NOT is_valid_utf8(file_text) THEN 'not UTF-8' END"""
    return files.withColumn("text_problem", expr(problem))


def _with_rejection_reason(parsed: DataFrame) -> DataFrame:
    with_problem = parsed.withColumn("problem", coalesce("text_problem", "xml_problem"))
    reason = "CASE WHEN text_problem = 'no text' THEN 'empty' WHEN problem IS NOT NULL THEN 'malformed' END"
    return with_problem.withColumn("reason", expr(reason))

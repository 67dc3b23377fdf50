"""Data quality checks and repairs for incoming law records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from clearshelf.functions.keys import law_public_id
from clearshelf.functions.text import empty_to_null, is_blank, null_to_empty
from clearshelf.operators.deliveries import LAW_INFO_KEYS
from clearshelf.operators.joins import broadcast_if_small

DEFAULT_LICENSE_MODE = "implicit"

# Matches the identifier after the first 'urn:lex:' in a URL: COUNTRY[;place]:TYPE:YYYY-MM-DD;CODE.
_LEX_URN = r"(?>.*?urn:lex:)(?!:)([^:;\s]*+)[^:\s]*+:(\S+):([0-9]{4})-[0-9]{2}-[0-9]{2};([^:;\s]*+)\z"
_URN_PARTS = {
    "country": "url_country",
    "doc_type": "url_type",
    "doc_year": "url_year",
    "doc_code": "url_code",
}


def fill_missing_cells(law_docs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Replace null or empty cells with their default, or null if there is none, and count them.

    Spaces and '#N/A' are not treated as missing. The default licence comes from the country's repository.
    """
    defaults = repositories.select(
        "repo_label", empty_to_null("dft_license").alias("default_license")
    )
    normalized = law_docs.withColumns(
        {
            "repo_label": expr("'lex:' || country"),
            **{name: empty_to_null(name) for name in LAW_INFO_KEYS},
        }
    )
    return normalized.join(broadcast_if_small(defaults), "repo_label", "left").select(
        "line_id",
        expr("coalesce(license, default_license) AS license"),
        coalesce("licensemode", lit(DEFAULT_LICENSE_MODE)).alias("licensemode"),
        "url_html",
        "url_pdf",
        size(F.filter(array(*LAW_INFO_KEYS), isnull)).alias("missing_cells"),
    )


def find_shared_public_ids(law_docs: DataFrame) -> DataFrame:
    """Find public ids that collide across countries, with the record that a load would keep."""
    return (
        law_docs.where(~is_blank("country"))
        .groupBy(law_public_id().alias("repos_pid"), "country")
        .agg(expr("count(*) AS held"), expr("max(line_id) AS last_line"))
        .groupBy("repos_pid")
        .agg(
            expr("sort_array(collect_list(country)) AS countries"),
            expr("sum(held) AS records"),
            expr("max_by(country, last_line) AS winning_country"),
            expr("max(last_line) AS winning_line_id"),
            expr("sum(held) - max_by(held, last_line) AS lost_records"),
        )
        .where("size(countries) > 1")
    )


def compare_with_url(law_docs: DataFrame) -> DataFrame:
    """Validate each record's country, type, year and code against the URN in its ``url_html``."""
    # URN parts contain no spaces, so one match can return all four, space-delimited. Without a URN all are empty.
    urn = split(
        regexp_replace(trim("url_html"), rf"(?s)\A(?:{_LEX_URN}|.*)", "$1 $2 $3 $4"),
        " ",
    )
    parts = {
        part: expr(f"CASE WHEN urn[2] != '' THEN urn[{i}] END")
        for i, part in enumerate(_URN_PARTS.values())
    }
    mismatches = [
        when(null_to_empty(column) != col(part), column)
        for column, part in _URN_PARTS.items()
    ]
    status = "CASE WHEN mismatches = '' THEN 'consistent' WHEN mismatches != '' THEN 'mismatch' ELSE 'no_urn' END"
    return (
        law_docs.withColumn("urn", urn)
        .withColumns(parts)
        .withColumn(
            "mismatches", when(isnotnull("url_year"), concat_ws(",", *mismatches))
        )
        .selectExpr("line_id", f"{status} AS status", *parts, "mismatches")
    )

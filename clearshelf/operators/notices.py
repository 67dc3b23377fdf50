"""Match free-text licence notices to similar notices that have a licence link, and group them into templates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    format_string,
    lit,
    regexp_replace,
    replace,
    sort_array,
    substring_index,
    trim,
    when,
)

from clearshelf.functions.licenses import license_key, mentioned_key
from clearshelf.functions.text import null_to_empty, normalize_text, split_words
from clearshelf.operators.articles import read_articles
from clearshelf.operators.joins import lookup_join
from clearshelf.operators.similarity import find_nearest_sets
from clearshelf.sources.storage import checkpoint

# The parts of a notice that vary between articles: a URL with its lead-in (such as "full terms:"),
# a copyright line with its year and holder, and any other year.
_URL_PATTERN = r"(?i)(?:\b(?:full\s+)?terms:\s*)?(?:https?://|www\.)\S++|(?<=\.)\s*+full\s+terms\s*\z"
_COPYRIGHT_LINE_PATTERN = r"(?i:copyright\s*+©?|©|\(c\))\s*+[0-9]{4}(?:[-–][0-9]{4})?,?(?:\s++[\p{Lu}&][\p{L}\p{N}&'-]*+)*+"
_YEAR_PATTERN = r"\b(?:1[5-9]|20)[0-9]{2}\b"


def extract_notices(docs: DataFrame, *fields: str) -> DataFrame:
    """Return articles whose first licence element contains a word, with ``notice``, ``link`` and extra ``fields``."""
    return read_articles(docs, "notice", "link", *fields).where(
        col("notice").rlike(r"[\p{L}\p{N}]")
    )


def match_unlinked_notices(docs: DataFrame, threshold: float) -> DataFrame:
    """Match each article with a notice but no link to the linked article with the most similar notice.

    Uses Jaccard similarity over distinct words. Notices with the same token set are compared once,
    and skip the similarity search entirely if one of them has a link.
    """
    tokens = sort_array(array_distinct(split_words("notice")))
    notices = checkpoint(
        extract_notices(docs).select(
            "doc_id", "link", array_join(tokens, " ").alias("wording")
        )
    )
    wordings = checkpoint(
        notices.groupBy("wording").agg(
            expr(
                "coalesce(min(doc_id) FILTER (WHERE link IS NOT NULL), min(doc_id)) AS set_id"
            ),
            expr("min_by(link, doc_id) FILTER (WHERE link IS NOT NULL) AS link"),
        )
    )
    token_sets = wordings.selectExpr(
        "set_id", "link IS NOT NULL AS is_candidate", "split(wording, ' ') AS tokens"
    )
    linked = wordings.where("link IS NOT NULL")
    fuzzy_matches = (
        find_nearest_sets(token_sets, threshold)
        .join(wordings.select("set_id", "wording"), "set_id")
        .join(linked.selectExpr("set_id AS match_id", "link"), "match_id")
    )
    matches = (
        linked.selectExpr("wording", "set_id", "link", "1D")
        .union(fuzzy_matches.select("wording", "match_id", "link", "similarity"))
        .toDF("wording", "match_doc_id", "match_link", "similarity")
    )
    return (
        notices.where("link IS NULL")
        .join(matches, "wording", "left")
        .drop("wording", "link")
    )


def group_into_templates(docs: DataFrame) -> DataFrame:
    """Assign a boilerplate template to each article with a notice but no link.

    A template is the notice with URLs and copyright lines removed, and years and the publisher's name
    masked. Templates are matched exactly, because one extra word, such as 'not', can change the licence.
    If linked articles use the same template, their most common licence is suggested.
    """
    notices = checkpoint(
        extract_notices(docs, "publisher").select(
            "doc_id",
            "repo_label",
            expr("link IS NULL AS unlinked"),
            substring_index(license_key("link"), "/", 1).alias("label"),
            mentioned_key("notice").alias("mentioned_key"),
            _notice_template().alias("template"),
        )
    )
    templates = (
        notices.groupBy("template", "label")
        .agg(
            expr("count(label) AS linked"),
            expr("count_if(unlinked) AS articles"),
            expr("min(doc_id) FILTER (WHERE unlinked) AS example"),
        )
        .groupBy("template")
        .agg(
            expr("sum(articles) AS template_articles"),
            expr("min(example) AS example_doc_id"),
            expr("min_by(label, (-linked, label)) AS suggested_label"),
            expr("try_divide(max(linked), sum(linked)) AS suggested_share"),
        )
        .where("template_articles > 0")
    )
    return lookup_join(notices.where("unlinked"), templates, "template").selectExpr(
        "doc_id",
        "repo_label",
        "md5(template) AS template_id",
        *templates.columns,
        "mentioned_key"
    )


def _notice_template() -> Column:
    text = regexp_replace(
        regexp_replace("notice", _URL_PATTERN, " "), _COPYRIGHT_LINE_PATTERN, " "
    )
    padded = format_string(
        " %s ", regexp_replace(normalize_text(text), _YEAR_PATTERN, "<year>")
    )
    publisher = format_string(" %s ", normalize_text(null_to_empty("publisher")))
    return trim(
        when(publisher == "  ", padded).otherwise(
            replace(padded, publisher, lit(" <publisher> "))
        )
    )

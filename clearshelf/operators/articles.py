"""Article fields extracted from XML for audits. Jobs request fields by name and get them in a single parse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    get,
    regexp_extract,
    transform,
    trim,
    upper,
)

from clearshelf.functions.keys import file_public_id
from clearshelf.functions.licenses import license_key
from clearshelf.functions.text import empty_to_null, normalize_code, to_integer
from clearshelf.functions.xpath import Selection, select_xml
from clearshelf.operators.deliveries import split_doctype

# Override per session with spark.clearshelf.namespace.xlink and spark.clearshelf.namespace.law.
DEFAULT_NAMESPACES = {
    "xlink": "http://ns.example/xlink",
    "law": "http://ns.example/law",
}

LICENSE_PATH = "//permissions/license"
LINK_PATH = f"{LICENSE_PATH}/@xlink:href"
TITLE_PATH = "//front//article-title"


class ArticleField(NamedTuple):
    """An XPath expression and the function that converts its matches to a column."""

    path: str
    read: Callable[[str], Column] = col
    output: str = "values"


def _first(values: str) -> Column:
    return get(values, 0)


def _nonempty(values: Column | str) -> Column:
    return array_remove(values, "")


ARTICLE_FIELDS = {
    "links": ArticleField(LINK_PATH, _nonempty),
    "link": ArticleField(LINK_PATH, lambda hrefs: get(_nonempty(hrefs), 0)),
    "link_key": ArticleField(
        LINK_PATH, lambda hrefs: license_key(get(_nonempty(hrefs), 0))
    ),
    "notice": ArticleField(LICENSE_PATH, _first),
    "notices": ArticleField(LICENSE_PATH),
    "stray_hrefs": ArticleField(
        f"{LICENSE_PATH}//@*[local-name()='href']", output="values_by_element"
    ),
    "issns": ArticleField(
        "//journal-meta/issn",
        lambda texts: transform(texts, lambda issn: upper(trim(issn))),
    ),
    "publisher": ArticleField("//journal-meta//publisher-name", _first),
    "doi": ArticleField(
        "//article-id[@pub-id-type='doi']",
        lambda texts: empty_to_null(normalize_code(_first(texts))),
    ),
    "cited_dois": ArticleField(
        "//ref//pub-id[@pub-id-type='doi']",
        lambda texts: _nonempty(transform(texts, normalize_code)),
    ),
    "pub_year": ArticleField(
        "//pub-date/year",
        lambda texts: regexp_extract(_first(texts), r"\A *([0-9]{4}) *\z", 1).try_cast(
            "int"
        ),
    ),
    "article_type": ArticleField("/*/@article-type", _first),
    "title": ArticleField(TITLE_PATH, _first),
    "first_page": ArticleField(
        "//article-meta/fpage", lambda texts: to_integer(_first(texts))
    ),
    "last_page": ArticleField(
        "//article-meta/lpage", lambda texts: to_integer(_first(texts))
    ),
    "abstract_count": ArticleField("//front//abstract", output="count"),
    "section_count": ArticleField("//body//sec", output="count"),
    "reference_count": ArticleField("//ref", output="count"),
}


def namespaces(spark: SparkSession) -> dict[str, str]:
    """Return the session's namespace URIs for the ``xlink`` and ``law`` prefixes."""
    return {
        prefix: spark.conf.get(f"spark.clearshelf.namespace.{prefix}", default)
        for prefix, default in DEFAULT_NAMESPACES.items()
    }


def with_article_fields(
    df: DataFrame, *fields: str, xml: str = "xcontent"
) -> DataFrame:
    """Add the requested ``ARTICLE_FIELDS`` as columns, which are null where the XML is not well-formed."""
    ns_map = namespaces(df.sparkSession)
    selections = {
        name: Selection(ARTICLE_FIELDS[name].path, ns_map, ARTICLE_FIELDS[name].output)
        for name in fields
    }
    return select_xml(df, xml, selections).withColumns(
        {name: ARTICLE_FIELDS[name].read(name) for name in fields}
    )


def read_articles(docs: DataFrame, *fields: str) -> DataFrame:
    """Return well-formed stored documents whose root element is ``article``, with the requested fields."""
    # Pre-filter to avoid parsing non-articles. This is safe because tags cannot be escaped.
    candidates = docs.where("contains(xcontent, '<article')")
    return with_article_fields(candidates, *fields).where("xml_root = 'article'")


def read_delivered_articles(files: DataFrame, *fields: str) -> DataFrame:
    """Return delivered files that contain a well-formed article, with ``repos_pid`` and the requested fields."""
    articles = with_article_fields(split_doctype(files), *fields, xml="body").where(
        "xml_root = 'article'"
    )
    return articles.withColumn("repos_pid", file_public_id())


def suspected_letters(docs: DataFrame) -> DataFrame:
    """Return articles labelled as research that have no abstract and only one or two pages."""
    fields = [
        "article_type",
        "title",
        "first_page",
        "last_page",
        "abstract_count",
        "reference_count",
    ]
    return (
        read_articles(docs, *fields)
        .withColumn("pages", expr("last_page - first_page + 1"))
        .where(
            "article_type = 'research-article' AND abstract_count = 0 AND pages IN (1, 2)"
        )
        .select("doc_id", "repos_pid", "title", "pages", "reference_count")
    )

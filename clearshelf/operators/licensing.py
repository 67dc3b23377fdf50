"""Resolve the licences of articles and laws, and detect conflicts between stated licences."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from clearshelf.functions.keys import law_key, law_repository
from clearshelf.functions.licenses import BERNE_KEY, license_key, mentioned_key
from clearshelf.functions.text import normalize_code
from clearshelf.operators.articles import read_articles, read_delivered_articles
from clearshelf.operators.joins import is_broadcastable, lookup_join, broadcast_if_small
from clearshelf.operators.ordering import first_per_key, with_run_number
from clearshelf.sources.storage import checkpoint

BERNE_TERM_YEARS = 50


def with_degree(
    df: DataFrame, degrees: DataFrame, key: str = "license_key", name: str = "degree"
) -> DataFrame:
    """Add the openness degree of the licence in column ``key``, or null if ``license_degrees`` has none for it."""
    return df.join(
        broadcast_if_small(degrees.select("license_key", "degree").toDF(key, name)),
        key,
        "left",
    )


def with_journal(articles: DataFrame, journals: DataFrame) -> DataFrame:
    """Replace ``issns`` with ``jou_id``, the first ISSN found in ``journals``, and that journal's ``journal_key``."""
    journal = struct("jou_id", license_key("jou_dft_license").alias("journal_key"))
    journal_lookup = journals.select(
        col("jou_id").alias("issn"), journal.alias("journal")
    )
    if is_broadcastable(journals):
        # Inline the known ISSNs as a literal set to avoid exploding and shuffling the articles.
        literals = ", ".join(
            f"X'{issn}'"
            for issn, in journals.select(F.hex("jou_id")).dropna().collect()
        )
        first_issn = expr(
            f"get(filter(issns, issn -> binary(issn) IN ({literals or 'NULL'})), 0)"
        )
        joined = articles.withColumn("issn", first_issn).join(
            broadcast(journal_lookup), "issn", "left"
        )
        return joined.selectExpr("* EXCEPT (issn, issns, journal)", "journal.*")
    return (
        articles.selectExpr("*", "posexplode_outer(issns) AS (place, issn)")
        # Keep the other columns only on an article's first row, so they are not duplicated per ISSN.
        .selectExpr(
            "doc_id",
            "place",
            "issn",
            "if(place > 0, NULL, struct(* EXCEPT (issns, place, issn))) AS article",
        )
        .join(journal_lookup, "issn", "left")
        .groupBy("doc_id")
        .agg(
            expr("any_value(article, true) AS article"),
            expr(
                "min_by(journal, place) FILTER (WHERE journal IS NOT NULL) AS journal"
            ),
        )
        .select("article.*", "journal.*")
    )


def resolve_article_licenses(
    docs: DataFrame, journals: DataFrame, repositories: DataFrame, *fields: str
) -> DataFrame:
    """Resolve each article's ``license_key`` and ``origin``, and include any extra ``fields``.

    The order of precedence is the article's own link (``explicit``), its ``journal``, its ``repository``,
    then the Berne Convention (``berne``). A licence stated only in prose is not explicit.
    """
    articles = read_articles(docs, "link_key", "issns", *fields)
    projected = articles.select(
        "doc_id", "repo_label", "repos_pid", "link_key", "issns", *fields
    )
    candidates = {"link_key": lit("explicit"), "journal_key": lit("journal")}
    return _coalesce_license(
        with_journal(projected, journals), repositories, candidates
    )


def resolve_law_licenses(law_docs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Resolve each law's ``license_key`` and ``origin`` from its latest record.

    The record's own licence is ``explicit`` or ``inferred``, depending on ``licensemode``. If it has none,
    fall back to the ``repository`` default, then the Berne Convention (``berne``).
    """
    records = law_docs.select(
        law_key().alias("law_key"),
        "line_id",
        law_repository().alias("repo_label"),
        "license",
        "licensemode",
    )
    laws = first_per_key(records, ["law_key"], desc("line_id")).withColumn(
        "own_key", license_key("license")
    )
    origin = when(normalize_code("licensemode") == "explicit", "explicit").otherwise(
        "inferred"
    )
    return _coalesce_license(laws, repositories, {"own_key": origin})


def repository_defaults(repositories: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each repository's ``repository_key``, and ``berne_key`` if its country signed the Berne Convention."""
    return repositories.select(
        "repo_label",
        *extra_columns,
        license_key("dft_license").alias("repository_key"),
        when(normalize_code("berne_conv") == "yes", BERNE_KEY).alias("berne_key"),
    )


def normalize_spellings(spellings: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count rows per ``source`` and ``spelling``, and map each spelling to its licence key, family and degree."""
    counts = (
        spellings.dropna().groupBy("source", "spelling").agg(expr("count(*) AS uses"))
    )
    keyed = counts.withColumn("license_key", license_key("spelling"))
    return keyed.join(broadcast_if_small(degrees), "license_key", "left").select(
        *keyed.columns, "fam_name", "degree"
    )


def check_berne_expiry(articles: DataFrame, audit_year: int) -> DataFrame:
    """Check whether the copyright term, counted from ``pub_year``, has expired for articles with origin ``berne``."""
    status = (
        when(isnull("pub_year"), "undated")
        .when(col("term_end_year") < audit_year, "expired")
        .otherwise("protected")
    )
    return (
        articles.where("origin = 'berne'")
        .select("doc_id", "repo_label", "repos_pid", "pub_year")
        .withColumn("term_end_year", col("pub_year") + BERNE_TERM_YEARS)
        .withColumn("status", status)
    )


def compare_with_journal(
    docs: DataFrame, journals: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Classify each article's own licence as the same as, more open or less open than its journal's default."""
    articles = read_articles(docs, "link_key", "issns").selectExpr(
        "doc_id", "link_key AS article_key", "issns"
    )
    scored = with_degree(
        with_journal(articles, journals), degrees, "article_key", "article_degree"
    )
    verdict = """CASE WHEN article_key = journal_key OR article_degree = journal_degree THEN 'same'
                      WHEN article_degree > journal_degree THEN 'more_open'
                      WHEN article_degree < journal_degree THEN 'less_open'
                      ELSE 'not_comparable' END AS verdict"""
    return with_degree(scored, degrees, "journal_key", "journal_degree").selectExpr(
        "doc_id",
        "jou_id",
        "article_key",
        "journal_key",
        "article_degree",
        "journal_degree",
        verdict,
    )


def recover_licenses_from_text(docs: DataFrame) -> DataFrame:
    """Recover each unlinked article's licence from the first licence URL in ``stray_hrefs``, or else its notices."""
    unlinked = read_articles(docs, "link", "stray_hrefs", "notices").where(
        "link IS NULL"
    )
    return _with_license_mentions(unlinked).selectExpr(
        "doc_id",
        "repo_label",
        """CASE WHEN in_attribute IS NOT NULL THEN 'attribute'
                WHEN in_text IS NOT NULL THEN 'text' ELSE 'none' END AS found_in""",
        "coalesce(in_attribute, in_text) AS license_key",
    )


def propose_licenses(docs: DataFrame, journals: DataFrame) -> DataFrame:
    """Propose a licence for each article without a link, and flag conflicting evidence as ``disputed``.

    A URL in the article's own ``notice`` takes precedence, then the licence that all linked
    copies of the same DOI agree on (``mirror``), then the default of its ``journal``.
    """
    parsed = read_articles(
        docs, "link", "link_key", "doi", "issns", "stray_hrefs", "notices"
    )
    notice_key = "coalesce(in_attribute, in_text) AS notice_key"
    articles = checkpoint(
        _with_license_mentions(parsed).selectExpr(
            "doc_id", "repo_label", "doi", "issns", "link", "link_key", notice_key
        )
    )
    mirrors = (
        articles.where("link_key IS NOT NULL")
        .groupBy("doi")
        .agg(
            expr(
                "CASE WHEN min(link_key) = max(link_key) THEN min(link_key) END AS mirror_key"
            )
        )
    )
    return lookup_join(
        with_journal(articles.where("link IS NULL"), journals), mirrors, "doi", "left"
    ).selectExpr(
        "doc_id",
        "repo_label",
        "coalesce(notice_key, mirror_key, journal_key) AS license_key",
        """CASE WHEN notice_key IS NOT NULL THEN 'notice' WHEN mirror_key IS NOT NULL THEN 'mirror'
                WHEN journal_key IS NOT NULL THEN 'journal' ELSE 'none' END AS evidence""",
        "size(array_distinct(array_compact(array(notice_key, mirror_key, journal_key)))) > 1 AS disputed",
    )


def find_link_conflicts(docs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Find articles with multiple licence links, and report whether the links differ in licence or degree."""
    links = (
        read_articles(docs, "links")
        .where("size(links) > 1")
        .selectExpr("doc_id", "explode(links) AS link")
        .withColumn("license_key", license_key("link"))
    )
    verdict = """CASE WHEN min_degree != max_degree THEN 'degree_conflict'
                      WHEN size(license_keys) > 1 THEN 'different_licenses' ELSE 'agree' END AS verdict"""
    return (
        with_degree(links, degrees)
        .groupBy("doc_id")
        .agg(
            expr("int(count(*)) AS links"),
            expr("sort_array(collect_set(license_key)) AS license_keys"),
            expr("min(degree) AS min_degree"),
            expr("max(degree) AS max_degree"),
        )
        .selectExpr("*", verdict)
    )


def find_mirror_conflicts(docs: DataFrame) -> DataFrame:
    """Find DOIs with multiple stored copies, and report whether the copies agree on a licence."""
    verdict = """CASE WHEN size(license_keys) > 1 THEN 'conflict' WHEN size(license_keys) = 0 THEN 'none'
                      WHEN unlicensed > 0 THEN 'incomplete' ELSE 'agree' END AS verdict"""
    return (
        read_articles(docs, "doi", "link_key")
        .where("doi IS NOT NULL")
        .groupBy("doi")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT repo_label) AS repositories"),
            expr("sort_array(collect_set(link_key)) AS license_keys"),
            expr("count_if(link_key IS NULL) AS unlicensed"),
        )
        .where("copies > 1")
        .selectExpr("*", verdict)
    )


def build_license_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an article's consecutive deliveries with the same licence."""
    deliveries = read_delivered_articles(files, "link_key").select(
        "repos_pid", "file_id", "modified_at", "link_key"
    )
    versions = (
        with_run_number(deliveries, "repos_pid", "file_id", "link_key")
        .groupBy(
            "repos_pid", expr("int(run) AS version"), expr("link_key AS license_key")
        )
        .agg(
            expr("min(file_id) AS from_file_id"),
            expr("min_by(modified_at, file_id) AS valid_from"),
            expr("count(*) AS deliveries"),
        )
    )
    version_ends = versions.where("version > 1").selectExpr(
        "repos_pid", "version - 1 AS version", "from_file_id AS to_file_id"
    )
    return versions.join(version_ends, ["repos_pid", "version"], "left").select(
        "repos_pid",
        "version",
        "license_key",
        "from_file_id",
        "to_file_id",
        "valid_from",
        "deliveries",
    )


def _with_license_mentions(articles: DataFrame) -> DataFrame:
    """Add the first licence key found in ``stray_hrefs`` (the minimum within an element) and in ``notices``."""
    per_element = transform(
        "stray_hrefs", lambda hrefs: array_min(transform(hrefs, mentioned_key))
    )
    mentions = {
        "in_attribute": per_element,
        "in_text": transform("notices", mentioned_key),
    }
    return articles.withColumns(
        {name: get(array_compact(keys), 0) for name, keys in mentions.items()}
    )


def _coalesce_license(
    df: DataFrame, repositories: DataFrame, origin_by_column: Mapping[str, Column]
) -> DataFrame:
    """Coalesce the row's licence key columns, then its repository defaults, and record the result's ``origin``."""
    candidates = {
        **origin_by_column,
        "repository_key": lit("repository"),
        "berne_key": lit("berne"),
    }
    origins = [when(isnotnull(key), origin) for key, origin in candidates.items()]
    return df.join(
        broadcast_if_small(repository_defaults(repositories)), "repo_label", "left"
    ).withColumns(
        {
            "origin": coalesce(*origins, lit("unknown")),
            "license_key": coalesce(*candidates),
        }
    )

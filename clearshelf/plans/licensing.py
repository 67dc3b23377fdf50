"""Jobs that resolve effective licences, measure openness and detect licence conflicts."""

from pyspark.sql import DataFrame, SparkSession

from clearshelf.functions.licenses import OPEN_DEGREE, license_key
from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.operators import journals, licensing, notices, openness
from clearshelf.operators.articles import read_articles
from clearshelf.operators.licensing import with_degree
from clearshelf.plans.inputs import (
    load_license_degrees,
    load_licensed_articles,
    load_licensed_laws,
    union_with_label,
)
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish


def license_normalize(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Map every raw licence string to its normalized key, family and openness degree."""
    tables = Tables(spark, data_dir)
    raw_licenses = {
        "article": read_articles(tables.spread("docs"), "link").selectExpr(
            "link AS spelling"
        ),
        "journal": tables["journals"].selectExpr("jou_dft_license AS spelling"),
        "repository": tables["repositories"].selectExpr("dft_license AS spelling"),
        "law": tables["law_docs"].selectExpr("license AS spelling"),
    }
    return licensing.normalize_spellings(
        union_with_label("source", raw_licenses), load_license_degrees(tables)
    )


def effective_license(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Resolve each article's licence, falling back to the journal, repository or Berne Convention default."""
    tables = Tables(spark, data_dir)
    articles = with_degree(load_licensed_articles(tables), load_license_degrees(tables))
    return articles.select(
        "doc_id", "repo_label", "jou_id", "origin", "license_key", "degree"
    )


def law_effective_license(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Resolve each law's licence: explicit, inferred, or the repository or Berne Convention default."""
    tables = Tables(spark, data_dir)
    laws = with_degree(load_licensed_laws(tables), load_license_degrees(tables))
    return laws.select(
        "law_key", "line_id", "repo_label", "origin", "license_key", "degree"
    )


def openness_profile(
    spark: SparkSession,
    data_dir: Folders,
    position: int = 1,
    threshold: int = OPEN_DEGREE,
) -> DataFrame:
    """Summarize openness per repository, using the degree at ``position`` in each document's licence family."""
    tables = Tables(spark, data_dir)
    columns = ["repo_label", "origin", "license_key"]
    documents_by_area = {
        "sci": load_licensed_articles(tables).select(columns),
        "law": load_licensed_laws(tables).select(columns),
    }
    documents = with_degree(
        union_with_label("area", documents_by_area),
        load_license_degrees(tables, position),
    )
    return openness.summarize_openness(documents, ["area", "repo_label"], threshold)


def license_distribution(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the articles and laws of each repository, and all journals, by licence and origin."""
    tables = Tables(spark, data_dir)
    columns = ["repo_label AS group_label", "license_key", "origin"]
    journal_defaults = tables["journals"].select(
        license_key("jou_dft_license").alias("license_key")
    )
    origin_expr = "if(license_key IS NULL, 'unknown', 'journal') AS origin"
    licenses_by_scope = {
        "article": load_licensed_articles(tables).selectExpr(*columns),
        "law": load_licensed_laws(tables).selectExpr(*columns),
        "journal": journal_defaults.selectExpr(
            "'all' AS group_label", "license_key", origin_expr
        ),
    }
    return openness.compute_license_distribution(
        union_with_label("scope", licenses_by_scope), ["scope", "group_label"]
    )


def license_coherence(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each article's own licence with its journal's default."""
    tables = Tables(spark, data_dir)
    return licensing.compare_with_journal(
        tables.spread("docs"), tables["journals"], load_license_degrees(tables)
    )


def openness_trend(
    spark: SparkSession, data_dir: Folders, threshold: int = OPEN_DEGREE
) -> DataFrame:
    """Compute each repository's share of open articles by publication year."""
    tables = Tables(spark, data_dir)
    return openness.compute_openness_trend(
        with_degree(
            load_licensed_articles(tables, "pub_year"), load_license_degrees(tables)
        ),
        threshold,
    )


def berne_term_expiry(
    spark: SparkSession, data_dir: Folders, audit_year: int = DEFAULT_RUN_TIME.year
) -> DataFrame:
    """Find articles under the Berne Convention default whose term, counted from publication, has expired."""
    return licensing.check_berne_expiry(
        load_licensed_articles(Tables(spark, data_dir), "pub_year"), audit_year
    )


def reference_openness(
    spark: SparkSession, data_dir: Folders, threshold: int = OPEN_DEGREE
) -> DataFrame:
    """Measure how much each open article depends on cited works that are not open."""
    tables = Tables(spark, data_dir)
    articles = with_degree(
        load_licensed_articles(tables, "doi", "cited_dois"),
        load_license_degrees(tables),
    )
    return openness.compute_cited_work_openness(articles, threshold)


def prose_license_recovery(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Recover licences from URLs in free text or non-standard attributes for articles without a valid link."""
    return licensing.recover_licenses_from_text(Tables(spark, data_dir).spread("docs"))


def missing_license_proposals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Propose a licence for each article without a link, from its notice, its mirrors or its journal."""
    tables = Tables(spark, data_dir)
    return licensing.propose_licenses(tables.spread("docs"), tables["journals"])


def multi_license_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find articles with multiple licence links and flag those whose links conflict."""
    tables = Tables(spark, data_dir)
    return licensing.find_link_conflicts(
        tables.spread("docs"), load_license_degrees(tables)
    )


def mirror_license_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find works stored more than once and check whether their copies declare the same licence."""
    return licensing.find_mirror_conflicts(Tables(spark, data_dir).spread("docs"))


def license_history(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build each article's history of declared licences from its deliveries. Writes ``license_history``."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        return output.write(
            "license_history",
            licensing.build_license_history(tables.spread("xml_files")),
        )


def journal_default_review(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check each journal's default licence against its articles, and propose one where it is missing."""
    tables = Tables(spark, data_dir)
    return journals.review_default_licenses(tables.spread("docs"), tables["journals"])


def journal_license_switches(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Reconstruct the periods in which each journal mostly used one licence."""
    tables = Tables(spark, data_dir)
    return journals.compute_license_periods(tables.spread("docs"), tables["journals"])


def journal_identity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group print, electronic and former ISSNs by journal, so unlisted ISSNs resolve to its default licence."""
    tables = Tables(spark, data_dir)
    return journals.group_issns(tables.spread("docs"), tables["journals"])


def license_notice_match(
    spark: SparkSession, data_dir: Folders, threshold: float = 0.7
) -> DataFrame:
    """For each article with only a free-text notice, find the most similar notice that has a licence link."""
    return notices.match_unlinked_notices(
        Tables(spark, data_dir).spread("docs"), threshold
    )


def license_notice_clusters(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Cluster the notices of unlinked articles into templates, so a curator reviews each template only once."""
    return notices.group_into_templates(Tables(spark, data_dir).spread("docs"))

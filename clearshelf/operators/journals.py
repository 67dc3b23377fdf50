"""Derive journals' actual licence usage and groups of related ISSNs from their articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag

from clearshelf.functions.licenses import license_key
from clearshelf.operators.articles import read_articles
from clearshelf.operators.graphs import connected_components
from clearshelf.operators.joins import lookup_join, broadcast_if_small
from clearshelf.operators.licensing import with_journal
from clearshelf.sources.storage import checkpoint


def review_default_licenses(docs: DataFrame, journals: DataFrame) -> DataFrame:
    """Compare each journal's listed default licence with the one its articles link to most often."""
    top_licenses = _most_common_license(_linked_articles(docs, journals), ["jou_id"])
    default_licenses = journals.select(
        "jou_id", license_key("jou_dft_license").alias("listed_key")
    )
    return default_licenses.join(top_licenses, "jou_id", "left").selectExpr(
        "jou_id",
        "listed_key",
        "coalesce(articles, 0) AS linked_articles",
        "license_key AS usual_key",
        "most / articles AS usual_share",
        """CASE WHEN license_key IS NULL THEN 'no_evidence' WHEN listed_key IS NULL THEN 'proposed'
                WHEN listed_key = license_key THEN 'confirmed' ELSE 'contradicted' END AS verdict""",
    )


def compute_license_periods(docs: DataFrame, journals: DataFrame) -> DataFrame:
    """Compute the year ranges over which each journal's most commonly linked licence stays the same."""
    dated_articles = _linked_articles(docs, journals, "pub_year").where(
        "pub_year IS NOT NULL"
    )
    # Window partitions are bounded: one row per journal and four-digit year.
    year_window = Window.partitionBy("jou_id").orderBy("pub_year")
    return (
        _most_common_license(dated_articles, ["jou_id", "pub_year"])
        .withColumn("before", lag("license_key").over(year_window))
        .withColumn("period", expr("count_if(before != license_key)").over(year_window))
        .groupBy("jou_id", "period", "license_key")
        .agg(
            expr("min(pub_year) AS from_year"),
            expr("max(pub_year) AS to_year"),
            expr("min_by(before, pub_year) AS previous_key"),
            expr("sum(articles) AS articles"),
        )
        .select(
            "jou_id", "from_year", "to_year", "license_key", "previous_key", "articles"
        )
    )


def group_issns(docs: DataFrame, journals: DataFrame) -> DataFrame:
    """Group ISSNs linked by shared articles, directly or transitively, and find each group's listed ISSN."""
    # An edge from each ISSN to its article's smallest ISSN connects them all without generating every pair.
    edges = checkpoint(
        read_articles(docs, "issns")
        .selectExpr("array_except(issns, array('')) AS issns")
        .selectExpr("issns", "array_min(issns) AS smallest")
        .selectExpr("explode(issns) AS issn", "smallest")
        .groupBy("issn", "smallest")
        .agg(expr("count(*) AS articles"))
    )
    components = connected_components(edges.select("issn", "smallest")).toDF(
        "issn", "component"
    )
    issns = (
        edges.groupBy("issn")
        .agg(expr("sum(articles) AS articles"))
        .join(components, "issn", "left")
        .withColumn("journal_key", coalesce("component", "issn"))
    )
    groups = (
        issns.join(
            broadcast_if_small(journals.selectExpr("jou_id AS issn", "jou_id")),
            "issn",
            "left",
        )
        .groupBy("journal_key")
        .agg(expr("count(*) AS group_size"), expr("min(jou_id) AS listed_jou_id"))
    )
    return lookup_join(issns, groups, "journal_key").select(
        "issn", "journal_key", "group_size", "articles", "listed_jou_id"
    )


def _linked_articles(
    docs: DataFrame, journals: DataFrame, *extra_cols: str
) -> DataFrame:
    linked = read_articles(docs, "link_key", "issns", *extra_cols).where(
        "link_key IS NOT NULL"
    )
    return with_journal(
        linked.select("doc_id", "link_key", "issns", *extra_cols), journals
    ).where("jou_id IS NOT NULL")


def _most_common_license(articles: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's most common licence key (smallest on ties), its count ``most`` and the total ``articles``."""
    license_counts = articles.groupBy(*group_cols, "link_key").agg(
        expr("count(*) AS uses")
    )
    return license_counts.groupBy(*group_cols).agg(
        expr("min_by(link_key, (-uses, link_key)) AS license_key"),
        expr("max(uses) AS most"),
        expr("sum(uses) AS articles"),
    )

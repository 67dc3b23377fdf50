"""Openness metrics for documents with a resolved licence and degree. An unknown degree is never treated as 0."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from clearshelf.operators.joins import lookup_join
from clearshelf.sources.storage import checkpoint


def summarize_openness(
    documents: DataFrame, keys: list[str], threshold: int
) -> DataFrame:
    """Compute each group's degree statistics and its share of open documents among those with a degree."""
    return (
        documents.withColumn("is_open", col("degree") >= threshold)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS documents"),
            expr("count(degree) AS scored"),
            expr("count_if(is_open) AS open_documents"),
            expr("count_if(is_open AND origin = 'explicit') AS certain_open"),
            expr("try_divide(count_if(is_open), count(degree)) AS open_share"),
            expr("min(degree) AS min_degree"),
            expr("avg(degree) AS mean_degree"),
            expr("max(degree) AS max_degree"),
        )
    )


def compute_license_distribution(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the count and share of each licence and origin per group. Unknown licences become empty strings."""
    grouped = members.fillna({"license_key": ""}).groupBy(
        *keys, "license_key", "origin"
    )
    share = col("members") / F.sum("members").over(Window.partitionBy(*keys))
    return grouped.agg(expr("count(*) AS members")).withColumn("share", share)


def compute_openness_trend(articles: DataFrame, threshold: int) -> DataFrame:
    """Compute each repository's share of open articles by ``pub_year``, with its change and cumulative share."""
    window = Window.partitionBy("repo_label").orderBy("pub_year")
    return (
        articles.where("pub_year IS NOT NULL")
        .groupBy("repo_label", "pub_year")
        .agg(
            expr("count(*) AS articles"),
            count_if(col("degree") >= threshold).alias("open_articles"),
        )
        .withColumn("open_share", expr("open_articles / articles"))
        .withColumns(
            {
                "share_change": col("open_share") - lag("open_share").over(window),
                "cumulative_share": F.sum("open_articles").over(window)
                / F.sum("articles").over(window),
            }
        )
    )


def compute_cited_work_openness(articles: DataFrame, threshold: int) -> DataFrame:
    """Count the open, closed and unknown works in each open article's ``cited_dois``.

    A work is open if any of its copies is. Copies are aggregated to one row per DOI before the join.
    """
    articles = checkpoint(
        articles.select(
            "doc_id", "doi", "cited_dois", (col("degree") >= threshold).alias("open")
        )
    )
    works = (
        articles.where("doi IS NOT NULL")
        .groupBy("doi")
        .agg(expr("bool_or(open) AS open"))
    )
    cited = articles.where("open").selectExpr(
        "doc_id", "explode_outer(array_except(cited_dois, array(doi))) AS doi"
    )
    return (
        lookup_join(cited, works, "doi", "left")
        .groupBy("doc_id")
        .agg(
            expr("count(doi) AS reference_count"),
            expr("count_if(open) AS open_refs"),
            expr("count_if(NOT open) AS closed_refs"),
            expr("count(doi) - count(open) AS unknown_refs"),
        )
        .selectExpr(
            "*", "try_divide(closed_refs, open_refs + closed_refs) AS closed_share"
        )
    )

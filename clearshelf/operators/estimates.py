"""Approximate aggregations based on mergeable sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    hll_sketch_agg,
    least,
    lit,
    percentile_approx,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from clearshelf.functions.times import utc_day
from clearshelf.operators.articles import read_articles, with_article_fields
from clearshelf.operators.citations import normalize_citations
from clearshelf.operators.joins import broadcast_if_small, tiled_join
from clearshelf.operators.ordering import top_per_group
from clearshelf.sources.storage import checkpoint

# Log2 of the sketch sizes. Both give a standard error of about 1%.
HLL_SIZE = 13
THETA_SIZE = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_SKETCHES_PER_TILE = 64


def monthly_law_sketches(citations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the citing laws per theme and UTC month (or 'undated')."""
    month = substring(utc_day("recorded_at").cast("string"), 1, 7)
    return (
        normalize_citations(citations.where("theme_id IS NOT NULL"))
        .groupBy("theme_id", coalesce(month, lit("undated")).alias("period"))
        .agg(hll_sketch_agg("law_key", HLL_SIZE).alias("sketch"))
    )


def estimate_distinct_laws(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct laws per theme, for each period and across 'all' periods.

    Sketches for the same month from multiple runs are merged, so laws are never double-counted.
    """
    return (
        sketches.selectExpr(
            "theme_id", "explode(array(period, 'all')) AS period", "sketch"
        )
        .groupBy("theme_id", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_laws"))
    )


def repository_overlap(docs: DataFrame) -> DataFrame:
    """Estimate the number of distinct DOIs in the union and intersection of each pair of repositories.

    The corpus is first aggregated to one theta sketch per repository. The report needs a row for every
    pair, so all sketches are compared pairwise with a tiled self-join.
    """
    sketches = checkpoint(
        read_articles(docs, "doi")
        .where("doi IS NOT NULL")
        .groupBy("repo_label")
        .agg(
            theta_sketch_agg("doi", THETA_SIZE).alias("works"),
            lit("doi").alias("measure"),
        )
    )
    join_sides = [
        sketches.toDF(f"repo_{side}", f"works_{side}", "measure") for side in "ab"
    ]
    union_size = theta_sketch_estimate(theta_union("works_a", "works_b", THETA_SIZE))
    intersection_size = theta_sketch_estimate(theta_intersection("works_a", "works_b"))
    return (
        tiled_join(*join_sides, "measure", _SKETCHES_PER_TILE)
        .where("repo_a < repo_b")
        .withColumn("approx_union", union_size)
        .select(
            "repo_a",
            "repo_b",
            "approx_union",
            least(intersection_size, "approx_union").alias("approx_shared"),
        )
    )


def size_quantiles(files: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 file size per repository."""
    return (
        files.selectExpr(
            "repo_label", "bigint(coalesce(octet_length(file_text), 0)) AS size"
        )
        .groupBy("repo_label")
        .agg(
            expr("count(*) AS files"),
            expr("min(size) AS min_bytes"),
            expr("max(size) AS max_bytes"),
            percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_bytes",
            "at[1] AS p90_bytes",
            "at[2] AS p99_bytes",
        )
    )


def sample_documents(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the ids of up to ``sample_size`` documents with XML per repository, using a seeded hash of the id."""
    id_hash = xxhash64(lit(seed), "doc_id").alias("lot")
    candidates = docs.where("xcontent IS NOT NULL").select(
        "repo_label", "doc_id", id_hash
    )
    return top_per_group(
        candidates, ["repo_label"], ["lot", "doc_id"], sample_size
    ).select("repo_label", "doc_id")


def license_link_rates(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the share of sampled documents with a licence link per repository. Only the sample is parsed."""
    xml_docs = docs.where("xcontent IS NOT NULL")
    sampled_docs = with_article_fields(
        xml_docs.join(
            broadcast_if_small(sample.select("doc_id")), "doc_id", "left_semi"
        ),
        "link",
    )
    sample_counts = sampled_docs.groupBy("repo_label").agg(
        expr("count(*) AS sampled"), expr("count(link) AS linked")
    )
    doc_counts = xml_docs.groupBy("repo_label").agg(expr("count(*) AS documents"))
    return doc_counts.join(sample_counts, "repo_label").selectExpr(
        "* EXCEPT (linked)", "linked / sampled AS linked_share"
    )

"""Jobs that compute approximate corpus statistics."""

from pyspark.sql import DataFrame, SparkSession

from clearshelf.operators import estimates
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish


def approx_theme_reach(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many laws cite each theme, by month and overall. Writes the mergeable ``law_sketches``."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        sketches = output.write(
            "law_sketches", estimates.monthly_law_sketches(tables["citations"])
        )
    return estimates.estimate_distinct_laws(sketches)


def approx_repository_overlap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate how many works each pair of repositories has in common."""
    return estimates.repository_overlap(Tables(spark, data_dir).spread("docs"))


def file_size_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate file size quantiles per repository, for stub detection and load capacity planning."""
    return estimates.size_quantiles(Tables(spark, data_dir)["xml_files"])


def linked_share_estimate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    size: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Estimate each repository's share of linked licences from a random sample. Writes ``sample``."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        sample = output.write(
            "sample", estimates.sample_documents(tables["docs"], size, seed)
        )
    return estimates.license_link_rates(tables.spread("docs"), sample)

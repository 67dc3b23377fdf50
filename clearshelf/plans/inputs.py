"""Shared helpers that load and prepare job inputs."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.operators.deliveries import screen_files
from clearshelf.operators.licensing import (
    resolve_article_licenses,
    resolve_law_licenses,
)
from clearshelf.operators.packages import (
    check_headers,
    declared_resources,
    read_records,
)
from clearshelf.operators.registries import license_degrees
from clearshelf.operators.rules import CACHE_GROUP, Rule, validate_rules, collect_rules
from clearshelf.sources.tables import Tables


def load_valid_rules(tables: Tables) -> DataFrame:
    """Return the XPath rules that pass validation."""
    return validate_rules(tables["xpath_rules"], tables["dtds"]).where("reason IS NULL")


def load_all_rules(tables: Tables) -> list[Rule]:
    """Collect the valid rules from all groups."""
    return collect_rules(load_valid_rules(tables))


def load_cache_rules(tables: Tables, keys: Collection[str] | None = None) -> list[Rule]:
    """Collect the rules that populate the metadata cache, optionally filtered by ``keys``."""
    rules = load_valid_rules(tables).where(col("jkey_group") == CACHE_GROUP)
    return collect_rules(rules.where(col("jkey").isin(*keys)) if keys else rules)


def load_validated_files(
    tables: Tables,
    rules: list[Rule],
    run_time: datetime = DEFAULT_RUN_TIME,
    files: DataFrame | None = None,
) -> DataFrame:
    """Validate ``files`` (all of ``xml_files`` by default) against the repository and DTD registries."""
    files = tables.spread("xml_files") if files is None else files
    return screen_files(files, tables["repositories"], tables["dtds"], rules, run_time)


def load_package_records(
    tables: Tables, paths: Collection[str] | None = None
) -> DataFrame:
    """Read records from the CSV files declared in the data packages, optionally filtered by ``paths``."""
    files = tables["package_files"]
    selected_files = (
        files if paths is None else files.where(col("file_path").isin(*paths))
    )
    return read_records(check_headers(selected_files, declared_resources(files)))


def load_license_degrees(tables: Tables, position: int = 1) -> DataFrame:
    """Return the family and openness degree of each licence key."""
    return license_degrees(tables["license_feed"], tables["license_families"], position)


def load_licensed_articles(tables: Tables, *extra_fields: str) -> DataFrame:
    """Return the stored articles with their effective licences."""
    return resolve_article_licenses(
        tables.spread("docs"), tables["journals"], tables["repositories"], *extra_fields
    )


def load_licensed_laws(tables: Tables) -> DataFrame:
    """Return the incoming laws with their effective licences."""
    return resolve_law_licenses(tables["law_docs"], tables["repositories"])


def union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, adding each one's label as a leading ``label_col``."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)

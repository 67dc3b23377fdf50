"""Write a table as a data package, and read a large package resource using its descriptor."""

import json
import re
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from clearshelf.sources.csv_files import CSV_OPTIONS, string_schema
from clearshelf.sources.schemas import DESCRIPTOR_PATH
from clearshelf.sources.storage import Location


def write_package(
    df: DataFrame, package_dir: str, name: str, master_columns: Sequence[str]
) -> None:
    """Write string columns as UTF-8 CSV files, one per task, replacing nulls with empty strings.

    The descriptor declares the files as the resources ``name-0``, ``name-1`` and so on.
    """
    spark = df.sparkSession
    df.fillna("").write.options(**CSV_OPTIONS, quoteAll="true", lineSep="\n").csv(
        f"{package_dir}/data"
    )
    file_names = Location(spark, f"{package_dir}/data").names("*.csv")
    fields = [
        {"name": column, "type": "string"}
        | ({"role": "master"} if column in master_columns else {})
        for column in df.columns
    ]
    shared_properties = {
        "mediatype": "text/csv",
        "dialect": {"lineTerminator": "\n"},
        "schema": {"fields": fields},
    }
    resources = [
        {"name": f"{name}-{index}", "path": f"data/{file_name}", **shared_properties}
        for index, file_name in enumerate(file_names)
    ]
    Location(spark, f"{package_dir}/{DESCRIPTOR_PATH}").create(
        json.dumps({"name": name, "resources": resources})
    )


def read_resource(spark: SparkSession, package_dir: str, name: str) -> DataFrame:
    """Read the resource ``name``, or its numbered parts, with its declared fields as string columns.

    The job fails if a header does not match the declared fields or a record is malformed.
    """
    descriptor = json.loads(
        Location(spark, f"{package_dir}/{DESCRIPTOR_PATH}").read_text()
    )
    name_pattern = re.compile(rf"{re.escape(name)}(?:-[0-9]+)?")
    parts = [
        part
        for part in descriptor["resources"]
        if name_pattern.fullmatch(part.get("name", ""))
    ]
    if not parts or any(".." in PurePosixPath(part["path"]).parts for part in parts):
        raise ValueError(f"{package_dir} declares no resource {name!r} within itself")
    schema = string_schema([field["name"] for field in parts[0]["schema"]["fields"]])
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST")
    line_terminator = parts[0].get("dialect", {}).get("lineTerminator")
    return reader.csv(
        [f"{package_dir}/{part['path']}" for part in parts],
        schema,
        lineSep=line_terminator,
    ).fillna("")

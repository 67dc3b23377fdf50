"""Read CSV files using Spark's built-in reader and an explicit schema."""

from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from clearshelf.functions.text import null_to_empty
from clearshelf.operators.ordering import with_global_row_number
from clearshelf.sources.schemas import (
    HEADER_ALIASES,
    ORDER_COLUMNS,
    REGISTRIES,
    SCHEMAS,
)
from clearshelf.sources.storage import checkpoint

# Quotes are escaped by doubling, quoted fields may span lines, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which the reader would drop next to a quote. U+FFFF is a Unicode noncharacter.
    "charToEscapeQuoteEscaping": "\uffff",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def string_schema(column_names: list[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_feed(
    spark: SparkSession, path: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read a table from a CSV file or directory. Return its valid records, with all columns, and its malformed ones.

    Registry files may have different headers; the files of any other table must share one. If the load order
    column is missing, records are numbered by file name and position. A licence family file may have one
    column per degree instead of ``fam_info``.
    """
    file_paths = (
        sorted(map(unquote, spark.read.text(path).inputFiles()))
        if table in REGISTRIES
        else []
    )
    dfs = [
        read_csv_records(spark, file_path).withColumnsRenamed(
            HEADER_ALIASES.get(table, {})
        )
        for file_path in file_paths or [path]
    ]
    records = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    order_column = SCHEMAS[table].names[0]
    valid_df, malformed_df = split_ragged(
        records,
        (
            order_column
            if order_column in ORDER_COLUMNS and order_column not in records.columns
            else None
        ),
    )
    if table == "license_families" and "fam_info" not in valid_df.columns:
        valid_df = valid_df.withColumn(
            "fam_info", expr("to_json(struct(* EXCEPT (fam_name)))")
        )
    return valid_df, malformed_df


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, as input for ``split_ragged``.

    Column names are lowercased, with '-' replaced by '_'. Empty fields become empty strings. Multiline CSV
    is not splittable, so each file is read by a single task. If no field contains a line break, set
    ``spark.clearshelf.csv.lineBreaks`` to false to split each file across tasks.
    """
    options = CSV_OPTIONS | {
        "multiLine": spark.conf.get("spark.clearshelf.csv.lineBreaks", "true")
    }
    header = spark.read.options(**options).csv(path).columns
    reader = spark.read.options(**options, enforceSchema="false", columnPruning="false")
    columns = [
        null_to_empty(column(name)).alias(name.lower().replace("-", "_"))
        for name in header
    ]
    source_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return reader.csv(
        path, schema=string_schema([*header, _CORRUPT_RECORD_COLUMN])
    ).select(*columns, _CORRUPT_RECORD_COLUMN, source_position.alias("_origin"))


def split_ragged(
    records: DataFrame, row_number_column: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and malformed. If ``row_number_column`` is given, number all records first."""
    records = (
        with_global_row_number(records, ["_origin"], row_number_column)
        if row_number_column
        else checkpoint(records)
    )
    malformed_df = records.where(isnotnull(_CORRUPT_RECORD_COLUMN)).select(
        "_origin.file_path", col(_CORRUPT_RECORD_COLUMN).alias("record")
    )
    return (
        records.where(isnull(_CORRUPT_RECORD_COLUMN)).drop(
            _CORRUPT_RECORD_COLUMN, "_origin"
        ),
        malformed_df,
    )


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that special characters are treated literally."""
    return col(f"`{name.replace('`', '``')}`")

"""Strict JSON parsing and JSON string encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, md5, rlike, to_json, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse exactly one JSON object into a struct or map. Return null for any other input.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To detect
    both, the text is also parsed as the first element of an array, followed by its checksum as a sentinel.
    Either defect stops the parser from reaching the sentinel, and the input cannot contain its own checksum.
    """
    checksum = md5(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), checksum, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = rlike(text, lit(r"\A\s*\{")) & (get(items, 1) == checksum)
    return when(is_single_object, from_json(text, schema, _STRICT_JSON_OPTIONS))


def json_literal(text: Column) -> Column:
    """Encode text as a quoted JSON string, preserving nulls."""
    return to_json(text.cast("variant"))

"""Natural keys for files, laws and repositories. Null parts are treated as empty, and nothing is trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    regexp_replace,
    substring_index,
)


def file_public_id() -> Column:
    """Return ``file_name`` with every '.xml' removed, ignoring case."""
    return regexp_replace("file_name", r"(?i)\.xml", "")


def law_public_id() -> Column:
    """Build the ``doc_type:doc_year:doc_code`` ID, which is not unique across countries."""
    return _concat_key_parts("doc_type", "doc_year", "doc_code")


def law_repository() -> Column:
    """Build the label of the law repository for ``country``."""
    return _concat_key_parts(lit("lex"), "country")


def law_key(country: Column | str = "country") -> Column:
    """Build the ``country:doc_type:doc_year:doc_code`` key, which is unique across countries."""
    return _concat_key_parts(country, "doc_type", "doc_year", "doc_code")


def jurisdiction_country() -> Column:
    """Extract the country from a ``country;region;town`` jurisdiction."""
    return substring_index("jurisdiction", ";", 1)


def _concat_key_parts(*parts: Column | str) -> Column:
    return array_join(array(*parts), ":", "")

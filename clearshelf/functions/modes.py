"""The eight output modes for reducing XPath matches to a single string.

A mode code is a bitmask of three flags: ``coalesce`` (1) returns '' when nothing matches, ``json`` (2)
JSON-encodes the result, and ``all`` (4) concatenates all matches instead of taking the first.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_join, get, lit

from clearshelf.functions.json_text import json_literal
from clearshelf.functions.text import null_to_empty

COALESCE, JSON, ALL = 1, 2, 4
MODES = range(8)

_MODE_NAME = re.compile(r"(?: first|( all))?( json)?( coalesce)?")


def mode_code(mode: int | str) -> int:
    """Return a mode's numeric code. Names have the form ``[first|all] [json] [coalesce]``; unknown names map to 0."""
    if isinstance(mode, int):
        return mode
    match = _MODE_NAME.fullmatch(" " + mode.strip(" ").lower())
    return (
        sum(flag for flag, group in zip((ALL, JSON, COALESCE), match.groups()) if group)
        if match
        else 0
    )


def plain_value(matches: Column | str, code: int) -> Column:
    """Reduce an array of matches to an unquoted string. Return null for an unknown mode code."""
    if code not in MODES:
        return lit(None).cast("string")
    if code & ALL:
        return array_join(matches, "")
    first_match = get(matches, 0)
    return null_to_empty(first_match) if code & COALESCE else first_match


def formatted_value(matches: Column | str, mode: int | str) -> Column:
    """Reduce an array of matches to a string, JSON-encoded if the mode has the ``json`` flag."""
    code = mode_code(mode)
    value = plain_value(matches, code)
    return json_literal(value) if code & JSON else value

"""Text helpers shared by all jobs. Trimming removes only U+0020, and no Unicode normalisation is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null or empty after trimming."""
    return null_to_empty(trim(text)) == ""


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a curated code for comparison."""
    return lower(trim(text))


def to_integer(text: Column | str) -> Column:
    """Parse an optional sign and one to nine ASCII digits, ignoring surrounding spaces. Return null otherwise."""
    return regexp_extract(text, r"\A *([+-]?[0-9]{1,9}) *\z", 1).try_cast("int")


def normalize_text(text: Column | str) -> Column:
    """Normalise text to lowercase words (runs of letters or digits) separated by single spaces."""
    return normalize_code(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def split_words(text: Column | str) -> Column:
    """Split text into an array of normalised words, which is empty if there are none."""
    return array_remove(split(normalize_text(text), " "), "")


def split_sentences(text: Column | str) -> Column:
    """Split after each '.', '!' or '?' followed by whitespace and a capital or uncased letter, keeping all text."""
    return split(text, r"(?<=[.!?])(?=\s++[\p{Lu}\p{Lo}])")


def word_ngrams(normalized_text: Column | str, n: int | Column) -> Column:
    """Extract all word n-grams, including overlapping ones, from the output of ``normalize_text``."""
    repeat_count = (lit(n) - 1).cast("string")
    pattern = concat(lit(r"\G(?=(\S++(?: \S++){"), repeat_count, lit(r"}+))\S++ ?"))
    return regexp_extract_all(normalized_text, pattern, 1)

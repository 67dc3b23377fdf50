"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "bb": "sch ung keit ach ö ü ver ge ein zu lich pf tz ber".split(),
    "cc": "é eau oi ment que ai è ou tion elle eux ç ré".split(),
    "dd": "ко ст на пр ов ени ть ш ж ы ра ли".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "x",
    "X",
    "É",
    "é",
    "a\x00b",
    "😀 😀",
    "▁",
    "12 34",
    "a b",
    "\r\n\r\n",
]

# Column names that collide with those the operators create, or that need escaping.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred key count content kept keep_id row_key row node size copies target block shard digest "
    "payload original position component cell bucket words quality weight n_tokens _draw _range a.b c`d"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", lowercase_ascii(text))


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["", generate_text(rng, 1), generate_text(rng, 2)])
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns, in at most three partitions."""
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)

"""Build a tokenized training mix from raw documents: filter by quality, deduplicate, mix sources, tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the input columns, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from clearshelf.llm.exact_dedup import drop_exact_duplicates
from clearshelf.llm.mixing import apply_mix, plan_mix
from clearshelf.llm.near_dedup import drop_near_duplicates
from clearshelf.llm.pieces import load_vocabulary
from clearshelf.llm.quality import drop_low_quality, train_quality_model
from clearshelf.llm.queries import SOURCE_WEIGHTS, read_table, tokenize_documents
from clearshelf.sources.storage import create_folder
from clearshelf.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``. Keep all if none are labeled."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table("labels", spark, sf_dir))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster at 80% five-word shingle similarity. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Null is treated as its own source."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify the decode round trip. Null text yields no tokens."""
    return tokenize_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenized result.

    Each stage's output is written as Parquet under a new directory (a work directory by default)
    and read back by the next stage.
    """
    docs = read_table("documents", spark, sf_dir)
    output = Tables(spark, create_folder(spark, output_dir))
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs

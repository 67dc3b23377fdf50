"""Queries that run each operator on a full stored table: ``documents`` (with ``labels``) or ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, lit, sequence

from clearshelf.llm.documents import text_or_empty
from clearshelf.llm.exact_dedup import exact_duplicates
from clearshelf.llm.language import identify_language, train_language_model
from clearshelf.llm.mixing import Weights, plan_mix
from clearshelf.llm.near_dedup import near_duplicates
from clearshelf.llm.ngram_model import score_texts, train_ngram_model
from clearshelf.llm.pieces import Vocabulary, encode_and_decode, load_vocabulary
from clearshelf.llm.quality import score_quality, train_quality_model
from clearshelf.llm.suffix_dedup import remove_repeats
from clearshelf.llm.warc import read_archives, resolve_revisits, write_archives
from clearshelf.sources.storage import checkpoint
from clearshelf.sources.tables import Folders, Tables

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(name: str, spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Read all columns of the named Parquet table."""
    return Tables(spark, data_dir).written(name)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check per row. Null text is treated as empty."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    encoded = texts.withColumn("coded", encode_and_decode("text", vocabulary)).select(
        "doc_id", "text", "coded.*"
    )
    checks = [
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded = binary(text) AS lossless",
    ]
    return encoded.selectExpr(
        "doc_id", "ids AS token_ids", "bigint(size(ids)) AS n_tokens", *checks
    )


def language_id(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table("documents", spark, data_dir)
    fold = held_out(3, 1)
    return identify_language(docs, train_language_model(docs.where(~fold))).select(
        "doc_id", fold, "lang_pred", "score"
    )


def suffix_dedup(
    spark: SparkSession, data_dir: Folders, min_length: int = 50
) -> DataFrame:
    """Count the bytes each document duplicates from earlier documents, and hash the remaining content."""
    return remove_repeats(
        read_table("documents", spark, data_dir), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_classifier(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Train on four fifths of the labels and score the quality of every document."""
    docs = read_table("documents", spark, data_dir)
    fold = held_out(5, 0)
    model = train_quality_model(
        docs, read_table("labels", spark, data_dir).where(~fold)
    )
    return score_quality(docs, model).select("doc_id", fold, "score", "predicted")


def warc_revisits(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to payload-deduplicated WARC archives, then read back each page's record metadata."""
    archive_dir = write_archives(read_table("pages", spark, data_dir), output_dir)
    records = resolve_revisits(
        checkpoint(read_archives(spark, archive_dir, payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: Folders, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they decode to the original text."""
    return tokenize_documents(
        read_table("documents", spark, data_dir), load_vocabulary(model_path)
    )


def source_mix(
    spark: SparkSession,
    data_dir: Folders,
    weights: Weights = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Plan a corpus-sized weighted mix of sources, repeating each source at most three times."""
    plan = plan_mix(read_table("documents", spark, data_dir), weights, seed=seed)
    exploded = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_dedup(
    spark: SparkSession, data_dir: Folders, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicates(read_table("documents", spark, data_dir), index_dir).drop(
        "row_key"
    )


def minhash_dedup(
    spark: SparkSession,
    data_dir: Folders,
    shingle_words: int = 2,
    similarity: float = 0.8,
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_duplicates(
        read_table("documents", spark, data_dir), shingle_words, similarity
    ).drop("row_key")


def lm_scoring(
    spark: SparkSession, data_dir: Folders, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Train a Kneser-Ney model on nine tenths of the documents and score every document."""
    docs = read_table("documents", spark, data_dir)
    fold = held_out(10, 0)
    model = train_ngram_model(docs.where(~fold), order, model_dir)
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        fold,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )

"""Classifiers that predict missing licences, article types and citation rules.

All are weighted naive Bayes models. A model is a DataFrame containing every label and term, and rows
are scored by joining to it, so nothing is collected to the driver and results do not depend on partitioning.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    col,
    exp,
    expr,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sqrt,
    substring_index,
    to_json,
    unhex,
    when,
)

from clearshelf.functions.licenses import license_key
from clearshelf.functions.text import (
    empty_to_null,
    normalize_code,
    is_blank,
    normalize_text,
    word_ngrams,
    split_words,
)
from clearshelf.operators.articles import read_articles
from clearshelf.operators.citations import RULES, deduplicate_citations
from clearshelf.operators.joins import (
    lookup_join,
    broadcast_if_small,
    hot_key_lookup_join,
)
from clearshelf.operators.notices import extract_notices
from clearshelf.sources.storage import checkpoint

# Labelled rows whose id is a multiple of this value are held out to measure accuracy.
HOLD_OUT_EVERY = 5

# Pseudo-count added to each term and distributed across labels by their priors. It down-weights names and
# numbers that a few rows share by chance, while terms with many examples keep their full weight.
CONFIDENCE_SMOOTHING = 1

# Sums use fixed-point integers because floating-point sums depend on row order.
_FIXED_POINT_SCALE = 1e9

# Number of per-label sums packed into one row for the shuffle.
LABELS_PER_BLOCK = 8


def split(id_column: str, label_column: str = "label") -> Column:
    """Assign each row to a split: ``predict`` if it is unlabelled, otherwise ``test`` or ``train``."""
    is_test = col(id_column) % HOLD_OUT_EVERY == 0
    return (
        when(isnull(label_column), "predict")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split")
    )


def wording_terms() -> Column:
    """Tokenize a quoted passage's ``wording`` into distinct words."""
    return array_distinct(array_remove(F.split("wording", " "), ""))


def with_notice_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct unigrams and bigrams of ``notice``."""
    terms = array_union(wording_terms(), word_ngrams("wording", 2))
    return (
        df.withColumn("wording", normalize_text("notice"))
        .withColumn("terms", terms)
        .drop("wording")
    )


def notice_examples(docs: DataFrame) -> DataFrame:
    """Build examples from notices, labelled by the unversioned licence link. House licences share one label."""
    label = regexp_replace(
        substring_index(license_key("link"), "/", 1), r"(?s)\Ahouse-.*", "house"
    )
    labelled = with_notice_terms(extract_notices(docs)).withColumn("label", label)
    return labelled.select("doc_id", "label", split("doc_id"), "terms")


def article_examples(docs: DataFrame) -> DataFrame:
    """Build examples labelled by article type, with title words and document structure as features."""
    fields = [
        "article_type",
        "title",
        "first_page",
        "last_page",
        "abstract_count",
        "section_count",
        "reference_count",
    ]
    terms = """array_union(coalesce(title, array()), array(
        concat_ws(' ', 'opens with', get(title, 0)),
        concat_ws(' ', 'page band', floor(2 * log2(last_page - first_page + 1))),
        concat_ws(' ', 'reference band', floor(2 * log2(reference_count + 1))),
        concat_ws(' ', 'has abstract', abstract_count > 0),
        concat_ws(' ', 'has sections', section_count > 0)
    )) AS terms"""
    return (
        read_articles(docs, *fields)
        .withColumns(
            {
                "label": empty_to_null(normalize_code("article_type")),
                "title": split_words("title"),
            }
        )
        .select("doc_id", "label", split("doc_id"), expr(terms))
    )


def extract_passages(citations: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated citations that quote a passage, with ``wording`` and the given normalized columns."""
    passages = deduplicate_citations(
        citations.where(~is_blank("citation_text")), "citation_text", *columns
    )
    return passages.withColumn("wording", normalize_text("citation_text")).drop(
        "citation_text"
    )


def rule_examples(citations: DataFrame) -> DataFrame:
    """Build examples from quoted passages, labelled obligatory or voluntary where a curator assigned a rule."""
    labelled = extract_passages(citations, "rule").withColumn(
        "label", when(col("rule").isin(RULES), col("rule"))
    )
    return labelled.select(
        "citation_id", "label", split("citation_id"), wording_terms().alias("terms")
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on rows of distinct ``terms`` and a ``label``, returning a ``weight`` per observed term-label pair.

    Each term is weighted by the KL divergence of its label distribution from the overall label distribution.
    The empty term never occurs in text. It maps to the majority label, the fallback when no other term is known.
    """
    label_counts = examples.groupBy("label").agg(expr("count(*) AS rows"))
    priors = label_counts.select(
        "label", (col("rows") / label_counts.agg(F.sum("rows")).scalar()).alias("prior")
    )
    term_counts = (
        examples.selectExpr("label", "explode_outer(terms) AS term")
        .groupBy("label", "term")
        .count()
        .dropna()
    )
    fallback = label_counts.selectExpr("min_by(label, (-rows, label))", "''", "0L")
    ordered_window = Window.partitionBy("term").orderBy("label")
    term_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pseudo_count = CONFIDENCE_SMOOTHING * col("prior")
    term_total = F.sum("count").over(term_window)
    lift = log1p(col("count") / pseudo_count)
    divergence = F.sum((col("count") + pseudo_count) * lift).over(term_window) / (
        term_total + CONFIDENCE_SMOOTHING
    ) - log1p(term_total / CONFIDENCE_SMOOTHING)
    weight = F.round(lift * divergence * _FIXED_POINT_SCALE).cast("bigint")
    return lookup_join(term_counts.union(fallback), priors, "label").select(
        "term", "label", "prior", weight.alias("weight")
    )


def predict(model: DataFrame, df: DataFrame, **extra_models: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``, both null if the model is empty. Reads ``df`` twice.

    Naive Bayes treats correlated terms as independent evidence, which makes it overconfident. The summed weights
    are therefore divided by the square root of the number of terms. Identical term arrays are scored only once.
    Any ``extra_models`` are applied in the same pass, each adding a prediction column named after its keyword.
    """
    models = {"predicted": model, **extra_models}
    weights = reduce(
        DataFrame.unionByName,
        [model_df.withColumn("model", lit(name)) for name, model_df in models.items()],
    )
    keyed = df.withColumn("_key", unhex(md5(to_json("terms"))))
    term_sets = checkpoint(keyed.select("_key", "terms").distinct())
    scores = (
        _sum_label_weights(term_sets, weights)
        .withColumn(
            "score", log("prior") + col("weight") / _FIXED_POINT_SCALE / sqrt("size")
        )
        .withColumn("best", F.max("score").over(Window.partitionBy("_key", "model")))
    )

    def sum_fixed_point(value: Column) -> Column:
        return (
            F.sum(F.round(value * _FIXED_POINT_SCALE).cast("bigint"))
            / _FIXED_POINT_SCALE
        )

    def get_model_value(name: str, column: str) -> Column:
        return F.max(when(col("model") == name, col(column)))

    # Labels with no matching terms contribute only their priors.
    normalizer = sum_fixed_point(expr("exp(score - best)")) + greatest(
        1 - sum_fixed_point(col("prior")), lit(0)
    ) * exp(-F.max("best"))
    predictions = (
        scores.groupBy("_key", "model")
        .agg(
            expr("min_by(label, (-score, label)) AS winner"),
            (1 / normalizer).alias("share"),
        )
        .groupBy("_key")
        .agg(
            *[get_model_value(name, "winner").alias(name) for name in models],
            get_model_value("predicted", "share").alias("confidence"),
        )
    )
    return lookup_join(keyed, predictions, "_key", "left").drop("_key")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy and the baseline of always predicting the majority training label."""
    label_counts = (
        predictions.where("label IS NOT NULL")
        .groupBy("label")
        .agg(
            expr("count_if(split = 'train') AS trained"),
            expr("count_if(split = 'test') AS tested"),
            expr("count_if(split = 'test' AND predicted = label) AS right"),
        )
    )
    return label_counts.selectExpr(
        "coalesce(sum(trained), 0) AS train_rows",
        "coalesce(sum(tested), 0) AS test_rows",
        "try_divide(sum(right), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, (-trained, label)), sum(tested)) AS baseline_accuracy",
    )


def _sum_label_weights(term_sets: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum ``weight`` per term set, model and label with a matching term. The result is partitioned by term set.

    Labels are packed into blocks so that the shuffle carries one row per block instead of one per label.
    """
    indexed = (
        weights.select("model", "label", "prior")
        .distinct()
        .withColumn("at", monotonically_increasing_id())
    )
    block_exprs = [
        f"at DIV {LABELS_PER_BLOCK} AS block",
        f"int(at % {LABELS_PER_BLOCK}) AS slot",
    ]
    labels = checkpoint(indexed.selectExpr("* EXCEPT (at)", *block_exprs))
    slot_weights = weights.join(broadcast_if_small(labels), ["model", "label"]).select(
        "term", "block", "slot", "weight"
    )
    terms = term_sets.selectExpr(
        "_key",
        "greatest(size(terms), 1) AS size",
        "explode(array_append(terms, '')) AS term",
    )
    slot_sums = [
        F.sum(when(col("slot") == slot, col("weight")))
        for slot in range(LABELS_PER_BLOCK)
    ]
    return (
        hot_key_lookup_join(terms, slot_weights, "term", rows_per_key=labels.count())
        .groupBy("_key", "size", "block")
        .agg(array(*slot_sums).alias("sums"))
        .repartition("_key")
        .selectExpr("_key", "size", "block", "posexplode(sums) AS (slot, weight)")
        .where("weight IS NOT NULL")
        .join(broadcast_if_small(labels), ["block", "slot"])
    )

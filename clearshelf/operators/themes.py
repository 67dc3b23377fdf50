"""Theme detection in text by label matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, lit, when

from clearshelf.functions.text import normalize_text, word_ngrams
from clearshelf.operators.classifiers import extract_passages, split, wording_terms
from clearshelf.operators.joins import lookup_join, salted_join, bloom_filter_join
from clearshelf.sources.storage import checkpoint

# Pseudo-counts, in passages: the weight of a word in a theme's label, and smoothing for unseen data.
_LABEL_WEIGHT = 2
_SMOOTHING = 2


def normalize_labels(themes: DataFrame) -> DataFrame:
    """Add ``phrase``, the label's words lower-cased and single-spaced, and drop themes whose label has no words."""
    return themes.withColumn("phrase", normalize_text("theme_label")).where(
        "phrase != ''"
    )


def find_label_candidates(
    texts: DataFrame, keys: list[str], labels: DataFrame
) -> DataFrame:
    """Find n-grams in each text's ``wording`` with the same prefix and word count as a label.

    Returns ``keys``, ``phrase``, its ``length`` and its word offset ``at``, so an equi-join on ``phrase`` finds
    every mention. Only prefixes of up to two words are looked up at each position, so the cost does not scale with
    the number or length of labels. Those that match no label are filtered out before the shuffle.
    ``texts`` is scanned twice.
    """
    prefixes = labels.selectExpr(
        "substring_index(phrase, ' ', 2) AS opening",
        "size(split(phrase, ' ')) AS length",
    )
    has_unigram_labels = prefixes.agg(expr("min(length) = 1")).scalar()
    bigrams = word_ngrams("wording", 2)
    ngrams = when(
        has_unigram_labels, array(bigrams, F.split("wording", " "))
    ).otherwise(array(bigrams))
    text_ngrams = texts.select(*keys, ngrams.alias("runs")).selectExpr(
        *keys, "explode_outer(runs) AS run"
    )
    spans = (
        bloom_filter_join(
            text_ngrams.selectExpr(*keys, "posexplode(run) AS (at, opening)"),
            prefixes.distinct(),
            ["opening"],
        )
        .groupBy(*keys)
        .agg(expr("collect_list((at, length)) AS spans"))
    )
    return (
        texts.join(spans, keys)
        .selectExpr(*keys, "split(wording, ' ') AS words", "spans")
        .selectExpr(*keys, "words", "inline(spans)")
        .where("at + length <= size(words)")
        .selectExpr(
            *keys,
            "at",
            "length",
            "array_join(slice(words, at + 1, length), ' ') AS phrase"
        )
    )


def suggest_themes(citations: DataFrame, themes: DataFrame) -> DataFrame:
    """Suggest a theme for passages without a valid theme id, and for a 20% holdout of the rest.

    A passage that contains a label is assigned that theme. The longest label takes precedence, then the
    most cited theme with that label. Other passages are assigned the theme of their most predictive word,
    estimated from the labels and from training passages that do not contain their theme's label.
    """
    known_themes = themes.select(
        "theme_id",
        expr("theme_id AS true_theme_id"),
        normalize_text("theme_label").alias("label"),
    )
    passages = checkpoint(
        salted_join(
            extract_passages(citations, "theme_id"), known_themes, "theme_id", "left"
        )
        .withColumn(
            "spells_label",
            expr("coalesce(contains(wording, nullif(label, '')), false)"),
        )
        .select(
            "citation_id",
            split("citation_id", "true_theme_id"),
            "true_theme_id",
            "spells_label",
            "wording",
        )
    )
    training = passages.where("split = 'train'").withColumnRenamed(
        "true_theme_id", "theme_id"
    )
    to_predict = passages.where("split != 'train'")
    predictions = _predict_themes(
        to_predict.select("citation_id", "wording"), training, themes
    )
    return to_predict.join(predictions, "citation_id", "left").selectExpr(
        "citation_id",
        "split",
        "true_theme_id",
        "best.theme_id AS suggested_theme_id",
        "best.confidence",
    )


def _predict_themes(
    passages: DataFrame, training: DataFrame, themes: DataFrame
) -> DataFrame:
    theme_counts = training.groupBy("theme_id").agg(expr("count(*) AS uses"))
    weight = (coalesce("uses", lit(0)) + _LABEL_WEIGHT).alias("weight")
    labels = checkpoint(
        normalize_labels(themes)
        .join(theme_counts, "theme_id", "left")
        .select("theme_id", "phrase", weight)
    )
    label_matches = checkpoint(
        _select_best_theme(
            find_label_candidates(passages, ["citation_id"], labels), labels, doubt=0
        )
    )
    implicit_mentions = training.where("NOT spells_label").selectExpr(
        "theme_id", "wording", "1L AS weight"
    )
    term = explode(wording_terms()).alias("phrase")
    term_weights = implicit_mentions.union(labels).select("theme_id", term, "weight")
    unmatched = passages.join(label_matches, "citation_id", "left_anti").select(
        "citation_id", term, expr("1 AS length")
    )
    return label_matches.union(_select_best_theme(unmatched, term_weights, _SMOOTHING))


def _select_best_theme(
    phrases: DataFrame, phrase_weights: DataFrame, doubt: int
) -> DataFrame:
    """Select the best theme per citation, ranked by phrase length and then confidence.

    Each phrase maps to its highest-weighted theme. Confidence is that theme's share of the phrase's
    total weight, with ``doubt`` added to the denominator as a smoothing term.
    """
    best_by_phrase = (
        phrase_weights.groupBy("phrase", "theme_id")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("phrase")
        .agg(
            expr("min_by(theme_id, (-weight, theme_id)) AS theme_id"),
            (F.max("weight") / (F.sum("weight") + doubt)).alias("confidence"),
        )
    )
    best_theme = expr(
        "min_by((theme_id, confidence), (-length, -confidence, theme_id)) AS best"
    )
    return (
        lookup_join(phrases, best_by_phrase, "phrase")
        .groupBy("citation_id")
        .agg(best_theme)
    )

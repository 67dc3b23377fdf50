"""Analyze the full texts of laws for theme mentions, citations, citation mechanisms and obligations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from clearshelf.functions.text import (
    normalize_text,
    split_sentences,
    word_ngrams,
    split_words,
)
from clearshelf.functions.xpath import Selection, select_xml
from clearshelf.operators.articles import namespaces
from clearshelf.operators.citations import MECHANISMS, RULES, openness_votes
from clearshelf.operators.classifiers import (
    extract_passages,
    predict,
    train,
    wording_terms,
)
from clearshelf.operators.joins import (
    lookup_join,
    broadcast_if_small,
    split_by_bloom_filter,
    bloom_filter_join,
)
from clearshelf.operators.themes import find_label_candidates, normalize_labels
from clearshelf.session import run_concurrently
from clearshelf.sources.storage import checkpoint

# Texts come from several tables with independent ids, so the key includes the source.
TEXT_KEY = ["source", "doc_id"]

# The mechanisms of citations that name no theme.
UNNAMED_CITATION_TYPES = ["vague", "cite-class"]

# N-gram thresholds apply to each n-gram's own occurrences in curated passages, regardless of corpus size.
# Among n-grams with at least MIN_CUE_OCCURRENCES, every trigram is a citation formula, and an n-gram of up to
# three words is a cue if at least MIN_CUE_SHARE of its occurrences are in citations that name no theme.
CUE_NGRAM_SIZE = 3
MIN_CUE_OCCURRENCES = 3
MIN_CUE_SHARE = 0.7

_PARAGRAPH_KEY = [*TEXT_KEY, "paragraph"]
_SENTENCE_KEY = [*_PARAGRAPH_KEY, "sentence"]
_ORIGIN_COLUMNS = ["repo_label", "repos_pid"]


def parse_laws(texts: DataFrame) -> DataFrame:
    """Parse each text's XML into ``paragraphs`` and their ``sections``, setting ``reason`` if it is not a valid law."""
    ns_map = namespaces(texts.sparkSession)
    selections = {
        "paragraphs": Selection("//law:p", ns_map),
        "sections": Selection("//law:p", ns_map, "parents"),
    }
    reason = (
        when(F.expr("coalesce(xcontent, '') = ''"), "empty")
        .when(isnotnull("xml_problem"), "malformed")
        .when(col("xml_root") != f"{{{ns_map['law']}}}act", "not_a_law")
    )
    parsed = select_xml(texts, "xcontent", selections).withColumns(
        {"problem": col("xml_problem"), "reason": reason}
    )
    return parsed.select(
        *TEXT_KEY, "repo_label", "repos_pid", *selections, "problem", "reason"
    )


def filter_law_candidates(docs: DataFrame) -> DataFrame:
    """Return stored documents that may be law texts. XML tags cannot be escaped, so the rest need no parsing."""
    candidates = docs.where("contains(xcontent, '<act') OR contains(xcontent, ':act')")
    return candidates.selectExpr(
        "'docs' AS source", "doc_id", "repo_label", "repos_pid", "xcontent"
    )


def split_paragraphs(laws: DataFrame) -> DataFrame:
    """Explode each valid law into one row per paragraph, with its ``text``, ``section`` and 1-based number."""
    return (
        laws.where("reason IS NULL")
        .selectExpr(
            *TEXT_KEY,
            "repo_label",
            "repos_pid",
            "posexplode(arrays_zip(paragraphs, sections)) AS (at, p)",
        )
        .selectExpr(
            "* EXCEPT (at, p)",
            "at + 1 AS paragraph",
            "p.sections AS section",
            "p.paragraphs AS text",
        )
    )


def count_theme_mentions(paragraphs: DataFrame, themes: DataFrame) -> DataFrame:
    """Count label mentions per law text and theme, and record the first paragraph that contains one."""
    labels = normalize_labels(themes).select("theme_id", "phrase")
    return (
        find_label_candidates(
            checkpoint(_normalize_paragraphs(paragraphs)), _PARAGRAPH_KEY, labels
        )
        .groupBy(*TEXT_KEY, "phrase")
        .agg(
            F.expr("count(*) AS mentions"), F.expr("min(paragraph) AS first_paragraph")
        )
        .join(labels, "phrase")
        .select(*TEXT_KEY, "theme_id", "mentions", "first_paragraph")
    )


def extract_citations(
    paragraphs: DataFrame, themes: DataFrame, citations: DataFrame
) -> DataFrame:
    """Extract citation records from law texts, one per sentence and named theme.

    A sentence that names no theme still counts as a ``vague`` or ``cite-class`` citation if it contains two
    citation formulas and a cue n-gram. The formulas, cues and the mechanism and rule classifiers are all
    learned from the curated passages, so no language-specific wording is hard-coded. ``paragraphs`` is
    scanned several times, so it should be materialized.
    """
    labels = normalize_labels(themes).select("phrase", "theme_id", "theme_label")
    curated = checkpoint(extract_passages(citations, "rule", "mechanism")).withColumn(
        "terms", wording_terms()
    )

    def train_model(column: str, codes: list[str]) -> DataFrame:
        return checkpoint(
            train(
                curated.where(col(column).isin(codes)).select(
                    "terms", col(column).alias("label")
                )
            )
        )

    citing_sentences, mechanism_model, rule_model = run_concurrently(
        paragraphs.sparkSession,
        lambda: checkpoint(
            _filter_citing_sentences(
                checkpoint(_split_sentences(paragraphs, labels)), curated
            )
        ),
        lambda: train_model("mechanism", MECHANISMS),
        lambda: train_model("rule", RULES),
    )
    citing_sentences = _classify(
        rule_model, citing_sentences, mechanism=mechanism_model
    )
    return lookup_join(
        citing_sentences.withColumn("phrase", explode_outer("phrases")),
        labels,
        "phrase",
        "left",
    ).selectExpr(
        *_SENTENCE_KEY,
        "repo_label",
        "repos_pid",
        "text AS citation_text",
        "theme_id",
        "theme_label",
        """CASE WHEN theme_id IS NULL THEN if(mechanism = 'cite-class', mechanism, 'vague')
                WHEN mechanism IN ('cite-label', 'copy-attach') THEN mechanism
                ELSE 'cite' END AS citation_mechanism""",
        "predicted AS citation_rule",
        "confidence AS rule_confidence",
    )


def classify_laws(
    laws: DataFrame,
    licenses: DataFrame,
    extracted: DataFrame,
    citations: DataFrame,
    threshold: int,
) -> DataFrame:
    """Assign each law a verdict from its repository's ``license_key`` and ``degree`` and its extracted citations.

    A theme is closed if more curated citations mark it closed than open. An open law is ``incoherent`` if it
    mandates a closed theme, and is flagged for ``review`` if it has an obligation that names no theme.
    """
    closed = (
        openness_votes(citations)
        .where("no_votes > yes_votes")
        .selectExpr("theme_id", "true AS closed")
    )
    metrics = {
        "named_themes": "count(theme_id)",
        "closed_themes": "count_if(closed)",
        "binding_closed": "count_if(closed AND duties > 0)",
        "unresolved": "sum(if(theme_id IS NULL, duties, 0))",
    }
    cited = extracted.groupBy(*TEXT_KEY, "theme_id").agg(
        F.expr("count_if(citation_rule = 'obligation') AS duties")
    )
    by_law = lookup_join(cited, closed, "theme_id", "left").groupBy(*TEXT_KEY)
    verdict = (
        when(isnull("degree"), "unknown")
        .when(col("degree") < threshold, "not_open")
        .when(col("binding_closed") > 0, "incoherent")
        .when(col("unresolved") > 0, "review")
        .otherwise("coherent")
    )
    return (
        laws.join(broadcast_if_small(licenses), "repo_label", "left")
        .join(
            by_law.agg(*[F.expr(expr).alias(name) for name, expr in metrics.items()]),
            TEXT_KEY,
            "left",
        )
        .fillna(0, list(metrics))
        .select(
            *TEXT_KEY,
            "repo_label",
            "license_key",
            "degree",
            *metrics,
            verdict.alias("verdict"),
        )
    )


def _normalize_paragraphs(paragraphs: DataFrame) -> DataFrame:
    return paragraphs.select(*_PARAGRAPH_KEY, normalize_text("text").alias("wording"))


def _split_sentences(paragraphs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``sentence``, numbered from 1, with its ``text`` and matched labels as ``phrases``.

    Labels are matched against whole paragraphs, so a full stop inside a label ("St. Mary Code") is not a
    sentence boundary. Paragraphs without a label are split without a shuffle, unless they have a duplicate
    key, in which case they are numbered together.
    """
    candidates = find_label_candidates(
        _normalize_paragraphs(paragraphs), _PARAGRAPH_KEY, labels
    )
    mentions = checkpoint(
        lookup_join(candidates, labels.select("phrase"), "phrase", "left_semi")
    )
    duplicates = paragraphs.groupBy(*_PARAGRAPH_KEY).count().where("count > 1")
    key = struct(*_PARAGRAPH_KEY)
    simple, to_merge = split_by_bloom_filter(
        paragraphs, key, mentions.select(key.alias("key")).union(duplicates.select(key))
    )
    numbered = _split_sentence_fragments(simple).selectExpr(
        "* EXCEPT (piece)", "piece + 1 AS sentence", "array() AS phrases"
    )
    sentences = _merge_sentence_fragments(
        _split_sentence_fragments(to_merge), mentions
    ).unionByName(numbered)
    return sentences.withColumn("text", btrim("text", lit(" \t\r\n")))


def _split_sentence_fragments(paragraphs: DataFrame) -> DataFrame:
    return paragraphs.select(
        *_PARAGRAPH_KEY,
        *_ORIGIN_COLUMNS,
        posexplode(split_sentences("text")).alias("piece", "text"),
    )


def _merge_sentence_fragments(fragments: DataFrame, mentions: DataFrame) -> DataFrame:
    """Merge fragments into sentences with their ``phrases``, rejoining any split that falls inside a label."""
    paragraph_window = Window.partitionBy(*_PARAGRAPH_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    word_offset = F.sum("size").over(paragraph_window.orderBy("piece")) - col("size")
    running_window = paragraph_window.orderBy("at", asc_nulls_last("piece"))
    inside_label = coalesce(
        F.max(F.expr("at + length")).over(running_window) > col("at"), lit(False)
    )
    text = F.expr("listagg(text, '') WITHIN GROUP (ORDER BY piece) AS text")
    return (
        fragments.withColumn("size", size(split_words("text")))
        .unionByName(mentions, allowMissingColumns=True)
        .withColumn("at", coalesce("at", word_offset))
        .withColumn("opens", isnotnull("piece") & ~inside_label)
        .withColumn("sentence", count_if("opens").over(running_window).cast("int"))
        .groupBy(*_SENTENCE_KEY)
        .agg(
            *[F.max(name).alias(name) for name in _ORIGIN_COLUMNS],
            text,
            F.expr("collect_set(phrase) AS phrases"),
        )
    )


def _filter_citing_sentences(sentences: DataFrame, curated: DataFrame) -> DataFrame:
    """Keep sentences that name a theme or are worded like the curated passages that name none."""
    unnamed_count = count_if(col("mechanism").isin(UNNAMED_CITATION_TYPES))
    is_formula = size(split("run", " ")) == CUE_NGRAM_SIZE
    ngrams = checkpoint(
        curated.select("mechanism", _explode_ngrams())
        .groupBy("run")
        .agg(
            F.expr("count(*) AS uses"),
            (unnamed_count >= MIN_CUE_SHARE * count("mechanism")).alias("is_cue"),
        )
        .where((col("uses") >= MIN_CUE_OCCURRENCES) & (col("is_cue") | is_formula))
        .drop("uses")
    )
    # Filter on cues first because they are more selective than formulas.
    cue_matches = checkpoint(
        _filter_by_ngrams(
            sentences.where("size(phrases) = 0"), ngrams.where("is_cue"), at_least=1
        )
    )
    return sentences.where("size(phrases) > 0").unionByName(
        _filter_by_ngrams(cue_matches, ngrams.where(is_formula), at_least=2)
    )


def _filter_by_ngrams(
    sentences: DataFrame, ngrams: DataFrame, at_least: int
) -> DataFrame:
    """Keep sentences that contain ``at_least`` or more distinct n-grams from ``ngrams``."""
    exploded = sentences.withColumn("wording", normalize_text("text")).select(
        *_SENTENCE_KEY, _explode_ngrams()
    )
    counts = (
        bloom_filter_join(exploded, ngrams.select("run"), ["run"])
        .groupBy(*_SENTENCE_KEY)
        .count()
    )
    return bloom_filter_join(
        sentences,
        checkpoint(counts.where(col("count") >= at_least).drop("count")),
        _SENTENCE_KEY,
    )


def _classify(
    model: DataFrame, sentences: DataFrame, **extra_models: DataFrame
) -> DataFrame:
    """Add each model's predictions to the sentences. Terms are dropped because they are as large as the text."""
    with_terms = sentences.withColumn("wording", normalize_text("text")).withColumn(
        "terms", wording_terms()
    )
    return predict(model, with_terms, **extra_models).drop("wording", "terms")


def _explode_ngrams() -> Column:
    ngrams = concat(
        *[word_ngrams("wording", length) for length in range(1, CUE_NGRAM_SIZE + 1)]
    )
    return explode(array_distinct(ngrams)).alias("run")

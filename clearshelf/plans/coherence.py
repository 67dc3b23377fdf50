"""Coherence jobs that check whether open laws depend on closed material, directly or transitively."""

from pyspark.sql import DataFrame, SparkSession

from clearshelf.functions.licenses import OPEN_DEGREE
from clearshelf.operators import citations, law_texts
from clearshelf.operators.implied_licenses import infer_implied_licenses
from clearshelf.operators.licensing import with_degree
from clearshelf.plans.inputs import load_license_degrees, load_licensed_laws
from clearshelf.sources.storage import checkpoint
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish


def citation_coherence(
    spark: SparkSession, data_dir: Folders, threshold: int = OPEN_DEGREE
) -> DataFrame:
    """Find open laws that require the use of closed material."""
    tables = Tables(spark, data_dir)
    laws = with_degree(load_licensed_laws(tables), load_license_degrees(tables))
    return citations.law_coherence(laws, tables.spread("citations"), threshold)


def theme_usage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the laws that cite each theme, by rule and mechanism, including uncited themes."""
    tables = Tables(spark, data_dir)
    return citations.usage_by_theme(tables["themes"], tables.spread("citations"))


def jurisdiction_coherence(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Roll up closed-theme dependencies from towns to regions and countries."""
    return citations.roll_up_jurisdictions(Tables(spark, data_dir).spread("citations"))


def top_closed_themes(
    spark: SparkSession, data_dir: Folders, limit: int = 10
) -> DataFrame:
    """Rank each country's closed themes by dependent laws, and count the laws that opening each would unblock."""
    tables = Tables(spark, data_dir)
    return citations.most_binding_themes(tables["citations"], tables["themes"], limit)


def theme_openness_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the themes that some citations record as open and others as closed."""
    return citations.disputed_themes(Tables(spark, data_dir).spread("citations"))


def theme_cocitation(
    spark: SparkSession, data_dir: Folders, min_laws: int = 3
) -> DataFrame:
    """Find pairs of themes that are required by the same laws and would have to be opened together."""
    return citations.themes_required_together(
        Tables(spark, data_dir)["citations"], min_laws
    )


def transitive_coherence(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find laws that depend on a closed theme only transitively, through mandatory citations of other laws."""
    tables = Tables(spark, data_dir)
    return citations.inherited_blocks(tables["citations"], tables["themes"])


def law_influence_rank(
    spark: SparkSession, data_dir: Folders, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank laws by their influence in the citation graph to prioritise openness checks."""
    tables = Tables(spark, data_dir)
    return citations.influence(
        tables["citations"], tables["themes"], iterations, damping
    )


def law_theme_mentions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find mentions of known themes in the full text of stored laws."""
    tables = Tables(spark, data_dir)
    paragraphs = law_texts.split_paragraphs(
        law_texts.parse_laws(law_texts.filter_law_candidates(tables.spread("docs")))
    )
    return law_texts.count_theme_mentions(paragraphs, tables["themes"]).drop("source")


def law_citation_extraction(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract citations (passage, theme, mechanism and rule) from law texts, including vague citations."""
    tables = Tables(spark, data_dir)
    paragraphs = checkpoint(law_texts.split_paragraphs(_laws(tables)))
    return law_texts.extract_citations(
        paragraphs, tables["themes"], tables.spread("citations")
    )


def implied_license_inference(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Infer the public licence of each country's official texts from its laws, with supporting passages."""
    tables = Tables(spark, data_dir)
    paragraphs = law_texts.split_paragraphs(_laws(tables))
    return infer_implied_licenses(
        paragraphs, tables["repositories"], tables["license_feed"]
    )


def law_text_audit(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    threshold: int = OPEN_DEGREE,
) -> DataFrame:
    """Classify each full law text by whether it is open and whether it requires closed material.

    Writes ``verdicts``, the supporting ``license_passages`` and ``extracted_citations``, the parsed ``laws``,
    and ``quarantine`` for texts that cannot be parsed.
    """
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        laws, _ = output.write_screened("laws", _laws(tables))
        paragraphs = law_texts.split_paragraphs(laws)
        passages, extracted_citations = output.write_all(
            license_passages=infer_implied_licenses(
                paragraphs, tables["repositories"], tables["license_feed"]
            ),
            extracted_citations=law_texts.extract_citations(
                paragraphs, tables["themes"], tables.spread("citations")
            ),
        ).values()
        licenses = checkpoint(
            with_degree(
                passages.select("repo_label", "license_key").distinct(),
                load_license_degrees(tables),
            )
        )
        return output.write(
            "verdicts",
            law_texts.classify_laws(
                laws, licenses, extracted_citations, tables["citations"], threshold
            ),
        )


def _laws(tables: Tables) -> DataFrame:
    """Parse law texts from the stored documents and from the ``law_texts`` table, if it exists."""
    texts = law_texts.filter_law_candidates(tables.spread("docs"))
    if "law_texts" in tables:
        texts = texts.unionByName(
            tables.spread("law_texts").selectExpr("'law_texts' AS source", "*")
        )
    return law_texts.parse_laws(texts)

"""Citation analysis: which laws depend on which closed themes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    when,
)

from clearshelf.functions.keys import jurisdiction_country, law_key
from clearshelf.functions.text import normalize_code, is_blank
from clearshelf.operators.graphs import shortest_distances, page_rank
from clearshelf.operators.joins import lookup_join, salted_join
from clearshelf.operators.ordering import top_per_group
from clearshelf.operators.similarity import find_frequent_pairs
from clearshelf.sources.storage import checkpoint

# Codes that curators assign to citations.
RULES = ["obligation", "voluntary"]
MECHANISMS = ["cite", "cite-label", "cite-class", "copy-attach", "vague"]


def normalize_citations(citations: DataFrame) -> DataFrame:
    """Add the citing ``country`` and ``law_key``, normalized ``rule``, ``mechanism`` and ``vote``, and ``blocks``.

    A citation is blocking if it is obligatory and records its theme as closed.
    """
    columns = {
        "country": jurisdiction_country(),
        "law_key": law_key(jurisdiction_country()),
        "rule": normalize_code("citation_rule"),
        "mechanism": normalize_code("citation_mechanism"),
        "vote": normalize_code("is_open"),
    }
    return citations.withColumns(columns).withColumn(
        "blocks", expr("rule <=> 'obligation' AND vote <=> 'no'")
    )


def deduplicate_citations(citations: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``citation_id`` and the given normalized columns. Rows sharing an id are duplicates."""
    return normalize_citations(citations).select("citation_id", *columns).distinct()


def law_coherence(laws: DataFrame, citations: DataFrame, threshold: int) -> DataFrame:
    """Classify laws by openness ``degree`` and citations. An open law with a blocking citation is incoherent."""
    counts = (
        deduplicate_citations(citations, "law_key", "blocks", "theme_id")
        .groupBy("law_key")
        .agg(
            expr("count(*) AS citations"),
            expr("count_if(blocks) AS blocking"),
            expr("count(DISTINCT CASE WHEN blocks THEN theme_id END) AS closed_themes"),
        )
    )
    verdict = (
        when(isnull("degree"), "unknown")
        .when(col("degree") < threshold, "not_open")
        .otherwise(expr("if(blocking > 0, 'incoherent', 'coherent')"))
    )
    joined = laws.select("law_key", "degree").join(counts, "law_key", "left")
    return joined.fillna(0, ["citations", "blocking", "closed_themes"]).withColumn(
        "verdict", verdict
    )


def usage_by_theme(themes: DataFrame, citations: DataFrame) -> DataFrame:
    """Count the distinct laws citing each theme, by rule and by mechanism. Uncited themes are included."""
    column_by_code = {code: "rule" for code in RULES} | {
        code: "mechanism" for code in MECHANISMS
    }
    flags = {
        f"{code.replace('-', '_')}_laws": col(column) == code
        for code, column in column_by_code.items()
    }
    counts = (
        deduplicate_citations(
            citations.where("theme_id IS NOT NULL"),
            "theme_id",
            "law_key",
            "rule",
            "mechanism",
        )
        .groupBy("theme_id", "law_key")
        .agg(
            expr("count(*) AS citations"),
            *[bool_or(flag).alias(name) for name, flag in flags.items()],
        )
        .groupBy("theme_id")
        .agg(
            expr("sum(citations) AS citations"),
            expr("count(*) AS laws"),
            *[count_if(name).alias(name) for name in flags],
        )
    )
    return (
        themes.select("theme_id", "theme_label")
        .join(counts, "theme_id", "left")
        .fillna(0)
    )


def roll_up_jurisdictions(citations: DataFrame) -> DataFrame:
    """Count citations, laws and blocked laws at each level of the ``country;region;town`` hierarchy."""
    return (
        deduplicate_citations(
            citations.where(~is_blank("jurisdiction")),
            "jurisdiction",
            "law_key",
            "blocks",
        )
        .selectExpr(
            "*", "explode(sequence(1, size(split(jurisdiction, ';')))) AS level"
        )
        .groupBy(
            expr("substring_index(jurisdiction, ';', level) AS path"),
            "level",
            "law_key",
        )
        .agg(expr("count(*) AS citations"), expr("bool_or(blocks) AS blocked"))
        .groupBy("path", "level")
        .agg(
            expr("sum(citations) AS citations"),
            expr("count(*) AS laws"),
            expr("count_if(blocked) AS blocked_laws"),
        )
        .selectExpr("*", "blocked_laws / laws AS blocked_share")
    )


def most_binding_themes(
    citations: DataFrame, themes: DataFrame, limit: int
) -> DataFrame:
    """Return the closed themes that block the most laws per country, also counting laws that only that theme blocks."""
    blocking = (
        normalize_citations(citations)
        .where("blocks")
        .select("country", "law_key", "theme_id")
        .distinct()
    )
    single_cause_flags = blocking.groupBy("law_key").agg(
        expr(
            "count(theme_id) = count(*) AND min(theme_id) = max(theme_id) AS one_cause"
        )
    )
    counts = (
        lookup_join(
            blocking.where(isnotnull("theme_id") & ~is_blank("country")),
            single_cause_flags,
            "law_key",
        )
        .groupBy("country", "theme_id")
        .agg(
            expr("count(*) AS blocked_laws"), expr("count_if(one_cause) AS freed_laws")
        )
    )
    top_themes = top_per_group(
        counts, ["country"], [desc("blocked_laws"), "theme_id"], limit
    )
    return top_themes.join(
        themes.select("theme_id", "theme_label"), "theme_id", "left"
    ).selectExpr(
        "country",
        "position AS rank",
        "theme_id",
        "theme_label",
        "blocked_laws",
        "freed_laws",
    )


def openness_votes(citations: DataFrame) -> DataFrame:
    """Count the citations that record each theme as open and as closed, and keep the ``latest`` vote."""
    return (
        deduplicate_citations(citations, "theme_id", "vote", "recorded_at")
        .where("theme_id IS NOT NULL AND vote IN ('yes', 'no')")
        .groupBy("theme_id")
        .agg(
            expr("count_if(vote = 'yes') AS yes_votes"),
            expr("count_if(vote = 'no') AS no_votes"),
            expr("max((recorded_at, citation_id, vote)) AS latest"),
        )
    )


def disputed_themes(citations: DataFrame) -> DataFrame:
    """Return themes that some citations record as open and others as closed, with the latest vote."""
    return (
        openness_votes(citations)
        .where("yes_votes > 0 AND no_votes > 0")
        .selectExpr(
            "* EXCEPT (latest)",
            "CASE sign(yes_votes - no_votes) WHEN 1 THEN 'yes' WHEN -1 THEN 'no' ELSE 'tie' END AS majority",
            "least(yes_votes, no_votes) / (yes_votes + no_votes) AS minority_share",
            "latest.vote AS latest_vote",
            "latest.citation_id AS latest_citation_id",
        )
    )


def themes_required_together(citations: DataFrame, min_laws: int) -> DataFrame:
    """Return pairs of themes that are both obligatory in at least ``min_laws`` of the same laws."""
    obligations = normalize_citations(citations).where(
        "rule = 'obligation' AND theme_id IS NOT NULL"
    )
    pairs = find_frequent_pairs(obligations.select("law_key", "theme_id"), min_laws)
    theme_pairs = pairs.toDF("theme_a", "theme_b", "shared_laws", "laws_a", "laws_b")
    return theme_pairs.selectExpr(
        "*", "shared_laws / (laws_a + laws_b - shared_laws) AS overlap"
    )


def inherited_blocks(citations: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each citing law's shortest distance to a blocked law via obligatory citations, and the first hop."""
    normalized = normalize_citations(citations)
    laws = checkpoint(
        normalized.groupBy("law_key").agg(expr("bool_or(blocks) AS blocked"))
    )
    edges = checkpoint(_law_links(normalized.where("rule = 'obligation'"), themes))
    # Only cited laws can be intermediate nodes on a path; all others are resolved with one final hop.
    cited_laws = edges.selectExpr("cited_law AS law_key").distinct()
    distances = shortest_distances(
        lookup_join(edges, cited_laws, "law_key", "left_semi"),
        laws.where("blocked")
        .join(cited_laws, "law_key", "left_semi")
        .select("law_key"),
    )
    first_hops = (
        salted_join(edges, distances.toDF("cited_law", "steps"), "cited_law")
        .groupBy("law_key")
        .agg(expr("min((steps, cited_law)) AS via"))
    )
    return laws.join(first_hops, "law_key", "left").selectExpr(
        "law_key",
        "int(if(blocked, 0, via.steps + 1)) AS distance",
        "CASE WHEN blocked THEN 'direct' WHEN via IS NULL THEN 'clear' ELSE 'inherited' END AS verdict",
        "CASE WHEN NOT blocked THEN via.cited_law END AS via_law",
    )


def influence(
    citations: DataFrame, themes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank for the laws that cite or are cited by another law."""
    ranks = page_rank(
        _law_links(normalize_citations(citations), themes), iterations, damping
    )
    return ranks.toDF("law_key", "score", "cited_by", "cites")


def _law_links(citations: DataFrame, themes: DataFrame) -> DataFrame:
    """Return the distinct edges from each law to the laws it cites as themes, excluding self-citations."""
    laws = themes.selectExpr("theme_id", "law_key AS cited_law")
    edges = salted_join(
        citations.select("citation_id", "law_key", "theme_id"),
        laws.dropna(),
        "theme_id",
    )
    return edges.where("law_key != cited_law").select("law_key", "cited_law").distinct()

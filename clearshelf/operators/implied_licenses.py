"""Infer the licence that a country's laws imply for its official texts, with the supporting passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    last,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from clearshelf.functions.planning import optimizer_barrier
from clearshelf.functions.text import normalize_text, split_sentences
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.law_texts import TEXT_KEY
from clearshelf.operators.licensing import repository_defaults
from clearshelf.operators.registries import latest_licenses_by_key
from clearshelf.sources.storage import checkpoint

# Licence families that a law can imply, from most restrictive to most permissive.
FAMILIES = ["berne", "by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by", "zero"]

# Patterns match lower-cased English words. The first two detect a mention and an exclusion of official texts.
OFFICIAL_TEXTS_PATTERN = (
    r"\b(?:official (?:texts?|documents?|acts|enactments?|publications?|works)|public sector information"
    r"|texts? of (?:\w+ ){0,4}(?:laws|treaties|statutes|decrees|regulations)|legislative texts?"
    r"|(?:laws|statutes) (?:and |or )?(?:decrees|regulations|ordinances)"
    r"|(?:edicts?|works?) of (?:the )?government|government works|judicial decisions|court judge?ments)\b"
)
EXCLUSION_PATTERN = rf"\b(?:except(?: for)?|other than|save|excluding|unlike|apart from|not) (?:the )?{OFFICIAL_TEXTS_PATTERN}"

# Statements that a work is in the public domain, is protected, or may be reused.
_REUSE_PATTERN = r"(?:re ?us|reproduc|cop(?:y\b|ying|ie)|(?:re)?distribut|republi)\w*"
PUBLIC_DOMAIN_PATTERN = r"(?:public domain|(?:excluded|exempt|free) (?:from|of) (?:\w+ )?(?:copyright|protection))"
PROTECTED_PATTERN = (
    r"(?:(?:protected by|covered by|subject to|eligible for|enjoys?|carry|carries|the object of) (?:\w+ )?"
    r"(?:copyright|protection)|copyright (?:\w+ ){0,3}(?:subsist|exist|extend|appl[yi]|vest|cover|protect)\w*"
    r"|no copyright)"
)
PERMISSION_PATTERN = rf"(?:may|can|cannot|(?:allowed|permitted|free|entitled) to) (?:\w+ ){{0,4}}{_REUSE_PATTERN}"
OBLIGATION_PATTERN = (
    rf"(?:shall|must|(?:is|are) not to) (?:\w+ ){{0,4}}{_REUSE_PATTERN}"
)
PROHIBITION_PATTERN = (
    r"\b(?:prohibited|forbidden|unlawful|illegal|an offence|an infringement)\b"
)
RIGHTS_RESERVED_PATTERN = (
    r"\b(?:rights (?:\w+ ){0,12}reserved|reserves (?:\w+ ){0,2}rights|(?:exclusive|sole) rights?"
    r"|(?:outside|from|out of) the public domain)\b"
)
# Qualifiers that cancel a grant in the same clause.
QUALIFIER_PATTERN = (
    r"\Aonly\b|\b(?:(?:only|solely|exclusively) (?:by|upon|after)|(?:in|under|by) no|by nobody|years? after"
    r"|(?:on|upon|against) payment|for a fee)\b"
)
NEGATION_PATTERN = (
    r"\b(?:not|no|never|nor|neither|none|nothing|nobody|cannot|\w+n t|ceased?|ceases)\b"
)
UNPROTECTED_PATTERN = (
    rf"(?:\A(?:no|neither) (?:\w+ ){{0,12}}|{NEGATION_PATTERN} (?:be |being |to be |longer )?){PROTECTED_PATTERN}"
    rf"|\bno copyright|\bcopyright (?:\w+ )?{NEGATION_PATTERN} (?:longer )?(?:subsist|exist|extend|appl|vest|cover|protect)"
)

# Phrases that require or waive consent.
CONSENT_PATTERN = r"\b(?:consent\w*|permission|authori[sz](?:ation|ed)|approv(?:al|ed)|licen[cs]e from|leave of|royalt\w+)\b"
NO_CONSENT_NEEDED_PATTERN = (
    rf"(?:\bno (?:\w+ )?{CONSENT_PATTERN} (?:\w+ ){{1,2}}(?:needed|required|necessary)"
    rf"|{CONSENT_PATTERN} (?:is not|shall not be) (?:needed|required|necessary)"
    rf"|\b(?:not (?:need|require)|(?:needs?|requires?) no) (?:\w+ ){{0,2}}{CONSENT_PATTERN})"
)
WITHOUT_CONSENT_PATTERN = rf"\bwithout (?:\w+ ){{0,4}}{CONSENT_PATTERN}"

# Clause boundaries, and the start of a clause that continues with the same subject.
_CONTINUATION_PATTERN = r"(?:(?:they|it|these|anyone|nobody) )?(?:may|can|cannot|shall|must|is|are|do|does|remain)\b"
CLAUSE_BOUNDARY_PATTERN = (
    rf" (?:but|however|yet|whereas|although|provided|so long as|if|unless|(?:and|so)(?= {_CONTINUATION_PATTERN})) "
    rf"| (?=nor {_CONTINUATION_PATTERN})"
)

# List item markers, matched against the raw text before normalization.
LIST_MARKER_PATTERN = (
    r"\A\s*(?:\(?\w{1,4}\)|(?:\d+|[A-Za-z]|[IVXL]+)(?:\.|\s*[-–—])\s|[-–—•*]|\p{Ll})"
)

# Patterns for the four standard licence conditions.
_FORBIDDEN_PATTERN = r"(?:not|no|nor|never|prohibited|forbidden|barred)"
_ATTRIBUTION_PATTERN = r"(?:acknowledg|indicat|cit|nam|credit|stat|mention|giv|quot)(?:e[dns]?|s|ing|ion|e?ment)?"
CONDITION_PATTERNS = {
    "by": rf"\b(?:attribut\w+|(?:source|author) (?:\w+ ){{0,6}}{_ATTRIBUTION_PATTERN}|{_ATTRIBUTION_PATTERN} (?:\w+ ){{0,2}}(?:source|author))\b",
    "nc": rf"\b(?:non ?commercial|{_FORBIDDEN_PATTERN} (?:\w+ ){{0,5}}(?:commercial\w*|for profit|sold))\b",
    "nd": rf"\b(?:unaltered|unchanged|(?:{_FORBIDDEN_PATTERN}|without) (?:\w+ ){{0,3}}(?:alter|modif|adapt)\w*)\b",
    "sa": r"\b(?:under the same (?:terms|licen[cs]e|conditions)|share ?alike)\b",
}


def extract_reuse_passages(paragraphs: DataFrame) -> DataFrame:
    """Extract the law passages that govern reuse of official texts, each with its implied licence family.

    Grants and reservations count only in clauses about official texts. Conditions count anywhere in the passage.
    A reservation of rights or a consent requirement overrides any grant in the same passage.
    """
    clause_predicates = {"granted": _grants_reuse, "reserved": _reserves_rights}
    family_sql = """CASE WHEN reserved OR (granted AND needs_consent) THEN 'berne'
                     WHEN NOT granted THEN NULL
                     WHEN NOT (by OR nc OR nd OR sa) THEN 'zero'
                     ELSE 'by' || if(nc, '-nc', '') || if(nd, '-nd', if(sa, '-sa', '')) END"""
    return (
        _extract_official_text_passages(paragraphs)
        .withColumns(
            {
                name: exists("clauses", predicate)
                for name, predicate in clause_predicates.items()
            }
        )
        .withColumn("wording", normalize_text("passage"))
        .withColumns(
            {
                condition: col("wording").rlike(pattern)
                for condition, pattern in CONDITION_PATTERNS.items()
            }
        )
        .withColumn("needs_consent", _needs_consent(col("wording")))
        .select(
            "repo_label",
            optimizer_barrier(expr(family_sql)).alias("fam_name"),
            *TEXT_KEY,
            "repos_pid",
            "paragraph",
            "passage",
        )
        .where("fam_name IS NOT NULL")
    )


def infer_implied_licenses(
    paragraphs: DataFrame, repositories: DataFrame, license_feed: DataFrame
) -> DataFrame:
    """Infer, for each law repository, the public licence that its country's laws apply to official texts.

    The family implied by the most laws is selected, with ties going to the stricter one, and each of its passages
    yields one row. Duplicates of a law count once. ``agreement`` is the family's share of the laws that govern
    reuse. A country with no such laws gets one row with a null passage, and ``basis`` indicates whether it
    falls back to the repository default or the Berne Convention.
    """
    licenses = latest_licenses_by_key(license_feed)
    evidence = checkpoint(extract_reuse_passages(paragraphs))
    # A family's public licence is the latest version of the licence with the same name.
    public_licenses = (
        licenses.where("substring_index(license_key, '/', 1) = fam_name")
        .groupBy("fam_name")
        .agg(
            expr("max(license_key) AS license_key"),
            expr("max_by(lic_name, license_key) AS lic_name"),
        )
    )
    repo_families = _resolve_implied_licenses(evidence, repositories, licenses)
    repo_licenses = checkpoint(
        repo_families.join(broadcast_if_small(public_licenses), "fam_name", "left")
    )
    supporting_passages = evidence.join(repo_licenses, ["repo_label", "fam_name"])
    result = supporting_passages.unionByName(
        repo_licenses.where("basis != 'law_text'"), allowMissingColumns=True
    )
    return result.select(
        *repo_families.columns,
        "license_key",
        "lic_name",
        *TEXT_KEY,
        "paragraph",
        "passage",
    )


def _extract_official_text_passages(paragraphs: DataFrame) -> DataFrame:
    """Extract each ``passage`` that mentions official texts, with the ``clauses`` that refer to them.

    A paragraph ending in a colon is a list lead-in. If it mentions official texts, the items are its conditions
    and belong to its passage. If an item mentions them, the lead-in applies to that item.
    """
    paragraph_window = Window.partitionBy(*TEXT_KEY).orderBy("paragraph")
    lead_in = when(col("text").rlike(r":\s*\z"), struct("paragraph", "section", "text"))
    is_item = expr("section = lead.section") | col("text").rlike(LIST_MARKER_PATTERN)
    last_non_item = F.max(when(~is_item, col("paragraph")).otherwise(0)).over(
        paragraph_window
    )
    relevant_paragraphs = (
        paragraphs.withColumn(
            "lead", last(lead_in, ignorenulls=True).over(paragraph_window)
        )
        .withColumn("lead", when(last_non_item < col("lead.paragraph"), col("lead")))
        .withColumn(
            "opening",
            normalize_text(try_element_at(split_sentences("lead.text"), lit(-1))),
        )
        .withColumn(
            "is_condition",
            coalesce(_mentions_official_texts(col("opening")), lit(False)),
        )
        .where(col("is_condition") | _mentions_official_texts(normalize_text("text")))
    )
    # An item that is a standalone sentence does not complete the lead-in.
    completes_lead_in = ~col("is_condition") & ~normalize_text("text").rlike(
        f"{OFFICIAL_TEXTS_PATTERN} {_CONTINUATION_PATTERN}"
    )
    first_paragraph = expr("if(is_condition, lead.paragraph, paragraph) AS first")
    passages = relevant_paragraphs.groupBy(
        *TEXT_KEY, "repo_label", "repos_pid", first_paragraph
    ).agg(
        expr("listagg(text, ' ') WITHIN GROUP (ORDER BY paragraph) AS text"),
        F.max(when(completes_lead_in, struct("lead.text", "opening"))).alias("lead"),
    )
    body_clauses = flatten(
        transform(split_sentences("text"), _extract_official_text_clauses)
    )
    clauses = concat(
        body_clauses, coalesce(split("lead.opening", CLAUSE_BOUNDARY_PATTERN), array())
    )
    with_passage = passages.withColumn("passage", concat_ws(" ", "lead.text", "text"))
    return with_passage.withColumn(
        "clauses", optimizer_barrier(clauses)
    ).withColumnRenamed("first", "paragraph")


def _mentions_official_texts(wording: Column) -> Column:
    return wording.rlike(OFFICIAL_TEXTS_PATTERN) & ~wording.rlike(EXCLUSION_PATTERN)


def _extract_official_text_clauses(sentence: Column) -> Column:
    clauses = split(normalize_text(sentence), CLAUSE_BOUNDARY_PATTERN)
    matching_clauses = F.filter(clauses, _mentions_official_texts)
    continuations = F.filter(
        clauses, lambda clause: clause.rlike(rf"\A(?:nor )?{_CONTINUATION_PATTERN}")
    )
    return concat(
        matching_clauses,
        when(_mentions_official_texts(clauses[0]), continuations).otherwise(array()),
    )


def _count_negations(clause: Column, pattern: str) -> Column:
    """Count negations in a clause up to the end of the first ``pattern`` match. Return null if there is no match."""
    prefix = regexp_substr(clause, lit(rf"\A.*?\b{pattern}"))
    return regexp_count(
        regexp_replace(prefix, r"\b(?:neither|not)\b(?=.*\bnor\b)", ""),
        lit(NEGATION_PATTERN),
    )


def _grants_reuse(clause: Column) -> Column:
    waives_consent = clause.rlike(NO_CONSENT_NEEDED_PATTERN) & clause.rlike(
        rf"\b{_REUSE_PATTERN}"
    )
    permits_reuse = _count_negations(
        clause, f"(?:{PUBLIC_DOMAIN_PATTERN}|{PERMISSION_PATTERN})"
    ).eqNullSafe(0)
    return waives_consent | permits_reuse | clause.rlike(UNPROTECTED_PATTERN)


def _reserves_rights(clause: Column) -> Column:
    denies_reuse = (
        _count_negations(
            clause,
            f"(?:{PUBLIC_DOMAIN_PATTERN}|{PERMISSION_PATTERN}|{OBLIGATION_PATTERN})",
        )
        > 0
    )
    # Protection is cancelled only by a single negation that clearly applies to it.
    negation_count = _count_negations(
        regexp_replace(clause, PUBLIC_DOMAIN_PATTERN, ""), PROTECTED_PATTERN
    )
    is_protected = negation_count.isNotNull() & ~(
        (negation_count == 1) & clause.rlike(UNPROTECTED_PATTERN)
    )
    restricts_reuse = clause.rlike(rf"\b{_REUSE_PATTERN}") & (
        clause.rlike(PROHIBITION_PATTERN) | _needs_consent(clause)
    )
    cancels_grant = clause.rlike(QUALIFIER_PATTERN) & _grants_reuse(clause)
    return coalesce(
        denies_reuse
        | is_protected
        | restricts_reuse
        | cancels_grant
        | clause.rlike(RIGHTS_RESERVED_PATTERN),
        lit(False),
    )


def _needs_consent(wording: Column) -> Column:
    return regexp_replace(
        wording, f"{NO_CONSENT_NEEDED_PATTERN}|{WITHOUT_CONSENT_PATTERN}", ""
    ).rlike(CONSENT_PATTERN)


def _resolve_implied_licenses(
    evidence: DataFrame, repositories: DataFrame, licenses: DataFrame
) -> DataFrame:
    precedence = struct(-col("laws"), array_position(lit(FAMILIES), col("fam_name")))
    inferred = (
        evidence.groupBy("repo_label", "fam_name")
        .agg(expr("count(DISTINCT repos_pid) AS laws"))
        .groupBy("repo_label")
        .agg(
            min_by("fam_name", precedence).alias("implied"),
            expr("max(laws) / sum(laws) AS agreement"),
        )
    )
    return (
        repository_defaults(repositories.where("startswith(repo_label, 'lex:')"))
        .withColumn("license_key", coalesce("repository_key", "berne_key"))
        .join(
            broadcast_if_small(
                licenses.selectExpr("license_key", "fam_name AS default_family")
            ),
            "license_key",
            "left",
        )
        .join(inferred, "repo_label", "full")
        .selectExpr(
            "repo_label",
            "regexp_replace(repo_label, '^lex:', '') AS country",
            """CASE WHEN implied IS NOT NULL THEN 'law_text' WHEN repository_key IS NOT NULL THEN 'repository'
                    WHEN berne_key IS NOT NULL THEN 'berne' ELSE 'unknown' END AS basis""",
            "agreement",
            "CASE WHEN repository_key IS NOT NULL THEN implied != default_family END AS contradicts_default",
            "coalesce(implied, default_family) AS fam_name",
        )
    )

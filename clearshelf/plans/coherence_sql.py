"""DuckDB queries for the reports on laws and the themes they cite."""

from clearshelf.plans.shared_sql import CITED_CTE, LICENSED_LAWS_CTE

CITATION_COHERENCE_SQL = f"""
WITH {LICENSED_LAWS_CTE}, {CITED_CTE}
SELECT law_key, degree, count(citation_id) AS citations, count(*) FILTER (blocks) AS blocking,
       count(DISTINCT theme_id) FILTER (blocks) AS closed_themes,
       CASE WHEN degree IS NULL THEN 'unknown' WHEN degree < 4 THEN 'not_open'
            WHEN blocking > 0 THEN 'incoherent' ELSE 'coherent' END AS verdict
FROM licensed_laws LEFT JOIN cited USING (law_key)
GROUP BY law_key, degree
"""

THEME_USAGE_SQL = f"""
WITH {CITED_CTE}
SELECT t.theme_id, theme_label, count(citation_id) AS citations, count(DISTINCT c.law_key) AS laws,
       count(DISTINCT c.law_key) FILTER (rule = 'obligation') AS obligation_laws,
       count(DISTINCT c.law_key) FILTER (rule = 'voluntary') AS voluntary_laws,
       count(DISTINCT c.law_key) FILTER (mechanism = 'cite') AS cite_laws,
       count(DISTINCT c.law_key) FILTER (mechanism = 'cite-label') AS cite_label_laws,
       count(DISTINCT c.law_key) FILTER (mechanism = 'cite-class') AS cite_class_laws,
       count(DISTINCT c.law_key) FILTER (mechanism = 'copy-attach') AS copy_attach_laws,
       count(DISTINCT c.law_key) FILTER (mechanism = 'vague') AS vague_laws
FROM themes t LEFT JOIN cited c ON c.theme_id = t.theme_id
GROUP BY ALL
"""

JURISDICTION_COHERENCE_SQL = f"""
WITH {CITED_CTE}
SELECT array_to_string(pieces[:level], ';') AS path, level::INTEGER AS level, count(*) AS citations,
       count(DISTINCT law_key) AS laws, count(DISTINCT law_key) FILTER (blocks) AS blocked_laws,
       blocked_laws / laws AS blocked_share
FROM (
    SELECT *, string_split(jurisdiction, ';') AS pieces, unnest(generate_series(1, len(pieces))) AS level
    FROM cited
    WHERE trim(jurisdiction, ' ') != ''
)
GROUP BY 1, 2
"""

TOP_CLOSED_THEMES_SQL = f"""
WITH {CITED_CTE},
counted AS (
    SELECT country, theme_id, count(DISTINCT law_key) AS blocked_laws,
           count(DISTINCT law_key) FILTER (NOT EXISTS (
               SELECT 1 FROM cited o WHERE o.blocks AND o.law_key = c.law_key AND o.theme_id IS DISTINCT FROM c.theme_id
           )) AS freed_laws
    FROM cited c
    WHERE blocks AND theme_id IS NOT NULL AND trim(country, ' ') != ''
    GROUP BY country, theme_id
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY blocked_laws DESC, theme_id))::INTEGER AS rank,
       theme_id, theme_label, blocked_laws, freed_laws
FROM counted LEFT JOIN themes USING (theme_id)
QUALIFY rank <= 10
"""

THEME_OPENNESS_CONFLICTS_SQL = f"""
WITH {CITED_CTE}
SELECT theme_id, count(*) FILTER (vote = 'yes') AS yes_votes, count(*) FILTER (vote = 'no') AS no_votes,
       CASE WHEN yes_votes > no_votes THEN 'yes' WHEN yes_votes < no_votes THEN 'no' ELSE 'tie' END AS majority,
       least(yes_votes, no_votes) / count(*) AS minority_share,
       first(vote ORDER BY recorded_at DESC NULLS LAST, citation_id DESC) AS latest_vote,
       first(citation_id ORDER BY recorded_at DESC NULLS LAST, citation_id DESC) AS latest_citation_id
FROM cited
WHERE theme_id IS NOT NULL AND vote IN ('yes', 'no')
GROUP BY theme_id
HAVING count(DISTINCT vote) = 2
"""

THEME_COCITATION_SQL = f"""
WITH {CITED_CTE},
required AS (
    SELECT *, count(*) OVER (PARTITION BY theme_id) AS laws
    FROM (SELECT DISTINCT law_key, theme_id FROM cited WHERE rule = 'obligation' AND theme_id IS NOT NULL)
)
SELECT a.theme_id AS theme_a, b.theme_id AS theme_b, count(*) AS shared_laws, a.laws AS laws_a, b.laws AS laws_b,
       count(*) / (a.laws + b.laws - count(*)) AS overlap
FROM required a JOIN required b ON a.law_key = b.law_key AND a.theme_id < b.theme_id
GROUP BY a.theme_id, b.theme_id, a.laws, b.laws
HAVING count(*) >= 3
"""

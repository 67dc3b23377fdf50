"""DuckDB reference queries for the final output of the citation streaming jobs."""

from clearshelf.plans.shared_sql import CITED_CTE, LAW_KEY

STREAM_CITATION_COHERENCE_SQL = f"""
WITH {CITED_CTE}
SELECT law_key, count(*) AS citations, count(*) FILTER (blocks) AS blocking, blocking > 0 AS blocked,
       min(recorded_at) FILTER (blocks) AS first_blocked_at
FROM cited
GROUP BY law_key
"""

STREAM_CITATION_LAW_MATCH_SQL = f"""
WITH {CITED_CTE}
SELECT citation_id, line_id, law_key, license, c.recorded_at AS cited_at, l.recorded_at AS received_at
FROM cited c JOIN (SELECT *, {LAW_KEY} AS law_key FROM law_docs) l USING (law_key)
WHERE abs(epoch_us(c.recorded_at) - epoch_us(l.recorded_at)) <= 604800000000
"""

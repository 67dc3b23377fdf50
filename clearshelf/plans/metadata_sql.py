"""DuckDB reference query for matching documents to extraction rules."""

from clearshelf.plans.shared_sql import CHECKED_RULES_CTE

RULE_DISPATCH_SQL = f"""
WITH {CHECKED_RULES_CTE}
SELECT doc_id, line_id AS rule_id, dtd_id, jkey, transducer,
       line_id = max(line_id) OVER (PARTITION BY doc_id, jkey) AS wins
FROM docs JOIN checked_rules ON list_contains(dtd_ids, dtd_id)
WHERE status = 'loaded' AND jkey_group = 2
"""

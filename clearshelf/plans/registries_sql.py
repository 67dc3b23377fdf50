"""DuckDB reference queries for the registry jobs."""

from clearshelf.plans.shared_sql import CHECKED_RULES_CTE, FAMILIES_CTE

_LICENSES = f"""{FAMILIES_CTE},
feed AS (
    SELECT * REPLACE (coalesce(id_version, '') AS id_version),
           CASE WHEN coalesce(trim(fam_name, ' '), '') = '' THEN 'none'
                WHEN fam_name IN (SELECT fam_name FROM families WHERE status != 'invalid') THEN 'resolved'
                ELSE 'unknown' END AS family_status
    FROM license_feed
),
winners AS (
    SELECT * FROM feed
    WHERE length(id_label) <= 32 AND length(id_version) <= 32 AND length(lic_name) <= 64 AND family_status != 'unknown'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY lic_name)
),
named AS (
    SELECT *, coalesce(
        (SELECT min(e.lic_name) FROM winners e WHERE e.lic_name = w.name_of_equiv),
        (SELECT min(e.lic_name) FROM winners e WHERE e.id_label || '-' || e.id_version = w.name_of_equiv)
    ) AS found
    FROM winners w
),
licenses AS (
    SELECT lic_name, line_id, id_label, id_version, CASE WHEN family_status = 'resolved' THEN fam_name END AS fam_name,
           CASE WHEN trim(name_of_equiv, ' ') != '' THEN found END AS equiv_name,
           CASE WHEN coalesce(trim(name_of_equiv, ' '), '') = '' THEN 'none'
                WHEN found IS NULL THEN 'unknown' ELSE 'resolved' END AS equiv_status,
           lic_url, name_of_equiv
    FROM named
)"""

FAMILY_DEGREES_SQL = f"WITH {FAMILIES_CTE} SELECT * FROM families"

LICENSE_UPSERT_SQL = f"WITH {_LICENSES} SELECT * EXCLUDE (name_of_equiv) FROM licenses"

RESOLVE_FAMILY_SQL = (
    f"WITH {_LICENSES} SELECT line_id, lic_name, fam_name, family_status FROM feed"
)

RESOLVE_EQUIVALENT_SQL = f"""
WITH {_LICENSES} SELECT lic_name, name_of_equiv, equiv_name, equiv_status FROM licenses WHERE equiv_status != 'none'
"""

CANONICAL_LICENSE_SQL = f"""
WITH RECURSIVE {_LICENSES},
rooted AS (
    SELECT lic_name, lic_name AS root_name, fam_name AS root_family, 0 AS hops FROM licenses WHERE equiv_name IS NULL
    UNION ALL
    SELECT l.lic_name, root_name, root_family, hops + 1 FROM licenses l JOIN rooted r ON l.equiv_name = r.lic_name
)
SELECT lic_name, CASE WHEN hops = 0 THEN 'root' WHEN hops > 0 THEN 'alias' ELSE 'cycle' END AS status,
       root_name, root_family, hops, coalesce(fam_name != root_family, false) AS family_differs
FROM licenses LEFT JOIN rooted USING (lic_name)
"""

RULE_LOAD_SQL = f"""
WITH {CHECKED_RULES_CTE}
SELECT line_id, status, jkey_group, jkey, transducer, dtd_ids,
       [regexp_replace(trim(pair, '{{ }}'), ' *, *', '=')
        FOR pair IN regexp_extract_all(pair_list, '[{{][^{{}}]+[}}]')] AS bindings
FROM checked_rules WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM checked_rules WHERE status != 'loaded'
"""

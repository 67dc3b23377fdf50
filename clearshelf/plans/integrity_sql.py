"""DuckDB queries for the integrity reports."""

from clearshelf.plans.shared_sql import (
    CITED_CTE,
    FILE_PUBLIC_ID,
    INTEGER_PATTERN,
    LAW_KEY,
    LAW_PUBLIC_ID,
)

ARRAY_FK_CHECK_SQL = f"""
WITH {CITED_CTE}
SELECT c.law_key, count(*) AS list_length, count(DISTINCT t.theme_id) AS found,
       count(*) - count(c.theme_id) AS null_ids, count(c.theme_id) - count(t.theme_id) AS unknown_ids,
       count(t.theme_id) - found AS repeats, found = list_length AS passes
FROM cited c LEFT JOIN themes t ON c.theme_id = t.theme_id
GROUP BY c.law_key
"""

FOREIGN_KEY_CHECK_SQL = f"""
WITH laws AS (SELECT {LAW_KEY} AS law_key FROM law_docs)
SELECT reference, orphan_value, count(*) AS orphan_rows
FROM (
    SELECT 'docs.repo_label' AS reference, repo_label AS orphan_value
    FROM docs ANTI JOIN repositories USING (repo_label)
    UNION ALL SELECT 'xml_files.repo_label', repo_label FROM xml_files ANTI JOIN repositories USING (repo_label)
    UNION ALL SELECT 'docs.dtd_id', dtd_id::VARCHAR FROM docs ANTI JOIN dtds USING (dtd_id)
    UNION ALL SELECT 'license_feed.fam_name', fam_name
    FROM license_feed ANTI JOIN license_families USING (fam_name) WHERE trim(fam_name, ' ') != ''
    UNION ALL SELECT 'citations.theme_id', theme_id::VARCHAR FROM citations ANTI JOIN themes USING (theme_id)
    UNION ALL SELECT 'citations.law_key', law_key
    FROM (SELECT split_part(jurisdiction, ';', 1) AS country, {LAW_KEY} AS law_key FROM citations)
         ANTI JOIN laws USING (law_key)
    UNION ALL SELECT 'themes.law_key', law_key FROM themes ANTI JOIN laws USING (law_key)
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
"""

UNIQUE_KEY_CHECK_SQL = f"""
SELECT constraint_name, key1, key2, key3, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'file_pid' AS constraint_name, {FILE_PUBLIC_ID} AS key1, '' AS key2, '' AS key3, file_id AS id FROM xml_files
    UNION ALL SELECT 'law_id', doc_type, doc_year, doc_code, line_id FROM law_docs
    UNION ALL SELECT 'license_name', lic_name, '', '', line_id FROM license_feed
    UNION ALL SELECT 'license_label', id_label, id_version, '', line_id FROM license_feed
    UNION ALL SELECT 'rule_key', jkey_group, jkey, r.dtds, line_id FROM xpath_rules r
)
WHERE key1 IS NOT NULL AND key2 IS NOT NULL AND key3 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

COLUMN_CHECK_SQL = f"""
WITH checks (table_name, column_name, check_name, longest) AS (VALUES
    ('law_docs', 'country', 'not_null', NULL), ('law_docs', 'doc_type', 'not_null', NULL),
    ('law_docs', 'doc_year', 'not_null', NULL), ('law_docs', 'doc_code', 'not_null', NULL),
    ('law_docs', 'doc_year', 'integer', NULL), ('law_docs', 'repos_pid', 'max_length', 255),
    ('xml_files', 'repo_label', 'max_length', 32),
    ('license_feed', 'id_label', 'not_null', NULL), ('license_feed', 'lic_name', 'not_null', NULL),
    ('license_feed', 'id_label', 'max_length', 32), ('license_feed', 'id_version', 'max_length', 32),
    ('license_feed', 'lic_name', 'max_length', 64),
    ('xpath_rules', 'jkey', 'not_null', NULL), ('xpath_rules', 'transducer', 'not_null', NULL),
    ('xpath_rules', 'xpath_str', 'not_null', NULL), ('xpath_rules', 'jkey_group', 'integer', NULL),
    ('xpath_rules', 'transducer', 'integer', NULL), ('xpath_rules', 'jkey', 'max_length', 64)
),
records AS (
    SELECT 'law_docs' AS table_name, line_id AS id, to_json(l) AS cells
    FROM (SELECT *, {LAW_PUBLIC_ID} AS repos_pid FROM law_docs) l
    UNION ALL SELECT 'xml_files', file_id, json_object('repo_label', repo_label) FROM xml_files
    UNION ALL SELECT 'license_feed', line_id, to_json(f) FROM license_feed f
    UNION ALL SELECT 'xpath_rules', line_id, to_json(r) FROM xpath_rules r
),
tried AS (
    SELECT *, cells ->> column_name AS cell,
           CASE check_name WHEN 'not_null' THEN cell IS NULL WHEN 'max_length' THEN length(cell) > longest
                ELSE NOT regexp_full_match(cell, {INTEGER_PATTERN}) END AS violated
    FROM checks LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, check_name, count(id) AS rows_checked,
       count(id) FILTER (violated) AS violations, min(id) FILTER (violated) AS first_bad_id
FROM tried
GROUP BY ALL
"""

FILL_BLANKS_SQL = """
SELECT line_id, coalesce(nullif(l.license, ''), nullif(dft_license, '')) AS license,
       coalesce(nullif(l.licensemode, ''), 'implicit') AS licensemode,
       nullif(l.url_html, '') AS url_html, nullif(l.url_pdf, '') AS url_pdf,
       len([1 FOR cell IN [l.license, l.licensemode, l.url_html, l.url_pdf]
            IF coalesce(cell, '') = ''])::INTEGER AS missing_cells
FROM law_docs l LEFT JOIN repositories r ON r.repo_label = 'lex:' || l.country
"""

LAW_ID_COLLISIONS_SQL = f"""
SELECT repos_pid, list(DISTINCT country ORDER BY country) AS countries, count(*) AS records, winning_country,
       max(line_id) AS winning_line_id, count(*) FILTER (country != winning_country) AS lost_records
FROM (
    SELECT *, {LAW_PUBLIC_ID} AS repos_pid,
           first(country) OVER (PARTITION BY repos_pid ORDER BY line_id DESC) AS winning_country
    FROM law_docs
    WHERE trim(country, ' ') != ''
)
GROUP BY repos_pid, winning_country
HAVING count(DISTINCT country) > 1
"""

LAW_URL_CONSISTENCY_SQL = r"""
WITH identified AS (
    SELECT *, trim(url_html, ' ') AS address, address[strpos(address, 'urn:lex:') + 8:] AS urn,
           regexp_extract(urn, '^([^:]+):(.+):([0-9]{4})-[0-9]{2}-[0-9]{2};([^:;]*)$',
                          ['place', 'kind', 'issued', 'code']) AS part
    FROM law_docs
    WHERE contains(url_html, 'urn:lex:')
),
compared AS (
    SELECT line_id, split_part(part.place, ';', 1) AS url_country, part.kind AS url_type, part.issued AS url_year,
           part.code AS url_code,
           concat_ws(',', CASE WHEN coalesce(country, '') != url_country THEN 'country' END,
                     CASE WHEN coalesce(doc_type, '') != url_type THEN 'doc_type' END,
                     CASE WHEN coalesce(doc_year, '') != url_year THEN 'doc_year' END,
                     CASE WHEN coalesce(doc_code, '') != url_code THEN 'doc_code' END) AS mismatches
    FROM identified
    WHERE part.place != '' AND NOT regexp_matches(urn, '[ \t\n\v\f\r]')
)
SELECT line_id,
       CASE WHEN mismatches IS NULL THEN 'no_urn' WHEN mismatches = '' THEN 'consistent' ELSE 'mismatch' END AS status,
       url_country, url_type, url_year, url_code, mismatches
FROM law_docs LEFT JOIN compared USING (line_id)
"""

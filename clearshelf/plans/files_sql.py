"""DuckDB queries for the jobs that inspect delivered files."""

from clearshelf.plans.shared_sql import FILE_PUBLIC_ID

_SPACE = r"[ \t\n\v\f\r]"
_DOCTYPE = f"{_SPACE}*<!DOCTYPE{_SPACE}([^>]+)>"

_RESOLVED_FILES = f"""
split_files AS (
    SELECT file_id, repo_label,
           coalesce(regexp_replace(regexp_extract(file_text, '{_DOCTYPE}', 1), '{_SPACE}+', ' ', 'g'), '') AS doctype,
           coalesce(len(regexp_extract_all(file_text, '{_DOCTYPE}')), 0)::INTEGER AS declarations,
           regexp_replace(file_text, '{_DOCTYPE}', '', 'g') AS body
    FROM xml_files
),
resolved_files AS (
    SELECT f.*, dtd_id, dtd_id IS NOT NULL OR trim(doctype, ' ') = '' AS dtd_known,
           CASE WHEN dtd_label = doctype THEN 'label' WHEN dtd_id IS NOT NULL THEN 'doctype' END AS matched_by
    FROM split_files f LEFT JOIN dtds ON trim(doctype, ' ') != '' AND doctype IN (dtd_label, dtd_doctype_string)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY dtd_id) = 1
)"""

DOCTYPE_SPLIT_SQL = f"WITH {_RESOLVED_FILES} SELECT file_id, doctype, declarations, body FROM split_files"

RESOLVE_REPOSITORY_SQL = """
SELECT source, record_id, repo_label, repo_name, if(repo_name IS NULL, 'unknown_repo', 'ok') AS status
FROM (
    SELECT 'xml_files' AS source, file_id AS record_id, repo_label FROM xml_files
    UNION ALL SELECT 'law_docs', line_id, concat('lex:', country) FROM law_docs
) LEFT JOIN repositories USING (repo_label)
"""

RESOLVE_DTD_SQL = f"""
WITH {_RESOLVED_FILES}
SELECT doctype, count(*) AS files, min(file_id) AS first_file_id, dtd_id, matched_by,
       if(dtd_known, 'ok', 'unknown_dtd') AS status
FROM resolved_files
GROUP BY ALL
"""

RESOLVE_REPOSITORY_AND_DTD_SQL = f"""
WITH {_RESOLVED_FILES}
SELECT file_id, repo_name, dtd_id, matched_by,
       CASE WHEN repo_name IS NULL THEN 'unknown_repo' WHEN dtd_known THEN 'ok' ELSE 'unknown_dtd' END AS status
FROM resolved_files LEFT JOIN repositories USING (repo_label)
"""

XML_CORPUS_SCAN_SQL = rf"""
SELECT domain_dir, repo_label, file_name, {FILE_PUBLIC_ID} AS repos_pid,
       strlen(coalesce(file_text, '')) AS size_bytes, sha256(coalesce(file_text, '')) AS sha256
FROM xml_files
WHERE list_bool_and([strlen(name) BETWEEN 3 AND 255 AND NOT regexp_matches(name, '[/\p{{Cc}}]')
                     FOR name IN [domain_dir, repo_label, file_name]])
QUALIFY file_id = max(file_id) OVER (PARTITION BY domain_dir, repo_label, file_name)
"""

SAMPLE_PER_SOURCE_SQL = """
SELECT * FROM (
    SELECT 'xml' AS kind, repo_label AS source,
           (row_number() OVER (PARTITION BY repo_label ORDER BY file_name, file_id))::INTEGER AS position,
           file_id AS record_id, file_name AS item
    FROM xml_files
    UNION ALL
    SELECT 'law', concat('lex:', country) AS source,
           (row_number() OVER (PARTITION BY source ORDER BY line_id))::INTEGER, line_id, doc_code
    FROM law_docs
)
WHERE position <= 10
"""

"""DuckDB reference queries for the law record loading jobs."""

from clearshelf.plans.shared_sql import LAW_PUBLIC_ID

LAW_DOC_KEYS_SQL = f"SELECT line_id, concat('lex:', country) AS repo_label, {LAW_PUBLIC_ID} AS repos_pid FROM law_docs"

LAW_DOCS_LOAD_SQL = f"""
SELECT repos_pid, line_id, repo_label, coalesce(license, '') AS license, coalesce(licensemode, '') AS licensemode,
       coalesce(url_html, '') AS url_html, coalesce(url_pdf, '') AS url_pdf,
       count(*) OVER (PARTITION BY repos_pid) AS versions
FROM law_docs JOIN ({LAW_DOC_KEYS_SQL}) USING (line_id)
WHERE repo_label IN (SELECT repo_label FROM repositories) AND length(repos_pid) <= 255
QUALIFY line_id = max(line_id) OVER (PARTITION BY repos_pid)
"""

LAW_DOCS_UPSERT_SQL = f"""
SELECT repos_pid, doc_id AS old_doc_id, line_id,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       coalesce(laws.repo_label, docs.repo_label) AS repo_label,
       CASE WHEN line_id IS NULL THEN dtd_id END AS dtd_id,
       if(line_id IS NULL, info_modified, TIMESTAMPTZ '2024-05-01 00:00:00+00') AS info_modified,
       coalesce(laws.repo_label != docs.repo_label, false) AS moved,
       line_id IS NOT NULL AND xcontent IS NOT NULL AS lost_xml
FROM docs FULL JOIN ({LAW_DOCS_LOAD_SQL}) laws USING (repos_pid)
"""

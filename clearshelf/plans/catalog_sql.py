"""DuckDB SQL for the catalogue overview."""

CATALOG_SCAN_SQL = """
SELECT 'repository' AS registry, r.repo_label AS label, repo_name AS detail, repo_url AS url,
       count(doc_id) AS documents, count(xcontent) AS with_xml, max(info_modified) AS last_modified
FROM repositories r LEFT JOIN docs USING (repo_label)
GROUP BY r.repo_label, repo_name, repo_url
UNION ALL
SELECT 'dtd', dtd_label, dtd_doctype_string, url_definition, count(doc_id), count(xcontent), max(info_modified)
FROM dtds d LEFT JOIN docs USING (dtd_id)
GROUP BY d.dtd_id, dtd_label, dtd_doctype_string, url_definition
"""

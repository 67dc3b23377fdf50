"""Shared SQL fragments for the DuckDB reference queries, which compute the jobs' results independently.

Each query expects the input tables to be registered as views of the same name.
"""

FILE_PUBLIC_ID = r"regexp_replace(file_name, '\.xml', '', 'gi')"
LAW_PUBLIC_ID = "concat(doc_type, ':', doc_year, ':', doc_code)"
LAW_KEY = f"concat(country, ':', {LAW_PUBLIC_ID})"
INTEGER_PATTERN = "' *[+-]?[0-9]{1,9} *'"

CITED_CTE = f"""
cited AS (
    SELECT *, {LAW_KEY} AS law_key, coalesce(rule = 'obligation' AND vote = 'no', false) AS blocks
    FROM (
        SELECT DISTINCT *, split_part(jurisdiction, ';', 1) AS country, lower(trim(citation_rule, ' ')) AS rule,
               lower(trim(citation_mechanism, ' ')) AS mechanism, lower(trim(is_open, ' ')) AS vote
        FROM citations
    )
)"""

FAMILIES_CTE = f"""
family_values AS (
    SELECT fam_name, fam_info,
           CASE WHEN json_type(try_cast(fam_info AS JSON)) = 'OBJECT'
                THEN json_extract_string(try_cast(fam_info AS JSON), '$.*') END AS texts
    FROM license_families
),
families AS (
    SELECT fam_name,
           CASE WHEN fam_info IS NULL OR len(texts) = 0 THEN 'no_info'
                WHEN len(texts) = len([text FOR text IN texts IF regexp_full_match(text, {INTEGER_PATTERN})]) THEN 'ok'
                ELSE 'invalid' END AS status,
           CASE WHEN status = 'ok' THEN try_cast(texts AS INTEGER[]) END AS degrees
    FROM family_values
)"""

CHECKED_RULES_CTE = rf"""
rule_lists AS (
    SELECT *,
           CASE WHEN coalesce(trim(dtds, ' '), '') IN ('', '{{}}') THEN '{{1}}' ELSE trim(dtds, ' ') END AS id_list,
           CASE WHEN trim(xpath_ns, ' ') NOT IN ('', '{{}}') THEN trim(xpath_ns, ' ') END AS pair_list,
           string_split(id_list[2:-2], ',') AS items,
           [try_cast(item AS BIGINT) FOR item IN items] AS dtd_ids
    FROM xpath_rules
),
rule_faults AS (
    SELECT line_id, try_cast(jkey_group AS INTEGER) AS jkey_group, jkey,
           try_cast(transducer AS INTEGER) AS transducer, xpath_str, dtd_ids, pair_list,
           CASE WHEN r.jkey_group IS NULL OR jkey IS NULL OR r.transducer IS NULL OR xpath_str IS NULL THEN 'skipped'
                WHEN NOT regexp_full_match(r.jkey_group, {INTEGER_PATTERN}) OR NOT regexp_full_match(r.transducer, {INTEGER_PATTERN})
                     OR length(jkey) > 64 OR id_list NOT LIKE '{{%}}'
                     OR len([1 FOR item IN items
                             IF trim(item, ' ') != 'NULL' AND NOT regexp_full_match(item, {INTEGER_PATTERN})]) > 0
                     OR NOT regexp_full_match(
                         regexp_replace(pair_list, ' *\{{[^{{}},]+,[^{{}},]+\}} *', 'p', 'g'), '\{{p(,p)*\}}')
                THEN 'invalid'
                WHEN (SELECT count(*) FROM dtds d WHERE list_contains(dtd_ids, d.dtd_id)) < len(dtd_ids)
                THEN 'bad_dtds' END AS fault
    FROM rule_lists r
),
checked_rules AS (
    SELECT *, coalesce(fault, CASE WHEN EXISTS (
        SELECT 1 FROM rule_faults e
        WHERE e.fault IS NULL AND e.line_id < r.line_id AND e.jkey_group = r.jkey_group AND e.dtd_ids = r.dtd_ids
              AND (e.jkey = r.jkey OR e.xpath_str = r.xpath_str)
    ) THEN 'duplicate' ELSE 'loaded' END) AS status
    FROM rule_faults r
)"""

LICENSED_LAWS_CTE = f"""{FAMILIES_CTE},
spellings AS (
    SELECT spelling, lower(trim(spelling, ' ')) AS folded,
           CASE WHEN contains(folded, '/licenses/') THEN folded[strpos(folded, '/licenses/') + 10:]
                WHEN folded != '#n/a' AND NOT contains(folded, '://') THEN folded END AS name,
           nullif(regexp_replace(split_part(name, '/', 1), '^(inferring|inferredlicense)-', 'implied-'), '') AS label,
           split_part(name, '/', 2) AS version
    FROM (SELECT license AS spelling FROM law_docs UNION SELECT dft_license FROM repositories UNION SELECT 'berne/1971')
),
keyed AS (
    SELECT spelling, label || CASE WHEN version = '' THEN '' ELSE '/' || version END AS license_key,
           (SELECT families.degrees[1] FROM license_feed f LEFT JOIN families USING (fam_name)
            WHERE f.id_label = label AND coalesce(f.id_version, '') = version
            ORDER BY f.line_id DESC LIMIT 1) AS degree
    FROM spellings
    WHERE label IS NOT NULL
),
law_origins AS (
    SELECT law_key, line_id, l.repo_label, license, dft_license,
           CASE WHEN license IN (SELECT spelling FROM keyed)
                THEN CASE WHEN lower(trim(licensemode, ' ')) = 'explicit' THEN 'explicit' ELSE 'inferred' END
                WHEN dft_license IN (SELECT spelling FROM keyed) THEN 'repository'
                WHEN lower(trim(berne_conv, ' ')) = 'yes' THEN 'berne' ELSE 'unknown' END AS origin
    FROM (
        SELECT *, {LAW_KEY} AS law_key, concat('lex:', country) AS repo_label FROM law_docs
        QUALIFY line_id = max(line_id) OVER (PARTITION BY law_key)
    ) l LEFT JOIN repositories USING (repo_label)
),
licensed_laws AS (
    SELECT law_key, line_id, repo_label, origin, license_key, degree
    FROM law_origins LEFT JOIN keyed
      ON spelling = CASE origin WHEN 'repository' THEN dft_license WHEN 'berne' THEN 'berne/1971' ELSE license END
)"""

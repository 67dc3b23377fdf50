"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256({_LOWERED}) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY {_LOWERED})
"""

WARC_REVISITS_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS original FROM pages
    )
"""

MINHASH_DEDUP_SQL = f"""
    WITH RECURSIVE
    places AS (
        SELECT doc_id, words, unnest(range(1, greatest(len(words), 2))) AS place
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0
    ),
    shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', words[place], words[place + 1]) AS shingle FROM places),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)
    ),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member
    )
    SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# DuckDB has no CRC-32, so this query requires a ``folds`` view that flags the held-out documents.
UNIGRAM_BASELINE_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' end ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

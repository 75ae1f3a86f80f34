"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
in_common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT o.doc_id, o.other FROM in_common o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = o.other
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

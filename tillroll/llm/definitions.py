"""Reference DuckDB SQL for the two deduplication queries over the ``documents`` table.

The queries compare full texts and all pairs that share a shingle. They do not rely on hashing and are not
designed to scale.
"""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EXACT_DUPLICATES_SQL = f"""
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
held AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, neighbour FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles, component_id, doc_id = component_id AS kept
FROM sizes JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

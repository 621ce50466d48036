"""DuckDB equivalents of the corpus queries that can be expressed in SQL. They read views named after the tables."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERM = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
norms AS (SELECT doc_id, 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

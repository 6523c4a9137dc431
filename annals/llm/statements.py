"""Reference implementations of corpus queries in DuckDB SQL, over views named after the tables.

They share no logic with the Spark code and are not optimized for performance.
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
located AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
),
words AS (
    SELECT is_item, id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS list FROM texts)
),
shingles AS (
    SELECT DISTINCT is_item, id,
        word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own
            || ' ' || lead(word, 3) OVER own || ' ' || lead(word, 4) OVER own AS shingle
    FROM words
    WINDOW own AS (PARTITION BY is_item, id ORDER BY place)
    QUALIFY shingle IS NOT NULL
),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS share
    FROM shingles d JOIN items i USING (shingle)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS best_item, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5) & 31)
            ]
            FOR n IN range(32)
        ],
        ''
    ) AS payload_digest,
    IF(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM hashed
"""

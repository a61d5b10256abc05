"""SQL equivalents of the plans in :mod:`gleanery.plans.storage`."""

from gleanery.plans.common_sql import IS_TRANSIENT_FAILURE, WHITESPACE_CHARS

_DEDUPLICATED_ARTICLES = """
SELECT * FROM articles
QUALIFY row_number() OVER (
    PARTITION BY pmid ORDER BY length(abstract) DESC, abstract DESC, title DESC, joi DESC, website_url DESC) = 1
"""

PENDING_ARTICLE_BATCHES = """
SELECT pmid, url, term, n // 100 + 1 AS batch, CAST(n % 100 + 1 AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY pmid) - 1 AS n
      FROM article_queue WHERE NOT ranyn AND pmid NOT IN (SELECT pmid FROM articles))
"""

ATTACH_STORED_PAGES = """
WITH latest AS (
    SELECT * FROM article_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT q.pmid, q.url, seq IS NOT NULL AS found, seq, CASE WHEN seq IS NULL THEN 404 ELSE status END AS status,
    error, fetched_at, CAST(length(html) AS INTEGER) AS html_length
FROM article_queue q LEFT JOIN latest USING (url)
"""

PENDING_FETCH_HISTORY = f"""
SELECT q.pmid, url, count(seq) AS n_attempts, bool_or(NOT {IS_TRANSIENT_FAILURE}) AS answered, max(seq) AS last_seq,
    arg_max_null(status, seq) AS last_status
FROM article_queue q LEFT JOIN (SELECT DISTINCT url, seq, status FROM article_pages) USING (url)
WHERE NOT ranyn AND q.pmid NOT IN (SELECT pmid FROM articles)
GROUP BY ALL
"""

INGEST_LANDED_FILES = f"""
SELECT seq, pmid, status, error, fetched_at, CAST(length(html) AS INTEGER) AS html_length, count(*) AS copies,
    CASE WHEN NOT regexp_full_match(pmid, '[0-9]+') THEN 'bad_pmid'
         WHEN status IS NULL THEN 'no_answer'
         WHEN status = 200 AND regexp_full_match(coalesce(html, ''), '[{WHITESPACE_CHARS}]*') THEN 'empty_body'
         ELSE 'accepted' END AS verdict
FROM article_pages GROUP BY ALL
"""

DATABASE_ROUND_TRIP = """
SELECT 'all' AS scan, * FROM article_queue
UNION ALL
SELECT 'pending', * FROM article_queue WHERE ranyn = false
"""

INSERT_IF_ABSENT = """
SELECT * FROM (
    SELECT DISTINCT seq, pmid, status, fetched_at,
        CASE WHEN fetched_at < TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN 1 ELSE 2 END AS batch
    FROM article_pages)
QUALIFY status IS NULL OR row_number() OVER (PARTITION BY pmid, status ORDER BY batch, seq) = 1
"""

EXPORT_ARTICLE_LAKE = f"""
WITH bylines AS (
    SELECT pmid, list(DISTINCT authorname ORDER BY authorname) AS byline
    FROM publications JOIN authors USING (authorid) GROUP BY pmid)
SELECT pmid, title, abstract, joi, term, definition, coalesce(byline, []) AS authors
FROM ({_DEDUPLICATED_ARTICLES})
LEFT JOIN article_queue USING (pmid) LEFT JOIN healthterms USING (term) LEFT JOIN bylines USING (pmid)
"""

MARK_QUEUE_DONE = """
SELECT pmid, url, term, is_stored OR flag AS ranyn, is_stored AND flag IS DISTINCT FROM true AS changed
FROM (SELECT pmid, url, term, ranyn AS flag, pmid IN (SELECT pmid FROM articles) AS is_stored FROM article_queue)
"""

COMPACT_ARTICLES = f"""
SELECT pmid, title, website_url, abstract, joi,
    (SELECT count(*) FROM articles a WHERE a.pmid = f.pmid) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM articles) a WHERE a.pmid = f.pmid) AS n_versions,
    (SELECT count(DISTINCT authorid) FROM publications p WHERE p.pmid = f.pmid) AS n_links,
    (SELECT count(*) - count(DISTINCT authorid) FROM publications p WHERE p.pmid = f.pmid) AS links_removed
FROM ({_DEDUPLICATED_ARTICLES}) f
"""

AUDIT_STORE = """
SELECT rule, pmid, count(*) AS n_rows FROM (
    SELECT 'pmid_not_digits' AS rule, pmid FROM article_queue WHERE NOT regexp_full_match(pmid, '[0-9]+')
    UNION ALL SELECT 'flagged_not_stored', pmid FROM article_queue ANTI JOIN articles USING (pmid) WHERE ranyn
    UNION ALL SELECT 'stored_not_queued', pmid FROM articles ANTI JOIN article_queue USING (pmid)
    UNION ALL SELECT 'article_without_link', pmid FROM articles ANTI JOIN publications USING (pmid)
        WHERE title IS NOT NULL
    UNION ALL SELECT 'repeated_article', pmid FROM articles QUALIFY row_number() OVER (PARTITION BY pmid) > 1
    UNION ALL SELECT 'link_without_article', pmid FROM publications ANTI JOIN articles USING (pmid)
    UNION ALL SELECT 'link_without_author', pmid FROM publications ANTI JOIN authors USING (authorid)
    UNION ALL SELECT 'repeated_link', pmid FROM publications
        QUALIFY row_number() OVER (PARTITION BY pmid, authorid) > 1)
GROUP BY ALL
"""

AUDIT_IDENTIFIERS = rf"""
WITH cleaned AS (
    SELECT DISTINCT pmid, joi,
        regexp_extract(lower(joi), '(?s)^[{WHITESPACE_CHARS}]*(?:doi:)?[{WHITESPACE_CHARS}]*(.*?)[{WHITESPACE_CHARS}]*$', 1) AS id
    FROM articles WHERE joi IS NOT NULL)
SELECT pmid, joi,
    CASE WHEN id = '' THEN 'empty'
         WHEN regexp_full_match(id, '10\.[0-9]{{4,9}}/[^{WHITESPACE_CHARS}]+') THEN 'doi' ELSE 'other' END AS kind,
    CASE kind WHEN 'doi' THEN id END AS doi,
    CASE kind WHEN 'doi' THEN count(DISTINCT pmid) OVER (PARTITION BY id) END AS n_articles
FROM cleaned
"""

REPLAY_REQUESTS = """
SELECT seq AS request_seq, url, status AS first_status, first(seq) OVER latest AS served_seq,
    first(status) OVER latest AS status, first(html_length) OVER latest AS html_length
FROM (SELECT DISTINCT seq, url, status, fetched_at, CAST(length(html) AS INTEGER) AS html_length FROM article_pages)
WINDOW latest AS (PARTITION BY url ORDER BY fetched_at DESC, seq DESC)
"""

SCAN_DATABASE_IN_RANGES = "SELECT pmid, authorid FROM publications"

SCAN_DATABASE_WHERE = """
SELECT * FROM article_queue
WHERE term = (SELECT term FROM article_queue GROUP BY term ORDER BY count(*) DESC, term LIMIT 1)
"""

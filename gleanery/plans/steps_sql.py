"""SQL equivalents of the plans in :mod:`gleanery.plans.steps` that do not require HTML parsing."""

from gleanery.plans.keywords_sql import ABSTRACT_KEYWORD_CTES
from gleanery.plans.loading_sql import LOAD_REQUEST_LOG

SCAN_WHERE = "SELECT * FROM article_queue WHERE ranyn = false"

PENDING_ARTICLES = f"{SCAN_WHERE} AND pmid NOT IN (SELECT pmid FROM articles)"

NEXT_BATCH = f"""
{PENDING_ARTICLES} AND url IN (SELECT url FROM article_pages WHERE status NOT IN (408, 429) AND status < 500)
ORDER BY pmid LIMIT 100
"""

APPLY_FETCH_POLICY = """
SELECT DISTINCT seq, url, status, status IS NOT DISTINCT FROM 200 AND html IS NOT NULL AS is_parsed FROM article_pages
"""

FIRST_PER_KEY = """
SELECT url, seq, status, fetched_at FROM article_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq) = 1
"""

NEW_ROWS = "SELECT DISTINCT pmid, url FROM article_pages WHERE pmid NOT IN (SELECT pmid FROM article_queue)"

UNION_RECORDS = """
SELECT 'glossary_pages' AS source, seq, run_id, NULL AS pmid, url, status FROM glossary_pages
UNION SELECT 'code_pages', seq, run_id, NULL, url, status FROM code_pages
UNION SELECT 'search_pages', seq, NULL, NULL, url, status FROM search_pages
UNION SELECT 'article_pages', seq, NULL, pmid, url, status FROM article_pages
"""

REQUEST_LOG_LINES = rf"""
SELECT source, seq, regexp_replace(
    concat_ws(' ', strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d %H:%M:%S'), level, module, message),
    '\r\n|[\n-\r\x85\p{{Zl}}\p{{Zp}}]', ' ', 'g') AS line
FROM ({LOAD_REQUEST_LOG})
"""

KEYWORD_OCCURRENCES = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid, keywords, "begin", "end", score, sentence
FROM phrases JOIN occurrences USING (doc_id, keywords) WHERE rank <= 30
"""

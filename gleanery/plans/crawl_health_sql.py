"""Reference SQL for the queries in :mod:`gleanery.plans.crawl_health` that need no HTML parsing."""

from gleanery.plans.common_sql import ALL_FETCHES, IS_TRANSIENT_FAILURE

_FETCHES_WITH_HOST = f"SELECT *, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host FROM ({ALL_FETCHES})"

CRAWL_RUN_REPORT = """
WITH fetches AS (
    SELECT *, status IS NULL OR status >= 400 AS failed FROM (
        SELECT 'glossary_pages' AS source, run_id, seq, url, status, fetched_at FROM glossary_pages
        UNION SELECT 'code_pages', run_id, seq, url, status, fetched_at FROM code_pages))
SELECT source, run_id, first(url ORDER BY seq) AS start_url,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS n_fetches, count(DISTINCT url) AS n_urls, count(*) FILTER (failed) AS n_failed,
    first(url ORDER BY seq) FILTER (failed) AS failed_url, first(status ORDER BY seq) FILTER (failed) AS failed_status
FROM fetches GROUP BY source, run_id
"""

RETRY_BACKLOG = f"""
WITH fetches AS (
    SELECT *, bool_and({IS_TRANSIENT_FAILURE}) OVER (PARTITION BY url ORDER BY seq DESC) AS in_streak
    FROM (SELECT DISTINCT url, seq, status, fetched_at FROM article_pages))
SELECT url, count(*) AS n_attempts, count(*) FILTER (in_streak) AS n_failures,
    last(status ORDER BY seq) AS last_status, last(fetched_at ORDER BY seq) AS last_fetched_at,
    last_fetched_at + to_minutes(least(1 << least(n_failures - 1, 7), 120)) AS retry_at
FROM fetches GROUP BY url HAVING bool_or(in_streak)
"""

PLAN_CRAWL_CYCLE = f"""
WITH due AS (
    SELECT url, kind FROM crawl_seeds WHERE kind IN ('glossary', 'codes')
    UNION SELECT 'https://papers.example/?term=' || replace(term, ' ', '%20') || '&page=1', 'search' FROM healthterms
    UNION SELECT url, 'article' FROM article_queue WHERE NOT ranyn AND pmid NOT IN (SELECT pmid FROM articles)),
planned AS (
    SELECT url, arg_min(kind, list_position(['glossary', 'codes', 'search', 'article'], kind)) AS kind,
        lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, max(fetched_at) FILTER (status = 200) AS last_fetched_at
    FROM due LEFT JOIN ({ALL_FETCHES}) USING (url) GROUP BY url)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY last_fetched_at NULLS FIRST, url) AS "position",
    CAST(ceil("position" / 5) AS BIGINT) AS start_second, start_second <= 3600 AS within_hour
FROM planned
"""

REQUEST_RATE_AUDIT = f"""
WITH rated AS (
    SELECT host, fetched_at,
        count(*) OVER (PARTITION BY host ORDER BY epoch_us(fetched_at) RANGE 999999 PRECEDING) AS rate
    FROM ({_FETCHES_WITH_HOST}))
SELECT host, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS "hour",
    count(*) AS n_fetches, max(rate) AS peak_rate, count(*) FILTER (rate > 5) AS n_over
FROM rated GROUP BY ALL
"""

FETCH_OUTAGES = f"""
WITH placed AS (
    SELECT *, row_number() OVER in_time AS n, lead(fetched_at) OVER in_time AS next_at
    FROM ({_FETCHES_WITH_HOST}) WINDOW in_time AS (PARTITION BY host ORDER BY fetched_at, source, seq)),
failures AS (SELECT *, n - row_number() OVER (PARTITION BY host ORDER BY n) AS stretch FROM placed WHERE {IS_TRANSIENT_FAILURE})
SELECT host, row_number() OVER (PARTITION BY host ORDER BY stretch) AS outage,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
    last(next_at ORDER BY n) AS recovered_at
FROM failures GROUP BY host, stretch HAVING count(*) >= 3
"""

SEARCH_COVERAGE = """
WITH requests AS (
    SELECT DISTINCT seq, status, regexp_replace(url, '[0-9]+$', '') AS stem,
        TRY_CAST(regexp_extract(url, '&page=([0-9]{1,9})$', 1) AS INTEGER) AS page
    FROM search_pages),
terms AS (
    SELECT term, count(seq) AS n_fetches, coalesce(list(DISTINCT page) FILTER (status = 200), []) AS covered
    FROM healthterms LEFT JOIN requests
        ON page >= 1 AND stem = 'https://papers.example/?term=' || replace(term, ' ', '%20') || '&page='
    GROUP BY term)
SELECT term, n_fetches, CAST(len(covered) AS INTEGER) AS n_pages, coalesce(list_max(covered), 0) AS last_page,
    last_page - n_pages AS n_gaps,
    CAST(list_min([n FOR n IN range(1, len(covered) + 2) IF NOT list_contains(covered, n)]) AS INTEGER) AS next_page
FROM terms
"""

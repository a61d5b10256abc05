"""Reference SQL for the queries in :mod:`gleanery.plans.extraction` that need no HTML parsing."""

BUILD_SEARCH_URLS = """
SELECT term,
    'https://papers.example/?term=' || replace(term, ' ', '%20') || '&page=1' AS url,
    'https://papers.example/?term=' || url_encode(term) || '&page=1' AS safe_url,
    replace(split_part(term || '&page=', '&page=', 1), '%20', ' ') AS recovered_term
FROM healthterms
"""

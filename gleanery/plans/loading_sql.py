"""Reference SQL for the queries in :mod:`gleanery.plans.loading` that need no HTML parsing."""

from gleanery.plans.common_sql import ALL_FETCHES

LOAD_REQUEST_LOG = f"""
SELECT source, seq, date_trunc('second', fetched_at) AS "timestamp",
    CASE WHEN status = 200 THEN 'INFO' WHEN status IS NULL THEN 'ERROR' ELSE 'WARNING' END AS level,
    CASE level WHEN 'INFO' THEN concat('URL fetched successfully: ', url)
               WHEN 'WARNING' THEN concat('Failed to fetch URL: ', url, ', Status code: ', status)
               ELSE concat('Error fetching URL: ', url, ', ', error) END AS message,
    'root' AS logger_name, 'fetch_' || source AS module, CASE level WHEN 'ERROR' THEN error END AS exception
FROM ({ALL_FETCHES})
"""

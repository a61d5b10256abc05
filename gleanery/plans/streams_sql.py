"""Expected final results of the streams in :mod:`gleanery.plans.streams`, as batch SQL over the full input."""

from gleanery.plans.common_sql import ALL_FETCHES
from gleanery.plans.keywords_sql import SCORE_KEYWORDS

STREAM_KEYWORDS = SCORE_KEYWORDS

STREAM_FETCH_HEALTH = f"""
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS "hour",
    count(*) FILTER (status = 200) AS n_info, count(*) FILTER (status != 200) AS n_warning,
    count(*) FILTER (status IS NULL) AS n_error, count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS failure_rate
FROM ({ALL_FETCHES}) WHERE source IN ('search_pages', 'article_pages') GROUP BY 1, 2
"""

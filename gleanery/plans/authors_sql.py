"""Reference SQL for the non-iterative queries in :mod:`gleanery.plans.authors`."""

_LINKS_SQL = "SELECT *, count(*) OVER (PARTITION BY pmid) AS size FROM (SELECT DISTINCT * FROM publications)"

AUTHOR_PRODUCTIVITY = f"""
WITH links AS ({_LINKS_SQL})
SELECT authorid, authorname, count(pmid) AS n_articles, count(*) FILTER (size = 1) AS n_solo,
    coalesce(sum(1 / size), 0) AS credit,
    (SELECT count(DISTINCT other.authorid) FROM links own JOIN links other USING (pmid)
     WHERE own.authorid = authors.authorid AND other.authorid != own.authorid) AS n_coauthors,
    count(DISTINCT term) AS n_terms
FROM authors LEFT JOIN links USING (authorid) LEFT JOIN article_queue USING (pmid)
GROUP BY authorid, authorname
"""

TOP_AUTHORS_PER_TERM = f"""
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, authorname) AS INTEGER) AS rank,
    authorid, authorname, count(*) AS n_articles
FROM ({_LINKS_SQL}) JOIN article_queue USING (pmid) JOIN authors USING (authorid)
GROUP BY term, authorid, authorname QUALIFY rank <= 5
"""

COAUTHOR_PAIRS = f"""
WITH links AS ({_LINKS_SQL})
SELECT a.authorid AS author_a, b.authorid AS author_b, count(*) AS n_articles, sum(1 / (a.size - 1)) AS strength
FROM links a JOIN links b ON a.pmid = b.pmid AND a.authorid < b.authorid GROUP BY ALL
"""

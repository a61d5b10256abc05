"""Reference SQL for the exact (non-approximate) queries in :mod:`gleanery.plans.literature`."""

from gleanery.plans.common_sql import ABSTRACT_TEXTS, tokenize_sql


def _build_mentions_sql(texts_sql: str, terms_table: str) -> str:
    return f"""
SELECT doc_id, term, n - 1 AS pos
FROM (SELECT doc_id, words, unnest(words) AS word, generate_subscripts(words, 1) AS n
      FROM (SELECT doc_id, {tokenize_sql("text")} AS words FROM ({texts_sql})))
JOIN (SELECT DISTINCT term, {tokenize_sql("term")} AS wanted FROM {terms_table})
    ON word = wanted[1] AND words[n : n + len(wanted) - 1] = wanted
"""


RESOLVE_CROSS_REFERENCES = r"""
WITH RECURSIVE entries AS (
    SELECT *, CASE WHEN definition[:4] IN ('See ', 'see ') THEN regexp_replace(definition[5:], '\.$', '') END AS target
    FROM healthterms),
walks AS (
    SELECT term AS origin, [term] AS path, definition, target FROM entries
    UNION ALL
    SELECT origin, list_append(path, e.term), e.definition, e.target
    FROM walks JOIN entries e ON e.term = walks.target WHERE NOT list_contains(path, e.term))
SELECT origin AS term,
    CASE WHEN target IS NULL THEN if(len(path) = 1, 'defined', 'resolved')
         WHEN list_contains(path, target) THEN 'cycle' ELSE 'dangling' END AS outcome,
    CASE WHEN target IS NULL THEN path[-1] END AS final_term,
    CASE WHEN target IS NULL THEN definition END AS definition,
    CASE WHEN target IS NULL THEN CAST(len(path) - 1 AS INTEGER) END AS hops
FROM walks QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(path) DESC) = 1
"""

TAG_GLOSSARY_TERMS = f"""
SELECT doc_id AS pmid, term, CAST(count(*) AS INTEGER) AS n_mentions, CAST(min(pos) AS INTEGER) AS first_word
FROM ({_build_mentions_sql(ABSTRACT_TEXTS, "healthterms")}) GROUP BY ALL
"""

SEARCH_ABSTRACTS = f"""
WITH texts AS ({ABSTRACT_TEXTS}),
postings AS (
    SELECT doc_id, word, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n_words,
        count(*) OVER (PARTITION BY word) AS df, (SELECT count(*) FROM texts) AS n, sum(count(*)) OVER () AS n_all_words
    FROM (SELECT doc_id, unnest({tokenize_sql("text")}) AS word FROM texts) ANTI JOIN stop_words USING (word)
    GROUP BY doc_id, word),
asked AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n_asked
    FROM (SELECT DISTINCT term, unnest({tokenize_sql("term")}) AS word FROM healthterms) ANTI JOIN stop_words USING (word)),
found AS (
    SELECT term, doc_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5))
        * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n_words / (n_all_words / n)))) AS score
    FROM asked JOIN postings USING (word) GROUP BY term, doc_id, n_asked HAVING count(*) = n_asked)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS rank,
    doc_id AS pmid, score
FROM found QUALIFY rank <= 10
"""

ARTICLES_PER_CODE = f"""
WITH mentions AS ({_build_mentions_sql("SELECT code AS doc_id, description AS text FROM condition_codes", "article_queue")})
SELECT code, count(DISTINCT term) AS n_terms, count(DISTINCT pmid) AS n_articles, count(DISTINCT authorid) AS n_authors
FROM condition_codes LEFT JOIN mentions ON doc_id = code
LEFT JOIN article_queue USING (term) LEFT JOIN publications USING (pmid)
GROUP BY code
"""

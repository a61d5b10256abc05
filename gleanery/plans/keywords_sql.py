"""Reference SQL for the queries in :mod:`gleanery.plans.keywords`."""

from gleanery.plans.common_sql import ABSTRACT_TEXTS, WHITESPACE_CHARS


def _build_keyword_ctes(texts_sql: str, min_words: int = 1) -> str:
    """Build a WITH clause defining the ``sentences``, ``tokens``, ``scored``, ``occurrences`` and ``phrases`` CTEs."""
    return rf"""
WITH texts AS ({texts_sql}),
stretches AS (
    SELECT doc_id, unnest(parts) AS stretch, generate_subscripts(parts, 1) - 1 AS sentence
    FROM (SELECT doc_id, regexp_extract_all(text, '(?s).*?(?:[.?!][{WHITESPACE_CHARS}]+|$)') AS parts FROM texts)),
sentences AS (
    SELECT doc_id, CAST(sentence AS INTEGER) AS sentence,
        regexp_extract(stretch, '(?s)[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?') AS text,
        CAST(sum(length(stretch)) OVER (PARTITION BY doc_id ORDER BY sentence)
            - length(regexp_replace(stretch, '^[{WHITESPACE_CHARS}]+', '')) AS INTEGER) AS "begin"
    FROM stretches WHERE regexp_matches(stretch, '[^{WHITESPACE_CHARS}]')),
pieces AS (
    SELECT doc_id, sentence, "begin", unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, regexp_extract_all(
            text, '[{WHITESPACE_CHARS}]+|[()?!.,]|[^{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}()?!.,]') AS parts FROM sentences)),
tokens AS (
    SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY stop) - 1 AS INTEGER) AS pos, sentence, token,
        CAST(stop - length(token) AS INTEGER) AS "begin", CAST(stop - 1 AS INTEGER) AS "end", n = 1 AS is_first
    FROM (SELECT *, "begin" + sum(length(token)) OVER (PARTITION BY doc_id, sentence ORDER BY n) AS stop FROM pieces)
    WHERE regexp_matches(token, '[^{WHITESPACE_CHARS}]')),
words AS (SELECT *, lower(token) AS word FROM tokens WHERE regexp_full_match(token, '\pL+(?:[-'']\pL+)*')),
counted AS (
    SELECT w.doc_id, w.word, CAST(count(*) AS INTEGER) AS tf,
        greatest(count(*) FILTER (regexp_matches(w.token, '\p{{Lu}}') AND NOT regexp_matches(w.token, '\p{{Ll}}')),
                 count(*) FILTER (regexp_matches(w.token, '^\p{{Lu}}') AND NOT w.is_first)) AS n_cased,
        median(DISTINCT w.sentence) AS middle, count(DISTINCT w.sentence) AS n_held,
        count(DISTINCT l.word) / greatest(count(l.word), 1)
            + count(DISTINCT r.word) / greatest(count(r.word), 1) AS variety,
        max(count(*)) OVER (PARTITION BY w.doc_id) AS max_tf
    FROM words w
    LEFT JOIN words l ON l.doc_id = w.doc_id AND l.sentence = w.sentence AND l.pos = w.pos - 1
    LEFT JOIN words r ON r.doc_id = w.doc_id AND r.sentence = w.sentence AND r.pos = w.pos + 1
    GROUP BY w.doc_id, w.word),
features AS (
    SELECT doc_id, word, tf, n_cased / (1 + ln(tf)) AS casing, ln(ln(3 + middle)) AS position,
        tf / (avg(tf) OVER in_text + stddev_pop(tf) OVER in_text) AS freq,
        1 + variety * tf / max_tf AS rel, n_held / n_sentences AS spread
    FROM counted ANTI JOIN stop_words USING (word)
    JOIN (SELECT doc_id, count(*) AS n_sentences FROM sentences GROUP BY doc_id) USING (doc_id)
    WINDOW in_text AS (PARTITION BY doc_id)),
scored AS (SELECT *, rel * position / (casing + freq / rel + spread / rel) AS score FROM features),
uses AS (SELECT words.*, score FROM words LEFT JOIN scored USING (doc_id, word)),
spans AS (
    SELECT doc_id, sentence, 1 AS n_words, word AS keywords, "begin", "end", score AS product, score AS total FROM uses
    UNION ALL
    SELECT a.doc_id, a.sentence, 2, concat_ws(' ', a.word, b.word), a."begin", b."end",
        a.score * b.score, a.score + b.score
    FROM uses a JOIN uses b ON b.doc_id = a.doc_id AND b.sentence = a.sentence AND b.pos = a.pos + 1
    UNION ALL
    SELECT a.doc_id, a.sentence, 3, concat_ws(' ', a.word, b.word, c.word), a."begin", c."end",
        a.score * coalesce(b.score, 1) * c.score, a.score + coalesce(b.score, 0) + c.score
    FROM uses a JOIN uses b ON b.doc_id = a.doc_id AND b.pos = a.pos + 1
    JOIN uses c ON c.doc_id = a.doc_id AND c.sentence = a.sentence AND c.pos = a.pos + 2),
occurrences AS (SELECT * FROM spans WHERE product IS NOT NULL AND n_words >= {min_words}),
phrases AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6), keywords) AS INTEGER) AS rank
    FROM (SELECT doc_id, keywords, CAST(count(*) AS INTEGER) AS n_occurrences,
            min(product) / (count(*) * (1 + min(total))) AS score
          FROM occurrences GROUP BY doc_id, keywords))
"""


ABSTRACT_KEYWORD_CTES = _build_keyword_ctes(ABSTRACT_TEXTS)

SPLIT_SENTENCES = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid, sentence, "begin", CAST("begin" + length(text) - 1 AS INTEGER) AS "end", text FROM sentences
"""

TOKENIZE_ABSTRACTS = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid, pos, sentence, token, "begin", "end" FROM tokens
"""

SCORE_WORDS = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid, * EXCLUDE (doc_id) FROM scored
"""

SCORE_KEYWORDS = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid, keywords, n_occurrences, score, rank FROM phrases WHERE rank <= 30
"""

KEYWORD_REPORT = f"""{ABSTRACT_KEYWORD_CTES}
SELECT doc_id AS pmid,
    CAST(row_number() OVER (PARTITION BY doc_id ORDER BY sentence, round(score, 6), "begin", "end") AS INTEGER)
        AS position,
    keywords, "begin", "end", score, sentence
FROM phrases JOIN occurrences USING (doc_id, keywords) WHERE rank <= 30 QUALIFY position <= 100
"""

DOCUMENT_KEYWORDS = f"""{_build_keyword_ctes("SELECT doc_id, text FROM documents", min_words=2)}
SELECT doc_id, keywords, n_occurrences, score, rank, min("begin") AS first_begin
FROM phrases JOIN occurrences USING (doc_id, keywords) WHERE rank <= 10 GROUP BY ALL
"""

CORPUS_KEYWORDS = f"""
SELECT keywords, count(*) AS n_articles, CAST(sum(n_occurrences) AS BIGINT) AS n_occurrences, min(score) AS best_score,
    avg(rank) AS mean_rank, keywords IN (SELECT lower(term) FROM healthterms) AS in_glossary
FROM ({SCORE_KEYWORDS}) GROUP BY keywords HAVING count(*) >= 2
"""

KEYWORDS_PER_SEARCH_TERM = f"""
WITH found AS (SELECT term, pmid, keywords FROM ({SCORE_KEYWORDS}) JOIN article_queue USING (pmid))
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, keywords) AS INTEGER) AS rank,
    keywords, count(*) AS n_articles, count(*) / n_all AS share
FROM found JOIN (SELECT term, count(DISTINCT pmid) AS n_all FROM found GROUP BY term) USING (term)
GROUP BY term, keywords, n_all QUALIFY rank <= 10
"""

KEYWORD_COOCCURRENCE = f"""
WITH best AS (
    SELECT pmid, keywords, count(*) OVER (PARTITION BY keywords) AS n FROM ({SCORE_KEYWORDS}) WHERE rank <= 10)
SELECT a.keywords AS keywords_a, b.keywords AS keywords_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    ln(count(*) * (SELECT count(DISTINCT pmid) FROM best) / (a.n * b.n)) AS pmi
FROM best a JOIN best b ON a.pmid = b.pmid AND a.keywords < b.keywords
GROUP BY a.keywords, b.keywords, a.n, b.n HAVING count(*) >= 3
"""

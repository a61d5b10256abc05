"""SQL fragments shared by the reference queries."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"

IS_TRANSIENT_FAILURE = "(status IS NULL OR status IN (408, 429) OR status >= 500)"

ALL_FETCHES = " UNION ".join(
    f"SELECT '{table}' AS source, seq, url, status, error, fetched_at FROM {table}"
    for table in ("glossary_pages", "code_pages", "search_pages", "article_pages")
)

ABSTRACT_TEXTS = f"""
SELECT pmid AS doc_id, abstract AS text
FROM articles
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY length(abstract) DESC, abstract DESC) = 1
    AND regexp_matches(abstract, '[^{WHITESPACE_CHARS}]')
"""


def tokenize_sql(text_expr: str) -> str:
    return rf"[lower(run) FOR run IN regexp_extract_all({text_expr}, '[\p{{L}}0-9]+')]"

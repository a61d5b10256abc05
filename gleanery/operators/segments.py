"""Sentence splitting and tokenization.

A document is a ``(doc_id, text)`` row with a unique id. ``begin`` and ``end`` are the inclusive, 0-based code point
offsets of a segment in the text. Only whole texts are shuffled: segments stay in their document's partition, so
later steps keyed by ``doc_id`` need no further shuffle. The partition count scales with the text volume while the
partition size stays bounded, so those steps sort in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

from gleanery.functions.text import (
    WHITESPACE_REGEX,
    WHITESPACE_CHARS,
    has_content,
    strip_text,
)
from gleanery.operators.skew import repartition_by_text_size

# Punctuation that is split from the start and end of a word.
CONTEXT_CHARS = "()?!.,"

_WORD_PATTERN = r"\A *+\p{L}++(?:[-']\p{L}++)*+\z"
# Exclude printable ASCII first, which is much faster than the full whitespace check.
_NON_STANDARD_SPACE_PATTERN = f"[^ -~](?<={WHITESPACE_REGEX})"
_SENTENCE_END_PATTERN = f"(?<=[.?!])(?={WHITESPACE_REGEX})"


def assemble_documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build one document per id from any table, keeping the longest text (the lexicographically greatest on ties)."""
    texts = df.select(col(id_col).alias("doc_id"), col(text_col).alias("text")).where(
        has_content("text")
    )
    return texts.groupBy("doc_id").agg(
        expr("max(struct(length(text), text)).text AS text")
    )


def split_sentences(docs: DataFrame) -> DataFrame:
    """Return one row per sentence, with ``doc_id``, ``sentence``, ``begin``, ``end`` and ``text``.

    A sentence ends at ``.``, ``?`` or ``!`` followed by whitespace. A line break alone does not end a sentence,
    because abstracts are often hard-wrapped.
    """
    sentence_array = split(rtrim("text", lit(WHITESPACE_CHARS)), _SENTENCE_END_PATTERN)
    segments = repartition_by_text_size(docs).select(
        "doc_id", posexplode(sentence_array).alias("sentence", "piece")
    )
    with_offsets = segments.withColumns(
        {"text": strip_text("piece"), "end": expr(_segment_end_offset_sql("sentence"))}
    )
    return with_offsets.selectExpr(
        "doc_id", "sentence", "end - length(text) + 1 AS begin", "end", "text"
    )


def tokenize(
    docs: DataFrame,
    context_chars: str = CONTEXT_CHARS,
    n_before: int = 0,
    n_after: int = 0,
) -> DataFrame:
    """Return one row per token, with ``doc_id``, ``pos``, ``sentence``, ``token``, ``begin`` and ``end``.

    Text is split on whitespace, and each leading or trailing character in ``context_chars`` becomes its own token.
    The remaining columns are used for scoring and, unlike ``pos`` and the offsets, do not require a sort:

    - ``word``: the lowercased token if it is letters, optionally joined by hyphens or apostrophes; otherwise null.
    - ``before_1``, ``after_1``, etc.: the ``word`` of the neighbouring tokens in the same sentence.
    - ``place``: a sort key that increases by 1 within a sentence and has a large gap between sentences.
    - ``opens_sentence``: whether the token is the first in its sentence.
    - ``n_sentences``: the number of sentences in the document.
    """
    delimiters = "".join(f"\\x{{{ord(char):x}}}" for char in " " + context_chars)
    token_pattern = lit(f" *+(?:[^{delimiters}](?:[^ ]*[^{delimiters}])?|[^ ])")

    def normalize_word(raw_token: Column) -> Column:
        return when(raw_token.rlike(_WORD_PATTERN), lower(ltrim(raw_token)))

    sentence_array = split(
        rtrim(regexp_replace("text", _NON_STANDARD_SPACE_PATTERN, " ")),
        _SENTENCE_END_PATTERN,
    )
    # With a plain posexplode, Spark would infer a filter that splits every text a second time.
    sentences = (
        repartition_by_text_size(docs)
        .select("doc_id", sentence_array.alias("cut"))
        .selectExpr("*", "size(cut) AS n_sentences")
        .selectExpr(
            "doc_id", "n_sentences", "posexplode_outer(cut) AS (sentence, text)"
        )
        .withColumn("piece", regexp_extract_all("text", token_pattern, 0))
        .withColumn("word", transform("piece", normalize_word))
    )
    context_exprs = {
        f"before_{distance}": f"slice(concat(array_repeat(NULL, {distance}), word), 1, size(word))"
        for distance in range(1, n_before + 1)
    } | {
        f"after_{distance}": f"slice(word, {distance + 1}, size(word))"
        for distance in range(1, n_after + 1)
    }
    zipped = arrays_zip(
        "piece", "word", *(expr(sql).alias(name) for name, sql in context_exprs.items())
    )

    tokens = sentences.select(
        "doc_id", "n_sentences", "sentence", posexplode(zipped)
    ).selectExpr(
        "doc_id",
        "n_sentences",
        "sentence",
        "col.*",
        "ltrim(col.piece) AS token",
        "shiftleft(bigint(sentence), 32) + pos AS place",
        "pos = 0 AS opens_sentence",
    )
    with_offsets = tokens.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1 AS pos",
        f"{_segment_end_offset_sql('place')} AS end",
    )
    scoring_cols = ("word", *context_exprs, "place", "opens_sentence", "n_sentences")
    begin_sql = "end - length(token) + 1 AS begin"
    return with_offsets.selectExpr(
        "doc_id", "pos", "sentence", "token", begin_sql, "end", *scoring_cols
    )


def _segment_end_offset_sql(order_col: str) -> str:
    """Return SQL for a segment's end offset: a running sum of lengths, as segments include leading whitespace."""
    return f"int(sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)) - 1"

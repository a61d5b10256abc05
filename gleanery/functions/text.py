"""Column expressions for text. Lengths and offsets are measured in code points."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

# Unicode White_Space plus the four ASCII separators. Spark's trim() only removes U+0020.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_REGEX = r"[\x1c-\x1f\p{IsWhite_Space}]"
NON_WHITESPACE_REGEX = f"[^{WHITESPACE_REGEX[1:]}"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def has_content(text: Column | str) -> Column:
    """True unless the text is null, empty or only whitespace."""
    return coalesce(regexp_like(text, lit(NON_WHITESPACE_REGEX)), lit(False))


def is_digits(text: Column | str) -> Column:
    """True if the text consists only of ASCII digits. A trailing newline is rejected."""
    return regexp_like(text, lit(r"\A[0-9]+\z"))


def split_definition(text: Column | str) -> Column:
    """Split ``term: definition`` on the first colon into a struct of the two stripped parts."""
    parts = split(text, ":", 2)
    return struct(
        strip_text(get(parts, 0)).alias("term"),
        strip_text(get(parts, 1)).alias("definition"),
    )


def remove_periods(text: Column | str) -> Column:
    """Remove all periods, whether inside a code or trailing."""
    return replace(text, lit("."))


def join_paragraphs(paragraphs: Column | str) -> Column:
    """Strip each paragraph and join them with a single space. Empty paragraphs are not skipped."""
    return array_join(transform(paragraphs, strip_text), " ")


def default_if_missing(text: Column | str, fetched: Column) -> Column:
    """Default a missing field to an empty string if the page was fetched. Return null if it was not."""
    return when(fetched, coalesce(text, lit("")))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}0-9]+"), 0), lambda word: lower(word)
    )


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFKD", text) for text in texts.to_pylist()],
        texts.type,
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name into a match key that ignores differences in accents, Unicode form, case and spacing."""
    decomposed = arrow_udf(_normalize_nfkd, StringType())(name)
    unaccented = regexp_replace(decomposed, r"\p{Mn}", "")
    return trim(regexp_replace(lower(unaccented), f"{WHITESPACE_REGEX}+", " "))

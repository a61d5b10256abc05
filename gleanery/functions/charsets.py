"""Decode page bodies using the charset that each page declares."""

from __future__ import annotations

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gleanery.functions.markup import find_tag_attributes

_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.IGNORECASE)
# Declarations are parsed as ASCII, so reject charsets that decode this differently, such as UTF-16 or escape codecs.
_ASCII_PROBE = r"<meta \u0041 +AGE->"
_DECODED_TYPE = pa.struct({"charset": pa.string(), "html": pa.string()})


def decode_page(body: bytes, content_type: str = "") -> tuple[str, str]:
    """Return the page's lowercase charset name and decoded text. Invalid bytes are replaced with U+FFFD.

    The first ``meta`` element that declares a charset takes precedence over the ``content_type`` header. Falls back
    to UTF-8 if neither declares one or the charset is unknown.
    """
    meta_tags = (
        find_tag_attributes(body.decode("latin-1"), "meta")
        if b"charset" in body.lower()
        else []
    )
    charset = next(
        filter(None, map(_charset_from_meta, meta_tags)), None
    ) or _charset_from_content_type(content_type)
    try:
        if charset and _ASCII_PROBE.encode().decode(charset) == _ASCII_PROBE:
            canonical_name = (
                codecs.lookup(charset)
                .name.replace("iso8859", "iso-8859")
                .replace("cp125", "windows-125")
            )
            return canonical_name, body.decode(charset, "replace")
    except (LookupError, ValueError):
        pass
    return "utf-8", body.decode("utf-8", "replace")


def _charset_from_content_type(content_type: str) -> str | None:
    match = _CHARSET_PATTERN.search(content_type)
    return match and match[1]


def _charset_from_meta(meta: dict[str, str]) -> str | None:
    is_content_type = meta.get("http-equiv", "").strip().lower() == "content-type"
    return meta.get("charset", "").strip() or (
        _charset_from_content_type(meta.get("content", "")) if is_content_type else None
    )


def decode_body(body: Column | str) -> Column:
    """Decode a binary column into a ``charset`` and ``html`` struct with :func:`decode_page`. Nulls are preserved."""

    def decode_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            (
                None if page is None else decode_page(page)
                for page in bodies.to_pylist()
            ),
            _DECODED_TYPE,
        )

    return arrow_udf(decode_batch, "charset string, html string")(body)

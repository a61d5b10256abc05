"""PII detection using only built-in Spark expressions, evaluated in the scan stage with no shuffle.

A regex finds candidate spans, a checksum or format rule validates them, and context keywords raise or lower their
scores. PII types easily confused with ordinary numbers start below the threshold, so they need a supporting keyword.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from gleanery.llm.documents import select_texts
from gleanery.llm.expressions import let, cumulative_sums

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.25
# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, i: term_fn(F.ascii(digit) - ord("0"), i)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def passes_luhn(match: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return _weighted_sum(reverse(_extract_digits(match)), luhn_term) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end and A-Z as 10-35, mod 97 must be 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        return (
            when(char < "A", remainder * 10 + code - ord("0")).otherwise(
                remainder * 100 + code - ord("A") + 10
            )
            % 97
        )

    rearranged = translate(concat(substr(match, lit(5)), left(match, lit(4))), " ", "")
    return F.length(rearranged).between(15, 34) & (
        aggregate(split(rearranged, ""), lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex.

    The country-specific length is tried first, so that an uppercase word after the IBAN is not consumed. If that
    fails, the pattern falls back to any length.
    """
    country_patterns = (
        rf"(?<=(?:{'|'.join(countries.split())})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<!\w\w)[A-Z][0-9]{{2}}(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _is_routing_number(match: Column) -> Column:
    return (
        _weighted_sum(match, lambda digit, i: digit * lit([3, 7, 1])[i % 3]) % 10 == 0
    )


def _has_valid_octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}+$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``needs`` is a cheap prefilter regex; texts that do not match it are skipped."""

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs: str = "[0-9]"


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("contact", "email", "mail", "mailto"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _has_valid_octets,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        0.8,
        passes_luhn,
        supporting=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        doubting=("invoice", "isbn", "order", "serial", "tracking"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        supporting=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        ),
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.85,
        passes_mod_97,
        supporting=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.+-].)[0-9]{8}(?![\w-])",
        0.3,
        _is_routing_number,
        supporting=("aba", "routing"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        supporting=("social security", "ssn"),
        doubting=("invoice", "order", "part", "serial"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w(+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        supporting=("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "secret",
        r"[\w+/-](?<![\w+/-]{2})[\w+/-]{19,}+",
        0.3,
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        supporting=("apikey", "bearer", "key", "password", "secret", "token"),
        doubting=("checksum", "commit", "public"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found by :func:`detect_pii_spans` for each row.

    Null and empty texts have no spans, and texts are never truncated. Rows are processed independently, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return select_texts(documents).select(
        "doc_id", detect_pii_spans(col("text"), recognizers, min_score).alias("spans")
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` structs, sorted by start and then by recognizer order.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Matches of the same kind are leftmost and
    non-overlapping; matches of different kinds may overlap. A match that fails validation is dropped, and its
    substrings are not retried. With the defaults, context keywords can never suppress an email or IP address, a card
    number, an international phone number or an IBAN.
    """
    spans_by_prefilter: dict[str, list[Column]] = {}
    for recognizer_idx, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            _find_candidate_spans(text, recognizer, recognizer_idx)
        )
    candidates = (
        when(text.rlike(prefilter), concat(*spans)).otherwise(array())
        for prefilter, spans in spans_by_prefilter.items()
    )
    accepted = sort_array(
        F.filter(concat(*candidates), lambda span: span["score"] >= min_score)
    )
    return transform(
        accepted,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def _find_candidate_spans(
    text: Column, recognizer: Recognizer, recognizer_idx: int
) -> Column:
    """Return the scored candidate spans for one recognizer.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(recognizer_idx).alias("order"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(
                    recognizer.confirm(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(cumulative_sums(segment_lengths), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = concat_ws(
        " ",
        right(text_before, lit(CONTEXT_CHARS)),
        left(text_after, lit(CONTEXT_CHARS)),
    )
    score = lit(recognizer.score)
    for keywords, delta in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if keywords:
            score += when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"),
                delta,
            ).otherwise(0)
    return least(F.round(score, 2), lit(1.0))

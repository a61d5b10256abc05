"""Test PII detection against reference Python regexes. All addresses, numbers and tokens are synthetic."""

import hashlib
import random
import re

import pytest

from gleanery.llm.personal_data import IBAN_COUNTRIES, find_personal_data
from gleanery.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_sample_dir, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_luhn_valid(match):
    return (
        sum(
            sum(divmod(digit << pos % 2, 10))
            for pos, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    spans_by_doc = dict(
        collect_rows(find_personal_data(documents(spark, enumerate(texts))))
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *"..  --@@+()_aZé😀\n",
        "25",
        "256.",
        "1.2.",
        "a@b.c",
        "+1 ",
        "0000",
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_DETECTORS]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_DETECTORS.keys()


def test_report_has_span_counts_and_digest_for_every_document(spark):
    expected = []
    for row in read_sample_rows():
        spans = plain_spans(row.text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_DETECTORS
                ),
                digest,
            )
        )
    report = collect_rows(personal_data_report(spark, get_sample_dir()))
    assert_same_rows([row[:6] for row in report], expected)
    assert all(2 * row.n_spans == row.spans.count(":") for row in report)


def test_detects_iban_for_every_country_regardless_of_trailing_text(spark):
    rng, cases = random.Random(2), []
    for length, country in [
        (length, code)
        for length, codes in IBAN_COUNTRIES.items()
        for code in codes.split()
    ]:
        account = "".join(rng.choices("0123456789AB", k=length - 4))
        checksum = (
            98
            - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
        )
        for check_digits, suffix in (
            (checksum, "BIC GKCCBEBB"),
            (checksum, "EUR 50"),
            (checksum - 1, "EUR 50"),
        ):
            iban = rng.choice(["", " ", " "]).join(
                re.findall(".{1,4}", f"{country}{check_digits:02d}{account}")
            )
            cases.append(
                (
                    f"IBAN {iban} {suffix}",
                    [(5, 5 + len(iban))] if check_digits == checksum else [],
                )
            )
    actual = detect_spans(spark, [text for text, _ in cases])
    assert [[span[1:3] for span in spans if span[0] == "iban"] for spans in actual] == [
        spans for _, spans in cases
    ]


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00.": [("iban", 0.85)],
        "to DE88 3704 0044 0532 0130 00.": [],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "see 4111111111111111": [("card", 0.8)],
        "Visa 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.55)],
        "card 4111111111111112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "routing 123456780": [("routing_number", 0.65)],
        "routing 123456781": [],
        "lot 123456780": [],
        "routing" + " " * 40 + "123456780": [],
        "SSN 123-45-6789": [("ssn", 0.85)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (202) 555-0143": [("local_phone", 0.75)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "recall (202) 555-0143": [],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': [("secret", 0.65)],
        "0a1b2c3d4e5f6a7b8c9d0e1f": [],
    }
    actual = [
        [(kind, score) for kind, _, _, score in spans]
        for spans in detect_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize("run", ["1", "1 ", "a", "a.", "+1"])
def test_long_repeated_prefix_does_not_hang_or_hide_later_match(spark, run):
    text = run * 200_000 + "\nx@y.example"
    assert detect_spans(spark, [text]) == [[("email", len(text) - 11, len(text), 0.9)]]


def test_offsets_are_correct_across_thousands_of_matches(spark):
    text = "".join(f"😀 u{number}@y.example " for number in range(20_000))
    assert [span[:3] for span in detect_spans(spark, [text])[0]] == plain_spans(text)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_pass_through_without_spans(spark, rows):
    assert_same_rows(
        find_personal_data(documents(spark, rows)), [(row[0], []) for row in rows]
    )

"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest

from reelyard.llm.identifiers import KINDS, find_identifiers
from reelyard.llm.personal_data import disclosure_risks, find_personal_data, sanitise
from reelyard.llm.queries import personal_data_spans
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    spans = [
        (kind, *m.span())
        for kind in KINDS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_disclosure_texts():
    """Build texts whose terms co-occur with an email address at different rates.

    'Quenby' appears only with the address, 'Zorvath' also appears once without it,
    and 'write' appears in almost every text.
    """
    email_texts = [
        f"{generate_text(n, 20)} write to Zorvath Quenby at ZQ@example.org. Thanks, quenby!"
        for n in range(4)
    ]
    duplicate_texts = [f"Ulbrecht has 192.0.2.7 {generate_text(9)}"] * 5
    return [
        *email_texts,
        "Zorvath is a name.",
        *duplicate_texts,
        *(f"{generate_text(n)} write to us at home. Thanks" for n in range(200)),
    ]


def test_identifiers_match_reference_regexes():
    fragments = [
        *"a@@..-_+ ()é😀\n",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "0.0.007",
        "+1 (555) 010",
        "4111 1111",
        "11111111",
    ]
    rng, kind_counts = random.Random(1), Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert find_identifiers(text) == find_reference_spans(text)
        kind_counts.update(kind for kind, *_ in find_reference_spans(text))
    assert min(kind_counts[kind] for kind in KINDS) > 20


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 500_000 + " @",
        "7" * 500_000,
        "+1" + " " * 500_000,
        " @a.b" * 100_000,
        "1.1.1." + "9" * 9_000,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start_time < 5


def test_sample_report_matches_reference_spans(spark, sample_inputs):
    reports_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_inputs).collect()
    }
    for row in read_input_rows(sample_inputs, "documents"):
        spans, report = find_reference_spans(row["text"]), reports_by_id.pop(
            row["doc_id"]
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert report[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            report.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(report.spans.split(",")) and bool(
            report.spans
        ) == bool(spans)
    assert not reports_by_id


def test_disclosure_is_mutual_information_over_information_content(spark):
    risks = {
        row.term: row.disclosure
        for row in disclosure_risks(
            make_documents(spark, make_disclosure_texts())
        ).collect()
    }
    prior = 4 / (len(make_disclosure_texts()) + 1)
    assert risks["quenby"] == pytest.approx(1)
    assert risks["zorvath"] == pytest.approx(
        math.log(4 / 5 / prior) / math.log(1 / prior)
    )
    assert risks["write"] < 0.05 and "ulbrecht" not in risks


@pytest.mark.parametrize("large", [False, True])
def test_high_risk_terms_are_generalised_or_redacted(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = sorted(
        find_personal_data(make_documents(spark, make_disclosure_texts())).collect()
    )
    assert (
        rows[0].text
        == f"{generate_text(0, 20)} write to Z. [REMOVED] at [EMAIL]. Thanks, [REMOVED]!"
    )
    assert [
        (kind, make_disclosure_texts()[0][start:end])
        for kind, start, end in rows[0].spans
    ] == [
        ("generalised", "Zorvath"),
        ("removed", "Quenby"),
        ("email", "ZQ@example.org"),
        ("removed", "quenby"),
    ]
    assert [row.text for row in rows[4:]] == [
        text.replace("192.0.2.7", "[IP]") for text in make_disclosure_texts()[4:]
    ]


def collect_disclosure_risks(spark, texts):
    return {
        row.term: row.disclosure
        for row in disclosure_risks(make_documents(spark, texts)).collect()
    }


def test_duplicate_documents_do_not_lower_disclosure_risk(spark):
    texts = make_disclosure_texts() + [
        make_disclosure_texts()[0],
        (0, make_disclosure_texts()[0]),
    ]
    risks = collect_disclosure_risks(spark, texts)
    prior = 6 / (len(texts) + 1)
    assert risks["quenby"] == pytest.approx(1)
    assert risks["zorvath"] == pytest.approx(
        math.log(6 / 7 / prior) / math.log(1 / prior)
    )
    assert "ulbrecht" not in risks


def test_redacts_name_far_from_email_address(spark):
    texts = [f"Quenby {generate_text(n)} zq@example.org" for n in range(4)] + [
        generate_text(n) for n in range(200)
    ]
    rows = sorted(sanitise(make_documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        f"[REMOVED] {generate_text(n)} [EMAIL]" for n in range(4)
    ] + texts[4:]


def test_terms_inside_email_addresses_are_not_counted(spark):
    texts = [
        f"{generate_text(n)} {'Quenby' * (n < 3)} quenby@example.org" for n in range(9)
    ] + [generate_text(n) for n in range(50)]
    risks = collect_disclosure_risks(spark, texts)
    assert risks["quenby"] == pytest.approx(1) and "example" not in risks


def test_redacts_all_names_in_repeated_contact_list(spark):
    names = generate_text(1, 5_000, "qrstuvwxyz").split()
    addresses = [f"user{n}@example.org" for n in range(5_000)]
    texts = [
        " ".join(random.Random(n).sample(names, len(names)) + addresses)
        for n in range(3)
    ]
    rows = sorted(
        sanitise(
            make_documents(spark, texts + [generate_text(n) for n in range(20)])
        ).collect()
    )
    assert [Counter(row.text.split()) for row in rows[:3]] == [
        {"[REMOVED]": 5_000, "[EMAIL]": 5_000}
    ] * 3


def test_handles_edge_case_rows(spark):
    contact_list_text = " ".join(f"user{n}@example.org" for n in range(20_000))
    pii_rows = [
        (None, "😀 +10.20.30.40.555 x"),
        (7, contact_list_text),
        (7, contact_list_text),
    ]
    sanitised_df = sanitise(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS + pii_rows))
    )
    rows = sanitised_df.collect()
    expected = [
        (None, "😀 [PHONE] x"),
        *[(7, " ".join(["[EMAIL]"] * 20_000))] * 2,
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert_preserves_extra_columns(sanitised_df, rows)


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []

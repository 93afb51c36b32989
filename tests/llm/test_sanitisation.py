"""Tests for PII detection and term redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import read_raw_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id, corpus
from tierlake.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tierlake.llm.queries import find_personal_data
from tierlake.llm.sanitisation import (
    DisclosurePolicy,
    sanitise,
    compute_term_disclosures,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ ()a_é019",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "0000000",
    "4111 1111 1111 1111",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(
        int(char) for i, digit in enumerate(digits) for char in str(digit << i % 2)
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_find_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    actual = [identifier[:3] for identifier in find_identifiers(text.encode())]
    assert actual == reference_find_identifiers(text.encode().decode("latin-1"))


@pytest.mark.parametrize("unit", [b"a", b"1", b"1 ", b"a@", b"+1("])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    identifiers = list(find_identifiers(unit * 300_000 + b"! a@b.example"))
    assert [identifier.value for identifier in identifiers] == [b"a@b.example"]


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = ["quorn a@b.example"] * 3 + ["A@B.example", "quorn", "quorn", *[None] * 10]
    actual = [
        row.disclosure
        for row in compute_term_disclosures(corpus(spark, texts)).collect()
    ]
    expected = math.log((3 / 16) / (4 / 16 * 5 / 16)) / -math.log(4 / 16)
    assert actual == pytest.approx([expected] * 2)


@pytest.mark.parametrize("broadcast_terms", [0, 100])
def test_high_disclosure_terms_are_generalised_or_removed_in_all_documents(
    spark, broadcast_terms
):
    pii_texts = ["Ask Märzbach of Xyloquay at jo@mail.example today"] * 12
    safe_texts = [f"ask Märchen of March at {i} today" for i in range(200)]
    texts = [
        *pii_texts,
        "🍺 with XYLOQUAY",
        "Loner 10.0.0.1",
        *safe_texts,
        *EDGE_CASE_TEXTS,
    ]
    result_df = sanitise(corpus(spark, texts), broadcast_terms=broadcast_terms)
    spans, sanitised = zip(*collect_ordered_by_id(result_df, "spans", "sanitised_text"))
    assert sanitised[0] == "Ask Mär* of [REMOVED] at [EMAIL] today"
    assert spans[0] == [("generalised", 4, 12), ("removed", 16, 24), ("email", 28, 43)]
    assert (sanitised[12], spans[12]) == ("🍺 with [REMOVED]", [("removed", 7, 15)])
    assert sanitised[13] == "[REMOVED] [IP]"
    assert list(sanitised[14:]) == texts[14:]
    assert not any(spans[14:])


def test_name_is_redacted_regardless_of_distance_from_identifier(spark):
    filler = "and so on " * 20
    texts = [f"Xyloquay {filler}jo@mail.example"] * 2 + [filler] * 30
    sanitised = collect_ordered_by_id(sanitise(corpus(spark, texts)), "sanitised_text")
    assert sanitised == [f"[REMOVED] {filler}[EMAIL]"] * 2 + texts[2:]


def test_disclosures_above_threshold_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(99)]
    emails = [f"p{n}@mail.example" for n in range(20)]
    docs = [
        rng.sample(words, 4) + rng.sample(emails, rng.choice([0, 0, 3]))
        for _ in range(40)
    ]

    def support(*terms: str) -> float:
        return sum(set(terms) <= set(doc) for doc in docs) / len(docs)

    def max_disclosure(word: str) -> float:
        cooccurring = [email for email in emails if support(word, email)]
        scores = [
            1 - math.log(support(word, e) / support(word), support(e))
            for e in cooccurring
        ]
        return max(scores, default=0)

    expected = [score for score in map(max_disclosure, words) if score > 0.75]
    actual = compute_term_disclosures(
        corpus(spark, map(" ".join, docs)), above=0.75
    ).collect()
    # Each word is scored twice: once as the full word and once as its stem.
    assert sorted(row.disclosure for row in actual) == pytest.approx(
        sorted(expected * 2)
    )


def test_protected_word_and_correlated_terms_are_removed(spark):
    texts = [
        *["has flumox , takes zorbicil"] * 4,
        *["has a cold , takes tea"] * 30,
        "Flumox",
    ]
    policy = DisclosurePolicy(protected_words=("flumox",))
    sanitised = collect_ordered_by_id(
        sanitise(corpus(spark, texts), policy), "sanitised_text"
    )
    assert set(sanitised) == {"has [REMOVED] , takes [REMOVED]", texts[4], "[REMOVED]"}


def test_term_below_min_support_is_not_redacted(spark):
    texts = ["once 10.0.0.1", "twice 10.0.0.2", "twice 10.0.0.2"]
    result_df = sanitise(corpus(spark, texts), DisclosurePolicy(min_support=2))
    assert collect_ordered_by_id(result_df, "sanitised_text") == [
        "once [IP]",
        *["[REMOVED] [IP]"] * 2,
    ]


def test_overlapping_identifiers_are_redacted_together_and_common_ones_have_no_disclosure(
    spark,
):
    actual = collect_ordered_by_id(
        sanitise(corpus(spark, ["to 1.2.3.4@x.example!"] * 4)),
        "spans",
        "sanitised_text",
    )
    assert actual == [([("email", 3, 20), ("ip", 3, 10)], "to [EMAIL]!")] * 4


def test_find_personal_data_counts_and_hashes_identifier_spans(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in find_personal_data(spark, sample_dir).collect()
    }
    for doc in read_raw_rows(sample_dir, "documents"):
        spans = sorted(
            reference_find_identifiers(doc["text"]), key=lambda span: span[1]
        )
        span_strings, row = [":".join(map(str, span)) for span in spans], rows_by_id[
            doc["doc_id"]
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert set(span_strings) <= set(row.spans.split(","))

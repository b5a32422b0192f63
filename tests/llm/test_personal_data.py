"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from haulbook.llm import plans
from haulbook.llm.disguises import IDENTIFIER_PREFILTER_PATTERN, build_default_chain
from haulbook.llm.personal_data import (
    PII_TYPES,
    find_spans,
    redact_personal_data,
    with_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df

CHAIN = build_default_chain()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = {
    "ann [at] example [dot] org": "email",
    "Ann.Lee(AT)mail.example.com": "email",
    "ann dot lee at mail dot example dot com": "email",
    "ann @ example.com": "email",
    "j\N{CYRILLIC SMALL LETTER O}hn@example.com": "email",
    "ann\N{FULLWIDTH COMMERCIAL AT}exa\N{ZERO WIDTH SPACE}mple.com": "email",
    "one nine two dot zero dot two dot 17": "ip",
    "192[.]0[.]2[.]17": "ip",
    "four one one one 1111 1111 111\N{MATHEMATICAL BOLD DIGIT ONE}": "card",
    "plus one five five five zero one zero zero one two three": "phone",
    "+49 fünf fünf fünf null eins null \N{ARABIC-INDIC DIGIT ONE}234": "phone",
}
FRAGMENTS = [
    *"a@.._+- ()1é\n",
    "b.c",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111 1111",
    "1111-1111",
    "+1 555",
    "5550100",
]
OBFUSCATION_FRAGMENTS = [
    *"ab .-+(",
    " dot ",
    "[AT]",
    "(.)",
    " at ",
    "com",
    "one",
    "Two ",
    "plus ",
    "fünf",
    "one dot one",
]


def brute_force_pii_spans(text):
    def is_valid(pii_type, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits[::-1])
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if pii_type == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (pii_type, *m.span())
        for pii_type in PII_TYPES
        for m in re.finditer(PATTERNS[pii_type], text)
        if is_valid(pii_type, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text, CHAIN) if not span.disguised
    ] == brute_force_pii_spans(text)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(OBFUSCATION_FRAGMENTS), max_size=25).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert pc.match_substring_regex(
        pa.scalar(text), IDENTIFIER_PREFILTER_PATTERN
    ).as_py() or not find_spans(text, CHAIN)


def test_obfuscated_spans_map_to_exact_source_offsets(spark):
    prefix = "\U0001f69a un\N{SOFT HYPHEN}til (dot) seven eight, see: "
    rows = collect_sorted_by_id(
        with_personal_data(
            make_documents_df(
                spark, [f"{prefix}{text}; bye" for text in OBFUSCATED_PII_CASES]
            )
        )
    )
    assert [
        [span for span in row["personal_data"] if span["disguised"]] for row in rows
    ] == [
        [
            {
                "kind": pii_type,
                "start": len(prefix),
                "end": len(prefix + text),
                "disguised": True,
            }
        ]
        for text, pii_type in OBFUSCATED_PII_CASES.items()
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product.",
        "We met at noon. Come at example.com",
        "one, two, three",
    ],
)
def test_ordinary_text_is_not_flagged(text):
    assert find_spans(text, CHAIN) == []


def test_valid_phone_span_excludes_following_word():
    assert find_spans("+1 555 010 0123 un ami", CHAIN) == [("phone", 0, 15, False)]


@pytest.mark.parametrize("unit", ["a", "1", "1.", " ", "a@", " at a", "one "])
def test_long_repetitive_text_is_fully_scanned_in_linear_time(unit):
    text = unit * 50_000 + "; ann@example.com"
    start_time = time.process_time()
    assert find_spans(text, CHAIN)[-1] == ("email", len(text) - 15, len(text), False)
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_pii_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Mail ann@192.0.2.17 or bob [at] example.org, ip 192.0.2.1.",
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"redacted": lit(1), "row": lit(2), "personal_data": lit(3)}
    )
    *clean_rows, pii_row = collect_sorted_by_id(docs_df)
    assert collect_sorted_by_id(redact_personal_data(docs_df)) == [
        *clean_rows,
        pii_row | {"text": "Mail [EMAIL] or [EMAIL], ip [IP]."},
    ]
    assert [
        len(row["personal_data"])
        for row in collect_sorted_by_id(with_personal_data(docs_df))
    ] == [0] * len(EDGE_CASE_TEXTS) + [4]


def test_plan_matches_reference_patterns(spark, sample):
    docs = collect_sorted_by_id(plans.read_corpus_table(spark, sample, "documents"))
    for doc, row in zip(
        docs,
        collect_sorted_by_id(plans.personal_data_spans(spark, sample)),
        strict=True,
    ):
        spans = brute_force_pii_spans(doc["text"])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]

"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the original text and on the deobfuscated text. Matches found only in the second pass are
mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, nvl2, struct

from haulbook.llm.batches import with_text_metrics
from haulbook.llm.disguises import (
    IDENTIFIER_PREFILTER_PATTERN,
    Transducer,
    NormalizedText,
    build_default_chain,
)

# This order breaks ties between spans with the same start.
PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The location of a PII match in code points, with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace the ``personal_data`` column, a list of `Span` sorted by start and then kind.

    Full texts are searched in linear time. A null or empty text gives an empty list. Spans of different kinds may
    overlap. Duplicate rows are preserved, and empty input gives empty output.
    """
    chain = build_default_chain()
    return with_text_metrics(
        docs,
        lambda: lambda texts: {"personal_data": _find_spans_batch(texts, chain)},
        "personal_data array<struct<kind string, start int, end int, disguised boolean>>",
    )


def redact_personal_data(
    docs: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace each span that `with_personal_data` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. A null text stays null. Other columns are unchanged,
    except ``length_column``, which is set to the new character count in redacted rows.
    """
    chain = build_default_chain()

    def redact_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        indexed_spans = enumerate(_find_spans_batch(texts, chain))
        return {
            "redacted": [
                _redact_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in indexed_spans
            ]
        }

    redacted_docs = with_text_metrics(
        docs.select(struct("*").alias("row"), "text"),
        lambda: redact_batch,
        "redacted string",
    )
    updated_row = col("row").withField("text", col("redacted"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, length("redacted").cast(docs.schema[length_column].dataType)
        )
    return redacted_docs.select(
        nvl2("redacted", updated_row, "row").alias("row")
    ).select("row.*")


def find_spans(text: str, chain: list[Transducer]) -> list[Span]:
    """Return the plain PII spans in ``text``, plus those found after deobfuscating it with ``chain``."""
    spans = list(find_plain_spans(text))
    coverage = {kind: bytearray(len(text)) for kind in PII_TYPES}
    for span in spans:
        coverage[span.kind][span.start : span.end] = b"\1" * (span.end - span.start)
    normalized = NormalizedText(text, chain)
    for span in find_plain_spans(normalized.text):
        start, end = normalized.source_span(span.start, span.end)
        already_covered = coverage[span.kind][start:end]
        # An email may be partly obfuscated, but a number that is already valid must not extend into the next word.
        if not (all(already_covered) if span.kind == "email" else any(already_covered)):
            spans.append(Span(span.kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spans_batch(texts: pa.Array, chain: list[Transducer]) -> list[list[Span]]:
    """Apply `find_spans` to a batch, using an Arrow regex prefilter to skip texts that cannot contain a match."""
    spans_by_row: list[list[Span]] = [[]] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, IDENTIFIER_PREFILTER_PATTERN)
    ):
        spans_by_row[row] = find_spans(texts[row].as_py(), chain)
    return spans_by_row


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each domain and scanning backwards for the local part.

    A regex that starts at the local part would take quadratic time on a long run of letters.
    """
    previous_email_end = previous_domain_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_email_end, previous_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        previous_domain_start = domain.start()
        if start < domain.start():
            previous_email_end = domain.end()
            yield Span("email", start, previous_email_end)


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(character.isdigit() for character in match) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

"""Transducers that normalize commonly obfuscated identifiers and map output offsets back to the source text."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# The digits from 0 to 9 in English, Spanish, French, German and Portuguese.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zero um dois três quatro cinco seis sete oito nove",
)
# Cyrillic and Greek letters, dashes and dots, paired with their ASCII look-alikes.
_CONFUSABLES = (
    ("авекмнорстухіјѕԁԛԝ", "abekmhopctyxijsdqw"),
    ("αβεικνορτυχ", "abeikvoptux"),
    ("‐‑‒–−·•。", "-----..."),
)
# Zero-width characters, for use inside a regex character class.
_INVISIBLE_CHARS = "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
# A bare "at" is a common word, so it is treated as "@" only before a domain with one of these TLDs.
_TOP_LEVEL_DOMAINS = (
    "au biz br ca cn co com de edu es eu fr gov info io jp net nl org pt ru uk"
)

_DIGITS_BY_NAME = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGITS_BY_NAME)})"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
_DOT_PATTERN = rf"(?: ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot )"
_TLD_PATTERN = rf"(?:{'|'.join(_TOP_LEVEL_DOMAINS.split())})\b"
_SUBDOMAINS_PATTERN = rf"(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_DOT_PATTERN})){{0,8}}"

# Only texts that match this pattern can contain an identifier, obfuscated or not. Uses RE2 syntax.
IDENTIFIER_PREFILTER_PATTERN = rf"[0-9@]|[^\x00-\x7f\xc0-\xff]|(?i: dot |{_OPEN}(?:at|dot|\.){_CLOSE}|{_DIGIT_NAME_PATTERN}[ ().-]+{_DIGIT_NAME_PATTERN}\b)"


class Edit(NamedTuple):
    """An output span and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Rewrite:
    """Replaces each match of a pattern."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


@dataclass(frozen=True)
class CharacterMap:
    """Replaces characters one-to-one, preserving offsets."""

    table: dict[int, str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        return text.translate(self.table), []


Transducer = Rewrite | CharacterMap


class NormalizedText:
    """The result of applying a chain of transducers to a text."""

    def __init__(self, text: str, chain: list[Transducer]):
        self._edits = []
        for transducer in chain:
            text, edits = transducer(text)
            self._edits.append(edits)
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the original text."""
        for edits in reversed(self._edits):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def build_default_chain() -> list[Transducer]:
    """Build the default normalization chain.

    It strips invisible characters, folds case and homoglyphs, then converts spelled-out digits, "plus", "at" and "dot".
    """

    def replace_with(pattern: str, replacement: str) -> Rewrite:
        return Rewrite(re.compile(pattern), lambda match: replacement)

    bracketed_at = f" ?{_OPEN}(?:at|@){_CLOSE} ?"
    bare_at = f" at (?={_SUBDOMAINS_PATTERN}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}{_TLD_PATTERN})"
    spaced_at = rf" @ (?={_SUBDOMAINS_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:\.|{_DOT_PATTERN}){_TLD_PATTERN})"
    return [
        replace_with(f"[{_INVISIBLE_CHARS}]+", ""),
        CharacterMap(_build_homoglyph_map()),
        Rewrite(
            re.compile(
                rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?={_DIGIT_NAME_PATTERN}\b))?"
            ),
            lambda match: _DIGITS_BY_NAME[match[1]],
        ),
        replace_with(r"plus(?<!\wplus) ?(?=[0-9])", "+"),
        replace_with(f"{bracketed_at}|{bare_at}|{spaced_at}", "@"),
        replace_with(_DOT_PATTERN, "."),
    ]


def _build_homoglyph_map() -> dict[int, str]:
    """Map Unicode digits, compatibility forms (such as full-width letters) and homoglyphs to lowercase ASCII."""
    table = {ord(letter): letter.lower() for letter in string.ascii_uppercase + "ÉÊÜ"}
    for code_point in range(0x80, 0x20000):
        character = chr(code_point)
        if character.isdecimal():
            table[code_point] = str(unicodedata.decimal(character))
        elif (
            len(normalized := unicodedata.normalize("NFKC", character)) == 1
            and normalized.isascii()
        ):
            table[code_point] = normalized.lower()
    for homoglyphs, normalized in _CONFUSABLES:
        table |= {
            ord(form): target
            for char, target in zip(homoglyphs, normalized)
            for form in (char, char.upper())
        }
    return table


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1

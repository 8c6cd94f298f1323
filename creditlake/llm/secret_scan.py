"""Secrets in texts: keyword search first, patterns only at the hits, checksums last.

One Aho-Corasick pass finds every keyword of every kind in a text. The pattern
of a kind is then tried only at the places where its keyword stands. Kinds
whose tokens embed a checksum are reported only if it holds. Runs of
hexadecimal digits have no keyword; they are found by their length alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame

from creditlake.llm.spans import Span, find_in_texts

ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
#: Digits of the base-62 checksums.
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "checked")


def checksum_holds(body: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    value, digits = zlib.crc32(body[:-6]), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(reversed(digits)) == body[-6:]


def _match(kind: str, raw: bytes, at: int) -> tuple[int, bool] | None:
    """End of the pattern's match at ``at``, and whether it is a secret."""
    if kind == "assign":
        found = ASSIGN.match(raw, at)
        return found and (found.end(), len(found[1]) >= 8)
    if kind == "access":
        found = ACCESS.match(raw, at)
        return found and (found.end(), found.end() - at >= 16)
    found = CHECKED.match(raw, at)
    return found and (found.end(), checksum_holds(found[1]))


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(raw: bytes, automaton: ahocorasick.Automaton) -> list[Span]:
    """Byte spans of one text's secrets, by start and then kind."""
    spans = [Span("hex", m.start(), m.end()) for m in HEX.finditer(raw)]
    free = dict.fromkeys(KEYWORDS, 0)
    hits = [(end + 1 - length, kind) for end, (kind, length) in automaton.iter(raw.lower().decode("latin-1"))]
    for start, kind in sorted(hits):
        if start >= free[kind] and (found := _match(kind, raw, start)):
            free[kind], secret = found
            if secret:
                spans.append(Span(kind, start, free[kind]))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The secrets of every document's whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and
    ``end`` in code points, end exclusive, by start and then kind. Kinds:
    ``assign`` (a value of eight or more characters given to a password,
    secret, token or API key), ``access`` (access key ids), ``hex`` (32 or
    more hexadecimal digits) and ``checked`` (access tokens whose embedded
    checksum holds). Matches of one kind don't overlap. ``documents`` needs
    ``doc_id`` and ``text``; other columns are ignored, null and empty texts
    have no spans, and repeated rows give repeated results.
    """

    def finder() -> Callable[[bytes], list[Span]]:
        automaton = keyword_automaton()
        return lambda raw: find_secrets(raw, automaton)

    return find_in_texts(documents, finder)

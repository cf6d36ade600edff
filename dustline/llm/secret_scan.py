"""Secret scan: find passwords, keys and tokens in document texts, and redact them.

An Aho-Corasick automaton finds the keywords that every kind of secret but plain
hexadecimal strings contains; regular expressions run only where a keyword stands.
Tokens that embed a checksum count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from functools import lru_cache

from pyspark.sql import DataFrame

from dustline.llm.spans import find_spans, redact, span_report

#: Kinds in the order that ties between spans are listed in.
KINDS = ("assign", "access", "hex", "token", "slack", "pem")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
#: Tokens that end in the base-62 CRC-32 of the 30 characters after their prefix.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
SLACK = re.compile(rb"xox[abeprs]-[A-Za-z0-9-]{20,}")
PEM = re.compile(rb"-----BEGIN ([A-Z ]*PRIVATE KEY)-----")
PEM_END = re.compile(rb"-----END ([A-Z ]*PRIVATE KEY)-----")
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Keyword in lower case: the pattern anchored at it, and its kind.
ANCHORED = {
    **{word: (ASSIGN, "assign") for word in ASSIGN_WORDS},
    b"akia": (ACCESS, "access"),
    **{word: (CHECKED, "token") for word in (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_", b"npm_")},
    b"xox": (SLACK, "slack"),
    b"-----begin": (PEM, "pem"),
}


@lru_cache(maxsize=1)
def automaton():
    """Keywords as an Aho-Corasick automaton over bytes, each read as one character."""
    import ahocorasick

    made = ahocorasick.Automaton()
    for word in ANCHORED:
        made.add_word(word.decode("latin-1"), word)
    made.make_automaton()
    return made


def base62_crc(body: bytes) -> bytes:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit : digit + 1] + digits
    return digits


def _valid(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    if kind == "token":
        return base62_crc(match[1]) == match[2]
    return True


def _ends_of_keys(text: bytes) -> dict[bytes, list[int]]:
    """Where the end marks of private keys end, by label and in order."""
    ends: dict[bytes, list[int]] = {}
    for match in PEM_END.finditer(text):
        ends.setdefault(match[1], []).append(match.end())
    return ends


def _in_code_points(text: bytes, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Byte offsets as code points; every part of the text is counted once."""
    if text.isascii():
        return found
    places, at, count = {}, 0, 0
    for place in sorted({x for _, start, end in found for x in (start, end)}):
        count += len(text[at:place].decode())
        places[place], at = count, place
    return [(kind, places[start], places[end]) for kind, start, end in found]


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in a text, in code points, by start and then kind.

    Matches of one kind never overlap: as in a scan from the left, what stands
    inside an earlier match is not looked at again, also if that match was dropped.
    """
    text = text.encode()
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    free, key_ends = dict.fromkeys(KINDS, 0), None
    hits = sorted((end - len(word) + 1, word) for end, word in automaton().iter(text.lower().decode("latin-1")))
    for start, word in hits:
        pattern, kind = ANCHORED[word]
        if start >= free[kind] and (match := pattern.match(text, start)):
            end = match.end()
            if kind == "pem":
                key_ends = _ends_of_keys(text) if key_ends is None else key_ends
                ends = key_ends.get(match[1], [])
                later = bisect_right(ends, end)
                if later == len(ends):
                    continue
                end = ends[later]
            free[kind] = end
            if _valid(kind, match):
                found.append((kind, start, end))
    return sorted(_in_code_points(text, found), key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets: (doc_id, spans), an array of (kind, start, end) in code points.

    A null text counts as empty and has none. Repeated rows stay repeated; an empty
    table gives an empty result; other columns are not read.
    """
    return find_spans(docs, secrets_in)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three base kinds, all spans as kind:start:end, and a digest of the base ones."""
    return span_report(find_secrets(docs), ("assign", "access", "hex"))


def redact_secrets(docs: DataFrame, mark: str = "[secret removed]") -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    return redact(docs, secrets_in, mark)

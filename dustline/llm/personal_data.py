"""Personal data in texts: mail addresses, IP addresses, card and phone numbers, also disguised ones.

Plain identifiers are found as they stand. Then small transducers rewrite what hides
others: look-alike letters, digits written as words, and "at" and "dot" for the
signs. Each rewritten piece keeps its place in the source, so what is found in the
rewritten text is reported where it stands in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

from pyspark.sql import DataFrame

from dustline.llm.spans import find_spans, redact, span_report

#: Kinds in the order that ties between spans are listed in; hidden ones were found in the rewritten text.
KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, *(f"hidden_{kind}" for kind in KINDS))

#: A search starts where a run of address characters does, so a long run is read once.
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL_HERE.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
#: Runs of fewer digits are no card numbers; a longer run is one match, and dropped.
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухАВЕІЈКМНОРСЅТУХαικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abeijkmhopcstyxABEIJKMHOPCSTYXaikvopuxABEZHIKMNOPTYX"))
#: Compatibility forms of characters that are the same letter or digit in another dress.
DRESSED = ("<wide>", "<font>", "<circle>", "<small>")
#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
_word = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r"|[0-9])"
#: Three or more digits in a row of which the first is a word; "plus" may stand before them.
SPELLED = rf"\b(?:plus[ -]{{1,3}})?(?!\d){_word}(?:[ -]{{1,3}}{_word}\b){{2,}}+"
SPELLED_PART = re.compile(rf"plus|{_word}|[ -]+", re.IGNORECASE)
#: Common ends of domain names that are no ordinary words; written-out signs without brackets need one.
DOMAIN_ENDS = "com|org|net|edu|gov|info|biz|io|co|uk|de|fr|eu|ch|nl|ca|au"
DISGUISE = re.compile(
    r"(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
    rf"|(?<=\w)\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:\s{{1,3}}dot\s{{1,3}}[a-z0-9-]{{1,63}}){{0,4}}\s{{1,3}}dot\s{{1,3}}(?:{DOMAIN_ENDS})\b))"
    r"|(?P<dot>\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|(?<=\w)\s{1,3}dot\s{1,3}(?=\w))"
    rf"|(?P<digits>{SPELLED})", re.IGNORECASE)
FOREIGN = re.compile(r"[^\x00-\x7F]")
#: Without any of these, a text holds no disguise but look-alike letters.
HINT = re.compile(r"\bdot\b|[\[({<]\s{0,3}(?:at|@|\.)\s{0,3}[\])}>]|" + SPELLED, re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(n - 9 if n > 9 else n for n in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    if "@" in text:
        while match := EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
            found.append(match.span())
            at = match.end()
    return found


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the plain identifiers; of one kind the leftmost count, and they never overlap."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


@lru_cache(maxsize=4096)
def plain_character(character: str) -> str:
    """The ASCII character that another one stands for; itself if there is none, nothing for invisible ones."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Zs":
        return " "
    if category == "Pd" or character == "−":
        return "-"
    tag, _, code = unicodedata.decomposition(character).partition(" ")
    if tag in DRESSED and len(code) == 4 and int(code, 16) < 128:
        return chr(int(code, 16))
    return LOOK_ALIKES.get(character, character)


class Rewritten:
    """A text after rewriting, with the places of its pieces in the source."""

    def __init__(self, length: int, edits: list[tuple[int, int, str]]):
        self.edits, self.length = edits, length
        self.starts, shift = [], 0
        for start, end, new in edits:
            self.starts.append(start + shift)
            shift += len(new) - (end - start)

    @classmethod
    def of(cls, text: str, edits: list[tuple[int, int, str]]) -> tuple[str, Rewritten]:
        parts, at = [], 0
        for start, end, new in edits:
            parts += [text[at:start], new]
            at = end
        return "".join(parts) + text[at:], cls(len(text), edits)

    def source(self, place: int, last: bool = False) -> int:
        """Where the character at ``place`` starts in the source, or ends with ``last``."""
        i = bisect_right(self.starts, place) - 1
        if i < 0:
            return place + last
        start, end, new = self.edits[i]
        beyond = place - self.starts[i] - len(new)
        return end + beyond + last if beyond >= 0 else end if last else start

    def touched(self, start: int, end: int) -> bool:
        """Whether anything between two places of the rewritten text was changed."""
        i = bisect_right(self.starts, end - 1) - 1
        return i >= 0 and self.starts[i] + max(1, len(self.edits[i][2])) > start


def _letters(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), new) for m in FOREIGN.finditer(text) if (new := plain_character(m[0])) != m[0]]


def _signs_and_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for match in DISGUISE.finditer(text):
        if match["digits"]:
            for part in SPELLED_PART.finditer(text, *match.span()):
                word = part[0].lower()
                edits.append((*part.span(), "+" if word == "plus" else DIGIT_WORDS.get(word, word if word.isdigit() else "")))
        else:
            edits.append((*match.span(), "@" if match["at"] else "."))
    return edits


def personal_data_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in code points, by start and then kind.

    Hidden identifiers are those whose rewriting changed something within them; plain
    ones stay as they are found without rewriting.
    """
    found = identifiers(text)
    letters = [] if text.isascii() else _letters(text)
    plain, first = Rewritten.of(text, letters) if letters else (text, None)
    signs = _signs_and_digits(plain) if HINT.search(plain) else []
    rewritten, second = Rewritten.of(plain, signs) if signs else (plain, None)
    if first or second:
        for kind, start, end in identifiers(rewritten):
            changed = False
            for step in (second, first):
                if step:
                    changed |= step.touched(start, end)
                    start, end = step.source(start), step.source(end - 1, last=True)
            if changed and (kind, start, end) not in found:
                found.append((f"hidden_{kind}", start, end))
    return sorted(found, key=lambda x: (x[1], ALL_KINDS.index(x[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: (doc_id, spans), an array of (kind, start, end) in code points.

    A null text counts as empty and has none. Repeated rows stay repeated; an empty
    table gives an empty result; other columns are not read.
    """
    return find_spans(docs, personal_data_in)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of plain identifiers by kind, a digest of their spans, and all spans as kind:start:end."""
    return span_report(find_personal_data(docs), KINDS)


def redact_personal_data(docs: DataFrame, mark: str = "[personal data removed]") -> DataFrame:
    """Documents with all personal data in ``text``, disguised or not, replaced by ``mark``; all rows and columns stay."""
    return redact(docs, personal_data_in, mark)

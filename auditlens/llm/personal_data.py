"""Personal data in texts, found by anchors and expanded by small parsers.

One Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and words that announce an
identifier. Each anchor is expanded to the stretch of characters its kind may hold, and a deterministic parser
sets and checks the boundaries there. Text without anchors is never looked at again, and every stretch is parsed
once, so the work grows with the length of the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Words after which an identifier of a person or an account may follow.
CUES = ("account", "acct", "iban", "konto", "cuenta", "compte", "passport", "ssn", "token", "password", "api_key", "secret")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOTTED = re.compile(r"[0-9.]*")
_SPACED = re.compile(r"[0-9 -]*")
# An address that names a user before its host.
_URL = re.compile(r"://[^\s/@:\"'<>]+(:[^\s/@\"'<>]*)?@[A-Za-z0-9.-]+(:[0-9]+)?[^\s\"'<>]*")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyz0123456789+.-")
# What may stand between a cue and its value.
_NAMED = r"[\"']?[ ]?(?:no\.?|number|nr\.?)?[ ]{0,2}"
_VALUE = re.compile(_NAMED + r"[:=#]?[ ]{0,2}[\"']?([A-Za-z0-9][A-Za-z0-9-]{6,}[A-Za-z0-9])(?![A-Za-z0-9-])", re.IGNORECASE | re.ASCII)
_PASSPORT = re.compile(_NAMED + r"[:=#]?[ ]{0,2}[\"']?([A-Za-z]{0,2}[0-9]{6,9}[A-Za-z]?)(?![A-Za-z0-9-])", re.IGNORECASE | re.ASCII)
_SSN = re.compile(_NAMED + r"[:=#]?[ ]{0,2}[\"']?([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![A-Za-z0-9-])", re.IGNORECASE | re.ASCII)
_IBAN = re.compile(_NAMED + r"[:=#]?[ ]{0,2}[\"']?([A-Za-z]{2}[0-9]{2}(?:[ ]?[A-Za-z0-9]){11,30})", re.IGNORECASE | re.ASCII)
_SECRET = re.compile(_NAMED + r"[:=#][ ]{0,2}(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"']+))", re.IGNORECASE)
_SECRETS = frozenset(("token", "password", "api_key", "secret"))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the ones before it."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _valid_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))


def _valid_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the account number that begins at ``start`` ends, by its check digits; 0 if there is none."""
    for stop in range(end, start + 14, -1):
        if text[stop - 1] != " " and not text[stop:stop + 1].isalnum():
            plain = text[start:stop].replace(" ", "")
            if 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return stop
    return 0


def _identifier(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Start and end of the identifier that ``cue`` announces, which ends at ``at``."""
    if cue in _SECRETS:
        m = _SECRET.match(text, at)
        return m and m.span(m.lastindex)
    if (m := _IBAN.match(text, at)) and (end := _iban_end(text, m.start(1), m.end(1))):
        return m.start(1), end
    for pattern in {"ssn": (_SSN,), "passport": (_PASSPORT,)}.get(cue, ()) + (_VALUE,):
        if (m := pattern.match(text, at)) and sum(map(str.isdigit, m[1])) >= 4:
            return m.span(1)
    return None


def anchors():
    """The automaton that finds where personal data may stand."""
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((str(d), "digit") for d in range(10)),
                       *((cue, "account") for cue in CUES)]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in order, with the kind's place in ``KINDS``; spans of one kind never overlap."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters have a longer lower case, which would shift the rest
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    spans = []
    done = dict.fromkeys(("email", "ip", "card", "url", "account"), 0)  # where each kind has been parsed up to
    for last, (anchor, length) in automaton.iter(lowered):
        at = last + 1 - length
        if anchor == "digit":
            # the first digit of a stretch: whatever can match starts here or later
            if at >= done["card"]:
                done["card"] = end = _SPACED.match(text, at).end()
                if end - at >= 14:
                    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text, at, end) if _valid_card(m[0])]
            if at >= done["ip"]:
                done["ip"] = end = _DOTTED.match(text, at).end()
                if end - at >= 7:
                    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text, at, end) if _valid_ip(m[0])]
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _EMAIL.match(text, start)):
                spans.append((start, 0, m.end()))
                done["email"] = m.end()
            else:
                done["email"] = at + 1
        elif anchor == "phone":
            if (m := _PHONE.match(text, at)) and 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((at, 3, m.end()))
        elif anchor == "url":
            start = at
            while start > done["url"] and lowered[start - 1] in _SCHEME:
                start -= 1
            if start < at and (m := _URL.match(text, at)):
                spans.append((start, 4, m.end()))
                done["url"] = m.end()
            else:
                done["url"] = at + 3
        elif at >= done["account"] and (found := _identifier(text, lowered[at:last + 1], last + 1)):
            spans.append((found[0], 5, found[1]))
            done["account"] = found[1]
    return sorted(spans)


def personal_spans(text: Column) -> Column:
    """All personal data in ``text``: an array of ``kind``, ``start`` and ``end`` (characters, end exclusive).

    Sorted by start, then by kind in the order of ``KINDS``. Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = anchors()
        for texts in series:
            yield pd.Series([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(t, automaton)]
                             for t in texts], dtype=object)

    return find(F.coalesce(text, F.lit("")))

"""Finding and masking personal data by anchor expansion.

An Aho-Corasick automaton walks each text once and stops only at anchors:
at-signs, plus signs, digits, ``://`` and cues such as "IBAN" or "passport".  At
each anchor a small deterministic parser expands to the left and right,
fixes the boundaries and validates what it found.

Kinds, in the order they are listed:

* ``email``, ``ip`` (parts up to 255), ``card`` (16 to 19 digits passing the
  Luhn test) and ``phone`` (``+`` and 8 to 15 digits);
* ``login``: the ``user:password`` part of an address with a scheme;
* ``iban``: an account number after its cue, with valid check digits;
* ``account``, ``routing``, ``social`` and ``passport``: account, bank routing,
  social security and passport numbers after their English, German, French or
  Spanish cues, in the forms of those countries and with valid check digits
  where the form has any.

Matches of one kind never overlap and are taken leftmost first; one that
fails its validation is dropped.  Offsets are code points, the end is
exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ship_library

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account", "routing", "social", "passport")
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_DIGITS = re.compile(r"[0-9]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_IBAN = re.compile(r"[ :#.-]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# Words that announce a number.  They are looked for in lower case, in capitals and with capital initials.
_CUES = {
    "iban": ["iban"],
    "account": ["account", "acct", "kontonummer", "konto-nr", "numéro de compte", "numero de compte", "número de cuenta",
                "numero de cuenta", "cuenta bancaria", "compte bancaire"],
    "routing": ["routing", "aba", "sort code", "bankleitzahl", "blz"],
    "social": ["ssn", "social security", "sozialversicherungsnummer", "rentenversicherungsnummer", "sécurité sociale",
               "securite sociale", "seguridad social"],
    "passport": ["passport", "reisepass", "reisepassnummer", "passnummer", "passeport", "pasaporte"],
}
# What may stand between a cue and its number: "number", "is" and a few signs.
_GAP = re.compile(r"(?:[ -]?(?:numbers?|num|nummer|no|nr|numéro|numero|número|n[°º])\b\.?|[ ]?n[°º])?"
                  r"(?: (?:is|ist|lautet|est|es))?[ \t:#=.-]{0,3}", re.IGNORECASE)
_NUMBERS = {
    # In one piece, or in several short groups: what follows a long one after a space is another number.
    "account": re.compile(r"(?:[0-9](?:-?[0-9]){5,19}|[0-9]{2,5}(?: [0-9]{2,5}){1,6})(?!-?[0-9A-Za-z])"),
    "routing": re.compile(r"[0-9](?:[ -]?[0-9]){5,8}(?![0-9A-Za-z])"),
    "social": re.compile(r"(?:[0-9]{2} ?[0-9]{6} ?[A-Z] ?[0-9]{3}|[0-9](?:[ -]?[0-9AB]){8,14})(?![0-9A-Za-z])"),
    "passport": re.compile(r"(?=(?:[A-Z]*[0-9]){4})[A-Z0-9]{8,9}(?![0-9A-Za-z])"),
}


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(word, (kind, 1))
    for kind, cues in _CUES.items():
        for cue in cues:
            for word in {cue, cue.upper(), cue.capitalize(), cue.title()}:
                automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def _iban_end(text: str, start: int, stop: int) -> int | None:
    """End of the longest account number from ``start`` whose check digits are right."""
    while stop > start:
        account = text[start:stop].replace(" ", "")
        if len(account) < 15:
            return None
        if text[stop - 1] != " " and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1:
            return stop
        stop -= 1
    return None


def _is_routing(number: str) -> bool:
    """Nine digits with the American check sum, a German bank code of eight, or a British sort code of six."""
    if len(number) == 9:
        return sum(int(d) * w for d, w in zip(number, (3, 7, 1) * 3, strict=True)) % 10 == 0 and int(number) > 0
    return len(number) == 8 and number[0] not in "09" or len(number) == 6


def _is_social(number: str) -> bool:
    """An American, German, French or Spanish social security number."""
    if len(number) == 9 and number.isdigit():
        return number[:3] not in ("000", "666") and number[0] != "9" and number[3:5] != "00" and number[5:] != "0000"
    if len(number) == 12 and number[8].isalpha():
        digits = f"{number[:8]}{ord(number[8]) - 64:02}{number[9:11]}"
        products = [int(d) * w for d, w in zip(digits, (2, 1, 2, 5, 7, 1, 2, 1, 2, 1, 2, 1), strict=True)]
        return sum(p // 10 + p % 10 for p in products) % 10 == int(number[11])
    if len(number) == 15:
        # Corsican departments have a letter.
        plain = number[:5] + number[5:7].replace("2A", "19").replace("2B", "18") + number[7:]
        return plain.isdigit() and 97 - int(plain[:13]) % 97 == int(plain[13:])
    if len(number) == 12 and number.isdigit():
        # A serial below ten million is added to the province without its leading zero.
        serial = int(number[2:10])
        whole = int(number[:10]) if serial >= 10_000_000 else int(number[:2]) * 10_000_000 + serial
        return whole % 97 == int(number[10:])
    return False


_VALID = {"routing": _is_routing, "social": _is_social}


def _cued_number(text: str, kind: str, at: int) -> tuple[int, int] | None:
    """Start and end of the number of this kind that a cue ending before ``at`` announces."""
    start = _GAP.match(text, at).end()
    if not (m := _NUMBERS[kind].match(text, start)):
        return None
    if kind not in _VALID:
        return m.span()
    # Other digits may follow the number, so shorter ones are tried as well.
    for stop in range(m.end(), start, -1):
        if text[stop - 1].isalnum() and not text[stop:stop + 1].isalnum() and _VALID[kind](re.sub("[ -]", "", text[start:stop])):
            return start, stop
    return None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of all personal data in ``text``, by kind as listed, then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = ip_end = card_end = run_end = 0
    for last, (anchor, length) in _anchors().iter(text):
        if anchor == "digit":
            if last < run_end:
                continue
            run_end = _DIGITS.match(text, last).end()
            if last >= card_end and (m := _CARD.match(text, last)):
                card_end = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
            if last >= ip_end and (m := _IP.match(text, last)):
                ip_end = m.end()
                if all(map(_small, m[0].split("."))):
                    found["ip"].append(m.span())
        elif anchor == "at":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                email_end = m.end()
                found["email"].append((start, email_end))
        elif anchor == "plus":
            if (m := _PHONE.match(text, last)) and 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found["phone"].append(m.span())
        elif anchor == "scheme":
            if m := _LOGIN.match(text, last + 1):
                found["login"].append(m.span())
        elif anchor == "iban":
            if (m := _IBAN.match(text, last + 1)) and (stop := _iban_end(text, m.start(1), m.end(1))):
                found["iban"].append((m.start(1), stop))
        elif last < length or not text[last - length].isalnum():
            span = _cued_number(text, anchor, last + 1)
            if span and (not found[anchor] or span[0] >= found[anchor][-1][1]):
                found[anchor].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def mask(text: str) -> str:
    """``text`` with each span of personal data replaced by its kind, as in ``<EMAIL>``."""
    out, at = [], 0
    for start, stop, kind in sorted((a, -b, k) for k, a, b in find_spans(text)):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -stop)
    return "".join([*out, text[at:]])


def _spans(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "stop": b} for k, a, b in find_spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if (text := t.as_py()) is None else mask(text) for t in texts], pa.string())


def personal_spans(spark: SparkSession, text: Column) -> Column:
    """Column of the spans of personal data in a text column (an empty array for a null text)."""
    ship_library(spark)
    return F.arrow_udf(_spans, SPANS)(text)


def masked_text(spark: SparkSession, text: Column) -> Column:
    """Column of the text with its personal data masked; null stays null."""
    ship_library(spark)
    return F.arrow_udf(_masked, "string")(text)

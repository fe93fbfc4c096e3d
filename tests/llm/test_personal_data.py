import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import personal_data as pd
from tests.llm.frames import no_documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    """The same spans by searching the whole text for each kind."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and pd.passes_luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, *m.span()


# Made up for the tests; none belongs to anyone.
pieces = st.sampled_from(["4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "256.1.1.1", "a.b@c.de", "@", "x@y", "+1 (555) 010-9999",
                          "+", " ", "-", ".", "7", "12", "é", "😀", "a", "://", "IBAN"])


@given(st.lists(pieces, max_size=14).map("".join))
@settings(max_examples=500, deadline=None)
def test_anchors_find_what_a_full_search_finds(text):
    assert [s for s in pd.find_spans(text) if s[0] in PATTERNS] == list(plain_spans(text))


def test_accounts_and_logins_are_validated():
    # A documentation example number, then one with a wrong digit.
    assert pd.mask("IBAN: GB82 WEST 1234 5698 7654 32 please") == "IBAN: <IBAN> please"
    assert pd.find_spans("IBAN: GB83 WEST 1234 5698 7654 32") == []
    assert pd.mask("see https://joe:secret@host/x or https://host/y") == "see https://<LOGIN>@host/x or https://host/y"


def test_numbers_after_their_cues_are_masked():
    # Made up for the test or taken from published examples of the formats.
    for text, masked in {
        "Account number: 12345678, thanks": "Account number: <ACCOUNT>, thanks",
        "my account no. is 0012-345678": "my account no. is <ACCOUNT>",
        "Kontonummer 1234567890": "Kontonummer <ACCOUNT>",
        "numéro de compte : 12345678901": "numéro de compte : <ACCOUNT>",
        "Número de cuenta: 1234567890": "Número de cuenta: <ACCOUNT>",
        "Routing number 021000021": "Routing number <ROUTING>",
        "BLZ 37040044": "BLZ <ROUTING>",
        "SSN: 219-09-9999.": "SSN: <SOCIAL>.",
        "Social Security Number 219 09 9999": "Social Security Number <SOCIAL>",
        "Sozialversicherungsnummer: 15 070649 C 103": "Sozialversicherungsnummer: <SOCIAL>",
        "sécurité sociale n° 2 55 08 14 168 025 38": "sécurité sociale n° <SOCIAL>",
        "Passport No: 123456789": "Passport No: <PASSPORT>",
        "Reisepassnummer C01X00T47": "Reisepassnummer <PASSPORT>",
        "pasaporte número AAA123456": "pasaporte número <PASSPORT>",
        "SSN: 219-09-9999 12 Main Street": "SSN: <SOCIAL> 12 Main Street",
        "social security number SSN 219-09-9999": "social security number SSN <SOCIAL>",
        "account number 12345678 2024-01-01": "account number <ACCOUNT> 2024-01-01",
        "account number 1234 5678 9012 due": "account number <ACCOUNT> due",
        "account number 1234 5678 2024-01-01": "account number <ACCOUNT> 2024-01-01",
        "routing 021000021 55 items": "routing <ROUTING> 55 items",
    }.items():
        assert pd.mask(text) == masked
    for text in ["Routing number 021000022", "SSN: 000-12-3456", "on account of 12345678 people", "lessn 219-09-9999",
                 "PASSPORT RENEWALS", "account 2024"]:
        assert pd.mask(text) == text


def test_very_many_numbers():
    text = "SSN 219-09-9999, " * 100_000  # made up; a search through all earlier ones would take minutes
    assert len(pd.find_spans(text)) == 100_000


def test_odd_documents(spark):
    docs = odd_documents(spark, "found", "spans")
    rows = docs.select("doc_id", "text", pd.personal_spans(spark, F.col("text")).alias("s"), pd.masked_text(spark, F.col("text")).alias("m")).collect()
    assert all(r["s"] == [] and r["m"] == r["text"] for r in rows) and len(rows) == docs.count()
    assert no_documents(spark).select(pd.personal_spans(spark, F.col("text"))).count() == 0

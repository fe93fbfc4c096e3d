import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import phrase_fingerprint as pf
from tests.llm.frames import no_documents, odd_documents


def plain_phrases(text):
    found, start = [], 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in found:
            found.append(text[start:stop])
            start = stop
    return set(found)


@given(st.text(alphabet="ab é😀", max_size=60))
@settings(max_examples=100, deadline=None)
def test_phrases_follow_the_textbook_parse(text):
    assert pf.phrases(text) == plain_phrases(text)
    assert len(pf.phrase_hashes(list(pf.phrases(text)))) == len(plain_phrases(text))


def test_likeness_estimates_the_jaccard_similarity_of_phrases():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=6_000))
    for share in (0.25, 0.5, 0.9):
        cut = int(len(text) * share)
        other = text[:cut] + "".join(rng.choices("abcdefgh ", k=len(text) - cut))
        a, b = pf.phrases(text), pf.phrases(other)
        assert abs(pf.likeness(pf.signature(text), pf.signature(other)) - len(a & b) / len(a | b)) < 0.2
    short, other = "one two", "one too"  # few phrases: exact
    a, b = pf.phrases(short), pf.phrases(other)
    assert np.isclose(pf.likeness(pf.signature(short), pf.signature(other)), len(a & b) / len(a | b))


def test_odd_documents(spark):
    docs = odd_documents(spark, "fingerprint", "f0")
    rows = pf.add_fingerprints(docs, {"text": "fingerprint"}).collect()
    assert len(rows) == docs.count()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert prints[1] == prints[2] == "" and prints[6] == prints[7] != prints[8]
    near = pf.add_fingerprints(docs, {"text": "p"}).select(pf.fingerprint_likeness(F.col("p"), F.lit("")).alias("x"), "doc_id")
    assert {r["doc_id"]: r["x"] for r in near.collect()}[1] == 1.0
    assert pf.add_fingerprints(no_documents(spark), {"text": "p"}).count() == 0

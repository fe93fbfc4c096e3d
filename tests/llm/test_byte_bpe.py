import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe
from tests.llm.frames import LONG, no_documents, odd_documents

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return byte_bpe.Encoder(byte_bpe.read_ranks(f.read()))


texts = st.lists(st.sampled_from(["word", "don't", " ", "  ", "\n", "\t", "12", "é", "😀", ".", "'s", "\xa0", "\x1c", " ", "_", "日本"]), max_size=30).map("".join)


@given(text=texts)
@settings(max_examples=300, deadline=None)
def test_parts_do_not_change_the_ids(encoder, text):
    whole, size = encoder.whole.encode_ordinary(text), byte_bpe.PART_CHARS
    try:
        byte_bpe.PART_CHARS = 3  # nearly every text is cut, or split piece by piece
        assert encoder.encode(text) == whole
    finally:
        byte_bpe.PART_CHARS = size
    assert encoder.decode(whole) == text.encode()


def test_long_texts(encoder):
    assert encoder.encode(LONG) == encoder.whole.encode_ordinary(LONG)
    blank = "a" + " " * 1_000_000 + "b"  # more blanks than the split pattern can take at once
    assert encoder.decode(encoder.encode(blank)) == blank.encode()


def test_odd_documents(spark):
    tokenizer = byte_bpe.Tokenizer(spark, RANKS)
    docs = odd_documents(spark, "ids")
    coded = docs.select("doc_id", "text", tokenizer.ids(F.col("text")).alias("coded"))
    for r in coded.select("text", "coded", tokenizer.bytes_of(F.col("coded")).alias("back")).collect():
        assert bytes(r["back"]).decode() == (r["text"] or "") and bool(r["coded"]) == bool(r["text"])
    assert no_documents(spark).select(tokenizer.ids(F.col("text"))).collect() == []

import os
import random
from collections import Counter, defaultdict

import pytest

from panelcast.llm import token_alignment as ta
from tests.llm.frames import no_documents, odd_documents

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def rising(rng, last):
    return [*sorted(rng.sample(range(1, last), rng.randint(0, last - 1))), last]


def plain_groups(a, b):
    """(from_a, to_a, from_b, to_b) between neighbouring common ends."""
    cuts = [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]
    return [(i, j, k, m) for (i, k), (j, m) in zip([(0, 0), *cuts], cuts)]


def test_groups_equal_those_between_all_common_ends():
    rng = random.Random(5)
    for n in range(400):
        last = rng.randint(1, 60)
        a = rising(rng, last)
        b = a if n % 10 == 0 else sorted({*a[:rng.randint(0, len(a))], *rising(rng, last)})
        found = []
        for i, j, k, m in ta.aligned_groups(a, b):
            assert a[j - 1] == b[m - 1]
            found += [(i + x, i + x + 1, k + x, k + x + 1) for x in range(j - i)] if a[i] == b[k] else [(i, j, k, m)]
        assert found == plain_groups(a, b)


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FILES[0])) as a, open(os.path.join(folder, FILES[1]), "rb") as b:
        return ta.byte_level_side(a.read()), ta.piece_side(b.read())


def test_latin_texts_are_encoded_as_the_tokenizer_does(sides):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    whole.encode_special_tokens = True
    rng = random.Random(2)
    signs = [*map(chr, range(0x250)), *" \n\t's't're'" * 20, "word", "<|endoftext|>", "'ll", "12"]
    for text in ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3_000)]:
        assert sides[0].encode(text) == whole.encode(" " + text, add_special_tokens=False).ids


def plain_links(text, left, right):
    """The linked id pairs of a text, by comparing all byte ranges."""
    def ranges(side):
        at = 0
        for i in side.encode(text):
            yield i, at, at + len(side.token_bytes[i])
            at += len(side.token_bytes[i])

    rights = list(ranges(right))
    return [(a, b) for a, start, stop in ranges(left) for b, begin, end in rights if start < end and begin < stop]


TEXTS = ["The café isn't far; <|endoftext|> und so weiter.", "a", "tabs\tand\n\nlines  ", "naïve 日本語 text 😀 123456", "the the the"]


def test_group_text_holds_all_tokens_in_order(sides):
    for text in TEXTS:
        found = ta.align(text, *sides)
        halves = [group.split("|") for group in found.groups.split(";")]
        assert len(halves) == found.n_groups
        for side, part in zip(sides, zip(*halves)):
            assert ",".join(part) == ",".join(map(str, side.encode(text)))


@pytest.mark.parametrize("frequent", [0, 8, ta.FREQUENT_PAIRS])
def test_scores_equal_plain_counting(spark, sides, frequent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    coded = ta.reliable_checkpoint(ta.align_documents(docs, *FILES))
    links = {i: plain_links(text, *sides) for i, text in enumerate(TEXTS)}
    counts, highest = Counter(p for pairs in links.values() for p in pairs), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for r in ta.score_links(coded, frequent).collect():
        pairs = links[r["doc_id"]]
        assert (r["n_links"], r["count_sum"]) == (len(pairs), sum(counts[p] for p in pairs))
        assert r["n_best"] == sum(counts[p] == highest[p[1]] for p in pairs)


def test_odd_documents(spark):
    rows = ta.aligned_documents(odd_documents(spark, "row_key", "n_a", "times"), *FILES).collect()
    assert len(rows) == 10
    for r in rows:
        assert (r["n_a"] == 0) == (r["doc_id"] in (1, 2)) == (r["groups_sha256"] == "")
    # The piece vocabulary writes spaces as this sign, so it can't give back a text that holds one.
    lost = spark.createDataFrame([(1, "a ▁ b")], "doc_id long, text string")
    assert ta.aligned_documents(lost, *FILES).first()["n_links"] == 0
    assert ta.aligned_documents(no_documents(spark), *FILES).count() == 0

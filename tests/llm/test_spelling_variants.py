import random
from itertools import pairwise

import pytest

from panelcast.llm import spelling_variants as sv
from tests.llm.frames import no_documents, odd_documents


def near(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def words(seed, count, letters):
    """Short words of few letters, many of them near each other."""
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(count)})


def test_suffix_order():
    import numpy as np

    text = np.array([1, 3, 2, 3, 2, 1, 3, 2, 1, 0])
    assert sv._suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("rows", [sv.SHARD_ROWS, 20])  # with the smaller shards, some are searched in pieces
def test_variants_equal_comparing_all_words(spark, monkeypatch, rows):
    monkeypatch.setattr(sv, "SHARD_ROWS", rows)
    listed = words(3, 250, "abé")
    n = {w: 3 + (7 * i) % 40 for i, w in enumerate(listed)}
    vocabulary = spark.createDataFrame(list(n.items()), "word string, n long")
    others = {w: [v for v in listed if near(w, v)] for w in listed}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}
    found = sv.group_variants(vocabulary).collect()
    assert len(found) == len(listed)
    for r in found:
        root = w = r["word"]
        while root in form:
            root = form[root]
        assert (r["form"], r["form_n"], r["n_near"], r["root"]) == (form.get(w), n.get(form.get(w)), len(others[w]), root)


def test_long_chains_of_forms(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc"]
    found = {r["word"]: r["root"] for r in sv.roots(spark.createDataFrame(list(pairwise(chain)), "word string, form string")).collect()}
    assert found == dict.fromkeys(chain[:-1], chain[-1])


def test_odd_documents(spark):
    docs = odd_documents(spark, "word", "n")
    found = {r["word"]: r["n"] for r in sv.vocabulary(sv.corpus_words(docs)).collect()}
    assert found == {"words": 30_000}
    assert [tuple(r) for r in sv.group_variants(sv.vocabulary(sv.corpus_words(docs))).collect()] == [("words", None, "words", 30_000, 0, None)]
    assert sv.group_variants(sv.vocabulary(sv.corpus_words(no_documents(spark)))).count() == 0

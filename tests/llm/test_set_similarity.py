import random

import numpy as np
import pytest

from panelcast.llm import set_similarity as ss
from tests.llm.frames import no_documents, odd_documents


def pairs(text):
    words = text.lower().split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def plain_components(texts):
    """Smallest number reachable from each text over similar pairs."""
    sets, label = [pairs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def copies(seed):
    """Texts with copies that differ in more and more words, and copies of these."""
    rng = random.Random(seed)
    texts = [" ".join(str(rng.randint(0, 999)) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    while len(texts) < 300:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = str(rng.randint(0, 999))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("rows", [ss.NODE_ROWS, 4])  # with the smaller nodes, the trees grow and some nodes end in pieces
def test_components_match_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(ss, "NODE_ROWS", rows)
    monkeypatch.setattr(ss, "GROUP_SHINGLES", ss.GROUP_SHINGLES if rows > 4 else 200)
    texts = copies(11)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in ss.similar_groups(docs).collect()}
    assert found == {i: (c, len(pairs(texts[i]))) for i, c in enumerate(plain_components(texts))}


def test_sketches_tell_how_similar_sets_are():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 63, 3_000, dtype=np.uint64))
    for shared in (0.5, 0.8, 0.95):
        k = int(len(values) * shared)
        low = [ss.minwise(s) for s in (values[:k], values)]
        assert abs(float((low[0] == low[1]).mean()) - shared) < 0.1


def test_odd_documents(spark):
    rows = ss.similar_groups(odd_documents(spark, "doc", "node", "component", "tokens")).collect()
    assert len(rows) == 10
    by_id = {r["doc_id"]: r for r in rows}
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8, None)] == [1, 2, 3, 4, 5, 6, 6, 8, None]
    assert [by_id[i]["n_shingles"] for i in (1, 2, 3, 4, 5, 6)] == [0, 0, 0, 2, 1, 3]
    assert ss.similar_groups(no_documents(spark)).count() == 0

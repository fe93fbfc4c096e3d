import random

from pyspark.sql import functions as F

from panelcast.llm import simhash_groups as sg
from tests.llm.frames import no_documents, odd_documents


def plain_components(values, ids, radius=sg.RADIUS):
    """Smallest id reachable from each value, by comparing all pairs."""
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, values, strict=True):
            for j, b in zip(ids, values, strict=True):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def prints(n, seed):
    """Fingerprints in chains of small steps, among unrelated ones."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n // 3)]
    while len(out) < n:
        value = rng.choice(out)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        out.append(value)
    return list(dict.fromkeys(out))


def test_the_tree_links_what_all_pairs_would():
    for seed in range(20):
        values = prints(60, seed)
        ids, parent = list(range(len(values))), list(range(len(values)))
        for a, b in sg.spanning_links(values, sg.RADIUS):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
        assert dict(zip(ids, parent, strict=True)) == plain_components(values, ids)


def test_components_match_all_pairs(spark, monkeypatch):
    values = prints(240, 99)
    expected = plain_components(values, list(range(len(values))))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    distinct = spark.createDataFrame(signed, "fp long, doc long")
    for limit in (sg.SHARD_ROWS, 3):  # with the smaller limit, shards are dealt out in pieces
        monkeypatch.setattr(sg, "SHARD_ROWS", limit)
        found = {r["node"]: r["component"] for r in sg.components(sg.near_links(distinct)).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_fingerprints_in_parts_equal_whole_ones(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(500))
    whole = sg.simhash(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(sg, "_PART_BYTES", size)
        assert sg.simhash(text) == whole


def test_odd_documents(spark):
    docs = odd_documents(spark, "fp", "component", "node")
    rows = sg.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["fingerprint"] == by_id[3]["fingerprint"] == "0" * 16
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 6, 7, None)] == [1, 1, 1, 6, 6, None]
    assert sg.near_duplicate_groups(no_documents(spark)).count() == 0
    assert sg.components(spark.range(3).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0

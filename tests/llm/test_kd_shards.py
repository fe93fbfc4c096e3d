import zlib
from collections import Counter, defaultdict

from panelcast.llm import kd_shards as kd
from tests.llm.frames import ODD, SCHEMA, no_documents, odd_documents


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 900} " * (1 + i % 7), "en", f"s{i % 3}", 0) for i in range(3_000)]
    rows += [(i, "a crowd of copies " * 5, "en", "s0", 0) for i in range(3_000, 4_500)]
    placed = kd.shard_documents(spark.createDataFrame(rows, SCHEMA), 5).collect()
    texts, sizes, slots, homes = {r[0]: r[1] for r in rows}, Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        assert r["size"] == len(texts[r["doc_id"]]) + 1 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode())
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert len(placed) == 4_500 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    crowd = homes["a crowd of copies " * 5].pop()
    rest = [n for shard, n in sizes.items() if shard != crowd]
    assert len(rest) == 4 and max(rest) - min(rest) < 0.05 * max(rest)


def test_odd_documents(spark):
    placed = kd.shard_documents(odd_documents(spark, "size", "shard", "part", "weight"), 4).collect()
    assert len(placed) == len(ODD) and {r["shard"] for r in placed} <= set(range(4))
    assert kd.shard_documents(no_documents(spark), 4).count() == 0

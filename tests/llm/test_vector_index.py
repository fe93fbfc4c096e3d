import numpy as np

from panelcast.llm import vector_index as vi

SCHEMA = "vec_id long, embedding array<float>, v string"


def neighbours(spark, rows, every=1, k=20):
    vectors = vi.usable_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    return vi.search(vectors, vectors.where(f"vec_id % {every} = 0"), k).collect()


def test_recall_and_scores_against_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(3_000, 32)).astype(np.float32)
    x[100:900] = x[100]  # a crowd of equal vectors
    found = neighbours(spark, [(i, v.tolist(), "") for i, v in enumerate(x)], every=50)
    exact = x.astype(float) @ x.astype(float).T
    recalls = []
    for q in range(0, 3_000, 50):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r["score"] - exact[q, r["vec_id"]]) < 1e-9 for r in own)
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
        scores = np.delete(exact[q], q)
        recalls.append(np.mean([r["score"] >= np.sort(scores)[-20] - 1e-9 for r in own]))
    assert np.mean(recalls) >= 0.9


def test_ties_go_to_the_smaller_id(spark):
    found = neighbours(spark, [(i, [0.1, 0.2, 0.3, 0.4], "") for i in range(200)], every=100, k=3)
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(0, 1, 1), (0, 2, 2), (0, 3, 3), (100, 1, 0), (100, 2, 1), (100, 3, 2)}


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0], ""), (1, [2.0, 1.0], ""), (2, None, ""), (3, [0.0, 0.0], ""), (4, [None, 1.0], ""), (5, [float("nan"), 1.0], ""),
            (6, [float("inf"), 1.0], ""), (7, [1.0], ""), (8, [], ""), (None, [1.0, 1.0], "")]
    assert {(r["query_id"], r["vec_id"]) for r in neighbours(spark, rows)} == {(0, 1), (1, 0)}
    assert neighbours(spark, [(0, [1.0, 2.0], "")]) == [] and neighbours(spark, []) == []


def test_a_repeated_query_is_answered_once(spark):
    rows = [(i, [1.0, float(i)], "") for i in range(1, 30)]
    found = neighbours(spark, [*rows, (10, [1.0, 10.0], "")], every=10, k=5)
    assert [r["vec_id"] for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])) if r["query_id"] == 10] == [29, 28, 27, 26, 25]

import random

from pyspark.sql import functions as F

from panelcast.llm import quality_model as qm
from tests.llm.frames import no_documents, odd_documents


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioubcdfgl", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        good = i % 4 > 0
        said = rng.choices(words, k=60) if good else [w.upper() + "!!" for w in rng.choices(words, k=60)]
        rows.append((i, " ".join(said), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = qm.fit_quality_model(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    tested = docs.where(qm.held_out(F.col("doc_id"))).select("quality", qm.quality_score(spark, model, F.col("text")).alias("score")).collect()
    assert len(tested) > 60
    assert sum((r["score"] >= qm.ACCEPT_FROM) == bool(r["quality"]) for r in tested) / len(tested) > 0.95


def test_odd_documents(spark):
    docs = odd_documents(spark, "quality", "labelled", "score")
    for labels in ([], [(1, 1), (2, 1), (4, None)], [(2, 0), (4, 1), (5, 1), (6, 1), (7, 0), (99, 1)]):
        model = qm.fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", qm.quality_score(spark, model, F.col("text")).alias("s")).collect()}
        assert scores[1] == scores[2] and scores[6] == scores[7] and all(0 <= s <= 1 for s in scores.values())
    assert no_documents(spark).select(qm.quality_score(spark, model, F.col("text"))).collect() == []

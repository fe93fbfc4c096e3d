import os

from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import soft_mixing
from tests.conftest import tables_dir
from tests.llm.frames import no_documents, odd_documents


def test_stages_take_effect(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in tokens.select("doc_id").distinct().collect()}
    poor = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    assert 0.6 * docs.count() < len(kept) < docs.count()
    assert len(kept & poor) <= 0.2 * len(poor)
    assert tokens.where("n_tokens != size(ids)").count() == 0
    assert tokens.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= soft_mixing.MOST_RATE


def test_each_stage_takes_odd_documents(spark):
    for docs in (odd_documents(spark, "score", "copies", "component_id"), no_documents(spark)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables_dir("sf0.001"))
            if name != "tokens":
                assert out.columns == corpus_pipeline.COLUMNS
            rows = out.collect()
            assert bool(rows) == bool(docs.count())
    kept = corpus_pipeline.drop_near_copies(spark, odd_documents(spark), "").select(F.col("doc_id")).collect()
    assert sorted(r[0] or 0 for r in kept) == [0, 1, 4, 5, 6, 8]


def test_near_copies_are_told_by_text_not_by_id(spark):
    # Made up for the test: two texts share an id, and copies of a text have none.
    rows = [(1, "the harbour was quiet before the boats came in"), (1, "seven engines were tested in the old hall today"),
            (None, "nobody had written down where this letter came from"), (None, "nobody had written down where this letter came from"),
            (None, "the harbour was quiet before the boats came in")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], rows[1], rows[2]}, key=str)

"""From raw documents to training tokens: filter, remove near-copies, mask, mix and encode.

``run`` applies ``STAGES`` in order.  Each stage gets the documents its
predecessor kept, written as Parquet in between, and returns documents with
the same columns; the last returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, personal_data, quality_model, queries, simhash_groups, soft_mixing
from panelcast.session import checkpoint_root, reliable_checkpoint

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Languages are mixed by their present share to this power, which lifts the smaller ones a little.
FLATTEN = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = quality_model.quality_score(spark, model, F.col("text"))
    return docs.select(*COLUMNS).where(score >= quality_model.ACCEPT_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has one.

    Rows are told apart by a key of their own, so different texts sharing an id all stay.
    """
    keyed = reliable_checkpoint(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "keyed-documents")
    groups = simhash_groups.near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    order = F.struct(F.col("own_id").isNull().alias("without_id"), "own_id", "row_key")
    first = (keyed.select("row_key", F.col("doc_id").alias("own_id")).join(groups, F.col("row_key") == F.col("doc_id"))
             .groupBy("component_id").agg(F.min(order)["row_key"].alias("kept_key")))
    return keyed.join(first, F.col("row_key") == F.col("kept_key"), "left_semi").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data masked in their texts."""
    masked = docs.select("doc_id", personal_data.masked_text(spark, F.col("text")).alias("text"), "lang", "source")
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the token shares of languages are flatter; none is dropped."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rates = soft_mixing.mix_documents(docs, queries.labelled_languages(docs, labels), flatten=FLATTEN, least_rate=1.0)
    more = rates.where("copies > 1").select(F.col("doc_id").alias("repeated_id"), F.col("copies").cast("int").alias("copies"))
    own = docs.select(*COLUMNS)
    return (own.join(more, F.col("doc_id").eqNullSafe(F.col("repeated_id")), "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select(*COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids): the byte-level BPE tokens of each document."""
    tokenizer = byte_bpe.Tokenizer(spark, queries.RANK_FILE)
    coded = docs.select("doc_id", "lang", "source", tokenizer.ids(F.col("text")).alias("ids"))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

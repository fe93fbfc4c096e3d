"""Jobs over a folder of tables (``documents``, ``labels``, ``embeddings``), one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, kd_shards, license_rules, personal_data, quality_model, set_similarity, simhash_groups
from panelcast.llm import soft_mixing, token_alignment, vector_index

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHARDS = 16
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as text."""
    found = _table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_spans(spark, F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base, counts = of(*BASE_KINDS), [F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for all languages to have equal token totals.

    Languages are taken from labelled documents only and inferred for the rest.
    """
    docs = _table(spark, folder, "documents")
    return soft_mixing.mix_documents(docs, labelled_languages(docs, _table(spark, folder, "labels")))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of each document that has a row in ``labels``."""
    return (docs.select("doc_id", F.col("lang").alias("domain"))
            .join(labels.select(F.col("doc_id").alias("labelled_id")), F.col("doc_id") == F.col("labelled_id"), "left_semi"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document, with the places of the base phrases."""
    scanned = license_rules.scan_licenses(_table(spark, folder, "documents"))
    starts = F.col("base.start")
    return scanned.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth embedding."""
    vectors = vector_index.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_index.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is high enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"),
                         quality_model.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.ACCEPT_FROM).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 16 with nearly equal bytes, and its slot there."""
    placed = kd_shards.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the text decoded from them."""
    tokenizer = byte_bpe.Tokenizer(spark, RANK_FILE)
    coded = _table(spark, folder, "documents").select("doc_id", tokenizer.ids(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(tokenizer.bytes_of(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the component of near-duplicates it belongs to."""
    return simhash_groups.near_duplicate_groups(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in the corpus."""
    scored = token_alignment.aligned_documents(_table(spark, folder, "documents"), BYTE_LEVEL_FILE, PIECE_FILE)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with mostly the same word pairs that each document belongs to; one of each is kept."""
    return set_similarity.similar_groups(_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

"""The operators applied to the tables of a folder: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import (
    block_search, chat_rotation, exact_topk, language_id, license_scan, merkle_manifest, near_duplicates, packing,
    repeated_passages, source_mixing, text_likelihood, toxicity, vector_search, whitening,
)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def share_of(modulus: int) -> Column:
    """True for the documents, one in ``modulus`` by a checksum of doc_id, that are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 0


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's side, with loss masks."""
    return chat_rotation.rotate_perspectives(_table(spark, folder, "conversations"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number inner products for every 50th embedding."""
    vectors = exact_topk.scaled_vectors(_table(spark, folder, "embeddings"))
    found = exact_topk.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.license_notices(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    evidence = language_id.page_evidence(_table(spark, folder, "pages"))
    languages, chance = language_id.fit_languages(evidence.select("text", F.col("declared").alias("lang")))
    found = language_id.identify_languages(evidence, languages, chance)
    return found.withColumnRenamed("id", "page_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and offending sentences of every document; a fifth is held out of training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(~share_of(5)))
    scored = docs.select("doc_id", share_of(5).alias("held_out"), toxicity.toxicity_scorer(model)("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every 100th one."""
    vectors = block_search.usable_vectors(_table(spark, folder, "embeddings"), zero=False)
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth is held out of training."""
    docs = _table(spark, folder, "documents")
    return text_likelihood.score_texts(docs.withColumn("held_out", share_of(10)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix at the target weights takes."""
    mixed = source_mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A hash tree over all documents by language, and what verifying a copy finds in which every seventh
    document (by a checksum of doc_id) has a wrong length."""
    docs = _table(spark, folder, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda length: merkle_manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    return merkle_manifest.verify_rows(docs.select(
        "doc_id", F.col("lang").alias("tree"), F.col("doc_id").alias("key"), digest(F.col("n_chars")).alias("leaf"),
        digest(altered).alias("received")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 20 words or more that occurred earlier, as digests."""
    left = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whole_number_vectors(rows: DataFrame) -> DataFrame:
    """(``vec_id``, ``vector``) with each component in 64ths, rounded down, above a million; without
    vectors that are null or have null or non-finite components."""
    parts = F.col("embedding").cast("array<double>")
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(fine).select("vec_id", F.transform(parts, lambda x: F.floor(x * 64) + 1_000_000).alias("vector"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the 32 leading components of their covariance."""
    vectors = whitening.of_one_length(whole_number_vectors(_table(spark, folder, "embeddings")))
    learnt = whitening.fit_whitening(vectors)
    n, sums = (learnt.n, learnt.sums) if learnt else (0, ())
    apart = F.zip_with("vector", F.array(*(F.lit(s) for s in sums)).cast("array<bigint>"), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    # Beyond some four million vectors this sum can exceed a long; it is null then.
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)")).try_cast("bigint")
    found = whitening.whiten(vectors.withColumn("deviation", deviation), learnt)
    return found.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", "identity_error")

"""The operators applied to whole stored tables, one function per query.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import (exact_dedup, fill_middle, language_mixture, mixture_packing,
                             ngram_join, norm_search, quality_additive, source_raking,
                             term_disclosure, token_codec, tree_sharding, voronoi_topk)

SHARDS = 16
NEIGHBOURS = 20
GOOD_QUALITY = 0.7
MIX_EXPONENTS = {"source": 0.7, "lang": 0.8, "topic": 1.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A quarter of the documents, set aside to measure what was learned."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one, on a grid of 1/64."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return voronoi_topk.top_k(
        vectors.filter(finite).select("vec_id", grid.alias("embedding")),
        F.col("vec_id") % 20 == 0, NEIGHBOURS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    scored = quality_additive.score_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word sequences."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), width=4, percent=85)


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and their decoding."""
    return token_codec.round_trip_digests(_table(spark, folder, "documents"), vocabulary_path())


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the places to hide."""
    found = term_disclosure.personal_data(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        own = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(own).cast("bigint").alias(f"n_{kind}")

    entities = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, term_disclosure.KINDS),
                        F.sha2(joined(entities), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def mixing_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is drawn when large sources and languages are damped."""
    return source_raking.mix_documents(_table(spark, folder, "documents"), MIX_EXPONENTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language_mixture.identify_languages(
        _table(spark, folder, "documents"), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    sharded = tree_sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return norm_search.best_documents(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end: digests of that and of the text
    rebuilt from it."""
    moved = fill_middle.with_restored(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    pieces = mixture_packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

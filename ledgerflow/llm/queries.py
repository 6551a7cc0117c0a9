"""The training-data operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (contamination, curve_packing, language_id, license_lookup, near_copies, page_text,
                            repeated_passages, token_rows, toxicity, vector_search)
from ledgerflow.llm.frames import table

FOLDS = 5


def _fold(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by the checksum of their ids, is held out from training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learnt from the labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").where(_fold(F.col("doc_id")) != 0).select("doc_id", "toxic")
    return toxicity.train(table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, with the held-out fold marked."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination.find_contamination(table(spark, data_dir, "documents").select("doc_id", "text"),
                                             table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences packed along the curve."""
    pieces = curve_packing.pack_along_curve(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are gone."""
    left = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    blank = r"[\x20\x09-\x0D]+"
    words = F.trim(F.regexp_replace("kept_text", blank, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    pages = page_text.with_main_text(pages, model=page_text.fit_blocks(pages))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment ends and restarting positions."""
    return token_rows.pack_token_rows(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those that it states."""
    return license_lookup.find_licenses(table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document, named by its smallest id."""
    groups = near_copies.near_copy_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that every document is written in, learnt from the documents outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_fold(F.col("doc_id")) != 0))
    judged = language_id.with_language(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred",
                         F.col("lang_score").alias("score"))

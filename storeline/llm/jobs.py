"""Runnable jobs over a folder of corpus tables (documents, labels, pages, embeddings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.llm import (bpe, fingerprints, html_text, language, licenses, mixing, near_duplicates, packing, phrases,
                           quality, toxicity, vector_search)
from storeline.llm.tables import read


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order of a mix in which no source is read more than twice, for a budget of one corpus."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"), budget_share=1.0, max_repeats=2.0)
    return mixed.select("doc_id", "source", "weight", "pass_number", "block_turn", "doc_turn")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = vector_search.stored(vector_search.quantised(read(spark, folder, "embeddings")))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside one fold of four."""
    documents = read(spark, folder, "documents")
    return language.identify_languages(documents, language.train_language_model(documents))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: five-word shingles, similarity 0.75 or more."""
    return near_duplicates.similar_documents(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside one fold of five."""
    documents = read(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, read(spark, folder, "labels")))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read(spark, folder, "documents"), bpe.Tokenizer.from_file(bpe.tokenizer_path()))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in the documents."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How close every document's fingerprint is to that of a half-rewritten copy and of the next document."""
    return fingerprints.compare_with_edits(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside one fold of five."""
    documents = read(spark, folder, "documents")
    return quality.score_quality(documents, quality.train_quality_model(documents, read(spark, folder, "labels")))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.find_collocations(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), bpe.Tokenizer.from_file(bpe.tokenizer_path()))

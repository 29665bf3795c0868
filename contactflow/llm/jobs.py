"""Corpus jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from contactflow.llm.byte_bpe import encode_documents
from contactflow.llm.language_vectors import identify_languages
from contactflow.llm.merkle_manifest import build_manifest, leaf_digest
from contactflow.llm.packing import pack_documents
from contactflow.llm.page_templates import extract_main_text
from contactflow.llm.pseudonyms import pseudonymize
from contactflow.llm.quality_divergence import assess_quality
from contactflow.llm.similarity_join import similar_documents
from contactflow.llm.spelling_variants import count_words, group_spellings, word_runs
from contactflow.llm.toxicity_grammar import score_toxicity
from contactflow.llm.vector_search import nearest_neighbours
from contactflow.llm.warc_archive import read_archive, write_archive
from contactflow.llm.word_bpe import encode_words
from contactflow.session import job_dir
from contactflow.sources.tables import read_table

#: Key of pseudonyms when none is given.  Whoever knows the key can undo them, so pass
#: a secret one for data that leaves the house.
EXAMPLE_KEY = b"example key, not a secret"

#: Fields of a document that its manifest vouches for.
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new folder and read all records back."""
    path = f"{job_dir(spark, 'web-archive')}/{uuid4().hex}"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict on the quality of every document."""
    return assess_quality(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return encode_documents(read_table(spark, tables_dir, "documents"))


def word_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's word-based token ids and of what they decode to."""
    return encode_words(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof for every document that it belongs to this data set unchanged."""
    docs = read_table(spark, tables_dir, "documents")
    return build_manifest(docs.select("doc_id", "lang", leaf_digest(DOCUMENT_FIELDS).alias("leaf")), "lang", "doc_id")


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated word of the documents with the spelling it probably stands for."""
    return group_spellings(count_words(word_runs(read_table(spark, tables_dir, "documents"))))

"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, as stored in Parquet.  All but the last return
documents with their own columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.jobs import EXAMPLE_KEY
from contactflow.llm.language_vectors import UNDETERMINED, identify_languages
from contactflow.llm.packing import pack_documents
from contactflow.llm.pseudonyms import pseudonymize
from contactflow.llm.similarity_join import similar_documents
from contactflow.llm.toxicity_grammar import score_toxicity
from contactflow.sources.scratch import Scratch
from contactflow.sources.tables import read_table

#: Documents nearer than this to no language are not text in any of them.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the corpus."""
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return identify_languages(docs, keep_documents=True).where(known).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), keep_documents=True)
    return scored.where(F.col("predicted") == 0).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows repeated under one id count as one document and stay together.  Rows without an
    id cannot be told apart by it, so all of them are kept.
    """
    first = similar_documents(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymize(docs, EXAMPLE_KEY).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs

"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept.  Toxic documents go, then
copies, then near copies; credentials are blotted out, and what is left is
packed.  Between stages the documents are written to shared storage, so a
failure never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import exact, packing, secrets, simhash, toxicity
from textloom.llm.jobs import toxicity_model
from textloom.llm.staging import rows_without, staged
from textloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the document with the smallest id."""
    found = exact.exact_duplicates(docs).where("doc_id != keep_id").select("doc_id")
    return rows_without(docs, staged(found, "pipeline"), "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, again that with the smallest id."""
    found = simhash.near_duplicates(docs, shingle_words=3, radius=2).where("doc_id != component_id").select("doc_id")
    return rows_without(docs, staged(found, "pipeline"), "doc_id")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    clean = secrets.redact(docs, secrets.train(*secrets.labelled_findings(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, packing.Tokenizer.load(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs

"""Jobs that apply the operators to stored tables.

Each job is a function ``(spark, data_dir) -> DataFrame``.  It reads a whole
table, runs one operator with production settings and returns a row per
document, page or piece, with digests in place of large values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import bpe, chat, collocations, exact, packing, quality, secrets, simhash, tokenfiles, toxicity, warc, webtext, whitening
from textloom.session import new_run_dir
from textloom.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode the ids
    again, and return the token count and digests of both results."""
    words = bpe.Vocabulary.load(spark, _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), words, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles are linked
    by at most two differing bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    found = exact.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    tokenizer = packing.Tokenizer.load(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, window=2048, end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def held_out() -> Column:
    """True for the third of all documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.train_on(docs, labels, ~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the labels
    of the third of the documents that is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, by pattern and by a trained network."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(*secrets.labelled_findings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s.kind == kind)).cast("long")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("findings", lambda s: s.kind != "learned")), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and return a row per record."""
    pages = warc.with_revisits(read_table(spark, data_dir, "pages"), least_bytes=100)
    archives = warc.write_archives(pages, new_run_dir(spark, "archives"))
    return warc.read_records(warc.locate_records(archives)).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the current quality policy."""
    ledger = quality.ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.fails(quality.POLICIES["base"]).alias("base_failed"),
        (~quality.fails(quality.POLICIES["v1"])).alias("kept"),
        "failed",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = webtext.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its speakers."""
    return chat.perspectives(read_table(spark, data_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four principal axes of all distinct ones, at unit
    variance.  A deviation beyond 64 bits is null."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=4)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as Parquet files and read them back:
    place, number and checksum of each document's ids."""
    tokenizer = packing.Tokenizer.load(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    path = new_run_dir(spark, "tokens")
    tokenfiles.write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path, end_id=2)
    return tokenfiles.with_checksum(tokenfiles.read_token_files(spark, path))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), least=30, top=2000)

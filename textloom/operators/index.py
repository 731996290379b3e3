"""Inverted indexes: word to the sorted set of documents holding it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.tokens import tokenize


def word_doc_pairs(df: DataFrame, doc_col: str, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Distinct (by..., word, doc) pairs.  Repeats inside a document fold in the
    map-side partial aggregation, before any shuffle."""
    toks = tokenize(df, text_col, keep=[*by, doc_col], with_pos=False)
    return toks.select(*by, "word", doc_col).distinct()


def postings(pairs: DataFrame, doc_col: str, by: Sequence[str] = (), out_col: str = "files") -> DataFrame:
    """Group distinct (word, doc) pairs into sorted posting lists.

    ``sort_array`` orders strings by UTF-8 bytes, which is code-point order
    (``Z z.txt`` < ``f10.txt`` < ``f2.txt``) and numbers numerically.
    """
    return pairs.groupBy(*by, "word").agg(F.sort_array(F.collect_list(doc_col)).alias(out_col))


def inverted_index(df: DataFrame, doc_col: str, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, files): for each token, the sorted distinct documents holding it."""
    return postings(word_doc_pairs(df, doc_col, text_col, by), doc_col, by)


def index_pairs(index: DataFrame, list_col: str = "files", doc_col: str = "file_name") -> DataFrame:
    """Flatten posting lists into distinct (word, doc) pairs, dropping empty lists
    and missing names."""
    return index.select("word", F.explode(list_col).alias(doc_col)).where(F.col(doc_col).isNotNull()).distinct()


def merge_indexes(*indexes: DataFrame, list_col: str = "files") -> DataFrame:
    """Unite posting lists by word.  Idempotent: merging an index with itself,
    or a repeated delivery, changes nothing; words whose lists are all empty
    drop out."""
    union = indexes[0].select("word", list_col)
    for other in indexes[1:]:
        union = union.unionByName(other.select("word", list_col))
    pairs = index_pairs(union, list_col, "_doc")
    return postings(pairs, "_doc", out_col=list_col)


def documents_with_all(pairs: DataFrame, terms: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Documents holding every term: an index intersection.

    ``pairs`` holds (word, *doc_cols); ``terms`` one column ``word`` of
    distinct query words.  A document matches when the number of distinct
    query words it holds equals the number of query words.  The query words
    come in through a join (broadcast by the optimizer when the term list is
    small), never through the Spark driver.
    """
    hits = pairs.join(terms, "word", "left_semi").groupBy(*doc_cols).agg(F.count(F.lit(1)).alias("_n"))
    n_terms = terms.agg(F.count(F.lit(1))).scalar()
    return hits.where(F.col("_n") == n_terms).select(*doc_cols)

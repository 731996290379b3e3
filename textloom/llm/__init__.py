"""Operators for preparing language-model training data.

Archives of web records, main-text extraction, exact and near de-duplication,
quality rules, secret and toxicity detection, tokenizing, chat formatting and
packing.  Each module holds one operator that takes and returns DataFrames;
:mod:`textloom.llm.jobs` applies them to stored tables.
"""

"""Column expressions shared by every operator."""

from textloom.functions.text import (
    CUT_CLASS,
    PIECE_PATTERN,
    PY_WHITESPACE,
    TOKEN_PATTERN,
    WS_CLASS,
    as_byte_text,
    bare_word,
    clean_entry,
    from_byte_text,
    split_lines,
    tokens,
)

__all__ = [
    "CUT_CLASS",
    "PIECE_PATTERN",
    "PY_WHITESPACE",
    "TOKEN_PATTERN",
    "WS_CLASS",
    "as_byte_text",
    "bare_word",
    "clean_entry",
    "from_byte_text",
    "split_lines",
    "tokens",
]

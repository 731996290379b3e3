"""Tokenizing, line splitting and cleaning as JVM-side column expressions.

Nothing here runs Python per row: each helper returns a Column built from
``pyspark.sql.functions`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six bytes a C stream extraction treats as white space in the default
# locale: space, tab, LF, CR, vertical tab and form feed.  Everything else,
# including U+00A0, U+0085, U+2028 and U+FEFF, belongs to a token.
WS_CLASS = " \\t\\n\\x0B\\f\\r"
TOKEN_PATTERN = f"[^{WS_CLASS}]+"

# Chunk cut points: a chunk may end only just after a space or an LF.
CUT_CLASS = " \\n"
# A piece is text up to and including a cut point, or the unterminated tail.
PIECE_PATTERN = "[^ \\n]*[ \\n]|[^ \\n]+"

# The 29 characters for which Python's str.isspace() is true, which is what
# str.strip() removes: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the whitespace-separated tokens of ``text``, in order.

    Case and punctuation are kept and no token is ever empty; null text gives
    null, which ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def split_lines(text: str | Column) -> Column:
    """Array of the LF-terminated lines of ``text``.

    CR bytes and blank lines are kept; the one empty piece after a final LF is
    dropped, so ``"a\\n"`` is one line and ``""`` is none.
    """
    t = _col(text)
    body = F.when(t.endswith("\n"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1)
    )


def clean_entry(raw: str | Column) -> Column:
    """Python ``raw.strip().lower()``: strip the 29 Unicode spaces, full lower-case."""
    return F.lower(F.btrim(_col(raw), F.lit(PY_WHITESPACE)))


def bare_word(word: str | Column) -> Column:
    """``word`` without outer characters that are no letters, marks or numbers,
    in full lower case."""
    outer = "[^\\p{L}\\p{M}\\p{N}]+"
    return F.lower(F.regexp_replace(_col(word), f"^{outer}|{outer}$", ""))


def as_byte_text(data: str | Column, is_binary: bool = False) -> Column:
    """View UTF-8 bytes as a string with one character per byte.

    Decoding as ISO-8859-1 maps every byte to exactly one character, so string
    positions, lengths and regular expressions work on byte offsets.  The six
    token separators and the two cut points are ASCII, which never occurs
    inside a multi-byte UTF-8 sequence, so splitting this view on them splits
    the real text at the same places.
    """
    c = _col(data)
    raw = c if is_binary else F.encode(c, "UTF-8")
    return F.decode(raw, "ISO-8859-1")


def from_byte_text(byte_text: str | Column) -> Column:
    """Inverse of :func:`as_byte_text`: re-read the bytes as UTF-8 text."""
    return F.decode(F.encode(_col(byte_text), "ISO-8859-1"), "UTF-8")

"""Plain-Python statements of the text rules, used as brute-force checks."""

from __future__ import annotations

import re

TOKEN = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text or "")


def lines(text: str | None) -> list[str]:
    if not text:
        return []
    body = text[:-1] if text.endswith("\n") else text
    return body.split("\n")


def chunks(text: str | None, block: int) -> list[str]:
    """Pieces end just after a space or LF; a piece ending at 1-based byte e
    joins group (e-1) // block; the unterminated tail stands alone."""
    if not text:
        return []
    data = text.encode()
    out: list[list[bytes]] = []
    keys: list[object] = []
    start = 0
    for i, b in enumerate(data):
        if b in (0x20, 0x0A):
            piece, end = data[start:i + 1], i + 1
            g = (end - 1) // block
            if keys and keys[-1] == g:
                out[-1].append(piece)
            else:
                keys.append(g)
                out.append([piece])
            start = i + 1
    if start < len(data):
        out.append([data[start:]])
    return [b"".join(p).decode() for p in out]


def straddling(text: str, block: int) -> list[tuple[int, str]]:
    """(edge k, token) for tokens holding the last byte of block k and the first of k+1."""
    data = text.encode()
    out = []
    for m in re.finditer(rb"[^ \t\n\x0b\x0c\r]+", data):
        s, e = m.start(), m.end()
        for k in range(s // block, (e - 1) // block):
            out.append((k, m.group().decode()))
    return out

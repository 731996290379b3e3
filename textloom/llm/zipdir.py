"""Finding members of a ZIP file by reading only its directory.

Members that are stored, not compressed, are plain byte ranges of the file, so
any part of them can be read in place.  Large files keep counts and positions
in ZIP64 fields, which are followed here.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

# Layouts from the ZIP format description; every record starts with a signature.
END = struct.Struct("<4s4H2LH")  # disks and entries, directory size and start, comment length
END64_LOCATOR = struct.Struct("<4sLQL")  # disk, position of the ZIP64 end record, disks
END64 = struct.Struct("<4sQ2H2L4Q")  # ..., entries twice, directory size and start
ENTRY = struct.Struct("<4s6H3L5H2L")  # versions, flags, method, ..., sizes, lengths, ..., position
LOCAL = struct.Struct("<4s5H3L2H")
FULL = 0xFFFFFFFF  # a 32-bit field with this value is continued in a ZIP64 field

ReadAt = Callable[[int, int], bytes]  # (position, length) -> bytes


class Member(NamedTuple):
    name: str
    stored: bool
    start: int  # of the member's data in the file
    length: int  # of the data as they lie in the file


def _directory(read_at: ReadAt, size: int) -> bytes:
    tail_start = max(0, size - END.size - 0xFFFF)
    tail = read_at(tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06", 0, len(tail) - END.size + 4)  # a whole record must fit behind it
    while at >= 0 and at + END.size + END.unpack_from(tail, at)[-1] != len(tail):
        at = tail.rfind(b"PK\x05\x06", 0, at)  # the signature also occurred in the comment
    if at < 0:
        raise ValueError("not a ZIP file: no end of directory")
    length, start = END.unpack_from(tail, at)[5:7]
    locator = tail_start + at - END64_LOCATOR.size
    if locator >= 0 and (found := read_at(locator, END64_LOCATOR.size)).startswith(b"PK\x06\x07"):
        length, start = END64.unpack(read_at(END64_LOCATOR.unpack(found)[2], END64.size))[-2:]
    return read_at(start, length)


def members(read_at: ReadAt, size: int) -> list[Member]:
    """Every member of a ZIP file of ``size`` bytes, in directory order."""
    directory, at, found = _directory(read_at, size), 0, []
    while at < len(directory):
        fields = ENTRY.unpack_from(directory, at)
        if fields[0] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        flags, method, packed, full, n_name, n_extra, n_comment, header = (fields[i] for i in (3, 4, 8, 9, 10, 11, 12, 16))
        at += ENTRY.size
        name = directory[at : at + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        wide = _zip64_fields(directory[at + n_name : at + n_name + n_extra], [full, packed, header])
        at += n_name + n_extra + n_comment
        _, packed, header = wide
        local = LOCAL.unpack(read_at(header, LOCAL.size))
        found.append(Member(name, method == 0, header + LOCAL.size + local[-2] + local[-1], packed))
    return found


def _zip64_fields(extra: bytes, fields: list[int]) -> list[int]:
    """``fields`` with every full one replaced by its 64-bit value."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(values) if f == FULL else f for f in fields]
        at += 4 + length
    return fields

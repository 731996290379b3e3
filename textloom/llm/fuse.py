"""Static binary fuse filters: sets of 64-bit keys in about nine bits a key.

A filter answers "surely not in the set" or "perhaps"; one in 256 strangers
passes.  It is built once from a fixed set of keys and never changed.  A key
maps to three slots in neighbouring segments of a byte table; the exclusive-or
of the three bytes is the key's fingerprint (after Graf and Lemire, "Binary
Fuse Filters", 2022).  Building removes, turn by turn, all keys that are alone
in some slot, and fills the slots in the opposite order.
"""

from __future__ import annotations

import math
import struct

import numpy as np

HEADER = struct.Struct("<QII")  # seed, segment length as a power of two, segments


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes (the finalizer of MurmurHash3)."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _places(keys: np.ndarray, seed: int, log_length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, and its fingerprint."""
    h = _mixed(keys, seed)
    segment = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = _mixed(h, 1)
    mask = np.uint64((1 << log_length) - 1)
    slots = [((segment + np.uint64(k)) << np.uint64(log_length)) + ((inside >> np.uint64(20 * k)) & mask) for k in range(3)]
    return np.stack(slots).astype(np.int64), (_mixed(h, 2) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys; repeats are ignored."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    log_length = min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    slots_wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    segments = max(1, math.ceil(slots_wanted / (1 << log_length)) - 2)
    seed = 0
    while True:
        table = _fill(keys, seed, log_length, segments)
        if table is not None:
            return HEADER.pack(seed, log_length, segments) + table.tobytes()
        seed += 1
        segments += seed % 4 == 0  # a little more room after several failures


def _fill(keys: np.ndarray, seed: int, log_length: int, segments: int) -> np.ndarray | None:
    slots, prints = _places(keys, seed, log_length, segments)
    size = (segments + 2) << log_length
    load = np.bincount(slots.ravel(), minlength=size)
    who = np.zeros(size, dtype=np.int64)  # exclusive-or of the keys in a slot: the key itself if it is alone
    for row in slots:
        np.bitwise_xor.at(who, row, np.arange(len(keys)))
    turns, left = [], len(keys)
    while len(alone := np.flatnonzero(load == 1)):
        key, first = np.unique(who[alone], return_index=True)
        turns.append((key, alone[first]))
        left -= len(key)
        for row in slots[:, key]:
            np.subtract.at(load, row, 1)
            np.bitwise_xor.at(who, row, key)
    if left:
        return None
    table = np.zeros(size, dtype=np.uint8)
    for key, slot in reversed(turns):
        a, b, c = table[slots[:, key]]
        table[slot] = prints[key] ^ a ^ b ^ c
    return table


def perhaps(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For every key whether it may be in the filter's set; never wrongly False."""
    seed, log_length, segments = HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=HEADER.size)
    (a, b, c), prints = _places(keys, seed, log_length, segments)
    return table[a] ^ table[b] ^ table[c] == prints

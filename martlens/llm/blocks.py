"""Whole texts as NumPy arrays, in blocks of bounded size.

Arrow hands a task its texts as one run of UTF-8 bytes.  Words are found and
hashed on those bytes directly, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def non_space_bytes() -> np.ndarray:
    """Words are runs of anything but blank, tab, LF, VT, FF and CR."""
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    return table


def alphanumeric_bytes() -> np.ndarray:
    """Words are runs of ASCII letters and digits and of all non-ASCII characters."""
    table = np.zeros(256, bool)
    table[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
    table[128:] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """Some rows and their texts: ``data[bounds[i]:bounds[i + 1]]`` is row i's."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text i, in order."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 22) -> Iterator[Texts]:
    """Cut batches into blocks of at most ``limit`` bytes of text, or one text.

    A block has at most 50,000 rows.  Null texts count as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
            j = min(j, i + 50_000)
            yield Texts(batch.slice(i, j - i), data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            i = j


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, at least n."""
    if len(_POWERS[0]) < n:
        n = 1 << (n - 1).bit_length()
        for i, base in enumerate((int(_ODD), pow(int(_ODD), -1, 1 << 64))):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            _POWERS[i] = np.multiply.accumulate(out)
    return _POWERS


def words(block: Texts, is_word: np.ndarray) -> Words:
    """Find the words of a block, A-Z lower-cased, and hash each to 64 bits."""
    data, bounds = LOWER[block.data], block.bounds
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _ODD)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def packed(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and the text of each.

    A text of fewer words, but not none, has its whole sequence as one.
    """
    counts = np.diff(found.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    k = max(0, len(found.hashes) - n + 1)
    run = np.zeros(k, np.uint64)
    for i in range(n):
        run = mixed(run * np.uint64(31) + found.hashes[i : i + k])
    whole = doc[:k] == doc[n - 1 :] if k else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < n))
    ends = []
    for i in short:
        value = np.full(1, counts[i], np.uint64)
        for w in found.hashes[found.first[i] : found.first[i + 1]]:
            value = mixed(value * np.uint64(31) + w)
        ends.append(value)
    hashes = np.concatenate([run[whole], *ends])
    docs = np.concatenate([doc[:k][whole], short])
    order = np.argsort(docs, kind="stable")
    return hashes[order], docs[order]

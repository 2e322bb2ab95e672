"""Pack tokenised documents into as few training sequences as possible.

Only the histogram of lengths decides how to pack.  Patterns of two or three
lengths that fill a sequence exactly are fitted to it by non-negative least
squares; the rounded counts become sequences, and best-fit packing places what
is left.  Each piece then finds its place by its number among the pieces of
its length, so documents never meet in one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.storage import saved
from martlens.llm.tokens import Encoder, read_added, read_ranks

SEQUENCE_TOKENS = 1024
END_ID = 2

_encoders: dict[int, Encoder] = {}


def patterns(size: int) -> np.ndarray:
    """Lengths that fill a sequence together: all pairs, and for each length two triples.

    Absent members are 0.
    """
    found = {(0, a, size - a) for a in range(1, size // 2 + 1)}
    for a in range(1, size - 1):
        for b in (a, (size - a) // 2):
            if b and size - a - b > 0:
                found.add(tuple(sorted((a, b, size - a - b))))
    return np.array(sorted(found))


def fitted_counts(histogram: np.ndarray, used: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares, rounded down.

    Accelerated projected gradient; ``histogram[n]`` counts pieces of length n.
    """
    size = len(histogram)
    weight = histogram.astype(float)
    times = lambda x: np.bincount(used.ravel(), np.repeat(x, used.shape[1]), size)
    x = y = np.zeros(len(used))
    degree = np.bincount(used.ravel(), minlength=size)
    degree[0] = 0
    rate = 1 / np.maximum(degree[used].sum(axis=1), 1)  # each pattern's own bound on the curvature
    t = 1.0
    for _ in range(steps):
        miss = times(y) - weight
        miss[0] = 0
        new = np.maximum(0, y - rate * miss[used].sum(axis=1))
        grown = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / grown * (new - x), new, grown
    return np.floor(x + 1e-6).astype(np.int64)


def plan(histogram: np.ndarray) -> np.ndarray:
    """Places for all pieces: rows of length, first sequence, number of sequences, offset.

    Each row places one piece in each of that many consecutive sequences.  On a
    ragged histogram the fit can use up lengths that others need, so smaller
    shares of it are tried too, and the plan with the fewest sequences wins.
    """
    if not histogram.any():
        return np.zeros((0, 4), np.int64)
    used = patterns(len(histogram) - 1)
    counts = fitted_counts(np.r_[0, histogram[1:-1], 0], used)
    plans = [_plan(histogram, used, (counts * share).astype(np.int64)) for share in (1, 0.75, 0.5, 0.02)]
    return min(plans, key=lambda slots: (slots[:, 1] + slots[:, 2]).max())


def _plan(histogram: np.ndarray, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat the patterns, then place what is left by best fit."""
    left, size, slots, sequences = histogram.astype(np.int64).copy(), len(histogram) - 1, [], 0
    for lengths, n in zip(used, counts):
        lengths = lengths[lengths > 0]
        need = np.bincount(lengths, minlength=size + 1)
        n = min(n, *(left[lengths] // need[lengths]))
        if n > 0:
            slots += [(x, sequences, n, at) for x, at in zip(lengths, np.cumsum(lengths) - lengths)]
            left -= n * need
            sequences += n
    # Longest first; sequences with the same room are treated as one run.
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            fits = min((r for r, runs in room.items() if r >= length and runs), default=0)
            if not fits:
                room[size].append((sequences, -(-n // (size // length))))
                sequences += room[size][-1][1]
                fits = size
            first, many = room[fits].pop()
            placed = min(n, many)
            slots.append((length, first, placed, size - fits))
            room[fits - length].append((first, placed))
            if placed < many:
                room[fits].append((first + placed, many - placed))
            n -= placed
    return np.array(slots, np.int64)


def tokenised(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, ids: bool = False) -> DataFrame:
    """The documents' tokens in pieces of at most ``size``, numbered within task and length.

    Every document ends with ``end_id``; a null text is that id alone.  Of a
    document longer than a sequence all pieces but the first are full.
    ``ids`` adds the token ids themselves.
    """
    ship_package(documents.sparkSession)
    ranks, added = read_ranks(tokenizer), read_added(tokenizer)
    key = hash((frozenset(ranks.items()), frozenset(added.items())))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoders.get(key) or _encoders.setdefault(key, Encoder(ranks, added))
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    tokens = encoder.encode(text or "") + end
                    n = len(tokens) // 4
                    begin, stop, piece = 0, n % size or min(n, size), 0
                    while begin < n:
                        packed = tokens[4 * begin : 4 * stop]
                        rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(packed), part, int(seen[stop - begin]), packed if ids else None))
                        seen[stop - begin] += 1
                        begin, stop, piece = stop, stop + size, piece + 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), TYPES)]
                if ids:
                    offsets = np.cumsum([0, *(r[3] for r in rows)])
                    columns[-1] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(r[-1] for r in rows), np.int32)))
                yield pa.RecordBatch.from_arrays(columns[: len(NAMES) + ids], [*NAMES, "ids"][: len(NAMES) + ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]


def packed(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Sequences are filled from 0 without gaps.  Rows with equal ids are packed
    as documents of their own.
    """
    pieces = saved(tokenised(documents, tokenizer, size, end_id, ids), "pieces")
    counts = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))), "lengths")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # at most ``size`` rows
        histogram[length] = n
    slots = plan(histogram)
    slots = slots[np.argsort(slots[:, 0], kind="stable")]
    total = np.cumsum(slots[:, 2]) - slots[:, 2]
    lengths_before = np.cumsum(histogram) - histogram

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = lengths_before[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            slot = np.searchsorted(total, number, "right") - 1
            sequence = slots[slot, 1] + number - total[slot]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(slots[slot, 3])], [*kept, "sequence_id", "offset"]
            )

    ranked = pieces.join(counts.drop("count"), ["part", "length"]).withColumn("rank", F.col("nth") + F.col("base"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long," + "ids array<int>," * ids + " sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInArrow(place, schema)

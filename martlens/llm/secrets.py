"""Find credentials in texts by regular expressions behind a trigram index.

From each expression follows which strings a match must hold, and so which
trigrams.  An inverted index from trigrams to the texts of a block answers
that as a Boolean query, and the expression runs only on the texts left.  An
expression without mandatory trigrams runs on all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import LOWER, Texts, text_blocks


class Rule(NamedTuple):
    """Matches whose ``group`` has fewer than ``least`` characters do not count."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: The most strings followed at once; beyond, what is known so far becomes a condition.
MOST_STRINGS = 64


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings, of each of which a match holds one."""
    needed: list[set[str]] = []

    def choices(code, value) -> set[str] | None:
        """All that a part can match, or None if that is too much."""
        if code is codes.LITERAL:
            return {chr(value).lower()}
        if code is codes.IN and len(value) <= 8 and all(c is codes.LITERAL for c, _ in value):
            return {chr(v).lower() for _, v in value}
        if code is codes.SUBPATTERN:
            return sequence(value[-1])
        if code is codes.BRANCH:
            found = [sequence(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if code is codes.MAX_REPEAT and value[1] == 1:
            found = sequence(value[2])
            return None if found is None else found | {""} if value[0] == 0 else found
        return None

    def sequence(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            more = choices(*part)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for part in [*parser.parse(pattern), None]:
        more = choices(*part) if part else None
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            if min(map(len, strings)) >= 3:
                needed.append(strings)
            strings = more or {""}
        else:
            strings = {a + b for a in strings for b in more}
    return needed


class TrigramIndex:
    """Which texts of a block hold a trigram; A-Z count as lower case."""

    def __init__(self, block: Texts):
        data = LOWER[block.data].astype(np.uint64)
        grams = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
        text = np.repeat(np.arange(len(block.bounds) - 1, dtype=np.uint64), np.diff(block.bounds))
        whole = text[:-2] == text[2:]
        pairs = np.sort(grams[whole] << np.uint64(32) | text[:-2][whole])
        pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]]
        self.grams, self.texts, self.size = pairs >> np.uint64(32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), len(block.bounds) - 1

    def postings(self, gram: bytes) -> np.ndarray:
        key = np.uint64(int.from_bytes(gram, "big"))
        return self.texts[np.searchsorted(self.grams, key) : np.searchsorted(self.grams, key, "right")]

    def holding(self, string: str) -> np.ndarray:
        """The texts that have all trigrams of a string."""
        data = string.encode()
        lists = sorted((self.postings(data[i : i + 3]) for i in range(len(data) - 2)), key=len)
        found = lists[0]
        for other in lists[1:]:
            found = np.intersect1d(found, other, assume_unique=True)
        return found

    def candidates(self, needed: list[set[str]]) -> np.ndarray:
        """The texts that can hold a match: one string of each set."""
        found = np.arange(self.size)
        for strings in needed:
            found = np.intersect1d(found, np.concatenate([self.holding(x) for x in strings]))
        return found


def secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: kind, start and end, sorted by start, then by rule.

    Each rule's matches are leftmost and do not overlap; those of different
    rules may.  Positions count code points, the end exclusive.  A null text
    has no spans.
    """
    ship_package(documents.sparkSession)
    needed = [mandatory_strings(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        for block in text_blocks(batches, limit=1 << 20):
            texts = block.rows.column("text").to_pylist()
            index, found = TrigramIndex(block), [[] for _ in texts]
            for order, (rule, pattern, strings) in enumerate(zip(rules, patterns, needed)):
                for i in index.candidates(strings):
                    for m in pattern.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), order, m.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")

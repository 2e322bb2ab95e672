"""Find passages of a benchmark in a corpus with a positional inverted index.

The index is stored: each row covers some whole texts and holds, for every
word in them, the sorted list of its positions.  A search takes a phrase's
rarest word first, shifts its positions to where the phrase would begin, and
keeps those at which the lists of the other words agree.  Rows are searched
independently, so a word that every text holds is only a longer list in each
row and no task grows with the corpus.

Words are compared by 64-bit hashes; a false match needs as many collisions
in a row as the phrase has words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import Words, alphanumeric_bytes, packed, text_blocks, words
from martlens.llm.phrases import BLOCK_BYTES, phrase_blocks
from martlens.llm.storage import saved, text_key

WINDOW = 10

INDEX_SCHEMA = (
    "row_ids array<long>, doc_ids array<long>, text_keys array<long>, first binary,"
    " terms binary, term_starts binary, positions binary"
)
MATCH_SCHEMA = "row_id long, doc_id long, item_id string, start int, end int, displacement int"


def positional_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positions of every word of every text.

    One row covers up to 4 MB of text, or one longer text.  ``row_ids`` number
    the input rows, so repeated and null ids stay apart.  Null and empty texts
    have no words.
    """
    ship_package(documents.sparkSession)
    is_word = alphanumeric_bytes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            found, n = words(block, is_word), len(block.bounds) - 1
            order = np.argsort(found.hashes, kind="stable")
            terms = found.hashes[order]
            heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
            binary = [found.first.astype(np.int32), terms[heads], np.r_[heads, len(terms)].astype(np.int32), order.astype(np.int32)]
            ids = pa.array([np.arange(row, row + n)], pa.list_(pa.int64()))
            lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), block.rows.column(i).cast(pa.int64())) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([ids, *lists, *(packed([x]) for x in binary)], INDEX_NAMES)
            row += n

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("key"))
    return saved(rows.mapInArrow(index, INDEX_SCHEMA), "positions")


INDEX_NAMES = ["row_ids", "doc_ids", "text_keys", "first", "terms", "term_starts", "positions"]


def windows_of(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and length of each run of n words; a shorter item is one run."""
    counts = np.diff(found.first)
    sizes = np.minimum(counts, n)
    runs = np.where(counts > 0, counts - sizes + 1, 0)
    item = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + found.first[item]
    return item, at, sizes[item]


def occurrences(index: dict[str, np.ndarray], phrases: Words, window: int, slop: int) -> tuple[np.ndarray, ...]:
    """Window, its first word's place in the row's texts and the displacement of each match."""
    item, at, size = windows_of(phrases, window)
    terms, starts, positions, first = index["terms"], index["term_starts"], index["positions"], index["first"]
    if not len(item) or not len(terms):
        return (np.zeros(0, np.int64),) * 4
    term = np.minimum(np.searchsorted(terms, phrases.hashes), len(terms) - 1)
    count = np.where(terms[term] == phrases.hashes, np.diff(starts)[term], 0).astype(np.int64)
    steps = np.arange(window)
    places = np.minimum(at[:, None] + steps, len(count) - 1)
    frequency = np.where(steps < size[:, None], count[places], np.iinfo(np.int64).max)
    live = np.flatnonzero(frequency.min(axis=1) > 0)
    rarest = np.argsort(frequency[live], axis=1, kind="stable")
    # Candidates: the rarest word's positions, moved to the window's beginning.
    lead = places[live, rarest[:, 0]]
    n = count[lead]
    which = np.repeat(np.arange(len(live)), n)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    anchor = positions[starts[term[lead]][which] + nth].astype(np.int64)
    begin = anchor - rarest[which, 0]
    doc = np.searchsorted(first, anchor, "right") - 1
    displaced = np.zeros(len(which), np.int64)
    # All lists as one sorted array of (word, position).
    span = int(first[-1]) + 2 * window + 2 * slop + 2
    lists = np.repeat(np.arange(len(terms)), np.diff(starts)) * span + positions
    for k in range(1, window):
        step = rarest[which, k]
        used = step < size[live[which]]
        expected = begin + step
        key = term[places[live[which], step]] * span
        place = np.searchsorted(lists, key + np.maximum(expected - slop, first[doc]))
        near = lists[np.minimum(place, len(lists) - 1)] - key
        if slop:
            closer = np.searchsorted(lists, key + np.maximum(expected, first[doc]))
            after = lists[np.minimum(closer, len(lists) - 1)] - key
            before = lists[np.maximum(closer - 1, 0)] - key
            near = np.where(np.abs(after - expected) <= np.abs(before - expected), after, before)
        gap = np.abs(near - expected)
        keep = ~used | ((gap <= slop) & (near >= first[doc]) & (near < first[doc + 1]))
        displaced = np.maximum(displaced, np.where(used, gap, 0))[keep]
        which, begin, doc = which[keep], begin[keep], doc[keep]
    return live[which], begin, doc, displaced


def search(
    index: DataFrame,
    phrases: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window: int = WINDOW,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every place in the index that holds ``window`` consecutive words of a phrase.

    With ``slop`` each word may stand up to that many places off, which finds
    passages with words changed in order, added or left out; ``displacement``
    is the largest shift, 0 for exact matches.  Phrases are sent to the index
    in blocks of about ``block_bytes``, and the matches of each are stored before
    the next.  Overlapping matches of one phrase in one text are joined;
    ``start`` and ``end`` count the text's words.
    """
    ship_package(index.sparkSession)
    out = None
    for ids, asked in phrase_blocks(phrases, id_col, text_col, block_bytes):

        def find(batches: Iterator[pa.RecordBatch], ids=ids, asked=asked) -> Iterator[pa.RecordBatch]:
            kinds = {"first": np.int32, "terms": np.uint64, "term_starts": np.int32, "positions": np.int32}
            item, _, size = windows_of(asked, window)
            for batch in batches:
                for row in range(batch.num_rows):
                    part = {k: np.frombuffer(batch.column(k)[row].as_buffer(), t) for k, t in kinds.items()}
                    which, begin, doc, displaced = occurrences(part, asked, window, slop)
                    if not len(which):
                        continue
                    phrase, length = item[which], size[which]
                    order = np.lexsort((begin, phrase, doc))
                    phrase, doc, begin, end = phrase[order], doc[order], begin[order], (begin + length)[order]
                    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (phrase[1:] != phrase[:-1]) | (begin[1:] > end[:-1])])
                    last = np.r_[new[1:], len(doc)] - 1
                    base, d = part["first"][doc[new]], doc[new]
                    begin = np.maximum(begin[new] - base, 0)
                    end = np.minimum(end[last], part["first"][d + 1]) - base
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("row_ids")[row].values.take(pa.array(d)),
                            batch.column("doc_ids")[row].values.take(pa.array(d)),
                            pa.array([ids[i] for i in phrase[new]], pa.string()),
                            pa.array(begin, pa.int32()),
                            pa.array(end, pa.int32()),
                            pa.array(np.maximum.reduceat(displaced[order], new), pa.int32()),
                        ],
                        ["row_id", "doc_id", "item_id", "start", "end", "displacement"],
                    )

        lists = index.select("row_ids", "doc_ids", "first", "terms", "term_starts", "positions")
        found = saved(lists.mapInArrow(find, MATCH_SCHEMA), "matches")
        out = found if out is None else out.unionByName(found)
    return index.sparkSession.createDataFrame([], MATCH_SCHEMA) if out is None else out


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in a benchmark.

    One row for each input row: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` (words within any occurrence of ``window`` consecutive words of
    an item), ``items`` (sorted ids of the items found) and ``contaminated``.
    An item of fewer words is looked for whole; one without words, or a null
    text, matches nothing.  Items without an id count as hits but are not
    listed.
    """
    index = positional_index(documents)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.diff(np.frombuffer(batch.column("first")[row].as_buffer(), np.int32)).astype(np.int64)
                ids = [batch.column(c)[row].values for c in ("row_ids", "doc_ids", "text_keys")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(counts)], ["row_id", "doc_id", "text_key", "n_words"])

    rows = index.select("row_ids", "doc_ids", "text_keys", "first").mapInArrow(
        sizes, "row_id long, doc_id long, text_key long, n_words long"
    )
    spans = search(index, benchmark, window=window).groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    # Walk the sorted spans: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.upto))).alias("n"), F.greatest(a.upto, s.end).alias("upto")
        ),
        lambda a: a.n.cast("long"),
    )
    hits = spans.select("row_id", covered.alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, "row_id", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all their columns, in which no item was found."""
    found = contamination(documents, benchmark, window).filter("contaminated")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (text_key(documents["text"]) == found["found_key"])
    return documents.join(found, same, "left_anti")

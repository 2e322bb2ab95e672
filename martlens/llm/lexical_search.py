"""Rank documents for queries by weighted term frequency, without scoring every document.

The index holds, for every term, its documents in falling order of what the
term can add to their score.  A search reads the lists of a query's terms side
by side, from the top (the NRA algorithm, "no random access").  What has been
read bounds each score from below; what the next entries of the other lists
could still add bounds it from above.  Reading goes on until every document
that could be among the best has a known score, so ranks, ties and scores are
exact.

Each row of the index covers some whole texts and is searched on its own.  A
task carries the best scores from row to row, and rows that cannot reach them
are left after a few entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.ranking import top_k_per_group
from martlens.functions.workers import ship_package
from martlens.llm.blocks import alphanumeric_bytes, packed, text_blocks, words
from martlens.llm.phrases import PhraseBlock, phrase_blocks
from martlens.llm.storage import saved

#: Text that one row of the index covers.
ROW_BYTES = 1 << 23
#: How many entries of each list are read at first; each further round reads up to four times as deep.
FIRST_DEPTH = 32
#: Stands for a null id, which comes after equal scores.
NO_ID = np.iinfo(np.int64).max


class Index(NamedTuple):
    """``postings`` and, of the texts with a term, their number and that of their terms."""

    postings: DataFrame
    documents: int
    terms: int


def _totals(documents: DataFrame) -> tuple[int, int]:
    is_word = alphanumeric_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            inside = is_word[block.data]
            begins = inside & ~np.r_[False, inside[:-1]]
            begins[block.bounds[:-1][np.diff(block.bounds) > 0]] = inside[block.bounds[:-1][np.diff(block.bounds) > 0]]
            n = np.diff(np.r_[0, np.cumsum(begins)][block.bounds])
            yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["documents", "terms"])

    sums = documents.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return int(sums[0] or 0), int(sums[1] or 0)


def impact_index(documents: DataFrame) -> Index:
    """Store every term's documents, ``doc_id`` and ``text``, by falling impact.

    Terms are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z lower-cased, compared by 64-bit hashes.  A term's impact grows with its
    share in a text and levels off with repetition; in texts that are longer
    than the mean it counts less.
    """
    ship_package(documents.sparkSession)
    is_word, (n_documents, n_terms) = alphanumeric_bytes(), _totals(documents)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=ROW_BYTES):
            found = words(block, is_word)
            n = np.diff(found.first)
            order = np.argsort(found.hashes, kind="stable")
            hashes, doc = found.hashes[order], np.repeat(np.arange(len(n)), n)[order]
            new_term = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
            heads = np.flatnonzero(new_term | np.r_[True, doc[1:] != doc[:-1]][: len(doc)])
            frequency = np.diff(np.r_[heads, len(doc)])
            term, doc = np.cumsum(new_term)[heads] - 1, doc[heads]
            length = np.array([25 + 75 * x * n_documents // n_terms for x in n.tolist()] if n_terms else n, np.int64)
            impact = 1_000_000_000 * frequency // (1000 * frequency + 8 * length[doc])
            order = np.lexsort((doc, -impact, term))
            starts = np.searchsorted(term, np.arange(int(new_term.sum()) + 1))
            binary = [hashes[new_term], starts.astype(np.int32), doc[order].astype(np.int32), impact[order].astype(np.int32)]
            ids = pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), block.rows.column("doc_id"))
            yield pa.RecordBatch.from_arrays([ids, *(packed([x]) for x in binary)], ["doc_ids", "terms", "starts", "docs", "impacts"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_ids array<long>, terms binary, starts binary, docs binary, impacts binary"
    return Index(saved(rows.mapInArrow(index, schema), "impacts"), n_documents, n_terms)


class Lists(NamedTuple):
    """List i holds ``docs[starts[i]:ends[i]]`` by falling ``impacts``, which count ``factors[i]`` times."""

    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    factors: np.ndarray


def best_documents(lists: Lists, ids: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums over all lists, and these sums; equal ones by id.

    Documents that stay below ``floor`` may be left out.
    """
    sizes, depth = lists.ends - lists.starts, FIRST_DEPTH
    read = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the document of each entry read, and its list
    done, lower = np.zeros(len(sizes), np.int64), np.zeros(len(ids), np.int64)
    while True:
        upto = np.minimum(sizes, depth)
        n = upto - done
        which = np.repeat(np.arange(len(sizes)), n)
        at = np.arange(len(which)) + np.repeat(lists.starts + done - (np.cumsum(n) - n), n)
        docs = lists.docs[at]
        np.add.at(lower, docs, lists.impacts[at] * lists.factors[which])
        read = np.concatenate([read[0], docs]), np.concatenate([read[1], which])
        done = upto
        # The next entry of each list is the most that it can add to a document not met in it yet.
        following = np.minimum(lists.starts + done, len(lists.impacts) - 1)
        ahead = np.where(done < sizes, lists.impacts[following] * lists.factors, 0)
        upper = lower + ahead.sum()
        np.subtract.at(upper, read[0], ahead[read[1]])
        least = max(floor, 1, int(np.partition(lower, -k)[-k]) if len(lower) >= k else 0)
        rivals = np.flatnonzero(upper >= least)
        if (upper[rivals] == lower[rivals]).all():
            best = rivals[np.lexsort((ids[rivals], -lower[rivals]))[:k]]
            return best, lower[best]
        depth *= 4


def _frequencies(postings: DataFrame, asked: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(asked), np.int64)
        for batch in batches:
            for terms, starts in zip(*batch.columns):
                terms, starts = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(starts.as_buffer(), np.int32)
                if len(terms):
                    place = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
                    sums += np.where(terms[place] == asked, np.diff(starts)[place], 0)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["term", "n"])

    out = np.zeros(len(asked), np.int64)
    # One row for each of the asked terms at most.
    for term, n in postings.select("terms", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _search_block(index: Index, asked: PhraseBlock, k: int) -> DataFrame:
    """The k best documents for each query of a block."""
    terms, place = np.unique(asked.words.hashes, return_inverse=True)
    frequency = _frequencies(index.postings, terms)
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    queries = []  # the distinct terms of each query, and their weights times their repeats
    for begin, end in zip(asked.words.first[:-1], asked.words.first[1:]):
        own, repeats = np.unique(place[begin:end], return_counts=True)
        queries.append((own, weight[own] * repeats))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                held, starts, docs, impacts = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), t)
                    for c, t in (("terms", np.uint64), ("starts", np.int32), ("docs", np.int32), ("impacts", np.int32))
                )
                if not len(held):
                    continue
                ids = batch.column("doc_ids")[row].values.fill_null(NO_ID).to_numpy()
                where = np.minimum(np.searchsorted(held, terms), len(held) - 1)
                present = held[where] == terms
                for i, (own, factor) in enumerate(queries):
                    used = present[own] & (factor > 0)
                    if not used.any():
                        continue
                    list_of = where[own[used]]
                    lists = Lists(docs, impacts, starts[list_of].astype(np.int64), starts[list_of + 1].astype(np.int64), factor[used])
                    top, scores = best[i]
                    found, sums = best_documents(lists, ids, k, int(scores[-1]) if len(scores) == k else 0)
                    top, scores = np.r_[top, ids[found]], np.r_[scores, sums]
                    kept = np.lexsort((top, -scores))[:k]
                    best[i] = top[kept], scores[kept]
        sizes = [len(top) for top, _ in best]
        top, scores = (np.concatenate([b[j] for b in best] or [np.zeros(0, np.int64)]) for j in (0, 1))
        query = np.repeat(np.arange(len(best)), sizes)
        items = pa.array(asked.ids, pa.string()).take(pa.array(query))
        yield pa.RecordBatch.from_arrays([pa.array(query), items, pa.array(top), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    found = index.postings.mapInArrow(find, "query long, item_id string, doc_id long, score long")
    ranked = top_k_per_group(found, ["query"], [F.desc("score"), "doc_id"], k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the ``text`` of each query, with ``item_id``, ``rank`` and ``score``.

    A query's terms count as often as they are repeated; rare ones weigh more,
    and one that almost every document holds weighs nothing.  Documents without
    any gain are not listed, so a null or empty query has no rows.  Queries with
    equal ids are answered one by one.  All of them are searched in blocks, each
    stored before the next, and whatever the number of documents, a task returns
    at most ``k`` for each query.
    """
    spark, out, kind = index.postings.sparkSession, None, queries.schema["item_id"].dataType
    for block in phrase_blocks(queries, "item_id", "text"):
        found = saved(_search_block(index, block, k), "ranked")
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    return out.withColumn("item_id", F.col("item_id").cast(kind))

"""The hashed words of a table of phrases or queries, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import Words, alphanumeric_bytes, packed, text_blocks, words
from martlens.llm.storage import saved

#: Text that one block covers, unless a single phrase is longer.
BLOCK_BYTES = 1 << 22


class PhraseBlock(NamedTuple):
    """Phrase i has ``ids[i]``, and ``words`` as its text i."""

    ids: list[str | None]
    words: Words


def phrase_blocks(phrases: DataFrame, id_col: str, text_col: str, limit: int = BLOCK_BYTES) -> Iterator[PhraseBlock]:
    """Hash all phrases' words in tasks and hand them over block by block.

    The blocks are stored, and the caller holds one at a time, however many
    phrases there are.  Null texts have no words.
    """
    ship_package(phrases.sparkSession)
    is_word = alphanumeric_bytes()
    rows = phrases.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=limit):
            found = words(block, is_word)
            ids = pa.ListArray.from_arrays(pa.array([0, block.rows.num_rows], pa.int32()), block.rows.column("id"))
            yield pa.RecordBatch.from_arrays([ids, packed([found.hashes]), packed([found.first.astype(np.int64)])], ["ids", "hashes", "first"])

    # As few blocks as their size allows: each costs a pass over the corpus.
    blocks = rows.coalesce(max(1, size // limit)).mapInArrow(hashed, "ids array<string>, hashes binary, first binary")
    for row in saved(blocks, "phrases").toLocalIterator():
        hashes, first = np.frombuffer(row.hashes, np.uint64), np.frombuffer(row.first, np.int64)
        yield PhraseBlock(row.ids, Words(hashes, first, None, None))

"""Encode texts to token ids and back by a rank file of byte-level BPE.

The ``tokenizers`` library does the merging.  It works on characters, so each
byte has one that stands for it, and a rank file's tokens are written in those.
The file only ranks tokens, so every way to put a token together from two
others becomes a merge of that rank.

Ids know nothing of characters: a token can end within one.  Offsets then
cover the whole character on both sides, and decoding a part of a text tells
how many bytes at its ends belong to characters that are cut.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import Texts, packed, text_blocks

BATCH_BYTES = 1 << 20

_tokenizers: dict[int, object] = {}


def byte_characters() -> list[str]:
    """The character for each byte: printable ones stand for themselves, the others are numbered from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file has one token a line: its bytes in base 64, and its id, by which tokens merge."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def tokenizer(ranks: dict[bytes, int]):
    """The library's tokenizer for a rank file, built once for each worker."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    # Spark already runs a task on each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(frozenset(ranks.items()))
    if key not in _tokenizers:
        character = byte_characters()
        written = {token: "".join(map(character.__getitem__, token)) for token in ranks}
        merges = [
            (written[token[:i]], written[token[i:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        found = Tokenizer(models.BPE({written[t]: i for t, i in ranks.items()}, merges, ignore_merges=True))
        found.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        _tokenizers[key] = found
    return _tokenizers[key]


def token_offsets(block: Texts, ids: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last, counted within its text."""
    ends = np.cumsum(sizes[np.concatenate(ids)])
    starts = np.r_[0, ends[:-1]]
    # How many characters have begun up to each byte.
    begun = np.cumsum((block.data & 0xC0) != 0x80)
    before = np.repeat(np.r_[0, begun][block.bounds[:-1]], list(map(len, ids)))
    return begun[starts] - 1 - before, begun[ends - 1] - before


def encoded(documents: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: little-endian unsigned 32-bit numbers in one binary value.

    The whole text is encoded, without special tokens; null and empty texts have
    no ids.  ``offsets`` adds the lists ``starts`` and ``ends``, the characters
    of the text that each token covers.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(ranks)
        sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        sizes[list(ranks.values())] = list(map(len, ranks))
        for block in text_blocks(batches, limit=BATCH_BYTES):
            texts = block.rows.column("text").fill_null("").to_pylist()
            ids = [np.array(x.ids, "<u4") for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            columns = [block.rows.column("doc_id"), packed(ids)]
            if offsets:
                bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                places = token_offsets(block, ids, sizes) if bounds[-1].as_py() else [[], []]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in places]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends"][: len(columns)])

    schema = "doc_id long, ids binary" + ", starts array<int>, ends array<int>" * offsets
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def characters(data: bytes) -> tuple[str, int, int]:
    """The text in a part of a text's bytes, and how many bytes at either end belong to cut characters.

    Bytes that are no UTF-8 elsewhere become the replacement character.
    """
    before = 0
    while before < min(3, len(data)) and data[before] & 0xC0 == 0x80:
        before += 1
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    text = decoder.decode(data[before:])
    return text, before, len(decoder.getstate()[0])


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turn the ``ids`` of whole texts, or of any part of one, back into bytes and text.

    Adds ``data``, the exact bytes, ``text``, the whole characters among them,
    and ``cut_before`` and ``cut_after``, the number of bytes at either end
    that belong to a character of which the rest is missing.  The data of
    consecutive parts, put together, is the text again.  An id that is not in
    the file, such as a marker between documents, stands for nothing.
    """
    ship_package(tokens.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: t for t, i in ranks.items()}
        table = [token.get(i, b"") for i in range(max(token, default=-1) + 1)]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = []
                for packed_ids in rows.column("ids"):
                    ids = np.frombuffer(packed_ids.as_py() or b"", "<u4")
                    found.append(b"".join(map(table.__getitem__, ids[ids < len(table)].tolist())))
                texts, before, after = zip(*map(characters, found))
                added = [pa.array(found, pa.binary()), pa.array(texts, pa.string()), pa.array(before, pa.int32()), pa.array(after, pa.int32())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "data", "text", "cut_before", "cut_after"])

    rows = tokens.drop("data", "text", "cut_before", "cut_after")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, schema + ", data binary, text string, cut_before int, cut_after int")

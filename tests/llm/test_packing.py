import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from martlens.llm.packing import packed, plan
from martlens.llm.tokens import Encoder, read_added, read_ranks


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def library(path):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    return lambda text: found.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library(tokenizer):
    rng, encode, own = random.Random(4), library(tokenizer), Encoder(read_ranks(tokenizer), read_added(tokenizer))
    parts = [" ", "  ", "\n", "\t", "a", "The", "don't", "'s", "ñé", "12", "!!", "\xa0", "漢字", "\r\n", "🙂", "<|endoftext|>", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == encode(text), repr(text)


def test_very_long_white_space(docs, tokenizer):
    encode, own = library(tokenizer), Encoder(read_ranks(tokenizer), read_added(tokenizer))
    texts = [space * 2_000_000 for space in (" ", "\t", "\n")] + ["one" + " \n" * 1_000_000 + " two <|endoftext|>" + "\n" * 50_000 + "x"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == encode(text)
    found = packed(docs(list(enumerate(texts))), tokenizer).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, found)) == {i: len(encode(text)) + 1 for i, text in enumerate(texts)}


def test_documents_come_back_whole(docs, tokenizer):
    rng, encode = random.Random(8), library(tokenizer)
    rows = [(i, " ".join(rng.choice(["the", "of", "Ñandú", "x9"]) for _ in range(rng.choice([5, 100, 700, 3000])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "a b"), (1, rows[1][1]), (102, "  a  b \n "), (103, "one <|endoftext|> two<|endoftext|><|endoftext|>")]
    found = packed(docs(rows), tokenizer, ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert 0 < r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, r.ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for i, text in rows:
        if i == 1:
            continue
        ids, pieces = encode(text or "") + [2], sorted(texts[i])
        assert sum((p[2] for p in pieces), []) == ids
        assert [p[1] for p in pieces] == [sum(len(q[2]) for q in pieces[:k]) for k in range(len(pieces))]
        assert len(pieces) == -(-len(ids) // 1024)
    assert len(sequences) <= -(-sum(r.length for r in found) // 1024) + 2


def test_plan_places_each_piece_once_and_wastes_little():
    rng = np.random.default_rng(0)
    for histogram in (rng.integers(0, 400, 1025), (50_000 * np.exp(-np.arange(1025) / 90)).astype(int), np.eye(1025, dtype=int)[700] * 9, np.zeros(1025, int)):
        histogram[0] = 0
        slots = plan(histogram)
        assert (np.bincount(slots[:, 0], slots[:, 2], 1025) == histogram).all()
        used = defaultdict(list)
        for length, first, n, at in slots:
            for s in {first, first + n - 1}:
                used[s].append((at, at + length))
        assert all(a[1] == b[0] for v in used.values() for a, b in zip(sorted(v), sorted(v)[1:]))
        tokens, sequences = histogram @ np.arange(1025), max([0, *(slots[:, 1] + slots[:, 2])])
        if np.count_nonzero(histogram) > 10:
            assert sequences <= 1.005 * tokens / 1024 + 1


def test_empty_table(docs, tokenizer):
    assert packed(docs([]), tokenizer).count() == 0

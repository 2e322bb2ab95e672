import os
import random

import numpy as np
import pytest

from martlens.llm.byte_bpe import decoded, encoded, read_ranks, tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", "  ", "\n", "\t", "a", "The", "don't", "'s", "ñé", "12", "!!", "\xa0", "漢字", "\r\n", "🙂", "<|endoftext|>", "\x00", "-", "--", "=-", "при"]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def by_rank(ranks):
    """The same vocabulary in the library that the rank files come from."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def numbers(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_equal_merging_by_rank(ranks, by_rank):
    rng, own = random.Random(2), tokenizer(ranks)
    tokens = list(ranks)
    for i in range(20_000):
        if i % 2:
            text = "".join(rng.choice(PARTS) * rng.choice([1, 1, 2, 7, 30]) for _ in range(rng.randrange(8)))
        else:  # tokens side by side, which tempt to merge across them
            text = b"".join(rng.choice(tokens) for _ in range(rng.randrange(5))).decode("utf-8", "ignore")
        assert own.encode(text, add_special_tokens=False).ids == by_rank.encode_ordinary(text), repr(text)


def test_whole_texts_come_back(docs, ranks, by_rank):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.choice([1, 20, 3000])))) for i in range(80)]
    rows += [(90, None), (91, ""), (None, "a 漢"), (5, rows[5][1]), (92, " " * 1_500_000), (93, "x" + "\n" * 1_500_000 + "y")]
    found = decoded(encoded(docs(rows), ranks), ranks).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((i or -1, t or "") for i, t in rows)
    texts = dict(rows)
    for r in found:
        assert bytes(r.data).decode() == r.text and r.cut_before == r.cut_after == 0
        if r.doc_id not in (92, 93):
            assert numbers(r.ids) == by_rank.encode_ordinary(texts[r.doc_id] or "")


def test_offsets_equal_the_library(docs, ranks):
    rng, own = random.Random(4), tokenizer(ranks)
    rows = [(i, "".join(rng.choice([*PARTS, "𝔄", "ᚠᛇ", "́"]) for _ in range(rng.randrange(40)))) for i in range(300)] + [(400, None)]
    texts = dict(rows)
    for r in encoded(docs(rows), ranks, offsets=True).collect():
        assert list(zip(r.starts, r.ends)) == own.encode(texts[r.doc_id] or "", add_special_tokens=False).offsets


def test_parts_tell_of_cut_characters(spark, ranks, by_rank):
    text = "ᚠᛇ 🙂 𝔄ñ 漢" * 5
    ids = by_rank.encode_ordinary(text)
    assert any(by_rank.decode_single_token_bytes(i)[0] & 0xC0 == 0x80 for i in ids)
    for size in (1, 2, 3, 7):
        parts = [(at, np.array(ids[at : at + size], "<u4").tobytes()) for at in range(0, len(ids), size)]
        found = sorted(decoded(spark.createDataFrame(parts, "start int, ids binary"), ranks).collect())
        assert b"".join(bytes(r.data) for r in found).decode() == text
        for r in found:
            assert bytes(r.data)[r.cut_before : len(r.data) - r.cut_after].decode() == r.text


def test_unknown_ids_and_empty_tables(docs, spark, ranks):
    rows = spark.createDataFrame([(1, np.array([4_000_000_000, 64], "<u4").tobytes()), (2, None)], "doc_id long, ids binary")
    token = {i: t for t, i in ranks.items()}
    assert [(r.doc_id, bytes(r.data)) for r in sorted(decoded(rows, ranks).collect())] == [(1, token[64]), (2, b"")]
    assert decoded(encoded(docs([]), ranks, offsets=True), ranks).count() == 0

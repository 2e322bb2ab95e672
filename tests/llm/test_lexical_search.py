import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martlens.llm import lexical_search, phrases
from martlens.llm.lexical_search import Lists, best_documents, impact_index, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def by_scoring_all(rows, queries, k=10):
    texts = [(i, Counter(terms(t))) for i, t in rows]
    n = sum(1 for _, t in texts if t)
    total = sum(sum(t.values()) for _, t in texts)
    held = Counter(term for _, t in texts for term in t)
    out = defaultdict(list)
    for item, query in queries:
        scored = []
        for i, t in texts:
            size, score = sum(t.values()), 0
            for term in terms(query):
                if term in t:
                    m = 100 - 75 + 75 * size * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * (10**9 * t[term] // (1000 * t[term] + 8 * m))
            if score > 0:
                scored.append((-score, math.inf if i is None else i))
        out[item] += [(rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return {item: sorted(found, key=str) for item, found in out.items() if found}


def answers(found):
    out = defaultdict(list)
    for r in found.collect():
        out[r.item_id].append((r["rank"], r.doc_id, r.score))
    return {item: sorted(rows, key=str) for item, rows in out.items()}


@pytest.mark.parametrize("row_bytes", [1, 3_000, 1 << 23])
def test_equals_scoring_every_document(spark, docs, monkeypatch, row_bytes):
    monkeypatch.setattr(lexical_search, "ROW_BYTES", row_bytes)
    rng = random.Random(row_bytes)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}" if rng.random() < 0.9 else rng.choice(["Ñu", "漢字", "A1", "the", "THE"])
    rows = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 5, 40, 200])))) for i in range(250)]
    rows += [(1000 + i, rows[7][1] + " rare") for i in range(40)]  # a crowd of equal scores
    rows += [(2000, None), (2001, "?! \n"), (None, rows[7][1] + " rare"), (7, rows[7][1]), (2002, "the " * 5000)]
    queries = [(f"q{i}", " ".join(word() for _ in range(rng.choice([1, 3, 30])))) for i in range(20)]
    queries += [("rare", "rare rare W1"), ("none", "unheard of"), ("null", None), ("empty", " "), (None, "w2 w3"), ("the", "the")]
    found = search(impact_index(docs(rows, 3)), spark.createDataFrame(queries, "item_id string, text string"))
    assert answers(found) == by_scoring_all(rows, queries)


def test_reading_stops_early():
    rng = np.random.default_rng(0)
    n, lists = 20_000, 3
    docs = np.concatenate([rng.permutation(n) for _ in range(lists)])
    impacts = np.sort(rng.integers(1, 100, (lists, n)), axis=1)[:, ::-1].copy()
    impacts[:, :5], docs.reshape(lists, n)[:, :5] = 10_000, np.arange(5)
    for row in docs.reshape(lists, n):  # each document stands once in a list
        row[5:] = rng.permutation(np.arange(5, n))

    class Counted(np.ndarray):
        entries = 0

        def __getitem__(self, key):
            Counted.entries += np.size(key)
            return np.asarray(self)[key]

    starts = np.arange(lists) * n
    found, sums = best_documents(Lists(docs.view(Counted), impacts.ravel(), starts, starts + n, np.ones(lists, np.int64)), np.arange(n), 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and set(sums.tolist()) == {30_000}
    assert Counted.entries < 1000


def test_blocks_of_queries_and_equal_ids(spark, docs, monkeypatch):
    rows = [(i, f"w{i % 7} w{i % 3} common") for i in range(60)]
    queries = [(f"q{i % 9}", f"w{i % 7} w{i % 5}") for i in range(30)]
    table = spark.createDataFrame(queries, "item_id string, text string")
    blocks = list(phrases.phrase_blocks(table, "item_id", "text", limit=40))
    assert len(blocks) > 3 and Counter(i for b in blocks for i in b.ids) == Counter(i for i, _ in queries)
    monkeypatch.setattr(lexical_search, "phrase_blocks", lambda *a: iter(blocks))
    assert answers(search(impact_index(docs(rows)), table)) == by_scoring_all(rows, queries)


def test_empty_tables(spark, docs):
    query = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search(impact_index(docs([])), query).count() == 0
    assert search(impact_index(docs([(1, None)])), query).count() == 0
    assert search(impact_index(docs([(1, "b"), (2, "c")])), query.limit(0)).count() == 0

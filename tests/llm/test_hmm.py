import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.llm import hmm
from martlens.llm.hmm import Model, expected_counts, log_likelihood, scored


def enumerate_paths(model, classes):
    for path in itertools.product(range(len(model.start)), repeat=len(classes) + 1):
        p = model.start[path[0]]
        for a, b, c in zip(path, path[1:], classes):
            p *= model.move[a, b] * model.emit[b, c]
        yield path, p


@pytest.mark.parametrize("window", [1, 2, 3, 64])
def test_recursions_equal_enumeration(monkeypatch, window):
    monkeypatch.setattr(hmm, "WINDOW", window)
    rng = np.random.default_rng(2)
    model = Model(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 5, 2))
    lengths, classes = np.array([3, 1, 5]), rng.integers(0, 5, 9)
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 5))
    for text, found in zip(np.split(classes, [3, 4]), log_likelihood(model, classes, lengths)):
        paths = list(enumerate_paths(model, text))
        total = sum(p for _, p in paths)
        assert math.isclose(found, math.log(total))
        for path, p in paths:
            starts[path[0]] += p / total
            for a, b, c in zip(path, path[1:], text):
                moves[a, b] += p / total
                emitted[b, c] += p / total
    got = expected_counts(model, classes, lengths)
    assert np.allclose(got[1], moves, atol=1e-4) and np.allclose(got[2], emitted, atol=1e-4) and np.allclose(got[0], starts, atol=1e-4)


def test_counts_and_held_out_likelihood(docs):
    # Made-up texts in two languages that share no words.
    rng = random.Random(7)
    languages = [[f"{c}{i}" for i in range(200)] for c in "AÖ"]
    rows = []
    for i in range(200):
        language = languages[i % 2]
        rows.append((i, " ".join(language[int(200 * rng.random() ** 3)] for _ in range(rng.randrange(5, 90)))))
    rows += [(300, None), (301, ""), (302, "never\x0bseen  zz"), (None, "A1"), (3, rows[3][1]), (304, "A1 " * 30_000)]
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    found = scored(docs(rows), held).collect()
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    counts = Counter(w for i, t in rows if i is None or i % 5 != 2 for w in tokens(t))
    n, v = counts.total(), len(counts)
    want = {(str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 4)) for i, t in rows}
    assert len(found) == len(rows) and {(str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found} == want
    assert {r.train_tokens for r in found} == {n}
    fresh = [r for r in found if r.held_out and r.n_tokens > 10]
    assert fresh and sum(r.score for r in fresh) > sum(r.base_score for r in fresh)


def test_empty_table(docs):
    assert scored(docs([]), F.lit(False)).count() == 0

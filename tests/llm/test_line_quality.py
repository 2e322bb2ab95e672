import itertools
import math
import random

import numpy as np

from martlens.llm.line_quality import chains, marginals, scored, train


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    first, agreement = np.array([0, 4, 5, 8]), 0.7
    odds = rng.normal(size=8)
    good, joint = marginals(odds, agreement, first)
    for a, b in itertools.pairwise(first):
        weight = {}
        for labels in itertools.product((0, 1), repeat=b - a):
            agree = sum(x == y for x, y in itertools.pairwise(labels))
            weight[labels] = math.exp(sum(o * y for o, y in zip(odds[a:b], labels)) + agreement * agree)
        total = sum(weight.values())
        for t in range(b - a):
            assert math.isclose(good[a + t], sum(w for y, w in weight.items() if y[t]) / total)
            if t:
                assert math.isclose(joint[a + t], sum(w for y, w in weight.items() if y[t] == y[t - 1]) / total)


def test_held_out_accuracy(spark, docs):
    # Made-up prose and junk, half of it held out.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    prose = lambda: ".\n".join(" ".join(word() for _ in range(12)) for _ in range(rng.randrange(1, 9)))
    junk = [lambda: "\n".join(f"{word()} | {word()}$$ ## {word()}" for _ in range(6)), lambda: (word() + " ") * 60, lambda: prose().upper().replace(" ", "!! ")]
    rows = [(i, prose() if i % 2 else rng.choice(junk)(), i % 2) for i in range(600)]
    model = train(docs([r[:2] for r in rows]), spark.createDataFrame([(r[0], r[2]) for r in rows[:300]] + [(None, 1), (1, None)], "doc_id long, label int"))
    odd = [(1000, None), (1001, ""), (1002, "\n\n"), (None, "x\n"), (5, rows[5][1])]
    found = {r.doc_id: r.score for r in scored(docs([r[:2] for r in rows[300:]] + odd), model).collect()}
    assert len(found) == 300 + 5 and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[i] >= 0.5) == label for i, _, label in rows[300:]]) > 0.95


def test_long_texts_teach_the_model_within_the_size(spark, docs):
    # Made-up texts, all of hundreds of lines and over 50,000 bytes.
    good, bad = "some quiet words that follow each other here.\n" * 1200, "$$ ## || BUY !!\n" * 4000
    rows, labels = [(i, good if i % 2 else bad) for i in range(8)], [(i, i % 2) for i in range(8)]
    labelled = spark.createDataFrame(labels, "doc_id long, label int")
    found = {r.doc_id: r.score for r in scored(docs(rows), train(docs(rows), labelled)).collect()}
    assert all((found[i] > 0.9) == bool(label) and (found[i] < 0.1) != bool(label) for i, label in labels)
    assert not train(docs(rows), labelled, size=1000).weights.any()


def test_chains_cover_all_lines():
    assert chains(np.array([0, 3, 4, 11]), 3).tolist() == [0, 3, 4, 7, 10, 11]


def test_without_labels_and_empty(spark, docs):
    model = train(docs([(1, "a")]), spark.createDataFrame([], "doc_id long, label int"))
    assert [r.score for r in scored(docs([(1, "a")]), model).collect()] == [0.5]
    assert scored(docs([]), model).count() == 0

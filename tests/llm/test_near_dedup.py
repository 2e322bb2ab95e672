import random
import re

from martlens.llm.near_dedup import components, near_duplicates, tree_count, without_near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, percent=85):
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            smallest[x] = min(smallest.get(x, i), i)
    return [(i, len(s), smallest.get(x)) for (i, _), s, x in zip(rows, sets, label)]


def corpus():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = " ".join(rng.choice(vocabulary) for _ in range(30))
    rows = []
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 60, 150, 400]))]
        text = " ".join(words) + (" " + shared if rng.random() < 0.5 else "")
        for _ in range(rng.choice([1, 1, 3, 8])):
            copy = text.split()
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    # A chain: each text resembles the next, the ends do not resemble each other.
    chain = [f"c{i}" for i in range(260)]
    rows += [(1000 - i, " ".join(chain[i * 10 : i * 10 + 140])) for i in range(12)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one two"), (504, "ONE\ttwo"), (2, rows[2][1]), (2, rows[2][1]), (None, rows[5][1])]
    return rows


def test_equals_brute_force(docs):
    rows = corpus()
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs(rows)).collect()]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_large_nodes_give_the_same_groups(docs):
    rows = corpus()
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs(rows), trees=16, levels=2, node=3).collect()]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_outliers_at_the_threshold_stay_with_their_crowd(docs):
    # Each outlier shares exactly 160 of 200 shingles with the crowd's first text,
    # and less than the threshold with all other texts.
    base = [f"w{i}" for i in range(184)]
    crowd = [base] + [[*base[:i], f"c{i}-{k}", *base[i + 1 :]] for i in range(150, 180) for k in range(5)]
    outliers = [[*base[:i], *(f"o{i}-{k}" for k in range(16)), *base[i + 16 :]] for i in range(4, 128)]
    rows = [(i, " ".join(t)) for i, t in enumerate(crowd + outliers)]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs(rows), percent=80, node=20).collect()}
    assert sum(found[i] != 0 for i in range(len(rows))) <= 1


def test_trees_bound_what_is_missed():
    for percent in (50, 80, 85, 99):
        for levels in (2, 6):
            assert (1 - (percent / 100) ** levels) ** tree_count(percent, levels) <= 0.001
    assert tree_count(100) == 1


def test_one_document_of_each_group_stays(docs):
    rows = corpus()
    table = docs(rows).selectExpr("*", "1 as vertex", "2 as kept_id")
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    want = sorted({(str(c), n == 0) for _, n, c in brute(rows)})
    assert sorted((str(r.doc_id), not (r.text or "").split()) for r in kept.collect()) == want


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 90: 90, 95: 90, 100: 90}


def test_empty_table(docs):
    assert near_duplicates(docs([])).count() == 0

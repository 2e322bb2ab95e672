import random
import re
from collections import Counter

from martlens.llm.quality_rules import good_documents, judged, learn_accuracies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(hit), failed


def corpus():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdeñ") for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ".\n"]) for _ in range(n))
    good = [(i, prose(rng.randrange(60, 300))) for i in range(80)]
    bad = [(100 + i, re.sub(r"\S+", lambda m: m[0] + "%&#", prose(100))) for i in range(6)]
    bad += [(110 + i, re.sub(r"\S+", lambda m: m[0].upper() + "!!", prose(20)) * 5) for i in range(6)]
    odd = [(200, None), (201, ""), (202, " \x0b\n"), (203, "a"), (204, "a a a a"), (205, "a b a b a\n" * 2000), (None, prose(70)), (0, good[0][1])]
    odd += [(206, "x\xa0y\x85z w " * 20), (207, " lead and\ttail \r\n" * 3)]
    return good, bad, odd


def test_figures_equal_brute_force(docs):
    good, bad, odd = corpus()
    rows = good + bad + odd
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged(docs(rows)).collect()]
    assert sorted(got, key=str) == sorted([(i, *brute(t)) for i, t in rows], key=str)


def test_every_word_counts_as_repeated_or_not(docs):
    rng = random.Random(3)
    varied = lambda n: [f"w{i}" for i in range(n)]
    salad = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    texts = [varied(400) + salad(3000), salad(400) + varied(3000), varied(400), varied(401), salad(950), []]
    got = {r.doc_id: (r.n_distinct, r.vote_repeated_words) for r in judged(docs([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    distinct = [sum(len(set(t[i : i + 400])) for i in range(0, len(t), 400)) for t in texts]
    assert got == dict(enumerate(zip(distinct, [-1, 1, 1, 1, -1, 0])))


def test_prose_stays_and_junk_goes(docs):
    good, bad, odd = corpus()
    table = docs(good + bad + odd).selectExpr("*", "1 as n_words", "2 as kept")
    kept = good_documents(table)
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i, _ in good} <= ids and not ids & {i for i, _ in bad} and 203 not in ids


def test_reliable_rules_weigh_more():
    # Made-up votes: the first rule is right nine times in ten, the last at random.
    rng = random.Random(2)
    seen = Counter()
    for _ in range(20000):
        good = rng.random() < 0.8
        vote = lambda right: (1 if good else -1) * (1 if rng.random() < right else -1)
        seen[vote(0.95), vote(0.9), vote(0.85), vote(0.5)] += 1
    _, weights = learn_accuracies(list(seen.items()))
    strength = [w[1] - w[-1] for w in weights]
    assert strength[0] > strength[1] > strength[2] > 5 * strength[3]


def test_empty_table(docs):
    assert judged(docs([])).count() == 0

import random
import re

from martlens.llm.decontaminate import contamination, decontaminated, positional_index, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(doc, items, n=10):
    words, hit, ids = split(doc), set(), set()
    for item, text in items:
        asked = split(text)
        size = min(n, len(asked))
        for i in range(len(asked) - size + 1 if asked else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == asked[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(str(item))
    return len(words), len(hit), sorted(ids)


def corpus():
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ähre", "x1", "dog", "ñandú", "cat", "b"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 30]))) for i in range(12)] + [(20, None), (21, "..."), (22, "the of the of " * 6)]
    docs = [(i, text(rng.randrange(80))) for i in range(30)]
    docs += [(100 + i, f"{text(9)} {items[i][1].upper() if i % 2 else items[i][1]} {text(5)}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "the of " * 500), (202, "the of " * 500), (None, items[3][1]), (203, "!?")]
    return docs, items


def test_overlap_equals_brute_force(spark, docs):
    rows, items = corpus()
    found = contamination(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:3], str(r[3]))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found], key=key) == sorted([(i, *brute(t, items)) for i, t in rows], key=key)


def test_small_query_blocks_give_the_same_matches(spark, docs):
    rows, items = corpus()
    index, phrases = positional_index(docs(rows)), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(map(repr, search(index, phrases).collect()))
    assert want and sorted(map(repr, search(index, phrases, block_bytes=60).collect())) == want


def test_proximity_allows_words_out_of_place(spark, docs):
    phrase = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    index = positional_index(docs([(1, "a one two three four five"), (2, "one three two four five"), (3, "one two x x x three four five")]))
    exact = {r.doc_id for r in search(index, phrase).collect()}
    near = {r.doc_id: r.displacement for r in search(index, phrase, slop=1).collect()}
    assert exact == {1}
    assert near == {1: 0, 2: 1}


def test_contaminated_documents_go_and_columns_stay(spark, docs):
    rows, items = corpus()
    table = docs(rows).selectExpr("*", "1 as row_id", "'x' as items")
    kept = decontaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, t in rows if not brute(t, items)[1])


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs([]), none).count() == 0
    assert [r.contaminated for r in contamination(docs([(1, "a b")]), none).collect()] == [False]

"""What the corpus queries return, against plain loops over a small made-up data folder."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from martlens.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = "\x20\x09-\x0d"
sha = lambda data: hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
words = lambda text: re.findall(f"[^{SPACES}]+", text or "")


def documents():
    rng = random.Random(1)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "ñandú", "delta", "x1", "漢字", "the", "of", "&"]) + str(rng.randrange(40))
    prose = lambda n: " ".join(word() for _ in range(n))
    common = "This line stands in many documents, word for word."
    passage = prose(14)
    texts = [prose(rng.choice([3, 60, 200])) + f"\n {common.upper() if i % 2 else common}\t\n" * (i % 3) + prose(20) for i in range(60)]
    texts += [f"{prose(30)} {passage} {prose(5)}" for _ in range(5)]
    texts += [texts[3], texts[3] + " more", texts[5].replace("alpha", "omega", 1), None, "", " \n\n", "one", "a b c a b c a b c " * 12]
    # Invented credentials.
    texts += ['password = "hunter22x" ' + "AKIA" + "Q7" * 10 + " " + "0af3" * 8, "Token:abc api_key='A1b2/C3d4+e5' deadbeef", "secret:" + "f0" * 20]
    return list(enumerate(texts)), [(1, passage), (2, passage.upper() + " tail"), (3, "never seen here"), (4, None), (5, "漢字1"), (10, texts[0][:60])]


DOCUMENTS, BENCHMARK = documents()
HTML = "<p>" + "page " * 40
PAGES = [(i, url, html) for i, (url, html) in enumerate([
    ("http://Example.ORG/es/a?b", HTML), ("https://a.example.org/en/12#x", HTML), ("http://x.com/fr/", "short"), ("http://x.com/de/1", "short"),
    ("ftp://y.net/a/b?c", HTML + "x"), (None, None), ("no url", ""), ("http://z.org", HTML), ("http://notcom/fr/", HTML + "é"),
])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (DOCUMENTS, "doc_id long, text string"),
        "benchmark": (BENCHMARK, "item_id long, text string"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "labels": ([(i, i % 2, 0) for i, _ in DOCUMENTS], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(found, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) for r in found.collect()}


def test_benchmark_overlap(spark, folder):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    want = {}
    for i, text in DOCUMENTS:
        own, hit, items = split(text), set(), set()
        for item, phrase in BENCHMARK:
            asked = split(phrase)
            size = min(10, len(asked))
            for window in {tuple(asked[k : k + size]) for k in range(len(asked) - size + 1)} if asked else ():
                for at in range(len(own) - size + 1):
                    if tuple(own[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        items.add(str(item))
        want[i] = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert sum(w[4] for w in want.values()) >= 5
    assert rows(queries.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_lines(spark, folder):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    lines, holders = {i: (t or "").split("\n") for i, t in DOCUMENTS}, defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    want = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert sum(w[1] > 0 for w in want.values()) > 20
    assert rows(queries.repeated_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_quality_rules(spark, folder):
    want = {}
    for i, text in DOCUMENTS:
        own, seen, repeated, text = words(text), set(), 0, text or ""
        for line in text.split("\n"):
            repeated += bool(words(line)) and line in seen
            seen.add(line)
        runs = Counter(zip(own, own[1:], own[2:]))
        inside = {k + j for k in range(len(own) - 2) if runs[tuple(own[k : k + 3])] > 1 for j in range(3)}
        failed = len(own) < 50 or 100 * len(inside) > 50 * len(own)
        want[i] = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed)
    found = queries.quality_rules_verdicts(spark, folder)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("base_failed AND kept").isEmpty()


def test_near_duplicate_groups(spark, folder):
    sets, group = {}, {i: i for i, _ in DOCUMENTS}
    for i, text in DOCUMENTS:
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    want = {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert sum(not w[2] for w in want.values()) >= 2
    assert rows(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == want


def test_url_verdicts(spark, folder):
    found = rows(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule")
    assert found == {
        0: ("example.org", "/es/a", "example.org/es/"), 1: ("a.example.org", "/en/12", "example.org/en/1"), 2: ("x.com", "/fr/", "com/fr/"),
        3: ("x.com", "/de/1", "com/de/"), 4: ("y.net", "/a/b", None), 5: ("", "", None), 6: ("", "", None), 7: ("z.org", "", None), 8: ("notcom", "/fr/", None),
    }
    verdicts = rows(queries.url_verdicts(spark, folder), "page_id", "verdict")
    assert [verdicts[i][0] for i in range(4)] == ["block", "block", "allow", "block"] and {v for v, in verdicts.values()} <= {"allow", "block"}


def test_archived_pages(spark, folder):
    first, want = {}, {}
    for i, _, html in PAGES:
        data = (html or "").encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        want[i] = (len(data), sha(data), "response" if original == i else "revisit", None if original == i else original)
    assert rows(queries.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_secret_spans(spark, folder):
    kinds = [
        ("assign", r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    want = {}
    for i, text in DOCUMENTS:
        spans = [(m.start(), k, m.end(), name) for k, (name, rule, least) in enumerate(kinds) for m in re.finditer(rule, text or "") if len(m[1]) >= least]
        counts = Counter(s[3] for s in spans)
        want[i] = (*(counts[k[0]] for k in kinds), sha(",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(spans))))
    assert sum(any(w[:3]) for w in want.values()) == 3
    assert rows(queries.secret_spans(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_scores_and_what_they_hold_out(spark, folder):
    rest = lambda i, n: zlib.crc32(str(i).encode()) % n
    found = queries.line_quality_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: rest(i, 3) == 1 for i, _ in DOCUMENTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in DOCUMENTS}
    counts = Counter(w for i, own in tokens.items() if rest(i, 7) != 2 for w in own)
    total, distinct = counts.total(), len(counts)
    want = {i: (rest(i, 7) == 2, len(own), sum(counts[w] > 0 for w in own), total) for i, own in tokens.items()}
    scored = queries.language_model_scores(spark, folder)
    assert rows(scored, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens") == want
    for i, (base, score) in rows(scored, "doc_id", "base_score", "score").items():
        assert math.isclose(base, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i]), rel_tol=1e-9) and score < 0


def test_tokens_and_packing(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    import tiktoken

    from martlens.llm.byte_bpe import read_ranks

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    by_rank = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    packed = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    want = {}
    for i, text in DOCUMENTS:
        ids = by_rank.encode_ordinary(text or "")
        want[i] = (len(ids), sha(packed(ids)), sha(text or ""))
    assert rows(queries.encoded_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = queries.packed_documents(spark, folder).collect()
    held = defaultdict(list)
    for r in pieces:
        ids = [*library.encode(dict(DOCUMENTS)[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(packed(ids[r.start : r.start + r.length]))
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(places)], sorted(places))) and sum(n for _, n in places) <= 1024
    assert {r.doc_id for r in pieces} == {i for i, _ in DOCUMENTS}

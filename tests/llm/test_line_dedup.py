import hashlib
import random
from collections import defaultdict

from martlens.llm.line_dedup import without_repeated_lines

STRIP = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(STRIP))


def brute(rows):
    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and i is not None:
                docs[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(docs[key(x)]) < 5 or i == max(docs[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def test_equals_brute_force(docs):
    rng = random.Random(5)
    common = [w * 12 for w in ("menu ", "LICENCE ", "Ñandú Éa ", "x")] + ["y" * 40, "z" * 39, "", "  "]
    change = [str.upper, str.lower, lambda x: f" \x0b{x}\r", lambda x: f"\xa0{x}", str]
    rows = [(i, "\n".join(rng.choice(change)(rng.choice(common)) for _ in range(rng.randrange(6)))) for i in range(60)]
    rows += [(1, None), (2, ""), (3, "\n\n"), (None, common[0]), (70, "long line of words that repeats here\n" * 3000), (7, common[0]), (7, common[0])]
    found = without_repeated_lines(docs(rows), counts=True).collect()
    got = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in found]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)
    assert any(r[2] for r in got)


def test_columns_stay_and_empty_table(docs):
    table = docs([(1, "a"), (2, None)]).selectExpr("doc_id", "1 as drops", "text", "2 as position", "3 as h1")
    assert without_repeated_lines(table).columns == table.columns
    assert sorted(r.text or "-" for r in without_repeated_lines(table).collect()) == ["-", "a"]
    assert without_repeated_lines(docs([])).count() == 0

"""Keep or reject documents by rules that vote, weighed by weak supervision.

Each rule looks at one figure of a text and votes good, bad, or abstains.
Expectation-maximisation over the votes of all documents estimates how often
each rule is right, without labels, and so what its vote is worth.  A document
stays if the votes together make good quality the likelier.  One wrong rule
therefore rejects nothing, as it would where every rule has to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.line_dedup import lines_of
from martlens.llm.storage import SPACES, bound, saved, text_key

GAP = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]+"
#: Distinct words are counted within runs of so many, as any long text repeats words.
RUN_WORDS = 400

#: Rule: a figure, up to where it votes good (if ever), and from where it votes bad.
#: Otherwise, and on documents without words, it abstains.  Most rules know one
#: fault only, and that it is missing says little, so they never vote good.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", None, 0.15),
    "other_than_letters": ("1 - try_divide(n_letters, word_chars)", 0.10, 0.30),
    "repeated_windows": ("try_divide(n_repeat_words, n_words)", None, 0.30),
    "repeated_words": ("1 - try_divide(n_distinct, n_words)", 0.50, 0.75),
    # Among a handful of lines one repetition is no fault.
    "repeated_lines": ("try_divide(n_dup_lines, n_lines + 5)", None, 0.30),
    "capitals": ("try_divide(n_capitals, n_letters)", None, 0.40),
    "exclamations": ("try_divide(n_exclamations, n_words)", None, 0.25),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", None, 5.5),
}


def distinct_in_runs(words: Column, size: int = RUN_WORDS) -> Column:
    """Distinct words of each run of ``size`` words, summed over the whole text."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(size))
    return F.aggregate(starts, F.lit(0).cast("long"), lambda n, i: n + F.size(F.array_distinct(F.slice(words, i, size))))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Words in windows of ``size`` words that stand twice or more in the text."""

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
        step = lambda a, i: F.struct(
            (a.n + i + size - F.greatest(i, a.upto)).alias("n"), (i + size).alias("upto")
        )
        return F.aggregate(starts, start, step, lambda a: a.n.cast("long"))

    def repeated(windows: Column) -> Column:
        numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, j: F.coalesce(F.get(s, j)["h"] == x.h, F.lit(False))
        starts = bound(numbered, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        return covered(F.array_sort(F.transform(starts, lambda x: x.i)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(
        hashes,
        lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*(h[i + k] for k in range(size)))),
    )
    found = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(repeated(w)))
    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(found)


def figures(documents: DataFrame) -> DataFrame:
    """What the rules look at: one row of counts for each document.

    Null and empty texts have no words and all counts 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of(text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(SPACES))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP, -1))
        lines = F.filter(lines_of(text), lambda x: F.btrim(x, F.lit(SPACES)) != "")
        less = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
        return F.struct(
            bound(
                words,
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    distinct_in_runs(w).alias("n_distinct"),
                    repeated_window_words(w).alias("n_repeat_words"),
                ),
            ).alias("words"),
            bound(
                lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
            ).alias("lines"),
            less(SYMBOLS).cast("long").alias("n_symbols"),
            less("\\p{L}+").alias("n_letters"),
            less("\\p{Lu}+").alias("n_capitals"),
            less("!+").alias("n_exclamations"),
        )

    rows = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), bound(text, of).alias("f"))
    return rows.select("doc_id", "text_key", "f.words.*", "f.lines.*", "f.n_symbols", "f.n_letters", "f.n_capitals", "f.n_exclamations")


def votes(counts: DataFrame) -> DataFrame:
    """Add a column for each rule: 1 good, -1 bad, 0 abstains."""

    def vote(figure: str, good: float | None, bad: float) -> Column:
        cast = F.when(F.expr(figure) >= bad, -1)
        return (cast if good is None else cast.when(F.expr(figure) <= good, 1)).otherwise(0)

    return counts.select("*", *(vote(*rule).alias(f"vote_{name}") for name, rule in RULES.items()))


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over how often each pattern of votes occurs.

    Returns the log odds of good quality and, for each rule, what each of its
    votes adds to them.  It starts from the majority of votes, so "good" keeps
    its meaning, and a vote never counts against what it says.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, []
    k = len(patterns[0][0])
    good = [0.9 if sum(v) > 0 else 0.1 if sum(v) < 0 else 0.5 for v, _ in patterns]
    prior, weights = 0.0, [{} for _ in range(k)]
    for _ in range(rounds):
        of_good = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = math.log((of_good + 1) / (total - of_good + 1))
        for j in range(k):
            for vote in (-1, 0, 1):
                among_good = sum(g * n for g, (v, n) in zip(good, patterns) if v[j] == vote)
                among_bad = sum((1 - g) * n for g, (v, n) in zip(good, patterns) if v[j] == vote)
                odds = math.log((among_good + 1) / (of_good + 3)) - math.log((among_bad + 1) / (total - of_good + 3))
                weights[j][vote] = max(odds, 0.0) if vote > 0 else min(odds, 0.0) if vote < 0 else 0.0
        good = [1 / (1 + math.exp(-max(-50.0, min(50.0, prior + sum(w[x] for w, x in zip(weights, v)))))) for v, _ in patterns]
    return prior, weights


def judged(documents: DataFrame) -> DataFrame:
    """The figures and votes of each document, ``p_good`` and ``kept``.

    Rejected are documents under 50 words, those over half of whose words lie
    in repeated windows of three, and those whose votes make bad quality the
    likelier.  Equal rows have one result each.
    """
    counted = saved(votes(figures(documents)), "figures")
    names = [f"vote_{x}" for x in RULES]
    # At most 3 ^ rules patterns, however many documents there are.
    patterns = [(tuple(r[:-1]), r[-1]) for r in counted.groupBy(*names).count().collect()]
    prior, weights = learn_accuracies(patterns)
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-odds))
    return counted.withColumns({"base_failed": failed, "p_good": p_good, "kept": ~failed & (p_good >= 0.5)})


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents, all their columns, that the rules keep."""
    bad = judged(documents).where(~F.col("kept")).select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (text_key(documents["text"]) == bad["bad_key"])
    return documents.join(bad, same, "left_anti")

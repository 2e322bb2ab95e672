"""Allow or block URLs by a rule list, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.storage import ascii_lower, saved

#: The most URLs that a model is fitted on, and how many hashed features it has.
TRAINING_URLS = 20_000
FEATURES = 1 << 15
GRAMS = (3, 4, 5)


class Rule(NamedTuple):
    """``target`` is a host, then a path: it fits the host and its subdomains where the path starts so."""

    target: str
    verdict: str


def host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null and for what has no ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    found = None
    for rule in sorted(rules, key=lambda r: -len(r.target)):
        name, slash, rest = rule.target.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + rest))
        value = F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def grams(text: Column, n: int, mark: str) -> Column:
    """All runs of n characters, with marks for the text's ends and one before each run."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    runs = F.transform(F.sequence(F.lit(1), F.char_length(marked) - n + 1), lambda i: F.concat(F.lit(mark), F.substring(marked, i, n)))
    return F.when(F.char_length(marked) >= n, runs).otherwise(F.array().cast("array<string>"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``features``: hashed n-grams, those of the host kept apart from those of the path."""
    parts = [grams(F.col(c), n, c[0]) for c in ("host", "path") for n in GRAMS]
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(urls.withColumn("grams", F.concat(*parts))).drop("grams")


def train(labelled: DataFrame, limit: int = TRAINING_URLS) -> LogisticRegressionModel | None:
    """Fit on up to ``limit`` of the labelled URLs: ``host``, ``path``, ``verdict``.

    Equal URLs count once.  The chosen ones have the lowest hashes, which
    favours no host.  Without examples of both verdicts there is no model.
    """
    distinct = labelled.groupBy("host", "path").agg(F.max((F.col("verdict") == "block").cast("double")).alias("label"))
    chosen = saved(distinct.orderBy(F.xxhash64("host", "path"), "host", "path").limit(limit), "labelled-urls")
    if chosen.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=0.001, maxIter=40, probabilityCol="probability", rawPredictionCol="raw")
    return model.fit(with_features(chosen))


def judged(urls: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The verdict on each URL, beside the columns named in ``keep``.

    Adds ``host``, ``path``, ``rule``, ``p_block`` and ``verdict``.
    The longest fitting rule decides, else the classifier.  ``labelled`` has
    the columns ``url`` and ``verdict``; by default the URLs that rules decide
    teach it how the others look.  Without a model all others are allowed.
    """
    parsed = urls.select(*keep, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parsed.withColumn("fitting", fitting_rule(rules))
    if labelled is None:
        examples = ruled.where("fitting IS NOT NULL").select("host", "path", "fitting.verdict")
    else:
        examples = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "verdict")
    model = train(examples)
    if model is None:
        scored = ruled.withColumn("p_block", F.lit(0.0))
    else:
        scored = model.transform(with_features(ruled)).withColumn("p_block", vector_to_array("probability")[1])
    verdict = F.coalesce("fitting.verdict", F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
    return scored.select(*keep, "host", "path", F.col("fitting.rule").alias("rule"), "p_block", verdict.alias("verdict"))

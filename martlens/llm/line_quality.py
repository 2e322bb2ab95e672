"""Score documents by a linear-chain conditional random field over their lines.

Every line is good or bad, depending on its own figures, on those of the lines
beside it, and on its neighbours' labels.  The forward-backward algorithm
gives each line's probability of being good; a document's score is their mean,
weighed by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import Texts, non_space_bytes, text_blocks, words
from martlens.llm.storage import text_key

#: The model is fitted on at most so many labelled documents, of so many bytes together.
TRAINING_DOCUMENTS = 4_000
TRAINING_BYTES = 1 << 24
#: In fitting, longer texts count as several chains of so many lines.
CHAIN_LINES = 200

KINDS = {
    "symbols": b"#*$%&|<>@^~_=+{}[]\\",
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "marks": b"!?",
    "stops": b".,;:",
}


class Lines(NamedTuple):
    """Lines ``first[i]:first[i + 1]`` are those of text i."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(block: Texts) -> Lines:
    """Figures of every line and of the lines before and after it; an empty text has one line."""
    data, bounds = block.data, block.bounds
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    text_of_break = np.searchsorted(bounds, breaks, "right") - 1
    first = np.r_[0, np.cumsum(1 + np.bincount(text_of_break, minlength=len(bounds) - 1))]
    own = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    ends = np.minimum(np.r_[starts[1:], len(data)], bounds[own + 1])
    found = words(block, non_space_bytes())
    sums = lambda marked: np.diff(np.r_[0, np.cumsum(marked)][np.stack([starts, ends])], axis=0)[0]
    length = np.maximum(ends - starts, 0)
    in_line = np.stack([np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)])
    count = np.diff(in_line, axis=0)[0]
    again = np.zeros(len(found.hashes) + 1, np.int64)
    again[1:] = np.cumsum(np.r_[False, found.hashes[1:] == found.hashes[:-1]][: len(found.hashes)])
    table = np.zeros((256, len(KINDS)), bool)
    for k, kind in enumerate(KINDS.values()):
        table[list(kind), k] = True
    shares = [sums(table[data, k]) / (length + 1) for k in range(len(KINDS))]
    repeated = np.diff(again[in_line], axis=0)[0] / (count + 1)
    figures = np.stack([*shares, repeated, np.log1p(length) / 5, length / (count + 1) / 10], axis=1)
    edge = np.zeros((1, figures.shape[1]))
    before, after = np.concatenate([edge, figures[:-1]]), np.concatenate([figures[1:], edge])
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return Lines(np.concatenate([np.ones((len(own), 1)), figures, before, after], axis=1), length + 1, first)


class Model(NamedTuple):
    """Weights for a good line, less those for a bad one, and the log odds that neighbours agree."""

    weights: np.ndarray
    agreement: float


def marginals(odds: np.ndarray, agreement: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it has its predecessor's label.

    All texts advance together, line by line.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, longest = first[:-1][order], int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(longest), "left")
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    emit = np.stack([1 - good, good], axis=1)
    same = 1 / (1 + np.exp(-agreement))
    move = np.array([[same, 1 - same], [1 - same, same]])
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(longest):
        at = starts[: active[t]] + t
        now = emit[at] * (ahead[at - 1] @ move if t else 0.5)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        now = (emit[at + 1] * back[at + 1]) @ move
        back[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    joint = np.zeros(len(odds))
    later = np.ones(len(odds), bool)
    later[first[:-1]] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * move * (emit[at] * back[at])[:, None, :]
    joint[at] = (pairs[:, 0, 0] + pairs[:, 1, 1]) / pairs.sum(axis=(1, 2))
    return both[:, 1] / both.sum(axis=1), joint


def fit(lines: Lines, labels: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> Model:
    """Maximise the conditional likelihood of labelled lines by gradient ascent."""
    weights, moments = np.zeros(lines.features.shape[1] + 1), np.zeros((2, lines.features.shape[1] + 1))
    n, scale = len(labels), np.maximum(lines.features.std(axis=0), 1e-3)
    scale[0] = 1  # the constant
    features = lines.features / scale
    follows = np.ones(n, bool)
    follows[lines.first[:-1]] = False
    agrees = follows & (labels == np.r_[labels[:1], labels[:-1]])
    for step in range(1, steps + 1):
        good, joint = marginals(features @ weights[:-1], weights[-1], lines.first)
        slope = np.r_[features.T @ (labels - good), agrees.sum() - joint.sum()] / n - penalty * weights
        moments = np.stack([0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2])
        weights = weights + 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return Model(weights[:-1] / scale, float(weights[-1]))


def chains(first: np.ndarray, longest: int = CHAIN_LINES) -> np.ndarray:
    """Cut runs of lines into ones of at most ``longest``."""
    pieces = -(-np.diff(first) // longest)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.r_[np.repeat(first[:-1], pieces) + longest * nth, first[-1]]


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, size: int = TRAINING_BYTES) -> Model:
    """Fit on the texts of up to ``limit`` labelled documents; each line has its text's label.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1.  They are chosen by a hash
    of the id, whatever their length, until they hold ``size`` bytes together;
    only a text that is larger by itself is never drawn.  Without examples of
    both labels every score is one half.
    """
    sample = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # The sample has at most ``limit`` rows, so texts need not be shuffled to meet it.
    examples = documents.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    # Only sizes are added up, in one task; then the texts that fit are fetched.
    sizes = examples.select("doc_id", "key", "label", F.octet_length("text").alias("bytes"), F.xxhash64("doc_id").alias("place"))
    sizes = sizes.where(F.col("bytes") <= size).orderBy("place", "doc_id", "key").limit(limit)
    before = F.sum("bytes").over(Window.orderBy("place", "doc_id", "key")) - F.col("bytes")
    drawn = sizes.withColumn("before", before).where(F.col("before") < size).select("doc_id", "key", "place").distinct()
    chosen = examples.join(F.broadcast(drawn), ["doc_id", "key"]).orderBy("place", "doc_id", "key").select("text", "label").toArrow()
    labels = chosen.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(3 * (len(KINDS) + 3) + 1), 0.0)
    parts = [line_features(b) for b in text_blocks(iter(chosen.select(["text"]).to_batches()))]
    firsts = np.concatenate([np.diff(p.first) for p in parts])
    first = chains(np.r_[0, np.cumsum(firsts)])
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.lengths for p in parts]), first)
    return fit(lines, np.repeat(labels.astype(float), firsts))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its text is good, from 0 to 1.

    Null and empty texts have one empty line, which is scored like any other.
    """
    ship_package(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 20):
            lines = line_features(block)
            good, _ = marginals(lines.features @ model.weights, model.agreement, lines.first)
            total = np.add.reduceat(lines.lengths, lines.first[:-1])
            mean = np.add.reduceat(good * lines.lengths, lines.first[:-1]) / total
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(np.clip(mean, 0, 1))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")

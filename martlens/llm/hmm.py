"""Score texts with a hidden Markov language model trained on the corpus.

A latent state emits a word's class, and the class the word.  Each of the most
frequent words is a class of its own; other words share one by their last two
bytes, within which they have smoothed relative frequencies.  The number of
classes grows with the square root of the vocabulary.  So the model's tables
stay small while word counts cover all words, and those are counted and looked
up in shuffled ranges of word hashes.

Baum-Welch passes over all training texts sum expected counts by table cell;
the forward recursion then gives each text's exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import LOWER, non_space_bytes, packed, text_blocks, words
from martlens.llm.storage import saved

STATES = 4
ROUNDS = 6
#: So many words at least have a class of their own, and twice the root of the number of distinct words.
FREQUENT_WORDS = 2_000
SUFFIXES = 512
#: Training passes through so many tokens of all texts at once; what texts carry over is exact.
WINDOW = 64
#: About how many entries of all blocks' vocabularies one range of hashes holds.
RANGE_ENTRIES = 500_000
END = np.uint64(0x2545F4914F6CDD1D)


class Model(NamedTuple):
    """``start`` is the state before a text's first token."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def encoded(documents: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of texts as numbers into each block's own sorted vocabulary.

    A text's tokens are its words, A-Z lower-cased, and one end.
    """
    ship_package(documents.sparkSession)
    is_word = non_space_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches):
            found, data = words(block, is_word), LOWER[block.data]
            last = data[found.ends - 1].astype(np.int64)
            before = np.where(found.ends - found.starts > 1, data[found.ends - 2], 0)
            suffix = (before * 31 + last) % SUFFIXES
            hashes = np.insert(found.hashes, found.first[1:], END)
            suffix = np.insert(suffix, found.first[1:], 0)
            lengths = np.diff(found.first) + 1
            vocabulary, one, tokens = np.unique(hashes, return_index=True, return_inverse=True)
            learned = np.repeat(~block.rows.column("held_out").to_numpy(zero_copy_only=False), lengths)
            counts = np.bincount(tokens[learned], minlength=len(vocabulary))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), block.rows.column(c)) for c in ("doc_id", "held_out")]
            binary = [lengths, tokens.astype(np.int32), vocabulary, counts.astype(np.int64), suffix[one].astype(np.int16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *lists, *(packed([x]) for x in binary)],
                ["block", "doc_ids", "held_out", "lengths", "tokens", "vocabulary", "counts", "suffixes"],
            )
            number += 1

    schema = "block long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, vocabulary binary, counts binary, suffixes binary"
    rows = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    return saved(rows.mapInArrow(encode, schema), "encoded")


def _array(batch: pa.RecordBatch, column: str, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(batch.column(column)[row].as_buffer(), kind)


def counted(blocks: DataFrame) -> DataFrame:
    """Corpus counts of every block's vocabulary, by range of hashes.

    The row of each range with a null block sums it up: tokens and distinct
    words by suffix, and its most frequent words.
    """
    ranges = max(1, int((blocks.agg(F.sum(F.octet_length("vocabulary"))).first()[0] or 0) / 8 / RANGE_ENTRIES))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = [_array(batch, *x) for x in (("vocabulary", row, np.uint64), ("counts", row, np.int64), ("suffixes", row, np.int16))]
                part = ((parts[0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
                heads = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
                columns = [packed(np.split(x, heads[1:])) for x in parts]
                block = pa.array(np.full(len(heads), batch.column("block")[row].as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(part[heads]), block, *columns], ["part", "block", "vocabulary", "counts", "suffixes"])

    def total(table: pa.Table) -> pa.Table:
        join = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
        hashes, counts, suffixes = join("vocabulary", np.uint64), join("counts", np.int64), join("suffixes", np.int16)
        names, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        sums = np.bincount(which, counts, len(names)).astype(np.int64)
        sizes = np.array([len(x) // 8 for x in table.column("vocabulary").to_pylist()])
        own = np.split(sums[which], np.cumsum(sizes)[:-1])
        # Ranges share the frequent words by chance, so each names more than its part.
        top = np.argsort(-sums, kind="stable")[: max(FREQUENT_WORDS, 8 * int(len(sums) ** 0.5))]
        top = top[sums[top] > 0]
        kind = suffixes[one]
        lists = [
            np.bincount(kind, sums, SUFFIXES).astype(np.int64),
            np.bincount(kind, sums > 0, SUFFIXES).astype(np.int64),
            names[top].view(np.int64),
            sums[top],
            kind[top].astype(np.int64),
        ]
        rows, part = len(sizes), table.column("part")[0].as_py()
        columns = [pa.array([None] * rows + [x.tolist()], pa.list_(pa.int64())) for x in lists]
        block = pa.array([*table.column("block").to_pylist(), None], pa.int64())
        return pa.Table.from_arrays([block, pa.array([part] * (rows + 1), pa.int32()), packed([*own, sums[:0]]), *columns], SUMMARY)

    parts = blocks.select("block", "vocabulary", "counts", "suffixes").mapInArrow(
        split, "part int, block long, vocabulary binary, counts binary, suffixes binary"
    )
    schema = "block long, part int, counts binary, " + ", ".join(f"{x} array<long>" for x in SUMMARY[3:])
    return saved(parts.groupBy("part").applyInArrow(total, schema), "counts")


SUMMARY = ["block", "part", "counts", "suffix_tokens", "suffix_words", "top", "top_tokens", "top_suffixes"]


def _carried(model: Model, operators: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward message before each window and the backward message after it.

    ``operators[w]`` takes a message through window w; a text's ``windows`` follow each other.
    """
    k = len(model.start)
    first = np.cumsum(windows) - windows
    order = np.argsort(-windows, kind="stable")
    active = np.searchsorted(-windows[order], -np.arange(int(windows.max(initial=0))), "left")
    before, after = np.empty((len(operators), k), np.float32), np.ones((len(operators), k), np.float32)
    before[first] = model.start
    for i in range(1, len(active)):
        at = first[order[: active[i]]] + i
        message = np.einsum("ni,nij->nj", before[at - 1], operators[at - 1])
        before[at] = message / message.sum(axis=1, keepdims=True)
    for i in range(len(active) - 1, 0, -1):
        at = first[order[: active[i]]] + i
        message = np.einsum("nij,nj->ni", operators[at], after[at])
        after[at - 1] = message / message.sum(axis=1, keepdims=True)
    return before, after


def _active(sizes: np.ndarray, steps: int) -> np.ndarray:
    """How many of the falling ``sizes`` reach each step."""
    return np.searchsorted(-sizes, -np.arange(steps), "left")


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of whole texts.

    Texts are gone through in windows, all at once.  In texts of several
    windows, a first pass finds how each turns the message that enters it,
    whatever that is; so the messages at its ends are those of the whole text.
    """
    k, n_classes = model.emit.shape
    first = np.cumsum(lengths) - lengths
    pieces = -(-lengths // WINDOW)
    begin = np.repeat(first, pieces) + WINDOW * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(WINDOW, np.repeat(first + lengths, pieces) - begin)
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    steps = int(size.max(initial=0))
    active = _active(size, steps)
    # Each step's tokens stand side by side, and each state's numbers in one row.
    ends = np.cumsum(active)
    parts = [slice(end - n, end) for end, n in zip(ends, active)]
    classes = classes[np.concatenate([begin[:n] + t for t, n in enumerate(active)])]
    emit, move = model.emit.astype(np.float32).take(classes, axis=1), model.move.astype(np.float32)

    joined = np.flatnonzero(np.repeat(pieces > 1, pieces)[order])
    operators = np.tile(np.eye(k, dtype=np.float32)[:, :, None], len(joined))
    for t, n in enumerate(_active(size[joined], steps if len(joined) else 0)):
        now = (move.T @ operators[:, :, :n]) * emit[:, parts[t]].take(joined[:n], axis=1)
        operators[:, :, :n] = now / now.reshape(k * k, n).sum(axis=0)
    in_text = np.argsort(order, kind="stable")
    every = np.zeros((len(order), k, k), np.float32)
    every[joined] = operators.transpose(2, 0, 1)
    before, after = (np.ascontiguousarray(x[order].T) for x in _carried(model, every[in_text], pieces))

    ahead, state = np.empty_like(emit), before
    for n, part in zip(active, parts):
        now = (move.T @ state[:, :n]) * emit[:, part]
        state = ahead[:, part] = now / now.sum(axis=0)
    moves, back, both = np.zeros((k, k)), after, ahead.copy()
    for t in range(steps - 1, -1, -1):
        n, part = active[t], parts[t]
        both[:, part] *= back[:, :n]
        following = emit[:, part] * back[:, :n]
        previous = ahead[:, parts[t - 1]][:, :n] if t else before
        now = move @ following
        moves += (previous / (previous * now).sum(axis=0)) @ following.T * model.move
        back[:, :n] = now / now.sum(axis=0)
    both /= both.sum(axis=0)
    begins = model.start[:, None] * back[:, in_text[np.cumsum(pieces) - pieces]]
    starts = (begins / begins.sum(axis=0)).sum(axis=1)
    emitted = np.stack([np.bincount(classes, row, n_classes) for row in both])
    return starts, moves, emitted


def log_likelihood(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each text's classes, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    total, state = np.zeros(len(lengths)), np.tile(model.start[:, None], len(lengths))
    for t, n in enumerate(_active(lengths[order], int(lengths.max(initial=0)))):
        now = (model.move.T @ state[:, :n]) * model.emit.take(classes.take(first[:n] + t), axis=1)
        scale = now.sum(axis=0)
        state = now / scale
        total[:n] += np.log(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def train(texts: DataFrame, n_classes: int, states: int = STATES, rounds: int = ROUNDS, seed: int = 1) -> Model:
    """Baum-Welch over all texts that are not held out.

    Each task sums its expected counts; tasks' sums are added by table cell, of
    which there are (classes + states + 1) * states.
    """
    rng = np.random.default_rng(seed)
    emit = rng.dirichlet(np.ones(n_classes), states) * 0.5 + 0.5 / n_classes
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1)
    model = Model(np.full(states, 1 / states), move, emit)

    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_classes + states + 1, states))
            for batch in batches:
                for row in range(batch.num_rows):
                    lengths, classes = _array(batch, "lengths", row, np.int64), _array(batch, "classes", row, np.int32)
                    kept = ~batch.column("held_out")[row].values.to_numpy(zero_copy_only=False)
                    classes, lengths = classes[np.repeat(kept, lengths)], lengths[kept]
                    if len(lengths):
                        starts, moves, emitted = expected_counts(model, classes, lengths)
                        sums += np.concatenate([emitted.T, moves, starts[None]])
            cells = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "value"])

        sums = np.full((n_classes + states + 1) * states, 1e-3)
        learned = texts.select("held_out", "lengths", "classes").mapInArrow(count, "cell long, value double")
        for cell, value in learned.groupBy("cell").agg(F.sum("value")).collect():
            sums[cell] += value
        sums = sums.reshape(-1, states)
        emit, move, start = sums[:n_classes].T, sums[n_classes:-1], sums[-1]
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return model


def scored(documents: DataFrame, held_out: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """How likely each text is under a model of those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and log10 probabilities: ``base_score`` under
    smoothed word frequencies alone and ``score`` under the model.  A text
    without words is one end token.  Words never seen share one probability in
    their class.
    """
    blocks = encoded(documents, held_out)
    counts = counted(blocks)
    summary = counts.where("block IS NULL")
    by_suffix = np.zeros((2, SUFFIXES), np.int64)
    both = summary.select(F.posexplode(F.arrays_zip("suffix_tokens", "suffix_words")).alias("i", "x"))
    for i, *sums in both.groupBy("i").agg(F.sum("x.suffix_tokens"), F.sum("x.suffix_words")).collect():
        by_suffix[:, i] = sums
    n_tokens, n_words = (int(x) for x in by_suffix.sum(axis=1))
    top = summary.select(F.explode(F.arrays_zip("top", "top_tokens", "top_suffixes")).alias("x")).select("x.*")
    own_classes = max(FREQUENT_WORDS, 2 * int(n_words**0.5))
    top = top.orderBy(F.desc("top_tokens"), "top").limit(own_classes).collect()
    for _, tokens, suffix in top:
        by_suffix[:, suffix] -= (tokens, 1)
    frequent = np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64))
    room = by_suffix.sum(axis=0) + 1

    kept = ["doc_ids", "held_out", "lengths"]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vocabulary, suffixes = _array(batch, "vocabulary", row, np.uint64), _array(batch, "suffixes", row, np.int16)
                tokens, lengths = _array(batch, "tokens", row, np.int32), _array(batch, "lengths", row, np.int64)
                seen = np.frombuffer(b"".join(x["counts"] for x in batch.column("parts")[row].as_py()), np.int64)
                place = np.minimum(np.searchsorted(frequent, vocabulary), max(0, len(frequent) - 1))
                own = frequent[place] == vocabulary if len(frequent) else np.zeros(len(vocabulary), bool)
                kind = np.where(own, place, own_classes + suffixes)
                within = np.where(own, 0.0, np.log10((seen + 1) / room[suffixes]))
                first = np.cumsum(lengths) - lengths
                total = lambda values: np.add.reduceat(values[tokens], first)
                base = np.log10((seen + 1) / (n_tokens + n_words + 1))
                lists = [total((seen > 0).astype(np.int64)), total(base), total(within)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, 1) for c in kept), packed([kind.astype(np.int32)[tokens]]), *(pa.array([x]) for x in lists)],
                    [*kept, "classes", "known", "base", "within"],
                )

    parts = counts.where("block IS NOT NULL").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("parts"))
    schema = "doc_ids array<long>, held_out array<boolean>, lengths binary, classes binary, known array<long>, base array<double>, within array<double>"
    texts = saved(blocks.drop("counts").join(parts, "block").mapInArrow(classify, schema), "classes")
    model = train(texts, own_classes + SUFFIXES, states, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = _array(batch, "lengths", row, np.int64)
                likely = log_likelihood(model, _array(batch, "classes", row, np.int32), lengths) / np.log(10)
                doc_ids, held, known, base, within = (batch.column(c)[row].values for c in ("doc_ids", "held_out", "known", "base", "within"))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, held, pa.array(lengths), known, base, pa.array(likely + within.to_numpy())],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    found = texts.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")

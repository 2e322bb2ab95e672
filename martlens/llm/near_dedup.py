"""Groups of near-duplicate texts by a chosen-path set similarity join.

A text is the set of its runs of five words.  Equal sets become one.  In each
of several independent trees, sets branch by their smallest hashed token
(minwise token): similar sets mostly agree on it and stay together.  Nodes
that stay large branch again by further tokens.  Sets in a small node are
compared with each other, and candidates are confirmed on the full sets.

Components only need enough links to connect them, so once two sets are known
to be in one component no further link between them is looked for.  A large
node that never falls apart is mostly one crowd of copies: its members are
compared with one of them, and only those that this leaves outside are
compared with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import mixed, non_space_bytes, shingles, text_blocks, words
from martlens.llm.storage import saved, text_key

PERCENT = 85
SHINGLE_WORDS = 5
LEVELS = 6
#: At most this share of pairs at the threshold may part in every tree.
MISSED = 0.001
#: Minwise tokens of a set, or more if the trees need more.
HASHES = 64
NODE = 1000

SKETCH_SCHEMA = "doc_id long, text_key long, n_shingles long, f1 long, f2 long, signature array<int>"


def tree_count(percent: float, levels: int = LEVELS, missed: float = MISSED) -> int:
    """How many trees keep a pair at the threshold together in one of them, but for a share ``missed``.

    Such a pair agrees on a token with probability ``percent`` / 100, and so
    stays together down to the last level of a tree with that to the power of
    ``levels``.
    """
    together = (percent / 100) ** levels
    return 1 if together >= 1 else math.ceil(math.log(missed) / math.log1p(-together))


def sketches(documents: DataFrame, n: int = SHINGLE_WORDS, n_hashes: int = HASHES) -> DataFrame:
    """Size, fingerprint and minwise tokens of each text's set.

    The fingerprint sums the set's hashes, so equal sets agree on it.
    """
    ship_package(documents.sparkSession)
    is_word = non_space_bytes()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
        for block in text_blocks(batches, limit=1 << 20):
            hashes, docs = shingles(words(block, is_word), n)
            rows = len(block.bounds) - 1
            # Distinct pairs of text and hash: the text's number takes the lowest 16 bits.
            pairs = np.sort((hashes & ~np.uint64(0xFFFF)) | docs.astype(np.uint64))
            pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]]
            owner, value = (pairs & np.uint64(0xFFFF)).astype(np.int64), mixed(pairs >> np.uint64(16))
            sums = [np.bincount(owner, (value >> np.uint64(s)) & np.uint64(0xFFFFFFFF), rows).astype(np.int64) for s in (0, 32)]
            heads = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]][: len(docs)])
            least = np.zeros((rows, n_hashes), np.uint32)
            for k, factor in enumerate(factors if len(heads) else ()):
                least[docs[heads], k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), heads)
            signature = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * n_hashes, pa.int32()), pa.array(least.view(np.int32).ravel()))
            columns = [block.rows.column(0), block.rows.column(2), *map(pa.array, (np.bincount(owner, minlength=rows), *sums)), signature]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "f1", "f2", "signature"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    return rows.mapInArrow(sketch, SKETCH_SCHEMA)


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, its smallest reachable vertex, of all in links (a, b).

    Alternates between hanging a vertex's larger neighbours and its smaller
    ones onto the smallest, until every vertex hangs on its component's own.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.where("b < a")
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = near.join(least, "a").where("b > a" if larger else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (hung if larger else hung.unionByName(least.select("a", F.col("m").alias("b")))).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())

    edges = saved(links.where("a != b").select("a", "b").distinct(), "edges")
    before, now = None, state(edges)
    while now != before and now[0]:
        edges = saved(star(star(edges, True), False), "edges")
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("vertex")).distinct()
    return edges.toDF("vertex", "component").unionByName(roots.withColumn("component", F.col("vertex")))


def _nodes(sets: DataFrame, trees: int, levels: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Members of the trees' nodes: of small nodes, and of those still large at the last level."""
    tree = sets.select("vertex", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    members = tree.select(
        "vertex",
        F.xxhash64("tree", F.get("signature", F.col("tree") * levels)).alias("node"),
        F.slice("signature", F.col("tree") * levels + 1, levels).alias("tokens"),
    )
    small = None
    for level in range(1, levels + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("vertex").alias("first")).where("size > 1")
        members = saved(members.join(saved(sizes, "node-sizes"), "node"), "nodes")
        done = members.where(F.col("size") <= limit)
        small = done if small is None else small.unionByName(done)
        large = members.where(F.col("size") > limit)
        if level == levels or large.isEmpty():
            return small, large
        members = large.select("vertex", F.xxhash64("node", F.col("tokens")[level]).alias("node"), "tokens")
    raise ValueError("levels must be at least 1")


def _closest(small: DataFrame, sets: DataFrame, least: int, n_hashes: int) -> DataFrame:
    """Each member's closest partner in its node, if they agree on ``least`` minwise tokens."""
    ship_package(small.sparkSession)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, out = batch.column("members"), [np.zeros((0, 2), np.int64)]
            member = column.flatten()
            vertex, signature = member.field(0).to_numpy(), member.field(1).flatten().to_numpy().reshape(-1, n_hashes)
            ends = np.cumsum(column.value_lengths().to_numpy())
            for i, j in zip(np.r_[0, ends], ends):
                step = max(1, 100_000 // (j - i))
                for at in range(i, j, step):
                    part = np.arange(at, min(j, at + step))
                    same = (signature[part][:, None] == signature[i:j][None]).sum(axis=2)
                    same[part - at, part - i] = 0
                    partner = same.argmax(axis=1)
                    near = same[part - at, partner] >= least
                    out.append(np.sort(np.stack([vertex[part], vertex[i + partner]], axis=1)[near], axis=1))
            pairs = np.unique(np.concatenate(out), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    members = small.join(sets.select("vertex", "signature"), "vertex")
    groups = members.groupBy("node").agg(F.collect_list(F.struct("vertex", "signature")).alias("members"))
    return groups.mapInArrow(closest, "a long, b long").distinct()


def _mixed_groups(small: DataFrame, large: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """Members to compare in nodes that hold more than one component.

    In a large node the members outside its largest component meet all
    members, in blocks of about ``limit`` of each.  A block compares those it
    has as ``left`` with those it has as ``right``.
    """

    def labelled(members: DataFrame) -> DataFrame:
        joined = members.join(known, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
        return joined.select("node", "size", "vertex", "component")

    few = labelled(small.where("size > 2"))
    mixed_nodes = few.groupBy("node").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed").select("node")
    both = F.lit(True)
    groups = few.join(mixed_nodes, "node").select(F.xxhash64("node").alias("group"), "vertex", "component", both.alias("left"), both.alias("right"))
    many = labelled(large)
    parts = many.groupBy("node", "component").count()
    main = parts.groupBy("node").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("n"), F.sum("count").alias("size")
    )
    main = main.where("n < size").select("node", "main", F.ceil((F.col("size") - F.col("n")) / limit).alias("lefts"), F.ceil(F.col("size") / limit).alias("rights"))
    many = many.drop("size").join(main, "node")
    place = lambda n: F.pmod(F.xxhash64("vertex"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outside = many.where("component != main").select("*", place("lefts").alias("x"), spread("rights").alias("y"), F.lit(True).alias("left"), F.lit(False).alias("right"))
    everyone = many.select("*", spread("lefts").alias("x"), place("rights").alias("y"), F.lit(False).alias("left"), F.lit(True).alias("right"))
    blocks = outside.unionByName(everyone).select(F.xxhash64("node", "x", "y").alias("group"), "vertex", "component", "left", "right")
    return groups.unionByName(blocks)


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    is_word, out = non_space_bytes(), []
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), limit=1 << 20):
        hashes, docs = shingles(words(block, is_word), n)
        out += np.split(hashes, np.searchsorted(docs, np.arange(1, len(block.bounds) - 1)))
    return [np.unique(x) for x in out]


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """The pairs whose full sets are as similar as asked."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                keep = []
                for x, y in zip(_sets(batch.column("text_a"), n), _sets(batch.column("text_b"), n)):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * shared >= percent * (len(both) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (texts.select(F.col("vertex").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _joined(groups: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """Links between different components of a group, found by comparing full sets.

    Components joined by a link count as one from then on, so a group gives
    fewer links than it has components.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, out = batch.column("members"), []
            member = column.flatten()
            vertex, component, left, right = (member.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ends = np.cumsum(column.value_lengths().to_numpy())
            for i, j in zip(np.r_[0, ends], ends):
                sets = _sets(member.field(4).slice(i, j - i), n)
                sizes = np.array([len(x) for x in sets])
                starts = np.cumsum(sizes) - sizes
                names, codes = np.unique(np.concatenate(sets), return_inverse=True)
                marked, label = np.zeros(len(names), np.int32), component[i:j].copy()
                rows = left[i:j]
                if rows.all():  # then links with the largest component are found from their other end
                    kinds, counts = np.unique(label, return_counts=True)
                    rows = label != kinds[counts.argmax()]
                for x in np.flatnonzero(rows):
                    own = codes[starts[x] : starts[x] + sizes[x]]
                    marked[own] = 1
                    shared = np.add.reduceat(marked[codes], starts)
                    marked[own] = 0
                    alike = 100 * shared >= percent * (sizes + sizes[x] - shared)
                    while len(found := np.flatnonzero(alike & right[i:j] & (label != label[x]))):
                        out.append((vertex[i + x], vertex[i + found[0]]))
                        label[label == label[found[0]]] = label[x]
            a, b = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    member = F.struct("vertex", "component", "left", "right", "text")
    gathered = groups.join(texts, "vertex").groupBy("group").agg(F.collect_list(member).alias("members"))
    return gathered.mapInArrow(join, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    percent: int = PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    trees: int | None = None,
    levels: int = LEVELS,
    node: int = NODE,
) -> DataFrame:
    """The group of each document: those linked to it directly or through others.

    Two texts are linked if their sets' intersection is at least ``percent`` of
    their union.  Returns ``doc_id``, ``text_key``, ``n_shingles``, ``group``
    (null for texts without words, which link with nothing) and
    ``component_id``, the smallest id in the group; one row for each input
    row.  A text of fewer words than a shingle is one shingle.  Without
    ``trees`` there are as many as ``tree_count`` says.
    """
    trees = trees or tree_count(percent, levels)
    n_hashes = max(HASHES, trees * levels)
    rows = saved(sketches(documents, shingle_words, n_hashes), "sketches")
    keys = ["n_shingles", "f1", "f2"]
    sets = rows.where("n_shingles > 0").groupBy(*keys).agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.min("doc_id").alias("smallest"), F.min("signature").alias("signature")
    )
    sets = saved(sets.withColumn("vertex", F.monotonically_increasing_id()), "sets")
    small, large = _nodes(sets, trees, levels, node)

    # First each set's closest partner in each small node, and one partner for all in a large one.
    least = math.floor(n_hashes * (percent / 100 - 3 * math.sqrt(percent / 100 * (1 - percent / 100) / n_hashes)))
    pairs = _closest(small, sets, least, n_hashes)
    crowd = large.where("vertex != first").select(F.col("first").alias("a"), F.col("vertex").alias("b"))
    pairs = saved(pairs.unionByName(crowd).distinct(), "pairs")
    suspects = pairs.select(F.col("a").alias("vertex")).unionByName(pairs.select(F.col("b").alias("vertex"))).distinct()
    wanted = saved(sets.join(suspects, "vertex").select("vertex", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")), "suspects")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (text_key(F.col("text")) == F.col("key"))
    texts = saved(documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), same).select("vertex", "text").dropDuplicates(["vertex"]), "texts")
    links = saved(_confirmed(pairs, texts, percent, shingle_words), "links")

    # Then, where a node still holds several components, all sets that had a close partner.
    known = saved(components(links), "components")
    groups = _mixed_groups(*(x.join(texts.select("vertex"), "vertex", "left_semi") for x in (small, large)), known, node)
    links = links.unionByName(saved(_joined(groups, texts, percent, shingle_words), "links"))
    known = components(links)

    labelled = sets.join(known, "vertex", "left").select(*keys, "smallest", F.coalesce("component", "vertex").alias("group"))
    labelled = saved(labelled, "groups")
    smallest = labelled.groupBy("group").agg(F.min("smallest").alias("component_id"))
    found = rows.select("doc_id", "text_key", *keys).join(labelled.join(smallest, "group").drop("smallest"), keys, "left")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_key", "n_shingles", "group", component.alias("component_id"))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One document of each group, the one with the smallest id, and all its columns.

    Texts without words all stay.  Of rows that share the smallest id, one stays.
    """
    found = near_duplicates(documents, **options)
    kept = found.where(F.col("group").isNotNull() & F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("row")).select("row.*")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    text = documents["text"]
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (text_key(text) == kept["kept_key"])
    wordless = F.coalesce(F.regexp_replace(text, "[ \\t-\\r]+", "") == "", F.lit(True))
    first = documents.where(~wordless).join(kept, same, "left_semi")
    # Repeated rows are equal in id and text; one of them stays.
    return first.dropDuplicates(["doc_id", "text"]).unionByName(documents.where(wordless))

"""Ranking, top-k, dedup and exact quantiles that stay distributed.

Everything here avoids a window without PARTITION BY over an unbounded
input, which Spark would run in a single task.  Per-group top-k relies on a
ranking window followed by a filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so even a key holding a third of
all rows ships at most ``k`` rows per map partition.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(order: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def first_per_key(df: DataFrame, key: str, order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per non-null ``key``: the row that sorts first by ``order``."""
    w = Window.partitionBy(key).orderBy(*_cols(order))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_dedup_rank", F.row_number().over(w))
        .where(F.col("_dedup_rank") == 1)
        .drop("_dedup_rank")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken
    by ``order`` itself for a deterministic result)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-partition
    top-k merged on one task), and the rank window then sees only k rows.
    """
    order_cols = _cols(order)
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's ``spark.checkpoint.dir``.

    The folder must be shared storage on a cluster, so there it has to be
    configured.  In local mode, where all tasks share the machine, a new
    temporary folder serves when none is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="martlens-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    sc.setCheckpointDir(configured)
    return configured


def _in_ranges(df: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None) -> DataFrame:
    """Store ``df`` sorted into ranges of ``order``, which must be a total
    order.  ``_range`` numbers the ranges and ``_row`` the rows of each, both
    from 0 and ascending.

    The id of a row holds its partition and its place there, so one shuffle
    does; it is stored because a second run could cut the ranges elsewhere.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    numbered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    numbered = numbered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select(*df.columns, F.shiftright("_id", 33).alias("_range"), place.alias("_row"))


def global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], out_col: str = "row_number", num_partitions: int | None = None
) -> DataFrame:
    """1-based position of every row in the global ``order`` (a total order)."""
    ranges = _in_ranges(df, order, num_partitions)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row for each range, so neither the window nor the broadcast grows with the data.
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets = sizes.select("_range", before.alias("_before"))
    position = F.col("_before") + F.col("_row") + 1
    return ranges.join(F.broadcast(offsets), "_range").select(*df.columns, position.alias(out_col))


def exact_percentiles(df: DataFrame, column: ColumnOrName, probs: Sequence[float]) -> DataFrame:
    """One row with ``edges``: array<double> of the exact, linearly
    interpolated percentiles of the non-null values (position (n - 1) * p in
    sorted order), or null when there are no values."""
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    cells = df.select(F.lit("").alias("column_name"), value.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return grouped_exact_percentiles(cells, probs).agg(F.max("edges").alias("edges"))


def grouped_exact_percentiles(cells: DataFrame, probs: Sequence[float]) -> DataFrame:
    """(column_name, edges) with the exact, linearly interpolated percentiles
    of the non-null ``value`` per ``column_name``.

    Values are first reduced to (value, count) with a partial aggregate, then
    sorted into ranges.  The ranges' totals tell which of them hold a wanted
    position, and only those are counted through, so no task ever holds all
    values, unlike Spark's ``percentile``.
    """
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    ranges = _in_ranges(counts, ["column_name", "value"])
    column = Window.partitionBy("column_name")
    totals = ranges.groupBy("column_name", "_range").agg(F.sum("w").alias("_w")).select(
        "column_name",
        "_range",
        "_w",
        (F.sum("_w").over(column.orderBy("_range")) - F.col("_w")).alias("_before"),
        (F.sum("_w").over(column) - 1).alias("_last"),
    )
    place = lambda i, p: F.struct(F.lit(i).alias("i"), (F.col("_last") * F.lit(float(p))).alias("at"))
    asked = totals.select("*", F.inline(F.array(*(place(i, p) for i, p in enumerate(probs)))))
    asked = asked.select("*", F.explode(F.array(F.floor("at"), F.ceil("at"))).alias("_at"))
    asked = asked.withColumn("_at", F.col("_at") - F.col("_before")).where("_at >= 0 AND _at < _w")
    # At most two positions for each column and probability.
    wanted = asked.groupBy("column_name", "_range").agg(F.collect_list(F.struct("i", "at", "_at")).alias("_wanted"))
    upto = F.sum("w").over(Window.partitionBy("column_name", "_range").orderBy("_row"))
    near = ranges.join(F.broadcast(wanted), ["column_name", "_range"]).withColumn("_upto", upto)
    here = F.filter("_wanted", lambda t: (t["_at"] < F.col("_upto")) & (t["_at"] >= F.col("_upto") - F.col("w")))
    found = near.select("column_name", "value", F.inline(here))
    low, high = F.min("value"), F.max("value")
    edge = low + (high - low) * F.max(F.col("at") - F.floor("at"))
    edges = found.groupBy("column_name", "i").agg(edge.alias("edge"))
    return edges.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "edge"))), lambda s: s["edge"]).alias("edges")
    )


def approx_percentiles(df: DataFrame, column: ColumnOrName, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row with ``edges`` from ``percentile_approx`` (rank error about
    1 / accuracy), for inputs too large even for ``exact_percentiles``."""
    col = F.col(column) if isinstance(column, str) else column
    values = df.select(col.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    return values.agg(
        F.percentile_approx("v", list(probs), accuracy).alias("edges")
    )


def in_fixed_order(df: DataFrame, key: str) -> DataFrame:
    """The same partitions and row order whatever produced ``df``, so that a
    seeded model fit repeats.  ``key`` must be unique."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def seeded_unit(seed: int, *cols: ColumnOrName) -> Column:
    """Deterministic pseudo-random number in [0, 1) from ``cols`` and
    ``seed``; it depends on values only, never on partitioning or order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)

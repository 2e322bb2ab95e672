"""Tables that micro-batches keep up to date by key.

Batch ``e`` writes the rows that it changed to ``changes/e``; a batch that is
repeated after a failure replaces its own rows.  Every so many batches the
newest row of each key goes to a snapshot, and readers need only that and the
changes since.  A snapshot counts once it is complete, so one that a crash cut
short is passed over and later written again.  Older snapshots and changes
stay for those still reading them, until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How many batches' changes a reader merges at most, besides the current ones.
SNAPSHOT_EVERY = 20


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches or snapshots under ``folder`` that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName()) for f in found or ())


def current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row of each key."""
    rows, _ = _newest(spark, table.rstrip("/"), keys)
    return rows.drop("_epoch")


def _newest(spark: SparkSession, table: str, keys: list[str], before: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest row of each key, and how many batches' changes were merged for it."""
    wanted = lambda folder: [e for e in _complete(spark, f"{table}/{folder}") if before is None or e < before]
    snapshot = wanted("snapshots")[-1:]
    changes = [e for e in wanted("changes") if not snapshot or e > snapshot[0]]
    paths = [*(f"{table}/snapshots/{e}" for e in snapshot), *(f"{table}/changes/{e}" for e in changes)]
    if not paths:
        return None, 0
    rows = spark.read.parquet(*paths)
    others = [c for c in rows.columns if c not in keys]
    if len(paths) == 1:  # a batch or snapshot has each key once
        return rows.select(*keys, *others), len(changes)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "_epoch").alias("_row"))
    return newest.select(*keys, "_row.*"), len(changes)


def upsert(rows: DataFrame, epoch: int, table: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Put the rows of one batch, at most one for each key, into the table.

    Files are sorted by key, so a reader that asks for some values of the first
    key skips most of a snapshot.
    """
    table = table.rstrip("/")
    # All earlier batches are done, so this one can sum them up.
    earlier, merged = _newest(rows.sparkSession, table, keys, before=epoch)
    if merged >= snapshot_every:
        earlier.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{table}/snapshots/{epoch - 1}")
    rows.withColumn("_epoch", F.lit(epoch)).sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{table}/changes/{epoch}")

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.ranking import ensure_checkpoint_dir


def shared_path(spark, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which outlives executors."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm-{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks that read the
    table, never the work before it.  The tables stay until the owner of the
    checkpoint folder clears it, because results are lazy and read them.
    """
    spark, path = df.sparkSession, shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    # In a text of ASCII characters alone the faster lower() does the same.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def text_key(text: Column) -> Column:
    """With the id, tells rows apart when an id is null or repeated."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


#: Blank, tab, LF, VT, FF and CR.
SPACES = " \t\n\x0b\x0c\r"

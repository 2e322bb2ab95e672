"""Drop lines that many documents repeat, such as menus, licences and notices.

Lines are exploded and hashed; distinct documents are counted for each hash;
the positions to drop go back to the documents, whose other lines are joined
again in order.  Only hashes and positions are shuffled by line, and counting
starts within each task, so a line in a third of all documents is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.storage import SPACES, ascii_lower, bound, saved, text_key

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def lines_of(text):
    """The text's lines; a null text has one, which is empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The positions of the lines to drop: ``doc_id``, ``text_key``, ``drops``.

    Lines are equal if they are after trimming and lower-casing A-Z.  One of
    ``min_chars`` code points or more that ``min_documents`` documents hold
    stays only in the document with the largest id.  A document without an id
    is not counted and keeps no such line.  Equal rows have one result.
    """
    line = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    key = line.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.char_length("line") >= min_chars)
    key = key.withColumn("line", ascii_lower(F.col("line")))
    hashes = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    places = saved(key.select("doc_id", "text_key", "position", *hashes), "lines")
    common = places.groupBy("h1", "h2").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("owner"))
    # As a table of its own the join can split a line that many documents hold.
    common = saved(common.where(F.col("n") >= min_documents).drop("n"), "common-lines")
    dropped = places.join(common, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("owner")))
    return dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("drops"))


def without_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: bool = False
) -> DataFrame:
    """The documents with repeated lines taken out of ``text``.

    Every row and column stays; a text that loses no line stays as it is, null
    included.  ``counts`` adds ``n_lines``, before dropping, and ``n_dropped``.
    """
    found = repeated_lines(documents, min_chars, min_documents)
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "drops")
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (text_key(documents["text"]) == found["found_key"])
    # The positions are the small side: texts stream past them unsorted.
    joined = documents.join(found.hint("shuffle_hash"), same, "left")
    text, drops = documents["text"], found["drops"]
    kept = bound(
        F.struct(lines_of(text).alias("lines"), drops.alias("drops")),
        lambda x: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(x.lines) - 1), x.drops), lambda i: x.lines[i]), "\n"
        ),
    )
    columns = [F.when(drops.isNull(), text).otherwise(kept).alias("text") if c == "text" else documents[c] for c in documents.columns]
    if counts:
        columns += [
            F.size(lines_of(text)).cast("long").alias("n_lines"),
            F.coalesce(F.size(drops), F.lit(0)).cast("long").alias("n_dropped"),
        ]
    return joined.select(*columns)

"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import (
    byte_bpe,
    decontaminate,
    hmm,
    lexical_search,
    line_dedup,
    line_quality,
    near_dedup,
    packing,
    quality_rules,
    secrets,
    url_filter,
    warc,
    whitening,
)
from martlens.llm.storage import saved, shared_path
from martlens.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in a passage of the benchmark."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that many others hold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.without_repeated_lines(documents, counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's oddities, and whether the rules keep it."""
    found = quality_rules.judged(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for it."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


#: Sections of the crawled sites that are wanted or not; other URLs are judged by their likeness to these.
URL_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by a rule or by the classifier."""
    return url_filter.judged(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed(read_table(spark, data_dir, "documents"), tokenizer)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold, written and read back."""
    path = shared_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = warc.captures(warc.read_archives(spark, path)).select(
        F.col("metadata")["page_id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest", "record_type"
    )
    page = saved(page, "captures")
    stored = page.where("record_type = 'response'").groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"))
    revisits = page.where("record_type = 'revisit'").join(stored, "payload_digest", "left").select(*page.columns, "refers_to")
    return page.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds what looks like a credential."""
    found = secrets.secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's lines are, by a model that has not seen a third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = line_quality.train(documents, labels)
    return line_quality.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model that has not seen a seventh of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return hmm.scored(read_table(spark, data_dir, "documents"), held_out)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.decoded(byte_bpe.encoded(read_table(spark, data_dir, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.impact_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions of all, each scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(embeddings)
    found = whitening.whitened(embeddings, model)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, model.explained.tolist() or [0.0])), F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: ".\n".join(" ".join(word() for _ in range(15)) for _ in range(n))
    passage, notice = prose(1), "all rights reserved by the owners of this site and its friends"
    clean = {i: prose(8) for i in range(40)}
    rows = [(i, f"{t}\n{notice}" if i < 20 else t) for i, t in clean.items()]
    rows += [(100, clean[30]), (101, clean[31] + " end"), (102, prose(4) + " " + passage + " " + prose(4)), (103, "$$ ## " * 100), (104, None), (None, prose(8))]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "line_dedup":
            assert sum(notice in r.text for r in docs.collect()) == 1
    everyone = {None, *clean, 100, 101, 102}
    assert kept["quality_rules"] == kept["line_dedup"] == everyone
    assert kept["near_dedup"] == everyone - {100, 101}
    assert kept["decontamination"] == kept["packing"] == everyone - {100, 101, 102}
